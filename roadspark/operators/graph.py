"""Reachability over feature relationship links, by iterative joins.

Breadth-first search keyed by (root, node): each round joins the frontier
with the link table on the node id, drops nodes already reached from the
same root, and keeps the fewest links. Each round's new nodes are checkpointed
once, so lineage stays short and nothing is written again in later rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspark.session import broadcast_if_small, cut_lineage


def descendants(roots: DataFrame, links: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every node reachable from each root by one or more links.

    ``roots``: root_seq, root_nvdbId. ``links``: parent, child. Returns
    root_seq, root_nvdbId, descendant_id, depth (fewest links); the root
    itself is never listed, even on a cycle. ``max_depth`` stops early when
    set; by default the search runs until no new node is reached.
    """
    # The link table is read every round: broadcast it when proven small.
    links = broadcast_if_small(links)
    frontier = roots.select("root_seq", "root_nvdbId", F.col("root_nvdbId").alias("node"))
    rounds: list[DataFrame] = []
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = frontier.join(links, frontier["node"] == links["parent"]).select(
            "root_seq", "root_nvdbId", F.col("child").alias("node")
        )
        step = step.filter(F.col("node") != F.col("root_nvdbId")).dropDuplicates(["root_seq", "node"])
        if rounds:
            reached = reduce(DataFrame.unionByName, rounds).select("root_seq", "node")
            step = step.join(reached, ["root_seq", "node"], "left_anti")
        step = cut_lineage(step.withColumn("depth", F.lit(depth)))
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step.select("root_seq", "root_nvdbId", "node")
    if not rounds:
        return roots.sparkSession.createDataFrame([], "root_seq bigint, root_nvdbId bigint, descendant_id bigint, depth int")
    return reduce(DataFrame.unionByName, rounds).select("root_seq", "root_nvdbId", F.col("node").alias("descendant_id"), "depth")


def layers(links: DataFrame) -> DataFrame:
    """Layer of every parent: one more than the highest among its children, where nodes without children have 1.

    ``links``: parent, child. Each round keeps the links to children that
    still have links themselves; parents that lose all of theirs are done. A
    node on a cycle, or above one, is never done and not returned. Returns
    node and layer.
    """
    left = cut_lineage(links.select("parent", "child").distinct())
    found: list[DataFrame] = []
    while not left.isEmpty():
        parents = left.select("parent").distinct()
        after = cut_lineage(left.join(parents.select(F.col("parent").alias("child")), "child", "left_semi"))
        done = cut_lineage(parents.join(after.select("parent").distinct(), "parent", "left_anti"))
        if done.isEmpty():
            break
        found.append(done.select(F.col("parent").alias("node"), F.lit(len(found) + 2).alias("layer")))
        left = after
    none = links.sparkSession.createDataFrame([], "node bigint, layer int")
    return reduce(DataFrame.unionByName, found, none)


def link_audit(latest: DataFrame) -> DataFrame:
    """Every parent-child link that either side lists, and whether both list it and have landed.

    ``latest`` holds one row per feature: id, ``parents`` and ``children`` (lists
    of ids). It is read several times. Null ids give no link.
    """
    yes, no = F.lit(True), F.lit(False)
    down = latest.select(F.col("id").alias("parent_id"), F.explode("children").alias("child_id"), yes.alias("down"), no.alias("up"))
    up = latest.select(F.explode("parents").alias("parent_id"), F.col("id").alias("child_id"), no.alias("down"), yes.alias("up"))
    links = (
        down.unionByName(up)
        .dropna(subset=["parent_id", "child_id"])
        .groupBy("parent_id", "child_id")
        .agg(F.max("down").alias("listed_by_parent"), F.max("up").alias("listed_by_child"))
    )
    for side in ("parent", "child"):
        landed = latest.select(F.col("id").alias(f"{side}_id"), yes.alias(f"{side}_landed"))
        links = links.join(landed, f"{side}_id", "left")
    flags = [F.coalesce(f"{side}_landed", no).alias(f"{side}_landed") for side in ("parent", "child")]
    return links.select("parent_id", "child_id", "listed_by_parent", "listed_by_child", *flags)
