"""Running totals and list ranking that stay distributed when one key is huge.

A run of landed pages can hold a large share of all pages, so neither
operator puts a whole key group into one window partition:

* ``running_sum`` splits each key's rows into fixed-size blocks of the
  ordering column, sums blocks with a partial aggregation, turns block sums
  into offsets (one row per block), and finishes inside each block.
* ``chain_positions`` ranks the nodes of linked lists by pointer doubling:
  each round joins the frontier with the successor table and squares the
  successor relation, so a chain of length n needs about log2(n) rounds of
  joins on uniformly spread (key, node) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspark.session import BROADCAST_MAX_ROWS, cut_lineage

BLOCK_ROWS = 4096


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = sum of ``value`` (null as 0) over rows of the same ``key``
    with ``order`` up to this row's. ``order`` must be unique per key and
    integral (e.g. page numbers)."""
    v = F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)).cast("bigint")).withColumn("_v", v)
    sums = blocked.groupBy(key, "_blk").agg(F.sum("_v").alias("_bsum"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "_blk", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = blocked.join(offsets, [key, "_blk"])
    return joined.withColumn(out, F.col("_off") + F.sum("_v").over(inside)).drop("_blk", "_v", "_off")


def chain_positions(heads: DataFrame, successors: DataFrame, key: str, node: str = "node", nxt: str = "next") -> DataFrame:
    """Position (from 1) of every node reachable from its key's head.

    ``heads``: key, node (one head per key). ``successors``: key, node, next
    (at most one successor per node). A node reached twice (a cycle) keeps
    its first position. Returns key, node, position.
    """
    reached = heads.select(key, F.col(node).alias("node"), F.lit(1).cast("bigint").alias("position"))
    jump = successors.select(key, F.col(node).alias("node"), F.col(nxt).alias("next"))
    step = 1
    reached = cut_lineage(reached)
    jump = cut_lineage(jump)
    n_reached = reached.count()
    while True:
        # One count per table per round: the broadcast decision and the stop test.
        n_jump = jump.count()
        lookup = F.broadcast(jump) if n_jump <= BROADCAST_MAX_ROWS else jump
        ahead = reached.join(lookup, [key, "node"]).select(
            key, F.col("next").alias("node"), (F.col("position") + F.lit(step)).alias("position")
        )
        merged = reached.unionByName(ahead).groupBy(key, "node").agg(F.min("position").alias("position"))
        merged = cut_lineage(merged)
        n_merged = merged.count()
        reached = merged
        if n_merged == n_reached or n_jump == 0:
            break
        n_reached = n_merged
        nxt_jump = jump.alias("a").join(
            lookup.alias("b"), (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.next") == F.col("b.node"))
        )
        jump = cut_lineage(nxt_jump.select(F.col(f"a.{key}").alias(key), F.col("a.node").alias("node"), F.col("b.next").alias("next")))
        step *= 2
    return reached
