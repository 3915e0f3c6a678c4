"""Feature versions: newest version per feature, version history, current state.

All of them are aggregations keyed by feature id with ``min_by``/``max_by``,
so map-side partial aggregation collapses repeated records before the
shuffle, and no window holds a whole key group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first_key() -> Column:
    """Ordering key whose minimum is the newest version, then the earliest landing spot."""
    v = F.col("versjon")
    return F.struct(v.isNull().alias("_null"), (-v).alias("_neg"), "run_id", "page_no", "position")


def latest_rows(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per ``id``: ``value_cols`` of its highest version (null lowest).

    ``df`` needs id, versjon, run_id, page_no, position. Ties on the version
    go to the smallest (run_id, page_no, position).
    """
    cols = [c for c in value_cols if c != "id"]
    picked = df.groupBy("id").agg(F.min_by(F.struct(*cols), newest_first_key()).alias("_r"))
    return picked.select("id", *[F.col("_r")[c].alias(c) for c in cols])


def first_copies(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """``value_cols`` of the first landed record of each ``id``; every record without an id counts."""
    spot = F.struct("run_id", "page_no", "position")
    groups = df.groupBy("id", F.when(F.col("id").isNull(), spot).alias("_spot"))
    picked = groups.agg(F.min_by(F.struct(*value_cols), spot).alias("_r"))
    return picked.select("id", "_r.*")


def latest_versions(scan: DataFrame) -> DataFrame:
    """id, type_id, versjon, startdato, sluttdato of each feature's highest version."""
    return latest_rows(scan, ["type_id", "versjon", "startdato", "sluttdato"])


def feature_versions(scan: DataFrame) -> DataFrame:
    """One row per (id, versjon): first landed record's dates, newest flag and copy count."""
    first = F.min_by(F.struct("type_id", "startdato", "sluttdato"), F.struct("run_id", "page_no", "position"))
    per_version = (
        scan.filter(F.col("versjon").isNotNull())
        .groupBy("id", "versjon")
        .agg(first.alias("_r"), F.count(F.lit(1)).alias("copies"))
    )
    # Newest version per feature as a partial aggregate joined back, rather than
    # a window: a feature with very many versions is then split, not gathered.
    # Records without an id count as one feature.
    newest = per_version.groupBy(F.col("id").alias("_id")).agg(F.max("versjon").alias("_newest"))
    return per_version.join(newest, F.col("id").eqNullSafe(F.col("_id"))).select(
        "id",
        "versjon",
        F.col("_r.type_id").alias("type_id"),
        F.col("_r.startdato").alias("startdato"),
        F.col("_r.sluttdato").alias("sluttdato"),
        (F.col("versjon") == F.col("_newest")).alias("is_latest"),
        "copies",
    )


def current_state_key() -> Column:
    """Ordering key whose maximum is the record that wins in the current-state table."""
    v = F.col("versjon")
    return F.struct(
        v.isNotNull().alias("_has"), F.coalesce(v, F.lit(0)).alias("_v"), "fetched_at", "run_id", "page_no", "position"
    )


def merge_current(target: DataFrame | None, batch: DataFrame, value_cols: list[str]) -> DataFrame:
    """Merge a batch of records into a current-state table keyed by ``nvdbId``.

    Both inputs carry nvdbId, versjon, fetched_at, run_id, page_no, position
    and ``value_cols``. The winner per id is the maximum of
    ``current_state_key``, a total order, so the result does not depend on
    how records are cut into batches or on batch order, and merging the same
    batch twice changes nothing.
    """
    keep = ["versjon", "fetched_at", "run_id", "page_no", "position", *[c for c in value_cols if c != "versjon"]]
    rows = batch.select("nvdbId", *keep)
    if target is not None:
        rows = target.select("nvdbId", *keep).unionByName(rows)
    won = rows.groupBy("nvdbId").agg(F.max_by(F.struct(*keep), current_state_key()).alias("_r"))
    return won.select("nvdbId", *[F.col("_r")[c].alias(c) for c in keep])


def state_changes(records: DataFrame, was: Column, now: Column) -> DataFrame:
    """What differs between the versions of each feature that are valid on two dates.

    ``records`` holds the scan columns and ``attributes``, a map from attribute
    id to text. ``was`` and ``now`` tell which records are valid on the earlier
    and the later date. Returns nvdbId, type_id, change ('new', 'ended' or
    'value'), attr_id, old_value and new_value; the last three are null for
    features with a state on one date only.
    """
    order, state = newest_first_key(), F.struct("type_id", "attributes")
    both = (
        records.filter(F.col("id").isNotNull() & (was | now))
        .groupBy("id")
        .agg(F.min_by(state, F.when(was, order)).alias("old"), F.min_by(state, F.when(now, order)).alias("new"))
    )
    old, new = F.col("old.attributes"), F.col("new.attributes")
    row = lambda change, k, a, b: F.struct(
        F.lit(change).alias("change"), k.cast("bigint").alias("attr_id"), a.cast("string").alias("old_value"),
        b.cast("string").alias("new_value"),
    )
    none = F.lit(None)
    values = F.transform(
        F.array_union(F.map_keys(old), F.map_keys(new)),
        lambda k: row("value", k, F.try_element_at(old, k), F.try_element_at(new, k)),
    )
    changes = (
        F.when(F.col("old").isNull(), F.array(row("new", none, none, none)))
        .when(F.col("new").isNull(), F.array(row("ended", none, none, none)))
        .otherwise(F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"])))
    )
    type_id = F.when(F.col("new").isNull(), F.col("old.type_id")).otherwise(F.col("new.type_id"))
    return both.select(F.col("id").alias("nvdbId"), type_id.alias("type_id"), F.inline(changes))
