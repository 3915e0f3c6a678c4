"""Values over time: which state of a feature held on which days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspark.operators.versions import newest_first_key

# Day number of an end that has not come.
OPEN = (1 << 31) - 1


def daily_states(records: DataFrame) -> DataFrame:
    """The record that counts on each day, as ranges of days without gaps or overlaps.

    ``records`` holds the scan columns and ``attributes`` (a map). On a day on
    which several records of a feature are valid, the highest version counts,
    then the one that landed first. Returns id, ``day`` and ``until`` (day
    numbers, the second exclusive), type_id and ``attributes`` (a list).
    """
    start, end = (F.unix_date(F.try_to_date(F.col(c))) for c in ("startdato", "sluttdato"))
    dated = records.filter(F.col("id").isNotNull()).select(
        "id", newest_first_key().alias("order"), start.alias("start"),
        F.when(F.col("sluttdato").isNull(), OPEN).otherwise(end).alias("end"),
        "type_id", F.map_entries("attributes").alias("attributes"),
    ).filter("start < end")
    # Copies of a version from other runs collapse before anything is gathered.
    once = dated.groupBy("id", "order._null", "order._neg", "start", "end").agg(
        F.min_by(F.struct("order", "start", "end", "type_id", "attributes"), "order").alias("version")
    )
    versions = once.groupBy("id").agg(F.sort_array(F.collect_list("version")).alias("versions"))
    borders = F.array_sort(F.array_union(F.transform("versions", lambda v: v["start"]), F.transform("versions", lambda v: v["end"])))
    ranges = F.transform("days", lambda day, i: F.struct(
        day.alias("day"), F.get("days", i + 1).alias("until"),
        F.get(F.filter("versions", lambda v: (v["start"] <= day) & (v["end"] > day)), 0).alias("version"),
    ))
    states = versions.withColumn("days", borders).select("id", F.inline(ranges)).filter(F.col("version").isNotNull())
    return states.select("id", "day", "until", "version.type_id", "version.attributes")


def value_history(records: DataFrame) -> DataFrame:
    """One row per feature, attribute and longest run of days with the same value.

    Returns nvdbId, attr_id, fra, til (the day after the last; null if open),
    verdi and type_id on the first day.
    """
    values = daily_states(records).select(
        F.col("id").alias("nvdbId"), "day", "until", "type_id", F.inline("attributes").alias("attr_id", "verdi")
    ).filter(F.col("verdi").isNotNull())
    each = Window.partitionBy("nvdbId", "attr_id").orderBy("day")
    goes_on = (F.lag("until").over(each) == F.col("day")) & (F.lag("verdi").over(each) == F.col("verdi"))
    runs = values.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(each))
    found = runs.groupBy("nvdbId", "attr_id", "verdi", "_run").agg(
        F.min("day").alias("day"), F.max("until").alias("until"), F.min_by("type_id", "day").alias("type_id")
    )
    return found.select(
        "nvdbId", F.col("attr_id").cast("bigint").alias("attr_id"), F.date_from_unix_date("day").alias("fra"),
        F.when(F.col("until") < OPEN, F.date_from_unix_date("until")).alias("til"), "verdi", "type_id",
    )
