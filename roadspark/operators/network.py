"""Features placed on road-network segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(\d+(?:\.\d*)?(?:[eE][+-]?\d+)?)"
# '0.2-0.35@1234' is a stretch of link sequence 1234, '0.2@1234' a point on it.
PLACEMENT = rf"^{_NUMBER}(?:-{_NUMBER})?@(\d+)$"


def placements(items: Column) -> Column:
    """(placement, a, b, k) of a record's placements: index, start, end (null for a point) and link sequence.

    Elements that aren't objects, or whose short form is neither a stretch nor
    a point, are left out.
    """

    def parsed(item: Column, index: Column) -> Column:
        text = F.try_variant_get(item, "$.kortform", "string")
        part = lambda i, kind: F.regexp_extract(text, PLACEMENT, i).try_cast(kind)
        return F.struct(
            index.alias("placement"), part(1, "double").alias("a"), part(2, "double").alias("b"),
            part(3, "bigint").alias("k"),
        )

    return F.filter(F.transform(items, parsed), lambda p: p["k"].isNotNull() & (p["b"].isNull() | (p["a"] < p["b"])))


def covered_segments(features: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per placement and segment that it touches, with the shared range and its length.

    ``features`` holds id, type_id and ``placements``; ``segments`` id,
    veglenkesekvensid, startposisjon, sluttposisjon and lengde. A stretch
    must share more than one point with the segment. A point may lie on its ends.
    """
    placed = features.select(F.col("id").alias("nvdbId"), "type_id", F.inline("placements"))
    start, end = F.col("startposisjon"), F.col("sluttposisjon")
    low, high = F.greatest("a", start), F.least(F.coalesce("b", "a"), end)
    point = F.col("b").isNull()
    meets = F.when(point, F.col("a").between(start, end)).otherwise(low < high)
    both = placed.join(
        segments.withColumnRenamed("id", "segment_id"), (F.col("k") == F.col("veglenkesekvensid")) & meets
    )
    share = F.col("lengde") * (high - low) / F.nullif(end - start, F.lit(0.0))
    return both.select(
        "nvdbId", "type_id", "placement", "segment_id", low.alias("fra"), high.alias("til"),
        F.when(point, 0.0).otherwise(share).alias("covered"),
    )
