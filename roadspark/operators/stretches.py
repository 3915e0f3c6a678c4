"""Stretches of road: ranges ``fra`` to ``til`` on link sequences, which run from 0 to 1.

Stretches of a group are merged by a window over the group in order of their
start; a stretch that begins beyond all ends before it opens a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Link sequences are cut into so many cells, in which overlapping stretches meet.
CELLS = 64


def _reached(groups: Sequence[str]) -> Column:
    """The farthest end of the stretches before this one; null for the first."""
    before = Window.partitionBy(*groups).orderBy("fra", "til").rowsBetween(Window.unboundedPreceding, -1)
    return F.max("til").over(before)


def merged_stretches(stretches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Stretches of each group, with those that overlap or touch made one."""
    opens = F.coalesce(F.col("fra") > _reached(groups), F.lit(True)).cast("int")
    number = F.sum("_opens").over(Window.partitionBy(*groups).orderBy("fra", "til").rowsBetween(Window.unboundedPreceding, 0))
    numbered = stretches.select(*groups, "fra", "til", opens.alias("_opens")).withColumn("_island", number)
    return numbered.groupBy(*groups, "_island").agg(F.min("fra").alias("fra"), F.max("til").alias("til")).drop("_island")


def shared_stretches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The ranges that a stretch of ``left`` and one of ``right`` share on the same ``key``.

    Other columns must have different names. Stretches meet in the cells that
    they touch, and a pair counts in the cell in which its shared range begins,
    so far-apart stretches of a long link sequence are never compared.
    """
    cell = lambda position: F.floor(position * CELLS).cast("int")
    spread = lambda df: df.withColumn("_cell", F.explode(F.sequence(cell(F.col("fra")), cell(F.col("til")))))
    a, b = spread(left).alias("a"), spread(right).alias("b")
    fra, til = F.greatest("a.fra", "b.fra"), F.least("a.til", "b.til")
    both = (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a._cell") == F.col("b._cell"))
    others = [f"{side}.{c}" for side, df in (("a", left), ("b", right)) for c in df.columns if c not in (key, "fra", "til")]
    return a.join(b, both & (fra < til) & (F.col("a._cell") == cell(fra))).select(
        *others, F.col(f"a.{key}").alias(key), fra.alias("fra"), til.alias("til")
    )


def open_stretches(ranges: DataFrame, covered: DataFrame, key: str) -> DataFrame:
    """The parts of ``ranges`` that no stretch of ``covered`` with the same ``key`` covers.

    ``ranges`` has one row per ``key`` with its ``start`` and ``end``;
    ``covered`` holds stretches within them.
    """
    # An empty stretch at the end of each range closes the last gap.
    ends = ranges.select(key, F.col("end").alias("fra"), F.col("end").alias("til"))
    reached = covered.select(key, "fra", "til").unionByName(ends).withColumn("_reached", _reached([key]))
    gaps = reached.join(ranges, key).withColumn("_from", F.coalesce("_reached", "start"))
    return gaps.filter(F.col("fra") > F.col("_from")).select(
        *ranges.columns, F.col("_from").alias("fra"), F.col("fra").alias("til")
    )
