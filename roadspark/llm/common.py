"""Helpers that the text operators share."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspark.session import cut_lineage, work_dir

# Words are runs of characters other than the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.array_remove(F.split(text, SPACE), "")


# Folders that ``stored`` has written in this process, oldest first, and the thread that wrote each.
written: dict[str, int] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for tables that carry texts: Parquet is compressed and lets later
    steps read single columns, which a checkpoint does not.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    written[path] = threading.get_ident()
    return df.sparkSession.read.parquet(path)


def discard(spark: SparkSession, paths: Sequence[str]) -> None:
    """Delete folders that ``stored`` has written in this process; others are left alone."""
    for path in [p for p in paths if p in written]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del written[path]


def numbered(docs: DataFrame, name: str, **more: Column) -> DataFrame:
    """``docs`` stored with a row number: ``n``, ``row`` (all columns), and ``more``.

    Row numbers stay the same however often the stored table is read, so
    steps can meet again on them even where ids are null or repeat. The
    columns of ``docs`` lie in one struct and can't clash with others.
    """
    columns = [v.alias(k) for k, v in more.items()]
    return stored(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row"), *columns), name)


def prefix_sums(df: DataFrame, size: str, order: Sequence[str], key: str | None = None) -> DataFrame:
    """Add ``start`` (sum of ``size`` over earlier rows) and ``rank`` (their number).

    Rows are ordered by ``order`` within each ``key`` (null is a key), or over
    the whole table without one. They are range-partitioned, each partition is
    summed, and its total shifts the partitions after it, so neither the table
    nor a large key is ever sorted in one task. Rows equal in ``order`` keep
    an arbitrary but fixed order.
    """
    keys = [key] if key else []
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = cut_lineage(
        tied.repartitionByRange(*keys, *order, "_tie").withColumn("_part", F.spark_partition_id())
    )
    totals = placed.groupBy(*keys, "_part").agg(F.sum(size).alias("_sum"), F.count("*").alias("_count"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias("_key") for k in keys],
        F.col("_part").alias("_at"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum0"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_count0"),
    )
    same = F.col("_part") == F.col("_at")
    if key:
        same &= F.col(key).eqNullSafe(F.col("_key"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order, "_tie")
    return (
        placed.withColumn("_upto", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(inside))
        .join(offsets, same)
        .withColumn("start", F.col("_sum0") + F.col("_upto") - F.col(size))
        .withColumn("rank", F.col("_count0") + F.col("_row") - 1)
        .drop("_tie", "_part", "_at", "_key", "_sum0", "_count0", "_upto", "_row")
    )


def bounded_groups(rows: DataFrame, keys: Sequence[str], item: str, most: int) -> DataFrame:
    """Deal the rows of each key so that every two of them meet in a group of bounded size.

    A key with up to ``most`` rows is one group. The rows of a larger one are
    dealt to parts by ``item``, and each two parts form a group of about
    2 * ``most`` rows. Adds ``members`` (rows of the key) and the group's
    ``low`` and ``high`` part; keys and these two tell groups apart.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / most)
    return (
        rows.join(counts, list(keys))
        .withColumn("_part", F.pmod(F.xxhash64(item), parts))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("_part", "_other"))
        .withColumn("high", F.greatest("_part", "_other"))
        .drop("_part", "_other")
    )


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task derives from one batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
