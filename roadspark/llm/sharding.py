"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import prefix_sums, text_of
from roadspark.session import cut_lineage, read_table


def assign_shards(docs: DataFrame, size: Column, order: list[str], shards: int = 40) -> DataFrame:
    """Cut ``docs`` into ``shards`` contiguous runs of nearly equal total ``size``.

    Every row gets the sum of the sizes before it, built from per-partition
    totals. The sum of all sizes is cut at equal targets, and a row belongs to
    the shard in which its middle byte falls, so a shard misses its target by
    at most half of its first and half of its last row.

    Returns the columns of ``docs`` with ``size``, ``shard`` (from 0) and
    ``slot`` (position in the shard, gapless from 0); a column of ``docs``
    with one of these names is replaced. Null sizes count as 0, and if all
    sizes are 0 every row goes to shard 0. Rows with a null or repeated order
    key are placed like any other. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
    )
    placed = cut_lineage(prefix_sums(rows, "size", [f"order{i}" for i in range(len(order))]))
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = 2 * F.col("start") + F.col("size")
    cut = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * total))).cast("int"))
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return cut.join(first, "shard").select(*kept, "size", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, in order of id.

    A document weighs its UTF-8 bytes and 16 more for its other fields.
    """
    text = text_of("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).alias("bytes"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return assign_shards(docs, F.col("bytes"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
