"""Current state of features, kept by merging batches of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators.versions import merge_current
from roadspark.streaming.batches import read_batches, write_batch

VALUE_COLUMNS = ["type_id", "versjon", "startdato", "sluttdato", "sist_modifisert"]


def record_batch(records: DataFrame) -> DataFrame:
    """Merge input from parsed feature records (with their page's fetched_at)."""
    return records.select(
        F.col("rec.id").alias("nvdbId"),
        F.col("rec.metadata.type.id").alias("type_id"),
        F.col("rec.metadata.versjon").alias("versjon"),
        F.col("rec.metadata.startdato").alias("startdato"),
        F.col("rec.metadata.sluttdato").alias("sluttdato"),
        F.col("rec.metadata.sist_modifisert").alias("sist_modifisert"),
        "fetched_at",
        "run_id",
        "page_no",
        "position",
    )


def upsert_current(batch: DataFrame, state: str, batch_id: int) -> None:
    """Merge one batch of records into the current-state table under ``state``.

    Per feature id the highest version wins (null lowest), then the latest
    fetched_at, then the greatest (run_id, page_no, position). Of each batch,
    only the winners are stored. The order is total, so merging a batch again,
    under its own id or another, changes nothing.
    """
    write_batch(merge_current(None, batch, VALUE_COLUMNS), f"{state}/current", batch_id)


def current_table(spark: SparkSession, state: str) -> DataFrame:
    """The current table: nvdbId, type_id, versjon, startdato, sluttdato, sist_modifisert."""
    won = merge_current(None, read_batches(spark, f"{state}/current"), VALUE_COLUMNS)
    return won.select("nvdbId", *VALUE_COLUMNS)
