"""Repeat rules over change requests that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspark.operators import changesets as cs
from roadspark.streaming.batches import read_batches, run_stream, write_batch


def violations_stream(stream: DataFrame, state: str, once: bool = True) -> StreamingQuery:
    """Collect close and restore requests for ``current_violations``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = batch.filter(F.col("operation").isin(cs.LUKK.name, cs.GJENOPPRETT.name))
        write_batch(asked.select("seq", "operation", "typeId", "nvdbId", "versjon"), f"{state}/requests", batch_id)

    return run_stream(stream, state, handle, once)


def current_violations(spark: SparkSession, state: str) -> DataFrame:
    """Requests that repeat a feature, by all requests so far.

    A request flagged earlier is no longer listed once one with a lower seq
    has arrived for its feature.
    """
    return cs.duplicate_object_violations(read_batches(spark, f"{state}/requests"))


def removals_stream(stream: DataFrame, state: str, once: bool = True) -> StreamingQuery:
    """Keep the first remove request per feature version of every micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(cs.dedup_object_versions(batch).withColumn("operation", F.lit(cs.FJERN.name)), f"{state}/removals", batch_id)

    return run_stream(stream, state, handle, once)


def current_removals(spark: SparkSession, state: str) -> DataFrame:
    """The remove request with the lowest seq per feature version, by all requests so far."""
    return cs.dedup_object_versions(read_batches(spark, f"{state}/removals"))
