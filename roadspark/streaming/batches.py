"""State tables with one partition for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "b"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of one batch; a repeated batch replaces what it wrote before it stopped."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows of all batches, or of those before one, with their batch id ``b``; None if there are none yet."""
    try:
        rows = spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows if before is None else rows.filter(F.col(BATCH) < before)


def run_stream(stream: DataFrame, state: str, handle: Callable[[DataFrame, int], None], once: bool = True) -> StreamingQuery:
    """Start a query that gives every micro-batch to ``handle``.

    With ``once`` it ends when all data that had landed by its start are
    processed; otherwise it goes on for as long as the session lives.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/progress")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
