"""Jobs over pages and requests as they land.

Each reads a table as a stream, ends when all landed files are processed, and
returns the table that it keeps. Called again with the same ``state``, it goes
on with the files that have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadspark.operators.segments import SCAN_COLUMNS as SEGMENT_COLUMNS
from roadspark.session import read_landed, spread, stream_table, work_dir
from roadspark.sources import pages as pg
from roadspark.streaming import current, pages, requests
from roadspark.streaming.batches import read_batches


def feature_stream_ingest(
    spark: SparkSession, data_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Feature records of accepted pages, written as soon as their page is known to be accepted."""
    state = state or work_dir(spark, "feature_stream_ingest")
    stream = stream_table(spark, data_dir, "feature_pages", files_per_batch)
    landing = read_landed(spark, data_dir, "feature_pages")
    pages.records_stream(stream, landing, state, pages.feature_scan_records).awaitTermination()
    return read_batches(spark, f"{state}/records").select(*pg.SCAN_COLUMNS)


def segment_stream_extract(
    spark: SparkSession, data_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Drivable, non-test road segments from landing network pages."""
    state = state or work_dir(spark, "segment_stream_extract")
    stream = stream_table(spark, data_dir, "segment_pages", files_per_batch)
    landing = read_landed(spark, data_dir, "segment_pages")
    pages.records_stream(stream, landing, state, pages.drivable_segments).awaitTermination()
    return read_batches(spark, f"{state}/records").select(*SEGMENT_COLUMNS)


def fetch_progress_stream(
    spark: SparkSession, data_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running total of fetched records per run, for watching extracts while they run."""
    state = state or work_dir(spark, "fetch_progress_stream")
    stream = stream_table(spark, data_dir, "feature_pages", files_per_batch)
    pages.totals_stream(stream, state).awaitTermination()
    return read_batches(spark, f"{state}/totals").select("run_id", "page_no", "returnert", "total")


def request_stream_violations(
    spark: SparkSession, data_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Close and restore requests that repeat a feature, whatever the order of arrival."""
    state = state or work_dir(spark, "request_stream_violations")
    requests.violations_stream(stream_table(spark, data_dir, "change_requests", files_per_batch), state).awaitTermination()
    return requests.current_violations(spark, state)


def remove_stream_dedup(
    spark: SparkSession, data_dir: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The first remove request per feature version, whatever the order of arrival."""
    state = state or work_dir(spark, "remove_stream_dedup")
    requests.removals_stream(stream_table(spark, data_dir, "change_requests", files_per_batch), state).awaitTermination()
    return requests.current_removals(spark, state)


def feature_ingest_resumable(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Feature records of accepted pages, for a scheduler that repeats the job; each run adds what is new."""
    state = state or work_dir(spark, "feature_ingest_resumable")
    pages.add_new_pages(read_landed(spark, data_dir, "feature_pages"), state)
    return read_batches(spark, f"{state}/records").select(*pg.SCAN_COLUMNS)


def feature_current_upsert(
    spark: SparkSession, data_dir: str, state: str | None = None, batch_id: int = 0
) -> DataFrame:
    """One row per feature with its newest state, after the landed records are merged in."""
    state = state or work_dir(spark, "feature_current_upsert")
    records = pg.feature_records(spread(read_landed(spark, data_dir, "feature_pages")), ("id", "metadata"))
    current.upsert_current(current.record_batch(records), state, batch_id)
    return current.current_table(spark, state)
