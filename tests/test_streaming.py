"""Jobs over arriving rows end equal to their batch counterparts, whatever the order, stops and repeats."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from roadspark.operators import filters as flt
from roadspark.plans import arrivals, audit, changesets, features, network
from roadspark.session import read_landed
from roadspark.sources import pages as pg
from roadspark.streaming import current, pages
from roadspark.streaming.batches import read_batches, write_batch


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def _arrive(spark, source, folder, table, slot):
    """Write a table as several files that land one after the other, in the order of ``slot``."""
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet")).withColumn("_slot", slot).cache()
    for k in range(rows.agg(F.max("_slot")).first()[0] + 1):
        rows.filter(F.col("_slot") == k).drop("_slot").coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        time.sleep(0.02)


@pytest.fixture(scope="module")
def shuffled(spark, odd_dir, tmp_path_factory):
    """Pages and requests that land in any order; copies of a page land together."""
    folder = str(tmp_path_factory.mktemp("landing"))
    for table in ("feature_pages", "segment_pages"):
        _arrive(spark, odd_dir, folder, table, F.pmod(F.xxhash64("run_id", "page_no"), F.lit(4)).cast("int"))
    _arrive(spark, odd_dir, folder, "change_requests", F.pmod(F.xxhash64("seq"), F.lit(3)).cast("int"))
    return folder


@pytest.mark.parametrize("job, batch_job", [
    (arrivals.feature_stream_ingest, features.scan_features),
    (arrivals.fetch_progress_stream, audit.fetched_totals),
    (arrivals.request_stream_violations, changesets.duplicate_object_violations),
    (arrivals.remove_stream_dedup, changesets.dedup_object_versions),
])
def test_streams_equal_batch_jobs(spark, odd_dir, shuffled, job, batch_job):
    want = batch_job(spark, odd_dir)
    for found in (job(spark, odd_dir), job(spark, shuffled, files_per_batch=1)):
        assert found.columns == want.columns
        assert _rows(found) == _rows(want)


def test_segment_stream_equals_filtered_scan(spark, odd_dir, shuffled):
    want = flt.apply(network.scan_segments(spark, odd_dir), flt.not_test_road(), flt.drivable())
    assert _rows(arrivals.segment_stream_extract(spark, shuffled, files_per_batch=2)) == _rows(want)


def test_repeated_batches_and_released_pages(spark, odd_dir, tmp_path):
    """Each batch is run twice, as after a stop; the last pages come first and wait."""
    state, landing = str(tmp_path), read_landed(spark, odd_dir, "feature_pages")
    middle = landing.agg(F.percentile_approx("page_no", 0.5)).first()[0]
    parts = [landing.filter(F.col("page_no") > middle), landing.filter(F.col("page_no") <= middle)]
    for number, part in enumerate(parts):
        for _ in range(2):
            pages.add_pages(part, landing, state, number, pages.feature_scan_records)
    records = read_batches(spark, f"{state}/records")
    assert records.filter("b = 0").count() == 0  # no page may be released before those ahead of it
    assert _rows(records.select(*pg.SCAN_COLUMNS)) == _rows(features.scan_features(spark, odd_dir))


def test_repeated_job_adds_what_is_new(spark, odd_dir, tmp_path):
    state, landing = str(tmp_path), read_landed(spark, odd_dir, "feature_pages")
    middle = landing.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early = landing.filter(F.col("fetched_at") <= middle)
    write_batch(landing.select("run_id"), f"{state}/records", 0)  # left by a run that stopped half-way
    assert [pages.add_new_pages(x, state) for x in (early, early, landing, landing)] == [0, -1, 1, -1]
    want = _rows(features.scan_features(spark, odd_dir))
    assert _rows(read_batches(spark, f"{state}/records").select(*pg.SCAN_COLUMNS)) == want
    assert _rows(arrivals.feature_ingest_resumable(spark, odd_dir)) == want


def test_upsert_does_not_depend_on_order_or_repeats(spark, odd_dir, tmp_path):
    records = current.record_batch(pg.feature_records(read_landed(spark, odd_dir, "feature_pages"), ("id", "metadata")))
    parts = [records.filter(F.pmod("position", F.lit(3)) == k) for k in range(3)]
    for i, order in enumerate(((0, 1, 2), (2, 1, 0, 0))):
        for number, k in enumerate(order):
            current.upsert_current(parts[k], str(tmp_path / str(i)), number)
    tables = [_rows(current.current_table(spark, str(tmp_path / str(i)))) for i in range(2)]
    assert tables[0] == tables[1] == _rows(arrivals.feature_current_upsert(spark, odd_dir))
    latest = {r.id: (r.versjon, r.type_id) for r in features.latest_versions(spark, odd_dir).collect()}
    assert {r[0]: (r[2], r[1]) for r in tables[0]} == latest
