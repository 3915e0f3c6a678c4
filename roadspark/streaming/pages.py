"""Records and running totals of extract runs, kept up to date as pages land.

A page counts once all pages before it in its run are known and none of them
ends the run. For each run, the state holds a *frontier*: the next page it
waits for and the total so far. Pages that land ahead of it wait as a few
numbers and the place of their row in the landing, so a batch costs as much as
its own pages and those it releases, however long a run is.

Landed files must stay in place until their pages are released.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspark.operators import filters as flt
from roadspark.operators import segments as seg
from roadspark.operators.running import running_sum
from roadspark.schemas import SCAN_PARTS, SEGMENT_PAGE_SCHEMA, feature_record_schema
from roadspark.session import broadcast_if_small, cut_lineage, with_row_identity
from roadspark.sources import pages as pg
from roadspark.streaming.batches import BATCH, read_batches, run_stream, write_batch

PAGE_KEYS = ["run_id", "page_no", "fetched_at"]


def release_pages(batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Move the frontiers of the runs in ``batch`` and return the pages that they pass.

    ``batch`` holds landed rows with their identity. Pages come back once over
    all batches, with ``returnert``, the running ``total``, ``accepted`` (false
    for the page that ends the run), the identity of their row and the batch
    ``b`` that it landed in. A copy that lands after its page was released is
    passed over.
    """
    spark = batch.sparkSession
    rows = cut_lineage(pg.page_rows(batch).withColumn(BATCH, F.lit(batch_id)))
    runs = broadcast_if_small(rows.select("run_id").distinct())
    waiting = read_batches(spark, f"{state}/waiting", batch_id)
    if waiting is not None:
        rows = rows.unionByName(waiting.join(runs, "run_id", "left_semi"))
    pages = pg.distinct_pages_of_rows(rows)
    frontiers = read_batches(spark, f"{state}/frontiers", batch_id)
    if frontiers is None:
        pages = pages.withColumns({"next": F.lit(1), "before": F.lit(0).cast("long"), "ended": F.lit(False)})
    else:
        last = frontiers.join(runs, "run_id", "left_semi").groupBy("run_id").agg(
            F.max_by(F.struct("next", "total", "ended"), BATCH).alias("last")
        )
        pages = pages.join(last, "run_id", "left").select(
            *pages.columns, F.coalesce("last.next", F.lit(1)).alias("next"),
            F.coalesce("last.total", F.lit(0).cast("long")).alias("before"), F.coalesce("last.ended", F.lit(False)).alias("ended"),
        )
    # Pages are numbered from the frontier, so that the run seems to begin there.
    ahead = cut_lineage(
        pages.filter(~F.col("ended") & (F.col("page_no") >= F.col("next"))).drop("ended")
        .withColumn("page_no", F.col("page_no") - F.col("next") + 1)
    )
    cut = pg.run_cutoffs(ahead).select("run_id", "cutoff", F.col("stop_page").eqNullSafe(F.col("cutoff")).alias("ended"))
    placed = ahead.join(cut, "run_id")
    passed = running_sum(placed.filter(F.col("page_no") <= F.col("cutoff")), "run_id", "page_no", "returnert", "total")
    passed = cut_lineage(passed.withColumn("total", F.col("total") + F.col("before")))
    moved = passed.groupBy("run_id").agg(
        (F.max("next") + F.max("cutoff") - 1).alias("next"), F.max("total").alias("total"), F.max("ended").alias("ended")
    )
    write_batch(moved, f"{state}/frontiers", batch_id)
    number = (F.col("page_no") + F.col("next") - 1).alias("page_no")
    later = placed.filter((F.col("page_no") > F.col("cutoff")) & ~F.col("ended") & (F.col(BATCH) == batch_id))
    kept = [c for c in rows.columns if c not in ("run_id", "page_no", BATCH)]
    write_batch(later.select("run_id", number, *kept), f"{state}/waiting", batch_id)
    accepted = (F.col("page_no") < F.col("cutoff")).alias("accepted")
    return passed.select("run_id", number, "returnert", "total", accepted, *pg.ROW_ID, BATCH)


def _landed_in(landing: DataFrame, pages: DataFrame) -> DataFrame:
    """The landed rows of ``pages``. Only the files that hold them are read."""
    files = [r[0] for r in pages.select("_file").distinct().collect()]
    return landing.filter(F.col("_file").isin(files)).join(broadcast_if_small(pages.select(*pg.ROW_ID)), pg.ROW_ID, "left_semi")


def add_pages(
    batch: DataFrame, landing: DataFrame, state: str, batch_id: int, records_of: Callable[[DataFrame], DataFrame]
) -> None:
    """Write the records of the pages that ``batch`` releases to the table ``records``.

    ``landing`` has all landed rows, from which pages of earlier batches are
    read. ``records_of`` turns accepted landed rows into records.
    """
    released = cut_lineage(release_pages(batch, state, batch_id).filter("accepted"))
    own = broadcast_if_small(released.filter(F.col(BATCH) == batch_id).select(*pg.ROW_ID))
    bodies = batch.join(own, pg.ROW_ID, "left_semi")
    earlier = released.filter(F.col(BATCH) < batch_id)
    if not earlier.isEmpty():
        bodies = bodies.unionByName(_landed_in(landing, earlier))
    write_batch(records_of(bodies), f"{state}/records", batch_id)


def feature_scan_records(bodies: DataFrame) -> DataFrame:
    """Scan columns of the feature records on accepted pages."""
    records = pg.page_records(bodies, feature_record_schema(SCAN_PARTS))
    return records.select(*pg.scan_columns(records))


def drivable_segments(bodies: DataFrame) -> DataFrame:
    """Scan columns of the drivable, non-test segments on accepted pages."""
    records = pg.page_records(bodies, SEGMENT_PAGE_SCHEMA["objekter"].dataType.elementType)
    return flt.apply(seg.scan_segments(records), flt.not_test_road(), flt.drivable())


def records_stream(
    stream: DataFrame, landing: DataFrame, state: str, records_of: Callable[[DataFrame], DataFrame], once: bool = True
) -> StreamingQuery:
    """Turn landing pages into records. ``stream`` and ``landing`` read the same files."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_pages(batch, landing, state, batch_id, records_of)

    return run_stream(with_row_identity(stream), state, handle, once)


def totals_stream(stream: DataFrame, state: str, once: bool = True) -> StreamingQuery:
    """Keep the running total of fetched records of each run, page by page."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        passed = release_pages(batch, state, batch_id)
        write_batch(passed.select("run_id", "page_no", "returnert", "total"), f"{state}/totals", batch_id)

    return run_stream(with_row_identity(stream), state, handle, once)


def add_new_pages(landing: DataFrame, state: str, records_of: Callable[[DataFrame], DataFrame] = feature_scan_records) -> int:
    """Add the rows of ``landing`` that no earlier call has seen, for jobs that a scheduler repeats.

    ``landing`` has the identity of its rows. New rows are found on their keys,
    and only the files that hold them are read. Returns the batch id, or -1 if
    nothing was new. A call that stopped half-way is made good by the next.
    """
    spark = landing.sparkSession
    done = read_batches(spark, f"{state}/commits")
    batch_id = 0 if done is None else done.agg(F.max(BATCH)).first()[0] + 1
    new = landing.select(*PAGE_KEYS, *pg.ROW_ID)
    seen = read_batches(spark, f"{state}/seen", batch_id)
    if seen is not None:
        new = new.join(seen, PAGE_KEYS, "left_anti")
    new = cut_lineage(new)
    if new.isEmpty():
        return -1
    add_pages(_landed_in(landing, new), landing, state, batch_id, records_of)
    write_batch(new.select(*PAGE_KEYS).distinct(), f"{state}/seen", batch_id)
    write_batch(spark.range(1), f"{state}/commits", batch_id)  # last: the batch is complete
    return batch_id
