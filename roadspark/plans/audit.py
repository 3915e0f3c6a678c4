"""Audits of extract runs: running fetched totals, run outcomes, link chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators.running import chain_positions, running_sum
from roadspark.session import read_landed, spread
from roadspark.sources import pages as pg


def fetched_totals_of(pages: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Per run, pages 1 up to the first terminal page (or before a missing one),
    with the running total of ``returnert`` (null as 0)."""
    cutoffs = pg.run_cutoffs(pages) if cutoffs is None else cutoffs
    upto = pages.join(cutoffs.select("run_id", "cutoff"), "run_id").filter(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("cutoff"))
    )
    rows = upto.select("run_id", "page_no", "returnert")
    return running_sum(rows, "run_id", "page_no", "returnert", "total")


def fetched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of records returned per extract run, page by page."""
    pages = pg.materialised_pages(spread(read_landed(spark, data_dir, "feature_pages")))
    return fetched_totals_of(pages)


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: pages landed and kept, records kept and reported, how it ended."""
    raw = spread(read_landed(spark, data_dir, "feature_pages"))
    pages = pg.materialised_pages(raw)
    cut = pg.run_cutoffs(pages)
    landed = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_landed"), F.min("type_id").alias("type_id"))
    kept = (
        pages.join(cut.select("run_id", "cutoff"), "run_id")
        .filter(F.col("page_no") < F.col("cutoff"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("pages_accepted"), F.sum("n_records").alias("records_accepted"))
    )
    returned = (
        pages.join(cut.select("run_id", "cutoff"), "run_id")
        .filter((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("cutoff")))
        .groupBy("run_id")
        .agg(F.sum(F.coalesce(F.col("returnert"), F.lit(0))).alias("total_returned"))
    )
    gap_first = F.col("first_missing") <= F.col("max_page")
    gap_first &= F.col("stop_page").isNull() | (F.col("first_missing") < F.col("stop_page"))
    reason = F.when(gap_first, F.lit(pg.MISSING_PAGE)).otherwise(F.col("stop_page_reason"))
    out = (
        cut.join(landed, "run_id")
        .join(kept, "run_id", "left")
        .join(returned, "run_id", "left")
        .select(
            "run_id",
            "type_id",
            "rows_landed",
            F.col("pages_landed").cast("bigint").alias("pages_landed"),
            F.coalesce("pages_accepted", F.lit(0)).cast("bigint").alias("pages_accepted"),
            F.coalesce("records_accepted", F.lit(0)).cast("bigint").alias("records_accepted"),
            F.coalesce("total_returned", F.lit(0)).cast("bigint").alias("total_returned"),
            reason.alias("stop_reason"),
        )
    )
    return out.withColumn("complete", F.coalesce(F.col("stop_reason").isin(*pg.COMPLETE_REASONS), F.lit(False)))


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's position along its run's chain of next links from page 1."""
    pages = pg.materialised_pages(spread(read_landed(spark, data_dir, "feature_pages")))
    linked = pages.filter(
        F.col("is_object") & F.col("href").isNotNull() & (F.col("href") != "") & (F.col("href") != F.col("request_url"))
    ).select("run_id", "page_no", "href")
    targets = pages.groupBy("run_id", "request_url").agg(F.min("page_no").alias("next"))
    succ = linked.join(targets, (linked["run_id"] == targets["run_id"]) & (linked["href"] == targets["request_url"])).select(
        linked["run_id"], F.col("page_no").alias("node"), "next"
    )
    heads = pages.filter(F.col("page_no") == 1).select("run_id", F.col("page_no").alias("node"))
    pos = chain_positions(heads, succ, "run_id")
    out = pages.select("run_id", "page_no").join(
        pos.select("run_id", F.col("node").alias("page_no"), F.col("position").cast("int").alias("chain_position")),
        ["run_id", "page_no"],
        "left",
    )
    return out.withColumn("in_order", F.coalesce(F.col("chain_position") == F.col("page_no"), F.lit(False)))


# Reference SQL (DuckDB) used by the tests.
FETCHED_TOTALS_SQL = pg.accepted_pages_sql("feature_pages") + """
select s.run_id, s.page_no, s.returnert,
       cast(sum(coalesce(s.returnert, 0)) over (partition by s.run_id order by s.page_no) as bigint) as total
from stop s join cut c using (run_id)
where s.page_no >= 1 and s.page_no <= c.cutoff"""

FETCH_AUDIT_SQL = pg.accepted_pages_sql("feature_pages") + """
, runs as (
  select s.run_id,
         count(*) as pages_landed,
         max(s.page_no) as max_page,
         min(case when s.stop_reason is not null then s.page_no end) as stop_page,
         case when coalesce(min(case when s.page_no >= 1 then s.page_no end), 2) > 1 then 1
              else max(g.gap) end as first_missing
  from stop s left join gaps g using (run_id)
  group by s.run_id
), landed_rows as (
  select run_id, count(*) as rows_landed, min(type_id) as type_id from feature_pages group by run_id
), kept as (
  select s.run_id,
         count(*) filter (where s.page_no < c.cutoff) as pages_accepted,
         coalesce(sum(coalesce(s.returnert, 0)) filter (where s.page_no >= 1 and s.page_no <= c.cutoff), 0) as total_returned
  from stop s join cut c using (run_id)
  group by s.run_id
), recs as (
  select run_id, count(*) as records_accepted from records group by run_id
), audit as (
  select r.run_id, l.type_id, l.rows_landed, r.pages_landed, k.pages_accepted,
         coalesce(x.records_accepted, 0) as records_accepted, k.total_returned,
         case when r.first_missing <= r.max_page and (r.stop_page is null or r.first_missing < r.stop_page)
              then 'missing_page'
              else (select s.stop_reason from stop s where s.run_id = r.run_id and s.page_no = r.stop_page) end
           as stop_reason
  from runs r join landed_rows l using (run_id) join kept k using (run_id) left join recs x using (run_id)
)
select run_id, type_id, rows_landed, pages_landed, pages_accepted, records_accepted, total_returned, stop_reason,
       coalesce(stop_reason in ('no_records', 'no_next', 'self_link'), false) as complete
from audit"""
