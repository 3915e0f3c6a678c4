"""Landed response pages: copies, stop reasons, acceptance and record scans.

A run is one request chain of the service, landed as one row per page
(``run_id``, ``page_no``, ``request_url``, ``fetched_at``, ``body``). Rows with
the same ``(run_id, page_no)`` are one page; the copy fetched first counts.
A page is *terminal* when its body is not a JSON object, it reports no
records, or it has no next link or a link to itself. A run keeps its pages
before the first terminal or missing page number.

Plan shape, chosen for very large landings:

* Page-level work uses a light parse of the paging metadata only
  (``PAGE_META_SCHEMA``); bodies are never shuffled for it. The per-page
  table is about a thousandth of the landed bytes and is materialised once in
  the shared checkpoint folder.
* Per-run cut-offs come from partial aggregates and one anti-join on
  ``(run_id, page_no)``, so a run holding a large share of all pages does not
  land in one task.
* Records are read from the landed rows after a size-checked broadcast join
  with the per-run cut-offs, in one pass. A page landed more than once keeps
  the copy fetched first; when the landed rows carry their file path and row
  index (``session.read_landed``) that copy is picked by position, otherwise
  only the repeated pages are shuffled to keep one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspark.functions.variants import typed
from roadspark.schemas import (
    JSON_OPTIONS,
    PAGE_META_SCHEMA,
    SCAN_PARTS,
    SEGMENT_PAGE_SCHEMA,
    feature_record_schema,
    page_schema,
)
from roadspark.session import BROADCAST_MAX_BYTES, broadcast_if_small, cut_lineage

# Stop reasons of a terminal page, in the order they are tested.
NO_BODY, NO_RECORDS, NO_NEXT, SELF_LINK = "no_body", "no_records", "no_next", "self_link"
MISSING_PAGE = "missing_page"
COMPLETE_REASONS = (NO_RECORDS, NO_NEXT, SELF_LINK)

SCAN_COLUMNS = ["run_id", "page_no", "position", "id", "type_id", "versjon", "startdato", "sluttdato"]


# Physical identity of a landed row: its file and row position in the file
# (see ``session.read_landed``).
ROW_ID = ["_file", "_row"]


def has_row_identity(df: DataFrame) -> bool:
    """True when ``df`` carries the file path and row index of each landed row."""
    return all(c in df.columns for c in ROW_ID)


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when ``body`` is one well-formed JSON object."""
    trimmed = F.btrim(body, F.lit(" \t\r\n"))
    return (
        body.isNotNull()
        & parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )


def reread(body: Column, parsed: Column) -> Column:
    """``body`` as a variant, only where it did not fit the schema that ``parsed`` was read with.

    Null for text that is not a JSON object. A valid page may not fit, for
    instance when a list of records holds a scalar.
    """
    return F.when(
        parsed["_corrupt_record"].isNotNull() & F.btrim(body, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(body)
    )


def page_rows(raw: DataFrame) -> DataFrame:
    """Paging metadata of every landed row, without decoding the records.

    Columns: run_id, page_no, fetched_at, request_url, [type_id,] is_object,
    returnert, href, n_records.
    """
    parsed = F.from_json("body", PAGE_META_SCHEMA, JSON_OPTIONS)
    extra = [c for c in ("type_id", *ROW_ID) if c in raw.columns]
    p = raw.select("run_id", "page_no", "fetched_at", "request_url", *extra, "body", parsed.alias("_p"))
    p = p.withColumn("_v", reread(F.col("body"), F.col("_p")))
    again = F.col("_v").isNotNull()
    obj = is_json_object(F.col("body"), F.col("_p")) | again
    meta = F.col("_p.metadata")
    records = F.when(again, F.size(F.try_variant_get("_v", "$.objekter", "array<variant>"))).otherwise(F.size("_p.objekter"))
    return p.select(
        "run_id",
        "page_no",
        "fetched_at",
        "request_url",
        *extra,
        obj.alias("is_object"),
        F.when(again, F.try_variant_get("_v", "$.metadata.returnert", "int"))
        .when(obj, F.try_variant_get(meta["returnert"], "$", "int")).alias("returnert"),
        F.when(again, F.try_variant_get("_v", "$.metadata.neste.href", "string"))
        .when(obj, F.try_variant_get(meta["neste"]["href"], "$", "string")).alias("href"),
        F.when(obj, F.coalesce(records, F.lit(0))).otherwise(0).alias("n_records"),
    )


def stop_reason(is_object: Column, returnert: Column, href: Column, request_url: Column) -> Column:
    """Why a page ends its run, or null when the run goes on after it."""
    return (
        F.when(~is_object, F.lit(NO_BODY))
        .when(F.coalesce(returnert, F.lit(0)) == 0, F.lit(NO_RECORDS))
        .when(href.isNull() | (href == ""), F.lit(NO_NEXT))
        .when(href == request_url, F.lit(SELF_LINK))
    )


def distinct_pages(raw: DataFrame) -> DataFrame:
    """One row per ``(run_id, page_no)``: the earliest copy and its stop reason.

    Columns: run_id, page_no, fetched_at, request_url, [type_id,] is_object,
    returnert, href, n_records, stop_reason, copies. Shuffles only the
    metadata rows, by page key.
    """
    return distinct_pages_of_rows(page_rows(raw))


def distinct_pages_of_rows(rows: DataFrame) -> DataFrame:
    """``distinct_pages`` from already extracted ``page_rows``."""
    value_cols = [c for c in rows.columns if c not in ("run_id", "page_no")]
    order = F.struct("fetched_at", *[c for c in ROW_ID if c in rows.columns])
    first = F.min_by(F.struct(*value_cols), order)
    pages = rows.groupBy("run_id", "page_no").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    pages = pages.select("run_id", "page_no", *[F.col("_f")[c].alias(c) for c in value_cols], "copies")
    return pages.withColumn(
        "stop_reason",
        stop_reason(F.col("is_object"), F.col("returnert"), F.col("href"), F.col("request_url")),
    )


def run_cutoffs(pages: DataFrame) -> DataFrame:
    """Per run: the first terminal page, the first missing page number and the cut-off.

    Columns: run_id, pages_landed, max_page, stop_page, stop_page_reason,
    first_missing, cutoff. Pages ``1 .. cutoff-1`` are accepted.
    """
    numbered = pages.filter(F.col("page_no") >= 1)
    present = numbered.select("run_id", "page_no")
    after_gap = (
        present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
        .join(present, ["run_id", "page_no"], "left_anti")
        .groupBy("run_id")
        .agg(F.min("page_no").alias("_gap"))
    )
    stop = F.when(F.col("stop_reason").isNotNull(), F.struct("page_no", "stop_reason"))
    per_run = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.min(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("_min"),
        F.max("page_no").alias("max_page"),
        F.min(stop).alias("_stop"),
    )
    first_missing = F.when(F.col("_min").isNull() | (F.col("_min") > 1), F.lit(1)).otherwise(F.col("_gap"))
    out = per_run.join(after_gap, "run_id", "left").select(
        "run_id",
        "pages_landed",
        "max_page",
        F.col("_stop.page_no").alias("stop_page"),
        F.col("_stop.stop_reason").alias("stop_page_reason"),
        first_missing.alias("first_missing"),
    )
    return out.withColumn("cutoff", F.least("stop_page", "first_missing"))


def accept_pages(pages: DataFrame, cutoffs: DataFrame | None = None) -> DataFrame:
    """Page acceptance: run_id, page_no, returnert, stop_reason, accepted."""
    cutoffs = run_cutoffs(pages) if cutoffs is None else cutoffs
    return pages.join(cutoffs.select("run_id", "cutoff"), "run_id").select(
        "run_id",
        "page_no",
        "returnert",
        "stop_reason",
        (F.col("page_no") < F.col("cutoff")).alias("accepted"),
    )


def materialised_pages(raw: DataFrame) -> DataFrame:
    """``distinct_pages`` written once to the shared checkpoint folder."""
    return cut_lineage(distinct_pages(raw))


def accepted_bodies(raw: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Landed rows of accepted pages, exactly one row per accepted page.

    ``pages`` is a materialised ``distinct_pages`` of ``raw`` (computed when
    not given). Per-run cut-offs and the later copies of pages landed more
    than once are broadcast when their size is proven small; otherwise the
    joins stay shuffle joins.
    """
    pages = materialised_pages(raw) if pages is None else pages
    cutoffs = broadcast_if_small(run_cutoffs(pages).select("run_id", "cutoff"))
    kept = raw.join(cutoffs, "run_id").filter(F.col("page_no") < F.col("cutoff")).drop("cutoff")
    repeated = pages.filter(F.col("copies") > 1)
    if has_row_identity(raw) and has_row_identity(pages):
        again = later_copies(raw, repeated)
        return kept.join(again, "_file", "left").filter(
            F.col("_again").isNull() | ~F.array_contains("_again", F.col("_row"))
        ).drop("_again")
    first = broadcast_if_small(repeated.select("run_id", "page_no", F.col("fetched_at").alias("_first_at")))
    kept = kept.join(first, ["run_id", "page_no"], "left")
    single = kept.filter(F.col("_first_at").isNull())
    again = kept.filter(F.col("fetched_at") == F.col("_first_at")).dropDuplicates(["run_id", "page_no"])
    return single.unionByName(again).drop("_first_at")


def later_copies(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """Row numbers (``_again``) of all but the first copies of ``repeated`` pages, by landed file.

    Found on keys alone, without bodies. Some eight bytes a copy, so that the
    list can be broadcast for billions of pages, after a check of its size.
    """
    first = repeated.select("run_id", "page_no", *[F.col(c).alias(f"_first{c}") for c in ROW_ID])
    later = (F.col("_file") != F.col("_first_file")) | (F.col("_row") != F.col("_first_row"))
    rows = raw.select("run_id", "page_no", *ROW_ID).join(first, ["run_id", "page_no"]).filter(later)
    by_file = cut_lineage(rows.groupBy("_file").agg(F.collect_list("_row").alias("_again")))
    size = by_file.agg(F.sum(F.length("_file") + 8 * F.size("_again"))).first()[0] or 0
    return F.broadcast(by_file) if size <= BROADCAST_MAX_BYTES else by_file


def page_records(bodies: DataFrame, record_type: T.DataType) -> DataFrame:
    """One row per element of ``objekter``: run_id, page_no, fetched_at, position, rec."""
    parsed = F.from_json("body", page_schema(record_type), JSON_OPTIONS)
    read = bodies.select("run_id", "page_no", "fetched_at", "body", parsed.alias("_p"))
    read = read.withColumn("_v", reread(F.col("body"), F.col("_p")))
    again = typed(F.col("_v"), T.ArrayType(record_type), "$.objekter")
    records = F.when(F.col("_v").isNull(), F.col("_p.objekter")).otherwise(again)
    # An inner explode would make the optimizer test the list for emptiness below
    # the parse, which decodes every body again.
    return (
        read.select("run_id", "page_no", "fetched_at", records.alias("_recs"))
        .select("run_id", "page_no", "fetched_at", F.posexplode_outer("_recs").alias("position", "rec"))
        .filter(F.col("position").isNotNull())
    )


def feature_records(
    raw: DataFrame,
    parts: tuple[str, ...] | None = None,
    pages: DataFrame | None = None,
    body_contains: str | None = None,
) -> DataFrame:
    """Feature records of accepted pages, parsed with the declared record schema.

    ``parts`` limits the decoded record parts (see ``schemas.FEATURE_PARTS``).
    ``body_contains`` skips decoding pages whose body text lacks that
    substring (e.g. the digits of a wanted type id): a page without it cannot
    hold a matching record. Acceptance still uses every page.
    """
    pages = materialised_pages(raw) if pages is None else pages
    bodies = accepted_bodies(raw, pages)
    if body_contains is not None:
        bodies = bodies.filter(F.col("body").contains(body_contains))
    return page_records(bodies, feature_record_schema(parts))


def scan_columns(records: DataFrame) -> list[Column]:
    """The scan columns of feature records."""
    return [
        F.col("run_id"),
        F.col("page_no"),
        F.col("position"),
        F.col("rec.id").alias("id"),
        F.col("rec.metadata.type.id").alias("type_id"),
        F.col("rec.metadata.versjon").alias("versjon"),
        F.col("rec.metadata.startdato").alias("startdato"),
        F.col("rec.metadata.sluttdato").alias("sluttdato"),
    ]


def scan_features(raw: DataFrame) -> DataFrame:
    """One row per feature record on accepted pages (see ``SCAN_COLUMNS``)."""
    records = feature_records(raw, SCAN_PARTS)
    return records.select(*scan_columns(records))


def segment_records(raw: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Road-network segments of accepted pages, each an open-schema ``VARIANT``."""
    return page_records(accepted_bodies(raw, pages), SEGMENT_PAGE_SCHEMA["objekter"].dataType.elementType)


def all_page_segments(raw: DataFrame) -> DataFrame:
    """Segments of every readable landed row, copies and unaccepted pages included."""
    parsed = F.from_json("body", SEGMENT_PAGE_SCHEMA, JSON_OPTIONS)
    rows = raw.select("run_id", "page_no", "fetched_at", "body", parsed.alias("_p"))
    rows = rows.filter(is_json_object(F.col("body"), F.col("_p")))
    return rows.select(
        "run_id", "page_no", "fetched_at", F.posexplode("_p.objekter").alias("position", "rec")
    )


def accepted_pages_sql(table: str) -> str:
    """DuckDB reference SQL (a WITH clause) for page acceptance over ``table``.

    Defines ``stop`` (one row per distinct page with returnert, stop_reason,
    body) and ``cut`` (cutoff per run), and ``records`` (run_id, page_no,
    position, rec) for the records of accepted pages. Used by tests to check
    the Spark jobs.
    """
    return f"""
with landed as (
  select run_id, page_no, fetched_at, request_url, body,
         row_number() over (partition by run_id, page_no order by fetched_at) as rn
  from {table}
), page as (
  select run_id, page_no, request_url, body,
         coalesce(try(json_valid(body)) and json_type(try_cast(body as json)) = 'OBJECT', false) as is_object
  from landed where rn = 1
), meta as (
  select *,
         case when is_object then try_cast(json_extract(body, '$.metadata.returnert') as integer) end as returnert,
         case when is_object then json_extract_string(body, '$.metadata.neste.href') end as href
  from page
), stop as (
  select *,
         case when not is_object then 'no_body'
              when coalesce(returnert, 0) = 0 then 'no_records'
              when href is null or href = '' then 'no_next'
              when href = request_url then 'self_link' end as stop_reason
  from meta
), gaps as (
  select run_id, min(page_no + 1) as gap from stop s
  where page_no >= 1
    and not exists (select 1 from stop t where t.run_id = s.run_id and t.page_no = s.page_no + 1)
  group by run_id
), cut as (
  select s.run_id,
         least(coalesce(min(case when s.stop_reason is not null then s.page_no end), 2147483647),
               case when coalesce(min(case when s.page_no >= 1 then s.page_no end), 2) > 1 then 1
                    else max(g.gap) end) as cutoff
  from stop s left join gaps g using (run_id)
  group by s.run_id
), records as (
  select run_id, page_no,
         unnest(json_extract(body, '$.objekter[*]')) as rec,
         generate_subscripts(json_extract(body, '$.objekter[*]'), 1) - 1 as position
  from stop join cut using (run_id)
  where page_no < cutoff
)
"""


ACCEPT_PAGES_SQL = accepted_pages_sql("feature_pages") + """
select s.run_id, s.page_no, s.returnert, s.stop_reason, s.page_no < c.cutoff as accepted
from stop s join cut c using (run_id)
"""

SCAN_FEATURES_SQL = accepted_pages_sql("feature_pages") + """
, scan as (
  select run_id, page_no, cast(position as integer) as position,
         cast(json_extract(rec, '$.id') as bigint) as id,
         cast(json_extract(rec, '$.metadata.type.id') as integer) as type_id,
         cast(json_extract(rec, '$.metadata.versjon') as integer) as versjon,
         json_extract_string(rec, '$.metadata.startdato') as startdato,
         json_extract_string(rec, '$.metadata.sluttdato') as sluttdato,
         rec
  from records
)
"""

SCAN_SEGMENTS_SQL = accepted_pages_sql("segment_pages") + """
, scan as (
  select run_id, page_no, cast(position as integer) as position,
         cast(json_extract(rec, '$.id') as bigint) as id,
         cast(json_extract(rec, '$.veglenkesekvensid') as bigint) as veglenkesekvensid,
         cast(json_extract(rec, '$.kommune') as integer) as kommune,
         json_extract_string(rec, '$.vegsystemreferanse.vegsystem.fase') as fase,
         cast(json_extract(rec, '$.vegsystemreferanse.vegsystem.nummer') as integer) as nummer,
         cast(json_extract(rec, '$.lengde') as double) as lengde,
         cast(json_extract(rec, '$.fylke') as integer) as fylke,
         json_extract_string(rec, '$.veglenketype') as veglenketype,
         json_extract_string(rec, '$.detaljniva') as detaljniva,
         json_extract_string(rec, '$.startdato') as startdato,
         json_extract_string(rec, '$.sluttdato') as sluttdato
  from records
)
"""
