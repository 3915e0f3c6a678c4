"""Road-network jobs over landed ``segment_pages``: scans, filters and extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators import filters as flt
from roadspark.operators import segments as seg
from roadspark.operators.versions import first_copies
from roadspark.schemas import SEGMENT_FIELDS
from roadspark.session import read_landed, read_table, spread, work_dir, written_once
from roadspark.sinks.csv import export_table
from roadspark.sources import pages as pg


# Fields that every segment scan has.
SCANNED = [name for name, _, _ in seg.SCAN_FIELDS]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.segment_records(spread(read_landed(spark, data_dir, "segment_pages")))


def scan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per segment on accepted pages."""
    return seg.scan_segments(_records(spark, data_dir))


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of every readable landed row by field name; copies kept."""
    recs = pg.all_page_segments(read_table(spark, data_dir, "segment_pages"))
    return recs.select(
        "run_id",
        "page_no",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "position",
        seg.field("id", "bigint").alias("id"),
        seg.field("sluttdato", "string").alias("sluttdato"),
        seg.field("feltoversikt", "array<string>").alias("feltoversikt"),
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted segments as flat columns named by key path ('a__b__c')."""
    return seg.flatten_segments(_records(spark, data_dir))


def _filtered(spark, data_dir, extra, *conditions):
    return flt.apply(seg.scan_segments(_records(spark, data_dir), extra), *conditions)


def drop_test_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments not on test road 99999; segments without a number stay."""
    return _filtered(spark, data_dir, None, flt.not_test_road())


def drivable_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments in phase V only."""
    return _filtered(spark, data_dir, None, flt.drivable())


def segments_by_county(spark: SparkSession, data_dir: str, fylke: str = "61,64") -> DataFrame:
    """Segments in any listed county."""
    df = _filtered(spark, data_dir, ["fylke"], flt.segment_in_counties(fylke))
    return df.select(*seg.SCAN_COLUMNS)


def segments_by_municipality(spark: SparkSession, data_dir: str, kommune: str = "6101,7005") -> DataFrame:
    """Segments in any listed municipality."""
    return _filtered(spark, data_dir, None, flt.segment_in_municipalities(kommune))


def segments_by_road_reference(spark: SparkSession, data_dir: str, vegsystemreferanse: str = "K,P,S,EV6,RV12") -> DataFrame:
    """Segments on listed road categories, or listed roads ('EV6')."""
    cat = seg.field("vegsystemreferanse.vegsystem.vegkategori", "string")
    recs = _records(spark, data_dir).withColumn("_cat", cat)
    scan = recs.select(
        "run_id", "page_no", "position", *[seg.field(p, t).alias(n) for n, p, t in seg.SCAN_FIELDS], "_cat"
    )
    cond = flt.reference_match(F.col("_cat"), F.col("fase"), F.col("nummer"), vegsystemreferanse)
    return scan.filter(cond).select(*seg.SCAN_COLUMNS)


def segment_snapshot_at(spark: SparkSession, data_dir: str, tidspunkt: str = "2010-01-01") -> DataFrame:
    """Segments valid on a date, with their start and end dates."""
    return _filtered(spark, data_dir, ["startdato", "sluttdato"], flt.valid_on(F.col("startdato"), F.col("sluttdato"), tidspunkt))


def segments_by_link_type(spark: SparkSession, data_dir: str, veglenketype: str = "Hoved,Detaljert") -> DataFrame:
    """Segments of the listed link types, with their link type."""
    return _filtered(spark, data_dir, ["veglenketype"], flt.segment_link_types(veglenketype))


def segments_by_detail_level(spark: SparkSession, data_dir: str, detaljniva: str = "VT,VTKB") -> DataFrame:
    """Segments at the listed detail levels, with their level."""
    return _filtered(spark, data_dir, ["detaljniva"], flt.segment_detail_levels(detaljniva))


def road_network_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_type: str = "csv",
    where: Column | None = None,
) -> DataFrame:
    """Drivable, non-test segments as a flat table, written as ';'-separated CSV.

    ``where`` filters the flat table further, by its column names. Headers of
    the written files join key paths with '.'.
    """
    recs = _records(spark, data_dir)
    fase = seg.field("vegsystemreferanse.vegsystem.fase", "string")
    nummer = seg.field("vegsystemreferanse.vegsystem.nummer", "int")
    kept = recs.filter(flt.drivable(fase) & flt.not_test_road(nummer))
    table = seg.flatten_segments(kept, keys=[])
    if where is not None:
        table = table.filter(where)
    out = output or work_dir(spark, "road_network_extract")
    table = written_once(table, f"{out}/rows")
    export_table(table, f"{out}/table", [p for p, _ in SEGMENT_FIELDS], file_type)
    return table


def network_extract_filtered(
    spark: SparkSession,
    data_dir: str,
    vegsystemreferanse: str | None = "E,R,F",
    fylke: str | None = "61,64",
    tidspunkt: str | None = "2020-01-01",
    veglenketype: str | None = "Hoved,Detaljert",
    detaljniva: str | None = "VT,VTKB",
    output: str | None = None,
    file_type: str = "csv",
) -> DataFrame:
    """The flat network extract of chosen roads and counties on a date; None leaves a filter out."""
    where = flt.flat_segment_filter(
        vegsystemreferanse, fylke, tidspunkt=tidspunkt, veglenketype=veglenketype, detaljniva=detaljniva
    )
    return road_network_extract(spark, data_dir, output, file_type, where)


def drivable_on(spark: SparkSession, data_dir: str, tidspunkt: str, columns: list[str]) -> DataFrame:
    """``id`` and ``columns`` of the drivable, non-test segments that are valid on a date.

    A segment that landed more than once counts once, as it landed first.
    """
    dates = ["startdato", "sluttdato"]
    scan = seg.scan_segments(_records(spark, data_dir), [*[c for c in columns if c not in SCANNED], *dates])
    names = [seg.flat_name(c) for c in columns]
    once = first_copies(scan, list(dict.fromkeys([*names, "fase", "nummer", *dates])))
    on_date = flt.valid_on(F.col("startdato"), F.col("sluttdato"), tidspunkt)
    return flt.apply(once, flt.not_test_road(), flt.drivable(), on_date).select("id", *names)


def segment_length_by_county(spark: SparkSession, data_dir: str, tidspunkt: str = "2020-01-01") -> DataFrame:
    """Number and length of drivable segments on a date, per county and road category."""
    category = "vegsystemreferanse.vegsystem.vegkategori"
    kept = drivable_on(spark, data_dir, tidspunkt, ["fylke", category, "lengde"])
    length = F.sum(F.coalesce("lengde", F.lit(0.0)))
    return kept.groupBy("fylke", F.col(seg.flat_name(category)).alias("vegkategori")).agg(
        F.count("*").alias("segments"), length.alias("lengde")
    )


def county_network_at_date(
    spark: SparkSession,
    data_dir: str,
    fylke: str = "61",
    tidspunkt: str = "2020-01-01",
    veglenketype: str = "Hoved,Detaljert",
    detaljniva: str = "VT,VTKB",
    output: str | None = None,
) -> DataFrame:
    """Drivable main network of one county on a date, exported as CSV."""
    extra = ["fylke", "veglenketype", "detaljniva", "startdato", "sluttdato"]
    df = _filtered(
        spark,
        data_dir,
        extra,
        flt.not_test_road(),
        flt.drivable(),
        flt.segment_in_counties(fylke),
        flt.valid_on(F.col("startdato"), F.col("sluttdato"), tidspunkt),
        flt.segment_link_types(veglenketype),
        flt.segment_detail_levels(detaljniva),
    )
    out = output or work_dir(spark, "county_network_at_date")
    table = written_once(df.select(*seg.SCAN_COLUMNS, "veglenketype", "detaljniva"), f"{out}/rows")
    export_table(table, f"{out}/table")
    return table


# -- reference SQL (DuckDB) used by the tests -------------------------------------

_SEG_OUT = "select run_id, page_no, position, id, veglenkesekvensid, kommune, fase, nummer, lengde"
SCAN_SEGMENTS_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + " from scan"
DROP_TEST_ROADS_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + " from scan where nummer is distinct from 99999"
DRIVABLE_ROADS_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + " from scan where fase = 'V'"
SEGMENTS_BY_COUNTY_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + " from scan where fylke in (61, 64)"
SEGMENTS_BY_MUNICIPALITY_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + " from scan where kommune in (6101, 7005)"
SEGMENT_SNAPSHOT_AT_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + """, startdato, sluttdato from scan
 where try_cast(startdato as date) <= date '2010-01-01'
   and (sluttdato is null or try_cast(sluttdato as date) > date '2010-01-01')"""
SEGMENTS_BY_LINK_TYPE_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + ", veglenketype from scan where veglenketype in ('Hoved', 'Detaljert')"
SEGMENTS_BY_DETAIL_LEVEL_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + ", detaljniva from scan where detaljniva in ('VT', 'VTKB')"
SEGMENTS_BY_ROAD_REFERENCE_SQL = pg.SCAN_SEGMENTS_SQL + """
, refs as (
  select *, json_extract_string(rec, '$.vegsystemreferanse.vegsystem.vegkategori') as vegkategori
  from scan join records using (run_id, page_no, position)
)
""" + _SEG_OUT + """ from refs
 where vegkategori in ('K', 'P', 'S')
    or (vegkategori = 'E' and fase = 'V' and nummer = 6)
    or (vegkategori = 'R' and fase = 'V' and nummer = 12)"""


def _flat_field_sql(path: str, type_: str) -> str:
    """DuckDB expression for one segment key path, typed like ``SEGMENT_FIELDS``."""
    json_path = "$." + path
    if type_ == "string":
        expr = f"json_extract_string(rec, '{json_path}')"
    elif type_ == "array<string>":
        expr = f"cast(json_extract(rec, '{json_path}') as varchar[])"
    else:
        sql_type = {"bigint": "bigint", "int": "integer", "double": "double"}[type_]
        expr = f"try_cast(json_extract(rec, '{json_path}') as {sql_type})"
    return f"{expr} as {seg.flat_name(path)}"


_FLAT_FIELDS_SQL = ",\n  ".join(_flat_field_sql(p, t) for p, t in SEGMENT_FIELDS)
FLATTEN_RECORDS_SQL = pg.accepted_pages_sql("segment_pages") + f"""
select run_id, page_no, cast(position as integer) as position,
  {_FLAT_FIELDS_SQL}
from records"""
ROAD_NETWORK_EXTRACT_SQL = pg.accepted_pages_sql("segment_pages") + f"""
select {_FLAT_FIELDS_SQL}
from records
where json_extract_string(rec, '$.vegsystemreferanse.vegsystem.fase') = 'V'
  and try_cast(json_extract(rec, '$.vegsystemreferanse.vegsystem.nummer') as integer) is distinct from 99999"""
UNION_PAGES_SQL = """
select run_id, page_no, fetched_at, cast(position as integer) as position,
       try_cast(json_extract(rec, '$.id') as bigint) as id,
       json_extract_string(rec, '$.sluttdato') as sluttdato,
       cast(json_extract(rec, '$.feltoversikt') as varchar[]) as feltoversikt
from (
  select run_id, page_no, fetched_at,
         unnest(json_extract(body, '$.objekter[*]')) as rec,
         generate_subscripts(json_extract(body, '$.objekter[*]'), 1) - 1 as position
  from segment_pages
  where coalesce(try(json_valid(body)) and json_type(try_cast(body as json)) = 'OBJECT', false))"""
COUNTY_NETWORK_AT_DATE_SQL = pg.SCAN_SEGMENTS_SQL + _SEG_OUT + """, veglenketype, detaljniva from scan
 where nummer is distinct from 99999 and fase = 'V' and fylke = 61
   and try_cast(startdato as date) <= date '2020-01-01'
   and (sluttdato is null or try_cast(sluttdato as date) > date '2020-01-01')
   and veglenketype in ('Hoved', 'Detaljert') and detaljniva in ('VT', 'VTKB')"""
SEGMENT_LENGTH_BY_COUNTY_SQL = pg.SCAN_SEGMENTS_SQL + """
, once as (
  select scan.*, json_extract_string(records.rec, '$.vegsystemreferanse.vegsystem.vegkategori') as vegkategori,
         row_number() over (partition by id order by run_id, page_no, position) as copy
  from scan join records using (run_id, page_no, position)
)
select fylke, vegkategori, count(*) as segments, sum(coalesce(lengde, 0)) as lengde
from once
where (copy = 1 or id is null) and fase = 'V' and nummer is distinct from 99999
  and try_cast(startdato as date) <= date '2020-01-01'
  and (sluttdato is null or try_cast(sluttdato as date) > date '2020-01-01')
group by fylke, vegkategori"""
NETWORK_EXTRACT_FILTERED_SQL = "select * from (" + ROAD_NETWORK_EXTRACT_SQL + """)
where vegsystemreferanse__vegsystem__vegkategori in ('E', 'R', 'F') and fylke in (61, 64)
  and try_cast(startdato as date) <= date '2020-01-01'
  and (sluttdato is null or try_cast(sluttdato as date) > date '2020-01-01')
  and veglenketype in ('Hoved', 'Detaljert') and detaljniva in ('VT', 'VTKB')"""
