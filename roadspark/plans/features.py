"""Feature-extract jobs: record scans, filters, versions, pivots and the wide table.

Every job reads ``feature_pages`` (and ``type_catalogue`` where columns are
named from it) from ``data_dir``. Records come from accepted pages only, one
per element of ``objekter``, with (run_id, page_no, position) as their key.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators import filters as flt
from roadspark.operators import features as wide
from roadspark.operators import location as loc
from roadspark.operators import versions
from roadspark.schemas import SCAN_PARTS
from roadspark.session import read_landed, read_table, spread, work_dir, written_once
from roadspark.sinks.csv import export_table
from roadspark.sources import catalogue as cat
from roadspark.sources import pages as pg

log = logging.getLogger(__name__)

KEYS = ["run_id", "page_no", "position"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_landed(spark, data_dir, "feature_pages"))


def _records(spark: SparkSession, data_dir: str, parts: tuple[str, ...] | None = None) -> DataFrame:
    return pg.feature_records(_pages(spark, data_dir), parts)


def _scan_of(records: DataFrame) -> DataFrame:
    return records.select(*pg.scan_columns(records))


# -- scans and page audits ------------------------------------------------------

def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature record on accepted pages."""
    return pg.scan_features(_pages(spark, data_dir))


def accept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages each run keeps, and each page's stop reason."""
    return pg.accept_pages(pg.materialised_pages(_pages(spark, data_dir)))


# -- filters --------------------------------------------------------------------

def filter_feature_type(spark: SparkSession, data_dir: str, type_id: int = 9111) -> DataFrame:
    """Records whose own type (metadata.type.id) is ``type_id``."""
    recs = pg.feature_records(_pages(spark, data_dir), SCAN_PARTS, body_contains=str(type_id))
    return _scan_of(recs.filter(flt.feature_type_is(type_id)))


def features_by_county(spark: SparkSession, data_dir: str, fylke: str = "61,64") -> DataFrame:
    """Records located in any listed county."""
    recs = _records(spark, data_dir, ("id", "metadata", "lokasjon"))
    return _scan_of(recs.filter(flt.feature_in_counties(fylke)))


def features_by_municipality(spark: SparkSession, data_dir: str, kommune: str = "6101,7005") -> DataFrame:
    """Records located in any listed municipality."""
    recs = _records(spark, data_dir, ("id", "metadata", "lokasjon"))
    return _scan_of(recs.filter(flt.feature_in_municipalities(kommune)))


def features_by_road_reference(spark: SparkSession, data_dir: str, vegsystemreferanse: str = "P,EV6,RV12,FV1234") -> DataFrame:
    """Records on roads of listed categories or on listed roads ('EV6')."""
    recs = _records(spark, data_dir, ("id", "metadata", "lokasjon"))
    return _scan_of(recs.filter(flt.feature_on_roads(vegsystemreferanse)))


def feature_snapshot_at(spark: SparkSession, data_dir: str, tidspunkt: str = "2015-06-30") -> DataFrame:
    """Records valid on a date (start inclusive, end exclusive)."""
    recs = _records(spark, data_dir, SCAN_PARTS)
    return _scan_of(recs.filter(flt.feature_valid_on(tidspunkt)))


# -- versions -------------------------------------------------------------------

def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest version of each feature."""
    return versions.latest_versions(scan_features(spark, data_dir))


def feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history per feature with newest flag and copy count."""
    return versions.feature_versions(scan_features(spark, data_dir))


def distinct_features_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct feature ids per feature type (HyperLogLog++)."""
    scan = scan_features(spark, data_dir)
    return scan.groupBy("type_id").agg(
        F.approx_count_distinct("id", relative_error).cast("double").alias("approx_distinct")
    )


# -- location summaries ---------------------------------------------------------

def _location_job(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    recs = _records(spark, data_dir, ("id", "lokasjon"))
    return recs.select(*KEYS, F.col("rec.id").alias("nvdbId"), *[c.alias(a) for a, _, c in columns])


def location_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract areas, road managers, addresses and national routes per record."""
    return _location_job(spark, data_dir, loc.location_lists())


def road_reference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of road categories, phases, numbers, directions, sides; list of short forms."""
    return _location_job(spark, data_dir, loc.road_reference_summary())


def road_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a record's references carry section, junction or side-facility parts."""
    return _location_job(spark, data_dir, loc.road_reference_flags())


def placement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities, counties, placements, placement types, length and geometry."""
    return _location_job(spark, data_dir, loc.placement_summary())


# -- catalogue ------------------------------------------------------------------

def catalogue_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute types that become columns, per feature type."""
    return cat.catalogue_attributes(read_table(spark, data_dir, "type_catalogue"))


def catalogue_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent and child types per feature type."""
    return cat.catalogue_relationships(read_table(spark, data_dir, "type_catalogue"))


def feature_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered column plan of the wide table for every catalogue type."""
    return wide.column_plan(read_table(spark, data_dir, "type_catalogue"))


# -- pivots ---------------------------------------------------------------------

def _typed_records(spark: SparkSession, data_dir: str, type_id: int, parts: tuple[str, ...]):
    plan = cat.type_plan(read_table(spark, data_dir, "type_catalogue"), type_id)
    recs = pg.feature_records(_pages(spark, data_dir), parts, body_contains=str(type_id))
    return recs.filter(flt.feature_type_is(type_id)), plan


def _pivot(records: DataFrame, plan: cat.TypePlan, cols: list[wide.OutColumn], groups: wide.ColumnGroups) -> DataFrame:
    nvdb = wide.OutColumn("nvdbId", "nvdbId", "base", F.col("rec.id"))
    return wide.selected_columns(records, [nvdb, *cols], plan, groups, KEYS)


def pivot_attributes(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """One column per catalogue attribute: the first matching entry's value as text."""
    recs, plan = _typed_records(spark, data_dir, type_id, ("id", "metadata", "egenskaper"))
    groups = wide.ColumnGroups(relationships=False)
    cols = wide.attribute_columns(plan, with_quality=False)
    return _pivot(recs, plan, cols, groups)


def geometry_quality(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """Seven quality columns per geometry attribute, from the first matching entry."""
    recs, plan = _typed_records(spark, data_dir, type_id, ("id", "metadata", "egenskaper"))
    cols = [c for k, n in plan.geometry_attributes for c in wide.quality_columns(k, n)]
    return _pivot(recs, plan, cols, wide.ColumnGroups(relationships=False))


def geometry_capture(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """Capture date and height reference per geometry attribute."""
    recs, plan = _typed_records(spark, data_dir, type_id, ("id", "metadata", "egenskaper"))
    cols = [c for k, n in plan.geometry_attributes for c in wide.capture_columns(k, n)]
    return _pivot(recs, plan, cols, wide.ColumnGroups(relationships=False))


def pivot_parents(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """One column per catalogue parent type: ids of the first matching entry."""
    recs, plan = _typed_records(spark, data_dir, type_id, ("id", "metadata", "relasjoner"))
    cols = [c for c in wide.relationship_columns(plan) if c.name.startswith("Forelder_")]
    return _pivot(recs, plan, cols, wide.ColumnGroups(attributes=False))


def pivot_children(spark: SparkSession, data_dir: str, type_id: int = 9101) -> DataFrame:
    """One column per catalogue child type: ids of the first matching entry."""
    recs, plan = _typed_records(spark, data_dir, type_id, ("id", "metadata", "relasjoner"))
    cols = [c for c in wide.relationship_columns(plan) if c.name.startswith("Barn_")]
    return _pivot(recs, plan, cols, wide.ColumnGroups(attributes=False))


# -- the wide table -------------------------------------------------------------

def incomplete_runs(pages: DataFrame) -> DataFrame:
    """Runs whose pages do not end with a proper terminal page."""
    cut = pg.run_cutoffs(pages)
    missing = F.col("first_missing") < F.coalesce(F.col("stop_page"), F.lit(1 << 30))
    reason = F.when(missing & (F.col("first_missing") <= F.col("max_page")), F.lit(pg.MISSING_PAGE)).otherwise(
        F.col("stop_page_reason")
    )
    runs = cut.select("run_id", reason.alias("stop_reason"))
    return runs.filter(F.col("stop_reason").isNull() | ~F.col("stop_reason").isin(*pg.COMPLETE_REASONS))


def wide_feature_table(
    spark: SparkSession,
    data_dir: str,
    type_id: int,
    groups: wide.ColumnGroups = wide.ColumnGroups(),
    pages: DataFrame | None = None,
    where: Column | None = None,
    tidspunkt: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """The wide table of one type and its written headers.

    ``where`` is a filter on the records, as ``operators.filters`` makes them.
    With a date ``tidspunkt``, each feature gives one row: its newest version
    valid then, if that passes the filter. Versions are chosen after the
    projection, so only the chosen columns are shuffled.
    """
    raw = _pages(spark, data_dir)
    plan = cat.type_plan(read_table(spark, data_dir, "type_catalogue"), type_id)
    recs = pg.feature_records(raw, None, pages, body_contains=str(type_id)).filter(flt.feature_type_is(type_id))
    if tidspunkt is None:
        return wide.feature_table(recs if where is None else recs.filter(where), plan, groups)
    valid = recs.filter(flt.feature_valid_on(tidspunkt)).withColumn("versjon", F.col("rec.metadata.versjon"))
    keyed = valid.select(
        "rec",
        F.col("rec.id").alias("_id"),
        versions.newest_first_key().alias("_order"),
        (F.lit(True) if where is None else where).alias("_chosen"),
    )
    table, headers = wide.feature_table(keyed, plan, groups, ["_id", "_order", "_chosen"])
    row = F.struct("_chosen", *table.columns[3:])
    newest = table.groupBy("_id").agg(F.min_by(row, "_order").alias("_row"))
    return newest.filter("_row._chosen").select("_row.*").drop("_chosen"), headers


def report_incomplete_runs(pages: DataFrame, out: str) -> None:
    """Write the runs without a proper end to ``<out>/incomplete_runs`` and log their number."""
    path = f"{out}/incomplete_runs"
    incomplete_runs(pages).write.mode("errorifexists").parquet(path)
    found = pages.sparkSession.read.parquet(path).count()
    if found:
        log.warning("%d extract run(s) ended incomplete; see %s", found, path)


def feature_extract(
    spark: SparkSession,
    data_dir: str,
    type_id: int = 9107,
    output: str | None = None,
    file_type: str = "csv",
    groups: wide.ColumnGroups = wide.ColumnGroups(),
    where: Column | None = None,
    tidspunkt: str | None = None,
) -> DataFrame:
    """Wide table of one feature type, written as ';'-separated CSV with BOM.

    ``groups`` chooses the columns and ``where`` the records (a filter of
    ``operators.filters``, or several joined by ``&``). With ``tidspunkt``, each
    feature gives only its newest version valid on that date. Runs that end without
    a proper terminal page are reported in the log and written beside the
    export as ``incomplete_runs``. The table is built once, as Parquet in
    ``rows``; the export and the returned table are read from there.
    """
    raw = _pages(spark, data_dir)
    pages = pg.materialised_pages(raw)
    table, headers = wide_feature_table(spark, data_dir, type_id, groups, pages, where, tidspunkt)
    out = output or work_dir(spark, f"feature_extract_{type_id}")
    table = written_once(table, f"{out}/rows")
    export_table(table, f"{out}/table", headers, file_type)
    report_incomplete_runs(pages, out)
    return table


def county_features_at_date(
    spark: SparkSession, data_dir: str, type_id: int = 9107, fylke: str = "61,64", tidspunkt: str = "2020-01-01"
) -> DataFrame:
    """Wide table of one type in some counties, with the versions valid on a date."""
    where = flt.feature_in_counties(fylke) & flt.feature_valid_on(tidspunkt)
    return feature_extract(spark, data_dir, type_id, where=where)


def feature_extract_filtered(
    spark: SparkSession, data_dir: str, type_id: int = 9102, fylke: str = "61,64", tidspunkt: str = "2020-01-01"
) -> DataFrame:
    """Attributes, relationships and geometry of one type in some counties, as it stood on a date."""
    groups = wide.ColumnGroups(geometry_quality=False, road_reference=False)
    return feature_extract(
        spark, data_dir, type_id, groups=groups, where=flt.feature_in_counties(fylke), tidspunkt=tidspunkt
    )


def select_column_groups(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """Wide table with base, attribute (no quality) and location columns only."""
    groups = wide.ColumnGroups(attributes=True, geometry_quality=False, relationships=False, road_reference=True, geometry=False)
    table, _ = wide_feature_table(spark, data_dir, type_id, groups)
    return table


def export_csv(spark: SparkSession, data_dir: str, type_id: int = 9107, file_type: str = "csv") -> DataFrame:
    """The wide table of one type written as ';'-separated files and read back.

    Returns one row per data line: the file's header fields and the line's
    fields, as text.
    """
    from roadspark.sinks.csv import read_export

    out = work_dir(spark, f"export_{file_type.lower()}_{type_id}")
    table, headers = wide_feature_table(spark, data_dir, type_id)
    export_table(table, out, headers, file_type)
    return read_export(spark, out)


def export_txt(spark: SparkSession, data_dir: str, type_id: int = 9107) -> DataFrame:
    """As ``export_csv``, with files named *.txt."""
    return export_csv(spark, data_dir, type_id, "TXT")


def feature_tables_all_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_type: str = "csv",
    parallel_types: int = 4,
) -> DataFrame:
    """One wide table per catalogue type, each written as ``feature_extract`` does.

    Pages are parsed once: accepted records are written partitioned by
    type, and each type's table reads only its own partition. Returns
    type_id, column_count, row_count, path per type.
    """
    raw = _pages(spark, data_dir)
    catalogue = read_table(spark, data_dir, "type_catalogue")
    plans = cat.all_type_plans(catalogue)
    out = output or work_dir(spark, "feature_tables")
    pages = pg.materialised_pages(raw)
    report_incomplete_runs(pages, out)
    recs = pg.feature_records(raw, pages=pages)
    by_type = recs.select("run_id", "page_no", "position", F.col("rec.metadata.type.id").alias("type_id"), "rec")
    # One writer per type, and several for a large type, instead of a file per task and type.
    balanced = by_type.filter(F.col("type_id").isNotNull()).hint("rebalance", "type_id")
    balanced.write.partitionBy("type_id").parquet(f"{out}/records")
    stored = spark.read.parquet(f"{out}/records")

    def export_one(plan: cat.TypePlan) -> tuple[int, int, str]:
        # Partition pruning: each type reads only its own records folder.
        part = stored.filter(F.col("type_id") == plan.type_id)
        table, headers = wide.feature_table(part, plan)
        path = f"{out}/tables/type_id={plan.type_id}"
        export_table(table, path, headers, file_type)
        return plan.type_id, len(headers), path

    # Types are independent jobs; submitting a few at once keeps the cluster
    # busy when single types are small.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_types, len(plans)))) as pool:
        summary = list(pool.map(export_one, plans))
    counts = stored.groupBy("type_id").agg(F.count(F.lit(1)).alias("row_count"))
    listed = spark.createDataFrame(summary, "type_id int, column_count int, path string")
    return listed.join(counts, "type_id", "left").select(
        "type_id", "column_count", F.coalesce("row_count", F.lit(0)).alias("row_count"), "path"
    )


# -- reference SQL (DuckDB, tables as views) used by the tests --------------------

_SCAN_OUT = "select run_id, page_no, position, id, type_id, versjon, startdato, sluttdato from scan"

SCAN_FEATURES_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT
ACCEPT_PAGES_SQL = pg.ACCEPT_PAGES_SQL
FILTER_FEATURE_TYPE_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT + " where type_id = 9111"
FEATURE_SNAPSHOT_AT_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT + """
 where try_cast(startdato as date) <= date '2015-06-30'
   and (sluttdato is null or try_cast(sluttdato as date) > date '2015-06-30')"""
FEATURES_BY_COUNTY_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT + """
 where list_has_any(cast(json_extract(rec, '$.lokasjon.fylker') as integer[]), [61, 64])"""
FEATURES_BY_MUNICIPALITY_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT + """
 where list_has_any(cast(json_extract(rec, '$.lokasjon.kommuner') as integer[]), [6101, 7005])"""
LATEST_VERSIONS_SQL = pg.SCAN_FEATURES_SQL + """
select id, type_id, versjon, startdato, sluttdato from (
  select *, row_number() over (partition by id
           order by versjon desc nulls last, run_id, page_no, position) as rn
  from scan) where rn = 1"""
FEATURE_VERSIONS_SQL = pg.SCAN_FEATURES_SQL + """
select id, versjon, type_id, startdato, sluttdato, is_latest, copies from (
  select id, versjon, type_id, startdato, sluttdato,
         versjon = max(versjon) over (partition by id) as is_latest,
         count(*) over (partition by id, versjon) as copies,
         row_number() over (partition by id, versjon order by run_id, page_no, position) as rn
  from scan where versjon is not null) where rn = 1"""
CATALOGUE_ATTRIBUTES_SQL = """
select id as type_id, cast(i - 1 as integer) as position, a.id as attr_id, a.navn,
       cast(a.id as varchar) || '.' || a.navn as label,
       coalesce(contains(a.navn, 'Geometri'), false) as is_geometry
from (select id, unnest(egenskapstyper) as a, generate_subscripts(egenskapstyper, 1) as i from type_catalogue)
where a.id < 100000"""
CATALOGUE_RELATIONSHIPS_SQL = """
select type_id, role, cast(i - 1 as integer) as position, r.innhold.type.id as related_type_id,
       r.innhold.type.navn as navn, cast(r.innhold.type.id as varchar) || '.' || r.innhold.type.navn as label
from (
  select id as type_id, 'parent' as role, unnest(relasjonstyper.foreldre) as r,
         generate_subscripts(relasjonstyper.foreldre, 1) as i from type_catalogue
  union all
  select id as type_id, 'child' as role, unnest(relasjonstyper.barn) as r,
         generate_subscripts(relasjonstyper.barn, 1) as i from type_catalogue)"""
FEATURES_BY_ROAD_REFERENCE_SQL = pg.SCAN_FEATURES_SQL + _SCAN_OUT + """
 where coalesce(list_bool_or(list_transform(
         json_extract(rec, '$.lokasjon.vegsystemreferanser[*]'),
         lambda x: json_type(x) = 'OBJECT' and (
              json_extract_string(x, '$.vegsystem.vegkategori') = 'P'
           or (json_extract_string(x, '$.vegsystem.vegkategori') = 'E'
               and json_extract_string(x, '$.vegsystem.fase') = 'V'
               and try_cast(json_extract(x, '$.vegsystem.nummer') as integer) = 6)
           or (json_extract_string(x, '$.vegsystem.vegkategori') = 'R'
               and json_extract_string(x, '$.vegsystem.fase') = 'V'
               and try_cast(json_extract(x, '$.vegsystem.nummer') as integer) = 12)
           or (json_extract_string(x, '$.vegsystem.vegkategori') = 'F'
               and json_extract_string(x, '$.vegsystem.fase') = 'V'
               and try_cast(json_extract(x, '$.vegsystem.nummer') as integer) = 1234)))), false)"""


def _objects_sql(path: str) -> str:
    return (f"case when json_type(json_extract(rec, '{path}')) = 'ARRAY' then list_filter("
            f"json_extract(rec, '{path}[*]'), lambda x: json_type(x) = 'OBJECT') end")


def _field_list_sql(path: str, key: str, cast: str | None = None) -> str:
    value = f"json_extract_string(x, '$.{key}')"
    if cast:
        value = f"try_cast(json_extract(x, '$.{key}') as {cast})"
    return f"list_transform({_objects_sql(path)}, lambda x: {value})"


LOCATION_LISTS_SQL = pg.SCAN_FEATURES_SQL + f"""
select run_id, page_no, position, id as nvdbId,
  {_field_list_sql('$.lokasjon.kontraktsområder', 'navn')} as Kontraktsomrader,
  {_field_list_sql('$.lokasjon.vegforvaltere', 'vegforvalter')} as Vegforvaltere,
  {_field_list_sql('$.lokasjon.adresser', 'navn')} as Adresser,
  {_field_list_sql('$.lokasjon.adresser', 'adressekode', 'integer')} as Adressekoder,
  {_field_list_sql('$.lokasjon.riksvegruter', 'riksvegrute')} as Riksvegruter
from scan"""


def _has_key_sql(key: str) -> str:
    refs = _objects_sql("$.lokasjon.vegsystemreferanser")
    return f"coalesce(list_bool_or(list_transform({refs}, lambda x: json_extract(x, '$.{key}') is not null)), false)"


ROAD_REFERENCE_FLAGS_SQL = pg.SCAN_FEATURES_SQL + f"""
select run_id, page_no, position, id as nvdbId,
  {_has_key_sql('strekning')} as Strekning,
  {_has_key_sql('kryssystem')} as Kryssystem,
  {_has_key_sql('sideanlegg')} as Sideanlegg
from scan"""


def feature_extract_at(
    spark: SparkSession,
    data_dir: str,
    type_id: int = 9107,
    tidspunkt: str = "2020-01-01",
    output: str | None = None,
    file_type: str = "csv",
) -> DataFrame:
    """Wide table of one type as it stood on a date, written as CSV.

    The extract's date parameter with latest versions only: records valid on
    ``tidspunkt`` (start on or before, end absent or after), then per
    feature id the highest such version (ties to the earliest landing spot).
    """
    return feature_extract(spark, data_dir, type_id, output, file_type, tidspunkt=tidspunkt)


def _set_sql(path: str, key: str, sql_type: str = "varchar") -> str:
    """Distinct values ascending with one null last, over object elements."""
    if sql_type == "varchar":
        value = f"json_extract_string(x, '$.{key}')"
    else:
        value = f"try_cast(json_extract(x, '$.{key}') as {sql_type})"
    vals = f"list_transform({_objects_sql(path)}, lambda x: {value})"
    return (f"case when {_objects_sql(path)} is null then null else "
            f"list_concat(list_sort(list_distinct({vals})), "
            f"case when len(list_filter({vals}, lambda v: v is null)) > 0 "
            f"then [null::{sql_type}] else []::{sql_type}[] end) end")


ROAD_REFERENCE_SUMMARY_SQL = pg.SCAN_FEATURES_SQL + f"""
select run_id, page_no, position, id as nvdbId,
  {_set_sql('$.lokasjon.vegsystemreferanser', 'vegsystem.vegkategori')} as Vegkategorier,
  {_set_sql('$.lokasjon.vegsystemreferanser', 'vegsystem.fase')} as Vegfaser,
  {_set_sql('$.lokasjon.vegsystemreferanser', 'vegsystem.nummer', 'integer')} as Vegnumre,
  {_set_sql('$.lokasjon.vegsystemreferanser', 'metrertLokasjon.retning')} as Vegsystemreferanseretning,
  {_set_sql('$.lokasjon.vegsystemreferanser', 'metrertLokasjon.sideposisjon')} as Sideposisjoner,
  {_field_list_sql('$.lokasjon.vegsystemreferanser', 'kortform')} as Vegsystemreferanser
from scan"""

PLACEMENT_SUMMARY_SQL = pg.SCAN_FEATURES_SQL + f"""
select run_id, page_no, position, id as nvdbId,
  cast(json_extract(rec, '$.lokasjon.kommuner') as integer[]) as Kommuner,
  cast(json_extract(rec, '$.lokasjon.fylker') as integer[]) as Fylker,
  {_field_list_sql('$.lokasjon.stedfestinger', 'kortform')} as Stedfestinger,
  {_set_sql('$.lokasjon.stedfestinger', 'type')} as Stedfestingstyper,
  try_cast(json_extract(rec, '$.lokasjon.lengde') as double) as Stedfestingslengde,
  json_extract_string(rec, '$.lokasjon.geometri.wkt') as Lokasjonsgeometri
from scan"""
