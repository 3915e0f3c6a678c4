"""Checks of landed features against requests, each other, the network and earlier dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators import filters as flt
from roadspark.operators import segments as seg
from roadspark.operators.features import value_text
from roadspark.operators.graph import link_audit
from roadspark.operators.history import value_history
from roadspark.operators.network import covered_segments, placements
from roadspark.operators.profile import field_profile
from roadspark.operators.stretches import merged_stretches, open_stretches, shared_stretches
from roadspark.operators.versions import first_copies, latest_rows, latest_versions, state_changes
from roadspark.plans.network import drivable_on
from roadspark.session import cut_lineage, read_landed, read_table, spread
from roadspark.sources import pages as pg
from roadspark.sources.catalogue import HIDDEN_ATTRIBUTE_ID


def request_targets(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """``requests`` with their feature's ``newest_version``, whether it has ``ended``, and ``target``.

    ``target`` is 'unknown', 'other_type', 'no_version', 'older', 'newer' or 'current'.
    """
    newest = latest_versions(pg.scan_features(spread(read_landed(spark, data_dir, "feature_pages"))))
    known = newest.select(
        F.col("id").alias("nvdbId"), "type_id", F.col("versjon").alias("newest_version"),
        F.col("sluttdato").isNotNull().alias("ended"),
    )
    asked, have = F.col("versjon"), F.col("newest_version")
    target = (
        F.when(F.col("ended").isNull(), "unknown")
        .when(~F.col("type_id").eqNullSafe(F.col("typeId")), "other_type")
        .when(asked.isNull() | have.isNull(), "no_version")
        .when(asked < have, "older")
        .when(asked > have, "newer")
        .otherwise("current")
    )
    return requests.join(known, "nvdbId", "left").withColumn("target", target)


def change_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change request with what is known of its feature: newest version, end, and a verdict."""
    return request_targets(spark, data_dir, read_table(spark, data_dir, "change_requests")).select(
        "seq", "operation", "typeId", "nvdbId", "versjon", "newest_version", "ended", "target"
    )


def _related(path: str) -> Column:
    """All feature ids that the relationship list at ``path`` names."""
    none = F.array().cast("array<bigint>")
    return F.flatten(F.transform(F.col(path), lambda r: F.coalesce(r["vegobjekter"], none)))


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child links by the newest versions, with who lists them and who has landed."""
    raw = spread(read_landed(spark, data_dir, "feature_pages"))
    records = pg.feature_records(raw, ("id", "metadata", "relasjoner"))
    listed = records.select(
        *pg.scan_columns(records),
        _related("rec.relasjoner.foreldre").alias("parents"),
        _related("rec.relasjoner.barn").alias("children"),
    )
    return link_audit(cut_lineage(latest_rows(listed, ["parents", "children"])))


def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their attributes from runs that fetched all versions; others lack the old ones."""
    raw = spread(read_landed(spark, data_dir, "feature_pages"))
    history = raw.filter(F.col("request_url").contains("alle_versjoner=true"))
    return pg.feature_records(history, ("id", "metadata", "egenskaper"), pg.materialised_pages(raw))


def _first_values(entries: Column) -> Column:
    """Map from attribute id to the text of its first entry, hidden attributes left out."""
    ids = F.transform(entries, lambda e: e["id"])
    first = F.filter(
        entries, lambda e, i: (e["id"] < HIDDEN_ATTRIBUTE_ID) & (F.array_position(ids, e["id"]) == i + 1)
    )
    pairs = F.transform(first, lambda e: F.struct(e["id"].alias("id"), value_text(e["verdi"]).alias("verdi")))
    return F.map_from_entries(F.coalesce(pairs, F.array().cast("array<struct<id:bigint,verdi:string>>")))


def feature_changes_between(
    spark: SparkSession, data_dir: str, earlier: str = "2010-01-01", later: str = "2020-01-01"
) -> DataFrame:
    """Features that appeared or ended between two dates, and attribute values that differ."""
    records = full_history(spark, data_dir)
    was, now = flt.feature_valid_on(earlier), flt.feature_valid_on(later)
    rows = records.filter(was | now).select(
        *pg.scan_columns(records),
        F.coalesce(was, F.lit(False)).alias("was"),
        F.coalesce(now, F.lit(False)).alias("now"),
        _first_values(F.col("rec.egenskaper")).alias("attributes"),
    )
    return state_changes(rows, F.col("was"), F.col("now"))


def attribute_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute value of each feature with the days on which it held."""
    records = full_history(spark, data_dir)
    return value_history(records.select(*pg.scan_columns(records), _first_values(F.col("rec.egenskaper")).alias("attributes")))


def feature_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the landed records hold, with JSON types and counts, to spot schema drift."""
    return field_profile(pg.accepted_bodies(spread(read_landed(spark, data_dir, "feature_pages"))))


def placed_features(spark: SparkSession, data_dir: str, tidspunkt: str) -> DataFrame:
    """id, type_id and ``placements`` of every feature as it stood on a date."""
    records = pg.feature_records(spread(read_landed(spark, data_dir, "feature_pages")), ("id", "metadata", "lokasjon"))
    valid = records.filter(flt.feature_valid_on(tidspunkt) & F.col("rec.id").isNotNull())
    placed = valid.select(
        *pg.scan_columns(valid), placements(F.col("rec.lokasjon.stedfestinger")).alias("placements")
    )
    return latest_rows(placed, ["type_id", "placements"])


def features_on_segments(spark: SparkSession, data_dir: str, tidspunkt: str = "2020-01-01") -> DataFrame:
    """Which segments each feature's placements cover on a date, from where to where and how far.

    Features and segments without an id are left out.
    """
    landed = pg.segment_records(spread(read_landed(spark, data_dir, "segment_pages")))
    scan = seg.scan_segments(landed, ["startposisjon", "sluttposisjon", "startdato", "sluttdato"])
    on_date = scan.filter(F.col("id").isNotNull() & flt.valid_on(F.col("startdato"), F.col("sluttdato"), tidspunkt))
    segments = first_copies(on_date, ["veglenkesekvensid", "startposisjon", "sluttposisjon", "lengde"])
    return covered_segments(placed_features(spark, data_dir, tidspunkt), segments)


def _stretches_of(placed: DataFrame, type_id: int) -> DataFrame:
    """id, veglenkesekvensid, fra and til of the stretches on which features of a type lie."""
    stretches = placed.filter(F.col("type_id") == type_id).select("id", F.inline("placements"))
    return stretches.filter("b is not null").select(
        "id", F.col("k").alias("veglenkesekvensid"), F.col("a").alias("fra"), F.col("b").alias("til")
    )


def feature_type_overlaps(
    spark: SparkSession, data_dir: str, type_a: int = 9113, type_b: int = 9104, tidspunkt: str = "2025-01-01"
) -> DataFrame:
    """Where features of two types lie on the same stretch of road on a date."""
    placed = cut_lineage(placed_features(spark, data_dir, tidspunkt).filter(F.col("type_id").isin(type_a, type_b)))
    sides = [
        merged_stretches(_stretches_of(placed, kind), ["id", "veglenkesekvensid"]).withColumnRenamed("id", name)
        for kind, name in ((type_a, "a_id"), (type_b, "b_id"))
    ]
    return shared_stretches(*sides, "veglenkesekvensid")


def roads_without_feature(
    spark: SparkSession, data_dir: str, type_id: int = 9104, tidspunkt: str = "2025-01-01"
) -> DataFrame:
    """Drivable road stretches that no feature of a type covers on a date, with their length."""
    columns = ["veglenkesekvensid", "fylke", "startposisjon", "sluttposisjon", "lengde"]
    segments = drivable_on(spark, data_dir, tidspunkt, columns).filter("id is not null and startposisjon < sluttposisjon")
    segments = cut_lineage(segments.withColumnsRenamed({"id": "segment_id", "startposisjon": "start", "sluttposisjon": "end"}))
    stretches = _stretches_of(placed_features(spark, data_dir, tidspunkt), type_id)
    ranges = segments.select("segment_id", "veglenkesekvensid", F.col("start").alias("fra"), F.col("end").alias("til"))
    covered = shared_stretches(ranges, stretches, "veglenkesekvensid")
    share = F.col("lengde") * (F.col("til") - F.col("fra")) / (F.col("end") - F.col("start"))
    return open_stretches(segments, covered, "segment_id").select(
        "segment_id", "veglenkesekvensid", "fylke", "fra", "til", share.alias("lengde")
    )


# -- reference SQL (DuckDB) used by the tests -------------------------------------

CHANGE_REQUEST_TARGETS_SQL = pg.SCAN_FEATURES_SQL + """
, newest as (
  select *, row_number() over (partition by id order by versjon desc nulls last, run_id, page_no, position) as rn
  from scan
)
select r.seq, r.operation, r.typeId, r.nvdbId, r.versjon, n.versjon as newest_version,
       case when n.rn is not null then n.sluttdato is not null end as ended,
       case when n.rn is null then 'unknown'
            when n.type_id is distinct from r.typeId then 'other_type'
            when r.versjon is null or n.versjon is null then 'no_version'
            when r.versjon < n.versjon then 'older'
            when r.versjon > n.versjon then 'newer'
            else 'current' end as target
from change_requests r left join newest n on n.id = r.nvdbId and n.rn = 1"""
