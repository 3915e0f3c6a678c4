"""Changeset jobs over ``change_requests`` and saved ``changeset_files``."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.operators import changesets as cs
from roadspark.session import cut_lineage, read_table, read_landed, spread, work_dir
from roadspark.sinks.changesets import write_documents
from roadspark.sources import pages as pg
from roadspark.sources.changesets import readback

log = logging.getLogger(__name__)


class ChangesetConflict(RuntimeError):
    """Raised in strict mode when requests repeat a feature of a changeset."""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_requests")


def close_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close entries: one per (typeId, nvdbId), the lowest seq."""
    return cs.entries(_requests(spark, data_dir), cs.LUKK)


def restore_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore entries: one per (typeId, nvdbId), the lowest seq."""
    return cs.entries(_requests(spark, data_dir), cs.GJENOPPRETT)


def remove_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove entries: one per (typeId, nvdbId, versjon), the lowest seq."""
    return cs.entries(_requests(spark, data_dir), cs.FJERN)


def duplicate_object_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and restore requests that repeat an already requested feature."""
    return cs.duplicate_object_violations(_requests(spark, data_dir))


def dedup_object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove requests without repeated feature versions."""
    return cs.dedup_object_versions(_requests(spark, data_dir))


def changeset_documents(spark: SparkSession, data_dir: str, datakatalogversjon: str = cs.DEFAULT_CATALOGUE_VERSION) -> DataFrame:
    """One document per operation and feature type over all three operations."""
    return cs.documents_all_operations(_requests(spark, data_dir), datakatalogversjon)


def build_changesets(
    spark: SparkSession,
    requests: DataFrame,
    op: cs.Operation,
    output: str,
    datakatalogversjon: str = cs.DEFAULT_CATALOGUE_VERSION,
    strict: bool = False,
) -> DataFrame:
    """Build, check and write the changesets of one operation.

    Writes documents (one per line, in folders by typeId) under
    ``output/documents`` and, for close and restore, refused requests under
    ``output/quarantine`` with a ``status.json`` that records failure when
    any request was refused. ``strict`` raises ``ChangesetConflict`` after
    writing. Returns typeId, entry_count, document.
    """
    docs = cut_lineage(cs.documents(cs.entries(requests, op), op.name, datakatalogversjon))
    write_documents(docs, f"{output}/documents")
    refused = 0
    if not op.per_version:
        bad = cs.duplicate_object_violations(requests, (op.name,))
        bad.write.mode("errorifexists").parquet(f"{output}/quarantine")
        refused = spark.read.parquet(f"{output}/quarantine").count()
    status = {"operation": op.name, "ok": refused == 0, "quarantined": refused}
    spark.createDataFrame([(json.dumps(status),)], "value string").coalesce(1).write.text(f"{output}/status")
    if refused:
        log.error("%s changeset: %d repeated request(s) refused; see %s/quarantine", op.name, refused, output)
        if strict:
            first = spark.read.parquet(f"{output}/quarantine").orderBy("seq").select("seq", "label").first()
            raise ChangesetConflict(
                f"duplicate of {first.label} in the {op.name} changeset (request seq {first.seq}); "
                f"{refused} repeated request(s) in {output}/quarantine"
            )
    return docs


def close_changeset_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Close changesets per feature type; repeated features quarantined."""
    out = output or work_dir(spark, "close_changesets")
    return build_changesets(spark, _requests(spark, data_dir), cs.LUKK, out)


def restore_changeset_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Restore changesets per feature type; repeated features quarantined."""
    out = output or work_dir(spark, "restore_changesets")
    return build_changesets(spark, _requests(spark, data_dir), cs.GJENOPPRETT, out)


def remove_changeset_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Remove changesets per feature type; repeated feature versions dropped."""
    out = output or work_dir(spark, "remove_changesets")
    return build_changesets(spark, _requests(spark, data_dir), cs.FJERN, out)


def changeset_batches(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 4,
    output: str | None = None,
    datakatalogversjon: str = cs.DEFAULT_CATALOGUE_VERSION,
) -> DataFrame:
    """Changesets split into ``n_batches`` documents per operation and type.

    A feature always lands in batch ``nvdbId mod n_batches``; repeat rules
    apply per operation and type before batching. Documents are written one
    per line in folders by typeId.
    """
    docs = cs.documents_all_operations(_requests(spark, data_dir), datakatalogversjon, n_batches=n_batches)
    out = cut_lineage(docs)
    write_documents(out, output or work_dir(spark, "changeset_batches"))
    return out


def changeset_readback(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Saved changeset documents as one row per entry; unreadable ones quarantined."""
    entries, quarantine = readback(read_table(spark, data_dir, "changeset_files"))
    out = output or work_dir(spark, "changeset_readback")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return entries


def cascade_close_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features reached through child links from each cascading close request."""
    from roadspark.operators.graph import descendants
    from roadspark.operators.versions import latest_rows
    from roadspark.sources import pages as pg

    roots = cs.entries(_requests(spark, data_dir), cs.LUKK).filter(F.col("kaskadelukking") == cs.YES)
    roots = roots.select(F.col("seq").alias("root_seq"), F.col("nvdbId").alias("root_nvdbId"))
    recs = pg.feature_records(spread(read_landed(spark, data_dir, "feature_pages")), ("id", "metadata", "relasjoner"))
    flat = recs.select(
        "run_id",
        "page_no",
        "position",
        F.col("rec.id").alias("id"),
        F.col("rec.metadata.versjon").alias("versjon"),
        F.flatten(F.transform(F.col("rec.relasjoner.barn"), lambda b: F.coalesce(b["vegobjekter"], F.array().cast("array<bigint>")))).alias("children"),
    )
    latest = latest_rows(flat, ["children"])
    links = latest.select(F.col("id").alias("parent"), F.explode("children").alias("child")).filter(F.col("child").isNotNull())
    links = cut_lineage(links.dropDuplicates(["parent", "child"]))
    return descendants(roots, links)


def close_features_in_area(
    spark: SparkSession,
    data_dir: str,
    type_id: int = 9107,
    kommune: int = 6101,
    lukkedato: str = "2026-12-31",
    cascade: bool = False,
    output: str | None = None,
    datakatalogversjon: str = cs.DEFAULT_CATALOGUE_VERSION,
) -> DataFrame:
    """Close every current feature of a type in a municipality as one changeset.

    Current features are the newest versions whose end date is absent or
    after the closing date. Writes the close changeset document and returns
    its entries: nvdbId, versjon, lukkedato, kaskadelukking, typeId.
    """
    from roadspark.operators import filters as flt
    from roadspark.operators.versions import latest_rows
    from roadspark.sources import pages as pg

    recs = pg.feature_records(spread(read_landed(spark, data_dir, "feature_pages")), ("id", "metadata", "lokasjon"))
    flat = recs.select(
        "run_id",
        "page_no",
        "position",
        F.col("rec.id").alias("id"),
        F.col("rec.metadata.versjon").alias("versjon"),
        F.col("rec.metadata.type.id").alias("type_id"),
        F.col("rec.metadata.sluttdato").alias("sluttdato"),
        F.col("rec.lokasjon.kommuner").alias("kommuner"),
    )
    latest = latest_rows(flat, ["versjon", "type_id", "sluttdato", "kommuner"])
    close_on = F.lit(lukkedato).cast("date")
    chosen = latest.filter(
        (F.col("type_id") == type_id)
        & flt.any_in(F.col("kommuner"), [kommune])
        & (F.col("sluttdato").isNull() | (F.try_to_date("sluttdato") > close_on))
    )
    entries = cut_lineage(
        chosen.select(
            F.col("id").alias("nvdbId"),
            "versjon",
            F.lit(lukkedato).alias("lukkedato"),
            F.lit(cs.YES if cascade else cs.NO).alias("kaskadelukking"),
            F.lit(type_id).alias("typeId"),
        )
    )
    doc_rows = entries.select(
        F.col("nvdbId").alias("seq"), "lukkedato", "kaskadelukking", "typeId", "nvdbId", "versjon"
    )
    docs = cs.documents(doc_rows, cs.LUKK.name, datakatalogversjon)
    write_documents(docs, output or work_dir(spark, "close_features_in_area"))
    return entries


# -- reference SQL (DuckDB) used by the tests -------------------------------------

def _first_sql(op: str, keys: str, cols: str) -> str:
    return f"""
select {cols} from (
  select *, row_number() over (partition by {keys} order by seq) as rn
  from change_requests where operation = '{op}') where rn = 1"""


CLOSE_ENTRIES_SQL = _first_sql(
    "lukk", "typeId, nvdbId",
    "seq, lukkedato, case when kaskade then 'JA' else 'NEI' end as kaskadelukking, typeId, nvdbId, versjon",
)
RESTORE_ENTRIES_SQL = _first_sql(
    "gjenopprett", "typeId, nvdbId",
    "seq, case when kaskade then 'JA' else 'NEI' end as kaskadegjenoppretting, typeId, nvdbId, versjon",
)
REMOVE_ENTRIES_SQL = _first_sql(
    "fjern", "typeId, nvdbId, versjon",
    "seq, case when kaskade then 'JA' else 'NEI' end as kaskadefjerning, typeId, nvdbId, versjon",
)
DEDUP_OBJECT_VERSIONS_SQL = _first_sql("fjern", "typeId, nvdbId, versjon", "seq, typeId, nvdbId, versjon, kaskade")
DUPLICATE_OBJECT_VIOLATIONS_SQL = """
select seq, operation, typeId, nvdbId, versjon, first_seq,
       cast(nvdbId as varchar) || '-' || coalesce(cast(versjon as varchar), 'None') as label
from (select *, min(seq) over (partition by operation, typeId, nvdbId) as first_seq
      from change_requests where operation in ('lukk', 'gjenopprett'))
where seq > first_seq"""
CLOSE_FEATURES_IN_AREA_SQL = pg.SCAN_FEATURES_SQL + """
, newest as (
  select *, row_number() over (partition by id order by versjon desc nulls last, run_id, page_no, position) as rn
  from scan
)
select id as nvdbId, versjon, '2026-12-31' as lukkedato, 'NEI' as kaskadelukking, 9107 as typeId
from newest
where rn = 1 and type_id = 9107
  and list_contains(cast(json_extract(rec, '$.lokasjon.kommuner') as integer[]), 6101)
  and (sluttdato is null or try_cast(sluttdato as date) > date '2026-12-31')"""
