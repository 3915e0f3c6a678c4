"""Before and after changesets are sent: what is wrong, in which order, and what became of them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspark.operators import changesets as cs
from roadspark.operators.graph import layers
from roadspark.operators.versions import newest_first_key
from roadspark.plans.checks import relationship_audit, request_targets
from roadspark.plans.network import scan_segments
from roadspark.session import cut_lineage, read_landed, read_table, spread, work_dir, written_once
from roadspark.sinks.changesets import write_documents
from roadspark.sources import pages as pg
from roadspark.sources.catalogue import HIDDEN_ATTRIBUTE_ID
from roadspark.sources.changesets import readback

log = logging.getLogger(__name__)

# How values of an attribute must be written, by its datatype in the catalogue; other types take any text.
WHOLE_NUMBER = r"-?(0|[1-9]\d*)"
VALUE_PATTERNS = {
    "Heltall": WHOLE_NUMBER,
    "Flyttall": WHOLE_NUMBER + r"(\.\d+)?([eE][+-]?\d+)?",
    "Boolsk": "true|false",
    "Dato": r"\d{4}-\d{2}-\d{2}",
}


def close_order(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Close entries with the wave in which each can be closed: children before their parents.

    A feature on a cycle of links, or above one, has no wave. Under ``output``,
    ``documents`` holds one changeset per wave and type, and ``without_wave``
    the entries that can't be ordered.
    """
    out = output or work_dir(spark, "close_order")
    entries = cut_lineage(cs.entries(read_table(spark, data_dir, "change_requests"), cs.LUKK))
    asked = entries.select("nvdbId").distinct()
    links = relationship_audit(spark, data_dir).select(F.col("parent_id").alias("parent"), F.col("child_id").alias("child"))
    for side in ("parent", "child"):
        links = links.join(asked.withColumnRenamed("nvdbId", side), side, "left_semi")
    links = cut_lineage(links)
    children = links.groupBy(F.col("parent").alias("nvdbId")).agg(F.count("*").alias("children"))
    waves = layers(links).select(F.col("node").alias("nvdbId"), "layer")
    ordered = entries.join(children, "nvdbId", "left").join(waves, "nvdbId", "left").select(
        *entries.columns, F.coalesce("children", F.lit(0).cast("long")).alias("children"),
        F.when(F.col("children").isNull(), 1).otherwise(F.col("layer")).alias("wave"),
    )
    ordered = written_once(ordered, f"{out}/entries")
    placed = ordered.filter("wave is not null").drop("children")
    write_documents(cs.documents(placed, cs.LUKK.name, group_cols=("wave", "typeId")), f"{out}/documents", ("wave", "typeId"))
    stuck = written_once(ordered.filter("wave is null").select("seq", "typeId", "nvdbId"), f"{out}/without_wave")
    if not stuck.isEmpty():
        log.warning("some features can't be ordered, as their links form cycles; see %s/without_wave", out)
    return ordered.select("seq", "typeId", "nvdbId", "children", "wave")


def changeset_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every entry of the saved changesets, by the last extract run begun after it was saved.

    ``outcome`` is 'done', 'open', or 'not_seen' if no such run holds the feature.
    """
    files = read_table(spark, data_dir, "changeset_files")
    entries = readback(files)[0].filter(F.col("operation").isin(*cs.OPERATIONS))
    entries = cut_lineage(entries.join(files.select("path", "saved_at"), "path"))
    raw = spread(read_landed(spark, data_dir, "feature_pages"))
    pages = pg.materialised_pages(raw)
    runs = pages.filter("page_no = 1").select(
        "run_id", F.col("fetched_at").alias("begun"), F.col("request_url").contains("alle_versjoner=true").alias("all_versions")
    )
    records = pg.feature_records(raw, ("id", "metadata"), pages)
    seen = (
        records.select(*pg.scan_columns(records))
        .join(entries.select(F.col("nvdbId").alias("id")).distinct(), "id", "left_semi")
        .groupBy("run_id", F.col("id").alias("nvdbId"))
        .agg(F.min_by("sluttdato", newest_first_key()).alias("sluttdato"), F.collect_set("versjon").alias("versions"))
        .join(runs, "run_id")
    )
    removes = F.col("operation") == cs.FJERN.name
    judged = (
        entries.join(seen, "nvdbId")
        .filter((F.col("begun") > F.col("saved_at")) & (~removes | F.col("all_versions")))
        .groupBy("path", "position")
        .agg(F.max_by(F.struct("run_id", "sluttdato", "versions"), F.struct("begun", "run_id")).alias("run"))
    )
    ended = F.col("run.sluttdato").isNotNull()
    done = (
        F.when(F.col("operation") == cs.LUKK.name, ended)
        .when(F.col("operation") == cs.GJENOPPRETT.name, ~ended)
        .otherwise(F.coalesce(~F.array_contains("run.versions", F.col("versjon")), F.lit(False)))
    )
    outcome = F.when(F.col("run").isNull(), "not_seen").when(done, "done").otherwise("open")
    return entries.join(judged, ["path", "position"], "left").select(
        "path", "position", "operation", "typeId", "nvdbId", "versjon", "run.run_id", "run.sluttdato", outcome.alias("outcome")
    )


def edit_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that is wrong with the edit requests and their values, one row per problem."""
    requests, values = (read_table(spark, data_dir, name) for name in ("edit_requests", "edit_values"))
    catalogue = read_table(spark, data_dir, "type_catalogue")
    types = catalogue.select(F.col("id").alias("typeId"), F.lit(True).alias("known_type"))
    links = scan_segments(spark, data_dir).select("veglenkesekvensid").distinct().withColumn("known_link", F.lit(True))
    checked = request_targets(spark, data_dir, requests).join(types, "typeId", "left").join(links, "veglenkesekvensid", "left")
    target = (F.col("operation") != "registrer") & (F.col("target") != "current")
    of_requests = checked.select("seq", F.lit(None).cast("bigint").alias("value_id"), F.explode(F.array_compact(F.array(
        F.when(F.col("known_type").isNull(), "unknown_type"),
        F.when(F.col("veglenkesekvensid").isNotNull() & F.col("known_link").isNull(), "unknown_link"),
        F.when(target, F.col("target")),
    ))).alias("problem"))

    attributes = catalogue.select(F.col("id").alias("typeId"), F.inline("egenskapstyper")).filter(F.col("id") < HIDDEN_ATTRIBUTE_ID)
    datatypes = attributes.groupBy("typeId", "id").agg(F.first("datatype").alias("datatype")).withColumn("known_attribute", F.lit(True))
    asked = requests.join(types, "typeId", "left").select("seq", "typeId", "known_type", F.lit(True).alias("known_request"))
    earlier = F.row_number().over(Window.partitionBy("seq", "id").orderBy("value_id")) > 1
    read = values.withColumn("repeated", earlier).join(asked, "seq", "left").join(F.broadcast(datatypes), ["typeId", "id"], "left")
    fits = F.lit(True)
    for datatype, pattern in VALUE_PATTERNS.items():
        fits = F.when(F.col("datatype") == datatype, F.col("verdi").rlike(rf"\A({pattern})\z")).otherwise(fits)
    fits &= (F.coalesce("datatype", F.lit("")) != "Dato") | F.try_to_date("verdi").isNotNull()
    requested = F.col("known_request").isNotNull()
    of_values = read.select("seq", "value_id", F.explode(F.array_compact(F.array(
        F.when(~requested, "no_request"),
        F.when(requested & F.col("repeated"), "repeated_attribute"),
        F.when(F.col("known_type") & F.col("known_attribute").isNull(), "unknown_attribute"),
        F.when(F.col("known_attribute") & F.col("verdi").isNotNull() & ~fits, "wrong_datatype"),
    ))).alias("problem"))
    return of_requests.unionByName(of_values)
