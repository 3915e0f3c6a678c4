"""Changeset entries that register, update or correct features.

A request names the feature type, the feature (unless it is new), a placement
on the road network and, in a table of their own, attribute values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspark.operators.changesets import DEFAULT_CATALOGUE_VERSION, assemble, document_ends, first_requests

REGISTER = "registrer"
UPDATES = ("oppdater", "delvisOppdater")
CORRECTIONS = ("korriger", "delvisKorriger")

FEATURE_KEYS = ["operation", "typeId", "nvdbId", "versjon"]


def placement() -> Column:
    """Where a request puts its feature; null without a link sequence."""
    return F.when(F.col("veglenkesekvensid").isNotNull(), F.struct("veglenkesekvensid", "fra", "til"))


def with_values(requests: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``egenskaper``, the (id, verdi) of each request by ascending value_id; null if it has none."""
    ordered = F.array_sort(F.collect_list(F.struct("value_id", "id", "verdi")))
    lists = values.groupBy("seq").agg(
        F.transform(ordered, lambda v: F.struct(v["id"].alias("id"), v["verdi"].alias("verdi"))).alias("egenskaper")
    )
    return requests.join(lists, "seq", "left")


def register_entries(requests: DataFrame, values: DataFrame) -> DataFrame:
    """One entry per request for a new feature. Such requests never repeat one another."""
    new = requests.filter(F.col("operation") == REGISTER).select("seq", "typeId", placement().alias("stedfesting"))
    return with_values(new, values)


def update_entries(requests: DataFrame, values: DataFrame, operations: tuple[str, ...] = UPDATES) -> DataFrame:
    """One entry per operation and feature version: the first request; later ones go with their values."""
    asked = requests.filter(F.col("operation").isin(*operations)).withColumn("stedfesting", placement())
    first = first_requests(asked, FEATURE_KEYS, ["seq", "stedfesting"])
    return with_values(first.select("seq", *FEATURE_KEYS, "stedfesting"), values)


def edit_documents(requests: DataFrame, values: DataFrame, version: str = DEFAULT_CATALOGUE_VERSION) -> DataFrame:
    """One changeset document per operation and type: operation, typeId, entry_count, document."""

    def rendered(entries: DataFrame, *fields: str) -> DataFrame:
        text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        return entries.select("operation", "typeId", "seq", text.alias("e"))

    new = register_entries(requests, values).withColumn("operation", F.lit(REGISTER))
    changed = update_entries(requests, values, UPDATES + CORRECTIONS)
    items = rendered(new, "typeId", "stedfesting", "egenskaper").unionByName(
        rendered(changed, "typeId", "nvdbId", "versjon", "stedfesting", "egenskaper")
    )
    return assemble(items, ["operation", "typeId"], *document_ends(F.col("operation"), version))
