"""Saved changeset documents read back as entries.

A readable document is one JSON object whose keys are ``datakatalogversjon``
and exactly one operation key holding an object with a ``vegobjekter`` list.
Anything else is quarantined by path. Bodies are parsed as ``VARIANT``, so
indentation, key order inside entries and value types do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_KEY = "datakatalogversjon"


def parse_documents(files: DataFrame) -> DataFrame:
    """path, readable, operation, datakatalogversjon, entries (array<variant>)."""
    doc = F.try_parse_json("body")
    top = doc.try_cast("map<string,variant>")
    rows = files.select("path", top.alias("_m"))
    keys = F.map_keys("_m")
    op_keys = F.filter(keys, lambda k: k != F.lit(VERSION_KEY))
    op = F.get(op_keys, 0)
    entries = F.try_variant_get(F.try_element_at(F.col("_m"), op), "$.vegobjekter", "array<variant>")
    readable = (
        F.col("_m").isNotNull()
        & (F.size(keys) == 2)
        & F.array_contains(keys, F.lit(VERSION_KEY))
        & entries.isNotNull()
    )
    return rows.select(
        "path",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        op.alias("operation"),
        F.try_element_at(F.col("_m"), F.lit(VERSION_KEY)).cast("string").alias("datakatalogversjon"),
        entries.alias("entries"),
    )


def readback(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of readable documents and the quarantined paths.

    Entries: path, position, operation, datakatalogversjon, typeId, nvdbId,
    versjon, cascade (value of the entry key starting with 'kaskade'),
    lukkedato. Quarantine: path.
    """
    docs = parse_documents(files)
    good = docs.filter("readable")
    rows = good.select("path", "operation", "datakatalogversjon", F.posexplode("entries").alias("position", "e"))
    em = F.col("e").try_cast("map<string,variant>")
    cascade_key = F.get(F.filter(F.map_keys(em), lambda k: k.startswith("kaskade")), 0)
    out = rows.select(
        "path",
        "position",
        "operation",
        "datakatalogversjon",
        F.try_variant_get("e", "$.typeId", "int").alias("typeId"),
        F.try_variant_get("e", "$.nvdbId", "bigint").alias("nvdbId"),
        F.try_variant_get("e", "$.versjon", "int").alias("versjon"),
        F.try_element_at(em, cascade_key).cast("string").alias("cascade"),
        F.try_variant_get("e", "$.lukkedato", "string").alias("lukkedato"),
    )
    quarantine = docs.filter(~F.col("readable")).select("path")
    return out, quarantine
