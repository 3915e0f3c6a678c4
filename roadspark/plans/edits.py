"""Changeset jobs over ``edit_requests`` and the attribute values in ``edit_values``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadspark.operators import edits
from roadspark.operators.changesets import DEFAULT_CATALOGUE_VERSION
from roadspark.session import read_table, work_dir, written_once
from roadspark.sinks.changesets import write_documents


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "edit_requests"), read_table(spark, data_dir, "edit_values")


def register_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries for new features: seq, typeId, stedfesting, egenskaper."""
    return edits.register_entries(*_tables(spark, data_dir))


def update_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of full and partial updates, one per operation and feature version."""
    return edits.update_entries(*_tables(spark, data_dir))


def edit_changeset_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    datakatalogversjon: str = DEFAULT_CATALOGUE_VERSION,
) -> DataFrame:
    """Register, update and correct changesets, one document per operation and type.

    ``output`` gets the documents as text in folders by operation and type
    (``documents``) and the returned table as Parquet (``rows``).
    """
    out = output or work_dir(spark, "edit_changesets")
    docs = written_once(edits.edit_documents(*_tables(spark, data_dir), datakatalogversjon), f"{out}/rows")
    write_documents(docs, f"{out}/documents", ("operation", "typeId"))
    return docs
