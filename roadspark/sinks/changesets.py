"""Changeset documents written as text, one JSON document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_documents(docs: DataFrame, path: str, partition_cols: tuple[str, ...] = ("typeId",)) -> str:
    """Write the ``document`` column as UTF-8 text in folders by ``partition_cols``."""
    docs.select(*partition_cols, "document").write.mode("errorifexists").partitionBy(*partition_cols).text(path)
    return path
