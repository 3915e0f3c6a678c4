"""The feature-type catalogue: attribute and relationship types per feature type.

The catalogue is a small dimension table that does not grow with the data.
Per-type column plans are read on the driver (a few dozen rows per type) to
name the columns of the wide feature table; everything else stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attribute ids from this value up are internal to the service and never
# become columns.
HIDDEN_ATTRIBUTE_ID = 100000

# Marker of geometry attributes in catalogue names (case-sensitive).
GEOMETRY_MARKER = "Geometri"


def catalogue_attributes(catalogue: DataFrame) -> DataFrame:
    """Attribute types that become columns, in catalogue order.

    Columns: type_id, position (0-based, skipped elements counted), attr_id,
    navn, label ('<id>.<navn>'), is_geometry.
    """
    rows = catalogue.select(F.col("id").alias("type_id"), F.posexplode("egenskapstyper").alias("position", "a"))
    rows = rows.filter(F.col("a.id") < HIDDEN_ATTRIBUTE_ID)
    return rows.select(
        "type_id",
        "position",
        F.col("a.id").alias("attr_id"),
        F.col("a.navn").alias("navn"),
        F.concat(F.col("a.id").cast("string"), F.lit("."), F.col("a.navn")).alias("label"),
        F.coalesce(F.col("a.navn").contains(GEOMETRY_MARKER), F.lit(False)).alias("is_geometry"),
    )


def catalogue_relationships(catalogue: DataFrame) -> DataFrame:
    """Parent and child types per feature type, in catalogue order.

    Columns: type_id, role ('parent' or 'child'), position, related_type_id,
    navn, label.
    """
    def side(list_name: str, role: str) -> DataFrame:
        rows = catalogue.select(
            F.col("id").alias("type_id"),
            F.posexplode(F.col(f"relasjonstyper.{list_name}")).alias("position", "r"),
        )
        return rows.select(
            "type_id",
            F.lit(role).alias("role"),
            "position",
            F.col("r.innhold.type.id").alias("related_type_id"),
            F.col("r.innhold.type.navn").alias("navn"),
            F.concat(F.col("r.innhold.type.id").cast("string"), F.lit("."), F.col("r.innhold.type.navn")).alias("label"),
        )

    return side("foreldre", "parent").unionByName(side("barn", "child"))


@dataclass(frozen=True)
class TypePlan:
    """Catalogue entries of one feature type that name wide-table columns."""

    type_id: int
    navn: str | None = None
    attributes: list[tuple[int, str]] = field(default_factory=list)
    parents: list[tuple[int, str]] = field(default_factory=list)
    children: list[tuple[int, str]] = field(default_factory=list)

    @property
    def geometry_attributes(self) -> list[tuple[int, str]]:
        return [(k, n) for k, n in self.attributes if n is not None and GEOMETRY_MARKER in n]


def _plan_from_row(row) -> TypePlan:
    attrs = [
        (a["id"], a["navn"])
        for a in (row["egenskapstyper"] or [])
        if a is not None and a["id"] is not None and a["id"] < HIDDEN_ATTRIBUTE_ID
    ]
    rel = row["relasjonstyper"]

    def side(name):
        items = (rel[name] if rel is not None else None) or []
        return [(r["innhold"]["type"]["id"], r["innhold"]["type"]["navn"]) for r in items if r is not None]

    return TypePlan(row["id"], row["navn"], attrs, side("foreldre"), side("barn"))


def type_plan(catalogue: DataFrame, type_id: int) -> TypePlan:
    """The catalogue entries of ``type_id``; raises for a type the catalogue lacks."""
    rows = catalogue.filter(F.col("id") == type_id).select("id", "navn", "egenskapstyper", "relasjonstyper").take(2)
    if not rows:
        raise KeyError(f"feature type {type_id} is not in the catalogue")
    return _plan_from_row(rows[0])


def all_type_plans(catalogue: DataFrame) -> list[TypePlan]:
    """Plans of every catalogue type. The catalogue is a fixed-size dimension."""
    rows = catalogue.select("id", "navn", "egenskapstyper", "relasjonstyper").orderBy("id").collect()
    return [_plan_from_row(r) for r in rows]
