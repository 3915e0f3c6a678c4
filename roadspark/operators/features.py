"""The wide feature table: catalogue-named attribute, relationship, location
and geometry columns over parsed feature records.

Columns are built in one projection over the record struct ``rec``, so the
table is a narrow transformation of the record scan: no shuffle, no pivot.
Attribute and relationship matches use the first list entry with the wanted
id, found with ``array_position`` over the projected ids and computed once per
column group member before its fields are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspark.functions.arrays import first_match
from roadspark.functions.numbers import double_text
from roadspark.operators.location import location_group
from roadspark.sources.catalogue import GEOMETRY_MARKER, HIDDEN_ATTRIBUTE_ID, TypePlan

# Quality parameters of geometry attributes, as column suffixes; the source
# key in ``kvalitet`` is the same word with a lower-case first letter.
QUALITY_PARAMS = [
    "Målemetode",
    "Datafangstmetode",
    "Nøyaktighet",
    "Synbarhet",
    "MålemetodeHøyde",
    "DatafangstmetodeHøyde",
    "NøyaktighetHøyde",
]
# Capture fields read from the attribute entry itself: (suffix, entry key).
CAPTURE_FIELDS = [("Datafangstdato", "datafangstdato"), ("Høydereferanse", "høydereferanse")]

BASE_COLUMNS = [
    ("nvdbId", "id"),
    ("VT_ID", "metadata.type.id"),
    ("VT_Navn", "metadata.type.navn"),
    ("Versjon", "metadata.versjon"),
    ("Startdato", "metadata.startdato"),
    ("Sluttdato", "metadata.sluttdato"),
    ("Sist_modifisert", "metadata.sist_modifisert"),
]

GEOMETRY_COLUMNS = [
    ("Geometri", "wkt"),
    ("Geometrilengde", "lengde"),
    ("Geometriareal", "areal"),
    ("Geometri_SRID", "srid"),
    ("Har_egengeometri", "egengeometri"),
]

ROW_KEYS = ["run_id", "page_no", "position"]


def ascii_name(text: str) -> str:
    """Column-safe spelling: å as a, ø as o, æ as ae."""
    return text.replace("å", "a").replace("ø", "o").replace("æ", "ae").replace("Å", "A").replace("Ø", "O").replace("Æ", "AE")


@dataclass(frozen=True)
class ColumnGroups:
    """Which column groups the wide table carries."""

    attributes: bool = True
    geometry_quality: bool = True
    relationships: bool = True
    road_reference: bool = True
    geometry: bool = True


@dataclass(frozen=True)
class OutColumn:
    name: str  # DataFrame column name (ASCII)
    header: str  # written header (catalogue spelling)
    group: str
    expr: Column


def value_text(v: Column) -> Column:
    """Text of an attribute value: strings as is, booleans 'true'/'false',
    numbers as written.

    A variant keeps a decimal's digits but drops trailing zeros of the
    fraction, so a value written with a zero fraction ('75.0') comes back as
    a decimal of scale 0; it gets its '.0' back here, which distinguishes it
    from the integer 75. Decimals of 19 digits and more without a fraction
    are integers that no long can hold. Numbers with an exponent, and those with
    more digits than a double holds, are written as the double that they stand for.
    """
    kind = F.schema_of_variant(v)
    zero_fraction = kind.rlike(r"^DECIMAL\((\d|1[0-8]),0\)$")
    as_double = kind.rlike(r"^(DOUBLE|DECIMAL\((1[6-9]|[23]\d),[1-9]\d*\))$")
    return (
        F.when(zero_fraction, F.concat(v.cast("string"), F.lit(".0")))
        .when(as_double, double_text(v.try_cast("double")))
        .otherwise(v.cast("string"))
    )


def _attr_match(k: int) -> str:
    return f"_attr_{k}"


def _rel_match(role: str, k: int) -> str:
    return f"_{role}_{k}"


def match_columns(plan: TypePlan, groups: ColumnGroups) -> list[Column]:
    """First matching attribute and relationship entries, one column per id."""
    cols = []
    if groups.attributes:
        ents = F.col("rec.egenskaper")
        for k, _ in plan.attributes:
            cols.append(first_match(ents, lambda e: e["id"], F.lit(k).cast("bigint")).alias(_attr_match(k)))
    if groups.relationships:
        for role, path, items in (("parent", "rec.relasjoner.foreldre", plan.parents), ("child", "rec.relasjoner.barn", plan.children)):
            arr = F.col(path)
            for k, _ in items:
                cols.append(first_match(arr, lambda r: r["type"]["id"], F.lit(k)).alias(_rel_match(role, k)))
    return cols


def quality_columns(k: int, navn: str) -> list[OutColumn]:
    """The seven quality columns of geometry attribute ``k``."""
    m, label = F.col(_attr_match(k)), f"ET_{k}.{navn}"
    return [
        OutColumn(f"ET_{k}_{ascii_name(p)}", f"{label}.{p}", "attribute", m["kvalitet"][p[0].lower() + p[1:]])
        for p in QUALITY_PARAMS
    ]


def capture_columns(k: int, navn: str) -> list[OutColumn]:
    """Capture date and height reference of geometry attribute ``k``."""
    m, label = F.col(_attr_match(k)), f"ET_{k}.{navn}"
    return [OutColumn(f"ET_{k}_{ascii_name(s)}", f"{label}.{s}", "attribute", m[key]) for s, key in CAPTURE_FIELDS]


def attribute_columns(plan: TypePlan, with_quality: bool = True) -> list[OutColumn]:
    """ET_<id> columns, each geometry attribute followed by its quality and capture columns."""
    out = []
    for k, navn in plan.attributes:
        out.append(OutColumn(f"ET_{k}", f"ET_{k}.{navn}", "attribute", value_text(F.col(_attr_match(k))["verdi"])))
        if with_quality and navn is not None and GEOMETRY_MARKER in navn:
            out += quality_columns(k, navn) + capture_columns(k, navn)
    return out


def relationship_columns(plan: TypePlan) -> list[OutColumn]:
    """Forelder_<id> per parent type, then Barn_<id> per child type."""
    out = []
    for k, navn in plan.parents:
        out.append(OutColumn(f"Forelder_{k}", f"Forelder_{k}.{navn}", "relationship", F.col(_rel_match("parent", k))["vegobjekter"]))
    for k, navn in plan.children:
        out.append(OutColumn(f"Barn_{k}", f"Barn_{k}.{navn}", "relationship", F.col(_rel_match("child", k))["vegobjekter"]))
    return out


def base_columns() -> list[OutColumn]:
    return [OutColumn(n, n, "base", F.col(f"rec.{p}")) for n, p in BASE_COLUMNS]


def location_columns() -> list[OutColumn]:
    return [OutColumn(a, w, "location", c) for a, w, c in location_group()]


def geometry_columns() -> list[OutColumn]:
    return [OutColumn(n, n, "geometry", F.col(f"rec.geometri.{p}")) for n, p in GEOMETRY_COLUMNS]


def table_columns(plan: TypePlan, groups: ColumnGroups = ColumnGroups()) -> list[OutColumn]:
    """Ordered output columns of the wide table for one type."""
    cols = base_columns()
    if groups.attributes:
        cols += attribute_columns(plan, groups.geometry_quality)
    if groups.relationships:
        cols += relationship_columns(plan)
    if groups.road_reference:
        cols += location_columns()
    if groups.geometry:
        cols += geometry_columns()
    return cols


def feature_table(
    records: DataFrame,
    plan: TypePlan,
    groups: ColumnGroups = ColumnGroups(),
    keys: list[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Wide table of ``records`` for one type and the written headers of its columns.

    ``keys`` are record columns carried in front (e.g. run_id, page_no,
    position); they have no written header.
    """
    keys = keys or []
    cols = table_columns(plan, groups)
    staged = records.select(*keys, "rec", *match_columns(plan, groups))
    table = staged.select(*keys, *[c.expr.alias(c.name) for c in cols])
    return table, [c.header for c in cols]


def selected_columns(records: DataFrame, cols: list[OutColumn], plan: TypePlan, groups: ColumnGroups, keys: list[str]) -> DataFrame:
    """Only ``cols`` of the wide table (used by the per-group queries)."""
    staged = records.select(*keys, "rec", *match_columns(plan, groups))
    return staged.select(*keys, *[c.expr.alias(c.name) for c in cols])


def column_plan(catalogue: DataFrame) -> DataFrame:
    """Ordered written column names of the wide table for every catalogue type.

    Columns: type_id, position, column_name, column_group. Built from the
    catalogue alone with array expressions, one row per column.
    """
    def lit_items(names, group):
        return F.array(*[F.struct(F.lit(n).alias("n"), F.lit(group).alias("g")) for n in names])

    suffixes = [*QUALITY_PARAMS, *[s for s, _ in CAPTURE_FIELDS]]
    base = lit_items([n for n, _ in BASE_COLUMNS], "base")

    def attr_items(a):
        label = F.concat(F.lit("ET_"), a["id"].cast("string"), F.lit("."), a["navn"])
        extra = F.when(
            F.coalesce(a["navn"].contains(GEOMETRY_MARKER), F.lit(False)),
            F.transform(F.array(*[F.lit(s) for s in suffixes]), lambda s: F.concat(label, F.lit("."), s)),
        ).otherwise(F.array().cast("array<string>"))
        names = F.concat(F.array(label), extra)
        return F.transform(names, lambda n: F.struct(n.alias("n"), F.lit("attribute").alias("g")))

    attrs = F.flatten(
        F.transform(F.filter(F.coalesce(F.col("egenskapstyper"), F.array()), lambda a: a["id"] < HIDDEN_ATTRIBUTE_ID), attr_items)
    )

    def rel_items(path, prefix):
        arr = F.coalesce(F.col(path), F.array())
        return F.transform(
            arr,
            lambda r: F.struct(
                F.concat(F.lit(prefix), r["innhold"]["type"]["id"].cast("string"), F.lit("."), r["innhold"]["type"]["navn"]).alias("n"),
                F.lit("relationship").alias("g"),
            ),
        )

    loc = lit_items([c.header for c in location_columns()], "location")
    geo = lit_items([n for n, _ in GEOMETRY_COLUMNS], "geometry")
    items = F.concat(base, attrs, rel_items("relasjonstyper.foreldre", "Forelder_"), rel_items("relasjonstyper.barn", "Barn_"), loc, geo)
    out = catalogue.select(F.col("id").alias("type_id"), F.posexplode(items).alias("position", "c"))
    return out.select("type_id", "position", F.col("c.n").alias("column_name"), F.col("c.g").alias("column_group"))
