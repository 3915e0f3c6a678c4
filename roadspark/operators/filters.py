"""Row filters of the service's query parameters, applied to landed data.

Comma-separated values are ORed; several filters are ANDed by chaining. Each
filter is a plain predicate, so Catalyst pushes it as far down the plan as
the record parse allows and several filters fuse into one ``Filter``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspark.functions.arrays import objects
from roadspark.functions.params import int_list, road_references, text_list

# Road number the service uses for internal test roads.
TEST_ROAD_NUMBER = 99999
# Phase of roads open to traffic.
DRIVABLE_PHASE = "V"


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value).strip()))


def valid_on(start: Column, end: Column, date: str | dt.date) -> Column:
    """Valid on ``date``: start on or before it, end absent or after it (end exclusive)."""
    d = _date(date)
    s, e = F.try_to_date(start), F.try_to_date(end)
    return (s <= d) & (end.isNull() | (e > d))


def any_in(arr: Column, values: list[int]) -> Column:
    """True when the integer list ``arr`` holds one of ``values``; null elements never match."""
    return F.coalesce(F.arrays_overlap(arr, F.array(*[F.lit(v) for v in values])), F.lit(False))


def reference_match(category: Column, phase: Column, number: Column, spec: str | list) -> Column:
    """OR over road-reference values: 'E' matches a category, 'EV6' category, phase and number."""
    cond = F.lit(False)
    for cat, fase, nummer in road_references(spec):
        term = category == F.lit(cat)
        if fase is not None:
            term = term & (phase == F.lit(fase)) & (number == F.lit(nummer))
        cond = cond | F.coalesce(term, F.lit(False))
    return cond


# -- feature records (record struct ``rec``) ---------------------------------

def feature_type_is(type_id: int) -> Column:
    return F.col("rec.metadata.type.id") == F.lit(type_id)


def feature_in_counties(fylke: str | list) -> Column:
    return any_in(F.col("rec.lokasjon.fylker"), int_list(fylke))


def feature_in_municipalities(kommune: str | list) -> Column:
    return any_in(F.col("rec.lokasjon.kommuner"), int_list(kommune))


def feature_on_roads(vegsystemreferanse: str | list) -> Column:
    refs = objects(F.col("rec.lokasjon.vegsystemreferanser"))

    def match(x):
        return reference_match(
            F.try_variant_get(x, "$.vegsystem.vegkategori", "string"),
            F.try_variant_get(x, "$.vegsystem.fase", "string"),
            F.try_variant_get(x, "$.vegsystem.nummer", "int"),
            vegsystemreferanse,
        )

    return F.coalesce(F.exists(refs, match), F.lit(False))


def feature_valid_on(tidspunkt: str | dt.date) -> Column:
    return valid_on(F.col("rec.metadata.startdato"), F.col("rec.metadata.sluttdato"), tidspunkt)


# -- road-network segments (flat columns) -----------------------------------

def not_test_road(nummer: Column | None = None) -> Column:
    """Drops road number 99999; a missing number is kept."""
    nummer = F.col("nummer") if nummer is None else nummer
    return ~nummer.eqNullSafe(TEST_ROAD_NUMBER)


def drivable(fase: Column | None = None) -> Column:
    """Phase exactly 'V'; a missing phase is dropped."""
    fase = F.col("fase") if fase is None else fase
    return F.coalesce(fase == F.lit(DRIVABLE_PHASE), F.lit(False))


def value_in(col: Column, values: list) -> Column:
    return F.coalesce(col.isin(values), F.lit(False))


def segment_in_counties(fylke: str | list, col: Column | None = None) -> Column:
    col = F.col("fylke") if col is None else col
    return value_in(col, int_list(fylke))


def segment_in_municipalities(kommune: str | list, col: Column | None = None) -> Column:
    col = F.col("kommune") if col is None else col
    return value_in(col, int_list(kommune))


def segment_link_types(veglenketype: str | list, col: Column | None = None) -> Column:
    col = F.col("veglenketype") if col is None else col
    return value_in(col, text_list(veglenketype))


def segment_detail_levels(detaljniva: str | list, col: Column | None = None) -> Column:
    col = F.col("detaljniva") if col is None else col
    return value_in(col, text_list(detaljniva))


def flat_segment_filter(
    vegsystemreferanse: str | list | None = None,
    fylke: str | list | None = None,
    kommune: str | list | None = None,
    tidspunkt: str | dt.date | None = None,
    veglenketype: str | list | None = None,
    detaljniva: str | list | None = None,
) -> Column:
    """All given filters at once, on the columns of the flat network table; none given keeps every row."""
    cond = F.lit(True)
    if vegsystemreferanse is not None:
        road = [F.col(f"vegsystemreferanse__vegsystem__{k}") for k in ("vegkategori", "fase", "nummer")]
        cond &= reference_match(*road, vegsystemreferanse)
    if fylke is not None:
        cond &= segment_in_counties(fylke)
    if kommune is not None:
        cond &= segment_in_municipalities(kommune)
    if tidspunkt is not None:
        cond &= valid_on(F.col("startdato"), F.col("sluttdato"), tidspunkt)
    if veglenketype is not None:
        cond &= segment_link_types(veglenketype)
    if detaljniva is not None:
        cond &= segment_detail_levels(detaljniva)
    return cond


def apply(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & c
    return df.filter(cond)
