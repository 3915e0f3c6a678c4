"""Per-feature summaries of ``lokasjon``: lists, sets, flags and placements.

Each function returns ``(ascii_name, written_name, Column)`` triples over a
records DataFrame whose record struct is ``rec``. Lists keep order and
duplicates, sets are distinct and sorted with one null last, flags are never
null. An absent or null list gives null (flags: false); an empty list gives [].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspark.functions.arrays import field_list, has_key, value_set

LOC = "rec.lokasjon"


def _loc(name: str) -> Column:
    return F.col(f"{LOC}.`{name}`")


def _list_of_objects(arr: Column, path: str, type_: str) -> Column:
    # filter/transform keep a null list null; objects() keeps [] as [].
    return F.when(arr.isNotNull(), field_list(arr, path, type_))


def location_lists() -> list[tuple[str, str, Column]]:
    """Contract areas, road managers, address names and codes, national routes."""
    adr = _loc("adresser")
    return [
        ("Kontraktsomrader", "Kontraktsområder", _list_of_objects(_loc("kontraktsområder"), "$.navn", "string")),
        ("Vegforvaltere", "Vegforvaltere", _list_of_objects(_loc("vegforvaltere"), "$.vegforvalter", "string")),
        ("Adresser", "Adresser", _list_of_objects(adr, "$.navn", "string")),
        ("Adressekoder", "Adressekoder", _list_of_objects(adr, "$.adressekode", "int")),
        ("Riksvegruter", "Riksvegruter", _list_of_objects(_loc("riksvegruter"), "$.riksvegrute", "string")),
    ]


def road_reference_summary() -> list[tuple[str, str, Column]]:
    """Sets of category, phase, number, direction, side position; list of short forms."""
    refs = _loc("vegsystemreferanser")
    return [
        ("Vegkategorier", "Vegkategorier", value_set(refs, "$.vegsystem.vegkategori", "string")),
        ("Vegfaser", "Vegfaser", value_set(refs, "$.vegsystem.fase", "string")),
        ("Vegnumre", "Vegnumre", value_set(refs, "$.vegsystem.nummer", "int")),
        ("Vegsystemreferanseretning", "Vegsystemreferanseretning", value_set(refs, "$.metrertLokasjon.retning", "string")),
        ("Sideposisjoner", "Sideposisjoner", value_set(refs, "$.metrertLokasjon.sideposisjon", "string")),
        ("Vegsystemreferanser", "Vegsystemreferanser", _list_of_objects(refs, "$.kortform", "string")),
    ]


def road_reference_flags() -> list[tuple[str, str, Column]]:
    """Whether any reference has a section, junction or side-facility key."""
    refs = _loc("vegsystemreferanser")
    return [
        ("Strekning", "Strekning", has_key(refs, "strekning")),
        ("Kryssystem", "Kryssystem", has_key(refs, "kryssystem")),
        ("Sideanlegg", "Sideanlegg", has_key(refs, "sideanlegg")),
    ]


def placement_summary() -> list[tuple[str, str, Column]]:
    """Municipalities, counties, placements, placement types, length, geometry."""
    sted = _loc("stedfestinger")
    return [
        ("Kommuner", "Kommuner", _loc("kommuner")),
        ("Fylker", "Fylker", _loc("fylker")),
        ("Stedfestinger", "Stedfestinger", _list_of_objects(sted, "$.kortform", "string")),
        ("Stedfestingstyper", "Stedfestingstyper", value_set(sted, "$.type", "string")),
        ("Stedfestingslengde", "Stedfestingslengde", _loc("lengde")),
        ("Lokasjonsgeometri", "Lokasjonsgeometri", F.col(f"{LOC}.geometri.wkt")),
    ]


# Order of the location group in the wide feature table.
LOCATION_ORDER = [
    "Kommuner", "Fylker", "Vegforvaltere", "Kontraktsomrader", "Adresser", "Adressekoder",
    "Riksvegruter", "Vegkategorier", "Vegfaser", "Vegnumre", "Vegsystemreferanser",
    "Vegsystemreferanseretning", "Sideposisjoner", "Strekning", "Kryssystem", "Sideanlegg",
    "Stedfestinger", "Stedfestingstyper", "Stedfestingslengde", "Lokasjonsgeometri",
]


def location_group() -> list[tuple[str, str, Column]]:
    """All 20 location columns in table order."""
    by_name = {
        t[0]: t
        for t in location_lists() + road_reference_summary() + road_reference_flags() + placement_summary()
    }
    return [by_name[n] for n in LOCATION_ORDER]


__all__ = [
    "location_lists",
    "road_reference_summary",
    "road_reference_flags",
    "placement_summary",
    "location_group",
    "LOCATION_ORDER",
]
