"""Declared schemas of landed pages and their records.

Leaf types that the service does not fix are ``VARIANT``:

* ``egenskaper[].verdi`` holds text, numbers, booleans, dates or WKT by
  attribute type; a variant keeps a number as written.
* ``strekning``, ``kryssystem`` and ``sideanlegg`` of a road-system reference
  only matter by presence; a variant tells a JSON null (present) from an
  absent key.
* Location lists may hold scalars among their records. A scalar inside a
  typed ``array<struct>`` nulls the whole list in Spark's JSON reader, so
  these lists are ``array<variant>`` and readers keep the object elements.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _V = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.VariantType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEATURE_METADATA = _struct(
    ("type", _struct(("id", _I), ("navn", _S))),
    ("versjon", _I),
    ("startdato", _S),
    ("sluttdato", _S),
    ("sist_modifisert", _S),
)

# Quality keys of an attribute entry, as the service writes them.
QUALITY = _struct(
    ("målemetode", _S),
    ("datafangstmetode", _S),
    ("nøyaktighet", _I),
    ("synbarhet", _S),
    ("målemetodeHøyde", _S),
    ("datafangstmetodeHøyde", _S),
    ("nøyaktighetHøyde", _I),
)

ATTRIBUTE_ENTRY = _struct(
    ("id", _L),
    ("navn", _S),
    ("egenskapstype", _S),
    ("verdi", _V),
    ("datafangstdato", _S),
    ("høydereferanse", _S),
    ("kvalitet", QUALITY),
)

RELATION_ENTRY = _struct(
    ("listeid", _L),
    ("type", _struct(("id", _I))),
    ("vegobjekter", T.ArrayType(_L)),
)

LOCATION = _struct(
    ("kommuner", T.ArrayType(_I)),
    ("fylker", T.ArrayType(_I)),
    ("kontraktsområder", T.ArrayType(_V)),
    ("vegforvaltere", T.ArrayType(_V)),
    ("adresser", T.ArrayType(_V)),
    ("riksvegruter", T.ArrayType(_V)),
    ("vegsystemreferanser", T.ArrayType(_V)),
    ("stedfestinger", T.ArrayType(_V)),
    ("lengde", _D),
    ("geometri", _struct(("wkt", _S), ("srid", _I))),
)

GEOMETRY = _struct(
    ("wkt", _S),
    ("srid", _I),
    ("lengde", _D),
    ("areal", _D),
    ("egengeometri", _B),
)

# Parts of a feature record; a job parses only the parts it reads, which
# keeps JSON decoding cost proportional to the columns used.
FEATURE_PARTS: dict[str, T.DataType] = {
    "id": _L,
    "href": _S,
    "metadata": FEATURE_METADATA,
    "egenskaper": T.ArrayType(ATTRIBUTE_ENTRY),
    "relasjoner": _struct(
        ("foreldre", T.ArrayType(RELATION_ENTRY)), ("barn", T.ArrayType(RELATION_ENTRY))
    ),
    "lokasjon": LOCATION,
    "geometri": GEOMETRY,
}

SCAN_PARTS = ("id", "metadata")


def feature_record_schema(parts: tuple[str, ...] | None = None) -> T.StructType:
    """The declared feature record schema, limited to ``parts`` when given."""
    names = list(FEATURE_PARTS) if parts is None else [p for p in FEATURE_PARTS if p in parts]
    return T.StructType([T.StructField(n, FEATURE_PARTS[n], True) for n in names])


def page_schema(record: T.DataType) -> T.StructType:
    """Schema of a page body whose ``objekter`` elements have type ``record``."""
    return _struct(("objekter", T.ArrayType(record)), ("_corrupt_record", _S))


# Page-level view of a body: only the paging metadata. ``objekter`` is
# declared as empty records so the reader counts elements without decoding
# them. Both metadata leaves are variants, so no value type can make the
# parse fail; the corrupt-record column flags bodies that are not JSON.
PAGE_META_SCHEMA = _struct(
    ("metadata", _struct(("returnert", _V), ("neste", _struct(("href", _V))))),
    ("objekter", T.ArrayType(T.StructType([]))),
    ("_corrupt_record", _S),
)

JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
}

# Road-network segment fields that jobs project, as (key path, type). The
# segment record itself is read with an open schema (``VARIANT``), so fields
# outside this list pass through unparsed and new fields do not break reads.
SEGMENT_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("veglenkesekvensid", "bigint"),
    ("startposisjon", "double"),
    ("sluttposisjon", "double"),
    ("kortform", "string"),
    ("veglenkenummer", "int"),
    ("segmentnummer", "int"),
    ("veglenketype", "string"),
    ("detaljniva", "string"),
    ("typeVeg", "string"),
    ("fylke", "int"),
    ("kommune", "int"),
    ("lengde", "double"),
    ("vegsystemreferanse.vegsystem.vegkategori", "string"),
    ("vegsystemreferanse.vegsystem.fase", "string"),
    ("vegsystemreferanse.vegsystem.nummer", "int"),
    ("vegsystemreferanse.kortform", "string"),
    ("startdato", "string"),
    ("sluttdato", "string"),
    ("geometri.wkt", "string"),
    ("geometri.srid", "int"),
    ("feltoversikt", "array<string>"),
]

SEGMENT_PAGE_SCHEMA = page_schema(_V)
