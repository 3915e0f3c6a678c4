"""Road-network segments read with an open schema.

A segment record is a ``VARIANT``; jobs project the fields they need by key
path with ``try_variant_get``, so unexpected fields or value types in the
landed JSON never fail a read and a missing field or null parent gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspark.schemas import SEGMENT_FIELDS

SCAN_FIELDS = [
    ("id", "id", "bigint"),
    ("veglenkesekvensid", "veglenkesekvensid", "bigint"),
    ("kommune", "kommune", "int"),
    ("fase", "vegsystemreferanse.vegsystem.fase", "string"),
    ("nummer", "vegsystemreferanse.vegsystem.nummer", "int"),
    ("lengde", "lengde", "double"),
]
SCAN_COLUMNS = ["run_id", "page_no", "position", *[n for n, _, _ in SCAN_FIELDS]]


def field(path: str, type_: str, rec: str = "rec") -> Column:
    """The value at key path ``a.b.c`` of the segment, typed; null if absent."""
    return F.try_variant_get(F.col(rec), "$." + path, type_)


def flat_name(path: str, sep: str = "__") -> str:
    return path.replace(".", sep)


def scan_segments(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """run_id, page_no, position, the scan fields, and ``extra`` top-level fields."""
    types = dict(SEGMENT_FIELDS)
    cols = [field(p, t).alias(n) for n, p, t in SCAN_FIELDS]
    cols += [field(p, types.get(p, "string")).alias(flat_name(p)) for p in (extra or [])]
    return records.select("run_id", "page_no", "position", *cols)


def flatten_segments(records: DataFrame, fields: list[tuple[str, str]] = SEGMENT_FIELDS, keys: list[str] | None = None) -> DataFrame:
    """One column per listed key path, named with '__' between keys; lists stay whole."""
    keys = ["run_id", "page_no", "position"] if keys is None else keys
    return records.select(*keys, *[field(p, t).alias(flat_name(p)) for p, t in fields])


def flatten_struct(df: DataFrame, sep: str = "__") -> DataFrame:
    """Flatten nested struct columns into one column per leaf path at any depth.

    Arrays (and maps) stay whole. Names join the keys with ``sep``. Built
    from ``df.schema`` in one projection.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            ref = F.col("`" + prefix[0] + "`")
            for k in prefix[1:]:
                ref = ref.getField(k)
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType)
    return df.select(*cols)
