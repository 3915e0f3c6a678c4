"""Typed values out of variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_object(value: Column) -> Column:
    """True for a variant that holds a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def typed(value: Column, kind: T.DataType, path: str = "$") -> Column:
    """The part of the variant ``value`` at ``path`` as ``kind``, null where it doesn't fit.

    Other than the JSON reader, this judges list elements one by one: a scalar
    among records becomes a null record and leaves the others as they are.
    """
    if isinstance(kind, T.VariantType):
        return F.try_variant_get(value, path, "variant")
    if isinstance(kind, T.ArrayType):
        elements = F.try_variant_get(value, path, "array<variant>")
        return F.transform(elements, lambda x: typed(x, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [typed(value, f.dataType, f"{path}.{f.name}").alias(f.name) for f in kind.fields]
        return F.when(is_object(F.try_variant_get(value, path, "variant")), F.struct(*fields))
    return F.try_variant_get(value, path, kind.simpleString())
