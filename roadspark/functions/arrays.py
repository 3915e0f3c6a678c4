"""Expressions over lists of JSON records held as ``array<variant>``.

Lists keep element order and duplicates; "sets" keep each value once, sorted
ascending with one null last. Only elements that are JSON objects count; an
object lacking the field contributes a null element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string,variant>"


def is_object(x: Column) -> Column:
    """True when the variant ``x`` holds a JSON object."""
    return x.try_cast(_OBJECT).isNotNull()


def objects(arr: Column) -> Column:
    """The object elements of a variant list, in order."""
    return F.filter(arr, is_object)


def field_list(arr: Column, path: str, type_: str) -> Column:
    """``path`` of each object element, typed; null where it is absent."""
    return F.transform(objects(arr), lambda x: F.try_variant_get(x, path, type_))


def value_set(arr: Column, path: str, type_: str) -> Column:
    """Distinct values of ``path`` over object elements, ascending, null last."""
    return F.array_sort(F.array_distinct(field_list(arr, path, type_)))


def has_key(arr: Column, key: str) -> Column:
    """True when some object element has ``key``, whatever its value; never null."""
    present = F.exists(objects(arr), lambda x: F.try_variant_get(x, f"$.{key}", "variant").isNotNull())
    return F.coalesce(present, F.lit(False))


def first_match(arr: Column, key_of, key: Column | int) -> Column:
    """The first element whose key equals ``key``, or null.

    Uses ``array_position`` over the projected keys, which keeps the
    per-element work to one key read and stays inside generated code.
    """
    keys = F.transform(arr, key_of)
    return F.get(arr, F.array_position(keys, key) - 1)
