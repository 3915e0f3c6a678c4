"""Profile of the fields that JSON records really hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
PROFILE = "type_id int, path string, json_type string, n_values long, n_records long"
# Different fields that a task holds before it hands their counts on.
HELD_FIELDS = 100_000


def fields_of(value: object, path: str, found: Counter) -> None:
    """Count every value below ``value`` by its path and JSON type."""
    if type(value) is dict:
        inner = [(f"{path}.{key}" if path else key, item) for key, item in value.items()]
    elif type(value) is list:
        inner = [(f"{path}[]", item) for item in value]
    else:
        return
    for place, item in inner:
        found[place, JSON_TYPES[type(item)]] += 1
        fields_of(item, place, found)


def record_type(record: dict) -> int | None:
    """``metadata.type.id`` of a record, if it is a number."""
    value = record
    for key in ("metadata", "type", "id"):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is int and abs(value) < 1 << 31 else None


def field_profile(bodies: DataFrame) -> DataFrame:
    """How often each field and JSON type occurs in the records of ``bodies``, per feature type.

    An open schema of any depth can't be written as columns, so every task
    walks its own records and sends on counts only: one row per field.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, records = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            rows = [(*key, n, records[key]) for key, n in values.items()]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            values.clear()
            records.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["type_id", "path", "json_type", "n_values", "n_records"]
            )

        for batch in batches:
            for body in batch.column("body"):
                for record in json.loads(body.as_py(), strict=False).get("objekter") or ():
                    if isinstance(record, dict):
                        found: Counter = Counter()
                        fields_of(record, "", found)
                        kind = record_type(record)
                        for (path, json_type), n in found.items():
                            values[kind, path, json_type] += n
                            records[kind, path, json_type] += 1
            if len(values) > HELD_FIELDS:
                yield flush()
        yield flush()

    counts = bodies.select("body").mapInArrow(counted, PROFILE)
    return counts.groupBy("type_id", "path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_records").alias("n_records")
    )
