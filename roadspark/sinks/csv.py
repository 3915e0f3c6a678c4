"""';'-separated UTF-8 exports with a byte-order mark and one header per file.

Output is a folder of part files, as every Spark file sink writes, so the
export scales with the cluster. Each part file starts with U+FEFF and the
header line. Values are rendered as text first: arrays as JSON arrays,
booleans as true/false, nulls as empty fields, doubles in plain decimal
notation, text untrimmed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspark.functions.numbers import double_text

log = logging.getLogger(__name__)

BOM = "\ufeff"  # byte-order mark written before the first header
SEPARATOR = ";"
FILE_TYPES = ("csv", "txt")

WRITE_OPTIONS = {
    "sep": SEPARATOR,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_of(c: Column, dtype: T.DataType) -> Column:
    """The exported text of a column of type ``dtype``."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    if isinstance(dtype, T.VariantType):
        return c.cast("string")
    return c.cast("string")


def normalise_file_type(file_type: str) -> str:
    ft = (file_type or "csv").lower()
    if ft not in FILE_TYPES:
        log.warning("unsupported file type %r; supported are csv and txt; writing csv", file_type)
        ft = "csv"
    return ft


def export_table(df: DataFrame, path: str, headers: list[str] | None = None, file_type: str = "csv") -> str:
    """Write ``df`` as ';'-separated UTF-8 files with BOM and header under ``path``.

    ``headers`` are the written column names (defaults to the DataFrame's).
    ``file_type`` is 'csv' or 'txt' (case-insensitive); it sets the file
    suffix. Any other type is written as CSV after a warning. Returns the
    folder written.
    """
    ft = normalise_file_type(file_type)
    headers = list(headers or df.columns)
    if len(headers) != len(df.columns):
        raise ValueError("one header per column is needed")
    named = [BOM + headers[0], *headers[1:]] if headers else []
    out = df.select(*[text_of(F.col(f"`{c}`"), f.dataType).alias(h) for c, f, h in zip(df.columns, df.schema.fields, named)])
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).option("extension", ft).csv(path)
    return path


READ_OPTIONS = {
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back as (header, fields) text arrays, one row per data line.

    Each part file's first line is its header; the reader drops it from the
    data and, with ``enforceSchema`` off, checks that every file has the
    same header. The byte-order mark is removed by the reader, quotes are
    undone and empty fields read as empty text.
    """
    lines = spark.read.options(
        **READ_OPTIONS,
        recursiveFileLookup="true",
        pathGlobFilter="part-*",
        header="true",
        enforceSchema="false",
        multiLine="true",
        inferSchema="false",
    ).csv(path)
    header = F.array(*[F.lit(c) for c in lines.columns])
    fields = F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in lines.columns])
    return lines.select(header.alias("header"), fields.alias("fields"))
