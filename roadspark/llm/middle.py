"""Fill-in-the-middle texts: documents reordered so that a model learns to fill gaps."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadspark.llm.common import small_batches, text_of
from roadspark.session import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
# Links of a lane that one link of the lane above passes over.
SPAN = 8


class LineLanes:
    """Indexable skip list over the lines of a text.

    The lowest lane has a link for each line. Every express lane has a link
    for SPAN links of the lane below. A link carries its widths: the lines and
    the code points that it passes over.
    """

    def __init__(self, text: str) -> None:
        chars = [len(part) + 1 for part in text.split("\n")]
        chars[-1] -= 1  # the last part has no line break after it
        if not chars[-1]:
            chars.pop()
        units = [1] * len(chars)
        self.count = len(units)
        self.lanes = [(units, chars)]
        while len(units) > 1:
            units, chars = ([sum(w[i : i + SPAN]) for i in range(0, len(w), SPAN)] for w in (units, chars))
            self.lanes.append((units, chars))

    def offset(self, rank: int) -> int:
        """Code points before line ``rank``: each lane is followed while its links don't pass the rank."""
        at = found = 0
        for units, chars in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and units[at] <= rank:
                rank -= units[at]
                found += chars[at]
                at += 1
        return found


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut texts at two line borders and put the middle part last.

    The cuts depend on ``seed`` and the id only, so reruns agree. ``percent``
    of the texts are reordered, and ``suffix_first`` percent of these begin
    with their suffix. Empty texts and texts that hold one of the markers
    ``<P>``, ``<S>`` and ``<M>`` stay plain.

    Returns one row per input row: the id, ``n`` (lines), ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (code points,
    null if plain) and ``output``. A null text counts as empty, and a null id
    as an empty one. Repeated rows get equal results. An empty table gives an
    empty result. Other columns are ignored.
    """
    schema = StructType([
        StructField("id", docs.schema[id_col].dataType),
        StructField("n", LongType()), StructField("form", StringType()),
        StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
        StructField("output", StringType()),
    ])

    def reordered(key: str, text: str) -> tuple[int, str, int | None, int | None, str]:
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        lanes = LineLanes(text)
        if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= percent:
            return lanes.count, "plain", None, None, text
        a, b = sorted(lanes.offset(draw % (lanes.count + 1)) for draw in draws[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if draws[3] % 100 < suffix_first:
            return lanes.count, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return lanes.count, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in small_batches(batches):
            rows = [reordered(k.as_py(), t.as_py()) for k, t in zip(batch.column("key"), batch.column("text"))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=schema.names)

    key = text_of(F.col(id_col).cast("string"))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), text_of(text_col).alias("text"))
    return rows.mapInArrow(transformed, schema).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "|".join(MARKERS))
    return (
        F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(output)
    )


def documents_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and digests of every document, reordered and put back."""
    texts = fill_in_middle(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
