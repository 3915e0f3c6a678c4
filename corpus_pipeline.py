"""Prepares a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept, from the table to
which its result was written. All but the last return the columns of the documents; a column ``n_chars`` follows the text.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import discard, numbered, stored, written
from roadspark.llm.lines import dedup_lines
from roadspark.llm.mixing import mixed_texts
from roadspark.llm.near import near_duplicates
from roadspark.llm.packing import TOKENIZER_FILE, pack
from roadspark.llm.quality import quality_rules
from roadspark.session import read_table

SOURCE_WEIGHTS = (5, 2, 1)
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Working tables of the stage that each thread ran last on a data folder.
_working_tables: dict[tuple[int, str], list[str]] = {}


def _stage(function: Stage) -> Stage:
    """Free the working tables of the stage before, once its result has been written.

    Without this, the shared folder would hold a copy of the corpus for every
    stage at the end. Tables that ``docs`` still reads stay, so stages can also
    be chained without a write between them. Pipelines that run at the same
    time, each in a thread of its own, leave each other's tables alone.
    """

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        thread = threading.get_ident()
        read = {os.path.basename(os.path.dirname(file)) for file in docs.inputFiles()}
        before = _working_tables.pop((thread, data_dir), [])
        kept = [path for path in before if os.path.basename(path) in read]
        discard(spark, [path for path in before if path not in kept])
        known = set(written)
        result = function(spark, docs, data_dir)
        new = [path for path, by in written.items() if by == thread and path not in known]
        _working_tables[thread, data_dir] = kept + new
        return result

    return run_stage


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` (if there) counted anew."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns])


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null, empty and short texts fail. Repeated rows are judged each, and other
    columns are kept whatever their names. An empty table stays empty, as in
    all stages.
    """
    rows = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    return quality_rules(rows, carry=["document"]).filter("kept").select("document.*")


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs that stand in an earlier one; those left without text go.

    Documents from which no line was removed stay as they are, null and empty
    texts included. Of repeated rows the first in table order stays.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"])
    cleaned = dedup_lines(docs.select(others.alias("document"), F.col("doc_id").alias("id"), "text"), id_col="id")
    left = cleaned.filter("n_removed_lines = 0 or text <> ''")
    return _recounted(left.select("document.*", "text"), docs.columns)


@_stage
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate group.

    Rows are told apart by their place in the table, so null and repeated ids
    don't matter. Texts without words are one group, of which one row stays.
    """
    rows = numbered(docs, "near")
    first = near_duplicates(rows.select("n", "row.text"), id_col="n").filter("n = component_id")
    return rows.join(first.select("n"), "n", "left_semi").select("row.*")


@_stage
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources by SOURCE_WEIGHTS, one row per taken piece of a document.

    A document that is taken more than once has several rows. A null source is
    a source of its own. Texts without words are in no mix.
    """
    return _recounted(mixed_texts(docs, SOURCE_WEIGHTS), docs.columns)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 2048 tokens.

    A null or empty text is one token, its end. Repeated rows are packed each.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_similar),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
