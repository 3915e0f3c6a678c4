"""Removal of line runs that stand earlier in the corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import SPACE, numbered, text_of
from roadspark.session import cut_lineage, read_table

RUNS = "array<struct<start:int,size:int,lines:bigint>>"


def text_lines(text: Column) -> Column:
    """Lines that hold a word, in order."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def wordy_runs(size: int, least_words: int) -> Column:
    """Runs of ``size`` lines with at least ``least_words`` words."""
    # Lines beyond the end have no number of words, so runs that reach there are left out.
    words = lambda i: reduce(lambda a, b: a + b, [F.get("words", i + k) for k in range(size)])
    starts = F.filter(F.sequence(F.lit(0), F.size("h") - 1), lambda i: words(i) >= least_words)
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.lit(size).alias("size"), F.xxhash64(F.slice("h", i + 1, F.lit(size))).alias("lines")
    ))


def short_runs(hashes: DataFrame, run: int, least_words: int) -> DataFrame:
    """Runs of fewer than ``run`` lines that count all the same.

    These are the ones of ``least_words`` words or more, and whole texts. A
    whole text is only equal to another whole text, so a short heading is not
    taken for a copy of a text that consists of it.
    """
    whole = F.struct(F.lit(0).alias("start"), F.size("h").alias("size"), F.xxhash64("h", F.lit("whole")).alias("lines"))
    wordy = [wordy_runs(size, least_words) for size in range(1, run)]
    found = F.concat(F.when(F.size("h") < run, F.array(whole)).otherwise(F.array().cast(RUNS)), *wordy)
    return (
        hashes.filter(F.size("h") > 0)
        .select("n", "id", F.explode(found).alias("r"))
        .select("n", F.struct("id", "n", "r.start").alias("place"), "r.size", "r.lines")
    )


def repeated_runs(hashes: DataFrame, run: int, least_words: int) -> DataFrame:
    """Every run of ``run`` lines or ``least_words`` words that stands earlier in the corpus.

    ``hashes`` has ``n``, ``id``, ``h`` (line hashes in order) and ``words``
    (their numbers of words). Returns ``n`` and ``runs``, an array of ``start``
    and ``size``. Corpus order is by id (null first), row, line.

    Fingerprints are the smallest hash in each window of ``run`` lines, so two
    equal runs always share one at the same place. Only the surroundings of
    fingerprints that occur twice are compared, by extending them to both
    sides up to the length of a run; adjacent repeated runs join into longer
    ones. Each run is compared with the first of its kind, never with all.
    Shorter runs with enough words are few, as the length of a text bounds
    their number, and are compared directly.
    """
    size = F.size("h")
    long_enough = hashes.filter(size >= run)
    # The last of equal minima, as windows of equal lines then agree on it.
    placed = long_enough.withColumn("at", F.transform("h", lambda x, i: F.struct(x.alias("h"), (-i).alias("i"))))
    minima = F.transform(F.sequence(F.lit(1), size - (run - 1)), lambda i: F.array_min(F.slice("at", i, F.lit(run))))
    marks = placed.select("n", F.explode(F.array_distinct(minima)).alias("mark")).select("n", "mark.h", (-F.col("mark.i")).alias("i"))
    common = marks.groupBy("h").agg(F.count("*").alias("times")).filter("times > 1").select("h")
    found = marks.join(common, "h").groupBy("n").agg(F.collect_list("i").alias("marks"))
    around = F.flatten(F.transform(
        "marks", lambda i: F.sequence(F.greatest(i - (run - 1), F.lit(0)), F.least(i, F.size("h") - run))
    ))
    runs = cut_lineage(
        long_enough.join(found, "n")
        .select("n", "id", "h", F.explode(F.array_distinct(around)).alias("start"))
        .select(
            "n", F.struct("id", "n", "start").alias("place"), F.lit(run).alias("size"),
            F.xxhash64(F.slice("h", F.col("start") + 1, F.lit(run))).alias("lines"),
        )
    ).union(short_runs(hashes, run, least_words))
    first = runs.groupBy("lines").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1")
    return (
        runs.join(first.select("lines", "first"), "lines")
        .filter(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy("n")
        .agg(F.collect_list(F.struct("place.start", "size")).alias("runs"))
    )


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3, least_words: int = 50
) -> DataFrame:
    """Delete every run of lines that repeats an earlier one and is long enough.

    That is a run of ``run`` or more lines, or of ``least_words`` or more
    words, be it a single line. A text that repeats an earlier one from its
    first line to its last goes whatever its length.

    Lines are equal when they are the same apart from white space at their
    ends; lines without a word don't count. A text that loses lines is
    rejoined from the lines that stay, any other text is left as it is.

    Returns the columns of ``docs`` with ``n_lines`` and ``n_removed_lines``;
    columns of ``docs`` with these names are replaced. A null text stays null
    and has no lines. Of repeated rows the first keeps its lines. An empty
    table gives an empty result.
    """
    rows = numbered(docs, "lines")
    text = F.col("row")[text_col]
    trimmed = F.transform(text_lines(text_of(text)), lambda x: F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    hashes = cut_lineage(
        rows.select("n", F.col("row")[id_col].alias("id"), trimmed.alias("lines")).select(
            "n", "id", F.transform("lines", lambda x: F.xxhash64(x)).alias("h"),
            F.transform("lines", lambda x: F.size(F.split(x, SPACE))).alias("words"),
        )
    )
    repeats = repeated_runs(hashes, run, least_words)
    joined = rows.join(repeats, "n", "left").withColumn("lines", text_lines(text_of(text)))
    gone = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1)))
    stay = joined.withColumn(
        "stay", F.when(F.col("runs").isNotNull(), F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone))
    )
    cleaned = F.when(F.col("stay").isNull(), text).otherwise(
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n")
    )
    counts = ["n_lines", "n_removed_lines"]
    return stay.select(
        *[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in counts],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated line runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)
