"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspark.llm.common import stored, text_of, words
from roadspark.session import read_table

# Signals of a text: a count, the words or lines it is taken over, and what a
# single event adds to it (a repeated line adds its words). Junk has high
# values, so only high values are refused.
SIGNALS = {
    "symbols_per_word": ("n_symbols", "n_words", "1"),
    "marks_per_word": ("n_marks", "n_words", "1"),
    "chars_per_word": ("word_chars", "n_words", "1"),
    "repeats_per_word": ("n_repeat_words", "n_words", "n_words / greatest(n_lines, 1)"),
    "duplicates_per_line": ("n_dup_lines", "n_lines", "1"),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks"]
ACCURACY = 0.01
# Standard deviations by which a count may exceed its limit by chance.
CHANCE = 3


def with_counts(docs: DataFrame, text: str) -> DataFrame:
    """Add the word, symbol, line and repeat counts of the column ``text``.

    Windows of three words are compared by their 64-bit hashes. Sorting the
    hashes of a text brings equal ones together, so the cost follows the
    length of the text and not its square.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumn("_w", words(F.col(text))).withColumn("_lines", lines)
    hashed = staged.withColumn("n_words", F.size("_w").cast("long")).withColumn(
        "_sorted",
        F.when(
            F.size("_w") >= 4,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size("_w") - 3),
                    lambda i: F.struct(F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"), i.alias("i")),
                )
            ),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    same = lambda x, j: F.coalesce(x["h"] == F.get("_sorted", j)["h"], F.lit(False))
    repeats = hashed.withColumn(
        "_at",
        F.sort_array(F.transform(
            F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]
        )),
    )
    covered = F.aggregate(
        F.transform("_at", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("_at", j + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return repeats.select(
        *docs.columns,
        "n_words",
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
    )


def _bucket(value: Column) -> Column:
    """Logarithmic bucket of a value; null for 0. Its bound is within ACCURACY of the value."""
    growth = (1 + ACCURACY) / (1 - ACCURACY)
    return F.when(value > 0, F.ceil(F.log(value) / F.log(F.lit(growth))).cast("int"))


def _bucket_value(bucket: Column) -> Column:
    growth = (1 + ACCURACY) / (1 - ACCURACY)
    return F.coalesce(F.pow(F.lit(growth), bucket), F.lit(0.0))


def adaptive_limits(counted: DataFrame, groups: Sequence[str], fence: float, prior: int) -> DataFrame:
    """The highest accepted value of each signal for every combination of ``groups``.

    The quantile sketch of a group is a histogram with logarithmic buckets.
    Sketches merge by adding counts, so every task sends one row per bucket,
    and the sketch of a language is the sum of those of its sources. To the
    sketch of a combination that of its language is added with the weight of
    ``prior`` documents, and to this likewise that of the whole table. So the
    limits change smoothly with the size of a group.

    A limit lies ``fence`` spreads above the value that nine in ten documents
    keep to; the spread is the distance from the median to that value. The
    quartile would not do, as most texts have no repeats or symbols at all.
    Spreads below ACCURACY count as ACCURACY.
    """
    signals = F.array(*[
        F.struct(F.lit(name).alias("signal"), _bucket(F.col(over) / F.col(under)).alias("bucket"))
        for name, (over, under, _) in SIGNALS.items()
    ])
    sketches = (
        counted.filter("n_words > 0")
        .select(*groups, F.inline(signals))
        .groupBy(*groups, "signal", "bucket")
        .agg(F.count("*").alias("docs"))
    )
    # Level 0 keeps all group columns, each further level drops the last one.
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), *[
            (F.col(g) if i < len(groups) - level else F.lit(None).cast("string")).alias(f"group{i}")
            for i, g in enumerate(groups)
        ])
        for level in range(len(groups) + 1)
    ])
    merged = (
        sketches.select("*", F.explode(levels).alias("key"))
        .groupBy("key", "signal", "bucket")
        .agg(F.sum("docs").alias("docs"))
    )
    # The weight of a level is the product of the shares that it and those below it are given.
    sizes = merged.filter(F.col("signal") == next(iter(SIGNALS))).groupBy("key").agg(F.sum("docs").alias("size"))
    share = F.when(F.col("key.level") > 0, F.log(prior / (F.col("size") + prior))).otherwise(0.0)
    weighted = (
        sketches.select(*groups).distinct()
        .select(*groups, F.explode(levels).alias("key"))
        .join(sizes, "key")
        .withColumn("weight", F.exp(F.sum(share).over(Window.partitionBy(*groups).orderBy("key.level"))))
    )
    blended = weighted.join(merged, "key").groupBy(*groups, "signal", "bucket").agg(F.sum(F.col("docs") * F.col("weight")).alias("docs"))
    each = Window.partitionBy(*groups, "signal")
    ranked = blended.withColumn("upto", F.sum("docs").over(each.orderBy(F.col("bucket").asc_nulls_first()))).withColumn(
        "all", F.sum("docs").over(each)
    )
    value = _bucket_value(F.col("bucket"))
    # The last sums may differ from their total by rounding.
    quantile = lambda q: F.min(F.when(F.col("upto") >= (q - 1e-9) * F.col("all"), value))
    return (
        ranked.groupBy(*groups, "signal")
        .agg(quantile(0.5).alias("median"), quantile(0.9).alias("upper"))
        .withColumn("limit", F.col("upper") + fence * F.greatest(F.col("upper") - F.col("median"), F.lit(ACCURACY)))
        .groupBy(*[F.col(g).alias(f"_{g}") for g in groups])
        .agg(F.map_from_entries(F.collect_list(F.struct("signal", "limit"))).alias("limits"))
    )


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    carry: Sequence[str] | None = None,
    fence: float = 3.0,
    prior: int = 300,
) -> DataFrame:
    """Judge every document by fixed base rules and by the limits of its language and source.

    The base rules refuse texts of fewer than 50 words and texts of which
    over half the words stand in repeated three-word windows. Of the others,
    those are refused that exceed the adaptive limit of a signal by more than
    chance explains, so a short text may repeat a line or hold a few symbols.

    Returns the columns ``carry`` of ``docs`` (default: all) with the counts,
    ``base_failed`` and ``kept``; a column of ``docs`` with one of these names
    is replaced. A null text has no words and fails. Null languages and
    sources are groups of their own. Repeated rows are judged each, and an
    empty table gives an empty result.
    """
    results = [*COUNTS, "base_failed", "kept"]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in results]
    rows = docs.select(
        F.struct(*carry).alias("row"), text_of(text_col).alias("text"),
        *[F.col(g).cast("string").alias(f"by{i}") for i, g in enumerate(groups)],
    )
    by = [f"by{i}" for i in range(len(groups))]
    counted = stored(with_counts(rows, "text").drop("text"), "quality")
    limits = adaptive_limits(counted, by, fence, prior)
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in by])
    above = reduce(
        lambda a, b: a | b,
        [
            F.col(over) > F.col("limits")[name] * F.col(under) + CHANCE * F.sqrt(F.expr(event) * F.col(over))
            for name, (over, under, event) in SIGNALS.items()
        ],
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.join(limits, same, "left").select(
        "row.*", *COUNTS, failed.alias("base_failed"), (~failed & ~F.coalesce(above, F.lit(False))).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, data_dir, "documents"), carry=["doc_id"])
