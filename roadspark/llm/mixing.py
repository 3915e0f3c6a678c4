"""Mixing of sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspark.llm.common import numbered, prefix_sums, text_of, words
from roadspark.session import cut_lineage, read_table

ROUNDS = 16
SLOTS_PER_ROW = 4096


class Mix(NamedTuple):
    """``rows``: numbered documents with ``size`` and ``source``; ``sources``: sizes and
    targets; ``pieces``: what the mix takes, as word ranges of documents."""

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame


def permuted(x: Column, size: Column, seed: Column) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 to ``size`` - 1.

    A swap-or-not shuffle: each round pairs every number with a partner and a
    hash of the pair decides whether the two change places.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``s`` (number of the source) and ``target`` to ``source``, ``source_size``.

    Sources in order of code point, null last, take the weights in turn. The
    targets share the sum of all sizes by weight. None exceeds
    ``most_repeats`` times its source's size; the excess goes to the others by
    weight. So each target is the smaller of its bound and weight times one
    common level. With the sources in order of bound per weight, the level is
    the greatest that any source gets if all before it are at their bound.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    bound = F.col("source_size") * float(most_repeats)
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "s")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_bound.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("s", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", F.get(turn, ((F.col("s") - 1) % len(weights)).cast("int")))
        .withColumn("bound", bound)
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("target", F.least("bound", F.col("weight") * F.max("level").over(everything)))
        .select("s", "source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Choose what a training mix takes of each source, in fixed-length blocks.

    The words of a source are laid end to end and cut into blocks. Each source
    gets as many slots as its target needs. A pseudorandom permutation deals
    all slots to output shards, so the source counts of a shard are a
    multinomial draw (without replacement, which keeps the totals on target).
    The slots of a source go through a permutation of its block numbers, and
    slots and blocks are joined by number. A source is used up before a block
    repeats, so no document is taken more than ``most_repeats`` times.

    ``pieces`` has ``n`` (row), ``shard``, ``slot``, ``first`` (word of the
    document) and ``length``. Null texts and texts without words have size 0
    and are never taken; a null source is a source of its own. Repeated rows
    are documents of their own. The same table gives the same mix. An empty
    table gives an empty one.
    """
    rows = numbered(
        docs, "mix", size=F.size(words(text_of(text_col))).cast("long"), source=F.col(source_col).cast("string"),
        id=F.col(id_col), digest=F.xxhash64(text_of(text_col)),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    size, blocks = F.col("source_size"), F.col("blocks")
    per_pass = F.ceil(size / F.ceil(size / block_words))
    passes = F.floor(F.col("target") / size)
    sources = cut_lineage(source_targets(sizes, weights, most_repeats))
    planned = (
        sources.filter("source_size > 0")
        .withColumn("block", per_pass)
        .withColumn("blocks", F.ceil(size / F.col("block")))
        .withColumn("rest", F.round(F.col("target") - passes * size).cast("long"))
        .withColumn("slots", passes * blocks + F.ceil(F.col("rest") / F.col("block")))
        .withColumn("slots_before", F.sum("slots").over(Window.orderBy("s")) - F.col("slots"))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .withColumn("last", F.when(F.col("rest") > 0, (F.col("rest") - 1) % F.col("block") + 1).otherwise(F.col("block")))
    )
    # Two steps, so that no task makes all slots of a large source. The number of
    # partitions is given, as the few rows here would else go to one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = planned.filter("slots > 0").withColumn(
        "from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_ROW).cast("long")))
    )
    slots = (
        stretches.repartition(tasks, "s", "from")
        .withColumn("j", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + SLOTS_PER_ROW, F.col("slots")) - 1)))
        .select(
            "s",
            permuted(F.col("j") % blocks, blocks, F.xxhash64("source", F.lit(seed))).alias("b"),
            permuted(F.col("slots_before") + F.col("j"), F.col("all_slots"), F.lit(seed)).alias("place"),
            F.when(F.col("j") == F.col("slots") - 1, F.col("last")).otherwise(F.col("block")).alias("take"),
        )
    )
    named = planned.select("s", F.col("source").alias("name"), "block")
    sized = rows.filter("size > 0").select("n", "size", "source", "id", "digest")
    laid = prefix_sums(
        sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"),
        "size", ["id", "digest"], key="s",
    )
    block, start = F.col("block"), F.col("start")
    parts = (
        laid.withColumn("b", F.explode(F.sequence(F.floor(start / block), F.floor((start + F.col("size") - 1) / block))))
        .withColumn("from", F.greatest(start, F.col("b") * block))
        .withColumn("to", F.least(start + F.col("size"), (F.col("b") + 1) * block))
    )
    taken = F.least(F.col("to"), F.col("b") * block + F.col("take")) - F.col("from")
    # Slots grow with the corpus, which their estimated size doesn't show: never broadcast them.
    pieces = parts.join(slots.hint("merge"), ["s", "b"]).select(
        "n",
        F.floor(F.col("place") / shard_blocks).alias("shard"),
        (F.col("place") % shard_blocks).alias("slot"),
        (F.col("from") - start).alias("first"),
        taken.alias("length"),
    )
    return Mix(rows, sources, pieces.filter("length > 0"))


def mixed_texts(docs: DataFrame, weights: Sequence[float], text_col: str = "text", **options: object) -> DataFrame:
    """The mix of ``mix_sources`` as documents: one row per piece, in order of shard and slot.

    Has the columns of ``docs``; the text of a piece keeps the white space
    between its words. A document taken in parts or repeatedly gives several
    rows.
    """
    mix = mix_sources(docs, weights, text_col=text_col, **options)
    piece = F.struct("shard", "slot", "first", "length")
    wanted = mix.pieces.groupBy("n").agg(F.collect_list(piece).alias("pieces"))
    spaced = F.regexp_extract_all(F.col("row")[text_col], F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("pieces", lambda p: F.struct(
        p["shard"].alias("shard"), p["slot"].alias("slot"), p["first"].alias("first"),
        F.rtrim(F.array_join(F.slice("spaced", (p["first"] + 1).cast("int"), p["length"].cast("int")), "")).alias("text"),
    ))
    other = [F.col("row")[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    names = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text_col} | {text_col: "piece.text"}
    return (
        mix.rows.join(wanted, "n")
        .withColumn("spaced", spaced)
        .select(*other, F.explode(cut).alias("piece"))
        .repartition("piece.shard")
        .sortWithinPartitions("piece.shard", "piece.slot", "piece.first")
        .select(*[F.col(names[c]).alias(c) for c in docs.columns])
    )


def document_mix(spark: SparkSession, data_dir: str, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, weights)
    taken = mix.pieces.groupBy("n").agg(F.sum("length").alias("taken"))
    sources = mix.sources.withColumnRenamed("source", "name")
    return (
        mix.rows.select("n", "id", "size", "source")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "n", "left")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
