"""Scoring of texts with a class-based word bigram model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import small_batches, stored, text_of
from roadspark.session import read_table

COUNTED_WORDS = 300_000
CHUNK_BYTES = 4 << 20
PRIOR = 20.0


class Vocabulary(NamedTuple):
    """Counts of the training tokens, and the frequent words whose classes are exchanged.

    ``ends`` is the number of training texts, as each ends with an end token.
    ``frequent`` lists the frequent words and ``frequent_counts`` their counts.
    """

    tokens: int
    types: int
    ends: int
    frequent: list[bytes]
    frequent_counts: np.ndarray


def tokens_of(text: bytes) -> list[bytes]:
    """Words in order, with A to Z in lower case."""
    return text.lower().split()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None], list[int]]]:
    """The rows in chunks of about ``CHUNK_BYTES`` of text, or one longer text.

    Each comes with its tokens in a row, None standing for the ends before and
    after each text, and with the number of tokens of each text.
    """
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            chunk = batch.slice(start, stop - start)
            row, sizes = [None], []
            for text in chunk.column("text"):
                tokens = tokens_of(text.as_py())
                row += tokens
                row.append(None)
                sizes.append(len(tokens) + 1)
            yield chunk, row, sizes


def count_words(texts: DataFrame, most_frequent: int, least_count: int) -> Vocabulary:
    """Count the words of ``text`` and pick at most ``most_frequent`` frequent ones.

    Words are ranked by steps of their count (an eighth of a doubling), and
    whole steps are taken, so the choice needs no global sort. Words rarer
    than about ``least_count`` are never frequent.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    counts = stored(
        texts.select("text").mapInArrow(counted, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")),
        "word-counts",
    )
    step = F.floor(F.log2("c") * 8).cast("int")
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("c").alias("c")).collect()
    ends = texts.count()
    taken, lowest = 0, None
    for row in sorted(steps, key=lambda r: -r.step):
        taken += row.words
        if taken > most_frequent or 2 ** (row.step / 8) < least_count:
            break
        lowest = row.step
    rows = counts.filter(step >= lowest).collect() if lowest is not None else []
    rows.sort(key=lambda r: (-r.c, bytes(r.word)))
    return Vocabulary(
        sum(r.c for r in steps) + ends, sum(r.words for r in steps) + (ends > 0), ends,
        [bytes(r.word) for r in rows], np.array([r.c for r in rows], np.float64),
    )


def _counts(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "c"]
    )


def neighbours(texts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """For each frequent word, the tokens before and after it with their counts.

    Tokens are numbered: frequent words by rank, then one number for all rare
    words and one for the end of a text. A row holds at most two counts for
    each frequent word, whatever the size of the corpus. Returns ``word``,
    ``before`` and ``after``; rare words and ends have rows as well.
    """
    spark = texts.sparkSession
    numbers = spark.sparkContext.broadcast({w: i for i, w in enumerate(frequent)})
    rare, end = len(frequent), len(frequent) + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            known, row = numbers.value, [end]
            for text in batch.column("text"):
                row.extend([known.get(w, rare) for w in tokens_of(text.as_py())])
                row.append(end)
            ids = np.array(row, np.int64)
            codes, times = np.unique(ids[:-1] * (end + 1) + ids[1:], return_counts=True)
            a, b = np.divmod(codes, end + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, times)], names=["a", "b", "c"])

    links = texts.select("text").mapInArrow(pairs, "a long, b long, c long").groupBy("a", "b").agg(F.sum("c").alias("c"))
    sides = F.array(
        F.struct(F.col("b").alias("word"), F.lit(True).alias("is_before"), F.col("a").alias("other"), "c"),
        F.struct(F.col("a").alias("word"), F.lit(False).alias("is_before"), F.col("b").alias("other"), "c"),
    )
    gathered = (
        links.select(F.inline(sides))
        .groupBy("word")
        .agg(
            F.collect_list(F.when(F.col("is_before"), F.struct("other", "c"))).alias("before"),
            F.collect_list(F.when(~F.col("is_before"), F.struct("other", "c"))).alias("after"),
        )
    )
    return stored(gathered, "neighbours")


def exchange_classes(linked: DataFrame, frequent_counts: np.ndarray, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign frequent words to classes by exchange; returns classes and class-pair counts.

    Starts with the words dealt to classes by rank. In each round every second
    word moves to the class in which the bigram likelihood of the corpus is
    greatest, given all others' classes. The words are spread over tasks,
    and only class-pair counts and the words' new classes return. The best
    assignment of all rounds is kept. The last two classes are those of rare
    words and of ends.
    """
    context = linked.sparkSession.sparkContext
    words = len(frequent_counts)
    total = classes + 2
    labels = np.append(np.arange(words) % classes, [classes, classes + 1])

    def by_class(column: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Neighbour counts of each word in a batch, summed by class."""
        flat = column.flatten()
        row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
        cell = row * total + labels[flat.field("other").to_numpy()]
        return np.bincount(cell, flat.field("c").to_numpy(), len(column) * total).reshape(-1, total)

    def pair_counts(labels: np.ndarray) -> np.ndarray:
        shared = context.broadcast(labels)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((total, total))
            for batch in batches:
                np.add.at(counts, shared.value[batch.column("word").to_numpy()], by_class(batch.column("before"), shared.value))
            yield pa.RecordBatch.from_arrays([pa.array([counts.astype("<f8").tobytes()])], names=["counts"])

        parts = linked.select("word", "before").mapInArrow(summed, "counts binary").collect()
        return sum((np.frombuffer(p.counts, "<f8").reshape(total, total).T for p in parts), np.zeros((total, total)))

    def moved(labels: np.ndarray, counts: np.ndarray, turn: int) -> np.ndarray:
        shared = context.broadcast((labels, counts))

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            labels, counts = shared.value
            gain = affinity(counts)
            for batch in batches:
                word = batch.column("word").to_numpy()
                before, after = by_class(batch.column("before"), labels), by_class(batch.column("after"), labels)
                scores = before @ gain + after @ gain.T
                for i, own in enumerate(labels[word]):  # a word's own counts must not hold it where it is
                    less = counts.copy()
                    less[:, own] -= before[i]
                    less[own] -= after[i]
                    without = affinity(np.maximum(less, 0), own)
                    scores[i, own] = before[i] @ without[0] + after[i] @ without[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word), pa.array(scores[:, :classes].round(6).argmax(axis=1))], names=["word", "class"]
                )

        turns = linked.filter((F.col("word") < words) & (F.col("word") % 2 == turn % 2))
        found = turns.mapInArrow(chosen, "word long, class long").toPandas()
        labels = labels.copy()
        labels[found["word"]] = found["class"]
        return labels

    best = None
    for turn in range(rounds + 1):
        counts = pair_counts(labels)
        value = likelihood(counts)
        if best is None or value > best[0]:
            best = value, labels, counts
        if turn < rounds:
            labels = moved(labels, counts, turn)
    return best[1], best[2]


def affinity(counts: np.ndarray, own: int | None = None):
    """Log ratio of class-pair counts to those of independent classes.

    With ``own``, only that class's column and row.
    """
    before, after, everything = counts.sum(axis=1) + 1, counts.sum(axis=0) + 1, counts.sum() + 1
    if own is None:
        return np.log((counts + 0.1) * everything / np.outer(before, after))
    return (
        np.log((counts[:, own] + 0.1) * everything / (before * after[own])),
        np.log((counts[own] + 0.1) * everything / (before[own] * after)),
    )


def likelihood(counts: np.ndarray) -> float:
    """The part of the corpus's bigram log likelihood that depends on the classes."""
    x_log_x = lambda x: float((x[x > 0] * np.log(x[x > 0])).sum())
    return x_log_x(counts) - x_log_x(counts.sum(axis=0)) - x_log_x(counts.sum(axis=1))


def classes_of_others(
    texts: DataFrame, frequent: list[bytes], labels: np.ndarray, pairs: np.ndarray, least_count: int
) -> DataFrame:
    """Every training word that is not frequent, with its count ``c`` and class ``kind``.

    A word seen ``least_count`` times or more joins the class that suits the
    classes of its neighbours best, as in the exchange; rarer words form a
    class of their own. The words are spread over tasks and none is gathered
    on the driver. ``uses`` has the classes before and after a classed word as
    one number, with their counts ``c``.
    """
    context = texts.sparkSession.sparkContext
    total = len(pairs)
    rare, end = total - 2, total - 1
    shared = context.broadcast(({None: end, **dict(zip(frequent, labels.tolist()))}, pairs))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value[0]
        for _, row, _ in chunks(batches):
            kinds = np.array([known.get(w, rare) for w in row])
            at = np.flatnonzero(kinds == rare)
            codes = kinds[at - 1] * total + kinds[at + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for i in at.tolist()], pa.binary()), pa.array(codes, pa.int32())], names=["word", "code"]
            )

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = affinity(shared.value[1])
        for batch in batches:
            uses = batch.column("uses")
            row = np.repeat(np.arange(len(uses)), uses.value_lengths().to_numpy()) * total
            before, after = np.divmod(uses.flatten().field("code").to_numpy(), total)
            times = uses.flatten().field("c").to_numpy()
            summed = lambda kinds: np.bincount(row + kinds, times, len(uses) * total).reshape(-1, total)
            scores = summed(before) @ gain + summed(after) @ gain.T
            kind = scores[:, :rare].round(6).argmax(axis=1)  # rounded, so that ties fall alike in every run
            often = batch.column("c").to_numpy() >= least_count
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("c"), pa.array(np.where(often, kind, rare), pa.int32()),
                 pc.if_else(pa.array(often), uses, pa.scalar(None, uses.type))],
                names=["word", "c", "kind", "uses"],
            )

    words = (
        texts.select("text").mapInArrow(used, "word binary, code int")
        .repartition("word")  # serves both groupings; the words that could fill a task are the frequent ones
        .groupBy("word", "code").agg(F.count("*").alias("c"))
        .groupBy("word").agg(F.sum("c").alias("c"), F.collect_list(F.struct("code", "c")).alias("uses"))
    )
    return stored(words.mapInArrow(chosen, "word binary, c long, kind int, uses array<struct<code:int,c:bigint>>"), "other-words")


def pairs_with_others(pairs: np.ndarray, kind: np.ndarray, code: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Class-pair counts after words of the rare class have moved to classes ``kind``.

    ``code`` and ``c`` are their neighbours' classes and counts. Where two rare
    words meet, only one class of the pair is known at a time; those pairs are
    spread as if both were independent, so all counts of single classes stay exact.
    """
    total, rare = len(pairs), len(pairs) - 2
    before, after = np.divmod(code, total)
    into, out = np.zeros((total, total)), np.zeros((total, total))
    np.add.at(into, (before, kind), c)
    np.add.at(out, (kind, after), c)
    into[:, rare] = pairs[:, rare] - into.sum(axis=1)
    out[rare] = pairs[rare] - out.sum(axis=0)
    both = np.outer(out[:, rare], into[rare]) / max(pairs[rare, rare], 1)
    moved = pairs.copy()
    moved[rare], moved[:, rare] = 0, 0
    into[rare], out[:, rare] = 0, 0
    return moved + into + out + both


class ClassModel(NamedTuple):
    """A class bigram model.

    ``labels`` are the classes of the frequent words, followed by the class of
    rare and unseen words and that of ends. ``steps`` holds log10 probabilities
    of a class (column) after another (row), ``pairs`` the counts behind them.
    ``in_class`` is the log10 of what the counts of a class's words add up to.
    """

    words: Vocabulary
    others: DataFrame
    labels: np.ndarray
    pairs: np.ndarray
    steps: np.ndarray
    in_class: np.ndarray


def class_model(texts: DataFrame, classes: int, most_frequent: int, least_count: int, rounds: int) -> ClassModel:
    """Learn a class bigram model from the column ``text`` (binary) of ``texts``.

    At most ``most_frequent`` words are exchanged between classes and kept in
    memory. All others seen ``least_count`` times then join these classes, in
    a table that grows with the corpus.
    """
    words = count_words(texts, most_frequent, least_count)
    labels, pairs = exchange_classes(neighbours(texts, words.frequent), words.frequent_counts, classes, rounds)
    others = classes_of_others(texts, words.frequent, labels[:-2], pairs, least_count)
    classed = others.filter(F.col("kind") < classes)
    uses = classed.select("kind", F.inline("uses")).groupBy("kind", "code").agg(F.sum("c").alias("c")).toPandas()
    pairs = pairs_with_others(pairs, *[uses[c].to_numpy(np.int64) for c in ("kind", "code", "c")])

    sizes = classed.groupBy("kind").agg(F.count("*").alias("types"), F.sum("c").alias("c")).collect()
    in_class = np.bincount(labels[:-2], words.frequent_counts, classes + 2).astype(float)
    for r in sizes:
        in_class[r.kind] += r.c
    rare_types = words.types - (words.ends > 0) - len(words.frequent) - sum(r.types for r in sizes)
    in_class[classes] = words.tokens - words.ends - in_class.sum() + 0.5 * (rare_types + 1)
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    steps = np.log10((pairs + PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + PRIOR))
    return ClassModel(words, others, labels, pairs, steps, np.log10(np.maximum(in_class, 0.5)))


def class_scores(
    docs: DataFrame,
    train: str,
    text_col: str = "text",
    classes: int = 64,
    most_frequent: int = 50_000,
    least_count: int = 5,
    rounds: int = 6,
) -> DataFrame:
    """Log10 probability of every text under a class bigram model of the training texts.

    Each token costs the probability of its class after the class before it,
    times its share of the class. Transitions are smoothed toward the
    frequency of the class. All words seen ``least_count`` times have classes:
    the ``most_frequent`` by exchange, the others by their neighbours. Rarer
    words form one more class, within which each has its own smoothed count;
    a word unseen in training counts as half a token there. Words that are
    not among the most frequent find their class by a join.

    ``train`` names a boolean column; null counts as false. Returns the other
    columns of ``docs`` but the text, and ``held_out``, ``n_tokens`` (with the
    end of the text), ``n_known``, ``train_tokens``, ``base_score`` (unigram
    model with 0.5 added to each count) and ``score``; columns of ``docs`` with
    these names are replaced. A null text is empty: only its end is scored.
    Repeated rows are scored each. Without training texts every token has the
    same base probability, and an empty table gives an empty result.
    """
    results = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in docs.columns if c not in (text_col, train, *results)]
    rows = docs.select(
        F.struct(*others, F.lit(0).alias("_")).alias("row"), F.coalesce(F.col(train), F.lit(False)).alias("train"),
        text_of(text_col).cast("binary").alias("text"),
    )
    learned = class_model(rows.filter("train").select("text"), classes, most_frequent, least_count, rounds)
    words, steps, in_class, total = learned.words, learned.steps, learned.in_class, classes + 2
    base_total = np.log10(words.tokens + 0.5 * (words.types + 1))
    # Frequent words, then a place for all other words, which are added below, and the end.
    emission = np.append(np.log10(words.frequent_counts) - in_class[learned.labels[:-2]], [0.0, 0.0])
    base = np.log10(np.append(words.frequent_counts, [0.0, words.ends]) + 0.5) - base_total
    base[-2] = 0.0
    model = docs.sparkSession.sparkContext.broadcast(
        ({None: len(words.frequent) + 1, **{w: i for i, w in enumerate(words.frequent)}}, learned.labels, emission, base)
    )
    ends_known = int(words.ends > 0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per chunk: scores without its other words, these words, and the steps from and to them.

        In a step, a number from ``total`` on stands for one of the chunk's other words.
        """
        known, labels, emission, base = model.value
        other = len(known) - 1
        for chunk, row, sizes in chunks(batches):
            ids = np.array([known.get(w, other) for w in row])
            kinds, at, place = labels[ids], np.flatnonzero(ids == other), {}
            kinds[at] = [place.setdefault(row[i], total + len(place)) for i in at.tolist()]
            doc, ids, texts = np.repeat(np.arange(len(sizes)), sizes), ids[1:], len(sizes)
            link = np.column_stack((kinds[:-1], kinds[1:]))
            is_open = (link >= total).any(axis=1)
            moves = np.where(is_open, 0.0, steps[tuple(np.minimum(link, total - 1).T)])
            n_others = np.bincount(doc[ids == other], minlength=texts)
            scores = pa.StructArray.from_arrays(
                [chunk.column("row"), chunk.column("train"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(sizes) - 1 - n_others + ends_known), pa.array(np.bincount(doc, base[ids], texts)),
                 pa.array(np.bincount(doc, moves + emission[ids], texts)), pa.array(np.bincount(doc[is_open], minlength=texts))],
                names=[*names, "n_links"],
            )
            columns = [scores, pa.array(list(place), pa.binary()), pa.array(link[is_open].ravel().astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names=["texts", "others", "links"]
            )

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, with the other words added, whose counts and classes are known by now."""
        for batch in batches:
            for texts, links, found in zip(*[batch.column(c) for c in ("texts", "links", "found")]):
                texts, link, size = texts.values, links.values.to_numpy().reshape(-1, 2), len(texts.values)
                kinds, counts = np.arange(total), np.zeros(total)
                if found.is_valid:
                    place, c, kind = (found.values.field(name).to_numpy() for name in ("place", "c", "kind"))
                    order = np.argsort(place)
                    kinds, counts = np.append(kinds, kind[order]), np.append(counts, c[order])
                doc = np.repeat(np.arange(size), texts.field("n_links").to_numpy())
                moves = steps[tuple(kinds[link].T)]
                is_other = link[:, 1] >= total  # each token is reached by one step
                at, other = doc[is_other], link[is_other, 1]
                c, kind = counts[other], kinds[other]
                share = np.log10(np.where(kind < classes, c, c + 0.5)) - in_class[kind]
                more = [
                    np.bincount(at[c > 0], minlength=size),
                    np.bincount(at, np.log10(c + 0.5) - base_total, size),
                    np.bincount(doc, moves, size) + np.bincount(at, share, size),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*[texts.field(c) for c in names[:3]], *[pc.add(texts.field(c), pa.array(m.astype(t))) for c, m, t in zip(names[3:], more, "qdd")]],
                    names=names,
                )

    names = ["row", "train", "n_tokens", "n_known", "base", "score"]
    columns = [f"row:{rows.schema['row'].dataType.simpleString()}", "train:boolean", "n_tokens:bigint", "n_known:bigint", "base:double", "score:double"]
    partly = stored(
        rows.mapInArrow(scored, f"texts array<struct<{','.join(columns)},n_links:bigint>>, others array<binary>, links array<int>")
        .withColumn("n", F.monotonically_increasing_id()),
        "scores",
    )
    found = (
        partly.select("n", F.posexplode("others").alias("place", "word"))
        .join(learned.others.select("word", "c", "kind"), "word", "left")
        .groupBy("n")
        .agg(F.collect_list(F.struct(
            "place", F.coalesce("c", F.lit(0)).alias("c"), F.coalesce("kind", F.lit(classes)).alias("kind")
        )).alias("found"))
    )
    return partly.drop("others").join(found, "n", "left").mapInArrow(finished, ", ".join(columns)).select(
        *[F.col("row")[c].alias(c) for c in others],
        (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold != 1).alias("train"))
    return class_scores(docs, "train")
