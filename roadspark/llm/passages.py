"""Removal of long passages that stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import stored, text_of
from roadspark.session import broadcast_if_small, cut_lineage, read_table

MARK_WORDS = 12
SALTS = 16
NO_ID = (1 << 63) - 1


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def marked_stretches(words: list[bytes], window: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of a text into stretches that have the same mark.

    The mark of a window is the smallest hash of the MARK_WORDS-word
    sequences in it, so equal windows have equal marks wherever they stand.
    Returns the marks, and the first and last window of each stretch.
    """
    gram = min(MARK_WORDS, window)
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + single[i : i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    marks = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).min(axis=1)
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    return marks[first].view(np.int64), first, np.append(first[1:], len(marks)) - 1


class SuffixAutomaton:
    """All word sequences of some texts, each with the smallest id of a text that holds it.

    Texts are added by ascending id, so the id that creates a state is the
    smallest of those that reach it.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [NO_ID]

    def _state(self, length: int, link: int, first: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.first.append(first)
        return len(self.next) - 1

    def _exact(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest sequence is that of ``state`` and the word."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, self.link[to], self.first[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], number: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._exact(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, number, {})
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._exact(state, word)
            last = new

    def first_ids(self, words: list[bytes], window: int) -> list[int]:
        """For each window of ``words``, the smallest id of a text that holds it.

        Walks the automaton with the longest match that ends at each word, cut
        to ``window`` words.
        """
        state, matched, found = 0, 0, []
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
            matched = min(matched, window)
            if i >= window - 1:
                found.append(self.first[state] if matched == window else NO_ID)
        return found


def _arrow(names: list[str], columns: list[list], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _spans(mark: int, content: int, ids: list[int], window: int) -> Iterator[tuple[int, ...]]:
    """The ranges of words whose windows have the same smallest id: mark, content, from, to, id."""
    found = np.array(ids, np.int64)
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(found)]):
        yield mark, content, start, end - 1 + window, int(found[start])


SPANS = "mark long, content long, from long, to long, first long"


def _span_batch(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "content", "from", "to", "first"])


def crowded_spans(contents: DataFrame, window: int) -> DataFrame:
    """Spans of stretches whose marks very many different stretches share.

    ``contents`` holds mark, content, words, and the smallest and greatest id
    (``id``, ``last``) with each content. The first stretch that holds a window
    is its reference, found as a plain minimum. Every stretch is matched with
    the references of its own windows only, so the cost follows the number of
    stretches and not its square.
    """
    contents = stored(contents, "crowded")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for text in batch.column("words"):
                words = text.as_py().split()
                held.append([xxhash.xxh64_intdigest(b" ".join(words[i : i + window])) for i in range(len(words) - window + 1)])
            rows = pa.array(np.repeat(np.arange(len(held)), [len(x) for x in held]))
            found = np.array([h for x in held for h in x], np.uint64).view(np.int64)
            names = ["mark", "content", "id", "last"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(rows) for c in names], pa.array(found)], names=[*names, "window"])

    held = contents.mapInArrow(windows, "mark long, content long, id long, last long, window long")
    first = (
        held.groupBy("mark", "window")
        .agg(F.min(F.struct("id", "content")).alias("first"), F.max("last").alias("last"))
        .filter("first.id < last")
        .select("mark", "window", F.col("first.content").alias("reference"))
    )
    # A window of a very common passage is dealt to SALTS tasks.
    held = held.withColumn("salt", F.pmod("content", F.lit(SALTS)))
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    pairs = held.join(first, ["mark", "window", "salt"]).select("mark", "content", "reference").distinct()
    references = contents.select("mark", F.col("content").alias("reference"), "id", F.col("words").alias("text"))
    met = pairs.join(contents.select("mark", "content", "words"), ["mark", "content"]).join(references, ["mark", "reference"])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, automaton = None, SuffixAutomaton()
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if (r["mark"], r["reference"]) != last:  # the join leaves rows of a reference together
                    last, automaton = (r["mark"], r["reference"]), SuffixAutomaton()
                    automaton.add(r["text"].split(), r["id"])
                rows.extend(_spans(r["mark"], r["content"], automaton.first_ids(r["words"].split(), window), window))
            yield _span_batch(rows)

    return met.mapInArrow(matches, SPANS)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, shard_texts: int = 1000
) -> DataFrame:
    """Delete words in passages of ``window`` words or more that stand in a document with a smaller id.

    1. Every text is cut into stretches of windows with the same mark, and the
       marks that several documents share are found. All other text is done.
    2. The stretches with a shared mark are gathered by mark; equal ones
       collapse to the one with the smallest id. They are the reference
       shards, of at most ``shard_texts`` stretches each. A mark with more is
       divided by its windows (see ``crowded_spans``).
    3. A suffix automaton of each shard tells, for every window of a stretch,
       the smallest id that holds it. A document loses the windows with
       smaller ids than its own.

    Returns one row per input row: the id, ``text`` (the words that stay,
    joined by spaces), ``n_words`` and ``n_removed``. Windows are judged on the
    input, so a removal never hides another. Null texts have no words. Null
    ids count as greater than all others. Rows that share an id don't reduce
    each other. An empty table gives an empty result. Other columns are
    ignored.
    """
    text = text_of(text_col)
    keyed = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"),
    )

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(marked_stretches(t.as_py().split(), window, hashes)[0]) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("digest").take(pa.array(rows)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *found]))],
                names=["id", "digest", "mark"],
            )

    marked = stored(keyed.select("id", "digest", "text").mapInArrow(marks, "id long, digest long, mark long"), "marks")
    shared = marked.groupBy("mark").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    wanted = marked.join(shared.select("mark"), "mark").groupBy("id", "digest").agg(F.collect_set("mark").alias("marks"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for number, digest, text, marks in zip(*(batch.column(c) for c in ("id", "digest", "text", "marks"))):
                words = text.as_py().split()
                found, first, last = marked_stretches(words, window, hashes)
                for i in np.flatnonzero(np.isin(found, marks.values.to_numpy())).tolist():
                    row = (number.as_py(), digest.as_py(), int(found[i]), int(first[i]), b" ".join(words[first[i] : last[i] + window]))
                    for column, value in zip(out, row):
                        column.append(value)
            yield _arrow(["id", "digest", "mark", "start", "words"], out, [*[pa.int64()] * 4, pa.binary()])

    pieces = stored(
        keyed.select("id", "digest", "text").join(wanted, ["id", "digest"])
        .mapInArrow(stretches, "id long, digest long, mark long, start long, words binary")
        .withColumn("content", F.xxhash64("words")),
        "passages",
    )
    crowded = cut_lineage(pieces.groupBy("mark").count().filter(F.col("count") > shard_texts).select("mark"))
    many = not crowded.isEmpty()
    crowded = broadcast_if_small(crowded)

    def distinct_contents(rows: DataFrame) -> DataFrame:
        ids = F.min("id").alias("id"), F.max("id").alias("last")
        return rows.groupBy("mark", "content").agg(*ids, F.min("words").alias("words"))

    shards = (
        distinct_contents(pieces.join(crowded, "mark", "left_anti") if many else pieces)
        .groupBy("mark")
        .agg(F.sort_array(F.collect_list(F.struct("id", "content", "words"))).alias("texts"))
    )

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for mark, texts in zip(batch.column("mark").to_pylist(), batch.column("texts")):
                shard = [(x["id"], x["content"], x["words"].split()) for x in texts.as_py()]
                automaton = SuffixAutomaton()
                for number, _, words in shard:
                    automaton.add(words, number)
                for _, content, words in shard:
                    rows.extend(_spans(mark, content, automaton.first_ids(words, window), window))
            yield _span_batch(rows)

    found = shards.mapInArrow(matches, SPANS)
    if many:
        found = found.unionByName(crowded_spans(distinct_contents(pieces.join(crowded, "mark", "left_semi")), window))
    spans = (
        pieces.select("id", "digest", "mark", "content", "start")
        .join(found, ["mark", "content"])
        .filter("first < id")
        .groupBy("id", "digest")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("spans"))
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = text.as_py().split()
                gone = np.zeros(len(words), bool)
                for span in spans or ():
                    gone[span["from"] : span["to"]] = True
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if spans else words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc", "text", "n_words", "n_removed"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        keyed.join(spans, ["id", "digest"], "left")
        .select("doc", "text", "spans")
        .mapInArrow(cleaned, f"doc {kind}, text binary, n_words long, n_removed long")
        .select(F.col("doc").alias(id_col), F.decode("text", "UTF-8").alias("text"), "n_words", "n_removed")
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of every document after removal of passages of 50 repeated words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
