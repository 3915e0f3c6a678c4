"""Token counts of whole texts by a byte-level tokenizer compiled to transducers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadspark.llm.common import text_of
from roadspark.llm.packing import TOKENIZER_FILE
from roadspark.session import read_table

# Kinds of characters that the splitter tells apart; the letters s, t, m, d, r, v,
# e and l matter after a quote ('s, 't, 'm, 'd, 're, 've, 'll).
LETTER, NUMBER, SYMBOL, QUOTE, SPACE, BREAK, STMD, RV, E, L, END = range(11)
LETTERS = (LETTER, STMD, RV, E, L)
# States of the splitter, named for what it has just read.
NEW, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, AT_QUOTE, AT_RV, AT_L, AT_SPACE, AT_BREAK = range(9)
STATES = 9
# What a transition says: a piece begins at this character, or at the one before.
HERE, BEFORE = 1, 2
CHUNK = 256
MOST_STATES = 200_000
MOST_PIECES = 500_000
# Key under which a state, a dictionary of its transitions by byte, holds its places.
PLACES = -1


def split_step(state: int, kind: int) -> tuple[int, int]:
    """Next state of the splitter and where a piece begins."""
    first = {NUMBER: IN_NUMBERS, SYMBOL: IN_SYMBOLS, QUOTE: AT_QUOTE, SPACE: AT_SPACE, BREAK: AT_BREAK, END: NEW}
    fresh = first.get(kind, IN_LETTERS)
    if state == AT_QUOTE and kind in (STMD, RV, L, SYMBOL, QUOTE):
        return {STMD: NEW, RV: AT_RV, L: AT_L}.get(kind, IN_SYMBOLS), 0
    if (state, kind) in ((AT_RV, E), (AT_L, L)):
        return NEW, 0
    if state in (AT_RV, AT_L):  # no contraction: the letter after the quote began a word
        return fresh, BEFORE | (0 if kind in LETTERS else HERE)
    if (state, fresh) in ((IN_LETTERS, IN_LETTERS), (IN_NUMBERS, IN_NUMBERS)):
        return state, 0
    if state == IN_SYMBOLS and kind in (SYMBOL, QUOTE):
        return state, 0
    if state in (AT_SPACE, AT_BREAK) and kind in (SPACE, BREAK):
        return fresh, 0
    if state == AT_SPACE and kind != END:  # the last space of a run belongs to the next word
        return IN_SYMBOLS if kind == QUOTE else fresh, BEFORE
    if state == AT_BREAK and kind != END:
        return fresh, BEFORE | HERE
    return fresh, HERE


STEPS = np.array([[split_step(s, k) for s in range(STATES)] for k in range(END + 1)], np.intp)
NEXT, BEGINS = STEPS[..., 0].ravel(), STEPS[..., 1].ravel()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of a sequence of characters begin.

    The sequence is cut into chunks. All chunks are run side by side from
    every state, which gives the state map of each. Composing the maps by a
    parallel prefix scan gives the state in which each chunk really begins,
    and a second run from there gives the pieces.
    """
    rows = -(-len(kinds) // CHUNK)
    grid = np.full(rows * CHUNK, END, np.uint8)
    grid[: len(kinds)] = kinds
    columns = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(STATES), (rows, 1))
    for i, column in enumerate(columns):
        maps = NEXT.take(maps + (column.astype(np.intp) * STATES)[:, None])
        if i % 8 == 7 and (maps == maps[:, :1]).all():
            maps = maps[:, :1]  # all states have led to one, as they mostly do after a few characters
    maps = np.repeat(maps, STATES // maps.shape[1], axis=1)
    reach = 1
    while reach < rows:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(NEW, maps[:-1, NEW])
    begins = np.empty((CHUNK, rows), np.uint8)
    for i, column in enumerate(columns):
        step = state + column.astype(np.intp) * STATES
        begins[i], state = BEGINS.take(step), NEXT.take(step)
    begins = begins.T.ravel()[: len(kinds)]
    starts = begins & HERE > 0
    starts[:-1] |= begins[1:] & BEFORE > 0
    return np.flatnonzero(starts)


class PieceTokens(dict):
    """Token counts of pieces, by a deterministic transducer over their bytes.

    After every byte, the tokens of a piece so far end in one certain token.
    A state holds the earlier places from which a longer token may still
    reach on: the bytes read since, the token that ended there and how many
    tokens lie between. A transition finds the token that ends at the new byte
    and is annotated with the tokens it adds, which may be none or fewer than
    none. States and transitions are made when first needed.

    Byte strings that begin a token are numbered, the empty one with 0.
    """

    def __init__(self, vocabulary: list[bytes], merges: list[tuple[bytes, bytes]]) -> None:
        numbers = {b"": 0}
        self.after: dict[int, int] = {}  # number << 8 | next byte
        for token in vocabulary:
            for i, byte in enumerate(token):
                if token[: i + 1] not in numbers:
                    numbers[token[: i + 1]] = len(numbers)
                    self.after[numbers[token[:i]] << 8 | byte] = numbers[token[: i + 1]]
        self.is_token, self.has_longer = bytearray(len(numbers)), bytearray(len(numbers))
        for token in vocabulary:
            self.is_token[numbers[token]] = 1
        for key in self.after:
            self.has_longer[key >> 8] = 1
        self.ranks = {numbers[a] << 32 | numbers[b]: rank for rank, (a, b) in enumerate(merges)}
        self.parts = {numbers[a + b]: (numbers[a], numbers[b]) for a, b in reversed(merges)}
        self.edges: tuple[dict, dict] = {}, {}
        self._restart()

    def _restart(self) -> None:
        self.start: dict = {PLACES: ((0, 0, 0),)}
        self.states = {self.start[PLACES]: self.start}
        self.fitting: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stood at one side of a token while it was merged, with the rank at which each was merged on."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, part = [(token, len(self.ranks))], token
            while part in self.parts:
                a, b = self.parts[part]
                part = (a, b)[side]
                edge.append((part, self.ranks[a << 32 | b]))
            self.edges[side][token] = edge
        return edge

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart, as no merge across their border comes in time."""
        rank_of, right_edge = self.ranks.get, self._edge(right, 0)
        for a, until_a in self._edge(left, 1):
            for b, until_b in right_edge:
                rank = rank_of(a << 32 | b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def _step(self, state: dict, byte: int) -> tuple[dict, int]:
        places, last, added = [], 0, 0
        after, fitting = self.after, self.fitting
        for read, token, between in state[PLACES]:
            read = after.get(read << 8 | byte)
            if read is None:
                continue
            if not last and self.is_token[read]:
                pair = token << 32 | read
                fits = fitting.get(pair)
                if fits is None:
                    fits = fitting[pair] = not token or self.fits(token, read)
                if fits:
                    last, added = read, 1 - between
            if self.has_longer[read]:
                places.append((read, token, between))
        if added:
            places = [(read, token, between + added) for read, token, between in places]
        places.append((0, last, 0))
        key = tuple(places)
        reached = self.states.get(key)
        if reached is None:
            reached = self.states[key] = {PLACES: key}
        state[byte] = step = reached, added
        return step

    def __missing__(self, piece: str) -> int:
        if len(self.states) > MOST_STATES:
            self._restart()
        if len(self) > MOST_PIECES:
            self.clear()
        state, total = self.start, 0
        for byte in piece.encode():
            state, added = state.get(byte) or self._step(state, byte)
            total += added
        if len(piece) < 100:
            self[piece] = total
        return total


class TokenCounter:
    """A byte-level tokenizer file, compiled to a splitter and a counter of pieces."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter, model = spec["pre_tokenizer"], spec["model"]
        if (
            splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter.get("use_regex", True)
            or spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {chr(b): b for b in printable}  # how the file writes bytes: others are named 256 and on
        names |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        raw = lambda name: bytes(map(names.__getitem__, name))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        added = {t["content"] for t in spec["added_tokens"]}
        self.pieces = PieceTokens(
            [raw(t) for t in model["vocab"] if t not in added], [(raw(a), raw(b)) for a, b in pairs]
        )
        self.kinds = self._kinds(Tokenizer.from_file(path).pre_tokenizer)

    @staticmethod
    def _kinds(splitter) -> np.ndarray:
        """The kind of every code point, as the tokenizer's own splitter sees it."""
        kinds = np.full(0x110000, SYMBOL, np.uint8)
        # Planes 4 to 13 hold no characters, 15 and 16 are private.
        for first in [*range(0, 0x40000, 0x1000), 0xE0000]:
            points = [c for c in range(first, first + 0x1000) if not 0xD800 <= c < 0xE000]
            starts = {a for _, (a, _) in splitter.pre_tokenize_str("".join(f"a{chr(c)}1" for c in points))}
            for i, c in enumerate(points):
                if 3 * i + 1 not in starts:
                    kinds[c] = LETTER
                elif 3 * i + 2 not in starts:
                    kinds[c] = NUMBER
                elif chr(c).isspace() and len(splitter.pre_tokenize_str(f"!{chr(c)}")) == 2:
                    kinds[c] = BREAK
        kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
        for letters, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
            kinds[[ord(x) for x in letters]] = kind
        return kinds

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text.

        Texts are cut at special strings, each of which is one token. Every
        part ends with a NUL that the splitter takes for an end and that counts
        as one token too: it stands for the special string after the part, and
        the one that ends the text is taken off again.
        """
        if not texts:
            return np.empty(0, np.int64)
        parts = [self.special.split(t) for t in texts]
        joined = "".join(f"{part}\0" for text in parts for part in text)
        kinds = self.kinds[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        kinds[np.cumsum([len(part) + 1 for text in parts for part in text]) - 1] = END
        starts = piece_starts(kinds)
        bounds = [*starts.tolist(), len(joined)]
        counts = np.fromiter(
            map(self.pieces.__getitem__, map(joined.__getitem__, map(slice, bounds, bounds[1:]))), np.int64, len(starts)
        )
        ends = np.cumsum([sum(map(len, text)) + len(text) for text in parts])
        upto = np.append(0, np.cumsum(counts))[np.searchsorted(starts, ends)]
        return np.diff(upto, prepend=0) - 1


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One compiled tokenizer per Python worker, kept between tasks."""
    return TokenCounter(path)


def _bounded(texts: pa.Array, most: int = 1 << 22) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` bytes; a longer text is a list of its own."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    yield held


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text, as the tokenizer library would give them.

    ``tokenizer`` is the file of a byte-level tokenizer, readable on every
    executor. No tokens are added or cut off; a special string inside a text
    is one token. Returns one row per input row: the id, ``n_bytes`` (UTF-8)
    and ``n_tokens``. Null and empty texts have no tokens, null ids stay null,
    repeated rows are counted each, and an empty table gives an empty result.
    Other columns are ignored.
    """
    longs = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *longs])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            found = [counter.count(texts) for texts in _bounded(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(np.concatenate(found), pa.int64())], names=schema.names
            )

    text = text_of(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counted, schema).withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = token_counts(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
