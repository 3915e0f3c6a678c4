"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from roadspark.llm.common import small_batches, text_of
from roadspark.session import read_table

CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"
BEFORE_WORD = re.compile(r"(?= \S)")
SPACE_RUN = re.compile(r" (?:\s|\Z)")
# Letters and the signs after them. Quotes are left out, as 's and the like are tokenised as one.
LETTERS_SIGNS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+)([!#$%&)*,\-./:;?]*)")


class WordTokens:
    """Token ids of texts, as little-endian 32-bit bytes, with a cache of words.

    A byte-level tokenizer never joins a space that starts a word with what
    stands before it. Texts are therefore cut before such spaces, and each
    distinct piece is tokenised once.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        splitter, self.model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether letters after a space are one piece for the model, and the signs after them another.
        # No special string may lie within them; one that holds "<" can't.
        self.plain = (
            self.tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex
            and not splitter.add_prefix_space and all("<" in s for s in special)
        )
        # How the model's vocabulary writes letters beyond ASCII.
        self.written = {c: splitter.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x180)} if self.plain else {}
        self.signs: dict[str, bytes] = {"": b""}
        self.after_space: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(("\u0120", " "))]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        first, rest = [], []
        for text in texts:
            if SPACE_RUN.search(text):
                start, *pieces = BEFORE_WORD.split(text)
                pieces = [p[1:] for p in pieces]
            else:
                start, *pieces = text.split(" ")
            if text.startswith(" ") and start:  # the cut before the text's own first character
                pieces.insert(0, start[1:])
                start = ""
            first.append(start)
            rest.append(pieces)
        known = self.after_space
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [w for w in set().union(*rest) if w not in known]
        for start in range(0, len(new), 5000):
            self._learn(new[start : start + 5000])
        return [a + b"".join(map(known.__getitem__, b)) for a, b in zip(self._ids(first), rest)]

    def _learn(self, new: list[str]) -> None:
        """Tokenise new words; those of letters, with or without signs after them, go straight to the model."""
        known, signs = self.after_space, self.signs
        found = list(map(LETTERS_SIGNS.fullmatch, new)) if self.plain else [None] * len(new)
        known.update(self._word_ids([w for w, m in zip(new, found) if not m]))
        parts = [m.groups() for m in found if m]
        stems = [s for s in {s for s, _ in parts} if s not in known]
        ids, bounds = [], [0]
        for stem in stems:
            tokens = self.model.tokenize("\u0120" + (stem if stem.isascii() else stem.translate(self.written)))
            ids += [t.id for t in tokens]
            bounds.append(4 * len(ids))
        joined = np.array(ids, "<u4").tobytes()
        known.update(zip(stems, map(joined.__getitem__, map(slice, bounds, bounds[1:]))))
        if len(signs) > CACHED_WORDS:
            self.signs = signs = {"": b""}
        ends = list({end for _, end in parts if end not in signs})
        signs.update(zip(ends, self._ids(ends)))
        known.update((stem + end, known[stem] + signs[end]) for stem, end in parts if end)

    def _word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words with their ids after a space.

        They are tokenised as one text, which takes far less time than a text
        each, and parted where a token begins with a space (written as U+0120).
        """
        apart = [w for w in words if " " in w]
        words = [w for w in words if " " not in w] if apart else words
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(f" {w}" for w in words)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.begins_word[ids])
        if len(starts) != len(words):  # a special string took a space
            apart, words = apart + words, []
        joined, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        yield from zip(words, map(joined.__getitem__, map(slice, bounds, bounds[1:])))
        yield from zip(apart, self._ids([f" {w}" for w in apart]))

    def _ids(self, texts: list[str]) -> list[bytes]:
        # In short lists, as the tokenizer's results are far larger than the ids.
        return [
            np.array(x.ids, "<u4").tobytes()
            for i in range(0, len(texts), 5000)
            for x in self.tokenizer.encode_batch_fast(texts[i : i + 5000], add_special_tokens=False)
        ]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokens(path)


class LevelPacker:
    """Sum-of-squares packing: places each item as it comes.

    ``counts[h]`` is the number of open sequences filled up to ``h``. An item
    goes where the sum of the squared counts grows least, which keeps many
    different fill levels open, so that later items fill them exactly. Ties
    go to the fullest sequence.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset of an item of 1 to ``capacity`` tokens."""
        room = self.capacity - size + 1
        left, entered = self.counts[:room], self.counts[size:]
        change = 2 * (entered - left) + 2
        change[0] = 2 * entered[0] + 1  # a new sequence leaves no level
        change[-1] -= 2 * entered[-1] + 1  # a full one enters none
        change[1:][left[1:] == 0] = np.iinfo(np.int64).max
        level = room - 1 - int(np.argmin(change[::-1]))
        if level:
            sequence = self.open[level].pop()
            self.counts[level] -= 1
        else:
            sequence, self.sequences = self.sequences, self.sequences + 1
        if level + size < self.capacity:
            self.open[level + size].append(sequence)
            self.counts[level + size] += 1
        return sequence, level


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the file of a byte-level tokenizer, readable on every
    executor. Each document ends with ``end_id``. A longer document fills
    whole sequences and its remainder is packed like a short document. Each
    task packs the documents it reads and leaves only its own last sequences
    partly filled; memory holds one batch of texts and the open levels.

    Returns one row per piece: the id, ``start`` (the document's tokens before
    the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (position in the sequence). A null or empty
    text is a document of one token, its end. Repeated rows are packed each,
    null ids stay null, and an empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    longs = [StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("ids", BinaryType()), *longs])
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokens(tokenizer), LevelPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            rows, ids, numbers = [], [], []
            for i, tokens in enumerate(encoder.encode(batch.column("text").to_pylist())):
                tokens += end
                total = len(tokens) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    sequence, offset = packer.place(length)
                    rows.append(i)
                    ids.append(tokens[4 * start : 4 * (start + length)])
                    numbers.append((start, length, total, first_sequence + sequence, offset))
            columns = np.array(numbers, np.int64).reshape(-1, len(longs)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.binary()), *map(pa.array, columns)],
                names=schema.names,
            )

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    packed = texts.mapInArrow(pieces, schema)
    return packed.select(
        F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece.

    ``tokenizer`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(read_table(spark, data_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
