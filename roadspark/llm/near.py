"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadspark.llm.common import bounded_groups, text_of
from roadspark.llm.graph import components
from roadspark.session import cut_lineage, read_table

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed number; 0 for a text without words.

    Letters A to Z count as lower case. A bit is set if it is set in over half
    of the hashes of all shingles, repeats included. A text shorter than a
    shingle is one shingle.
    """
    words = text.lower().split()  # of bytes: changes ASCII letters and cuts at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    last = (ends - 1)[shingle - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounds the memory of a long text
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=schema.names)

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, schema)


def tree_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """Label of each fingerprint, equal for those that chains of matches connect.

    The fingerprints form a BK-tree: the first of a node is its parent, the
    others are its children, keyed by their Hamming distance to it. All
    fingerprints are looked up together, and each follows only the edges
    whose distance differs by at most ``radius`` from its own.
    """
    labels = np.arange(len(prints))
    open_nodes = [(labels.copy(), labels.copy())]
    while open_nodes:
        node, queries = open_nodes.pop()
        parent, children = node[0], node[1:]
        away = np.bitwise_count(prints[queries] ^ prints[parent]).astype(np.int64)
        met = np.unique(labels[np.append(queries[away <= radius], parent)])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
        edges = np.bitwise_count(prints[children] ^ prints[parent])
        for edge in np.unique(edges):
            near = queries[np.abs(away - int(edge)) <= radius]
            if len(near):
                open_nodes.append((children[edges == edge], near))
    return labels


def fingerprint_links(prints: DataFrame, radius: int, blocks: int, tree_size: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    The 64 bits are cut into ``blocks`` blocks. Two fingerprints within the
    radius agree in at least ``blocks - radius`` of them, so one tree for each
    value of each such choice of blocks finds every match. A value that more
    than ``tree_size`` fingerprints share is dealt to several trees, such that
    every two of its fingerprints meet in one. A tree gives links to one
    member of each of its groups, not all pairs.
    """
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(masks)
    ])
    keyed = prints.select("fingerprint", F.inline(keys))
    trees = (
        bounded_groups(keyed, ["choice", "value"], "fingerprint", tree_size)
        .filter("members > 1")
        .groupBy("choice", "value", "low", "high")
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .select("fingerprints")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((0, 2), np.uint64)]
            for tree in batch.column("fingerprints"):
                values = tree.values.to_numpy().view(np.uint64)
                groups = tree_groups(values, radius)
                moved = groups != np.arange(len(values))
                links.append(np.stack([values[moved], values[groups[moved]]], axis=1))
            a, b = np.concatenate(links).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return trees.mapInArrow(linked, StructType([StructField("a", LongType()), StructField("b", LongType())]))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    radius: int = 4,
    blocks: int = 6,
    tree_size: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    More ``blocks`` than the default (``radius`` + 2) make trees smaller and
    more numerous, for tables of billions of distinct fingerprints.

    Returns one row per input row: the id, ``fingerprint`` (a signed number)
    and ``component_id``, the smallest id in the group. Texts without words,
    null ones included, have fingerprint 0 and are linked like any other. Null
    ids are passed over as group ids. Repeated rows fall into one group. An
    empty table gives an empty result. Other columns are ignored.
    """
    prints = cut_lineage(with_fingerprints(docs, id_col, text_col, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius, blocks, tree_size))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
