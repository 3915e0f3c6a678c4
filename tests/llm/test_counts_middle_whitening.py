"""Token counts, fill-in-the-middle texts and whitened embeddings against plain Python."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspark.llm.middle import LineLanes, documents_to_fill, fill_in_middle, original_text
from roadspark.llm.packing import TOKENIZER_FILE
from roadspark.llm.tokencounts import document_token_counts, token_counter, token_counts
from roadspark.llm.whitening import Spectrum, document_whitening, fit_whitening, whitened_components

LOOSE = [
    "'", "s", "t", "re", "ve", "ll", "l", "r", " ", "  ", "\n", "\t", "\r\n", "a", "b", "the", " The", "1", "23", "é", "ø", "日本",
    "!", "...", "<|endoftext|>", "<|end", "\0", " ", " ", "\x1c", "\x85", "​", "😀", "²", "Ⅷ", "́", "zz", "-", "_",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def made_up_texts():
    """Invented texts of loose pieces that splitters treat differently, runs of one character, and random letters."""
    rng = random.Random(3)
    texts = ["".join(rng.choices(LOOSE, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABC0123", k=rng.randint(1, 60))) for _ in range(1000)]
    texts += [c * n for c in ("a", " ", "\n", "=", "'s") for n in (1, 2, 3, 17, 255, 256, 257, 5000)]
    return texts + ["\n" * 9 + "x", "a b" * 40_000, ""]


def test_token_counts_equal_the_library(tokenizer):
    from tokenizers import Tokenizer

    texts, library = made_up_texts(), Tokenizer.from_file(tokenizer)
    found = token_counter(tokenizer).count(texts)
    for text, n in zip(texts, found.tolist()):
        assert n == len(library.encode(text, add_special_tokens=False).ids), text[:80]


def test_document_token_counts(spark, tiny_dir, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, tiny_dir).collect()}
    tokens = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert found == {i: (len(t.encode()), tokens[i], tokens[i] > 1024) for i, t in texts.items()}


def test_line_lanes_reach_every_rank():
    rng = random.Random(5)
    for n in [0, 1, 2, 7, 8, 9, 64, 65, 700]:
        text = "".join("é" * rng.randint(0, 5) + "\n" for _ in range(n)) + rng.choice(["", "end"])
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        lanes = LineLanes(text)
        assert lanes.count == len(lines)
        assert [lanes.offset(i) for i in range(len(lines) + 1)] == [len("".join(lines[:i])) for i in range(len(lines) + 1)]


def plain_middle(doc_id, text):
    """The transformation of one text, by slicing its list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    """Invented texts, some of which end in part of a marker."""
    texts = ["", None, "one", "a\nb\nc", "\n\n", "x<P>y\nz", "a<S\nb<\n<M", "é\r\n😀\n" * 300, "<", "no\nend<P"]
    rows = [(i, texts[i % len(texts)]) for i in range(200)]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = found.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id % len(texts)] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.doc_id, text)
        assert r.restored == text


def test_documents_to_fill(spark, tiny_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in documents_to_fill(spark, tiny_dir).collect()}
    expected = {i: plain_middle(i, t) for i, t in texts.items()}
    assert found == {i: (*e[:4], sha(e[4]), sha(texts[i])) for i, e in expected.items()}


def test_rank_one_updates_keep_the_eigenpairs():
    rng = np.random.default_rng(1)
    stretched = (rng.normal(size=(400, 12)) * np.linspace(1, 30, 12)).astype(np.int64)
    tied = rng.integers(0, 2, size=(90, 12))
    flat = np.column_stack([stretched[:, :10], stretched[:, 0], np.full(400, 7)])
    for x in (stretched, tied, flat, stretched[:3], np.ones((5, 12), np.int64)):
        found = Spectrum(12)
        for i in range(0, len(x), 50):
            part = x[i : i + 50]
            found.add(len(part), part.sum(axis=0), part - part.mean(axis=0))
        scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
        size = max(scatter.max(), 1)
        assert np.allclose(found.axes.T @ found.axes, np.eye(12), atol=1e-10)
        assert np.allclose(found.axes * found.spread @ found.axes.T, scatter, atol=1e-10 * size)


def test_document_whitening(spark, tiny_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect() if r.embedding]
    x = np.floor(np.array([v for _, v in rows], float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-17:-1] / np.sqrt(values[:-17:-1])
    found = document_whitening(spark, tiny_dir).toPandas().set_index(["vec_id", "component"]).sort_index()
    ids = [i for i, _ in rows]
    whitened = found["whitened"].unstack().loc[ids].to_numpy()
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened, expected * signs, atol=1e-9)
    first = found.xs(1, level="component").loc[ids]
    assert first["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    shares = found["explained"].groupby(level="component").first().to_numpy()
    assert np.allclose(shares, values[:-17:-1] / values.sum(), rtol=1e-10)


def test_odd_vectors(spark):
    """Invented vectors: unusable ones, a constant entry, repeated rows and null ids."""
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0, 5.0], [2.0, 1.0, 5.0], [4.0, 4.0, 5.0], [4.0, 4.0, 5.0]]
    rows = [*enumerate(good), (None, good[0]), (7, None), (8, [1.0, None, 1.0]), (9, [nan, 1.0, 1.0]), (10, [inf, 1.0, 1.0]), (11, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("whitened", F.lit("other"))
    found = whitened_components(vectors).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.component) for r in found) == sorted(
        (i is None, i or 0, c) for i in (0, 1, 2, 3, None) for c in (1, 2)
    )
    assert {r.n for r in found} == {3}
    one = spark.createDataFrame([(1, good[0])] * 2, "vec_id long, embedding array<float>")
    assert whitened_components(one).count() == 0  # a single vector has no variance
    assert fit_whitening(one.limit(0), "embedding") is None


def test_empty_tables_and_clashing_names(spark, tokenizer):
    columns = "doc_id long, text string, id string, n long, key string, form string, n_bytes string, output string"
    odd = spark.createDataFrame([(None, "a b\nc", *["x", None] * 3), (1, None, *["x", None] * 3)] * 2, columns.replace("n long", "n string"))
    for result in (token_counts(odd, tokenizer), fill_in_middle(odd)):
        assert result.count() == 4
    none = odd.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (token_counts(none, tokenizer), fill_in_middle(none), whitened_components(vectors)):
        assert result.count() == 0
