"""The jobs over a stored table of documents, each against plain Python on the same texts."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from roadspark.llm.classes import document_scores
from roadspark.llm.near import document_near_copies
from roadspark.llm.passages import documents_without_repeated_passages
from roadspark.llm.quality import document_quality
from roadspark.llm.sharding import document_shards


def made_up_texts():
    """Invented texts: plain ones, copies, a shared passage, symbols, accents, white space only, empty and null."""
    rng = random.Random(3)
    fresh = lambda n: "\n".join(" ".join(f"W{rng.randrange(900)}" for _ in range(10)) for _ in range(n))
    texts = [fresh(rng.randint(1, 15)) for _ in range(120)]
    shared = fresh(6)
    texts += [texts[0], texts[1] + " more", texts[2].lower(), fresh(2) + "\n" + shared, shared + "\n" + fresh(3)]
    return texts + ["# $ % " * 40, "é ø   æ" * 30, " \t\n", "", None, None, "one two"]


@pytest.fixture(scope="module")
def texts():
    return {i: t for i, t in enumerate(made_up_texts(), 1)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(str(path / "documents.parquet"))
    return str(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [found[i : i + 4] for i in range(max(len(found) - 3, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, folder, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        smaller = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if smaller == group:
            break
        group = smaller
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in document_near_copies(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_quality(spark, folder, texts):
    found = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    assert set(found) == set(texts)
    for i, t in texts.items():
        assert (found[i].n_words, found[i].n_symbols) == (len(words(t)), len(re.findall(r"[#*$%&|<>]", t or ""))), i
        if found[i].base_failed:
            assert not found[i].kept
    assert not found[126].kept and all(found[i].kept for i in range(1, 121) if len(words(texts[i])) >= 50)


def test_shards(spark, folder, texts):
    rows = sorted(document_shards(spark, folder).collect(), key=lambda r: r.doc_id)
    sizes = {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (sizes[i], zlib.crc32((t or "").encode())) for i, t in texts.items()
    }
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    slots, filled = Counter(), Counter()
    for r in rows:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        filled[r.shard] += r.size
    target = sum(sizes.values()) / 40
    assert all(abs(filled[s] - target) <= max(sizes.values()) for s in range(40))


def test_repeated_passages(spark, folder, texts):
    first = {}
    for i, t in texts.items():
        w = words(t)
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    expected = {}
    for i, t in texts.items():
        w = words(t)
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < i for k in range(j, j + 50)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_repeated_passages(spark, folder).collect()}
    assert found == expected and sum(n for _, n, _ in expected.values()) >= 60


def test_scores_hold_out_a_fifth_by_checksum(spark, folder, texts):
    rows = document_scores(spark, folder).collect()
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    assert {r.doc_id for r in rows if r.held_out} == held and len(rows) == len(texts)
    assert {r.train_tokens for r in rows} == {sum(len(words(t)) + 1 for i, t in texts.items() if i not in held)}
