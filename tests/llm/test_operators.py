"""The text operators against plain Python on small corpora that hold odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspark.llm.classes import class_model, class_scores
from roadspark.llm.exact import exact_duplicates
from roadspark.llm.licenses import license_scan, standard_texts
from roadspark.llm.lines import dedup_lines
from roadspark.llm.mixing import mix_sources, mixed_texts
from roadspark.llm.near import fingerprint, near_duplicates
from roadspark.llm.packing import TOKENIZER_FILE, WordTokens, pack
from roadspark.llm.passages import remove_repeated_passages
from roadspark.llm.quality import quality_rules
from roadspark.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, white space only, empty, null and long ones."""
    rng = random.Random(7)
    vocabulary = ["w%d" % i for i in range(300)]
    fresh = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n))
    shared = fresh(6)
    texts = [fresh(rng.randint(1, 20)) for _ in range(40)]
    texts += [texts[0], texts[0], " " + texts[1].replace(" ", "  "), texts[2] + " more", None, None, "", " \n\t", "one"]
    texts += [fresh(3) + "\n" + shared + "\n" + fresh(2) for _ in range(6)] + [fresh(2000)]
    texts += ["Released under the MIT License.\n" + fresh(5)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, t, ["en", "fr", None][i % 3], ["a", "b", "c", None][i % 4 if i % 2 else 0], len(t or ""), "x", None)
        for i, t in enumerate(made_up_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_duplicates(docs):
    groups = {}
    for i, t in texts_of(docs).items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    expected = {}
    for body, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            expected[i] = (keep, len(members), i == keep, hashlib.sha256(body.encode()).hexdigest())
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()}
    assert found == expected


def test_near_duplicates_join_all_links(docs):
    texts = texts_of(docs)
    ids = sorted(texts)
    prints = np.array([fingerprint(texts[i].encode(), 4) for i in ids], np.int64).view(np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.array(ids)
    for _ in ids:
        group = np.array([group[row].min() for row in linked])
    expected = dict(zip(ids, group.tolist()))
    for tree_size in (4096, 2):  # 2: each value is dealt to several trees
        found = near_duplicates(docs, tree_size=tree_size).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_passages(docs):
    words = {i: t.encode().split() for i, t in texts_of(docs).items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, shard_texts=2).collect()}
    assert len(found) == len(words)
    for i, w in words.items():
        gone = set()
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < i:
                gone.update(range(j, j + 50))
        left = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (found[i].text, found[i].n_removed, found[i].n_words) == (left, len(gone), len(w))


def test_line_runs(docs):
    texts, seen = texts_of(docs), set()
    found = {r.doc_id: r for r in dedup_lines(docs.orderBy("doc_id").coalesce(1)).collect()}
    for i in sorted(texts):
        lines = [x.strip(" \t\n\r\x0b\x0c") for x in texts[i].split("\n") if ascii_words(x)]
        gone = set()
        for j in range(len(lines) - 2):
            run = tuple(lines[j : j + 3])
            if run in seen:
                gone.update(range(j, j + 3))
            seen.add(run)
        assert (found[i].n_lines, found[i].n_removed_lines) == (len(lines), len(gone)), i


def test_short_line_runs_with_many_words(spark):
    """Invented texts: long lines alone and in pairs, short lines, and short texts in whole."""
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, left, right = say("a", 50), say("b", 20), say("c", 30)
    texts = [
        f"x1\n{long}\nx2\n{left}\n{right}\nshort", f"y1\ny2\n{long}\ny3", f"z1\n{left}\n{right}\nz2",
        f"v1\n{left}\nv2\nshort", "short", "short", "two\nlines", "two\n lines ",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in dedup_lines(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [
        texts[0], "y1\ny2\ny3", "z1\nz2", texts[3], "short", "", "two\nlines", "",
    ]


def test_quality_counts(docs):
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, t in texts_of(docs).items():
        w = ascii_words(t)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in t.split("\n") if ascii_words(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (r.kept and r.base_failed)


def test_quality_limits_allow_for_short_texts(spark):
    """Invented texts without repeats, a short one that repeats a line, and one full of symbols."""
    say = lambda i, n: " ".join(f"w{i}x{k:02}" for k in range(n))
    texts = ["\n".join(say(f"{i}l{j}", 10) for j in range(7)) for i in range(150)]
    texts += [texts[0] + "\n" + texts[0].split("\n")[0], texts[1] + " # $ %" * 15]
    rows = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    refused = [r.doc_id for r in quality_rules(rows).filter("not kept").collect()]
    assert refused == [151]


def test_mix_meets_targets(docs):
    sizes = {i: len(ascii_words(t)) for i, t in texts_of(docs).items()}
    mix = mix_sources(docs, (5, 2, 1), block_words=64)
    taken = {r.id: r.taken for r in mix.rows.join(mix.pieces, "n").groupBy("id").agg(F.sum("length").alias("taken")).collect()}
    assert all(n <= 3 * sizes[i] for i, n in taken.items())
    targets = {r.source: r.target for r in mix.sources.collect()}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    source = {r.doc_id: r.source for r in docs.collect()}
    for name, target in targets.items():
        assert abs(sum(n for i, n in taken.items() if source[i] == name) - target) <= max(64, 0.02 * target)
    texts = mixed_texts(docs, (5, 2, 1), block_words=64)
    assert texts.columns == docs.columns
    assert sum(len(ascii_words(r.text)) for r in texts.collect()) == sum(taken.values())


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    plain, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in pack(docs, path, capacity=128).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts_of(docs).items():
        assert sum((p for _, p in sorted(pieces[i])), []) == [*plain.encode(t, add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 128


def test_new_words_are_tokenised_together():
    """Invented texts of words, spaces and special strings get the tokenizer's own ids; new words are read as one text."""
    rng = random.Random(3)
    encoder = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    parts = ["a", " ", "  ", "\n", "\t", " \n", "foo", "'s", "<|endoftext|>", "é", "\u0120", "\u00a0", "12", ",", "\x00", "word "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts.append(" ".join(f"w{i}x" for i in range(4000)))
    for some in (texts[:1500], texts[1500:-1], texts[-1:]):
        given.clear()
        for text, ids in zip(some, encoder.encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 10


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(assign_shards(docs, F.length("text") + 16, ["doc_id"], shards=4).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))


def test_license_notices(docs):
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan(docs).collect()}
    for i, t in texts_of(docs).items():
        assert found[i] == (["MIT"] if "MIT" in t else [])


def test_license_names_and_whole_texts(spark):
    """Invented statements that differ in the name or version only, and whole texts that share most words."""
    texts = standard_texts()
    rows = [
        ("Released under the Apache License.", ["Apache"]),
        ("Released under the Imaginary License.", []),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("Licensed under CC BY-NC-ND 4.0.", ["CC-BY-NC-ND-4.0"]),
        ("Licensed under CC BY-NC 3.0.", ["CC-BY-NC-3.0"]),
        ("MIT people met. Released under the Imaginary License.", []),
        (texts["MIT"][0] + " some words between " + texts["MIT"][0], ["MIT", "MIT"]),
        *[("x y z\n" + t + "\nx y z", [name]) for name, all_texts in texts.items() for t in all_texts],
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(rows)}


@pytest.mark.parametrize("most_frequent", [0, 60, 1000])
def test_class_scores(docs, most_frequent):
    """Counts and base scores from the texts alone, and scores from them and the classes of the words."""
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts_of(docs).items()}
    size = dict(classes=4, most_frequent=most_frequent, least_count=5, rounds=2)
    learn = F.col("doc_id") % 3 != 0
    texts = docs.filter(learn).select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model = class_model(texts, **size)
    kinds = {None: 5, **dict(zip(model.words.frequent, model.labels.tolist()))}
    kinds.update({bytes(r.word): r.kind for r in model.others.collect()})

    counts, follows = Counter(), Counter()
    for i, t in tokens.items():
        if i % 3:
            counts.update(t)
            follows.update((kinds[a], kinds[b]) for a, b in zip([None, *t], t))
    assert set(kinds) == set(counts) and len(model.words.frequent) <= most_frequent
    assert all((kinds[w] == 4) == (c < 5) for w, c in counts.items() if w is not None)
    exact = np.array([[follows[a, b] for b in range(6)] for a in range(6)])
    for axis in (0, 1):
        assert np.allclose(model.pairs.sum(axis=axis), exact.sum(axis=axis))
    if most_frequent == 1000:
        assert np.allclose(model.pairs, exact)

    members = Counter()
    for w, c in counts.items():
        members[kinds[w]] += c + 0.5 * (kinds[w] == 4)
    members[4] += 0.5  # one word that training has not seen
    assert np.allclose((10 ** model.steps).sum(axis=1), 1)
    total, types = sum(counts.values()), len(counts)
    for r in class_scores(docs.withColumn("learn", learn), "learn", **size).collect():
        t = tokens[r.doc_id]
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in t), rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        k = [kinds.get(w, 4) for w in t]
        share = sum(math.log10((counts[w] + 0.5 * (x == 4)) / members[x]) for w, x in zip(t, k))
        assert math.isclose(r.score, share + sum(model.steps[a, b] for a, b in zip([5, *k], k)), rel_tol=1e-9)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    for result in (
        exact_duplicates(none), near_duplicates(none), remove_repeated_passages(none), dedup_lines(none),
        quality_rules(none), mixed_texts(none, (5, 2, 1)), pack(none, path), license_scan(none),
        assign_shards(none, F.length("text"), ["doc_id"]), class_scores(none.withColumn("learn", F.lit(True)), "learn"),
    ):
        assert result.count() == 0


def test_null_ids_repeated_rows_and_clashing_names(spark):
    """Every input row comes back, whatever its id and whatever the other columns are called."""
    names = ["n", "start", "length", "kept", "fingerprint", "component_id", "n_words", "shard", "slot", "rank", "size"]
    rows = [(i, t, None, None, None) for i, t in [(None, "a b c"), (None, None), (1, "x " * 60), (1, "x " * 60), (2, "")]]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    odd = odd.select("*", *[F.lit("other").alias(c) for c in names])
    for result in (
        exact_duplicates(odd), near_duplicates(odd), remove_repeated_passages(odd), dedup_lines(odd), quality_rules(odd),
        license_scan(odd), assign_shards(odd, F.length("text"), ["doc_id"], shards=2),
        class_scores(odd.withColumn("learn", F.lit(True)), "learn", classes=2, rounds=1),
    ):
        assert result.count() == len(rows), result.columns
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    assert pack(odd, path).agg(F.count_if(F.col("start") == 0)).first()[0] == len(rows)
    assert mixed_texts(odd, (5, 2, 1)).columns == odd.columns
