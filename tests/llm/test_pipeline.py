"""The stages of the corpus pipeline, one by one, chained and at the same time."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n int, kept string"


def say(name, words, per_line=9):
    """Invented text of distinct words."""
    return "\n".join(" ".join(f"{name}{i}x{k}" for k in range(per_line)) for i in range(words // per_line))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [say(f"t{i}", 90) for i in range(40)]
    shared = say("s", 27)
    texts += [texts[0] + " more", "too short", None, "# $ % " * 60, texts[1] + "\n" + shared, say("z", 90) + "\n" + shared]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).coalesce(1)


def texts_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_each_stage(spark, docs):
    before = texts_of(docs)
    good = pipeline.keep_good(spark, docs, "a")
    assert good.columns == docs.columns
    assert set(before) - set(texts_of(good)) == {41, 42, 43}
    lines = pipeline.drop_repeated_lines(spark, docs, "a")
    left = texts_of(lines)
    assert lines.columns == docs.columns and {i: left[i] for i in range(40)} == {i: before[i] for i in range(40)}
    assert left[44] == say("s", 27) and left[45] == say("z", 90)
    assert {r.doc_id: r.n_chars for r in lines.filter("doc_id > 43").collect()} == {44: len(left[44]), 45: len(left[45])}
    twice = docs.unionByName(docs)
    one = pipeline.keep_one_of_similar(spark, twice, "a")
    assert one.columns == docs.columns and one.count() == len(texts_of(one)) <= len(before) - 1  # one text without words stays
    mixed = pipeline.mix(spark, docs, "a")
    assert mixed.columns == docs.columns and set(texts_of(mixed)) <= set(before)
    packed = pipeline.pack_sequences(spark, docs, "a")
    assert packed.filter("start = 0").count() == len(before)


def test_chained_and_concurrent_stages(spark, docs):
    def chain(_):
        good = pipeline.keep_good(spark, docs, "b")
        lines = pipeline.drop_repeated_lines(spark, good, "b")
        return texts_of(pipeline.keep_one_of_similar(spark, lines, "b"))

    with ThreadPoolExecutor(2) as threads:
        first, second = threads.map(chain, range(2))
    assert first == second and set(range(1, 40)) <= set(first) and not {41, 42, 43} & set(first)


def test_empty_tables(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "c").count() == 0
