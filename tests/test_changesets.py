"""Changeset entries, repeat rules, documents and read-back."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from roadspark.operators import changesets as cs
from roadspark.plans import changesets as plans
from roadspark.sources.changesets import readback
from tests import plain
from tests.compare import rows_equal

REQ = "seq long, operation string, typeId int, nvdbId long, versjon int, kaskade boolean, lukkedato string"


def test_close_document_matches_saved_changeset(spark):
    reqs = spark.createDataFrame([(1, "lukk", 50, 12342, 1, True, "2020-10-10")], REQ)
    doc = cs.documents(cs.entries(reqs, cs.LUKK), "lukk").collect()[0]
    want = {
        "lukk": {"vegobjekter": [
            {"lukkedato": "2020-10-10", "kaskadelukking": "JA", "typeId": 50, "nvdbId": 12342, "versjon": 1}
        ]},
        "datakatalogversjon": "2.41",
    }
    parsed = json.loads(doc.document)
    assert parsed == want and list(parsed) == list(want)
    assert list(parsed["lukk"]["vegobjekter"][0]) == ["lukkedato", "kaskadelukking", "typeId", "nvdbId", "versjon"]
    assert doc.entry_count == 1


def test_repeated_close_is_refused_with_label(spark):
    reqs = spark.createDataFrame(
        [(1, "lukk", 50, 12342, 1, True, "2020-10-10"), (2, "lukk", 50, 12342, 2, False, "2020-10-10"),
         (3, "gjenopprett", 50, 7, None, None, None), (4, "gjenopprett", 50, 7, 3, True, None)], REQ)
    bad = cs.duplicate_object_violations(reqs).orderBy("seq").collect()
    assert [(r.seq, r.first_seq, r.label) for r in bad] == [(2, 1, "12342-2"), (4, 3, "7-3")]
    entries = cs.entries(reqs, cs.LUKK).collect()
    assert [(e.seq, e.kaskadelukking) for e in entries] == [(1, "JA")]
    restore = cs.entries(reqs, cs.GJENOPPRETT).collect()
    assert [(e.seq, e.kaskadegjenoppretting, e.versjon) for e in restore] == [(3, "NEI", None)]


def test_remove_drops_repeated_versions_silently_and_is_idempotent(spark):
    reqs = spark.createDataFrame(
        [(1, "fjern", 5, 1, 1, True, None), (2, "fjern", 5, 1, 1, False, None), (3, "fjern", 5, 1, 2, False, None),
         (4, "fjern", 5, 1, None, False, None), (5, "fjern", 5, 1, None, True, None)], REQ)
    got = cs.entries(reqs, cs.FJERN).orderBy("seq").collect()
    assert [(r.seq, r.kaskadefjerning, r.versjon) for r in got] == [(1, "JA", 1), (3, "NEI", 2), (4, "NEI", None)]
    once = cs.dedup_object_versions(reqs)
    twice = cs.dedup_object_versions(once.withColumn("operation", F.lit("fjern")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_documents_order_entries_by_seq_and_keep_unicode(spark):
    reqs = spark.createDataFrame(
        # Made-up requests: an odd non-ASCII date text and missing flags.
        [(9, "lukk", 5, 3, 1, None, "2020-01-0ø"), (2, "lukk", 5, 4, None, True, None)], REQ)
    doc = json.loads(cs.documents(cs.entries(reqs, cs.LUKK), "lukk").first().document)
    assert [e["nvdbId"] for e in doc["lukk"]["vegobjekter"]] == [4, 3]
    assert doc["lukk"]["vegobjekter"][0]["versjon"] is None and doc["lukk"]["vegobjekter"][0]["lukkedato"] is None
    raw = cs.documents(cs.entries(reqs, cs.LUKK), "lukk").first().document
    assert "ø" in raw


def test_changeset_documents_cover_all_entries(spark, small_dir):
    docs = plans.changeset_documents(spark, small_dir).collect()
    reqs = plain.rows(small_dir, "change_requests")
    for op, keyf in (("lukk", lambda r: (r["typeId"], r["nvdbId"])), ("gjenopprett", lambda r: (r["typeId"], r["nvdbId"])),
                     ("fjern", lambda r: (r["typeId"], r["nvdbId"], r["versjon"]))):
        firsts = {}
        for r in sorted((r for r in reqs if r["operation"] == op), key=lambda r: r["seq"]):
            firsts.setdefault(keyf(r), r)
        want = {}
        for r in sorted(firsts.values(), key=lambda r: r["seq"]):
            want.setdefault(r["typeId"], []).append(r["nvdbId"])
        got = {d.typeId: [e["nvdbId"] for e in json.loads(d.document)[op]["vegobjekter"]] for d in docs if d.operation == op}
        assert got == want


def test_batches_keep_features_together(spark, small_dir):
    rows = plans.changeset_batches(spark, small_dir).collect()
    for r in rows:
        entries = json.loads(r.document)[r.operation]["vegobjekter"]
        assert len(entries) == r.entry_count
        assert all(e["nvdbId"] % 4 == r.batch and e["typeId"] == r.typeId for e in entries)


def test_readback_matches_plain(spark, small_dir):
    entries, quarantine = readback(spark.read.parquet(os.path.join(small_dir, "changeset_files.parquet")))
    want, bad = [], []
    for f in plain.rows(small_dir, "changeset_files"):
        d = plain.load(f["body"])
        ops = [k for k in (d or {}) if k != "datakatalogversjon"]
        ok = d is not None and "datakatalogversjon" in d and len(d) == 2 and len(ops) == 1 \
            and isinstance(d[ops[0]], dict) and isinstance(d[ops[0]].get("vegobjekter"), list)
        if not ok:
            bad.append(f["path"])
            continue
        for i, e in enumerate(d[ops[0]]["vegobjekter"]):
            k = [key for key in e if key.startswith("kaskade")]
            want.append((f["path"], i, ops[0], d["datakatalogversjon"], e.get("typeId"), e.get("nvdbId"),
                         e.get("versjon"), e[k[0]] if k else None, e.get("lukkedato")))
    ok, msg = rows_equal([tuple(r) for r in entries.collect()], want)
    assert ok, msg
    assert sorted(r.path for r in quarantine.collect()) == sorted(bad)


def test_one_pass_documents_equal_per_operation_documents(spark, odd_dir):
    reqs = spark.read.parquet(os.path.join(odd_dir, "change_requests.parquet"))
    together = {(r.operation, r.typeId): (r.entry_count, json.loads(r.document))
                for r in cs.documents_all_operations(reqs).collect()}
    apart = {}
    for op in (cs.LUKK, cs.GJENOPPRETT, cs.FJERN):
        for r in cs.documents(cs.entries(reqs, op), op.name).collect():
            apart[(op.name, r.typeId)] = (r.entry_count, json.loads(r.document))
    assert together == apart
    for key, (_, doc) in together.items():
        assert list(doc) == [key[0], "datakatalogversjon"]
        assert [list(e) for e in doc[key[0]]["vegobjekter"]] == [list(e) for e in apart[key][1][key[0]]["vegobjekter"]]


def test_strict_build_names_first_duplicate(spark):
    import tempfile

    import pytest

    reqs = spark.createDataFrame(
        [(1, "lukk", 50, 12342, 1, True, "2020-10-10"), (2, "lukk", 50, 12342, 2, False, "2020-10-10")], REQ)
    out = tempfile.mkdtemp(prefix="close-") + "/out"
    with pytest.raises(plans.ChangesetConflict, match="12342-2"):
        plans.build_changesets(spark, reqs, cs.LUKK, out, strict=True)
    status = json.loads(spark.read.text(f"{out}/status").first().value)
    assert status == {"operation": "lukk", "ok": False, "quarantined": 1}
    doc = json.loads(spark.read.text(f"{out}/documents").first().value)
    assert [e["nvdbId"] for e in doc["lukk"]["vegobjekter"]] == [12342]


def test_documents_keep_seq_order_across_blocks(spark, small_dir, monkeypatch):
    reqs = spark.read.parquet(os.path.join(small_dir, "change_requests.parquet"))
    whole = {(r.operation, r.typeId): r.document for r in cs.documents_all_operations(reqs).collect()}
    monkeypatch.setattr(cs, "SEQ_BLOCK", 7)
    blocked = {(r.operation, r.typeId): r.document for r in cs.documents_all_operations(reqs).collect()}
    assert blocked == whole
    doc = json.loads(next(iter(blocked.values())))
    assert len(doc) == 2
