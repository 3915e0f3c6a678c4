"""Page acceptance and record scans against the brute-force versions."""

from __future__ import annotations

from roadspark.session import read_landed, read_table
from roadspark.sources import pages as P
from tests import plain


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_accept_pages_matches_plain(spark, odd_dir):
    raw = read_table(spark, odd_dir, "feature_pages")
    got = {
        (r.run_id, r.page_no): (r.returnert, r.stop_reason, r.accepted)
        for r in P.accept_pages(P.distinct_pages(raw)).collect()
    }
    _, table = plain.accepted(plain.rows(odd_dir, "feature_pages"))
    want = {k: (v["returnert"], v["stop_reason"], v["accepted"]) for k, v in table.items()}
    assert got == want


def test_scan_features_matches_plain(spark, odd_dir):
    raw = read_table(spark, odd_dir, "feature_pages")
    got = [tuple(r) for r in P.scan_features(raw).collect()]
    want = plain.scan_features(odd_dir)
    assert len(got) == len(want)
    assert _sorted(got) == _sorted(want)


def _landed(spark, bodies):
    """Pages of one run, made up for the test, with the given bodies."""
    rows = [("r", i + 1, f"2024-01-01 00:00:{i:02d}", f"u{i + 1}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "run_id string, page_no int, fetched_at string, request_url string, body string")


def test_scalars_among_records_leave_the_others(spark):
    entry = '{"id": 7, "verdi": "x", "kvalitet": {"nøyaktighet": 3}}'
    parents = '{"foreldre": [4, {"listeid": 1, "type": {"id": 9}, "vegobjekter": [11]}], "barn": null}'
    record = f'{{"id": 1, "metadata": {{"versjon": 2}}, "egenskaper": [5, {entry}], "relasjoner": {parents}}}'
    more = '"metadata": {"returnert": 2, "neste": {"href": "n"}}'
    bodies = [
        f'{{"objekter": [{record}], {more}}}',
        f'{{"objekter": [3, {{"id": 2}}], {more}}}\n',
        '{"objekter": [{"id": 3}], "metadata": {"returnert": 1, "neste": "text"}}',
        '{"objekter": [{"id": 4}], "metadata": "text"}',
        '{"objekter": [{"id": 5}], "metadata": {"returnert": 1',
    ]
    raw = _landed(spark, bodies)
    reasons = {r.page_no: r.stop_reason for r in P.distinct_pages(raw).collect()}
    assert reasons == {1: None, 2: None, 3: "no_next", 4: "no_records", 5: "no_body"}
    found = {(r.page_no, r.position): r.rec for r in P.feature_records(raw).collect()}
    assert set(found) == {(1, 0), (2, 0), (2, 1)}
    first = found[1, 0]
    assert (first.id, first.metadata.versjon) == (1, 2)
    assert first.egenskaper[0] is None and first.egenskaper[1].id == 7
    assert first.egenskaper[1].verdi.toPython() == "x"
    assert first.egenskaper[1].kvalitet["nøyaktighet"] == 3
    assert first.relasjoner.foreldre[1].vegobjekter == [11] and first.relasjoner.barn is None
    assert found[2, 0] is None and found[2, 1].id == 2


def test_bodies_are_not_shuffled(spark, odd_dir):
    """Copies are told apart by file and row; only keys go through a shuffle."""
    raw = read_landed(spark, odd_dir, "feature_pages")
    scan = P.scan_features(raw)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert _sorted(tuple(r) for r in scan.collect()) == _sorted(plain.scan_features(odd_dir))


def test_scan_is_the_same_without_broadcasts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(P, "BROADCAST_MAX_BYTES", -1)
    monkeypatch.setattr(P, "broadcast_if_small", lambda df: df)
    got = P.scan_features(read_landed(spark, odd_dir, "feature_pages")).collect()
    assert _sorted(tuple(r) for r in got) == _sorted(plain.scan_features(odd_dir))
