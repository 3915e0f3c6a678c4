"""Run audits and link chains against brute-force versions."""

from __future__ import annotations

import os

import pytest

from roadspark.plans import audit, features
from tests import plain
from tests.compare import rows_equal
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_page_chain_order(spark, scale):
    d = os.path.join(data_root(), scale)
    pages = plain.distinct_pages(plain.rows(d, "feature_pages"))
    by_run = {}
    for (run, p), r in pages.items():
        by_run.setdefault(run, {})[p] = r
    want = []
    for run, ps in by_run.items():
        pos, node, k = {}, 1 if 1 in ps else None, 1
        while node is not None and node not in pos:
            pos[node] = k
            data = plain.load(ps[node]["body"])
            href = ((data or {}).get("metadata") or {}).get("neste", {}) if data else {}
            href = href.get("href") if isinstance(href, dict) else None
            nxt = None
            if href and href != ps[node]["request_url"]:
                hits = [p for p, r in ps.items() if r["request_url"] == href]
                nxt = min(hits) if hits else None
            node, k = nxt, k + 1
        for p in ps:
            want.append((run, p, pos.get(p), pos.get(p) == p))
    got = [tuple(r) for r in audit.page_chain_order(spark, d).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fetch_audit(spark, scale):
    d = os.path.join(data_root(), scale)
    raw = plain.rows(d, "feature_pages")
    acc, table = plain.accepted(raw)
    want = []
    for run in {r["run_id"] for r in raw}:
        rows = [r for r in raw if r["run_id"] == run]
        pages = {k[1]: v for k, v in table.items() if k[0] == run}
        t = next(iter(pages.values()))["cutoff"]
        stops = sorted(p for p, v in pages.items() if v["stop_reason"])
        first_missing = next(k for k in range(1, 10**6) if k not in pages)
        if first_missing <= max(pages) and (not stops or first_missing < stops[0]):
            reason = "missing_page"
        else:
            reason = pages[stops[0]]["stop_reason"] if stops else None
        total = sum((pages[p]["returnert"] or 0) for p in pages if 1 <= p <= t)
        recs = sum(len(dat.get("objekter") or []) for _, dat in acc[run])
        want.append((run, rows[0]["type_id"], len(rows), len(pages), len(acc[run]), recs, total, reason,
                     reason in ("no_records", "no_next", "self_link")))
    got = [tuple(r) for r in audit.fetch_audit(spark, d).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_incomplete_runs_match_audit(spark, odd_dir):
    from roadspark.plans import features
    from roadspark.session import read_landed
    from roadspark.sources import pages as pg

    pages = pg.materialised_pages(read_landed(spark, odd_dir, "feature_pages"))
    bad = {r.run_id: r.stop_reason for r in features.incomplete_runs(pages).collect()}
    audit_rows = audit.fetch_audit(spark, odd_dir).collect()
    want = {r.run_id: r.stop_reason for r in audit_rows if not r.complete}
    assert bad == want and all(reason in (None, "no_body", "missing_page") for reason in bad.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_features_approx(spark, scale):
    d = os.path.join(data_root(), scale)
    exact = {}
    for r in plain.scan_features(d):
        exact.setdefault(r[4], set()).add(r[3])
    found = {r.type_id: r.approx_distinct for r in features.distinct_features_approx(spark, d).collect()}
    assert found.keys() == exact.keys()
    for type_id, ids in exact.items():
        assert abs(found[type_id] - len(ids - {None})) <= 0.05 * len(ids - {None})
