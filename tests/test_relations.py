"""Cascade scope and area close against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import deque

from roadspark.plans import changesets
from tests import plain
from tests.compare import rows_equal


def test_cascade_close_scope(spark, odd_dir):
    latest = plain.latest_records(odd_dir)
    links = {}
    for rid, rec in latest.items():
        kids = []
        for b in (plain.nested(rec, "relasjoner", "barn") or []):
            kids += [c for c in (b.get("vegobjekter") or []) if c is not None]
        links[rid] = kids
    firsts = {}
    for r in sorted((r for r in plain.rows(odd_dir, "change_requests") if r["operation"] == "lukk"), key=lambda r: r["seq"]):
        firsts.setdefault((r["typeId"], r["nvdbId"]), r)
    want = []
    for r in firsts.values():
        if not r["kaskade"]:
            continue
        root = r["nvdbId"]
        depth, queue = {}, deque([(root, 0)])
        while queue:
            node, d = queue.popleft()
            for c in links.get(node, []):
                if c != root and c not in depth:
                    depth[c] = d + 1
                    queue.append((c, d + 1))
        want += [(r["seq"], root, c, d) for c, d in depth.items()]
    got = [tuple(x) for x in changesets.cascade_close_scope(spark, odd_dir).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_close_features_in_area(spark, odd_dir):
    want = []
    for rid, rec in plain.latest_records(odd_dir).items():
        md = rec.get("metadata") or {}
        if plain.nested(md, "type", "id") != 9107 or 6101 not in (plain.nested(rec, "lokasjon", "kommuner") or []):
            continue
        end = md.get("sluttdato")
        if end is None or dt.date.fromisoformat(end) > dt.date(2026, 12, 31):
            want.append((rid, md.get("versjon"), "2026-12-31", "NEI", 9107))
    got = [tuple(x) for x in changesets.close_features_in_area(spark, odd_dir).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg
