"""Stretches of road, value history and field profile against plain Python over the same landed JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from roadspark.operators.stretches import merged_stretches, open_stretches, shared_stretches
from roadspark.plans import checks
from tests import plain
from tests.conftest import data_root
from tests.test_checks import newest, on_date, same

SCALES = ["odd", "sf0.01"]


def merged(ranges):
    """Ranges with those that overlap or touch made one."""
    out = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def gaps(start, end, ranges):
    found = []
    for a, b in merged((max(a, start), min(b, end)) for a, b in ranges if a < end and b > start):
        if a > start:
            found.append((start, a))
        start = b
    return found + ([(start, end)] if start < end else [])


def test_made_up_stretches(spark):
    """Invented ranges on a coarse grid, so that many touch, repeat or hold each other."""
    rng = random.Random(2)
    pick = lambda n: [(rng.randint(0, 4), rng.randint(0, 2), *sorted(rng.sample(range(0, 21), 2))) for _ in range(n)]
    left, right = pick(60), pick(60)
    frame = lambda rows, name: spark.createDataFrame([(i, k, a / 20, b / 20) for i, k, a, b in rows], f"{name} long, k long, fra double, til double")
    grouped = lambda rows: {key: merged((a / 20, b / 20) for i, k, a, b in rows if (i, k) == key) for key in {r[:2] for r in rows}}
    a, b = merged_stretches(frame(left, "i"), ["i", "k"]), merged_stretches(frame(right, "j"), ["j", "k"])
    same(a.select("i", "k", "fra", "til"), [(*key, *r) for key, ranges in grouped(left).items() for r in ranges])
    want = [
        (i, j, k, max(x[0], y[0]), min(x[1], y[1]))
        for (i, k), xs in grouped(left).items() for (j, m), ys in grouped(right).items() if k == m
        for x in xs for y in ys if max(x[0], y[0]) < min(x[1], y[1])
    ]
    same(shared_stretches(a, b, "k"), want)
    ranges = spark.createDataFrame([(k, 0.1, 0.9) for k in range(4)], "k long, start double, end double")
    covered = shared_stretches(ranges.selectExpr("k", "start as fra", "end as til"), frame(right, "j"), "k")
    want = [(k, 0.1, 0.9, *g) for k in range(4) for g in gaps(0.1, 0.9, [(a / 20, b / 20) for _, m, a, b in right if m == k])]
    same(open_stretches(ranges, covered, "k"), want)


def stretches_of(records, type_id):
    """(feature, link sequence) -> ranges that features of a type cover."""
    found = defaultdict(list)
    for i, rec in records.items():
        if plain.nested(rec, "metadata", "type", "id") == type_id:
            for item in plain.objs(plain.nested(rec, "lokasjon", "stedfestinger")) or ():
                m = re.fullmatch(r"(\d[\d.eE+-]*?)-(\d[\d.eE+-]*?)@(\d+)", str(item.get("kortform")))
                if m and float(m[1]) < float(m[2]):
                    found[i, int(m[3])].append((float(m[1]), float(m[2])))
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_feature_type_overlaps(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    records = on_date(plain.feature_records(data_dir), "2025-01-01")
    sides = [{key: merged(r) for key, r in stretches_of(records, kind).items()} for kind in (9113, 9104)]
    want = [
        (i, j, k, max(a, c), min(b, d))
        for (i, k), xs in sides[0].items() for (j, m), ys in sides[1].items() if k == m
        for a, b in xs for c, d in ys if max(a, c) < min(b, d)
    ]
    found = checks.feature_type_overlaps(spark, data_dir)
    if want:
        same(found, want)
    else:
        assert found.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_roads_without_feature(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    covered = defaultdict(list)
    for (_, k), ranges in stretches_of(on_date(plain.feature_records(data_dir), "2025-01-01"), 9104).items():
        covered[k] += ranges
    segments = {}
    for _, _, _, rec in sorted(plain.feature_records(data_dir, "segment_pages"), key=lambda r: r[:3]):
        segments.setdefault(rec.get("id"), rec)
    want = []
    for i, rec in segments.items():
        road = plain.nested(rec, "vegsystemreferanse", "vegsystem") or {}
        start, end = rec.get("startposisjon"), rec.get("sluttposisjon")
        valid = rec.get("startdato") and rec["startdato"] <= "2025-01-01" and (rec.get("sluttdato") is None or rec["sluttdato"] > "2025-01-01")
        if i is None or road.get("fase") != "V" or road.get("nummer") == 99999 or not valid:
            continue
        for a, b in gaps(start, end, covered[rec["veglenkesekvensid"]]):
            length = None if rec.get("lengde") is None else rec["lengde"] * (b - a) / (end - start)
            want.append((i, rec["veglenkesekvensid"], rec.get("fylke"), a, b, length))
    same(checks.roads_without_feature(spark, data_dir), want)


@pytest.mark.parametrize("scale", SCALES)
def test_attribute_value_history(spark, scale):
    """Day by day at every date on which anything begins or ends."""
    data_dir = os.path.join(data_root(), scale)
    full = {run for (run, _), r in plain.distinct_pages(plain.rows(data_dir, "feature_pages")).items() if "alle_versjoner=true" in r["request_url"]}
    by_id = defaultdict(list)
    for run, page, position, rec in plain.feature_records(data_dir):
        if run in full and rec.get("id") is not None:
            by_id[rec["id"]].append((run, page, position, rec))
    want = []
    for i, records in by_id.items():
        days = {plain.nested(r[3], "metadata", k) for r in records for k in ("startdato", "sluttdato")} - {None}
        open_runs = {}
        for day in sorted(days):
            state = on_date(records, day).get(i)
            values = {}
            for e in (plain.objs(state.get("egenskaper")) or ()) if state else ():
                if e.get("id") is not None and e["id"] < 100000:
                    values.setdefault(e["id"], plain.verdi_text(e.get("verdi")))
            for k in [k for k, run in open_runs.items() if values.get(k) != run[1]]:
                want.append((i, k, open_runs[k][0], day, *open_runs.pop(k)[1:]))
            for k, v in values.items():
                if v is not None and k not in open_runs:
                    open_runs[k] = (day, v, plain.nested(state, "metadata", "type", "id"))
        want += [(i, k, run[0], None, *run[1:]) for k, run in open_runs.items()]
    date = lambda text: text and dt.date.fromisoformat(text)
    same(checks.attribute_value_history(spark, data_dir), [(i, k, date(a), date(b), v, t) for i, k, a, b, v, t in want])


@pytest.mark.parametrize("scale", SCALES)
def test_feature_field_profile(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    values, records = Counter(), Counter()

    def kind(v):
        text = json.dumps(v)
        return {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}.get(
            text[0], "integer" if re.fullmatch(r"-?\d+", text) else "decimal")

    def walk(v, path):
        items = [(f"{path}.{k}".lstrip("."), x) for k, x in v.items()] if isinstance(v, dict) else [(path + "[]", x) for x in v]
        for place, x in items:
            yield place, kind(x)
            if isinstance(x, (dict, list)):
                yield from walk(x, place)

    for *_, rec in plain.feature_records(data_dir):
        found = list(walk(rec, ""))
        t = plain.nested(rec, "metadata", "type", "id")
        values.update((t, *f) for f in found)
        records.update((t, *f) for f in set(found))
    same(checks.feature_field_profile(spark, data_dir), [(*k, n, records[k]) for k, n in values.items()])
