"""Cross-table checks and dated extracts against plain Python over the same landed JSON."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from roadspark.operators.features import value_text
from roadspark.plans import checks, features
from tests import plain
from tests.compare import rows_equal
from tests.conftest import data_root

SCALES = ["odd", "sf0.01"]


def valid(start, end, date):
    return start is not None and start <= date and (end is None or end > date)


def newest(records):
    """id -> record with the highest version; ties go to the record that landed first."""
    best = {}
    for run, page, position, rec in sorted(records, key=lambda r: r[:3]):
        version = plain.nested(rec, "metadata", "versjon")
        rank = -1 if version is None else int(version)
        if rec.get("id") is not None and (rec["id"] not in best or rank > best[rec["id"]][0]):
            best[rec["id"]] = (rank, rec)
    return {i: rec for i, (_, rec) in best.items()}


def on_date(records, date):
    return newest(r for r in records if valid(*[plain.nested(r[3], "metadata", k) for k in ("startdato", "sluttdato")], date))


def same(df, want):
    ok, msg = rows_equal([tuple(r) for r in df.collect()], want)
    assert ok, msg
    assert want


@pytest.mark.parametrize("scale", SCALES)
def test_relationship_audit(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    latest, links = newest(plain.feature_records(data_dir)), {}
    for i, rec in latest.items():
        for side, key in enumerate(("barn", "foreldre")):
            for relation in plain.objs(plain.nested(rec, "relasjoner", key)) or []:
                for other in relation.get("vegobjekter") or []:
                    if other is not None:
                        links.setdefault((other, i) if side else (i, other), set()).add(side)
    want = [(p, c, 0 in s, 1 in s, p in latest, c in latest) for (p, c), s in links.items()]
    same(checks.relationship_audit(spark, data_dir), want)


@pytest.mark.parametrize("scale", SCALES)
def test_feature_changes_between(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    full = {k for k, r in plain.distinct_pages(plain.rows(data_dir, "feature_pages")).items()
            if "alle_versjoner=true" in r["request_url"]}
    records = [r for r in plain.raw_records(data_dir) if r[:2] in full]
    old, new = on_date(records, "2010-01-01"), on_date(records, "2020-01-01")
    type_of = lambda rec: plain.as_int(plain.nested(rec, "metadata", "type", "id"))

    def values(rec):
        found = {}
        for e in plain.objs(rec.get("egenskaper")) or []:
            if e.get("id") is not None and int(e["id"]) < 100000:
                found.setdefault(int(e["id"]), plain.verdi_text(e.get("verdi")))
        return found

    want = [(int(i), type_of(new[i]), "new", None, None, None) for i in new.keys() - old.keys()]
    want += [(int(i), type_of(old[i]), "ended", None, None, None) for i in old.keys() - new.keys()]
    for i in old.keys() & new.keys():
        a, b = values(old[i]), values(new[i])
        want += [(int(i), type_of(new[i]), "value", k, a.get(k), b.get(k)) for k in a.keys() | b.keys() if a.get(k) != b.get(k)]
    same(checks.feature_changes_between(spark, data_dir), want)


@pytest.mark.parametrize("scale", SCALES)
def test_features_on_segments(spark, scale):
    data_dir, date = os.path.join(data_root(), scale), "2020-01-01"
    segments = {}
    for *_, rec in sorted(plain.feature_records(data_dir, "segment_pages"), key=lambda r: r[:3]):
        if rec.get("id") is not None and valid(rec.get("startdato"), rec.get("sluttdato"), date):
            segments.setdefault(rec["id"], rec)
    by_link = {}
    for s in segments.values():
        by_link.setdefault(s.get("veglenkesekvensid"), []).append(s)
    want = []
    for i, rec in on_date(plain.feature_records(data_dir), date).items():
        for n, item in enumerate(plain.nested(rec, "lokasjon", "stedfestinger") or []):
            text = item.get("kortform") if isinstance(item, dict) else None
            found = re.fullmatch(r"([\d.]+(?:e-?\d+)?)(?:-([\d.]+(?:e-?\d+)?))?@(\d+)", text or "")
            for s in by_link.get(int(found[3]), []) if found else []:
                start, end, a = s["startposisjon"], s["sluttposisjon"], float(found[1])
                row = (i, plain.nested(rec, "metadata", "type", "id"), n, s["id"])
                if found[2] is None:
                    want += [(*row, a, a, 0.0)] if start <= a <= end else []
                    continue
                low, high = max(a, start), min(float(found[2]), end)
                if low < high:
                    share = None if s.get("lengde") is None else s["lengde"] * (high - low) / (end - start)
                    want.append((*row, low, high, share))
    same(checks.features_on_segments(spark, data_dir), want)


@pytest.mark.parametrize("scale", SCALES)
def test_dated_extract_of_counties(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    catalogue = plain.catalogue(data_dir, 9102)
    attributes = [a["id"] for a in catalogue["egenskapstyper"] if a["id"] < 100000]
    relations = [(k, r["innhold"]["type"]["id"]) for k in ("foreldre", "barn") for r in catalogue["relasjonstyper"][k] or []]
    typed = [r for r in plain.raw_records(data_dir) if plain.nested(r[3], "metadata", "type", "id") == "9102"]
    number = lambda v, kind: None if v is None else kind(v)
    want = []
    for i, rec in on_date(typed, "2020-01-01").items():
        if not {"61", "64"} & set(plain.nested(rec, "lokasjon", "fylker") or []):
            continue
        meta, shape = rec["metadata"], rec.get("geometri") or {}
        row = [int(i), 9102, meta["type"].get("navn"), number(meta.get("versjon"), int)]
        row += [meta.get(k) for k in ("startdato", "sluttdato", "sist_modifisert")]
        for k in attributes:
            entry = plain.first_with(rec.get("egenskaper"), lambda e: e.get("id") == str(k))
            row.append(plain.verdi_text(entry.get("verdi")) if entry else None)
        for side, k in relations:
            entry = plain.first_with(plain.nested(rec, "relasjoner", side), lambda e: plain.nested(e, "type", "id") == str(k))
            ids = entry.get("vegobjekter") if entry else None
            row.append(None if ids is None else [number(x, int) for x in ids])
        row += [shape.get("wkt"), number(shape.get("lengde"), float), number(shape.get("areal"), float)]
        want.append((*row, number(shape.get("srid"), int), shape.get("egengeometri")))
    got = features.feature_extract_filtered(spark, data_dir)
    ok, msg = rows_equal([tuple(r) for r in got.collect()], want)
    assert ok, msg


def test_numbers_as_text(spark):
    cases = {"75.50": "75.5", "75.00": "75.0", "75": "75", "1.5e7": "15000000.0", "12345678.25": "12345678.25",
             "12345678901234567890123": "12345678901234567890123", "0.10000000000000000001": "0.1", "2E-3": "0.002",
             "true": "true", '" a "': " a "}
    rows = spark.createDataFrame([(k,) for k in cases], "json string")
    found = rows.select("json", value_text(F.parse_json("json")).alias("text")).collect()
    assert {r.json: r.text for r in found} == cases
