"""Per-record feature columns against brute-force Python over the landed JSON."""

from __future__ import annotations

import os

import pytest

from roadspark.plans import features
from tests import plain
from tests.compare import rows_equal
from tests.conftest import data_root

SCALES = ["odd", "sf0.01"] + (["sf0.1"] if os.environ.get("ROADSPARK_LARGE_TESTS") else [])


def _dir(scale):
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", SCALES)
def test_location_lists(spark, scale):
    d = _dir(scale)
    want = []
    for run, p, i, rec in plain.raw_records(d):
        loc = rec.get("lokasjon") if isinstance(rec.get("lokasjon"), dict) else {}
        want.append((
            run, p, i, plain.as_int(rec.get("id")),
            plain.field_list(loc.get("kontraktsområder"), "navn"),
            plain.field_list(loc.get("vegforvaltere"), "vegforvalter"),
            plain.field_list(loc.get("adresser"), "navn"),
            plain.field_list(loc.get("adresser"), "adressekode", plain.as_int),
            plain.field_list(loc.get("riksvegruter"), "riksvegrute"),
        ))
    got = [tuple(r) for r in features.location_lists(spark, d).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


@pytest.mark.parametrize("scale", SCALES)
def test_road_reference_summary_and_flags(spark, scale):
    d = _dir(scale)
    want_sum, want_flags = [], []
    for run, p, i, rec in plain.raw_records(d):
        refs = plain.nested(rec, "lokasjon", "vegsystemreferanser")
        o = plain.objs(refs)

        def s(*path, conv=lambda v: v):
            return None if o is None else plain.value_set([conv(plain.nested(x, *path)) for x in o])

        want_sum.append((
            run, p, i, plain.as_int(rec.get("id")),
            s("vegsystem", "vegkategori"), s("vegsystem", "fase"), s("vegsystem", "nummer", conv=plain.as_int),
            s("metrertLokasjon", "retning"), s("metrertLokasjon", "sideposisjon"),
            plain.field_list(refs, "kortform"),
        ))
        want_flags.append((run, p, i, plain.as_int(rec.get("id")),
                           *[any(k in x for x in (o or [])) for k in ("strekning", "kryssystem", "sideanlegg")]))
    got = [tuple(r) for r in features.road_reference_summary(spark, d).collect()]
    ok, msg = rows_equal(got, want_sum)
    assert ok, msg
    got = [tuple(r) for r in features.road_reference_flags(spark, d).collect()]
    ok, msg = rows_equal(got, want_flags)
    assert ok, msg


@pytest.mark.parametrize("scale", SCALES)
def test_placement_summary(spark, scale):
    d = _dir(scale)
    want = []
    for run, p, i, rec in plain.raw_records(d):
        loc = rec.get("lokasjon") if isinstance(rec.get("lokasjon"), dict) else {}
        sted = loc.get("stedfestinger")
        o = plain.objs(sted)
        want.append((
            run, p, i, plain.as_int(rec.get("id")),
            None if loc.get("kommuner") is None else [plain.as_int(v) for v in loc["kommuner"]],
            None if loc.get("fylker") is None else [plain.as_int(v) for v in loc["fylker"]],
            plain.field_list(sted, "kortform"),
            None if o is None else plain.value_set([x.get("type") for x in o]),
            None if loc.get("lengde") is None else float(loc["lengde"]),
            plain.nested(loc, "geometri", "wkt"),
        ))
    got = [tuple(r) for r in features.placement_summary(spark, d).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


def _typed(d, type_id):
    return [(run, p, i, rec) for run, p, i, rec in plain.raw_records(d)
            if plain.as_int(plain.nested(rec, "metadata", "type", "id")) == type_id]


@pytest.mark.parametrize("scale", SCALES)
def test_pivot_attributes_quality_capture(spark, scale):
    d = _dir(scale)
    cat = plain.catalogue(d, 9107)
    attrs = [(a["id"], a["navn"]) for a in cat["egenskapstyper"] if a["id"] is not None and a["id"] < 100000]
    geo = [k for k, n in attrs if "Geometri" in n]
    want_p, want_q, want_c = [], [], []
    for run, p, i, rec in _typed(d, 9107):
        ents = rec.get("egenskaper")
        m = {k: plain.first_with(ents, lambda x, k=k: plain.as_int(x.get("id")) == k) for k, _ in attrs}
        head = (run, p, i, plain.as_int(rec.get("id")))
        want_p.append(head + tuple(plain.verdi_text(m[k].get("verdi")) if m[k] else None for k, _ in attrs))
        q, c = [], []
        for k in geo:
            kv = m[k].get("kvalitet") if m[k] else None
            for key in ["målemetode", "datafangstmetode", "nøyaktighet", "synbarhet", "målemetodeHøyde",
                        "datafangstmetodeHøyde", "nøyaktighetHøyde"]:
                v = kv.get(key) if isinstance(kv, dict) else None
                q.append(plain.as_int(v) if key.startswith("nøyaktighet") else v)
            c += [m[k].get("datafangstdato") if m[k] else None, m[k].get("høydereferanse") if m[k] else None]
        want_q.append(head + tuple(q))
        want_c.append(head + tuple(c))
    for job, want in ((features.pivot_attributes, want_p), (features.geometry_quality, want_q),
                      (features.geometry_capture, want_c)):
        got = [tuple(r) for r in job(spark, d).collect()]
        ok, msg = rows_equal(got, want)
        assert ok, f"{job.__name__}: {msg}"


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("type_id,role", [(9107, "foreldre"), (9101, "barn")])
def test_pivot_relationships(spark, scale, type_id, role):
    d = _dir(scale)
    cat = plain.catalogue(d, type_id)
    rel = cat["relasjonstyper"] or {}
    kinds = [r["innhold"]["type"]["id"] for r in (rel.get(role) or [])]
    want = []
    for run, p, i, rec in _typed(d, type_id):
        lst = plain.nested(rec, "relasjoner", role)
        vals = []
        for k in kinds:
            m = plain.first_with(lst, lambda x, k=k: plain.as_int(plain.nested(x, "type", "id")) == k)
            v = m.get("vegobjekter") if m else None
            vals.append(None if v is None else [plain.as_int(x) for x in v])
        want.append((run, p, i, plain.as_int(rec.get("id")), *vals))
    job = features.pivot_parents if role == "foreldre" else features.pivot_children
    got = [tuple(r) for r in job(spark, d, type_id).collect()]
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_column_plan_matches_wide_table(spark, odd_dir):
    plan = features.feature_table_columns(spark, odd_dir).filter("type_id = 9107").orderBy("position")
    names = [r.column_name for r in plan.collect()]
    _, headers = features.wide_feature_table(spark, odd_dir, 9107)
    assert names == headers
    assert headers[:7] == ["nvdbId", "VT_ID", "VT_Navn", "Versjon", "Startdato", "Sluttdato", "Sist_modifisert"]
    assert "Kontraktsområder" in headers and headers[-5:] == [
        "Geometri", "Geometrilengde", "Geometriareal", "Geometri_SRID", "Har_egengeometri"]


def test_feature_extract_columns_and_rows(spark, odd_dir):
    table = features.feature_extract(spark, odd_dir)
    assert table.columns[7:13] == ["ET_10601", "ET_10602", "ET_10603", "ET_10604", "ET_10605", "ET_10606"]
    assert "ET_10606_Noyaktighet" in table.columns and "Kontraktsomrader" in table.columns
    assert len(table.columns) == 51
    assert table.count() == len(_typed(odd_dir, 9107))


def test_select_column_groups(spark, odd_dir):
    df = features.select_column_groups(spark, odd_dir)
    assert len(df.columns) == 35
    assert not any(c.startswith(("Forelder_", "Geometri")) or "_Malemetode" in c for c in df.columns)


def test_export_round_trip(spark, odd_dir):
    rows = features.export_csv(spark, odd_dir).collect()
    txt = features.export_txt(spark, odd_dir).collect()
    assert len(rows) == len(_typed(odd_dir, 9107))
    assert rows[0].header[:2] == ["nvdbId", "VT_ID"] and "Kontraktsområder" in rows[0].header
    assert sorted(tuple(r.fields) for r in rows) == sorted(tuple(r.fields) for r in txt)


def test_feature_extract_at_matches_plain(spark, odd_dir):
    import datetime as dt

    day = dt.date(2020, 1, 1)
    best = {}
    for run, p, i, rec in plain.feature_records(odd_dir):
        md = rec.get("metadata") or {}
        if plain.nested(md, "type", "id") != 9107:
            continue
        start, end = md.get("startdato"), md.get("sluttdato")
        if start is None or dt.date.fromisoformat(start[:10]) > day:
            continue
        if end is not None and dt.date.fromisoformat(end[:10]) <= day:
            continue
        v = md.get("versjon")
        key = (v is not None, v or 0, tuple(-ord(c) for c in run), -p, -i)
        if rec["id"] not in best or key > best[rec["id"]][0]:
            best[rec["id"]] = (key, v)
    got = {r.nvdbId: r.Versjon for r in features.feature_extract_at(spark, odd_dir).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_all_type_tables(spark, odd_dir):
    from collections import Counter

    summary = {r.type_id: (r.column_count, r.row_count) for r in features.feature_tables_all_types(spark, odd_dir).collect()}
    plan = Counter(r.type_id for r in features.feature_table_columns(spark, odd_dir).collect())
    counts = Counter(plain.nested(rec, "metadata", "type", "id") for _, _, _, rec in plain.feature_records(odd_dir))
    assert {t: c for t, (c, _) in summary.items()} == dict(plan)
    assert {t: n for t, (_, n) in summary.items() if n} == {t: n for t, n in counts.items() if t in summary}


def test_county_features_at_date_match_plain(spark, odd_dir):
    want = []
    for _, _, _, rec in _typed(odd_dir, 9107):
        start, end = plain.nested(rec, "metadata", "startdato"), plain.nested(rec, "metadata", "sluttdato")
        counties = plain.nested(rec, "lokasjon", "fylker") or []
        if any(plain.as_int(c) in (61, 64) for c in counties) and start and start <= "2020-01-01" and (end is None or end > "2020-01-01"):
            geometry = rec.get("geometri") or {}
            want.append((plain.as_int(rec.get("id")), 9107, start, end, geometry.get("wkt"), plain.as_int(geometry.get("srid"))))
    columns = ["nvdbId", "VT_ID", "Startdato", "Sluttdato", "Geometri", "Geometri_SRID"]
    got = [tuple(r) for r in features.county_features_at_date(spark, odd_dir).select(*columns).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_all_types_report_incomplete_runs(spark, odd_dir, tmp_path):
    features.feature_tables_all_types(spark, odd_dir, output=str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out" / "incomplete_runs"))
    assert found.columns == ["run_id", "stop_reason"]
