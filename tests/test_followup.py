"""Close order, changeset outcomes and edit checks against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from roadspark.operators.graph import layers
from roadspark.plans import changesets, checks, followup
from tests import plain
from tests.conftest import data_root
from tests.test_checks import same

SCALES = ["odd", "sf0.01"]


def waves_of(children):
    """Wave of every parent by repeated passes; none for nodes that never settle."""
    waves = {n: 1 for kids in children.values() for n in kids if n not in children}
    while True:
        new = {p: 1 + max(waves[c] for c in kids) for p, kids in children.items() if p not in waves and kids <= waves.keys()}
        if not new:
            return waves
        waves |= new


def test_layers(spark):
    """Invented links: a chain with a shortcut, a self link, a cycle, and nodes above them."""
    links = [(1, 2), (2, 3), (3, 4), (1, 4), (5, 5), (6, 5), (7, 8), (8, 7), (9, 7), (9, 4), (10, 4), (10, 4)]
    found = {r.node: r.layer for r in layers(spark.createDataFrame(links, "parent bigint, child bigint")).collect()}
    assert found == {3: 2, 2: 3, 1: 4, 10: 2}


@pytest.mark.parametrize("scale", SCALES)
def test_close_order(spark, scale, tmp_path):
    data_dir = os.path.join(data_root(), scale)
    entries = [(r.seq, r.typeId, r.nvdbId) for r in changesets.close_entries(spark, data_dir).collect()]
    asked, children = {e[2] for e in entries}, defaultdict(set)
    for r in checks.relationship_audit(spark, data_dir).collect():
        if r.parent_id in asked and r.child_id in asked:
            children[r.parent_id].add(r.child_id)
    waves = waves_of(children)
    want = [(*e, len(children.get(e[2], ())), waves.get(e[2]) if e[2] in children else 1) for e in entries]
    out = str(tmp_path / "out")
    same(followup.close_order(spark, data_dir, out), want)
    written = [json.loads(r.value) for r in spark.read.text(f"{out}/documents").collect()]
    assert sum(len(d["lukk"]["vegobjekter"]) for d in written) == sum(w[4] is not None for w in want)
    assert {tuple(e) == ("lukkedato", "kaskadelukking", "typeId", "nvdbId", "versjon") for d in written for e in d["lukk"]["vegobjekter"]} == {True}


@pytest.mark.parametrize("scale", SCALES)
def test_changeset_outcomes(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    saved = {r["path"]: r["saved_at"] for r in plain.rows(data_dir, "changeset_files")}
    begun = {run: (r["fetched_at"], r["request_url"]) for (run, page), r in plain.distinct_pages(plain.rows(data_dir, "feature_pages")).items() if page == 1}
    seen = defaultdict(lambda: defaultdict(list))
    for run, page, position, rec in plain.feature_records(data_dir):
        version = plain.nested(rec, "metadata", "versjon")
        seen[rec.get("id")][run].append((version is None, -(version or 0), page, position, version, plain.nested(rec, "metadata", "sluttdato")))
    want = []
    for e in changesets.changeset_readback(spark, data_dir).collect():
        if e.operation not in ("lukk", "gjenopprett", "fjern"):
            continue
        runs = [
            (begun[run][0], run) for run in (seen[e.nvdbId] if e.nvdbId is not None else ())
            if begun[run][0] > saved[e.path] and (e.operation != "fjern" or "alle_versjoner=true" in begun[run][1])
        ]
        run = max(runs)[1] if runs else None
        end, outcome = None, "not_seen"
        if run:
            records = sorted(seen[e.nvdbId][run])
            end = records[0][5]
            done = {"lukk": end is not None, "gjenopprett": end is None}.get(
                e.operation, e.versjon is not None and all(r[4] != e.versjon for r in records)
            )
            outcome = "done" if done else "open"
        want.append((e.path, e.position, e.operation, e.typeId, e.nvdbId, e.versjon, run, end, outcome))
    same(followup.changeset_outcomes(spark, data_dir), want)


def readable(datatype, text):
    """Whether a value fits its datatype, by the JSON and date readers of Python."""
    if datatype == "Dato":
        try:
            return re.fullmatch(r"[0-9-]{10}", text) is not None and bool(dt.date.fromisoformat(text))
        except ValueError:
            return False
    if datatype not in ("Heltall", "Flyttall", "Boolsk"):
        return True
    try:
        value = json.loads(text) if text == text.strip() else None
    except ValueError:
        return False
    return type(value) in {"Heltall": (int,), "Flyttall": (int, float), "Boolsk": (bool,)}[datatype]


@pytest.mark.parametrize("scale", SCALES)
def test_edit_request_check(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    types = {r["id"]: {a["id"]: a["datatype"] for a in r["egenskapstyper"] if a["id"] < 100000} for r in plain.rows(data_dir, "type_catalogue")}
    links = {rec.get("veglenkesekvensid") for *_, rec in plain.feature_records(data_dir, "segment_pages")}
    latest, requests, want = plain.latest_records(data_dir), {}, []
    for r in plain.rows(data_dir, "edit_requests"):
        requests[r["seq"]] = r
        found = []
        if r["typeId"] not in types:
            found.append("unknown_type")
        if r["veglenkesekvensid"] is not None and r["veglenkesekvensid"] not in links:
            found.append("unknown_link")
        if r["operation"] != "registrer":
            rec = latest.get(r["nvdbId"]) if r["nvdbId"] is not None else None
            have, asked = plain.nested(rec, "metadata", "versjon"), r["versjon"]
            if rec is None:
                found.append("unknown")
            elif plain.nested(rec, "metadata", "type", "id") != r["typeId"]:
                found.append("other_type")
            elif have is None or asked is None:
                found.append("no_version")
            elif asked != have:
                found.append("older" if asked < have else "newer")
        want += [(r["seq"], None, p) for p in found]
    held = set()
    for v in sorted(plain.rows(data_dir, "edit_values"), key=lambda v: v["value_id"]):
        request, found = requests.get(v["seq"]), []
        if request is None:
            found.append("no_request")
        else:
            if (v["seq"], v["id"]) in held:
                found.append("repeated_attribute")
            held.add((v["seq"], v["id"]))
            if request["typeId"] in types:
                datatype = types[request["typeId"]].get(v["id"])
                if datatype is None:
                    found.append("unknown_attribute")
                elif v["verdi"] is not None and not readable(datatype, v["verdi"]):
                    found.append("wrong_datatype")
        want += [(v["seq"], v["value_id"], p) for p in found]
    same(followup.edit_request_check(spark, data_dir), want)
