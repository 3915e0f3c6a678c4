"""Register, update and correct changesets against plain Python over the same tables."""

from __future__ import annotations

import json
import os

import pytest

from roadspark.plans import edits
from tests import plain
from tests.conftest import data_root


def entries(data_dir, operations):
    """(operation, request, entry) in order of seq, repeats of a feature version dropped."""
    values, seen = {}, set()
    for v in sorted(plain.rows(data_dir, "edit_values"), key=lambda v: v["value_id"]):
        values.setdefault(v["seq"], []).append({"id": v["id"], "verdi": v["verdi"]})
    for r in sorted(plain.rows(data_dir, "edit_requests"), key=lambda r: r["seq"]):
        op = r["operation"]
        key = (op, r["typeId"], r["nvdbId"], r["versjon"])
        if op not in operations or (op != "registrer" and key in seen):
            continue
        seen.add(key)
        feature = {} if op == "registrer" else {"nvdbId": r["nvdbId"], "versjon": r["versjon"]}
        place = {k: r[k] for k in ("veglenkesekvensid", "fra", "til")} if r["veglenkesekvensid"] is not None else None
        yield op, r, {"typeId": r["typeId"], **feature, "stedfesting": place, "egenskaper": values.get(r["seq"])}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_entries(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    for job, operations in ((edits.register_entries, ["registrer"]), (edits.update_entries, ["oppdater", "delvisOppdater"])):
        found = {r.seq: r.asDict(recursive=True) for r in job(spark, data_dir).collect()}
        wanted = {r["seq"]: {"seq": r["seq"], "operation": op, **e} for op, r, e in entries(data_dir, operations)}
        if job is edits.register_entries:
            wanted = {k: {c: v for c, v in e.items() if c != "operation"} for k, e in wanted.items()}
        assert found == wanted and found


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_documents(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    wanted = {}
    for op, r, e in entries(data_dir, ["registrer", "oppdater", "delvisOppdater", "korriger", "delvisKorriger"]):
        wanted.setdefault((op, r["typeId"]), []).append(e)
    docs = edits.edit_changeset_build(spark, data_dir).collect()
    assert {(d.operation, d.typeId) for d in docs} == set(wanted) and len(docs) == len(wanted)
    for d in docs:
        listed = wanted[d.operation, d.typeId]
        document = {d.operation: {"vegobjekter": listed}, "datakatalogversjon": "2.41"}
        assert json.dumps(json.loads(d.document)) == json.dumps(document)  # compares the order of keys, too
        assert d.entry_count == len(listed)
