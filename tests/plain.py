"""Brute-force versions of the jobs in plain Python over the same tables.

They read the Parquet tables with pyarrow, decode JSON with the standard
library and follow the documented rules record by record. Tests compare the
Spark jobs with them.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def load(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def distinct_pages(raw: list[dict]) -> dict:
    """(run_id, page_no) -> earliest landed row."""
    out = {}
    for r in raw:
        k = (r["run_id"], r["page_no"])
        if k not in out or r["fetched_at"] < out[k]["fetched_at"]:
            out[k] = r
    return out


def page_meta(row):
    d = load(row["body"])
    if d is None:
        return None, None, None, "no_body"
    meta = d.get("metadata") if isinstance(d.get("metadata"), dict) else {}
    ret = meta.get("returnert")
    nxt = meta.get("neste") if isinstance(meta.get("neste"), dict) else {}
    href = nxt.get("href")
    if not ret:
        reason = "no_records"
    elif not href:
        reason = "no_next"
    elif href == row["request_url"]:
        reason = "self_link"
    else:
        reason = None
    return d, ret, href, reason


def accepted(raw: list[dict]) -> dict:
    """run_id -> list of (page_no, page dict) of accepted pages, and page table."""
    pages = distinct_pages(raw)
    by_run = defaultdict(dict)
    for (run, p), r in pages.items():
        by_run[run][p] = r
    acc, table = {}, {}
    for run, ps in by_run.items():
        t = 1
        while t in ps and page_meta(ps[t])[3] is None:
            t += 1
        acc[run] = [(p, page_meta(ps[p])[0]) for p in range(1, t)]
        for p, r in ps.items():
            d, ret, href, reason = page_meta(r)
            table[(run, p)] = dict(returnert=ret if d is not None else None, stop_reason=reason, accepted=p < t, cutoff=t)
    return acc, table


def feature_records(data_dir: str, table: str = "feature_pages"):
    acc, _ = accepted(rows(data_dir, table))
    for run, ps in acc.items():
        for p, d in ps:
            for i, rec in enumerate(d.get("objekter") or []):
                yield run, p, i, rec


def scan_features(data_dir: str) -> list[tuple]:
    out = []
    for run, p, i, rec in feature_records(data_dir):
        md = rec.get("metadata") or {}
        tp = md.get("type") or {}
        out.append((run, p, i, rec.get("id"), tp.get("id"), md.get("versjon"), md.get("startdato"), md.get("sluttdato")))
    return out


def raw_records(data_dir: str, table: str = "feature_pages"):
    """Accepted records decoded with numbers kept as written (text)."""
    acc, _ = accepted(rows(data_dir, table))
    by_key = {(r["run_id"], r["page_no"]): r for r in distinct_pages(rows(data_dir, table)).values()}
    for run, ps in acc.items():
        for p, _ in ps:
            d = json.loads(by_key[(run, p)]["body"], parse_float=str, parse_int=str)
            for i, rec in enumerate(d.get("objekter") or []):
                yield run, p, i, rec


def as_int(v):
    return None if v is None else int(v)


def objs(lst):
    return [x for x in lst if isinstance(x, dict)] if isinstance(lst, list) else None


def field_list(lst, key, conv=lambda v: v):
    o = objs(lst)
    return None if o is None else [conv(x.get(key)) for x in o]


def value_set(values):
    if values is None:
        return None
    present = sorted({v for v in values if v is not None})
    return present + ([None] if any(v is None for v in values) else [])


def nested(x, *path):
    for k in path:
        if not isinstance(x, dict):
            return None
        x = x.get(k)
    return x


def verdi_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False)


def first_with(lst, pred):
    if not isinstance(lst, list):
        return None
    for x in lst:
        if isinstance(x, dict) and pred(x):
            return x
    return None


def catalogue(data_dir: str, type_id: int):
    for r in rows(data_dir, "type_catalogue"):
        if r["id"] == type_id:
            return r
    raise KeyError(type_id)


def latest_records(data_dir: str) -> dict:
    """id -> newest record (highest versjon, null lowest; ties by landing spot)."""
    best = {}
    for run, p, i, rec in feature_records(data_dir):
        md = rec.get("metadata") or {}
        v = md.get("versjon")
        k = (v is not None, v if v is not None else 0, tuple(-ord(c) for c in run), -p, -i)
        rid = rec.get("id")
        if rid not in best or k > best[rid][0]:
            best[rid] = (k, rec)
    return {rid: rec for rid, (_, rec) in best.items()}
