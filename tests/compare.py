"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["feature_pages", "segment_pages", "type_catalogue", "change_requests", "changeset_files", "line_geometries",
          "edit_requests", "edit_values"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def key(row):
    return tuple("" if x is None else str(x) for x in row)


def rows_equal(got: list, want: list) -> tuple[bool, str]:
    g = sorted((tuple(norm(x) for x in r) for r in got), key=key)
    w = sorted((tuple(norm(x) for x in r) for r in want), key=key)
    if g == w:
        return True, ""
    gs, ws = set(g), set(w)
    return False, f"{len(g)} vs {len(w)} rows; only spark: {list(gs - ws)[:3]}; only sql: {list(ws - gs)[:3]}"
