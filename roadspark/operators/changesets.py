"""Changesets: entries built from change requests, repeat rules and documents.

A changeset holds one operation for one feature type: an ordered list of
entries and the catalogue version it was made against. Close and restore
refuse a feature requested twice (whatever its version); remove silently
drops a repeated feature version. "First" always means the lowest ``seq``.

Repeat rules are aggregations keyed by feature (``min_by`` with map-side
partial aggregation), so a feature requested very often does not gather its
requests in one task; violations join requests back to the per-feature
minimum, a join adaptive execution can split when one feature is hot.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspark.session import broadcast_if_small, cut_lineage

# Catalogue version used when the caller gives none.
DEFAULT_CATALOGUE_VERSION = "2.41"

YES, NO = "JA", "NEI"


@dataclass(frozen=True)
class Operation:
    name: str  # operation key in the document
    cascade_key: str  # entry key of the cascade flag
    with_date: bool  # entries carry lukkedato
    per_version: bool  # repeats are per (feature, version) and silently dropped


LUKK = Operation("lukk", "kaskadelukking", True, False)
GJENOPPRETT = Operation("gjenopprett", "kaskadegjenoppretting", False, False)
FJERN = Operation("fjern", "kaskadefjerning", False, True)
OPERATIONS = {op.name: op for op in (LUKK, GJENOPPRETT, FJERN)}

# Operation keys a changeset document may carry. Entries of the others are
# built in ``operators.edits``.
DOCUMENT_OPERATIONS = (
    "registrer",
    "oppdater",
    "lukk",
    "gjenopprett",
    "korriger",
    "fjern",
    "delvisOppdater",
    "delvisKorriger",
)


def cascade_text(kaskade: Column) -> Column:
    """'JA' when the flag is true, else 'NEI' (also for null)."""
    return F.when(F.coalesce(kaskade, F.lit(False)), F.lit(YES)).otherwise(F.lit(NO))


def requests_of(requests: DataFrame, op: Operation) -> DataFrame:
    return requests.filter(F.col("operation") == F.lit(op.name))


def first_requests(requests: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The lowest-seq request of each ``keys`` group (nulls equal), with ``cols``."""
    value_cols = [c for c in cols if c not in keys and c != "seq"]
    picked = requests.groupBy(*keys).agg(F.min_by(F.struct("seq", *value_cols), F.col("seq")).alias("_r"))
    return picked.select(*keys, "_r.*")


def feature_keys(op: Operation) -> list[str]:
    return ["typeId", "nvdbId", "versjon"] if op.per_version else ["typeId", "nvdbId"]


def entry_columns(op: Operation) -> list[Column]:
    """Entry fields in document order (seq excluded)."""
    cols = [F.col("lukkedato")] if op.with_date else []
    return cols + [
        cascade_text(F.col("kaskade")).alias(op.cascade_key),
        F.col("typeId"),
        F.col("nvdbId"),
        F.col("versjon"),
    ]


def entries(requests: DataFrame, op: Operation) -> DataFrame:
    """Entries of one operation after its repeat rule: seq, then the entry fields."""
    kept = first_requests(
        requests_of(requests, op), feature_keys(op), ["seq", "typeId", "nvdbId", "versjon", "kaskade", "lukkedato"]
    )
    return kept.select("seq", *entry_columns(op))


def dedup_object_versions(requests: DataFrame) -> DataFrame:
    """Remove requests with repeated (typeId, nvdbId, versjon) dropped; first kept."""
    kept = first_requests(requests_of(requests, FJERN), ["typeId", "nvdbId", "versjon"], ["seq", "kaskade"])
    return kept.select("seq", "typeId", "nvdbId", "versjon", "kaskade")


def violation_label(nvdb_id: Column, versjon: Column) -> Column:
    """'<nvdbId>-<versjon>', 'None' for a missing version, as the refusal names it."""
    return F.concat(nvdb_id.cast("string"), F.lit("-"), F.coalesce(versjon.cast("string"), F.lit("None")))


def duplicate_object_violations(requests: DataFrame, ops: tuple[str, ...] = ("lukk", "gjenopprett")) -> DataFrame:
    """Close/restore requests repeating a feature already requested, any version.

    Columns: seq, operation, typeId, nvdbId, versjon, first_seq, label.
    """
    reqs = requests.filter(F.col("operation").isin(*ops))
    keys = ["operation", "typeId", "nvdbId"]
    # One row per requested feature: broadcast when a count proves it small,
    # else a shuffle join whose hot-feature partitions adaptive execution splits.
    firsts = cut_lineage(reqs.groupBy(*keys).agg(F.min("seq").alias("first_seq")))
    joined = reqs.join(broadcast_if_small(firsts), keys).filter(F.col("seq") > F.col("first_seq"))
    return joined.select(
        "seq", "operation", "typeId", "nvdbId", "versjon", "first_seq",
        violation_label(F.col("nvdbId"), F.col("versjon")).alias("label"),
    )


# Entries per seq block joined into text in parallel before a document is
# assembled, so a very large changeset is not sorted entry by entry in one task.
SEQ_BLOCK = 100_000


def assemble(items: DataFrame, keys: list[str], head: Column, tail: str) -> DataFrame:
    """One document per ``keys`` group from (keys, seq, e = entry JSON text).

    Entries are ordered by seq: first within seq blocks (a parallel partial
    step), then the block texts are joined in block order. Returns keys,
    entry_count, document = head + entries joined by ',' + tail.
    """
    blk = F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).cast("bigint").alias("_blk")
    parts = items.groupBy(*keys, blk).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "e"))), lambda x: x["e"]), ",").alias("_text"),
        F.count(F.lit(1)).alias("_n"),
    )
    docs = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_blk", "_text", "_n"))).alias("_parts"))
    body = F.concat(head, F.array_join(F.transform("_parts", lambda p: p["_text"]), ","), F.lit(tail))
    count = F.aggregate("_parts", F.lit(0).cast("bigint"), lambda acc, p: acc + p["_n"]).cast("int")
    return docs.select(*keys, count.alias("entry_count"), body.alias("document"))


def document_ends(operation: Column, version: str) -> tuple[Column, str]:
    """The text of a document before and after its entries."""
    head = F.concat(F.lit('{"'), operation, F.lit('":{"vegobjekter":['))
    return head, ']},"datakatalogversjon":' + json.dumps(version, ensure_ascii=False) + "}"


def documents(
    entry_rows: DataFrame,
    operation: str,
    version: str = DEFAULT_CATALOGUE_VERSION,
    group_cols: tuple[str, ...] = ("typeId",),
) -> DataFrame:
    """One changeset document per group: ``group_cols``, entry_count, document.

    ``entry_rows`` holds seq and the entry fields in document order. Entries
    are ordered by seq; nulls are written as JSON null; non-ASCII text is
    not escaped. A group without entries gives no document.
    """
    if operation not in DOCUMENT_OPERATIONS:
        raise ValueError(f"unknown changeset operation {operation!r}")
    # Group columns other than typeId (e.g. a batch number) are not entry fields.
    fields = [c for c in entry_rows.columns if c != "seq" and (c == "typeId" or c not in group_cols)]
    items = entry_rows.select(
        *group_cols, "seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("e")
    )
    return assemble(items, list(group_cols), *document_ends(F.lit(operation), version))


def entry_json(op: Operation) -> Column:
    """The entry object of ``op`` as compact JSON text (nulls kept)."""
    return F.to_json(F.struct(*entry_columns(op)), {"ignoreNullFields": "false"})


def documents_all_operations(
    requests: DataFrame,
    version: str = DEFAULT_CATALOGUE_VERSION,
    ops: tuple[Operation, ...] = (LUKK, GJENOPPRETT, FJERN),
    n_batches: int | None = None,
) -> DataFrame:
    """Documents of several operations in one pass over the requests.

    The repeat rules become one aggregation keyed by operation, type,
    feature and (for per-version operations) version; entries are rendered
    to JSON per operation and grouped once per (operation, typeId), or per
    (operation, typeId, batch) with ``batch = nvdbId mod n_batches`` when
    ``n_batches`` is given, so a feature always lands in the same batch.
    Returns operation, typeId, [batch,] entry_count, document.
    """
    names = [op.name for op in ops]
    reqs = requests.filter(F.col("operation").isin(*names))
    per_version = F.col("operation").isin(*[op.name for op in ops if op.per_version])
    # Per-version operations key on the version too; the flag keeps their
    # null versions apart from the version-less key of the other operations.
    firsts = reqs.groupBy(
        "operation", "typeId", "nvdbId", per_version.alias("_pv"), F.when(per_version, F.col("versjon")).alias("_v")
    ).agg(F.min_by(F.struct("seq", "versjon", "kaskade", "lukkedato"), F.col("seq")).alias("_r"))
    rows = firsts.select("operation", "typeId", "nvdbId", "_r.*")
    text = None
    for op in ops:
        branch = F.when(F.col("operation") == op.name, entry_json(op))
        text = branch if text is None else text.when(F.col("operation") == op.name, entry_json(op))
    batch = [] if n_batches is None else [F.pmod(F.col("nvdbId"), F.lit(n_batches)).cast("int").alias("batch")]
    keys = ["operation", "typeId"] + ([] if n_batches is None else ["batch"])
    items = rows.select("operation", "typeId", *batch, "seq", text.alias("e"))
    return assemble(items, keys, *document_ends(F.col("operation"), version))
