"""Whitening of embeddings: uncorrelated components of equal variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import stored
from roadspark.session import read_table

EPS = np.finfo(float).eps
# Spectra that one task combines.
FAN_IN = 32
SPECTRUM = "part long, n long, sums array<bigint>, spread array<double>, axes array<double>"


@dataclass
class Spectrum:
    """Number and sums of some vectors, with the eigenpairs of their scatter about their mean."""

    dims: int
    n: int = 0
    sums: np.ndarray = field(default=None)  # whole numbers, so they stay exact
    spread: np.ndarray = field(default=None)  # ascending eigenvalues
    axes: np.ndarray = field(default=None)  # their eigenvectors, as columns

    def __post_init__(self) -> None:
        if self.sums is None:
            self.sums = np.zeros(self.dims, np.int64)
            self.spread, self.axes = np.zeros(self.dims), np.eye(self.dims)

    def add(self, n: int, sums: np.ndarray, scatter_rows: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter is the sum of the outer squares of ``scatter_rows``."""
        if self.n:
            between = sums / n - self.sums / self.n
            scatter_rows = np.vstack([scatter_rows, np.sqrt(self.n * n / (self.n + n)) * between])
        for row in scatter_rows:
            self.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def update(self, row: np.ndarray) -> None:
        """Rank-one update: the eigenpairs after the outer square of ``row`` is added to the scatter.

        The new eigenvalues solve the secular equation
        ``1 + sum(w**2 / (spread - x)) = 0``, one between each two old ones.
        """
        spread, axes = self.spread, self.axes
        weight = row @ axes
        total = weight @ weight
        least = 8 * EPS * max(total, spread[-1])
        # Deflation: of equal eigenvalues, all but one axis are turned away from the row ...
        for i in np.flatnonzero(np.diff(spread) <= least):
            length = np.hypot(weight[i], weight[i + 1])
            if length:
                c, s = weight[i + 1] / length, weight[i] / length
                axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                weight[i], weight[i + 1] = 0.0, length
        # ... and axes that the row hardly touches keep their eigenpairs.
        touched = np.flatnonzero(np.abs(weight) * np.sqrt(total) > least)
        if not len(touched):
            return
        poles, w = spread[touched], weight[touched]
        gaps = np.append(np.diff(poles), w @ w)
        apart = poles[None, :] - poles[:, None]
        # Roots are sought as distances from the nearer pole, which keeps their digits.
        upper = 1 + (w**2 / (apart - gaps[:, None] / 2)).sum(axis=1) < 0
        upper[-1] = False
        apart = apart - np.where(upper, gaps, 0)[:, None]
        low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps)
        other = np.where(upper, -gaps, gaps)  # the pole at the other end
        other[-1] *= 1e9  # none
        root = (low + high) / 2
        for _ in range(200):
            away = apart - root[:, None]
            terms = w**2 / away
            value, slope = 1 + terms.sum(axis=1), (terms / away).sum(axis=1)
            if (np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(axis=1))).all():
                break
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            # Newton's step after both poles are multiplied out; halving where it leaves the bounds.
            bend = root * (other - root)
            step = root - value * bend / (slope * bend + value * (other - 2 * root))
            root = np.where((step >= low) & (step <= high) & (step != 0), step, (low + high) / 2)
        away = apart - root[:, None]  # [i, j]: pole j less root i
        # Weights for which these roots are exact make the new axes orthogonal.
        others = poles[None, :] - poles[:, None] + np.eye(len(poles))
        exact = np.exp((np.log(np.abs(away)).sum(axis=0) - np.log(np.abs(others)).sum(axis=0)) / 2)
        turn = (np.copysign(exact, w) / away).T
        axes[:, touched] = axes[:, touched] @ (turn / np.linalg.norm(turn, axis=0))
        spread[touched] = poles + np.where(upper, gaps, 0) + root
        order = np.argsort(spread, kind="stable")
        self.spread, self.axes = spread[order], axes[:, order]

    def batch(self, part: int) -> pa.RecordBatch:
        row = {"part": part, "n": self.n, "sums": self.sums, "spread": self.spread, "axes": self.axes.ravel()}
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


@dataclass
class Whitening:
    """Principal components of a set of vectors. Its size depends on their length only."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the components, falling
    axes: np.ndarray  # the components, as columns
    total_variance: float
    identity_error: float  # greatest difference of the whitened vectors' covariance from the identity


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _spectrum(vectors: DataFrame, dims: int) -> Spectrum:
    """The spectrum of all vectors: one per partition, combined in a tree."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = Spectrum(dims)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                # The triangle has the scatter of the whole batch in at most ``dims`` rows.
                found.add(len(x), x.sum(axis=0), np.linalg.qr(x - x.mean(axis=0), mode="r"))
        if found.n:
            yield found.batch(TaskContext.get().partitionId())

    def combined(table: pa.Table) -> pa.Table:
        found = Spectrum(dims)
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        for r in rows:
            axes = np.reshape(r["axes"], (dims, dims))
            found.add(r["n"], np.array(r["sums"]), (axes * np.sqrt(np.maximum(r["spread"], 0))).T)
        return pa.Table.from_batches([found.batch(rows[0]["part"] // FAN_IN)])

    parts = vectors.rdd.getNumPartitions()
    spectra = vectors.mapInArrow(partition, SPECTRUM)
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combined, SPECTRUM)
        parts = -(-parts // FAN_IN)
    found = Spectrum(dims)
    for r in spectra.collect():  # one row, or none
        found = Spectrum(dims, r.n, np.array(r.sums), np.array(r.spread), np.reshape(r.axes, (dims, dims)))
    return found


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors along ``axes``, summed over all partitions."""
    mean, dims = sums / n, axes.shape[1]

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                y = (_matrix(batch.column(0)) - mean) @ axes
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["at", "value"])

    cells = vectors.mapInArrow(partition, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(dims * dims)
    for r in cells.collect():  # dims * dims rows
        total[r["at"]] = r["value"]
    return total.reshape(dims, dims) / n


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16) -> Whitening | None:
    """Principal components of vectors of whole numbers, which must all have the same length.

    1. Every partition keeps the spectrum of its vectors up to date by centred
       rank-one updates. The spectra are combined by rank-one updates too.
    2. Rayleigh-Ritz refinement: all vectors are projected on the axes found,
       and the eigenvectors of their covariance turn the axes into place.
    3. The covariance of the whitened vectors is measured on all of them.

    Components without variance are left out, so there may be fewer than
    ``components``. Repeated vectors count each. An empty table gives None.
    Null vectors are not allowed.
    """
    column = vectors.select(F.col(vector_col).cast("array<bigint>").alias("x"))
    first = column.first()
    if first is None:
        return None
    rough = _spectrum(column, len(first.x))
    axes = np.linalg.qr(rough.axes[:, ::-1])[0]
    variances, turn = np.linalg.eigh(_covariance(column, rough.n, rough.sums, axes))
    total = float(variances.sum())
    order = [i for i in np.argsort(-variances) if variances[i] > 1e-12 * total][:components]
    variances, axes = variances[order], axes @ turn[:, order]
    measured = _covariance(column, rough.n, rough.sums, axes / np.sqrt(variances)) if order else np.empty((0, 0))
    error = float(np.abs(measured - np.eye(len(order))).max(initial=0.0))
    return Whitening(rough.n, rough.sums.tolist(), variances, axes, total, error)


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """Add ``whitened`` (array of component values) to the id and vector of every row.

    Vectors must have the length of those fitted. Repeated rows and null ids
    come back as they are; other columns are ignored.
    """
    mean, scaled = np.array(fitted.sums) / fitted.n, fitted.axes / np.sqrt(fitted.variances)
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in (id_col, vector_col)}

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (_matrix(batch.column("x")) - mean) @ scaled
                ends = np.arange(0, values.size + 1, values.shape[1] or 1, dtype=np.int32)[: len(values) + 1]
                if not values.size:
                    ends = np.zeros(len(values) + 1, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("x"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    names=["id", "x", "whitened"],
                )

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    found = rows.mapInArrow(projected, f"id {kinds[id_col]}, x {kinds[vector_col]}, whitened array<double>")
    return found.select(F.col("id").alias(id_col), F.col("x").alias(vector_col), "whitened")


def whitened_components(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened values of every embedding, one row per component, up to 16.

    Entries are first rounded down to 1/64, so that counts and sums are exact
    and near copies of a vector weigh once in the fit. Vectors that are null,
    or hold null, infinite or NaN entries or ones of 1e12 and more, are
    dropped, and so are those of another length than most. Components without
    variance have no rows. Null ids stay null; an empty table gives an empty
    result.

    Besides ``whitened``, a row holds ``n`` (different vectors), ``deviation``
    (squared distance from the mean, times the square of ``n``; null where that
    exceeds a long), ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened vectors are from uncorrelated).
    """
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < 1e12, F.lit(False)))
    vectors = embeddings.filter(usable).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector_col, lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000).alias("x"),
    )
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    vectors = vectors.filter(F.size("x") == (common.length if common else 0))
    fitted = fit_whitening(stored(vectors.select("x").distinct(), "embeddings"), "x")
    if fitted is None:
        fitted = Whitening(1, [], np.empty(0), np.empty((0, 0)), 1.0, 0.0)
    off = lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.n), x), total)
    sums = F.array(*map(F.lit, fitted.sums)).cast("array<bigint>")
    deviation = F.aggregate(
        F.zip_with("x", sums, off), F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d))
    )
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return (
        whiten(vectors, fitted, "vec_id", "x")
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
        )
    )


def document_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of the whole table ``embeddings``."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
