"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is never summed up first. Every partition keeps eigenvalues and
eigenvectors of the scatter of the vectors it has seen, and a new vector changes them by
a centred rank-one update: its secular equation gives the new eigenvalues, and entries
that change nothing are deflated. Such spectra are combined in a tree, one eigenvector
of the other after the other. What rounding has left is removed at the end: all vectors
are projected on the combined eigenvectors, and the eigenvectors of the small matrix of
their products (Rayleigh-Ritz) turn these into the final ones.

Only matrices of the size of a vector squared reach one task or the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import new_work_dir, read_table

SCALE = 256
COMPONENTS = 4
# Spectra that one task combines.
FAN_IN = 16
BISECTIONS = 44
# Variances below this share of the total count as none.
NO_VARIANCE = 1e-12

SPECTRUM = "part long, rows long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def _join_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn eigenvectors of equal eigenvalues so that only one of them has a part in the change."""
    breaks = np.flatnonzero(np.diff(values) > least) + 1
    if len(breaks) == len(values) - 1:
        return
    for part in np.split(np.arange(len(values)), breaks):
        mirror = z[part].copy()
        length = np.linalg.norm(mirror)
        if len(part) > 1 and length > 0:
            mirror[0] += np.copysign(length, mirror[0])
            mirror /= np.linalg.norm(mirror)
            vectors[:, part] -= 2 * np.outer(vectors[:, part] @ mirror, mirror)
            z[part] -= 2 * mirror * (mirror @ z[part])


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of A + change * change', from those of A."""
    z = change @ vectors
    norm = z @ z
    if norm == 0:
        return values, vectors
    least = 8 * np.finfo(float).eps * max(values[-1], norm)
    vectors = vectors.copy()
    _join_equal(values, vectors, z, least)
    active = np.abs(z) * np.sqrt(norm) > least
    poles, weights = values[active], z[active] ** 2
    # Each root lies between its pole and the next one and is measured from the nearer.
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    beyond = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0
    from_upper = beyond.copy()
    from_upper[-1] = False
    origin = np.where(from_upper, upper, poles)
    low = np.where(from_upper, -half, np.where(beyond, half, 0.0))
    high = np.where(from_upper, 0.0, np.where(beyond, 2 * half, half))
    distance = poles - origin[:, None]
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        left = (1 / (distance - middle[:, None])) @ weights < -1
        low, high = np.where(left, middle, low), np.where(left, high, middle)
    root = (low + high) / 2
    distance -= root[:, None]
    # The change that has exactly these roots keeps the new eigenvectors orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1.0)
    exact = np.sqrt(np.abs(np.prod(distance / apart, axis=0)))
    turn = (np.copysign(exact, z[active]) / distance).T
    values = values.copy()
    values[active] = origin + root
    vectors[:, active] = vectors[:, active] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums, and the scatter around the mean of a set of whole-number vectors."""

    def __init__(self, size: int) -> None:
        self.rows, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        if self.rows:
            away = vector - self.sums / self.rows
            self._change(away * np.sqrt(self.rows / (self.rows + 1)))
        self.rows += 1
        self.sums += vector

    def merge(self, other: Spectrum) -> None:
        if self.rows and other.rows:
            away = other.sums / other.rows - self.sums / self.rows
            self._change(away * np.sqrt(self.rows * other.rows / (self.rows + other.rows)))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._change(np.sqrt(value) * vector)
        self.rows += other.rows
        self.sums += other.sums

    def _change(self, change: np.ndarray) -> None:
        self.values, self.vectors = add_rank_one(self.values, self.vectors, change)

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame([[part, self.rows, self.sums, self.values, self.vectors.ravel()]], columns=["part", "rows", "sums", "eigenvalues", "eigenvectors"])

    @classmethod
    def of(cls, row) -> Spectrum:
        result = cls(len(row.sums))
        result.rows, result.sums = int(row.rows), np.array(row.sums, np.int64)
        result.values, result.vectors = np.array(row.eigenvalues), np.array(row.eigenvectors).reshape(len(row.sums), -1)
        return result


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Entries times the scale, rounded down; null if the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _as_matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _combined(fit: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all vectors: one per partition, then combined in a tree."""

    def absorb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = Spectrum(size), 0
        for batch in batches:
            for vector in _as_matrix(batch.column("x"), size):
                spectrum.add(vector)
            part = batch.column("part")[0].as_py() if len(batch) else part
        if spectrum.rows:
            yield pa.RecordBatch.from_pandas(spectrum.row(part), preserve_index=False)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(Spectrum.of, rows.sort_values("part").itertuples())
        for other in others:
            first.merge(other)
        return first.row(int(rows["part"].min()) // FAN_IN)

    spectra = fit.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(absorb, SPECTRUM).checkpoint()
    last = spectra.agg(F.max("part")).first()[0]
    if last is None:
        return None
    while last > 0:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("together")).applyInPandas(combine, SPECTRUM).checkpoint()
        last //= FAN_IN
    return Spectrum.of(spectra.first())


def _products(fit: DataFrame, size: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of their centred coordinates in a basis."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            projected = (_as_matrix(batch.column("x"), size) - mean) @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = fit.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    cells = sums.toPandas().sort_values("place")
    return cells["value"].to_numpy().reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """What `whiten` needs: the fitted rows' number and sums, and the components by falling variance.

    `components` has one column per component, `variances` and `explained` (share of the
    total variance) one entry each. `identity_error` is the largest difference between
    the covariance of the whitened fitted vectors and the identity matrix.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def usable(self) -> np.ndarray:
        return self.explained > NO_VARIANCE


def _whitener(model: Whitening) -> Callable[[Column], Column]:
    """Whitened coordinates of whole-number vectors; null for components without variance."""
    mean, size = model.sums / model.rows, len(model.sums)
    weights = model.components / np.sqrt(np.where(model.usable, model.variances, np.nan))

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        values = (_as_matrix(vectors, size) - mean) @ weights
        places = np.arange(0, values.size + 1, weights.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(places, pa.array(values.ravel(), from_pandas=True))

    return whitened


def _deviation(model: Whitening) -> Callable[[Column], Column]:
    """Exact sum of (rows * x - sums)^2 over the entries; null if it exceeds 64 bits."""
    rows, sums = model.rows, model.sums

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        matrix = _as_matrix(vectors, len(sums))
        largest = rows * max(abs(int(matrix.max(initial=0))), abs(int(matrix.min(initial=0)))) + max(map(abs, sums.tolist()), default=0)
        if len(sums) * largest**2 < 2**63:
            return pa.array(((rows * matrix - sums) ** 2).sum(axis=1))
        exact = [sum((rows * x - s) ** 2 for x, s in zip(vector, sums.tolist())) for vector in matrix.tolist()]
        return pa.array([e if e < 2**63 else None for e in exact], pa.int64())

    return deviation


def _padded(x: Column, size: int) -> Column:
    return F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(x)))


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening | None:
    """Fit on every distinct vector once; None if there is no usable vector."""
    spark = embeddings.sparkSession
    whole = embeddings.select(whole_numbers(F.col("embedding"), scale).alias("x")).where("x is not null")
    size = whole.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    path = new_work_dir(spark, "whitening")
    whole.select(_padded(F.col("x"), size).alias("x")).distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    rough = _combined(fit, size)
    mean = rough.sums / rough.rows
    # Rayleigh-Ritz: the best eigenvectors within the span of the rough ones.
    basis = np.linalg.qr(rough.vectors)[0]
    variances, turn = np.linalg.eigh(_products(fit, size, mean, basis) / rough.rows)
    best = np.argsort(-variances, kind="stable")[:components]
    vectors = basis @ turn[:, best]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(best))])
    total = variances.sum()
    shares = variances[best] / total if total > 0 else np.zeros(len(best))
    model = Whitening(rough.rows, rough.sums, vectors, variances[best], shares)
    return Whitening(*(getattr(model, f) for f in ("rows", "sums", "components", "variances", "explained")), _identity_error(fit, model))


def _identity_error(fit: DataFrame, model: Whitening) -> float | None:
    usable = np.flatnonzero(model.usable).tolist()
    if not usable:
        return None
    entries = [F.abs(F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) - float(i == j)) for i in usable for j in usable if i <= j]
    return fit.select(_whitener(model)(F.col("x")).alias("w")).agg(F.array_max(F.array(*entries))).first()[0]


def whiten(embeddings: DataFrame, model: Whitening, scale: int = SCALE) -> DataFrame:
    """`embeddings` plus whitened (array<double>) and deviation (long), which replace columns of these names.

    Rows whose vector is null or holds null or non-finite entries are left out. Vectors
    shorter than the longest one fitted count as filled up with zeros, so an empty vector
    is the zero vector. Repeated vectors get equal results.
    """
    kept = [c for c in embeddings.columns if c not in ("whitened", "deviation")]
    size = len(model.sums)
    whole = embeddings.select(F.struct(*kept).alias("row"), whole_numbers(F.col("embedding"), scale).alias("x")).where("x is not null")
    padded = whole.select("row", _padded(F.col("x"), size).alias("x"))
    return padded.select("row.*", _whitener(model)(F.col("x")).alias("whitened"), _deviation(model)(F.col("x")).alias("deviation"))


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row per vector and component, with figures on the fit."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(embeddings)
    if model is None:
        return spark.createDataFrame([], RESULT)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    rows = whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
