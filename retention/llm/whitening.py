"""Whitened leading components of embeddings, found by slicing the spectrum of their covariance.

Vectors are rounded to 256ths, and each distinct one counts once in the fit.
Spark sums the covariance; its leading eigenvalues are then found one by one.
The signs of the pivots of an LDL' factorization of the covariance, shifted by
s, tell how many eigenvalues lie above s. Such counts cut out an interval that
holds the k-th eigenvalue and no other; Rayleigh quotient iteration converges
in it within a few steps, and the interval's counts certify that k is right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.sources.scratch import stage

STEPS_PER_UNIT = 256
#: Eigenvalues below this share of the largest possible one are rounding errors of zero.
ROUNDING = 1e-12
_PANEL = 32
_LARGEST_FACTOR = 1e5


def _positive_pivots(matrix: np.ndarray, cautious: bool) -> int | None:
    """Positive pivots of the LDL' factorization of ``matrix``, which is overwritten; None if it is unstable and ``cautious``."""
    positive, smallest = 0, np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    for start in range(0, len(matrix), _PANEL):
        panel = matrix[start:, start : start + _PANEL]
        width = panel.shape[1]
        pivots = np.empty(width)
        for k in range(width):
            below = panel[k + 1 :, k].copy()
            pivots[k] = panel[k, k] if abs(panel[k, k]) > smallest else -smallest
            positive += pivots[k] > 0
            factors = below / pivots[k]
            if cautious and len(factors) and np.abs(factors).max() > _LARGEST_FACTOR:
                return None
            panel[k + 1 :, k + 1 :] -= np.outer(factors, below[: width - k - 1])
            panel[k + 1 :, k] = factors
        rest = panel[width:]
        matrix[start + width :, start + width :] -= (rest * pivots) @ rest.T
    return positive


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    The count doesn't depend on the order of the dimensions, so an unstable
    factorization is repeated in another order.
    """
    shifted, order = matrix - shift * np.eye(len(matrix)), np.random.default_rng(0)
    for attempt in range(8):
        places = order.permutation(len(matrix)) if attempt else np.arange(len(matrix))
        count = _positive_pivots(shifted[np.ix_(places, places)], cautious=attempt < 7)
        if count is not None:
            break
    return count


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, float, np.ndarray]:
    """An eigenvalue near ``shift``, how far off it may be, and its unit vector, at right angles to the vectors ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    best, worse = (np.inf, shift, vector), 0
    for step in range(60):
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        residual = np.linalg.norm(matrix @ vector - quotient * vector)
        best, worse = ((residual, quotient, vector), 0) if residual < best[0] else (best, worse + 1)
        if residual < 1e-16 * scale or worse == 3:
            break
        shift = quotient if step > 2 else shift
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 1e-15 * scale) * np.eye(len(matrix)), vector)
    return best[1], best[0], best[2]


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, at most ``most`` and none that is zero, falling, and their unit vectors as rows."""
    values, vectors = [], np.zeros((0, len(covariance)))
    scale = np.abs(covariance).sum(1).max(initial=0)
    if not scale > 0:
        return np.array(values), vectors
    tolerance = ROUNDING * scale
    above = {1.01 * scale: 0, tolerance: eigenvalues_above(covariance, tolerance)}
    for k in range(1, min(most, above[tolerance]) + 1):
        while True:
            low = max(shift for shift, count in above.items() if count >= k)
            high = min(shift for shift, count in above.items() if count < k and shift > low)
            middle, equal = (low + high) / 2, high - low <= tolerance
            if equal or (above[low], above[high]) == (k, k - 1):
                value, error, vector = _rayleigh(covariance, middle, vectors, scale)
                if equal or low < value - error and value + error < high:
                    break
            above[middle] = eigenvalues_above(covariance, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """What is fitted on the distinct vectors of one length."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.array([total / self.n for total in self.sums])

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions.T

    def deviations(self, rows: np.ndarray) -> list[Decimal | None]:
        """Sum of (n x - S)^2 of each row, exact; None beyond 38 digits."""
        largest = self.n * max(abs(int(rows.max())), abs(int(rows.min()))) + max(map(abs, self.sums))
        kind = np.int64 if largest**2 * rows.shape[1] < 2**63 else object
        exact = ((rows.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(1).tolist()
        return [Decimal(value) if value < 10**38 else None for value in exact]


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length but 0."""
    sizes = np.asarray(vectors.value_lengths())
    flat, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        places = np.flatnonzero(sizes == size)
        yield places, flat[starts[places][:, None] + np.arange(size)]


def _sums(fit: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """(number of vectors, exact sum of each dimension) by length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in _by_length(batch["x"]):
                size = rows.shape[1]
                columns = [np.full(size, size), np.arange(size), np.full(size, len(places)), (rows >> 32).sum(0), (rows & 0xFFFFFFFF).sum(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["size", "place", "n", "high", "low"])

    exact = F.sum(F.col("high").cast("decimal(28,0)")) * F.lit(2**32).cast("decimal(10,0)") + F.sum(F.col("low").cast("decimal(28,0)"))
    parts = fit.mapInArrow(partial, "size long, place long, n long, high long, low long")
    found: dict[int, tuple[int, list[int]]] = {}
    for size, _, n, total in parts.groupBy("size", "place").agg(F.sum("n"), exact).orderBy("size", "place").collect():
        found.setdefault(size, (n, []))[1].append(int(total))
    return found


def _covariances(fit: DataFrame, fitted: dict[int, Whitening], rows_of: Callable[[Whitening, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance by length of what ``rows_of`` makes of the vectors, which must be centred."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in _by_length(batch["x"]):
                centred = rows_of(fitted[rows.shape[1]], rows)
                products[rows.shape[1]] = products.get(rows.shape[1], 0) + centred.T @ centred
        for size, product in products.items():
            columns = [pa.array([size] * len(product), pa.int64()), pa.array(np.arange(len(product))), pa.array(product.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "place", "products"])

    def total(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(products=[np.stack(frame["products"].to_numpy()).sum(0)])

    schema = "size long, place long, products array<double>"
    found: dict[int, list[list[float]]] = {}
    for size, _, products in fit.mapInArrow(partial, schema).groupBy("size", "place").applyInPandas(total, schema).orderBy("size", "place").collect():
        found.setdefault(size, []).append(products)
    return {size: np.array(rows) / fitted[size].n for size, rows in found.items()}


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """One row per usable vector and leading component: id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Each entry c counts as floor(256 c). ``n`` is the number of distinct vectors
    x, S their sum, and ``deviation`` the exact sum of (n x - S)^2 over the
    dimensions (null beyond 38 digits). ``whitened`` is the vector's centred
    projection in units of the component's deviation, ``explained`` the
    component's share of the whole variance, and ``identity_error`` the largest
    entry by which the covariance of the whitened distinct vectors differs from
    the identity.

    Vectors that are null or empty or hold null or non-finite entries are left
    out; repeated rows and null ids are kept. Vectors of different lengths are
    fitted apart. Directions without variance have no component, so one distinct
    vector alone gives no row. The driver holds one covariance per length, whose
    size depends on the number of dimensions only.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(numbers, lambda c: F.floor(c * STEPS_PER_UNIT)).alias("x"))
    fit = stage(rows.select("x").distinct(), "distinct-vectors")
    fitted = {size: Whitening(n, sums, np.zeros((0, size)), np.zeros(0)) for size, (n, sums) in _sums(fit).items()}
    for size, covariance in _covariances(fit, fitted, Whitening.centred).items():
        values, directions = leading_components(covariance, components)
        fitted[size].directions = directions / np.sqrt(values)[:, None]
        fitted[size].explained = values / np.trace(covariance)
    for size, covariance in _covariances(fit, fitted, Whitening.whitened).items():
        fitted[size].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _by_length(batch["x"]):
                model = fitted[x.shape[1]]
                count = len(model.explained)
                columns = [
                    batch["id"].take(pa.array(np.repeat(places, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(places))),
                    pa.array(np.full(len(places) * count, model.n)),
                    pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(places)), count))),
                    pa.array(model.whitened(x).ravel()),
                    pa.array(np.tile(model.explained, len(places))),
                    pa.array(np.full(len(places) * count, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = vectors.schema[id_col].dataType.simpleString()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(output, f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
