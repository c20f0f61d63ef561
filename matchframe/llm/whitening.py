"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Spark sums up the covariance of all vectors.  That one small matrix is taken
apart by spectral divide and conquer: the polar factor of the matrix less its
mean eigenvalue tells the directions above the mean from those below, which
splits the space in two; each half is split again until single directions are
left.  Polar factors come from the dynamically weighted Halley iteration, which
needs only QR decompositions.  The components are then broadcast to the vectors.

Entries are counted in steps of 1/1024, so that sums of them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024
OFFSET = 100_000
LARGEST = float(1 << 52)
"""Entries beyond this many steps count as so many."""

ROWS_AT_ONCE = 8192
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors, with eigenvalues of 1 and -1."""
    n = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), np.finfo(float).eps
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1 - 1e-15)
        change, x = np.linalg.norm(new - x), new
        if change < 1e-13 * np.sqrt(n):
            break
    return x


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)
    values, vectors = [], []
    parts = [np.eye(len(covariance))]
    while parts:
        basis = parts.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        n, middle = len(part), np.trace(part) / len(part)
        rest = part - middle * np.eye(n)
        if n == 1 or np.linalg.norm(rest) <= 1e-15 * scale * n:  # all eigenvalues alike: any basis will do
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        for nudge in (0, 1e-3, -1e-3, 3e-2, -3e-2, 0.3, -0.3):  # the mean may itself be an eigenvalue
            upper = (polar_factor(rest + nudge * np.linalg.norm(rest) / np.sqrt(n) * np.eye(n)) + np.eye(n)) / 2
            above = round(np.trace(upper))
            if 0 < above < n and np.linalg.norm(upper @ upper - upper) < 1e-10 * n:
                break
        else:
            raise ArithmeticError("the covariance holds values that cannot be told apart")
        # Random vectors, projected twice, span the upper half to rounding.
        start = np.linalg.qr(upper @ np.random.default_rng(n).standard_normal((n, above)))[0]
        first, _ = np.linalg.qr(upper @ start)
        both, _ = np.linalg.qr(np.hstack([first, np.eye(n) - first @ first.T]))
        parts += [basis @ both[:, :above], basis @ both[:, above:n]]
    values, vectors = np.array(values), np.array(vectors).T
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and counted entries of the vectors whose entries are all there and finite, by dimension."""
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            lists = batch.column(1)
            length = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            entries = pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False)
            first = np.cumsum(length) - length
            bad = np.append(0, np.cumsum(~np.isfinite(entries)))
            good = (length > 0) & (bad[first + length] == bad[first])
            for dimension in np.unique(length[good]):
                rows = np.flatnonzero(good & (length == dimension))
                points = entries[first[rows][:, None] + np.arange(dimension)]
                counted = np.floor(np.clip(points * STEPS, -LARGEST, LARGEST)).astype(np.int64) + OFFSET
                yield batch.column(0).take(pa.array(rows)), counted


def _totals(vectors: DataFrame, describe: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For each dimension, the sum of ``describe`` over all its vectors; each task hands on one sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for _, points in _usable(batches):
            found = describe(points)
            if found is not None:
                sums[points.shape[1]] = sums.get(points.shape[1], 0) + found
        for dimension, total in sums.items():
            yield pa.RecordBatch.from_pydict({"dimension": [dimension] * len(total), "place": range(len(total)), "total": total}, pa.schema([("dimension", pa.int32()), ("place", pa.int32()), ("total", pa.int64() if kind == "long" else pa.float64())]))

    rows = vectors.mapInArrow(add, f"dimension int, place int, total {kind}").groupBy("dimension", "place").agg(F.sum("total").alias("total"))
    found = rows.toPandas().sort_values(["dimension", "place"])
    return {int(d): group["total"].to_numpy() for d, group in found.groupby("dimension")}


def _deviations(points: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of (n * x - S)^2 over each vector, exactly; NULL where it takes more than 64 bits."""
    about = ((points - sums / n) ** 2).sum(axis=1) * float(n) ** 2
    if n * float(np.abs(points).max()) < 2**62 and about.max() < 2**62:
        return pa.array(((n * points - sums) ** 2).sum(axis=1))
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(point, sums)) if a < 2**64 else 2**64 for point, a in zip(points, about)]
    return pa.array([value if value < 2**63 else None for value in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every vector on the first ``components`` principal components.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are NULL, empty, or hold a NULL or a value that is not finite
    are left out, and so are those of another dimension than most (ties: the
    smaller one).  Repeated rows count and come back as often as they are
    there.  An empty table gives an empty result.

    One row per vector and component, numbered from 1 by falling variance:
    ``n`` vectors in all; ``deviation``, the squared distance from the mean
    times n squared, in steps of 1/1024 (NULL if it takes more than 64 bits);
    ``whitened``, the coordinate divided by its standard deviation (NULL for a
    component along which the vectors do not differ); ``explained``, the
    component's share of all variance (NULL without any); and
    ``identity_error``, how far the covariance of all whitened coordinates is
    from the identity at most.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    totals = _totals(vectors, lambda points: np.append(len(points), points.sum(axis=0)), "long")
    if not totals:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    dimension = min(totals, key=lambda d: (-totals[d][0], d))
    n, sums = int(totals[dimension][0]), totals[dimension][1:]
    mean = sums / n

    def products(points: np.ndarray) -> np.ndarray | None:
        centred = points - mean if points.shape[1] == dimension else None
        return None if centred is None else (centred.T @ centred).ravel()

    covariance = _totals(vectors, products, "double")[dimension].reshape(dimension, dimension) / n
    values, directions = principal_components(covariance)
    variance = np.trace(covariance)
    count = min(components, dimension)
    differ = values[:count] > 1e-12 * max(variance, 1e-300)
    scaled = directions[:, :count] / np.sqrt(np.where(differ, values[:count], 1))

    def spread(points: np.ndarray) -> np.ndarray | None:
        if points.shape[1] != dimension:
            return None
        white = (points - mean) @ scaled
        return np.append(white.sum(axis=0), (white.T @ white).ravel())

    seen = _totals(vectors, spread, "double")[dimension] / n
    centre, seen = seen[:count], seen[count:].reshape(count, count)
    error = np.abs(seen - np.outer(centre, centre) - np.eye(count))[np.ix_(differ, differ)].max(initial=0)
    explained = values[:count] / variance if variance else np.full(count, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _usable(batches):
            if points.shape[1] != dimension:
                continue
            white = (points - mean) @ scaled
            each = pa.array(np.repeat(np.arange(len(ids)), count))
            absent = np.tile(~differ, len(ids))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))),
                    pa.array(np.full(len(each), n)),
                    _deviations(points, n, sums).take(each),
                    pa.array(white.ravel(), mask=absent),
                    pa.array(np.tile(explained, len(ids)), from_pandas=True),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, WHITENED)
