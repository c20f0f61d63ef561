"""Logistic regressions for several groups of rows at once.

Each Newton step is one pass over the rows: every task adds up its part of the
gradient and of the curvature of all groups, which are a few hundred numbers
each, and the driver solves one small system per group.  Groups are few (lane
positions, folds), while their rows may be any number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[object, np.ndarray]


def chances(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of a true label for each row of inputs."""
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -700, 700)))


def _sums(rows: DataFrame, weights: Weights, size: int) -> dict[object, np.ndarray]:
    """For each group, the log-likelihood's gradient and curvature and the log-likelihood itself, in one array."""
    names = list(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), size + size * size + 1))
        for batch in batches:
            group = batch.column(0).to_numpy()
            inputs = batch.column(1).flatten().to_numpy().reshape(-1, size)
            label = batch.column(2).to_numpy()
            for g in np.unique(group):
                x, y = inputs[group == g], label[group == g]
                score = np.clip(x @ weights[names[g]], -700, 700)
                p = 1 / (1 + np.exp(-score))
                total[g, :size] += x.T @ (y - p)
                total[g, size:-1] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
                total[g, -1] += (y * score - np.logaddexp(0, score)).sum()
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "total"])

    total = np.zeros((len(names), size + size * size + 1))
    for row in rows.mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total.flat[row["place"]] = row["total"]
    return dict(zip(names, total))


def fit_logistic(rows: DataFrame, group: str, features: Sequence[Column], label: Column, tolerance: float = 1e-9, max_steps: int = 50) -> Weights:
    """The weights of each group's regression, one for each feature.

    They maximise the log-likelihood of ``label`` (true or false) minus half
    the sum of their squares, which has exactly one optimum; steps end when
    none would move a weight by more than ``tolerance``.  ``features`` include
    the constant, if there is to be one.  Rows must hold no NULL in features or
    label; a NULL group is a group of its own.  ``rows`` are read once for each
    step, so they should be a written table.
    """
    names = [row[0] for row in rows.select(group).distinct().collect()]
    place = F.lit(0)
    for i, name in enumerate(names):
        place = F.when(F.col(group).eqNullSafe(F.lit(name)), i).otherwise(place)
    inputs = F.array(*[f.cast("double") for f in features])
    rows = rows.select(place.cast("int").alias("group"), inputs.alias("inputs"), label.cast("int").cast("double").alias("label"))
    size = len(features)
    best = {name: np.zeros(size) for name in names}
    sums = _sums(rows, best, size) if names else {}
    value = {name: sums[name][-1] for name in names}
    step = {name: _newton_step(sums[name], best[name]) for name in names}
    for _ in range(max_steps):
        moving = [name for name in names if np.abs(step[name]).max() > tolerance]
        if not moving:
            break
        tried = {name: best[name] + step[name] if name in moving else best[name] for name in names}
        sums = _sums(rows, tried, size)
        for name in moving:
            reached = sums[name][-1] - tried[name] @ tried[name] / 2
            if reached >= value[name] - 1e-12 * abs(value[name]):
                best[name], value[name] = tried[name], reached
                step[name] = _newton_step(sums[name], tried[name])
            else:  # too far: the curve is flatter there than it seemed
                step[name] = step[name] / 4
    return best


def _newton_step(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    size = len(weights)
    curvature = sums[size:-1].reshape(size, size) + np.eye(size)
    return np.linalg.solve(curvature, sums[:size] - weights)
