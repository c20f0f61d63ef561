"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The part a document belongs to, from 0: the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 20_000) -> pd.DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents for each of the labels 0 and 1.

    Documents are chosen by a hash of their id.  NULL labels, NULL texts and
    texts over ``max_chars`` are left out, which bounds the sample's memory.
    """
    classes = [labels.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    picked = classes[0].union(classes[1])
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "label").toPandas()


class Logistic:
    """Logistic regression by Newton steps on standardised features."""

    def __init__(self, features: np.ndarray, label: np.ndarray, penalty: float = 1.0, steps: int = 40):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        self.weights = np.zeros(features.shape[1] + 1)
        x = self._inputs(features)
        for _ in range(steps):
            p = self.predict(features)
            curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, x.T @ (label - p) - penalty * self.weights)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.c_[(features - self.mean) / self.scale, np.ones(len(features))]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(features) @ self.weights, -30, 30)))
