"""Text quality from pooled word vectors and a small network.

Random indexing gives every word a fixed sparse vector by its hash.  A word's
context vector is the sum of its neighbours' over the whole corpus, so words
in like surroundings have like vectors.  A document is the mean of its words'
context vectors, their spread, and how often neighbours are the same word.  A
network of two layers, fitted on labelled documents, turns that into a
probability, with a temperature that is set on documents it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.labelled_sample import labelled_sample
from matchframe.llm.text_arrays import PIECES, hash_words, text_bytes, text_slices

WORD_BUCKETS = 1 << 14
SIZE = 32


def _words(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of the texts: its rows, word hashes, first word of each text, and whether a word follows in the same text."""
    for row, stop in text_slices(column):
        words = hash_words(*text_bytes(column.slice(row, stop - row)), classes=PIECES, lower=False)
        follows = np.ones(len(words.hashes), dtype=bool)
        follows[words.first[1:][words.first[1:] > 0] - 1] = False
        yield slice(row, stop), words.hashes, words.first, follows


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)


def context_vectors(documents: DataFrame) -> np.ndarray:
    """Context vectors of all word buckets, each of length 1, from every text."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_BUCKETS * SIZE)
        for batch in batches:
            for _, hashes, _, follows in _words(batch.column(0)):
                at = np.flatnonzero(follows)
                for word, neighbour in ((at, at + 1), (at + 1, at)):
                    row, other = _bucket(hashes[word]) * SIZE, hashes[neighbour]
                    for shift in (20, 40):  # two entries of the fixed vector, each +1 or -1
                        bits = (other >> np.uint64(shift)).astype(np.int64)
                        total += np.bincount(row + bits % SIZE, weights=(bits >> 10) % 2 * 2 - 1, minlength=len(total))
        table = total.reshape(WORD_BUCKETS, SIZE).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(np.ascontiguousarray(c)) for c in table[used].T)], names=["word", *(f"v{i}" for i in range(SIZE))])

    parts = documents.select("text").mapInArrow(sums, "word int, " + ", ".join(f"v{i} long" for i in range(SIZE)))
    found = parts.groupBy("word").agg(*[F.sum(f"v{i}").alias(f"v{i}") for i in range(SIZE)]).toPandas()
    vectors = np.zeros((WORD_BUCKETS, SIZE), dtype=np.float32)
    vectors[found["word"]] = found.drop(columns="word").to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text; all zero for one without words."""
    out = np.zeros((len(column), 2 * SIZE + 1), dtype=np.float32)
    for rows, hashes, first, follows in _words(column):
        if not len(hashes):
            continue
        some = np.flatnonzero(np.diff(first))
        count = np.diff(first)[some][:, None]
        values = vectors[_bucket(hashes)]
        same = np.append(hashes[1:] == hashes[:-1], False) & follows
        mean = np.add.reduceat(values, first[some]) / count
        spread = np.sqrt(np.maximum(np.add.reduceat(values**2, first[some]) / count - mean**2, 0))
        out[rows.start + some] = np.c_[mean, spread, np.add.reduceat(same.astype(np.float32), first[some])[:, None] / count]
    return out


class Network:
    """Two layers, fitted by Adam on all rows but the last fifth, which sets the temperature."""

    def __init__(self, features: np.ndarray, label: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3):
        random = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.layers = [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        fit = max(1, len(features) * 4 // 5)
        first, second = ([np.zeros_like(x) for x in self.layers] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = random.permutation(fit)
            for at in range(0, fit, 128):
                step += 1
                rows = order[at : at + 128]
                for i, slope in enumerate(self._slopes(features[rows], label[rows])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    self.layers[i] = self.layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if fit < len(features):
            held = label[fit:]
            loss = lambda t: np.logaddexp(0, -(2 * held - 1) * self._logit(features[fit:])[1] / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def _logit(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh((features - self.mean) / self.scale @ self.layers[0] + self.layers[1])
        return inner, inner @ self.layers[2] + self.layers[3]

    def _slopes(self, features: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        inner, logit = self._logit(features)
        off = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(label)
        back = off[:, None] * self.layers[2] * (1 - inner**2)
        x = (features - self.mean) / self.scale
        return [x.T @ back + 1e-4 * self.layers[0], back.sum(axis=0), inner.T @ off + 1e-4 * self.layers[2], off.sum(keepdims=True)]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logit(features)[1] / self.temperature, -30, 30)))


def quality(documents: DataFrame, labels: DataFrame, per_class: int = 6000) -> DataFrame:
    """The probability that each document is of good quality: doc_id, score.

    Word vectors come from every text of ``documents``.  The network learns
    from the ``quality`` column (0 or 1) of up to ``per_class`` rows of
    ``labels`` for each value; with one value only, every score is that value,
    and with none it is 0.5.  A NULL or empty text is scored as one without words.
    """
    vectors = context_vectors(documents)
    sample = labelled_sample(documents, labels, "quality", per_class)
    label = sample["label"].to_numpy(dtype=float)
    network = Network(pool(pa.array(sample["text"], type=pa.string()), vectors), label) if len(set(label)) == 2 else None
    share = label.mean() if len(label) else 0.5
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.predict(pool(batch.column(1), shared.value)) if network else np.full(len(batch), share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores.astype(float))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
