"""Language identification that allows for several languages in one text.

Letter sequences of three bytes give each word a likelihood in each language.
Expectation-maximisation finds the shares of the languages that explain a
text's words best.  Another language counts as present only if it raises the
likelihood by more than a penalty that grows with the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.text_arrays import find_words, text_bytes, text_slices

GRAM_BUCKETS = 1 << 16
UNDETERMINED = "und"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the three bytes around each byte, word starts, and the first word of each text."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends = find_words(data, offsets)
    spaced = np.full(len(data) + 2, ord(" "), dtype=np.uint32)
    spaced[1:-1] = data
    before, after = spaced[:-2].copy(), spaced[2:].copy()
    before[starts], after[ends - 1] = ord(" "), ord(" ")
    code = (before << 16 | spaced[1:-1] << 8 | after) * np.uint32(0x9E3779B1)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    letters = np.cumsum(inside[:-1]) > 0
    place = np.cumsum(letters) - letters
    return (code >> np.uint32(16))[letters], place[starts] if len(starts) else starts, np.searchsorted(starts, offsets)


def learn_languages(documents: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-likelihood of each gram bucket in each of them.

    Counts cover every row whose text and ``lang`` are not NULL.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            for language in np.unique(languages):
                own = texts.filter(pa.array(languages == language))
                for row, stop in text_slices(own):
                    counts = np.bincount(_grams(own.slice(row, stop - row))[0], minlength=GRAM_BUCKETS)
                    total[language] = total.get(language, 0) + counts
        for language, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), type=pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["lang", "gram", "n"])

    rows = documents.select("text", F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((GRAM_BUCKETS, len(languages)), smoothing)
    table[counts["gram"], counts["lang"].map({x: i for i, x in enumerate(languages)})] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit_shares(likelihood: np.ndarray, text: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text, and the log-likelihood of its words, using only allowed languages."""
    count = np.diff(np.append(first, len(text)))[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        parts = likelihood * shares[text]
        parts /= np.maximum(parts.sum(axis=1, keepdims=True), 1e-30)
        shares = (np.add.reduceat(parts, first) / count).astype(np.float32)
    fit = np.log(np.maximum((likelihood * shares[text]).sum(axis=1), 1e-30))
    return shares, np.add.reduceat(fit, first)


def language_shares(column: pa.Array, table: np.ndarray, steps: int = 8, penalty: float = 3.0) -> np.ndarray:
    """The share of each language in each text; all zero for a text without words.

    Languages join a text's set in the order of their shares in the fit with
    all of them, as long as each gains ``penalty`` times the logarithm of the
    number of words in log-likelihood.
    """
    result = np.zeros((len(column), table.shape[1]), dtype=np.float32)
    for row, stop in text_slices(column):
        grams, starts, first = _grams(column.slice(row, stop - row))
        some = np.flatnonzero(np.diff(first))
        if not len(some):
            continue
        likelihood = np.add.reduceat(table[grams], starts)
        likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)) + np.float32(1e-6)
        words = np.diff(first)[some]
        text, begin = np.repeat(np.arange(len(some)), words), first[some]
        shares, _ = _fit_shares(likelihood, text, begin, np.ones((len(some), table.shape[1]), dtype=np.float32), steps)
        order = np.argsort(-shares, axis=1, kind="stable")
        chosen = np.zeros_like(shares)
        open_texts = np.arange(len(some))
        last = np.full(len(some), -np.inf)
        for size in range(1, table.shape[1] + 1):
            mask = np.zeros((len(open_texts), table.shape[1]), dtype=np.float32)
            np.put_along_axis(mask, order[open_texts, :size], 1, axis=1)
            own = np.isin(text, open_texts) if len(open_texts) < len(some) else slice(None)
            counts = words[open_texts]
            fitted, fit = _fit_shares(likelihood[own], np.repeat(np.arange(len(open_texts)), counts), np.cumsum(counts) - counts, mask, steps if size > 1 else 1)
            better = fit > last[open_texts] + penalty * np.log(counts + 1)
            chosen[open_texts[better]] = fitted[better]
            last[open_texts] = fit
            open_texts = open_texts[better]
            if not len(open_texts):
                break
        result[row + some] = chosen
    return result


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The main language of each document: doc_id, lang_pred, score, languages.

    Learns from ``text`` and ``lang`` of ``labelled``; predictions look at the
    text alone.  ``score`` is the main language's share of the words and
    ``languages`` lists all languages found, the largest share first.  A text
    that is NULL or has no letter, and any text if nothing was learned, gets
    ``und``, score 0 and an empty list.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        names, table = shared.value
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            shares = language_shares(texts, table) if names else np.zeros((len(texts), 1))
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            known = letters & (shares.max(axis=1) > 0)
            order = np.argsort(-shares, axis=1, kind="stable")
            main = [names[o] if k else UNDETERMINED for o, k in zip(order[:, 0], known)]
            found = [[names[i] for i in o if s[i] > 0] if k else [] for o, s, k in zip(order, shares, known)]
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(main, pa.string()), pa.array(score), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "lang_pred", "score", "languages"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, languages array<string>")
