"""Toxicity by compression: does toxic or ordinary text explain a window better?

Two zstandard dictionaries share what is frequent in ordinary text.  The toxic
one also holds the words that toxic documents use far more than others.  Each
window of a text is compressed with both; where the toxic dictionary saves
bytes, the window holds such words or forms of them.  A logistic curve over a
document's savings, fitted on labelled documents that the dictionaries did not
see, turns them into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from matchframe.llm.labelled_sample import Logistic, labelled_sample

WINDOW = re.compile(rb"[\s\S]{1,96}(?:\s|$)|[\s\S]{1,96}")
COMMON_BYTES = 8192
TOXIC_BYTES = 8192
WINDOWS_AT_ONCE = 20_000


def windows(text: str | None) -> list[bytes]:
    """A text in lower case, cut at white space into windows of up to 97 bytes."""
    return WINDOW.findall(b" " + text.lower().encode("utf-8", "replace")) if text else []


def _uses(texts: Iterable[str]) -> Counter:
    """How many different words each word follows: copies of a passage count once."""
    seen = set()
    for text in texts:
        words = text.lower().encode("utf-8", "replace").split()
        seen.update(zip([b"", *words], words))
    return Counter(word for _, word in seen)


def telling_words(toxic: list[str], ordinary: list[str], min_share: float = 0.03, min_ratio: float = 8.0) -> list[bytes]:
    """Words of toxic texts that are rare elsewhere, the most telling last."""
    a, b = _uses(toxic), _uses(ordinary)

    def lead(word: bytes) -> float:
        together = (a[word] + b[word]) / (len(toxic) + len(ordinary))
        return (a[word] / len(toxic) - b[word] / len(ordinary)) / (together or 1) ** 0.5

    often = [w for w in a if a[w] >= max(2, min_share * len(toxic)) and a[w] / len(toxic) >= min_ratio * b[w] / len(ordinary)]
    return sorted(often, key=lambda w: (lead(w), w))


class ToxicityModel:
    """Fitted dictionaries and curve; compressors are made where they are used."""

    def __init__(self, sample: pd.DataFrame):
        toxic, ordinary = ([str(t) for t in sample["text"][sample["label"] == value]] for value in (1, 0))
        self.share, self.curve = len(toxic) / max(len(sample), 1), None
        if len(toxic) < 4 or len(ordinary) < 4:
            return
        seen_toxic, seen_ordinary = toxic[: len(toxic) * 2 // 3], ordinary[: len(ordinary) * 2 // 3]
        cut = [w for text in seen_ordinary for w in windows(text)]
        cut = cut[:: max(1, len(cut) // 20_000)]
        try:
            self.common = zstandard.train_dictionary(COMMON_BYTES, cut).as_bytes()
        except zstandard.ZstdError:  # too little text to choose from: take all of it
            self.common = b"".join(cut)[-COMMON_BYTES:]
        self.toxic = (b" " + b" ".join(telling_words(seen_toxic, seen_ordinary)) + b" ")[-TOXIC_BYTES:]
        held = toxic[len(seen_toxic) :] + ordinary[len(seen_ordinary) :]
        label = np.r_[np.ones(len(toxic) - len(seen_toxic)), np.zeros(len(ordinary) - len(seen_ordinary))]
        self.curve = Logistic(np.array([self.features(text) for text in held]), label)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=14, hash_log=14, search_log=4, min_match=4, target_length=32, strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        made = []
        for content in (self.common, self.toxic + self.common):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return made

    def savings(self, cut: list[bytes]) -> np.ndarray:
        """Bytes by which the toxic dictionary beats the common one, for each window."""
        found = [np.zeros(0)]
        for at in range(0, len(cut), WINDOWS_AT_ONCE):
            part = cut[at : at + WINDOWS_AT_ONCE]
            common, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(part)), dtype=np.int64, count=len(part)) for c in self.compressors)
            found.append(common - toxic)
        return np.concatenate(found)

    def features(self, text: str | None) -> list[float]:
        saved = np.sort(self.savings(windows(text)))[::-1]
        if not len(saved):
            return [0.0] * 9
        return [*np.pad(saved[:3], (0, 3 - len(saved[:3]))), saved.mean(), np.log(len(saved)), *((saved >= level).mean() for level in (3, 4, 5, 6))]

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        if self.curve is None:
            return np.full(len(list(texts)), self.share)
        return self.curve.predict(np.array([self.features(text) for text in texts]).reshape(-1, 9))


def toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> DataFrame:
    """The probability that each document is toxic: doc_id, score.

    Learns from the ``toxic`` column (0 or 1) of up to ``per_class`` rows of
    ``labels`` for each value.  Scores look at the whole text and at nothing
    else; a NULL or empty text gets the score of one without any findings.
    With fewer than four documents of either kind, every score is the share
    of toxic ones.
    """
    model = ToxicityModel(labelled_sample(documents, labels, "toxic", per_class))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch["text"])})

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
