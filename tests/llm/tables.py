"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, owner long, score double"
"""The columns of ``documents``, and some whose names the operators use themselves."""

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pearl quarry river stone tundra umber valley willow yarrow zephyr".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "en"]) for _ in range(words)).capitalize() + "."


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(sentence(rng, rng.randint(6, 12)) for _ in range(sentences))


def documents(spark, texts, langs=None, sources=None, ids=None):
    rows = [
        (ids[i] if ids else i, text, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(text or ""), 1, 2, 3.0)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [None, "", " \t\n ", "one", "!!! ???", "Tie tie tie tie tie tie tie.", "Tie tie tie tie tie tie tie.", prose(1, 3000), "\x1e a. b\x1e c. d"]
"""NULL, empty, blank, one word, no letters, repeats, a very long text, and a control character."""
