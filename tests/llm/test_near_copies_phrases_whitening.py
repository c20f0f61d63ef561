"""Near copies and phrases against brute force, whitening against a dense solver, on small made-up tables."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest

from matchframe.llm import minhash_groups
from matchframe.llm.collocations import collocations
from matchframe.llm.minhash_groups import near_copies
from matchframe.llm.whitening import polar_factor, principal_components, whiten

from .tables import ODD_TEXTS, WORDS, documents, prose


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
    return " ".join(words)


def expected_groups(texts, ids):
    """Compare every pair of texts."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append(set(zip(*[words[i:] for i in range(3)])) or ({tuple(words)} if words else set()))
    head = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            old, new = head[b], head[a]
            head = [new if h == old else h for h in head]
    smallest = {h: min(i for i, g in zip(ids, head) if g == h) for h in set(head)}
    return [(i, len(s), smallest[h], i == smallest[h]) for i, s, h in zip(ids, sets, head)]


@pytest.fixture(scope="module")
def copies():
    """Groups of one to sixty texts with a few edits each, and the odd texts."""
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed, size in enumerate([1, 2, 3, 5, 8, 60, 60]):
        text = prose(seed + 10, 20)
        texts += [edited(text, rng, rng.randrange(7)) for _ in range(size)]
    texts += ["one two three", "One two  three", "one two", "three two one"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile", [1000, 16])
def test_near_copies_are_those_of_a_comparison_of_all_pairs(spark, monkeypatch, copies, tile):
    """Also where groups are so large that leaders and tiles come in."""
    monkeypatch.setattr(minhash_groups, "TILE", tile)
    monkeypatch.setattr(minhash_groups, "LEADERS", 3)
    ids = [7 * i + 3 for i in range(len(copies))]
    found = near_copies(documents(spark, copies, ids=ids)).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected_groups(copies, ids))


def test_near_copies_of_repeated_rows_and_rows_without_or_with_shared_ids(spark):
    a, b = prose(1), prose(2)
    rows = documents(spark, [a, a, b, b, a, a], ids=[5, 5, 5, 9, None, 2])
    found = collections.Counter((r.doc_id, r.component_id, r.kept) for r in near_copies(rows).collect())
    assert found == {(5, 2, False): 2, (5, 5, True): 1, (9, 5, False): 1, (None, None, None): 1, (2, 2, True): 1}
    assert near_copies(rows.limit(0)).count() == 0


def expected_phrases(rows, max_words=3, min_count=10, per_language=2000):
    counts, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    longest = collections.Counter()
    for (lang, phrase), a in often.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                longest[lang, phrase[i : i + n]] = max(longest[lang, phrase[i : i + n]], a)
    found = collections.defaultdict(list)
    for (lang, phrase), a in often.items():
        if 100 * longest[lang, phrase] < 50 * a:
            sides = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found[lang].append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, kept in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:per_language], 1)
    }


@pytest.mark.parametrize("max_words, per_language", [(3, 2000), (4, 25)])
def test_phrases_are_those_of_a_plain_count(spark, max_words, per_language):
    rng = random.Random(8)
    some = ["New York", "new york City", "the", "of the", "a b c d", "é à", "x,", "y.\n", "tie", "tie", "z\x0b", "\t"]
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(some) for _ in range(rng.randrange(200))) for _ in range(60))]
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    found = {tuple(r) for r in collocations(documents(spark, texts, langs=langs), max_words, per_language=per_language).collect()}
    assert found == expected_phrases(zip(langs, texts), max_words, per_language=per_language)
    assert len(found) > 40


def test_no_phrases_without_texts(spark):
    assert collocations(documents(spark, [None, "", "one"])).count() == 0
    assert collocations(documents(spark, ["one"]).limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["spread", "flat", "repeated", "equal", "zero", "one"])
def test_principal_components_solve_the_eigenvalue_problem(kind):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    values = {"spread": np.logspace(0, -8, 40), "flat": np.r_[np.ones(3), np.zeros(37)], "repeated": np.repeat([5.0, 2, 2, 1], 10), "equal": np.ones(40), "zero": np.zeros(40), "one": np.ones(40)}[kind]
    matrix = np.array([[3.0]]) if kind == "one" else basis * values @ basis.T
    found, vectors = principal_components(matrix)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * 5)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * 5)


def test_polar_factor_keeps_directions_and_drops_lengths():
    matrix = np.random.default_rng(2).standard_normal((20, 20))
    matrix += matrix.T
    values, vectors = np.linalg.eigh(matrix)
    assert np.allclose(polar_factor(matrix), vectors * np.sign(values) @ vectors.T, atol=1e-12)


VECTORS = "vec_id long, embedding array<float>, n long, component int"


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(6)
    points = (rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 1).astype(np.float32)
    rows = [(i, [float(x) for x in point], 1, 2) for i, point in enumerate(points)]
    odd = [(900, None, 1, 2), (901, [], 1, 2), (902, [None] * 12, 1, 2), (903, [float("nan")] * 12, 1, 2), (904, [float("inf")] * 12, 1, 2), (905, [1.0, 2.0], 1, 2)]
    found = whiten(spark.createDataFrame(rows + odd + rows[:1], VECTORS)).toPandas()
    x = np.floor(1024.0 * np.vstack([points, points[:1]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert dict(zip(found["vec_id"], found["deviation"])) == {i: int(((n * x[i] - sums) ** 2).sum()) for i in range(300)}
    for component in range(1, 9):
        part = found[found["component"] == component].drop_duplicates("vec_id").sort_values("vec_id")
        expected = centred[:300] @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(part["whitened"] * np.sign(part["whitened"].iloc[0]), expected * np.sign(expected[0]), atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / values.sum())


def test_whitening_of_vectors_that_do_not_differ_and_of_very_long_ones(spark):
    rows = [(1, [1.0, 2.0], 1, 2), (2, [1.0, 2.0], 1, 2)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert len(found) == 4 and found["whitened"].isna().all() and found["explained"].isna().all() and (found["deviation"] == 0).all()
    found = whiten(spark.createDataFrame([*rows, (3, [3e38, 0.0], 1, 2)], VECTORS)).toPandas()
    assert found["deviation"].isna().all() and found.loc[found["component"] == 1, "whitened"].notna().all()
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
