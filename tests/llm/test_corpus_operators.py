"""The corpus operators against brute force, exact expectations and held-out labels, on small made-up tables."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.decontamination import find_leaks, smallest_distance
from matchframe.llm.labelled_sample import fold
from matchframe.llm.languages import identify_languages
from matchframe.llm.licences import find_licences
from matchframe.llm.line_chunks import remove_repeated_lines
from matchframe.llm.mixing import mix_sources
from matchframe.llm.nearest_vectors import nearest_vectors
from matchframe.llm.quality import quality
from matchframe.llm.similar_documents import similar_groups
from matchframe.llm.token_files import count_document_tokens
from matchframe.llm.toxicity import toxicity
from matchframe.llm.work_tables import WorkTables

from .tables import ODD_TEXTS, documents, prose, sentence


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS, langs=["en", None, "en", "en", "en", "en", "en", "en", "en"], sources=[None, "a", "a", "b", "b", None, "a", "b", "b"])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def expected_targets(sizes, weights, share, cap):
    """Fill sources up one after the other, as the rule is told."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (budget - sum(full.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if weight[s] * level > cap * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= {s: cap * sizes[s] for s in over}


def test_mix_meets_the_target_of_every_source(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "a", "a", "b", "c", "d", None]) for _ in range(400)]
    rows = documents(spark, [sentence(rng, int(rng.paretovariate(1.1) * 5) % 900 + 1) for _ in sources], sources=sources)
    found = mix_sources(rows).toPandas()
    found["source"] = found["source"].astype(object).where(found["source"].notna(), None)
    sizes = {s: int(found.loc[[x == s for x in found["source"]], "size"].sum()) for s in set(sources)}
    targets = expected_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, target in targets.items():
        own = found[[x == source for x in found["source"]]]
        assert np.allclose(own["target"], target)
        assert (own["source_size"] == sizes[source]).all()
        assert abs(own["taken"].sum() - target) <= max(0.01 * target, 5)
    assert (found["taken"] == found["copies"] * found["size"]).all() and found["copies"].between(0, 2).all()
    again = mix_sources(rows.repartition(5)).toPandas()
    assert dict(zip(found["doc_id"], found["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_repeated_passage_stays_once_and_the_rest_is_untouched(spark):
    passage = prose(100, 14)
    texts = [f"{prose(i, 4)} {passage} {prose(i + 50, 4)}" for i in range(5)] + [prose(70), "All rights reserved.\n", "All rights reserved.\n"]
    found = {r["doc_id"]: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and [found[i]["text"] for i in (5, 6, 7)] == texts[5:]
    for i in range(1, 5):
        assert len(found[i]["text"]) < len(texts[i]) - len(passage) // 2
        assert found[i]["text"].startswith(prose(i, 3)) and found[i]["text"].endswith(prose(i + 50, 4).split(". ", 1)[1])
        assert found[i]["lines_removed"] > 0


def test_passages_of_many_sentences_are_caught_and_short_phrases_stay(spark):
    passages = [prose(2000 + i, 7) for i in range(60)]
    texts = [f"{prose(2 * i + c, 3)} {p} {prose(500 + 2 * i + c, 3)}" for i, p in enumerate(passages) for c in (0, 1)]
    phrases = [f"{prose(900 + i, 3)} Oh. Yes. No. {prose(950 + i, 3)}" for i in range(5)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts + phrases)).collect()}
    assert sum(p in found[2 * i + 1] for i, p in enumerate(passages)) <= 3
    assert all(p in found[2 * i] for i, p in enumerate(passages))
    assert [found[len(texts) + i] for i in range(5)] == phrases


def test_lists_within_sentences_stay_whole(spark):
    cities = "New York, Los Angeles, Chicago, Houston, Phoenix, Philadelphia, "
    texts = [f"{prose(800, 2)} The tour visits {cities}and then ends.", f"{prose(801, 2)} Rain is expected in {cities}and along the whole coast."]
    assert [r["text"] for r in remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_rows_that_share_an_id_lose_only_what_repeats(spark):
    passage = prose(810, 10)
    texts = [f"{prose(811, 5)} {passage}", f"{prose(812, 5)} {passage}", prose(813, 15)]
    found = {r["text"] for r in remove_repeated_lines(documents(spark, texts, ids=[1, 7, 7])).collect()}
    assert {texts[0], texts[2]} < found and min(map(len, found)) < len(texts[1]) - len(passage) // 2


def share_left(spark, passages):
    """The share of five-word sequences that stay in the second of two documents holding the same passage."""
    texts = [f"{prose(3000 + 2 * i + c, 3)}\n{p}\n{prose(4000 + 2 * i + c, 3)}" for i, p in enumerate(passages) for c in (0, 1)]
    found = {r["doc_id"]: " ".join(r["text"].split()) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(0, len(texts), 2)] == [" ".join(t.split()) for t in texts[::2]]
    left = [" ".join(words[i : i + 5]) in found[2 * n + 1] for n, words in enumerate(p.split() for p in passages) for i in range(len(words) - 4)]
    return sum(left) / len(left)


@pytest.mark.parametrize("blank", ["\n\n", "\r\n\r\n", "\n \t\n\n"])
def test_paragraphs_between_blank_lines_are_caught(spark, blank):
    assert share_left(spark, [blank.join(prose(5000 + 10 * i + k, 1) for k in range(10)) for i in range(20)]) < 0.25


def test_passages_of_short_lines_are_caught(spark):
    rng = random.Random(6)
    assert share_left(spark, ["\n".join(sentence(rng, 3)[:-1] for _ in range(40)) for _ in range(20)]) < 0.1


def test_long_sentences_and_long_lines_are_caught(spark):
    rng = random.Random(7)
    assert share_left(spark, [" ".join(", ".join(sentence(rng, 7)[:-1] for _ in range(5)) + "." for _ in range(2)) for _ in range(20)]) < 0.2
    assert share_left(spark, [sentence(rng, 80)[:-1] for _ in range(20)]) == 0


def test_leaks_within_the_edit_budget(spark):
    item = prose(7, 4)
    edited, spoiled = item[:40] + "x" + item[41:90] + item[92:], "".join(c if i % 8 else "#" for i, c in enumerate(item))
    texts = [f"{prose(1)} {item} {prose(2)}", f"{prose(3)}\n{edited.upper()}\n{prose(4)}", f"{prose(5)} {spoiled}", prose(6), None]
    benchmark = spark.createDataFrame([(3, item), (4, "too short"), (5, None), (6, prose(8, 3))], "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark, items_per_pass=1)
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found.collect()} == {(0, 3, 0), (1, 3, 3)}


def test_short_items_leak_as_whole_words_only(spark):
    benchmark = spark.createDataFrame([(1, "Who is Ada?"), (2, "red ant"), (3, " ")], "item_id long, text string")
    texts = ["Who  is ada?", "So: who is Ada?Yes", "who is Ida?", "A tired ant.", "red ants", "the infrared ant, the red ant"]
    found = find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found} == {(0, 1, 0), (1, 1, 0), (5, 2, 0)}


def test_edit_distance_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 25))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, own in enumerate(item):
                new.append(min(row[i] + (own != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert smallest_distance(item, text)[0] == best


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 24))
    vectors = [(centres[i % 8] + 0.4 * rng.normal(size=24)).tolist() for i in range(600)]
    vectors[11] = vectors[12] = vectors[10]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest_vectors(table.where("vec_id % 5 = 0"), table, queries_per_pass=50).orderBy("query_id", "rank").toPandas()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        if query >= 600:
            continue
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(600), -score.round(12)))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert hits >= 0.98 * 5 * 120
    assert list(found[found["query_id"] == 10]["vec_id"][:2]) == [11, 12]
    assert found[found["query_id"] == 605].empty and nearest_vectors(table.limit(0), table).isEmpty()


def brute_force_groups(texts):
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(small)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("tile", [1024, 16])
def test_similar_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr("matchframe.llm.similar_documents.TILE", tile)
    monkeypatch.setattr("matchframe.llm.similar_documents.SMALL_BLOCK", tile)
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    shared = prose(900, 6)
    for base in range(12):
        words = f"{prose(base, 10)} {shared}".split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(["fresh", "novel", "other"])
            texts.append(" ".join(copy))
    texts += ["a b c", "A b  c", "a b d", shared, shared.upper()]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_groups(texts)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    work = WorkTables(spark, "components")
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), work, "links").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_languages_of_held_out_and_mixed_texts(spark):
    syllables = {"aa": ["ba", "da", "ga"], "oo": ["mo", "no", "po"], "ee": ["ke", "te", "we"]}
    rng = random.Random(8)
    say = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    langs = [rng.choice(list(syllables)) for _ in range(90)]
    learned = documents(spark, [say(lang, 40) for lang in langs], langs=langs)
    asked = documents(spark, [say("aa", 30), say("oo", 30).upper(), say("ee", 60) + " " + say("aa", 30), "123 !?", None, ""])
    found = identify_languages(asked, learned).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa", "oo", "ee", "und", "und", "und"]
    assert found[2]["languages"] == ["ee", "aa"] and abs(found[2]["score"] - 2 / 3) < 0.05
    assert [r["score"] for r in found[3:]] == [0, 0, 0]
    assert {r["lang_pred"] for r in identify_languages(asked, learned.limit(0)).collect()} == {"und"}


def test_toxicity_and_quality_on_held_out_rows(spark):
    # The slurs are made up for the test.
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        toxic, poor = i % 4 == 0, i % 3 == 0
        text = prose(i + 2000, 6)
        if poor:
            text = " | ".join(text.split())
        if toxic:
            words = text.split(" ")
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "snarfle", "blortling"]))
            text = " ".join(words)
        texts.append(text)
        labels.append((i, int(not poor), int(toxic)))
    rows, labels = documents(spark, texts), spark.createDataFrame([*labels, (5000, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    held_out = fold(F.col("doc_id"), 5) == 0
    for operator, label in ((toxicity, "toxic"), (quality, "quality")):
        found = operator(rows, labels.where(~held_out)).join(labels.where(held_out), "doc_id").toPandas()
        assert ((found["score"] >= 0.5) == (found[label] == 1)).mean() > 0.95
        assert operator(rows, labels.limit(0)).select("score").distinct().count() == 1


def test_licences_are_told_apart_by_their_wording(spark):
    texts = [f"{prose(1)}\nLicensed under CC BY-NC 4.0.\n{prose(2)}", "Licensed under CC BY 4.0.", f"{prose(3)} released under the MIT license. {prose(4)} ALL RIGHTS RESERVED.", "The driver's license was lost.", None]
    found = find_licences(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(0, "CC-BY-NC-4.0"), (1, "CC-BY-4.0"), (2, "MIT"), (2, "All-rights-reserved")}


BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
GNU_HEADER = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."


def test_common_licence_notices_are_named(spark):
    notices = [
        ("MIT", "This project is licensed under the MIT License"),
        ("MIT", "SPDX-License-Identifier: MIT"),
        ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later"),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("GPL-2.0", GNU_HEADER.format("", 2)),
        ("GPL-3.0", GNU_HEADER.format("", 3)),
        ("LGPL-2.1", GNU_HEADER.format("Lesser ", 2.1)),
        ("AGPL-3.0", GNU_HEADER.format("Affero ", 3)),
        ("GPL-3.0", "The code is released under the GPLv3 licence."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC-BY-SA-4.0", "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License"),
        ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
        ("Apache-2.0", "License: Apache 2.0"),
        ("BSD-2-Clause", BSD_CLAUSES + "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
        ("BSD-3-Clause", BSD_CLAUSES + "3. Neither the name of Example Press nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ]
    found = find_licences(documents(spark, [f"{prose(2 * i, 4)}\n\n{text}\n\n{prose(2 * i + 1, 4)}" for i, (_, text) in enumerate(notices)])).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_notices_can_name_several_licences_and_mentions_name_none(spark):
    texts = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "Dual licensed under MIT and Apache 2.0": {"MIT", "Apache-2.0"},
        "Licensed under the Apache License 2.0 or the MIT License.": {"MIT", "Apache-2.0"},
        "license = MIT/Apache-2.0": {"MIT", "Apache-2.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "Available under the Eclipse Public License v2.0": {"EPL-2.0"},
        "Released under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "He studied under MIT professors before he got a driving license": set(),
        "She lost her license. MIT and ISC are schools, and BSD is a system.": set(),
        "Apache helicopters need no license, version 2.0 of the plan says.": set(),
    }
    found = {i: set() for i in range(len(texts))}
    for row in find_licences(documents(spark, list(texts))).collect():
        found[row["doc_id"]].add(row["licence"])
    assert list(found.values()) == list(texts.values())


@pytest.mark.parametrize("width", [2, 4])
def test_token_counts_do_not_depend_on_blocks(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    expected = {}
    for name, lengths, rest in (("a", rng.integers(0, 40, 50), 7), ("b", [0, 0, 100], 0), ("c", [], 5), ("empty", [], 0)):
        tokens = np.concatenate([np.r_[rng.integers(1, 900, n), 0] for n in lengths] + [rng.integers(1, 900, rest)]).astype(f"<u{width}")
        (tmp_path / f"{name}.bin").write_bytes(tokens.tobytes() + b"\x01" * (name == "b"))
        expected[name] = [(int(n), True) for n in lengths] + ([(rest, False)] if rest else [])
    for block in (8, 1000):
        rows = count_document_tokens(spark, str(tmp_path), separator=0, width=width, block_tokens=block).orderBy("path", "number").collect()
        found = {name: [(r["n_tokens"], r["complete"]) for r in rows if r["path"].endswith(f"/{name}.bin")] for name in expected}
        assert found == expected


OPERATORS = {
    "mix": mix_sources,
    "lines": remove_repeated_lines,
    "leaks": lambda d: find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").where("length(text) < 1000")),
    "similar": similar_groups,
    "languages": lambda d: identify_languages(d, d),
    "toxicity": lambda d: toxicity(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))),
    "quality": lambda d: quality(d, d.select("doc_id", (F.col("doc_id") % 2).alias("quality"))),
    "licences": find_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, empty, name):
    operator = OPERATORS[name]
    odd = odd.union(odd.where("doc_id = 3")).union(odd.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    found = operator(odd)
    assert len(set(found.columns)) == len(found.columns)
    if name not in ("leaks", "licences"):
        assert found.count() == odd.count()
    else:
        found.collect()
    assert operator(empty).count() == 0
