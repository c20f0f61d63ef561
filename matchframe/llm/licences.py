"""Find licence notices and name the licences that they declare.

The vocabulary of licences marks blocks of text.  Each known notice serves as a
dictionary for compressing a block, and those that save most bytes come first.
A notice is confirmed by its wording: a long one if nearly all its words are
there in order, a short name only beside words that declare a licence.  What one
notice has explained cannot declare another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licence identifiers and the longer wordings by which each is declared.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("All-rights-reserved", "All rights reserved."),
]

BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
NOTICES += [("BSD-2-Clause", BSD_TWO), ("BSD-3-Clause", f"{BSD_TWO} {BSD_THIRD}")]

# What each licence is called where it is declared by name.
NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
for _part, _words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_part}-4.0"] = [f"CC {_part} 4.0", f"Creative Commons {_words} 4.0"]
for _short, _kind, _version in [("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")]:
    _licence, _name = f"{_short}-{_version}", f"{_kind}General Public License"
    NAMES[_licence] = [f"{_short} {_version}", f"{_name} {_version}"]
    NOTICES.append((_licence, f"you can redistribute it and/or modify it under the terms of the GNU {_name} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."))

HINTS = r"(?i)licen[cs]e|all rights reserved|unencumbered software|permission (is hereby granted|to use)|redistributions? (and use|of source|in binary)|neither the name of|under (the )?(terms of the )?(cc0|cc[ -]by|creative commons|mit|isc|bsd|apache|mpl|epl|gnu|[al]?gpl)\b|[al]?gplv[23]|waived all copyright"
# Numbers, words and ends of sentences.
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[a-z]+|[.!?](?=\s|$)")
STOPS = {".", "!", "?"}
# Words that come and go in the names of licences without changing what they mean.
FILLERS = {"the", "a", "an", "of", "terms", "version", "v", "gnu", "international"}
DECLARING = {"licensed", "license", "released", "available", "distributed", "published", "provided", "permitted", "offered"}
FINDINGS = "doc_id long, licence string, position int, missing array<string>, reduction double"


def split_words(text: str) -> list[str]:
    """The words and ends of sentences of a text, alike for every usual way to write a licence's name."""
    text = text.lower().replace("licence", "license").replace("/", " or ")
    text = re.sub(r"(?<=gpl)v(?=[0-9])|\bv\. ?(?=[0-9])", " ", text)
    return [word.removesuffix(".0") for word in WORD.findall(text) if word not in FILLERS]


def licence_blocks(text: str, before: int = 200, after: int = 300) -> Iterator[tuple[int, str]]:
    """What surrounds the vocabulary of licences, overlapping parts joined: first character and text."""
    start = stop = None
    for hint in re.finditer(HINTS, text):
        if stop is None or hint.start() - before > stop:
            if stop is not None:
                yield start, text[start:stop]
            start = max(0, hint.start() - before)
        stop = hint.end() + after
    if stop is not None:
        yield start, text[start:stop]


TEMPLATES = NOTICES + [(licence, f"Licensed under the {name} license") for licence, names in NAMES.items() for name in names]
WORDINGS = [[word for word in split_words(notice) if word not in STOPS] for _, notice in NOTICES]
WORDINGS += [split_words(name) for names in NAMES.values() for name in names]


def template_compressors() -> list[zstandard.ZstdCompressor]:
    """One compressor without a dictionary, then one for each known notice and name."""
    settings = {"level": 19, "write_content_size": False, "write_checksum": False}
    dictionaries = [zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, notice in TEMPLATES]
    return [zstandard.ZstdCompressor(**settings), *(zstandard.ZstdCompressor(**settings, dict_data=d) for d in dictionaries)]


def compare_wording(notice: list[str], words: list[str]) -> tuple[list[str], range]:
    """Words of the notice missing from where ``words`` come closest to it, and the place of the others."""
    matcher = SequenceMatcher(None, notice, words, autojunk=False)
    core = matcher.find_longest_match()
    low = max(0, core.b - core.a - 2)
    near = words[low : core.b - core.a + len(notice) + 2]
    parts = [m for m in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() if m.size]
    present = {i for m in parts for i in range(m.a, m.a + m.size)}
    place = range(low + parts[0].b, low + parts[-1].b + parts[-1].size) if parts else range(0)
    return [word for i, word in enumerate(notice) if i not in present], place


def take_notice(notice: list[str], words: list[str], tolerance: float) -> list[str] | None:
    """Words of the notice that ``words`` lack, or None if these are too many or a number, which tells versions apart.

    Blanks out what the notice explains.
    """
    at = [i for i, word in enumerate(words) if word not in STOPS]
    missing, place = compare_wording(notice, [words[i] for i in at])
    if not place or len(missing) > tolerance * len(notice) or any(word[0].isdigit() for word in missing):
        return None
    for i in place:
        words[at[i]] = ""
    return missing


def take_name(name: list[str], words: list[str]) -> list[str] | None:
    """An empty list if ``words`` declare the licence of this name, else None.

    A name counts before "license", or after "license", "identifier" or
    "under"; without a number in it, only if a word like "released" comes before
    "under".  Takes the name out.  If "and" or "or" follows, that goes too, so
    that the next name stands in its place.
    """
    for i in range(len(words) - len(name) + 1):
        if words[i : i + len(name)] != name:
            continue
        end = i + len(name)
        before, earlier = (words[i - k] if i >= k else "" for k in (1, 2))
        named = words[end : end + 1] == ["license"]
        under = before == "under" and (earlier in DECLARING or any(word[0].isdigit() for word in name))
        if named or under or before in ("license", "identifier") or name == ["unlicense"]:
            end += named
            listed = words[end : end + 1] in (["and"], ["or"])
            words[i : end + listed] = [] if listed else [""]
            return []
    return None


def name_licences(block: str, compressors: list[zstandard.ZstdCompressor], tolerance: float) -> list[tuple[str, list[str], float]]:
    """Licences that the block declares, each with the words missing from its notice and the share of bytes saved.

    Templates that save most bytes come first, among equals those of more
    words.  One that lacks too many words anywhere in the block could not be
    confirmed, so it is not compressed with.  As taking a name out can bring the
    next of a list into its place, the templates are gone through until none is
    found.
    """
    data, words = block.lower().encode("utf-8", "replace"), split_words(block)
    alone, present = len(compressors[0].compress(data)), set(words)
    possible = [i for i, wording in enumerate(WORDINGS) if sum(word not in present for word in wording) <= tolerance * len(wording)]
    ranked = sorted((len(compressors[i + 1].compress(data)), -len(WORDINGS[i]), i) for i in possible)
    found, before = {}, None
    while before != words:
        before = list(words)
        for size, _, i in ranked:
            missing = take_notice(WORDINGS[i], words, tolerance) if i < len(NOTICES) else take_name(WORDINGS[i], words)
            if missing is not None:
                found.setdefault(TEMPLATES[i][0], (missing, 1 - size / alone))
    return [(name, *rest) for name, rest in found.items()]


def find_licences(documents: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """One row per licence that a block of text in a document declares.

    Returns doc_id, licence, position (the block's first character), missing
    (words of the known notice that the block lacks; up to ``tolerance`` of
    them may) and reduction (the share of its compressed size that the notice
    saves).  A notice that names several licences gives a row for each.
    Documents without a known notice, NULL and empty texts give none, and
    repeated rows repeat theirs.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = template_compressors()
        for batch in batches:
            rows = [
                (doc_id, name, position, missing, reduction)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for position, block in licence_blocks(text)
                for name, missing, reduction in name_licences(block, compressors, tolerance)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "position", "missing", "reduction"])

    return documents.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(HINTS)).mapInPandas(scan, FINDINGS)
