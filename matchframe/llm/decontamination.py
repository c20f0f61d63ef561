"""Find benchmark items in documents, allowing for a few edits.

An item of n characters may differ in ``k`` of them.  Cut into k + 1 pieces,
at least one piece of any such near copy is untouched.  One Aho-Corasick
automaton finds all pieces of all items in a single pass over a text; around
each hit, Myers' bit-parallel distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_PASS = 20_000
LEAKS = "doc_id long, item_id long, distance int, position int"


def plain(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def smallest_distance(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where that part ends."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(zero | up) & full, up & zero
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(zero | more) & full, more & zero
        if score < best[0]:
            best = (score, end)
    return best


def cut_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, each with its place in the item."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class ItemFinder:
    """All near copies of the given items in one text at a time."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(key, item, int(len(item) * error_rate) if len(item) >= min_chars else 0) for key, item in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, item, errors) in enumerate(self.items):
            for at, piece in cut_pieces(item, errors):
                places[piece].append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, distance, position) of the best copy of each item found."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, found) in self.automaton.iter(text):
            for number, at in found:
                starts[number].add(end + 1 - length - at)
        for number, begins in starts.items():
            key, item, errors = self.items[number]
            if len(item) < self.min_chars:
                begins = {b for b in begins if not (text[b - 1 : b] + item[0]).isalnum() or b == 0}
                begins = {b for b in begins if b + len(item) == len(text) or not (item[-1] + text[b + len(item)]).isalnum()}
            best, checked = (errors + 1, 0), -1
            for begin in sorted(begins):
                low, high = max(0, begin - errors), begin + len(item) + errors
                if high <= checked:
                    continue
                distance, end = smallest_distance(item, text[low:high])
                best, checked = min(best, (distance, low + end)), high
                if best[0] == 0:
                    break
            if best[0] <= errors:
                yield key, best[0], max(0, best[1] - len(item))


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Every (document, benchmark item) where the text holds the item with few edits.

    Texts and items are compared in lower case, a run of white space as one
    space.  Up to ``error_rate`` of an item's characters may be inserted,
    deleted or replaced.  Items under ``min_chars`` must be there unchanged,
    between word boundaries.  Empty items and NULL texts are left out.  Returns
    doc_id, item_id, distance and position (in the plain text) of the best copy;
    equal rows of the input give equal rows.

    Items travel to the tasks in blocks of ``items_per_pass``; a larger
    benchmark takes one pass over the documents for each block.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")

    def search(block: list[tuple[int, str]]) -> DataFrame:
        items = spark.sparkContext.broadcast(block)

        def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(items.value, error_rate, min_chars)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"]) for leak in finder.find(plain(text))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "position"])

        return texts.mapInPandas(leaks, LEAKS)

    result, block = spark.createDataFrame([], LEAKS), []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct().toLocalIterator():
        if item := plain(row["text"]):
            block.append((row["item_id"], item))
        if len(block) == items_per_pass:
            result, block = result.union(search(block)), []
    return result.union(search(block)) if block else result
