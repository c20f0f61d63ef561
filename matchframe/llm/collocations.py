"""Phrases whose words keep company more often than their parts would suggest.

Each task turns its share of the corpus into shards, and each shard into an
FM-index over words: its positions in the order of the words that follow, and
the word before each position.  All places of a phrase are one interval of that
order.  The words before an interval extend its phrase to the left, and parts of
the interval extend it to the right, so phrases are listed word by word with
their counts.

Most phrases of a corpus are rare.  A first pass therefore adds up hashed
phrases over all shards and keeps one bit for each that may be frequent.  A
second pass writes out the phrases with such a bit, and their exact counts are
added up as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.text_arrays import hash_words, lower_case, mix, text_bytes
from matchframe.llm.work_tables import WorkTables

SHARD_WORDS = 1 << 19
PART_BYTES = 1 << 20
ROWS_AT_ONCE = 1000
BUCKET_BYTES = 4 << 20
FILTER_BYTES = 1 << 25
RANKED_PARTS = 64

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
PIECE_WORDS = (~PIECE_ENDS).astype(np.uint8)
PIECE_WORDS[[0x20, 0x09]] = 0


class Phrases(NamedTuple):
    """Phrases of one length: word ids (one row each), counts and hashes."""

    words: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def sorting(keys: np.ndarray) -> np.ndarray:
    """The order that sorts integers from 0, equal ones as they come."""
    # Sorting numbers is several times faster than sorting places by them, so each place rides in the low bits of its key.
    bits = np.uint64(len(keys).bit_length())
    packed = keys.astype(np.uint64) << bits | np.arange(len(keys), dtype=np.uint64)
    if len(keys) and int(keys.max()) >> (64 - int(bits)):  # keys too wide for that keep their high bits only
        packed = keys.astype(np.uint64) >> bits << bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(keys, kind="stable")


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, where each different key starts in it, and how often it is there."""
    order = sorting(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


class PhraseIndex:
    """FM-index over word ids that begin with 0; 0 parts the pieces of text and belongs to no phrase."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, depth: int):
        self.hashes, self.depth = hashes, depth
        key = ids
        for words in range(2, depth):  # phrases grow by a word, so the order needs one word less than the longest
            rank = key if words == 2 else np.unique(key, return_inverse=True)[1]
            key = ids * (rank.max() + 1) + np.roll(rank, -1)
        order = sorting(key)
        self.word, self.before = ids[order], np.roll(ids, 1)[order]

    def phrases(self, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Phrases]:
        """All phrases of 1, 2, ... words up to the depth of the index.

        ``keep`` tells by their hashes which ones are wanted; only these are extended.
        """
        size = len(self.before)
        step = np.empty(size, dtype=np.int64)  # where the place one word further left stands in the order
        step[sorting(self.before)] = np.arange(size)
        counts = np.bincount(self.word, minlength=len(self.hashes))
        starts = np.cumsum(counts)[:-1]
        found = Phrases(np.arange(1, len(counts))[:, None], counts[1:], self.hashes[1:])
        for length in range(1, self.depth + 1):
            if keep is not None:
                wanted = keep(found.hashes)
                found, starts = Phrases(*(part[wanted] for part in found)), starts[wanted]
            yield found
            if length == self.depth:
                return
            counts = found.counts
            rows = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            phrase = np.repeat(np.arange(len(counts)), counts)
            inside = self.before[rows] > 0
            rows, phrase = rows[inside], phrase[inside]
            order, first, counts = _grouped(self.before[rows] * len(found.counts) + phrase)
            one = order[first]
            word, rest = self.before[rows[one]], phrase[one]
            starts = step[rows[one]]
            found = Phrases(np.c_[word, found.words[rest]], counts, mix(self.hashes[word] * np.uint64(3) + found.hashes[rest]))


class Shard:
    """Texts gathered until they hold enough words for an index."""

    def __init__(self):
        self.size, self.bytes, self.langs = 0, 0, []
        self.data, self.words, self.starts, self.ends, self.lang = [], [], [], [], []

    def add(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> None:
        """Add texts given as bytes and offsets, each with the place of its language in ``self.langs``."""
        found = hash_words(data, offsets, PIECE_WORDS)
        text = np.searchsorted(offsets, found.starts, side="right") - 1
        piece = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[found.starts]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (piece[1:] != piece[:-1])
        at = np.flatnonzero(new)  # a 0 goes before the first word of each piece
        keys = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in self.langs], dtype=np.uint64)
        lang = langs[text]
        words = mix(found.hashes ^ keys[lang]) | np.uint64(1) if len(text) else found.hashes
        for store, values in ((self.words, words), (self.starts, found.starts + self.bytes), (self.ends, found.ends + self.bytes), (self.lang, lang)):
            store.append(np.insert(values, at, 0))
        self.data.append(data)
        self.bytes += len(data)
        self.size += len(text)

    def index(self, depth: int) -> tuple[PhraseIndex, pa.Array, np.ndarray]:
        """The index, the text of each word id and the language of each."""
        words, starts, ends, lang = (np.concatenate([np.zeros(1, dtype=x[0].dtype), *x]) for x in (self.words, self.starts, self.ends, self.lang))
        order, first, count = _grouped(words)
        ids = np.empty(len(words), dtype=np.int64)
        ids[order] = np.repeat(np.arange(len(first)), count)
        first = order[first]
        data = lower_case(np.concatenate(self.data))
        starts, size = starts[first], (ends - starts)[first]
        offsets = np.append(0, np.cumsum(size))
        letters = data[np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])]
        texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        return PhraseIndex(ids, words[first], depth), texts, lang[first]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of (text, lang) rows.  A very long text is cut where a piece ends."""
    shard = Shard()
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
        data, offsets = text_bytes(batch.column(0))
        names = pc.fill_null(batch.column(1), "und").dictionary_encode()
        cuts = np.sort(np.append(np.flatnonzero(PIECE_ENDS[data]) + 1, offsets))
        at = 0
        while at < len(data):
            stop = int(cuts[np.searchsorted(cuts, min(at + PART_BYTES, len(data)))])
            inner = offsets[(offsets > at) & (offsets < stop)]
            bounds = np.concatenate([[at], inner, [stop]])
            for name in names.dictionary.to_pylist():
                if name not in shard.langs:
                    shard.langs.append(name)
            place = np.array([shard.langs.index(name) for name in names.dictionary.to_pylist()])
            owner = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            shard.add(data[at:stop], bounds - at, place[names.indices.to_numpy()[owner]])
            at = stop
            if shard.size >= SHARD_WORDS:
                yield shard
                shard = Shard()
    if shard.size:
        yield shard


def _maybe_frequent(texts: DataFrame, max_words: int, min_count: int, buckets: int) -> np.ndarray:
    """For each bucket of hashed phrases, a bit for each that may occur ``min_count`` times."""
    width = max(1, FILTER_BYTES // buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            for found in shard.index(max_words)[0].phrases():
                bucket = (found.hashes % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                hashes, counts = found.hashes[order], found.counts[order].astype(np.uint32)
                cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
                parts = [(int(bucket[order[a]]), hashes[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["bucket", "hashes", "counts"])

    def meet(table: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("hashes", np.uint64), ("counts", np.uint32)))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        often = hashes[first][np.add.reduceat(counts, first, dtype=np.int64) >= min_count]
        bits = np.zeros(width * 8, dtype=bool)
        bits[often // np.uint64(buckets) % np.uint64(width * 8)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    dealt = texts.mapInArrow(deal, "bucket int, hashes binary, counts binary")
    bits = np.zeros((buckets, width), dtype=np.uint8)
    for row in dealt.groupBy("bucket").applyInArrow(meet, "bucket int, bits binary").toLocalIterator():
        bits[row["bucket"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def phrase_counts(documents: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """lang, words, phrase and n of every phrase that occurs ``min_count`` times; words = 0 counts all words of the language."""
    texts = documents.select("text", "lang").where("text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    frequent = texts.sparkSession.sparkContext.broadcast(_maybe_frequent(texts, max_words, min_count, buckets))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        width = np.uint64(bits.shape[1] * 8)

        def often(hashes: np.ndarray) -> np.ndarray:
            slot = hashes // np.uint64(buckets) % width
            byte = bits[(hashes % np.uint64(buckets)).astype(np.int64), (slot >> np.uint64(3)).astype(np.int64)]
            return byte >> (np.uint64(7) - slot % np.uint64(8)).astype(np.uint8) & 1 > 0

        for shard in shards(batches):
            names = pa.array(shard.langs)
            index, texts, lang = shard.index(max_words)
            total = np.bincount(lang[index.word], weights=index.word > 0, minlength=len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([names, pa.array(np.zeros(len(names), np.int32)), pa.array([""] * len(names)), pa.array(total)], names=["lang", "words", "phrase", "n"])
            for length, found in enumerate(index.phrases(often), start=1):
                phrase = pc.binary_join_element_wise(*[texts.take(pa.array(column)) for column in found.words.T], pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([names.take(pa.array(lang[found.words[:, 0]])), pa.array(np.full(len(phrase), length, np.int32)), phrase.cast(pa.string()), pa.array(found.counts)], names=["lang", "words", "phrase", "n"])

    counted = texts.mapInArrow(spell, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("words") == 0))


def _parts(phrase: Column, start: int, n: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, n), " ")


def collocations(documents: DataFrame, max_words: int = 3, min_count: int = 10, inside: float = 0.5, per_language: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are compared in lower case (A-Z) and cut into pieces at punctuation
    and line ends; phrases do not reach beyond a piece.  A phrase of 2 to
    ``max_words`` words that occurs ``min_count`` times scores
    floor(1000000 * a * a / (l * r)), a being its count and l and r those of its
    two parts, cut where that is lowest (ties: the shortest first part).  A
    phrase is dropped if one longer phrase accounts for a share of ``inside`` of
    its count.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score, the first ``per_language`` of each language; ties go to the more
    frequent phrase, then to the first in byte order.  NULL as a language is
    ``und``.  NULL and empty texts hold no phrases; repeated rows count each
    time; an empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "collocations")
    counts = work.write(phrase_counts(documents, max_words, min_count), "counts")
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cut = lambda k: F.struct(F.lit(k).alias("k"), _parts(F.col("phrase"), 0, k).alias("head"), _parts(F.col("phrase"), k, max_words).alias("tail"))
    cuts = F.filter(F.array(*[cut(k) for k in range(1, max_words)]), lambda c: c["k"] < F.col("words"))
    cuts = candidates.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    # Products of two counts pass 64 bits, so they are taken as decimals and divided without rounding.
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    scored = cuts.withColumn("above", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", wide("l") * wide("r"))
    scored = scored.withColumn("score", F.expr("above div below"))
    scored = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("best"))

    within = [(start, n) for n in range(2, max_words) for start in range(max_words - n + 1)]
    inner = F.array(*[F.when((F.col("words") >= start + n) & (F.col("words") > n), _parts(F.col("phrase"), start, n)) for start, n in within]) if within else F.array().cast("array<string>")
    longer = candidates.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).where("phrase IS NOT NULL")
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    swallowed = longer.join(candidates.select("lang", "phrase", "a"), ["lang", "phrase"]).where(F.col("longer") >= F.lit(inside) * F.col("a"))

    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    # Ranks are taken within parts of a language first, so that no task sorts all its phrases.
    first = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    return (
        scored.join(swallowed.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
        .withColumn("part", part)
        .withColumn("rank", first("lang", "part"))
        .where(F.col("rank") <= per_language)
        .withColumn("rank", first("lang"))
        .where(F.col("rank") <= per_language)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
