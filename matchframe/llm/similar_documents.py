"""Groups of documents that share 80% of their word sequences.

A document is the set of its sequences of five words (shingles).  Two
documents link when their sets have a Jaccard similarity of 0.8 or more; links
connect documents to groups.  Every link counts, none is estimated:

1. Documents with equal sets are one class from here on.
2. Linked sets share at least a known number of their members of lowest hash.
   Classes that share fewer of them with all others together drop out.
3. The same holds for all members of what is left.  Members in rare use come
   first; linked sets have one of the first few in common, which puts them
   into one block.
4. Within a block, sets are paths of a tree, members in frequent use first.  A
   walk down the tree counts the overlap with all other sets at once, sharing
   the count of common beginnings, and leaves branches that can no longer
   reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.text_arrays import hash_words, mix, text_bytes, text_slices
from matchframe.llm.work_tables import WorkTables

SHINGLE = 5
BUCKET_MEMBERS = 2_000_000
SMALL_BLOCK = 256
TILE = 1024


def shingle_sets(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For slices of the texts: their rows, all distinct shingles in order of text and hash, and the first of each text.

    Fewer than five words make one shingle; no words make none.
    """
    factors = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    for row, stop in text_slices(column):
        words = hash_words(*text_bytes(column.slice(row, stop - row)))
        count = np.diff(words.first)
        shingles = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
        text = np.repeat(np.arange(len(count)), shingles)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[text]
        total = np.minimum(count, SHINGLE)[text].astype(np.uint64)
        padded = np.append(words.hashes, np.zeros(SHINGLE, dtype=np.uint64))
        for i, factor in enumerate(factors):
            total += np.where(count[text] > i, padded[begin + i] * factor, np.uint64(0))
        members = mix(total)
        order = np.lexsort((members, text))
        members, text = members[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (members[1:] != members[:-1]) | (text[1:] != text[:-1])
        members, text = members[new], text[new]
        yield slice(row, stop), members, np.searchsorted(text, np.arange(len(count) + 1))


def needed(n):
    """The least overlap of a set of ``n`` with any set that it links to: 80% of it, rounded up."""
    return (4 * n + 4) // 5


def set_table(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_hash, a sum over the members of the document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.uint64)
            for rows, members, first in shingle_sets(batch.column(1)):
                running = np.append(np.zeros(1, dtype=np.uint64), np.cumsum(mix(members + np.uint64(1)), dtype=np.uint64))
                sizes[rows], sums[rows] = np.diff(first), np.diff(running[first])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(sums.view(np.int64))], names=["doc_id", "n_shingles", "set_hash"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, set_hash long")


def shared_members(documents: DataFrame, buckets: int, whole: bool) -> DataFrame:
    """One row per set and member that another set has too: owner, uses (the number of sets) and member.

    ``documents`` holds owner and text.  Unless ``whole``, only the members of
    lowest hash count, 30% of a set.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for rows, members, first in shingle_sets(batch.column(1)):
                size = np.diff(first)
                take = size if whole else np.minimum(size, size - needed(size) + np.maximum(size // 10, 1))
                # Copies within the slice have the same owner and need to be dealt only once.
                once = np.zeros(len(size), dtype=bool)
                once[np.unique(owners[rows], return_index=True)[1]] = True
                place = np.arange(len(members)) - np.repeat(first[:-1], size)
                kept = place < np.repeat(take * once, size)
                members, owner = members[kept], np.repeat(owners[rows], size)[kept]
                bucket = (mix(members) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                parts = [(m.tobytes(), o.tobytes()) for m, o in zip(np.split(members[order], cuts[1:]), np.split(owner[order], cuts[1:]))] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts]), pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary())], names=["bucket", "members", "owners"])

    def meet(table: pa.Table) -> pa.Table:
        members, owners = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("members", np.uint64), ("owners", np.int64)))
        order = np.lexsort((owners, members))
        members, owners = members[order], owners[order]
        new = np.append(True, (members[1:] != members[:-1]) | (owners[1:] != owners[:-1]))
        members, owners = members[new], owners[new]
        starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
        count = np.diff(np.append(starts, len(members)))
        uses = np.repeat(count, count)
        shared = uses > 1
        return pa.table({"owner": owners[shared], "uses": uses[shared], "member": members[shared].view(np.int64)})

    dealt = documents.select("owner", "text").mapInArrow(deal, "bucket int, members binary, owners binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "owner long, uses long, member long")


def link_sets(members: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pairs (i, j) of sets with a Jaccard similarity of 0.8 or more.

    Set i holds ``members[first[i]:first[i + 1]]`` and ``sizes[i]`` members in
    all; those left out are in no other set.
    """
    m = len(sizes)
    _, code, uses = np.unique(members, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), np.diff(first))
    owner, code = owner[uses[code] > 1], code[uses[code] > 1]
    rank = np.empty(len(uses), dtype=np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    token = rank[code]
    by_token = np.lexsort((owner, token))
    holders, holder_first = owner[by_token], np.searchsorted(token[by_token], np.arange(len(uses) + 1))
    order = np.lexsort((token, owner))
    path, start = token[order], np.searchsorted(owner[order], np.arange(m + 1))
    length = np.diff(start)

    links = []
    alive = np.flatnonzero(length >= needed(sizes))
    node = np.zeros(len(alive), dtype=np.int64)  # each set's branch of the tree at this depth
    overlap = np.zeros((1, m), dtype=np.int32)  # of each branch with every set
    least = needed(sizes)
    for depth in range(int(length[alive].max(initial=0))):
        step = node * len(uses) + path[start[alive] + depth]
        branches, node = np.unique(step, return_inverse=True)
        parent, word = branches // len(uses), branches % len(uses)
        overlap = overlap[parent]
        count = holder_first[word + 1] - holder_first[word]
        at = np.repeat(holder_first[word] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        overlap[np.repeat(np.arange(len(word)), count), holders[at]] += 1
        ended = length[alive] == depth + 1
        if ended.any():
            common = overlap[node[ended]]
            i, j = np.nonzero(100 * common >= 80 * (sizes[alive[ended]][:, None] + sizes - common))
            links.append(np.c_[alive[ended][i], j])
        keep = ~ended
        if depth % 8 == 7:
            left = np.zeros(len(branches), dtype=np.int64)
            np.maximum.at(left, node, length[alive] - depth - 1)
            reach = overlap + left[:, None] >= least
            reach[node, alive] = False  # a set always reaches itself
            shared = np.bincount(node, minlength=len(branches)) > 1
            keep &= (reach.any(axis=1) | shared)[node]
        alive, node = alive[keep], node[keep]
        if not len(alive):
            break
    pairs = np.concatenate(links) if links else np.zeros((0, 2), dtype=np.int64)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def _units(sets: DataFrame, work: WorkTables) -> DataFrame:
    """Add ``unit`` to (owner, n, members): linked sets have at least one unit in common.

    Small blocks share a unit.  Large ones are dealt to tiles, with a unit for
    each pair of tiles.
    """
    first_few = F.slice(F.array_sort("members"), F.lit(1), (F.size("members") - F.floor((4 * F.col("n") + 4) / 5) + 1).cast("int"))
    keys = sets.select("owner", F.explode(first_few).alias("key")).select("owner", "key.member")
    heads = keys.groupBy("member").agg(F.min("owner").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = keys.join(heads, "member").select(F.col("owner").alias("a"), F.col("head").alias("b"))
    blocks = connected_components(links, work, "blocks").withColumnRenamed("node", "owner")
    blocks = work.write(blocks.join(sets.select("owner", "n"), "owner"), "block-members")
    size = blocks.groupBy("component").agg(F.count("*").alias("in_block"), F.max("n").alias("longest"))
    tiles = F.ceil(F.col("in_block") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("owner"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda other: F.xxhash64("component", F.least(tile, other), F.greatest(tile, other)))
    # Sets of like size share a unit, as the longest one sets the depth of its tree.
    small = F.array(F.xxhash64(F.floor(F.log2("longest")), F.pmod(F.xxhash64("component"), F.lit(blocks.count() // SMALL_BLOCK + 1))))
    units = F.explode(F.when(F.col("in_block") <= SMALL_BLOCK, small).otherwise(pairs)).alias("unit")
    return sets.join(blocks.join(size, "component").select("owner", units), "owner")


def similar_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id of its group.

    Compares words between white space, A-Z as a-z, over the whole text.
    Documents without words, and NULL texts, link with nothing; so do rows
    without an id, whose component_id is NULL.  Rows that share an id are one
    node.  An empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "similar_documents")
    table = work.write(set_table(documents), "sets")
    classes = table.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("owner"))
    classes = work.write(classes, "classes")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    texts = documents.select(F.col("doc_id").cast("long").alias("owner"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    first = shared_members(texts.join(classes.select("owner"), "owner", "left_semi"), total * 3 // 10 // BUCKET_MEMBERS + 1, whole=False)
    promising = first.groupBy("owner").agg(F.count("*").alias("shared")).join(classes, "owner")
    expected = F.greatest(F.floor(F.ceil(4 * F.col("n_shingles") / 5) / 10), F.lit(1))
    promising = work.write(promising.where(F.col("shared") >= expected).select("owner", F.col("n_shingles").alias("n")), "promising")

    total = promising.agg(F.sum("n")).first()[0] or 0
    second = shared_members(texts.join(promising, "owner", "left_semi"), total // BUCKET_MEMBERS + 1, whole=True)
    shared = second.groupBy("owner").agg(F.collect_list(F.struct("uses", "member")).alias("members"))
    sets = work.write(shared.join(promising, "owner").where(5 * F.size("members") >= 4 * F.col("n")), "shared")

    def link(table: pa.Table) -> pa.Table:
        owners, lists = table["owner"].to_numpy(), table["members"].combine_chunks()
        first = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        pairs = link_sets(lists.flatten().field("member").to_numpy(), first, table["n"].to_numpy())
        head = np.arange(len(owners))
        for _ in range(len(owners)):  # every set takes the smallest label among its links, until none changes
            last = head.copy()
            np.minimum.at(head, pairs[:, 0], last[pairs[:, 1]])
            np.minimum.at(head, pairs[:, 1], last[pairs[:, 0]])
            head = head[head]
            if (head == last).all():
                break
        linked = head != np.arange(len(owners))
        return pa.table({"a": owners[linked], "b": owners[head[linked]]})

    links = _units(sets, work).groupBy("unit").applyInArrow(link, "a long, b long")
    groups = connected_components(links, work, "groups").withColumnRenamed("node", "owner")
    groups = classes.join(groups, "owner", "left").select("set_hash", "n_shingles", F.coalesce("component", "owner").alias("component"))
    return table.join(groups, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
