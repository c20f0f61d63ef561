"""Groups of near copies, found through the MinHash signatures they share.

A document is the set of its sequences of three words.  Its signature holds the
smallest member of the set under each of 64 hash functions, so two signatures
agree in as many places as the sets are similar:

1. Documents with equal sets are one class from here on.
2. Each class is posted under every place and value of its signature.  Linked
   classes agree in 40 places or more (at a similarity of 0.85, fewer happen
   once in a million pairs), so classes with fewer shared postings drop out.
3. Merging starts with the least used postings of each class, as many as make
   sure that linked classes meet in one.  The long ones are skipped: they are
   only looked up for pairs that have met.
4. Pairs with enough agreement are compared by their full sets, unless links
   found before connect them already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import connected_components
from matchframe.llm.text_arrays import hash_words, mix, text_bytes, text_slices
from matchframe.llm.work_tables import WorkTables

SHINGLE = 3
PLACES = 64
AGREEING = 40
LEADERS = 16
TILE = 1000
COMMONEST = 1000


def shingle_sets(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For slices of the texts: their rows, all distinct shingles in order of text and hash, and the first of each text.

    Fewer than three words make one shingle; no words make none.
    """
    factors = mix(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
    for row, stop in text_slices(column):
        words = hash_words(*text_bytes(column.slice(row, stop - row)))
        count = np.diff(words.first)
        last = np.repeat(words.first[1:], count) - np.arange(len(words.hashes))  # words from here to the end of the text
        total = words.hashes * factors[0]
        for i in range(1, SHINGLE):
            total[:-i] += np.where(last[:-i] > i, words.hashes[i:] * factors[i], np.uint64(0))
        whole = last >= np.minimum(np.repeat(count, count), SHINGLE)
        text = np.repeat(np.arange(len(count)), count)[whole]
        members = mix(total[whole])
        order = np.lexsort((members, text))
        members, text = members[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (members[1:] != members[:-1]) | (text[1:] != text[:-1])
        yield slice(row, stop), members[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def signatures(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, the smallest of its members under each hash function, as 32 bits; empty sets give 0."""
    found = np.zeros((len(first) - 1, PLACES), dtype=np.uint32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for place, (factor, shift) in enumerate(mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)).reshape(-1, 2)):
            smallest = np.minimum.reduceat((members ^ shift) * (factor | np.uint64(1)), first[filled])
            found[filled, place] = mix(smallest) >> np.uint64(32)
    return found


def set_sums(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set: the sum of its scrambled members."""
    running = np.append(np.zeros(1, dtype=np.uint64), np.cumsum(mix(members + np.uint64(1)), dtype=np.uint64))
    return np.diff(running[first]).view(np.int64)


def signature_table(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (a sum over the set) and signature of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, members, first in shingle_sets(batch.column(1)):
                found = signatures(members, first)
                postings = pa.FixedSizeListArray.from_arrays(pa.array(found.view(np.int32).ravel()), PLACES).cast(pa.list_(pa.int32()))
                part = [batch.column(0)[rows], pa.array(np.diff(first)), pa.array(set_sums(members, first)), postings]
                yield pa.RecordBatch.from_arrays(part, names=["doc_id", "n_shingles", "set_hash", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, set_hash long, signature array<int>")


def shared_postings(classes: DataFrame, work: WorkTables) -> DataFrame:
    """owner, n and postings, the (uses, place and value) that a class shares with others, least used first.

    Only classes with enough of them to be linked are returned.
    """
    key = F.posexplode("signature").alias("place", "value")
    postings = classes.select("owner", key).select("owner", F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("key"))
    uses = work.write(postings.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1"), "uses")
    # A fixed number of the most used postings is looked up without a shuffle, so that none of them gathers in one task.
    top = F.broadcast(uses.orderBy(F.desc("uses"), "key").limit(COMMONEST))
    rest = uses.join(top, "key", "left_anti")
    common = postings.join(top, "key")
    others = postings.join(top, "key", "left_anti").join(rest.hint("shuffle_hash"), "key")
    shared = common.unionByName(others).groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("postings")).where(F.size("postings") >= AGREEING)
    return shared.join(classes.select("owner", "n"), "owner")


class Found:
    """Links found so far in one task, as the smallest member that each set is connected to."""

    def __init__(self, groups: np.ndarray):
        self.head = np.unique(groups, return_index=True, return_inverse=True)
        self.head = self.head[1][self.head[2]]

    def connect(self, i: int, others: np.ndarray) -> None:
        heads = np.unique(np.append(self.head[others], self.head[i]))
        self.head[np.isin(self.head, heads)] = heads[0]


def link_sets(members: np.ndarray, first: np.ndarray, postings: np.ndarray, posted: np.ndarray, groups: np.ndarray, leaders: np.ndarray | None = None) -> np.ndarray:
    """Pairs (i, j) of sets with a Jaccard similarity of 0.85 or more that connect sets of different ``groups``.

    Set i holds ``members[first[i]:first[i + 1]]`` and shares the postings
    ``postings[posted[i]:posted[i + 1]]``, least used first.  No pair is
    returned that those before it connect.  With ``leaders``, only these
    are compared with all others.
    """
    count, size, shared = len(groups), np.diff(first), np.diff(posted)
    _, member = np.unique(members, return_inverse=True)
    _, posting = np.unique(postings, return_inverse=True)
    owner = np.repeat(np.arange(count), shared)
    early = np.arange(len(posting)) - np.repeat(posted[:-1], shared) <= np.repeat(shared - AGREEING, shared)
    holders = owner[early][np.argsort(posting[early], kind="stable")]
    start = np.searchsorted(np.sort(posting[early]), np.arange(posting.max(initial=0) + 2))
    found, links = Found(groups), []
    mine, has = np.zeros(posting.max(initial=0) + 1, dtype=bool), np.zeros(member.max(initial=0) + 1, dtype=bool)

    def picked(values: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        return values[np.repeat(at - (np.cumsum(length) - length), length) + np.arange(length.sum())]

    for i in range(count) if leaders is None else leaders:
        own = posting[posted[i] : posted[i + 1]]
        short = own[: shared[i] - AGREEING + 1]
        met = np.unique(picked(holders, start[short], start[short + 1] - start[short]))
        if leaders is None:
            met = met[met > i]
        met = met[(found.head[met] != found.head[i]) & (100 * np.minimum(size[met], size[i]) >= 85 * np.maximum(size[met], size[i]))]
        if not len(met):
            continue
        mine[own] = True
        agreeing = np.add.reduceat(mine[picked(posting, posted[met], shared[met])], np.cumsum(shared[met]) - shared[met], dtype=np.int64)
        mine[own] = False
        met = met[agreeing >= AGREEING]
        if not len(met):
            continue
        has[member[first[i] : first[i + 1]]] = True
        common = np.add.reduceat(has[picked(member, first[met], size[met])], np.cumsum(size[met]) - size[met], dtype=np.int64)
        has[member[first[i] : first[i + 1]]] = False
        linked = met[100 * common >= 85 * (size[i] + size[met] - common)]
        if len(linked):
            found.connect(i, linked)
            links.append(np.c_[np.full(len(linked), i), linked])
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.int64)


def _links(sets: DataFrame, units: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of each unit; ``units`` holds unit, owner, group and leads."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        owners, groups, leads, n = (table[c].to_numpy() for c in ("owner", "group", "leads", "n"))
        members = np.frombuffer(b"".join(table["members"].to_pylist()), dtype=np.uint64)
        keys = pa.concat_arrays(table["postings"].chunks)
        posted = np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
        pairs = link_sets(members, np.append(0, np.cumsum(n)), keys.flatten().to_numpy(), posted, groups, np.flatnonzero(leads) if leads.any() else None)
        return pa.table({"a": owners[pairs[:, 0]], "b": owners[pairs[:, 1]]})

    return sets.join(units.distinct(), "owner").groupBy("unit").applyInArrow(link, "a long, b long")


def _set_table(documents: DataFrame, classes: DataFrame, promising: DataFrame, work: WorkTables) -> DataFrame:
    """owner, n, members and postings of each class, the members taken from one of its texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, members, first in shingle_sets(batch.column(2)):
                same = pc.equal(pa.array(set_sums(members, first)), batch.column(1)[part])
                sets = pa.array([members[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], sets], names=["owner", "members"]).filter(same)

    # Written first, so that Spark knows how few they are before it would shuffle all texts.
    wanted = work.write(classes.join(promising.select("owner"), "owner").select("smallest", "owner", "set_hash"), "wanted")
    texts = documents.select(F.col("doc_id").cast("long").alias("smallest"), "text").join(wanted, "smallest")
    # Repeated rows give a class several times.
    sets = texts.select("owner", "set_hash", "text").mapInArrow(rows, "owner long, members binary").dropDuplicates(["owner"])
    return sets.join(promising.select("owner", "n", F.col("postings.key").alias("postings")), "owner")


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id of its group) and kept.

    Compares words between white space, A-Z as a-z, over the whole text.  Two
    documents link when their sets of three-word sequences have a Jaccard
    similarity of 0.85 or more; ``kept`` marks the one of each group that gives
    it its id.  Documents without words, and NULL texts, link with nothing; so
    do rows without an id, whose component_id and kept are NULL.  Rows that
    share an id are told apart by their texts.  An empty table gives an empty
    result.
    """
    work = WorkTables(documents.sparkSession, "near_copies")
    table = work.write(signature_table(documents), "signatures")
    classes = table.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash", "n_shingles")
    classes = classes.agg(F.min("doc_id").alias("smallest"), F.first("signature").alias("signature")).withColumn("owner", F.xxhash64("set_hash", "n_shingles"))
    classes = work.write(classes, "classes")
    promising = work.write(shared_postings(classes.select("owner", F.col("n_shingles").alias("n"), "signature"), work), "promising")
    sets = work.write(_set_table(documents, classes, promising, work), "sets")

    # Blocks are what short postings connect.  Small ones are compared as they are.
    short = F.explode(F.slice("postings", F.lit(1), F.size("postings") - AGREEING + 1)).alias("posting")
    short = promising.select("owner", short).select("owner", "posting.key")
    heads = short.groupBy("key").agg(F.min("owner").alias("head"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    blocks = connected_components(short.join(heads, "key").select(F.col("owner").alias("a"), F.col("head").alias("b")), work, "blocks")
    blocks = blocks.withColumnRenamed("node", "owner").withColumnRenamed("component", "block")
    blocks = work.write(blocks.join(blocks.groupBy("block").agg(F.count("*").alias("in_block")), "block"), "block-members")
    spread = lambda key, rows: F.pmod(F.xxhash64(key), F.lit(rows // TILE + 1))
    small = blocks.where(F.col("in_block") <= TILE)
    alone = [F.col("owner").alias("group"), F.lit(False).alias("leads")]
    links = work.write(_links(sets, small.select(spread("block", small.count()).alias("unit"), "owner", *alone)), "links")

    # In large ones, classes with the same most used posting are first compared with a few leaders.  That connects
    # most of a large group of copies, in steps as many as its members.
    large = blocks.where(F.col("in_block") > TILE).join(promising.select("owner", F.element_at("postings.key", -1).alias("key")), "owner")
    large = large.join(large.groupBy("block", "key").agg(F.count("*").alias("rows")), ["block", "key"])
    leads = F.pmod(F.xxhash64("owner", F.lit(1)), "rows") < LEADERS
    parts = F.ceil(F.col("rows") / TILE).cast("int")
    parts = F.explode(F.when(leads, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("owner"), parts).cast("int")))).alias("part")
    led = large.select("owner", F.col("owner").alias("group"), leads.alias("leads"), "block", "key", parts)
    led = work.write(_links(sets, led.select(F.xxhash64("block", "key", "part").alias("unit"), "owner", "group", "leads")), "led-links")
    groups = connected_components(led, work, "led").withColumnRenamed("node", "owner")
    groups = large.select("owner").join(groups, "owner", "left").select("owner", F.coalesce("component", "owner").alias("group"))

    # What is left are the short postings where several groups meet.  Each is compared with the largest of them and
    # with the rest, tile by tile; within the largest there is nothing left to connect.
    meeting = work.write(short.join(groups, "owner"), "meeting")
    met = meeting.groupBy("key", "group").agg(F.count("*").alias("rows")).groupBy("key")
    met = met.agg(F.max_by("group", "rows").alias("main"), F.max("rows").alias("in_main"), F.sum("rows").alias("rows")).where("rows > in_main")
    meeting = meeting.join(met, "key")
    tiles = lambda rows: F.ceil(rows / TILE).cast("int")
    main, others = tiles(F.col("in_main")), tiles(F.col("rows") - F.col("in_main"))
    unit = lambda kind, a, b: F.xxhash64("key", F.lit(kind), a, b)
    own = lambda count: F.pmod(F.xxhash64("owner"), count).cast("int")
    each = lambda count, make: F.transform(F.sequence(F.lit(0), count - 1), make)
    of_main = each(others, lambda other: unit("main", own(main), other))
    of_rest = F.concat(each(main, lambda m: unit("main", m, own(others))), each(others, lambda o: unit("rest", F.least(o, own(others)), F.greatest(o, own(others)))))
    few = F.array(spread("key", meeting.count()))
    units = F.explode(F.when(F.col("rows") <= TILE, few).when(F.col("group") == F.col("main"), of_main).otherwise(of_rest)).alias("unit")
    rest = work.write(_links(sets, meeting.select(units, "owner", "group", F.lit(False).alias("leads"))), "rest-links")

    groups = connected_components(links.union(led).union(rest), work, "groups").withColumnRenamed("node", "owner")
    groups = classes.join(groups, "owner", "left").select("set_hash", "n_shingles", "smallest", F.coalesce("component", "owner").alias("component"))
    groups = groups.join(groups.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    found = table.join(groups.select("set_hash", "n_shingles", "component_id"), ["set_hash", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
