"""Mix sources to target shares by entropy balancing.

Each source gets a target number of words.  Within a source, every document
gets an expected number of copies between 0 and ``cap``: the rates closest in
entropy to one copy each that meet the target.  They have the form
``cap * sigmoid(base + tilt * sqrt(size))`` with one tilt per source, the
solution of a convex dual that Newton steps find for all sources at once.
The divergence of a document counts by the square root of its size, so that
neither the long nor the short documents bear the whole change.

Rates depend on source and size alone.  All steps therefore run on the counts
of documents per (source, size), which are exact and far fewer than documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.work_tables import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 1024


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Add ``target`` to (key, source, source_size).

    Sources in code point order, NULL last, get the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``cap`` times the
    source's size; the excess is shared out again by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * cap
    # Sources fill up in the order of full / weight; the first that does not sets the level.
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("weight", weight)
        .withColumn("full", full.cast("double"))
        .withColumn("ratio", F.col("full") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
        .select("key", "source", "source_size", F.least("full", F.coalesce(F.col("weight") * F.col("level"), "full")).alias("target"))
    )


def _rate(tilt, size, cap: float):
    return cap / (1 + F.exp(F.lit(math.log(cap - 1)) - tilt * F.sqrt(size)))


def solve_tilts(cells: DataFrame, targets: DataFrame, work: WorkTables, cap: float, tolerance: float = 1e-5, most_steps: int = 60) -> DataFrame:
    """The tilt of each source: Newton steps, halving the bracket where a step leaves it.

    A tilt that meets its target within ``tolerance`` stays while others go on.

    Sources whose target is all that ``cap`` allows have no finite tilt and get no row.
    """
    widest = 60 / F.sqrt(F.greatest("mean_size", F.lit(1.0)))
    mean = cells.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    state = targets.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * cap * (1 - 1e-9))).join(mean, "key").select("key", "target", F.lit(0.0).alias("tilt"), (-widest).alias("low"), widest.alias("high"))
    state = work.write(state, "tilts-0")
    for step in range(1, most_steps + 1):
        rate = _rate(F.col("tilt"), F.col("size"), cap)
        words = F.col("n") * F.col("size") * rate
        short = F.col("words") < F.col("target")
        newton = F.col("tilt") + (F.col("target") - F.col("words")) / F.when(F.col("slope") > 0, F.col("slope"))
        moved = (
            cells.join(state.drop("error"), "key")
            .groupBy("key", "target", "tilt", "low", "high")
            .agg(F.sum(words).alias("words"), F.sum(words * (1 - rate / cap) * F.sqrt("size")).alias("slope"))
            .withColumn("error", F.abs(F.col("words") - F.col("target")) / F.col("target"))
            .withColumns({"low": F.when(short, F.col("tilt")).otherwise(F.col("low")), "high": F.when(short, F.col("high")).otherwise(F.col("tilt")), "newton": newton})
            .select(
                "key",
                "target",
                F.when(F.col("error") < tolerance, F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
                "low",
                "high",
                "error",
            )
        )
        state = work.write(moved, f"tilts-{step}")
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            break
    return state.select("key", "tilt")


def round_cells(cells: DataFrame, tilts: DataFrame, targets: DataFrame, work: WorkTables, cap: int, most_moves: int = 8) -> DataFrame:
    """Whole numbers of copies per (key, size), close to the target in words.

    Rounding the running sums from large to small sizes leaves an error of one
    large document at most.  Single copies that fit the error best are then
    added or taken away, until no source gains a thousandth of its target.
    """
    running = Window.partitionBy("key").orderBy(F.desc("size"))
    exact = F.sum(F.col("n") * F.col("rate")).over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounded = (
        cells.join(tilts, "key", "left")
        .withColumn("rate", F.coalesce(_rate(F.col("tilt"), F.col("size"), float(cap)), F.lit(float(cap))))
        .withColumn("reached", F.floor(exact + 0.5))
        .withColumn("copies", F.col("reached") - F.coalesce(F.lag("reached").over(running), F.lit(0)))
        .select("key", "size", "n", F.least("copies", F.col("n") * cap).alias("copies"))
    )
    rounded = work.write(rounded, "copies-0")
    for move in range(1, most_moves + 1):
        off = rounded.groupBy("key").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).join(targets, "key").select("key", "target", (F.col("target") - F.col("words")).alias("off"))
        possible = F.when(F.col("off") > 0, F.col("copies") < F.col("n") * cap).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("off") - F.col("size"))
        best = (
            rounded.join(off, "key")
            .where(possible & (F.abs("off") - left > F.col("target") / 1000))
            .groupBy("key")
            .agg(F.min(F.struct(left.alias("left"), "size", F.when(F.col("off") > 0, 1).otherwise(-1).alias("change"))).alias("move"))
            .select("key", "move.size", "move.change")
        )
        best = work.write(best, f"moves-{move}")
        if best.isEmpty():
            break
        rounded = rounded.join(best, ["key", "size"], "left").select("key", "size", "n", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))
        rounded = work.write(rounded, f"copies-{move}")
    return rounded


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, cap: int = 2) -> DataFrame:
    """How often a mix takes each document, so that sources reach their target shares.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: doc_id, size (words; 0 for a NULL or empty
    text), source, source_size, target (words of the source in the mix),
    copies (0 to ``cap``) and taken (copies times size).  Documents without
    words get no copy.  NULL is a source of its own.  An empty table gives an
    empty result.  Which documents get the copies depends on a hash of
    ``doc_id`` alone, so reruns agree.
    """
    work = WorkTables(documents.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # joins need a key for NULL too
    sizes = work.write(documents.select("doc_id", "source", key.alias("key"), size.alias("size")), "sizes")
    cells = work.write(sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "cells")
    totals = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = work.write(source_targets(totals, weights, share, float(cap)), "targets")
    cells = cells.where("size > 0").select("key", "size", "n")
    rounded = round_cells(cells, solve_tilts(cells, targets, work, float(cap)), targets.select("key", "target"), work, cap)

    # Documents of a cell are ranked by hash in buckets, so that no cell has to be sorted in one task.
    bucket = F.shiftrightunsigned("order", 64 - int(math.log2(RANK_BUCKETS)))
    keyed = sizes.withColumn("order", F.xxhash64("doc_id")).withColumn("bucket", bucket)
    before = Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = keyed.groupBy("key", "size", "bucket").agg(F.count("*").alias("in_bucket")).withColumn("before", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)))
    places = places.join(rounded, ["key", "size"], "left").join(targets.drop("source"), "key")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("order", "doc_id"))
    every = F.floor(F.col("copies") / F.col("n"))
    extra = (F.col("rank") <= F.col("copies") - every * F.col("n")).cast("long")
    return (
        keyed.join(places, ["key", "size", "bucket"])
        .withColumn("rank", rank)
        .select("doc_id", "size", "source", "source_size", "target", F.coalesce(every + extra, F.lit(0)).cast("long").alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
