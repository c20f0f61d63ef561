"""Exact per-group ranks and trailing means that stay spread when one group is huge.

A window partitioned by a group key sorts and scans each group in one task,
so one very active player (a group holding a large share of all rows) would
land on a single executor.  These operators never key a shuffle by the group
alone:

* :func:`sorted_rank` sorts by (group, order) with a range-partitioned
  shuffle, whose sampled bounds cut a huge group into many partitions; each
  row's rank is the count of its group's rows in earlier partitions plus its
  position in its own partition.
* :func:`trailing_mean` cuts each group's ranks into blocks and hands the last
  ``k`` rows of a block to the next one, so every shuffle key is a (group,
  block) pair.
* :func:`running_max` takes the maximum within each partition of such a sort
  and carries on those of the group's earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placed_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str], persist) -> DataFrame:
    """Sort rows by (group, order) over all partitions and add ``_part``, the partition of each.

    Rows equal in all of these share a partition.  ``persist`` writes a
    DataFrame and reads it back (a lineage cut): the partition each row fell
    into must be fixed before it is used, since a recomputed range shuffle
    could sample different bounds.
    """
    return persist(df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))


def sorted_rank(df: DataFrame, group: Sequence[str], order: Sequence[str], persist) -> DataFrame:
    """Add ``rank``: the 1-based position of each row within its group by ``order``.

    ``order`` must make rows unique within a group.  For ``persist``, see
    :func:`placed_in_order`.
    """
    group, order = list(group), list(order)
    placed = placed_in_order(df, group, order, persist)
    counts = placed.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*group, "_part", F.coalesce(before, F.lit(0)).alias("_off"))
    inner = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (
        placed.join(offsets, [*group, "_part"])
        .withColumn("rank", (F.col("_off") + inner).cast("long"))
        .drop("_part", "_off")
    )


def trailing_mean(ranked: DataFrame, group: Sequence[str], value: str, k: int, block: int = 100_000) -> DataFrame:
    """Per (group, rank): mean and count of ``value`` over the ``k`` preceding ranks.

    ``ranked`` holds ``rank`` from :func:`sorted_rank`.  Rows without
    predecessors get count 0 and a NULL mean.  NULL values are skipped, as
    ``avg`` skips them.  A task holds ``block`` ranks of a group at a time, or
    ``k`` if that is more.
    """
    size = max(block, k)
    at = F.col("rank") - 1
    own = F.floor(at / size)
    # The last k rows of a block come before the first ones of the next.
    blocks = F.when(at % size >= size - k, F.array(own, own + 1)).otherwise(F.array(own))
    before = Window.partitionBy(*group, "_block").orderBy("rank").rowsBetween(-k, -1)
    return (
        ranked.withColumn("_block", F.explode(blocks))
        .withColumn(f"prev_mean_{value}", F.avg(value).over(before))
        .withColumn("prev_n", F.count(value).over(before))
        .filter(F.col("_block") == own)
        .drop("_block")
    )


def running_max(placed: DataFrame, group: Sequence[str], order: str, value: str, name: str, include_own: bool) -> DataFrame:
    """Add ``name``: the group's greatest ``value`` among rows of smaller ``order``, an integer column.

    With ``include_own``, rows of equal ``order`` count too.  ``placed`` comes
    from :func:`placed_in_order` by the same group and order.
    """
    group = list(group)
    tops = placed.groupBy(*group, "_part").agg(F.max(value).alias("_top"))
    earlier_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*group, "_part", F.max("_top").over(earlier_parts).alias("_carried"))
    here = Window.partitionBy(*group, "_part").orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if include_own else -1)
    return (
        placed.withColumn("_here", F.max(value).over(here))
        .join(carried, [*group, "_part"])
        .withColumn(name, F.greatest("_here", "_carried"))
        .drop("_here", "_carried")
    )
