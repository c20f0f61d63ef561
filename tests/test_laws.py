"""Laws the series and model jobs must obey over whole generated and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchframe import METRICS, PARTICIPANT_KEY
from matchframe.plans import inputs, series


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_differences_sum_to_last_minus_first(spark, root):
    cum = inputs.cumulative_series(spark, root)
    ends = cum.groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.max_by(m, "frame_idx") - F.min_by(m, "frame_idx")).alias(f"{m}_span") for m in METRICS],
    )
    sums = inputs.minute_intervals(spark, root).groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("k"), *[F.sum(f"{m}_diff").alias(f"{m}_sum") for m in METRICS]
    )
    joined = ends.join(sums, list(PARTICIPANT_KEY), "left")
    bad = joined.filter(
        (F.coalesce(F.col("k"), F.lit(0)) != F.col("n") - 1)
        | F.exists(
            F.array(*[F.coalesce(F.col(f"{m}_sum"), F.lit(0)) != F.coalesce(F.col(f"{m}_span"), F.lit(0)) for m in METRICS]),
            lambda x: x,
        )
    )
    assert bad.count() == 0


def test_running_combat_totals_never_decrease(spark, root):
    cum = inputs.cumulative_series(spark, root)
    w = Window.partitionBy(*PARTICIPANT_KEY).orderBy("frame_idx")
    drops = cum.select(
        *[(F.col(m) < F.lag(m).over(w)).alias(m) for m in ("kills", "assists", "deaths", "damage_done", "damage_received")]
    ).filter(F.col("kills") | F.col("assists") | F.col("deaths") | F.col("damage_done") | F.col("damage_received"))
    assert drops.count() == 0


def test_zscores_have_mean_zero_and_unit_spread(spark, root):
    pace = series.pace_report(spark, root).filter(F.col("z").isNotNull())
    stats = pace.groupBy(*PARTICIPANT_KEY).agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"))
    assert stats.filter((F.abs("m") > 1e-9) | (F.abs(F.col("s") - 1) > 1e-9)).count() == 0
