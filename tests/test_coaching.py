"""The coaching report against the analyses it sums up, and laws of fights and causes of death."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from matchframe.plans import coaching, inputs


def test_longer_gaps_never_take_a_kill_out_of_all_fights(spark, data_dir):
    root = str(data_dir / "sf0.001")
    kills = [coaching.team_fights(spark, root, max_gap_s=gap).agg(F.sum("n_kills")).first()[0] or 0 for gap in (5, 15, 60)]
    assert kills == sorted(kills) and kills[-1] > 0


def test_shares_of_damage_add_up(spark, data_dir):
    shares = coaching.death_causes(spark, str(data_dir / "odd")).groupBy("puuid").agg(F.sum("damage_share").alias("total")).where("total IS NOT NULL")
    assert shares.where("abs(total - 1) > 1e-9").count() == 0
