"""Jobs without a fixed result, checked against brute force or their stated laws."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

import builders as b
from matchframe.plans import farming


def test_rate_quantiles_are_actual_rates_within_rank_tolerance(spark, data_dir):
    root = str(data_dir / "sf0.01")
    report = farming.farming_report(spark, root)
    flat = {
        (r.match_id, r.participant_id): r
        for r in farming.fm.farming_report(farming.inputs.participants(spark, root), keep=["game_mode", "position"]).collect()
    }
    groups = defaultdict(list)
    for r in flat.values():
        if r.game_mode == "CLASSIC" and r.cs_per_minute is not None:
            groups[r.position].append(r.cs_per_minute)
    assert report.count() == len(flat)
    got = {r.position: r for r in farming.cs_rate_quantiles_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for pos, rates in groups.items():
        rates = sorted(rates)
        n = len(rates)
        row = got[pos]
        assert row.n == n
        assert row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert v in rates
            ranks = [i + 1 for i, x in enumerate(rates) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_players_close_to_exact(spark, data_dir):
    root = str(data_dir / "sf0.01")
    exact = defaultdict(set)
    for r in farming.inputs.participants(spark, root).collect():
        if r.puuid is not None:
            exact[r.champion_name].add(r.puuid)
    got = {r.champion_name: r.approx_players for r in farming.distinct_players_by_champion_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for champ, players in exact.items():
        assert abs(got[champ] - len(players)) <= max(1, math.ceil(0.05 * len(players)))
