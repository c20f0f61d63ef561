"""Exact ranks and trailing means when one group holds most rows."""

from __future__ import annotations

import uuid

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchframe.operators.ordering import sorted_rank, trailing_mean


def _persist(folder):
    counter = iter(range(1_000_000))

    def write(df):
        path = str(folder / f"ordering-{next(counter)}")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    return write


def test_ranks_and_trailing_means_match_brute_force(spark, scratch):
    rng = np.random.default_rng(11)
    rows = []
    # player "hot" holds most rows; ties on time are broken by the game id
    for g in range(3000):
        rows.append(("hot", int(rng.integers(0, 500)), f"g{g:05d}", float(rng.integers(0, 12))))
    for p in range(40):
        for g in range(int(rng.integers(1, 30))):
            value = None if g % 7 == 3 else float(rng.integers(0, 12))
            rows.append((f"p{p}", int(rng.integers(0, 500)), f"q{p}-{g}", value))
    df = spark.createDataFrame(rows, "player string, t bigint, game string, v double").repartition(7)

    # Adaptive execution merges range partitions that are small, as every
    # partition of this small test is; without merging, the hot group spreads.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = sorted_rank(df, ["player"], ["t", "game"], _persist(scratch))
        placed = spark.read.parquet(str(scratch / "ordering-0"))
        assert placed.filter("player = 'hot'").select("_part").distinct().count() > 1
        got = trailing_mean(ranked, ["player"], "v", 10).collect()
    finally:
        spark.conf.set(key, before)

    by_player = {}
    for player, t, game, v in rows:
        by_player.setdefault(player, []).append((t, game, v))
    want = {}
    for player, games in by_player.items():
        games.sort()
        for i, (_, game, v) in enumerate(games):
            prev = [x[2] for x in games[max(0, i - 10) : i] if x[2] is not None]
            want[(player, game)] = (i + 1, len(prev), (sum(prev) / len(prev)) if prev else None)
    assert len(got) == len(rows)
    for r in got:
        rank, n, mean = want[(r.player, r.game)]
        assert r["rank"] == rank and r.prev_n == n
        assert (r.prev_mean_v is None and mean is None) or abs(r.prev_mean_v - mean) < 1e-9


GAMES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=20),
        st.one_of(st.none(), st.integers(min_value=0, max_value=9).map(float)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=GAMES, k=st.integers(min_value=1, max_value=4))
def test_trailing_mean_property(spark, scratch, games, k):
    rows = [(p, t, f"g{i:03d}", v) for i, (p, t, v) in enumerate(games)]
    df = spark.createDataFrame(rows, "player string, t bigint, game string, v double")
    ranked = sorted_rank(df, ["player"], ["t", "game"], _persist(scratch / f"prop-{uuid.uuid4().hex}"))
    got = {(r.player, r.game): r for r in trailing_mean(ranked, ["player"], "v", k, block=5).collect()}
    by_player = {}
    for p, t, g, v in rows:
        by_player.setdefault(p, []).append((t, g, v))
    for p, seq in by_player.items():
        seq.sort()
        for i, (_, g, v) in enumerate(seq):
            prev = [x[2] for x in seq[max(0, i - k) : i] if x[2] is not None]
            r = got[(p, g)]
            assert r["rank"] == i + 1 and r.prev_n == len(prev)
            if prev:
                assert abs(r.prev_mean_v - sum(prev) / len(prev)) < 1e-9
            else:
                assert r.prev_mean_v is None
