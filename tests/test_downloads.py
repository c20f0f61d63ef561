"""Choosing the matches a download stores, on hand-built tables.

Players, ids and games are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import builders as b
from matchframe.operators import players as pl
from matchframe.schemas import INGEST_REQUESTS, MATCH_LISTS, SUMMONER_PROFILES

T = dt.datetime(2026, 3, 2, 9, 0, 0)


def _tables(spark, num_matches, force=None):
    requests = spark.createDataFrame([(1, "Ann", T, num_matches, force), (2, "nobody", T, None, None)], INGEST_REQUESTS)
    profiles = spark.createDataFrame([("Ann", "i", "a", "PA", "Ann", 1, 0, 30, T)], SUMMONER_PROFILES)
    ids = [f"M{i}" for i in range(1, 9)]
    lists = spark.createDataFrame([("PA", 0, T, ids)], MATCH_LISTS)
    docs = [
        b.match_row(f"data/Ann/match_{m}.json", m, ["PA"], [b.participant("PA", 1, 0)], 600, mode="ARAM" if m in ("M2", "M4") else "CLASSIC")
        for m in ids
    ]
    timelines = [b.timeline_row(f"data/Ann/match_{m}_timeline.json", m, ["PA"], [b.frame(0, {}, [])]) for m in ("M1", "M5")]
    return requests, profiles, pl.match_history(lists), b.match_docs(spark, docs), b.match_timelines(spark, timelines)


def test_mode_filter_runs_before_counting(spark):
    selected = pl.select_matches_to_ingest(*_tables(spark, None)).orderBy("request_id", "rank").collect()
    assert [(r.request_id, r.rank, r.match_id) for r in selected] == [
        (1, 1, "M1"),
        (1, 2, "M3"),
        (1, 3, "M5"),
        (1, 4, "M6"),
        (1, 5, "M7"),
    ]
    assert [r.has_timeline for r in selected] == [True, False, True, False, False]
    assert not any(r.overwrite for r in selected)


def test_zero_keeps_none_and_negative_keeps_all(spark):
    assert pl.select_matches_to_ingest(*_tables(spark, 0)).count() == 0
    every = pl.select_matches_to_ingest(*_tables(spark, -1, True)).collect()
    assert sorted(r.match_id for r in every) == ["M1", "M3", "M5", "M6", "M7", "M8"]
    assert all(r.overwrite for r in every)
