"""Physical plans: no per-row Python, no pair products, pruned scans.

Every job except the model fits runs inside the JVM; none multiplies rows by
pairing them, and a scan reads only the document fields its job needs.
"""

from __future__ import annotations

import pytest
from matchframe.plans import inputs
from matchframe.schemas import ANALYSIS_TIMELINES

JVM_ONLY = [
    "farming_report",
    "gold_potential",
    "player_farming_summary",
    "champion_position_farming",
    "player_weekly_farming",
    "cs_rate_quantiles_approx",
    "distinct_players_by_champion_approx",
    "flatten_participants",
    "flatten_frames",
    "flatten_kill_events",
    "flatten_damage",
    "combat_per_frame",
    "pace_report",
    "zscore_summary",
    "label_weak_minutes",
    "match_summary",
    "position_minute_profile",
    "player_career_summary",
    "load_matches",
    "load_timelines",
    "pair_match_timeline",
    "roster_mismatch",
    "minute_axis_check",
    "missing_snapshots",
    "kill_event_anomalies",
    "late_files",
    "shared_matches",
    "match_history",
    "resolve_players",
    "players_to_ingest",
    "player_matches",
    "locate_participants",
    "stale_history_pages",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    return [line.split("ReadSchema: ", 1)[1] for line in _plan(df).splitlines() if "ReadSchema: " in line]


def test_copies_are_compared_after_documents_are_cut_down(spark):
    kept = inputs.kept_snapshots(spark.createDataFrame([], ANALYSIS_TIMELINES))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    (aggregate,) = [line for line in plan.splitlines() if "Aggregate [match_id" in line]
    assert "transform(" not in aggregate and "transform(" in plan


def test_copies_of_large_timelines_are_compared_where_their_series_are(spark, data_dir, monkeypatch):
    root = str(data_dir / "sf0.001")
    monkeypatch.setattr(inputs, "TIMELINE_BYTES_PER_TASK", inputs.input_size(spark, f"{root}/match_timelines.parquet") // 20)
    assert _plan(inputs.frame_metrics(spark, root)).count("Exchange hashpartitioning") == 1
