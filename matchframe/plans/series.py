"""Per-frame and per-minute series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import farming as fm
from matchframe.operators import series as ser
from matchframe.operators.documents import SNAPSHOTS, kept_timelines, timeline_fields
from matchframe.operators.flatten import flatten_frames
from matchframe.plans import inputs
from matchframe.plans.storage import input_version, persist_table, work_root


def combat_per_frame(spark: SparkSession, root: str) -> DataFrame:
    """Kills, deaths, assists and damage per participant and frame."""
    return inputs.frame_metrics(spark, root).drop("cs", "gold")


def cumulative_series(spark: SparkSession, root: str) -> DataFrame:
    """The seven cumulative metrics per participant and frame, persisted for reuse."""
    series = inputs.cumulative_series(spark, root)
    return persist_table(series, f"{work_root(spark, root)}/series")


def minute_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Start value and change of each metric per participant and minute, persisted."""
    return persist_table(inputs.minute_intervals(spark, root), intervals_folder(spark, root))


def intervals_folder(spark: SparkSession, root: str) -> str:
    """Where the minute intervals of the timelines as they are now are kept."""
    return f"{work_root(spark, root)}/intervals/input={input_version(spark, f'{root}/match_timelines.parquet')}"


def pace_report(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: cs, z-score, near-mean flag, pace curves and band."""
    frames = flatten_frames(kept_timelines(inputs.analysis_timelines(spark, root), timeline_fields(SNAPSHOTS)))
    return ser.pace_report(frames)


def zscore_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per participant: the flagged frames and the review advice."""
    return ser.zscore_summary(pace_report(spark, root))


def outside_zscore_minutes(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Minutes whose creep gain is far from the participant's usual gain."""
    return ser.outside_zscore_minutes(inputs.minute_intervals(spark, root), threshold)


def label_weak_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Weak or strong per participant minute by the creep-score and deaths rule."""
    return ser.label_weak_minutes(inputs.minute_intervals(spark, root))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per participant with a timeline: header, KDA and per-minute averages."""
    return ser.match_summary(inputs.participants(spark, root), inputs.cumulative_series(spark, root))


def position_minute_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reference curves: mean creep and gold gain per position and minute."""
    return fm.position_minute_profile(inputs.minute_intervals(spark, root), inputs.participants(spark, root))


def champion_minute_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reference curves: mean creep and gold gain per champion and minute."""
    return fm.champion_minute_profile(inputs.minute_intervals(spark, root), inputs.participants(spark, root))


def lane_opponent_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per classic match and lane: creep and gold gap between opponents at minutes 10 and 15."""
    return ser.lane_opponent_gap(inputs.team_participants(spark, root), inputs.cumulative_series(spark, root))


def champion_matchup_winrate(spark: SparkSession, root: str) -> DataFrame:
    """Per lane position and pair of opposing champions: games, wins and win share."""
    return ser.champion_matchups(inputs.team_participants(spark, root))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player: classic games with timelines and mean per-minute metrics."""
    summary = ser.match_summary(
        inputs.participants(spark, root), inputs.cumulative_series(spark, root), keep=["puuid", "game_mode"]
    )
    return fm.player_career_summary(summary)


def gap_filled_series(spark: SparkSession, root: str) -> DataFrame:
    """The seven cumulative metrics for every minute, missing snapshots filled with the last known value."""
    return inputs.gap_filled_series(spark, root)
