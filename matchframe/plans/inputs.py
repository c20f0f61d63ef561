"""Shared first steps of the jobs: landed tables, kept copies and flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import documents as docs
from matchframe.operators import flatten, ratings
from matchframe.operators import series as ser
from matchframe.plans.storage import input_size
from matchframe.schemas import ANALYSIS_TIMELINES, FRAME_TIMES, TIMELINE_COUNTS
from matchframe.sources.tables import load_landings, load_narrowed, load_table, table_path

TIMELINE_BYTES_PER_TASK = 16 << 20
"""Bytes of landed timelines whose series one task works out.  Unpacked and sorted, they take about ten times as much memory."""


def match_docs(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "match_docs")


def match_timelines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "match_timelines")


def analysis_timelines(spark: SparkSession, root: str) -> DataFrame:
    """match_timelines narrowed to the snapshot and kill-event fields analyses read."""
    return load_narrowed(spark, root, "match_timelines", ANALYSIS_TIMELINES)


def timeline_counts(spark: SparkSession, root: str) -> DataFrame:
    """match_timelines narrowed to what frame and event counts read."""
    return load_narrowed(spark, root, "match_timelines", TIMELINE_COUNTS)


def match_landings(spark: SparkSession, root: str, roster: bool = False) -> DataFrame:
    """match_docs narrowed to path, landing time and validity (see load_landings)."""
    return load_landings(spark, root, "match_docs", roster)


def timeline_landings(spark: SparkSession, root: str, roster: bool = False) -> DataFrame:
    """match_timelines narrowed to path, landing time and validity (see load_landings)."""
    return load_landings(spark, root, "match_timelines", roster)


def participants(spark: SparkSession, root: str) -> DataFrame:
    """Flattened participants of every kept match copy."""
    return flatten.flatten_participants(docs.kept_matches(match_docs(spark, root)))


def participants_with_start(spark: SparkSession, root: str) -> DataFrame:
    """Flattened participants plus ``game_start`` of the kept match copy."""
    flat = flatten.flatten_participants(docs.kept_matches(match_docs(spark, root)), keep=["game_creation"])
    return flat.withColumn("game_start", docs.epoch_ms_to_timestamp(flat["game_creation"])).drop("game_creation")


def team_participants(spark: SparkSession, root: str) -> DataFrame:
    """Flattened participants with ``team_id``, ``win`` and ``game_start``."""
    fields = {**docs.match_fields(), "participants": docs.participant_parts(*docs.PARTICIPANT_PARTS, "teamId", "win")}
    kept = docs.kept_matches(match_docs(spark, root), fields)
    flat = flatten.flatten_participants(kept, {"teamId": "team_id", "win": "win"}, keep=["game_creation"])
    return flat.withColumn("game_start", docs.epoch_ms_to_timestamp(flat["game_creation"])).drop("game_creation")


def kept_snapshots(timelines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Kept copy of every timeline document, cut down to the metrics of its snapshots."""
    return docs.kept_timelines(timelines, {"snapshots": flatten.snapshot_metrics(docs.frame_parts(*docs.FRAME_PARTS))}, partitions)


def series_partitions(spark: SparkSession, root: str) -> int:
    """Into how many partitions the matches are dealt for their series: the more, the larger the timelines are."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-input_size(spark, table_path(root, "match_timelines")) // TIMELINE_BYTES_PER_TASK))


def spread_matches(spark: SparkSession, root: str, kept: DataFrame) -> DataFrame:
    """``kept`` timelines, dealt to more tasks if they are too many for the session's number of shuffle partitions.

    A snapshot takes many times more room as rows that are sorted for windows
    than in its kept copy, so copies are moved before they are flattened.
    """
    wanted = series_partitions(spark, root)
    return kept.repartition(wanted, "match_id") if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else kept


def frame_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-snapshot cs, gold and combat of every kept timeline copy.

    Large timelines are dealt to more tasks before their copies are compared,
    as that sorts all copies of a task's matches.
    """
    wanted = series_partitions(spark, root)
    more = wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    return flatten.frame_metrics(kept_snapshots(analysis_timelines(spark, root), more))


def cumulative_series(spark: SparkSession, root: str) -> DataFrame:
    return ser.cumulative_series(frame_metrics(spark, root))


def minute_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ser.minute_intervals(cumulative_series(spark, root))


def decided_games(spark: SparkSession, root: str) -> DataFrame:
    """Classic games with a clear winner, with roster, sides and winner."""
    fields = {
        "roster": F.col("metadata.participants"),
        "game_mode": F.col("info.gameMode"),
        "participants": docs.participant_parts("teamId", "win"),
    }
    return ratings.decided_games(docs.kept_matches(match_docs(spark, root), fields))


def frame_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of frames of every stored timeline."""
    timelines = load_narrowed(spark, root, "match_timelines", FRAME_TIMES)
    return docs.kept_timelines(timelines, {"n_frames": docs.n_entries(docs.frame_times())}).select("match_id", "n_frames")


def gap_filled_series(spark: SparkSession, root: str) -> DataFrame:
    return ser.gap_filled_series(cumulative_series(spark, root), frame_counts(spark, root))
