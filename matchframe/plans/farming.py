"""Farming jobs: the per-participant report and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import farming as fm
from matchframe.plans import inputs


def farming_report(spark: SparkSession, root: str) -> DataFrame:
    """Creep rate, advice and missed gold for every participant of every match."""
    return fm.farming_report(inputs.participants(spark, root))


def gold_potential(spark: SparkSession, root: str) -> DataFrame:
    """Missed gold per participant and target farming rate."""
    return fm.gold_potential(inputs.participants(spark, root))


def player_farming_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player: classic games, mean rate, share of good games, gold missed at 7."""
    report = fm.farming_report(inputs.participants(spark, root), keep=["game_mode"])
    return fm.player_farming_summary(report)


def champion_position_farming(spark: SparkSession, root: str) -> DataFrame:
    """Farming rate by champion and position over classic games."""
    report = fm.farming_report(inputs.participants(spark, root), keep=["game_mode", "champion_name", "position"])
    return fm.champion_position_farming(report)


def cs_rate_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rate percentiles per position over classic games."""
    report = fm.farming_report(inputs.participants(spark, root), keep=["game_mode", "position"])
    return fm.cs_rate_quantiles_approx(report)


def distinct_players_by_champion_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per champion over all stored games."""
    return fm.distinct_players_by_champion_approx(inputs.participants(spark, root))


def player_weekly_farming(spark: SparkSession, root: str) -> DataFrame:
    """Per player and calendar week: classic games and mean creep rate."""
    report = fm.farming_report(inputs.participants_with_start(spark, root), keep=["game_mode", "game_start"])
    return fm.player_weekly_farming(report)


def player_form_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per player and classic game: creep rate against the mean of the player's previous ten games."""
    from matchframe.plans.storage import persist_table, work_root

    report = fm.farming_report(inputs.participants_with_start(spark, root), keep=["game_mode", "game_start"])
    base = f"{work_root(spark, root)}/form_order"
    return fm.player_form_trend(report, lambda df: persist_table(df, base))
