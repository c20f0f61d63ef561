"""Farming reports: creep rate, advice, missed gold and their rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import PARTICIPANT_KEY
from matchframe.functions import farming as fx

CLASSIC = "CLASSIC"
"""The game mode of the rollups; compared exactly, so 'classic' is not it."""


def with_rate(participants: DataFrame) -> DataFrame:
    """Add ``cs_per_minute`` (lane + neutral creeps per minute) to flattened participants."""
    return participants.withColumn(
        "cs_per_minute", fx.cs_per_minute(F.col("lane_cs"), F.col("neutral_cs"), F.col("duration_s"))
    )


def farming_report(
    participants: DataFrame,
    threshold: float = fx.GOOD_RATE,
    targets: Sequence[float] = fx.TARGET_RATES,
    gold_per_cs: float = fx.GOLD_PER_CS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per participant: creep rate, advice and missed gold at each target rate.

    ``keep`` names extra participant columns to carry along (for rollups).
    """
    rated = with_rate(participants)
    rate = F.col("cs_per_minute")
    gaps = [
        fx.missed_gold(rate, F.col("duration_s"), t, gold_per_cs).alias(f"gap_{int(t) if float(t).is_integer() else t}")
        for t in targets
    ]
    return rated.select(
        *PARTICIPANT_KEY,
        "puuid",
        "cs_per_minute",
        fx.advice(rate, threshold).alias("advice"),
        *gaps,
        *keep,
    )


def gold_potential(
    participants: DataFrame,
    targets: Sequence[float] = fx.TARGET_RATES,
    gold_per_cs: float = fx.GOLD_PER_CS,
) -> DataFrame:
    """One row per participant and target rate with the gold missed against it."""
    rated = with_rate(participants)
    target_arr = F.array(*[F.lit(float(t)) for t in targets])
    return rated.select(*PARTICIPANT_KEY, "duration_s", "cs_per_minute", F.explode(target_arr).alias("target")).select(
        *PARTICIPANT_KEY,
        "target",
        fx.missed_gold(F.col("cs_per_minute"), F.col("duration_s"), F.col("target"), gold_per_cs).alias("missed_gold"),
    )


def classic_rates(report: DataFrame) -> DataFrame:
    """Farming-report rows of classic games with a defined rate."""
    return report.filter((F.col("game_mode") == CLASSIC) & F.col("cs_per_minute").isNotNull())


def player_farming_summary(report: DataFrame) -> DataFrame:
    """Per player over classic games: games, mean rate, share of good games, gold missed.

    ``report`` is :func:`farming_report` keeping ``game_mode``.
    """
    rows = classic_rates(report).filter(F.col("puuid").isNotNull())
    return rows.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg("cs_per_minute").alias("avg_cs_per_minute"),
        F.avg((F.col("advice") == "good").cast("double")).alias("good_share"),
        F.sum("gap_7").alias("total_gap_7"),
    )


def champion_position_farming(report: DataFrame) -> DataFrame:
    """Rate statistics per champion and position over classic games."""
    rows = classic_rates(report)
    return rows.groupBy("champion_name", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cs_per_minute").alias("avg_cs_per_minute"),
        F.min("cs_per_minute").alias("min_cs_per_minute"),
        F.max("cs_per_minute").alias("max_cs_per_minute"),
    )


def cs_rate_quantiles_approx(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th rate percentiles per position over classic games.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate runs partial-then-final with bounded memory however large a
    position's group is; ``accuracy`` 10000 bounds the rank error to 1/10000
    of the group size.
    """
    rows = classic_rates(report)
    qs = F.percentile_approx("cs_per_minute", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.groupBy("position")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select("position", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def distinct_players_by_champion_approx(participants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per champion (HyperLogLog++, relative sd ``rsd``)."""
    rows = participants.filter(F.col("puuid").isNotNull())
    return rows.groupBy("champion_name").agg(
        F.count(F.lit(1)).alias("n_participants"),
        F.approx_count_distinct("puuid", rsd).alias("approx_players"),
    )


def player_weekly_farming(report: DataFrame) -> DataFrame:
    """Per player and calendar week (Monday, UTC): classic games, mean rate, good games.

    ``report`` is :func:`farming_report` keeping ``game_mode`` and ``game_start``.
    """
    rows = classic_rates(report).filter(F.col("puuid").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("game_start")))
    return (
        rows.withColumn("week_start", week)
        .groupBy("puuid", "week_start")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.avg("cs_per_minute").alias("avg_cs_per_minute"),
            F.count(F.when(F.col("advice") == "good", 1)).alias("good_games"),
        )
    )


def position_minute_profile(intervals: DataFrame, participants: DataFrame) -> DataFrame:
    """Per position and minute over classic games: mean cs and gold gain, weak share."""
    return minute_profile(intervals, participants, "position")


def champion_minute_profile(intervals: DataFrame, participants: DataFrame) -> DataFrame:
    """Per champion and minute over classic games: mean cs and gold gain, weak share."""
    return minute_profile(intervals, participants, "champion_name")


def minute_profile(intervals: DataFrame, participants: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (a participant column) and game minute, over classic games.

    Reference curves to compare a player's minutes against: the number of
    participant minutes, mean creep and gold gain, and the share of minutes
    the weak-minute rule labels weak.  The aggregate is partial-then-final,
    so a group as large as a third of all minutes costs one row per task
    before the shuffle.
    """
    from matchframe.operators.series import weak_label

    joined = intervals.join(
        participants.select(*PARTICIPANT_KEY, by, "game_mode"), list(PARTICIPANT_KEY)
    ).filter(F.col("game_mode") == CLASSIC)
    weak = (weak_label(F.col("cs_diff"), F.col("deaths_diff")) == "weak").cast("double")
    return joined.groupBy(by, "minute").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cs_diff").alias("mean_cs_diff"),
        F.avg("gold_diff").alias("mean_gold_diff"),
        F.avg(weak).alias("weak_share"),
    )


def player_career_summary(summary: DataFrame) -> DataFrame:
    """Per player over classic games with timelines: games and mean per-minute metrics.

    ``summary`` is :func:`matchframe.operators.series.match_summary` keeping
    ``puuid`` and ``game_mode``.
    """
    joined = summary.filter(
        (F.col("game_mode") == CLASSIC) & F.col("puuid").isNotNull() & (F.col("duration_s") != 0)
    )
    return joined.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg("avg_cs").alias("mean_cs"),
        F.avg("avg_gold").alias("mean_gold"),
        F.avg("avg_kills").alias("mean_kills"),
        F.avg("avg_deaths").alias("mean_deaths"),
        F.avg("avg_damage_done").alias("mean_damage_done"),
        F.avg("kda").alias("mean_kda"),
    )


FORM_GAMES = 10
"""Number of a player's previous games that define their current form."""


def player_form_trend(report: DataFrame, persist, k: int = FORM_GAMES) -> DataFrame:
    """Per player and classic game in time order: the creep rate against recent form.

    ``report`` is :func:`farming_report` keeping ``game_mode`` and
    ``game_start``.  Games of one player are ordered by start time (games
    without one first), then match id and participant id; ``game_index`` is
    the 1-based position.
    ``prev_games`` counts the up to ``k`` games before it and
    ``prev_avg_cs_per_minute`` is their mean rate (NULL without any);
    ``form_delta`` is this game's rate minus that mean.  Ranking and the
    trailing mean never key a shuffle by player alone, so one very active
    player does not land on one executor (see :mod:`matchframe.operators.ordering`).
    """
    from matchframe.operators.ordering import sorted_rank, trailing_mean

    rows = classic_rates(report).filter(F.col("puuid").isNotNull()).select(
        "puuid", "match_id", "participant_id", "game_start", "cs_per_minute"
    )
    ranked = sorted_rank(rows, ["puuid"], ["game_start", "match_id", "participant_id"], persist)
    out = trailing_mean(ranked, ["puuid"], "cs_per_minute", k)
    return out.select(
        "puuid",
        "match_id",
        "participant_id",
        "game_start",
        F.col("rank").alias("game_index"),
        "cs_per_minute",
        F.col("prev_n").cast("int").alias("prev_games"),
        F.col("prev_mean_cs_per_minute").alias("prev_avg_cs_per_minute"),
        (F.col("cs_per_minute") - F.col("prev_mean_cs_per_minute")).alias("form_delta"),
    )
