"""Jobs about results: who is strong, who will win, and whose next minute will be weak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import METRICS, PARTICIPANT_KEY
from matchframe.operators import prospects as pro
from matchframe.operators.documents import load_matches
from matchframe.operators.farming import CLASSIC
from matchframe.operators.ratings import player_ratings
from matchframe.plans import inputs
from matchframe.plans.storage import StepTables, new_run_path, work_root
from matchframe.session import session_settings

TRAINING_BYTES_PER_TASK = 16 << 20
"""Bytes of written training rows that one task of a regression takes.  Unpacked, they are about ten times as many."""


def _steps(spark: SparkSession, root: str, name: str) -> StepTables:
    return StepTables(spark, f"{work_root(spark, root)}/{name}")


def player_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each player's strength by classic games won and lost, teammates and opponents allowed for."""
    return player_ratings(inputs.decided_games(spark, root), _steps(spark, root, "ratings"))


def win_probability_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per classic game and minute: the blue team's leads and its chance to win, given the game so far."""
    leads = pro.team_leads(inputs.gap_filled_series(spark, root), inputs.decided_games(spark, root))
    curve = pro.win_chances(_steps(spark, root, "leads")(leads))
    return curve.select("match_id", "frame_idx", "gold_lead", "kill_lead", "won", "p_win")


def early_win_factors(spark: SparkSession, root: str, minute: int = 10) -> DataFrame:
    """Per lane position: how much each metric at ``minute`` raises the odds to win."""
    players = inputs.team_participants(spark, root).where(F.col("game_mode") == CLASSIC)
    series = inputs.cumulative_series(spark, root).where(F.col("frame_idx") == minute)
    rows = series.join(players.select(*PARTICIPANT_KEY, "position", "win"), list(PARTICIPANT_KEY))
    return pro.early_win_factors(rows.select("position", "win", *METRICS), _steps(spark, root, "early_factors"))


def weak_minute_forecast(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """The chance that a player's coming minute is weak, from the game so far, for the latest games.

    A regression learns from all earlier classic games and is saved below the
    job's work folder.  Without any earlier game there is no output.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    steps = _steps(spark, root, "forecast")
    games = steps(pro.dated_classic_games(load_matches(inputs.match_docs(spark, root)), inputs.frame_counts(spark, root)), "games")
    games = pro.later_games(games, lambda df: steps(df, "ranked"), test_share)
    minutes, features = pro.minute_outlook(inputs.minute_intervals(spark, root))
    rows = steps(minutes.join(games, "match_id").withColumn("weak", (F.col("label") == "weak").cast("double")), "minutes")
    columns = "match_id string, participant_id int, minute int, label string, p_weak double, prediction string"
    if rows.where("NOT is_test").isEmpty():
        return spark.createDataFrame([], columns)
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(labelCol="weak", regParam=1e-4)])
    # The regression keeps its rows unpacked and reads them at each step, so a task must take fewer bytes of their files.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(TRAINING_BYTES_PER_TASK)}):
        fitted = model.fit(rows.where("NOT is_test"))
    fitted.write().save(new_run_path(f"{work_root(spark, root)}/forecast_model"))
    scored = rows.where("is_test").withColumn("p_weak", pro.regression_chance(fitted.stages[-1], features))
    return scored.select(*PARTICIPANT_KEY, "minute", "label", "p_weak", F.when(F.col("p_weak") >= 0.5, "weak").otherwise("strong").alias("prediction"))
