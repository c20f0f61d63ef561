"""What a game so far says about what comes next: who wins it, and whose next minute is weak."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import METRICS, PARTICIPANT_KEY
from matchframe.operators.farming import CLASSIC
from matchframe.operators.logistic import fit_logistic
from matchframe.operators.ordering import sorted_rank
from matchframe.operators.series import weak_label

TREND_MINUTES = 5
"""How far back the recent change of a lead reaches."""


def _curve_inputs() -> list[Column]:
    lead, kills, late = F.col("gold_lead") / 5000, F.col("kill_lead") / 10, F.col("frame_idx") / 30
    share = 10 * F.coalesce(F.try_divide(F.col("gold_lead"), F.col("gold_total")), F.lit(0.0))
    return [F.lit(1), share, lead, lead * late, kills, kills * late, F.col("trend") / 2000]


def team_leads(filled_series: DataFrame, decided: DataFrame) -> DataFrame:
    """Per decided game and frame: the blue team's lead in gold and kills, all gold, and the recent change of the lead.

    ``filled_series`` has no gaps, so a participant without a snapshot counts
    as at the latest one.  Frames without any snapshot give no row.
    """
    side = F.coalesce(F.get("sides", F.col("participant_id") - 1), F.lit(0))
    value = lambda metric: F.coalesce(metric, F.lit(0))
    series = filled_series.select(*PARTICIPANT_KEY, "frame_idx", "filled", "gold", "kills")
    leads = (
        series.join(decided.select("match_id", "sides", F.col("blue_won").alias("won")), "match_id")
        .groupBy("match_id", "frame_idx")
        .agg(
            F.first("won").alias("won"),
            F.sum(side * value("gold")).alias("gold_lead"),
            F.sum(side * value("kills")).alias("kill_lead"),
            F.sum(value("gold")).alias("gold_total"),
            F.bool_and("filled").alias("unseen"),
        )
    )
    before = F.lag("gold_lead", TREND_MINUTES, 0).over(Window.partitionBy("match_id").orderBy("frame_idx"))
    return leads.withColumn("trend", F.col("gold_lead") - before).where("NOT unseen").drop("unseen")


def win_chances(leads: DataFrame) -> DataFrame:
    """``leads`` (a written table of :func:`team_leads`) with ``p_win``, the chance that the blue team wins.

    Games are dealt to two halves, and each half is scored by a regression that
    learned from the other, so no game trains the model that scores it.  With a
    single game there is nothing to learn from, and ``p_win`` is NULL.
    """
    half = F.pmod(F.xxhash64("match_id"), F.lit(2))
    first, halves = leads.agg(F.min("match_id"), F.count_distinct(half)).first()
    if halves == 1:  # few games, all in one half: the first one moves to the other
        half = F.when(F.col("match_id") == first, 1 - half).otherwise(half)
    halved = leads.withColumn("half", half.cast("int"))
    inputs = _curve_inputs()
    weights = fit_logistic(halved, "half", inputs, F.col("won"))
    chance = F.lit(None).cast("double")
    for learned, values in weights.items():
        score = sum((F.lit(float(w)) * x for w, x in zip(values, inputs)), F.lit(0.0))
        chance = F.when(F.col("half") != learned, 1 / (1 + F.exp(-score))).otherwise(chance)
    return halved.withColumn("p_win", chance)


def early_win_factors(rows: DataFrame, persist: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per position and metric: how the odds to win change with one standard deviation more of it.

    ``rows`` holds position, win and the seven metrics of each participant at
    one minute; rows with a NULL among them are left out, but for position,
    where NULL is a group of its own.  All metrics of a position are weighed
    together by one regression, held back by half the sum of squared weights.
    A metric that never differs has odds of 1.
    """
    rows = persist(rows.dropna(subset=["win", *METRICS]).select("position", "win", *METRICS))
    stats = rows.groupBy("position").agg(
        F.count("*").alias("n_rows"), *[F.avg(m).alias(f"{m}_mean") for m in METRICS], *[F.stddev_pop(m).alias(f"{m}_sd") for m in METRICS],
        *[(F.min(m) == F.max(m)).alias(f"{m}_constant") for m in METRICS],
    )
    stats = persist(stats)
    renamed = stats.withColumnRenamed("position", "_position")
    standard = rows.join(F.broadcast(renamed), F.col("position").eqNullSafe(F.col("_position")))
    inputs = [F.lit(1), *[F.when(F.col(f"{m}_constant"), 0.0).otherwise((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd")) for m in METRICS]]
    weights = fit_logistic(standard, "position", inputs, F.col("win"))
    found = [(position, m, float(w)) for position, values in weights.items() for m, w in zip(METRICS, values[1:])]
    found = rows.sparkSession.createDataFrame(found, "_position string, metric string, weight double")
    of = lambda kind: F.coalesce(*[F.when(F.col("metric") == m, F.col(f"{m}_{kind}")) for m in METRICS]).cast("double")
    joined = stats.join(F.broadcast(found), F.col("position").eqNullSafe(F.col("_position")))
    return joined.select("position", "metric", "n_rows", of("mean").alias("mean"), of("sd").alias("sd"), F.exp("weight").alias("odds_ratio"))


def later_games(games: DataFrame, persist: Callable[[DataFrame], DataFrame], share: float = 0.2) -> DataFrame:
    """match_id and is_test: whether a game is among the latest ``share`` (rounded up) by game_start, then match_id."""
    ranked = sorted_rank(games.select("match_id", "game_start"), [], ["game_start", "match_id"], persist)
    count = games.count()
    return ranked.select("match_id", (F.col("rank") > count - F.ceil(F.lit(share) * F.lit(count))).alias("is_test"))


RECENT = ("cs", "gold", "deaths", "kills")
"""Metrics whose change in each of the last minutes tells about the next one."""


def minute_outlook(intervals: DataFrame, last_minutes: int = 3) -> tuple[DataFrame, Sequence[str]]:
    """The label of every minute, with features of the game up to its start, and their names.

    Features are totals and rates at the minute's first frame, the changes of
    the minutes before it, how many of those were weak, and the participant's
    slot, which is known before the game.
    """
    before = Window.partitionBy(*PARTICIPANT_KEY).orderBy("minute")
    so_far = before.rowsBetween(Window.unboundedPreceding, -1)
    label = weak_label(F.col("cs_diff"), F.col("deaths_diff"))
    minutes = F.greatest(F.col("minute"), F.lit(1))
    features = {f"{m}_rate": F.col(f"{m}_start") / minutes for m in METRICS}
    features |= {f"{m}_{k}_ago": F.lag(f"{m}_diff", k).over(before) for m in RECENT for k in range(1, last_minutes + 1)}
    features |= {"weak_share": F.avg((label == "weak").cast("double")).over(so_far)}
    features |= {f"minute_{at}": F.greatest(F.col("minute") - at, F.lit(0)) for at in (0, 2, 5, 15)}
    features |= {f"slot_{i}": (F.col("participant_id") % 5 == i).cast("int") for i in range(5)}
    columns = [F.coalesce(f.cast("double"), F.lit(0.0)).alias(name) for name, f in features.items()]
    return intervals.select(*PARTICIPANT_KEY, "minute", label.alias("label"), *columns), list(features)


def regression_chance(regression: LogisticRegressionModel, features: Sequence[str]) -> Column:
    """The chance of label 1 by a fitted regression, from the columns it learned from, in order.

    The weights enter the query as plain numbers, so tasks do not receive the
    fitted model.  If it saw one kind of label only, its intercept is infinite
    and the chance is 0 or 1.
    """
    weighted = (F.col(name) * F.lit(float(w)) for name, w in zip(features, regression.coefficients))
    score = sum(weighted, F.lit(0.0)) + F.lit(float(regression.intercept))
    return 1 / (1 + F.exp(-score))


def dated_classic_games(matches: DataFrame, timelines: DataFrame) -> DataFrame:
    """Classic games that have a start time and a timeline: match_id and game_start."""
    games = matches.where((F.col("game_mode") == CLASSIC) & F.col("game_start").isNotNull())
    return games.join(timelines, "match_id", "left_semi").select("match_id", "game_start")
