"""Strengths of players, from the games that teams of them won and lost.

A team is as strong as the sum of its players, and the stronger team is the
likelier winner.  All strengths are found together, as each depends on those of
all teammates and opponents.  There are as many unknowns as players, so they
stay a table: each step joins them with the players of every game, adds them up
by game, and hands the game's surprise back to its players.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchframe.operators.farming import CLASSIC
from matchframe.operators.series import BLUE, RED

MEAN_RATING = 1500.0
RATING_PER_STRENGTH = 400 / math.log(10)

Persist = Callable[[DataFrame, str], DataFrame]


def decided_games(kept_matches: DataFrame) -> DataFrame:
    """Classic games with a clear winner: kept copies with ``blue_won`` and ``sides``.

    Both teams must be there, all players of a team sharing one result, the
    opposite of the other team's.  ``sides`` holds 1, -1 or 0 for each entry of
    ``participants``: in the blue team, in the red one, or in neither.
    """
    won = lambda team: F.transform(F.filter("participants", lambda p: F.coalesce(p["teamId"] == team, F.lit(False))), lambda p: p["win"])
    all_are = lambda results, value: (F.size(results) > 0) & F.forall(results, lambda win: F.coalesce(win == value, F.lit(False)))
    one_won = lambda team, other: all_are(won(team), F.lit(True)) & all_are(won(other), F.lit(False))
    side = lambda p: F.when(p["teamId"] == BLUE, 1).when(p["teamId"] == RED, -1).otherwise(0)
    decided = kept_matches.where(F.col("game_mode") == CLASSIC)
    decided = decided.withColumn("blue_won", F.when(one_won(BLUE, RED), True).when(one_won(RED, BLUE), False))
    return decided.where("blue_won IS NOT NULL").withColumn("sides", F.transform("participants", side))


def _written(df: DataFrame, persist: Persist, label: str, **terms: Column) -> tuple[DataFrame, dict[str, float]]:
    """``df`` written and read back, and the sums of ``terms``, taken while it was written."""
    seen = Observation()
    table = persist(df.observe(seen, *[F.sum(term).alias(name) for name, term in terms.items()]), label)
    return table, {name: total or 0.0 for name, total in seen.get.items()}


def player_ratings(decided: DataFrame, persist: Persist, tolerance: float = 1e-3, max_steps: int = 500) -> DataFrame:
    """One row per player of ``decided`` games: puuid, n_games, n_wins and rating.

    Team blue wins with the chance 1 / (1 + exp(B - A)), A and B being the
    summed strengths of blue and red.  Strengths maximise the log-likelihood of
    all results minus half the sum of their squares, so players of few games
    stay near 0.  A player listed twice in a game counts twice.  The rating is
    1500 for a strength of 0, and 400 more for ten times the odds.

    Conjugate directions lead to the optimum in some fifteen steps, each one
    pass over the games.  The function to maximise curves by 1 at least in every
    direction, so no strength is further from the optimum than the length of the
    gradient, which ends the search at ``tolerance``.

    ``persist`` writes a table under a name and reads it back, and may then drop
    what it wrote under that name two steps before.
    """
    listed = F.transform("sides", lambda side, i: F.struct(F.get("roster", i).alias("puuid"), side.alias("side")))
    games = decided.select(F.col("blue_won").cast("double").alias("won"), F.filter(listed, lambda p: p["puuid"].isNotNull()).alias("players"))
    games = persist(games.withColumn("game", F.monotonically_increasing_id()), "named_games")
    entries = games.select("game", "won", F.explode("players").alias("p")).select("game", "p.puuid", "p.side", "won")
    wins = F.count_if(F.col("side") == 2 * F.col("won") - 1)
    scale = 1 + F.sum(F.abs("side")) / 4  # how much the gradient may change with the player's own strength
    chance = lambda lead: 1 / (1 + F.exp(-lead))
    gradient = lambda lead: F.sum(F.col("side") * (F.col("won") - chance(lead)))
    players = entries.groupBy("puuid").agg(F.count("*").alias("n_games"), wins.alias("n_wins"), scale.alias("scale"), gradient(F.lit(0.0)).alias("pull"))
    # Each step moves every entry of every game twice, so from here on numbers, fixed by being written, stand for the long names.
    named = persist(players.withColumn("player", F.monotonically_increasing_id()), "named_players")
    listed = F.collect_list(F.struct("player", F.col("side").cast("byte").alias("side")))
    games = entries.join(named.select("puuid", "player"), "puuid").groupBy("game").agg(F.first("won").alias("won"), listed.alias("players"))
    games = persist(games.withColumn("lead", F.lit(0.0)), "games")
    players = named.select("player", "scale", "pull", F.lit(0.0).alias("strength"), F.lit(0.0).alias("direction"), F.lit(0.0).alias("last_pull"))

    pull, last, direction, scale = (F.col(c) for c in ("pull", "last_pull", "direction", "scale"))
    terms = {"length": pull * pull, "scaled": pull * pull / scale, "last": last * last / scale, "mixed": pull * last / scale, "twice": pull * pull / scale / scale}
    terms |= {"slope": pull * direction, "turn": pull * direction / scale, "straight": direction * direction}
    for _ in range(max_steps):
        players, total = _written(players, persist, "players", **terms)
        if total["length"] <= tolerance**2:
            break
        keep = max(0.0, (total["scaled"] - total["mixed"]) / total["last"]) if total["last"] else 0.0
        slope = total["scaled"] + keep * total["slope"]
        straight = total["twice"] + 2 * keep * total["turn"] + keep**2 * total["straight"]
        players = players.withColumn("direction", pull / scale + F.lit(keep) * direction)

        entries = games.select("game", F.explode("players").alias("p")).select("game", "p.player", "p.side")
        along = entries.join(players.select("player", "direction"), "player").groupBy("game").agg(F.sum(F.col("side") * direction).alias("along"))
        p = chance(F.col("lead"))
        games, total = _written(games.join(along, "game"), persist, "games", bend=p * (1 - p) * F.col("along") * F.col("along"))
        step = F.lit(slope / (total["bend"] + straight))
        games = games.withColumn("lead", F.col("lead") + step * F.col("along")).drop("along")

        entries = games.select("won", "lead", F.explode("players").alias("p")).select("won", "lead", "p.player", "p.side")
        moved = players.withColumn("strength", F.col("strength") + step * direction).drop("last_pull").withColumnRenamed("pull", "last_pull")
        players = moved.join(entries.groupBy("player").agg(gradient(F.col("lead")).alias("pull")), "player").withColumn("pull", pull - F.col("strength"))
    else:
        raise ArithmeticError(f"strengths did not settle in {max_steps} steps")
    return named.join(players.select("player", "strength"), "player").select("puuid", "n_games", "n_wins", (MEAN_RATING + RATING_PER_STRENGTH * F.col("strength")).alias("rating"))
