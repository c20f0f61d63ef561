"""Jobs that tell players what to work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import PARTICIPANT_KEY
from matchframe.operators import coaching
from matchframe.operators import farming as fm
from matchframe.operators import models as mdl
from matchframe.operators import players as pl
from matchframe.operators import series as ser
from matchframe.operators.documents import EVENTS, kept_matches, kept_timelines, participant_parts, timeline_fields
from matchframe.operators.flatten import flatten_kill_events
from matchframe.plans import inputs, models, series
from matchframe.plans.storage import persist_table, work_root
from matchframe.schemas import KILL_DETAILS
from matchframe.sources.tables import load_narrowed, load_table


def player_coaching_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked player: farming, pace, outlier minutes and weak minutes over the games in the player's folder."""
    players = pl.current_puuid(load_table(spark, root, "summoner_profiles"))
    timelines = inputs.timeline_landings(spark, root, roster=True)
    rosters = kept_timelines(timelines, {"roster": F.col("metadata.participants")})
    games = coaching.tracked_games(players, inputs.match_landings(spark, root), timelines, rosters)
    games = persist_table(games, f"{work_root(spark, root)}/tracked_games")
    # Models are fitted for tracked players only.  Each has its own seed, so the others change nothing.
    mine = games.select(*PARTICIPANT_KEY).distinct()
    intervals = models.model_intervals(spark, root, mine)
    labelled = intervals.select(*PARTICIPANT_KEY, ser.weak_label(F.col("cs_diff"), F.col("deaths_diff")).alias("label"))
    farming = fm.farming_report(inputs.participants(spark, root))
    return coaching.coaching_report(
        players, games, farming, series.zscore_summary(spark, root), labelled, mdl.isolation_outliers(intervals), models.forests_of(intervals)
    )


def _kills(spark: SparkSession, root: str, **options) -> DataFrame:
    timelines = load_narrowed(spark, root, "match_timelines", KILL_DETAILS)
    return flatten_kill_events(kept_timelines(timelines, timeline_fields(EVENTS)), **options)


def death_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per player: the champions, minions and turrets that deal the damage the player dies from."""
    fields = {"roster": F.col("metadata.participants"), "game_mode": F.col("info.gameMode"), "participants": participant_parts("championName")}
    return coaching.death_causes(_kills(spark, root, keep_lists=True), kept_matches(inputs.match_docs(spark, root), fields))


def team_fights(spark: SparkSession, root: str, max_gap_s: int = 15, min_kills: int = 3) -> DataFrame:
    """The team fights of every game: when, how many took part, and which team won."""
    matches = kept_matches(inputs.match_docs(spark, root), {"participants": participant_parts("teamId")})
    return coaching.team_fights(_kills(spark, root, extra={"timestamp": "at_ms"}), matches, max_gap_s, min_kills)
