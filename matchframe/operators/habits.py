"""How people play: their sittings, and whom they keep teaming up with."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.components import connected_components
from matchframe.operators.documents import epoch_micros
from matchframe.operators.farming import CLASSIC, with_rate
from matchframe.operators.ordering import placed_in_order, running_max

Persist = Callable[[DataFrame], DataFrame]


def play_sessions(participants: DataFrame, persist: Persist, max_break_minutes: int = 60) -> DataFrame:
    """Each player's games, split into sittings wherever a break was longer than ``max_break_minutes``.

    ``participants`` are flattened ones with ``game_start`` and ``win``.  A
    break lasts from the latest end of all earlier games to the next start, so
    games that start together share a sitting.  The rates are those of the
    first and last classic game that has one.  Games without a start time and
    players without an id are left out.  No shuffle is keyed by player alone
    before games are summed up, so one very active player is spread too.
    """
    rate = F.when(F.col("game_mode") == CLASSIC, F.col("cs_per_minute"))
    length = F.greatest(F.coalesce("duration_s", F.lit(0)), F.lit(0)) * 1_000_000
    entry = F.struct(epoch_micros(F.col("game_start")).alias("start"), length.alias("length"), "win", rate.alias("rate"))
    games = (
        with_rate(participants)
        .filter("puuid IS NOT NULL AND game_start IS NOT NULL")
        .groupBy("match_id", "puuid")
        .agg(F.min_by(entry, "participant_id").alias("g"))
        .select("match_id", "puuid", "g.start", (F.col("g.start") + F.col("g.length")).alias("end"), "g.win", "g.rate")
    )
    placed = placed_in_order(games, ["puuid"], ["start"], persist)
    timed = running_max(placed, ["puuid"], "start", "end", "last_end", include_own=False)
    pause = F.col("start") - F.col("last_end")
    opening = F.when(F.col("last_end").isNull() | (pause > max_break_minutes * 60_000_000), F.col("start"))
    sittings = running_max(timed.withColumn("opening", opening), ["puuid"], "start", "opening", "session", include_own=True)
    timestamp = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    rated = F.when(F.col("rate").isNotNull(), F.struct("start", "match_id", "rate"))
    return (
        sittings.groupBy("puuid", "session")
        .agg(
            F.max("end").alias("end"),
            F.count("*").alias("n_games"),
            F.count_if("win").alias("n_wins"),
            F.min(rated)["rate"].alias("first_cs_per_minute"),
            F.max(rated)["rate"].alias("last_cs_per_minute"),
        )
        .select(
            "puuid",
            timestamp(F.col("session")).alias("session_start"),
            timestamp(F.col("end")).alias("session_end"),
            "n_games",
            "n_wins",
            "first_cs_per_minute",
            "last_cs_per_minute",
        )
    )


def premade_groups(participants: DataFrame, persist: Persist, min_games: int = 3) -> DataFrame:
    """Players linked by a chain of partners, who shared a team in ``min_games`` matches or more.

    ``participants`` are flattened ones with ``team_id``.  Only players of one
    team are paired, so a match adds a few pairs, whatever the number of games.
    """
    teams = participants.filter("puuid IS NOT NULL AND team_id IS NOT NULL").groupBy("match_id", "team_id")
    mates = teams.agg(F.sort_array(F.collect_set("puuid")).alias("mates"))
    pairs = (
        mates.select("match_id", "mates", F.posexplode("mates").alias("i", "a"))
        .select("match_id", "a", F.explode(F.slice("mates", F.col("i") + 2, F.size("mates"))).alias("b"))
        .distinct()
    )
    partners = persist(pairs.groupBy("a", "b").agg(F.count("*").alias("n")).filter(F.col("n") >= min_games).select("a", "b"))
    groups = persist(connected_components(partners, persist))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    counts = partners.select("a").union(partners.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_partners"))
    return (
        groups.join(sizes, "component")
        .join(counts, "node")
        .select(F.col("node").alias("puuid"), F.col("component").alias("group_id"), "group_size", "n_partners")
    )
