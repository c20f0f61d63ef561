"""What to tell a player: all analyses in one row, what kills them, and where fights are decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe import PARTICIPANT_KEY
from matchframe.operators.farming import CLASSIC
from matchframe.operators.models import REPORT_AFTER
from matchframe.operators.players import folder_matches, locate_participants


def tracked_games(players: DataFrame, match_files: DataFrame, timeline_files: DataFrame, rosters: DataFrame) -> DataFrame:
    """player_name, match_id and participant_id of each game in the player's own folder.

    ``players`` holds player_name and puuid.  A game counts if the folder has a
    readable match file and timeline file of it, and its roster names the player.
    """
    names = players.select("player_name")
    files = folder_matches(match_files, names).join(folder_matches(timeline_files, names), ["player_name", "match_id"])
    return (
        files.join(players.select("player_name", "puuid"), "player_name")
        .join(locate_participants(rosters), ["match_id", "puuid"])
        .select("player_name", *PARTICIPANT_KEY)
    )


def coaching_report(players: DataFrame, games: DataFrame, farming: DataFrame, pace: DataFrame, labelled: DataFrame, outliers: DataFrame, forests: DataFrame) -> DataFrame:
    """One row per player: farming, pace, outlier minutes and weak minutes over the player's ``games``.

    The analyses come as rows of participants; each is summed up per
    participant first, so no join multiplies another's rows.  Players without
    games have counts of 0 and NULL for all means and sums.
    """
    key = list(PARTICIPANT_KEY)
    reported = (F.col("prediction") == "weak") & (F.col("test_pos") > REPORT_AFTER)
    parts = [
        farming.select(*key, "cs_per_minute", (F.col("advice") == "good").cast("long").alias("n_good"), "gap_7"),
        pace.select(*key, (F.col("advice") == "review").cast("long").alias("n_review")),
        labelled.groupBy(*key).agg(F.count("*").alias("n_minutes"), F.count_if(F.col("label") == "weak").alias("n_weak")),
        outliers.groupBy(*key).agg(F.count_if(F.col("outlier_label") == -1).alias("n_outliers")),
        forests.groupBy(*key).agg(F.count_if(reported).alias("n_reported"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")),
    ]
    for part in parts:
        games = games.join(part, key, "left")
    counts = ["n_good", "n_review", "n_minutes", "n_weak", "n_outliers", "n_reported"]
    figures = games.groupBy("player_name").agg(
        F.count("*").alias("n_games"),
        F.avg("cs_per_minute").alias("mean_cs_per_minute"),
        F.sum("gap_7").alias("total_gap_7"),
        F.avg("accuracy").alias("mean_accuracy"),
        *[F.sum(c).alias(c) for c in counts],
    )
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return players.join(figures, "player_name", "left").select(
        "player_name", "puuid", count("n_games"), "mean_cs_per_minute", count("n_good"), "total_gap_7", *[count(c) for c in counts[1:]], "mean_accuracy"
    )


def death_causes(kills: DataFrame, matches: DataFrame) -> DataFrame:
    """Per player and source of damage: the deaths it took part in, its damage and its share of all damage.

    ``kills`` carry the damage lists, ``matches`` roster, mode and participants.
    Damage of a participant counts for that participant's champion.  Any other
    has the name stored with it, as turrets and minions have.  Only classic
    games count, and only deaths of players with an id.
    """
    sides = matches.where(F.col("game_mode") == CLASSIC).select("match_id", "roster", F.col("participants.championName").alias("champions"))
    deaths = kills.select("match_id", "frame_idx", "event_idx", "victim_id", "received").join(sides, "match_id")
    deaths = deaths.where(F.col("victim_id").between(1, F.size("champions"))).withColumn("puuid", F.get("roster", F.col("victim_id") - 1))
    entries = deaths.where("puuid IS NOT NULL").select("match_id", "frame_idx", "event_idx", "puuid", "champions", F.explode("received").alias("entry"))
    dealer = F.col("entry.participantId")
    is_champion = F.coalesce(dealer.between(1, F.size("champions")), F.lit(False))
    damage = sum((F.coalesce(f"entry.{kind}Damage", F.lit(0).cast("long")) for kind in ("magic", "physical", "true")), F.lit(0).cast("long"))
    source = ["puuid", "source_kind", "source"]
    entries = entries.select(
        "match_id",
        "frame_idx",
        "event_idx",
        "puuid",
        F.when(is_champion, "champion").otherwise("other").alias("source_kind"),
        F.when(is_champion, F.get("champions", dealer - 1)).when(dealer == 0, F.col("entry.name")).alias("source"),
        damage.alias("damage"),
    )
    # Once per death and source first: that spreads a very active player over many tasks.
    per_death = entries.groupBy("match_id", "frame_idx", "event_idx", *source).agg(F.sum("damage").alias("damage"))
    causes = per_death.groupBy(*source).agg(F.count("*").alias("n_deaths"), F.sum("damage").alias("damage"))
    total = F.sum("damage").over(Window.partitionBy("puuid"))
    return causes.withColumn("damage_share", F.when(total != 0, F.col("damage") / total))


def team_fights(kills: DataFrame, matches: DataFrame, max_gap_s: int = 15, min_kills: int = 3) -> DataFrame:
    """Fights of each game: kills at most ``max_gap_s`` seconds apart, ``min_kills`` of them or more.

    ``kills`` carry ``at_ms``, the time of the kill; those without one are left
    out.  ``matches`` hold the participants' teams.  The team that lost fewer
    players won; ``winner`` is NULL if both lost as many.
    """
    timed = kills.where("at_ms IS NOT NULL").join(matches.select("match_id", F.col("participants.teamId").alias("teams")), "match_id")
    in_time = Window.partitionBy("match_id").orderBy("at_ms")
    opens = F.coalesce(F.col("at_ms") - F.lag("at_ms").over(in_time) > max_gap_s * 1000, F.lit(True))
    # Kills of the same moment share a fight, so the default frame, which takes them together, is right.
    fights = timed.withColumn("opens", opens.cast("int")).withColumn("fight", F.sum("opens").over(in_time))
    involved = F.concat(F.array("killer_id", "victim_id"), F.coalesce("assist_ids", F.array().cast("array<int>")))
    players = F.array_distinct(F.flatten(F.collect_list(F.filter(involved, lambda p: p != 0))))
    team = F.get("teams", F.col("victim_id") - 1)
    found = fights.groupBy("match_id", "fight").agg(
        F.min("at_ms").alias("start_ms"),
        F.max("at_ms").alias("end_ms"),
        F.count("*").alias("n_kills"),
        F.size(players).cast("long").alias("n_players"),
        F.count_if(team == 100).alias("deaths_100"),
        F.count_if(team == 200).alias("deaths_200"),
    )
    winner = F.when(F.col("deaths_100") < F.col("deaths_200"), 100).when(F.col("deaths_100") > F.col("deaths_200"), 200)
    return found.where(F.col("n_kills") >= min_kills).drop("fight").withColumn("winner", winner)
