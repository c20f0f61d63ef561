"""Player jobs: profiles, histories, downloads, and the single-player reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe import PARTICIPANT_KEY
from matchframe.operators import farming as fm
from matchframe.operators import habits
from matchframe.operators import players as pl
from matchframe.operators import series as ser
from matchframe.operators.documents import (
    SNAPSHOTS,
    epoch_ms_to_timestamp,
    kept_matches,
    kept_timelines,
    only_matches,
    timeline_fields,
)
from matchframe.operators.flatten import flatten_frames, flatten_participants
from matchframe.plans import inputs
from matchframe.plans.storage import persist_table, work_root
from matchframe.sources.tables import KINDS, landed_documents, load_table


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "summoner_profiles")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ingest_requests")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return pl.match_history(load_table(spark, root, "match_lists"))


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per player folder, written as the profiles table."""
    current = pl.latest_profiles(_profiles(spark, root))
    return persist_table(current, f"{work_root(spark, root)}/profiles")


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's ordered match list from the counted history pages."""
    return _history(spark, root)


def stale_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """History pages replaced by a later fetch listing other ids."""
    return pl.stale_history_pages(load_table(spark, root, "match_lists"))


def resolve_players(spark: SparkSession, root: str) -> DataFrame:
    """The puuid behind each download request's player name."""
    return pl.resolve_players(_requests(spark, root), _profiles(spark, root))


def players_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Requests for players with nothing stored yet."""
    paths = landed_documents(spark, root).select("file_path")
    return pl.players_to_ingest(_requests(spark, root), _profiles(spark, root), paths)


def _selected(spark: SparkSession, root: str) -> DataFrame:
    return pl.select_matches_to_ingest(
        _requests(spark, root),
        _profiles(spark, root),
        _history(spark, root),
        inputs.match_docs(spark, root),
        inputs.timeline_landings(spark, root),
    )


def select_matches_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The matches each download request stores: first n classic games in history order."""
    from matchframe.operators.store import store_selected_documents

    selected = persist_table(_selected(spark, root), f"{work_root(spark, root)}/selected_matches")
    store_selected_documents(
        selected, inputs.match_docs(spark, root), inputs.match_timelines(spark, root), f"{work_root(spark, root)}/downloads"
    )
    return selected


def refresh_stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored documents by their newest copies where a download is forced, and tell which ones changed."""
    from matchframe.operators import store
    from matchframe.plans.documents import DOCUMENT_STORE, document_store

    document_store(spark, root)
    forced = _selected(spark, root).where("overwrite").groupBy("match_id").agg(F.bool_or("has_timeline").alias("has_timeline"))
    forced = persist_table(forced.select("match_id", "has_timeline", F.lit(True).alias("force")), f"{work_root(spark, root)}/forced_matches")
    wanted = {"match": forced.select("match_id", "force"), "timeline": forced.where("has_timeline").select("match_id", "force")}
    kinds = [(kind, wanted[kind], load_table(spark, root, table)) for kind, table in KINDS.items()]
    changes = [store.document_changes(kind, wanted, landed) for kind, wanted, landed in kinds]
    for kind, wanted, landed in kinds:
        store.store_wanted(kind, wanted, landed, f"{work_root(spark, root)}/{DOCUMENT_STORE}")
    return persist_table(changes[0].union(changes[1]), f"{work_root(spark, root)}/document_changes")


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per download request: matches chosen, already stored and lacking a timeline."""
    return pl.ingest_run_summary(_requests(spark, root), _profiles(spark, root), _history(spark, root), _selected(spark, root))


def player_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every history entry with its stored documents and the player's participant id."""
    return pl.player_matches(
        _history(spark, root), inputs.match_landings(spark, root), inputs.timeline_landings(spark, root, roster=True)
    )


def locate_participants(spark: SparkSession, root: str) -> DataFrame:
    """Each rostered player's participant id in every stored timeline."""
    rosters = kept_timelines(inputs.timeline_landings(spark, root, roster=True), {"roster": F.col("metadata.participants")})
    return pl.locate_participants(rosters)


# ---------------------------------------------------------------------------
# Single-player reports
# ---------------------------------------------------------------------------


def _player(spark: SparkSession, landed: DataFrame, player_name: str | None) -> DataFrame:
    if player_name is None:
        return pl.busiest_folder(landed)
    return spark.createDataFrame([(player_name,)], "player_name string")


def _player_matches(spark, root, landed, player_name):
    """(match_id, puuid) of the chosen player's folder, with its latest profile puuid."""
    player = _player(spark, landed, player_name)
    puuid = pl.current_puuid(_profiles(spark, root))
    mine = pl.folder_matches(landed, player).join(puuid, "player_name").select("match_id", "puuid")
    return persist_table(mine, f"{work_root(spark, root)}/player_matches")


def single_player_farming(spark: SparkSession, root: str, player_name: str | None = None) -> DataFrame:
    """The farming report of one player over the matches in their folder.

    Without a name, the folder with the most match files is reported.
    """
    docs = inputs.match_docs(spark, root)
    mine = _player_matches(spark, root, inputs.match_landings(spark, root), player_name)
    kept = kept_matches(only_matches(docs, mine))
    located = pl.locate_participants(kept.select("match_id", "roster"))
    report = fm.farming_report(flatten_participants(kept), keep=["game_mode"])
    starts = kept.select("match_id", epoch_ms_to_timestamp(F.col("game_creation")).alias("game_start"))
    return (
        mine.join(located, ["match_id", "puuid"])
        .join(report.drop("puuid"), list(PARTICIPANT_KEY))
        .join(starts, "match_id")
        .select(
            "match_id",
            "participant_id",
            "game_start",
            "game_mode",
            "cs_per_minute",
            "advice",
            "gap_7",
            "gap_9",
            "gap_10",
        )
    )


def single_player_pace(spark: SparkSession, root: str, player_name: str | None = None) -> DataFrame:
    """z-score flags and pace bands of one player's games, frame by frame.

    Without a name, the folder with the most timeline files is reported.
    Only the player's matches are flattened: a z-score is taken over one
    participant's frames of one game, so restricting to those games first
    changes no value.
    """
    timelines = inputs.analysis_timelines(spark, root)
    mine = _player_matches(spark, root, inputs.timeline_landings(spark, root), player_name)
    kept = kept_timelines(only_matches(timelines, mine), timeline_fields(SNAPSHOTS))
    me = _me(mine, kept)
    pace = ser.pace_report(flatten_frames(kept)).join(me, list(PARTICIPANT_KEY))
    # 'review' when any of the participant's frames is flagged, as zscore_summary
    # advises, taken over the same rows with a window instead of a second pass.
    any_flagged = F.max(F.col("flagged").cast("int")).over(Window.partitionBy(*PARTICIPANT_KEY))
    return pace.select(
        "match_id",
        "participant_id",
        "frame_idx",
        "cs",
        "z",
        "flagged",
        "pace",
        F.when(any_flagged == 1, "review").otherwise("ok").alias("advice"),
    )


def _me(mine: DataFrame, kept: DataFrame) -> DataFrame:
    """(match_id, participant_id) of the player in each of their matches' kept copies."""
    located = pl.locate_participants(kept.select("match_id", "roster"))
    return mine.join(located, ["match_id", "puuid"]).select(*PARTICIPANT_KEY)


def single_player_match_report(spark: SparkSession, root: str, player_name: str | None = None) -> DataFrame:
    """Per game of one player: header, averages, forest accuracy and weak minutes.

    The player's games are picked first, and series and forests are built
    for the player's participant rows only.  Every forest is fitted on one
    participant's minutes from a seed of that participant's key, so these
    are the same models the all-participant job fits.
    """
    from matchframe.operators.flatten import frame_metrics
    from matchframe.operators.models import REPORT_AFTER
    from matchframe.plans import models

    timelines = inputs.analysis_timelines(spark, root)
    docs = inputs.match_docs(spark, root)
    timeline_landings = inputs.timeline_landings(spark, root)
    player = _player(spark, timeline_landings, player_name)
    puuid = pl.current_puuid(_profiles(spark, root))
    in_folder = pl.folder_matches(timeline_landings, player).join(
        pl.folder_matches(inputs.match_landings(spark, root), player), ["player_name", "match_id"]
    )
    mine = in_folder.join(puuid, "player_name").select("match_id", "puuid")
    mine = persist_table(mine, f"{work_root(spark, root)}/player_matches")
    kept = kept_timelines(only_matches(timelines, mine))
    me = _me(mine, kept)
    series = ser.cumulative_series(frame_metrics(kept.join(me, "match_id", "left_semi"))).join(
        me, list(PARTICIPANT_KEY), "left_semi"
    )
    participants = flatten_participants(kept_matches(only_matches(docs, mine)).join(me, "match_id", "left_semi"))
    summary = ser.match_summary(participants, series)
    forests = models.forests_of(ser.minute_intervals(series))
    # Accuracy and reported weak minutes in one pass over the predictions, so
    # the forests are fitted once.
    reported = F.when(
        (F.col("prediction") == "weak") & (F.col("test_pos") > F.lit(REPORT_AFTER)), F.col("test_pos").cast("int")
    )
    per_player = forests.groupBy(*PARTICIPANT_KEY).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.sort_array(F.collect_list(reported)).alias("weak_minutes"),
    )
    return (
        me.join(summary, list(PARTICIPANT_KEY))
        .join(per_player, list(PARTICIPANT_KEY), "left")
        .select(
            "match_id",
            "participant_id",
            "game_id",
            "duration_s",
            "champion_name",
            "position",
            "kda",
            "avg_cs",
            "avg_gold",
            "accuracy",
            F.coalesce(F.col("weak_minutes"), F.array().cast("array<int>")).alias("weak_minutes"),
        )
    )


def play_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each player's games in sittings without a long break, with results and farming at start and end."""
    base = f"{work_root(spark, root)}/play_order"
    return habits.play_sessions(inputs.team_participants(spark, root), lambda df: persist_table(df, base))


def premade_groups(spark: SparkSession, root: str) -> DataFrame:
    """Players who keep playing on the same team, as groups."""
    base = f"{work_root(spark, root)}/partners"
    return habits.premade_groups(inputs.team_participants(spark, root), lambda df: persist_table(df, base))
