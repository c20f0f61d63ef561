"""Players: profiles, match histories, name resolution and download selection.

Profiles and history pages grow with the number of tracked players, not with
the number of matches.  Joins against them are left to Catalyst, which
broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.paths import folder_from_path, is_valid_document, match_id_from_path
from matchframe.operators.documents import epoch_ms_to_timestamp, kept_matches, kept_timelines

DEFAULT_NUM_MATCHES = 5
"""Matches a download keeps when the request names no number."""

DOWNLOAD_MODE = "CLASSIC"
"""Only games of this mode (exact) are counted and stored by a download."""

RANK_BLOCK = 4096
"""Rows per block when ranking inside a possibly huge group (see ordered_rank)."""


def _latest_fetch_order() -> Column:
    return F.struct("fetched_at", "revisionDate", "name", "puuid")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile per player folder; the latest fetch wins.

    Ties on ``fetched_at`` go to the greatest revisionDate, then name, then
    puuid.  ``n_fetches`` counts distinct fetch times, so repeated rows count
    once; ``renamed`` tells whether the display name differs from the folder.
    """
    win = F.max_by(F.struct("puuid", "name", "summonerLevel", "revisionDate"), _latest_fetch_order())
    return (
        profiles.groupBy("folder_name")
        .agg(win.alias("w"), F.count_distinct("fetched_at").alias("n_fetches"))
        .select(
            F.col("folder_name").alias("player_name"),
            F.col("w.puuid").alias("puuid"),
            F.col("w.name").alias("name"),
            F.col("w.summonerLevel").alias("summoner_level"),
            epoch_ms_to_timestamp(F.col("w.revisionDate")).alias("revision_date"),
            "n_fetches",
            (F.col("w.name") != F.col("folder_name")).alias("renamed"),
        )
    )


def counted_pages(match_lists: DataFrame) -> DataFrame:
    """Per player and offset, the page that counts: the latest fetch.

    Repeated rows are one page; among different pages fetched at the same
    time the one with the greatest id list counts.
    """
    page = F.max_by(F.struct("fetched_at", "match_ids"), F.struct("fetched_at", "match_ids"))
    return match_lists.groupBy("puuid", "start").agg(page.alias("p")).select(
        "puuid", "start", F.col("p.fetched_at").alias("fetched_at"), F.col("p.match_ids").alias("match_ids")
    )


def match_history(match_lists: DataFrame) -> DataFrame:
    """Each player's ordered match list (newest first) from the counted pages.

    Where counted pages overlap on a position, the later fetch, then the
    greater offset, wins.  An id at several positions keeps every position.
    """
    entries = counted_pages(match_lists).select(
        "puuid", "start", "fetched_at", F.posexplode("match_ids").alias("i", "match_id")
    )
    entries = entries.withColumn("list_pos", (F.col("start") + F.col("i")).cast("int"))
    best = F.max_by(F.col("match_id"), F.struct("fetched_at", "start"))
    return entries.groupBy("puuid", "list_pos").agg(best.alias("match_id"))


def stale_history_pages(match_lists: DataFrame) -> DataFrame:
    """Pages replaced by a later fetch of the same player and offset with other ids.

    ``n_dropped`` counts the stale page's ids found on no page of the player
    fetched at the replacing fetch time.  It is computed with an anti-join on
    exploded ids, so no page list is ever collected into one row.
    """
    latest = counted_pages(match_lists).select(
        "puuid", "start", F.col("fetched_at").alias("latest_at"), F.col("match_ids").alias("latest_ids")
    )
    pages = match_lists.select("puuid", "start", "fetched_at", "match_ids").dropDuplicates()
    stale = (
        pages.join(latest, ["puuid", "start"])
        .filter((F.col("fetched_at") < F.col("latest_at")) & (F.col("match_ids") != F.col("latest_ids")))
        .select("puuid", "start", "fetched_at", "match_ids", "latest_at")
    )
    stale_ids = stale.select(
        "puuid", "start", "fetched_at", "match_ids", "latest_at", F.posexplode("match_ids").alias("i", "match_id")
    )
    fresh_ids = (
        match_lists.select("puuid", F.col("fetched_at").alias("latest_at"), F.explode("match_ids").alias("match_id"))
        .dropDuplicates()
    )
    dropped = (
        stale_ids.join(fresh_ids, ["puuid", "latest_at", "match_id"], "left_anti")
        .groupBy("puuid", "start", "fetched_at", "match_ids")
        .agg(F.count(F.lit(1)).alias("n_dropped"))
    )
    return (
        stale.join(dropped, ["puuid", "start", "fetched_at", "match_ids"], "left")
        .select(
            "puuid",
            "start",
            "fetched_at",
            F.size("match_ids").cast("int").alias("n_ids"),
            F.coalesce(F.col("n_dropped"), F.lit(0)).cast("int").alias("n_dropped"),
        )
    )


def resolve_players(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request's puuid through the profile folder named exactly as typed.

    Unknown names keep their request with a NULL puuid.
    """
    current = latest_profiles(profiles).select(F.col("player_name").alias("summoner_name"), "puuid")
    return requests.join(current, "summoner_name", "left").select("request_id", "summoner_name", "puuid")


def player_folders(profiles: DataFrame, landed_paths: DataFrame) -> DataFrame:
    """Every player name that has something stored: a profile or a landed file."""
    from_profiles = profiles.select(F.col("folder_name").alias("summoner_name"))
    from_files = landed_paths.select(folder_from_path("file_path").alias("summoner_name"))
    return from_profiles.unionByName(from_files).dropDuplicates()


def players_to_ingest(requests: DataFrame, profiles: DataFrame, landed_paths: DataFrame) -> DataFrame:
    """Requests for players with nothing stored, the only ones downloaded automatically."""
    known = player_folders(profiles, landed_paths)
    return requests.join(known, "summoner_name", "left_anti").select("request_id", "summoner_name", "requested_at")


def ordered_rank(df: DataFrame, group: list[str], order: str, block: int = RANK_BLOCK) -> DataFrame:
    """Add ``rank``: 1-based position of each row within its group by ``order``.

    A plain ``row_number`` window sorts a whole group in one task, which a
    hot group (one very active player) would overload.  Here rows are cut
    into blocks of ``order // block``; per-block counts are prefix-summed over
    the small block table, and each block is ranked on its own, so one group
    spreads over as many tasks as it has blocks.  ``order`` must be a
    non-negative integer, unique within the group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    counts = blocked.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*group, "_blk", F.coalesce(before, F.lit(0)).alias("_off"))
    inner = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(order))
    return (
        blocked.join(offsets, [*group, "_blk"])
        .withColumn("rank", (F.col("_off") + inner).cast("int"))
        .drop("_blk", "_off")
    )


def select_matches_to_ingest(
    requests: DataFrame,
    profiles: DataFrame,
    history: DataFrame,
    match_docs: DataFrame,
    match_timelines: DataFrame,
    mode: str = DOWNLOAD_MODE,
) -> DataFrame:
    """For each request, the first n classic matches of the player's history.

    Ids without a readable match file are skipped and not counted; matches
    already stored count.  n is the request's ``num_matches``: NULL means 5,
    0 keeps none and a negative value keeps all.  The mode filter runs before
    the ranking, so non-classic games never use up the request's quota.
    """
    resolved = resolve_players(requests, profiles).filter(F.col("puuid").isNotNull())
    req = requests.select(
        "request_id",
        F.coalesce(F.col("num_matches"), F.lit(DEFAULT_NUM_MATCHES)).alias("n"),
        F.coalesce(F.col("force"), F.lit(False)).alias("overwrite"),
    ).join(resolved.select("request_id", "puuid"), "request_id")
    modes = kept_matches(match_docs, {"game_mode": F.col("info.gameMode")}).select("match_id", "game_mode")
    qualifying = history.join(modes.filter(F.col("game_mode") == mode), "match_id").select(
        "puuid", "list_pos", "match_id"
    )
    # Ranked once per player, however many requests name them; a request then
    # takes the ranks it asks for.
    asking = req.filter(F.col("n") != 0)
    ranked = ordered_rank(qualifying.join(asking.select("puuid"), "puuid", "left_semi"), ["puuid"], "list_pos")
    kept = asking.join(ranked, "puuid").filter((F.col("n") < 0) | (F.col("rank") <= F.col("n")))
    timelines = (
        match_timelines.filter(is_valid_document())
        .select(match_id_from_path("file_path").alias("match_id"))
        .dropDuplicates()
        .withColumn("has_timeline", F.lit(True))
    )
    return kept.join(timelines, "match_id", "left").select(
        "request_id",
        "rank",
        "list_pos",
        "match_id",
        F.coalesce(F.col("has_timeline"), F.lit(False)).alias("has_timeline"),
        "overwrite",
    )


def ingest_run_summary(
    requests: DataFrame, profiles: DataFrame, history: DataFrame, selected: DataFrame
) -> DataFrame:
    """Per request: resolved or not, history length, matches chosen, those lacking a timeline."""
    resolved = resolve_players(requests, profiles).select("request_id", "puuid")
    n_hist = history.groupBy("puuid").agg(F.count(F.lit(1)).alias("n_history"))
    n_sel = selected.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.count(F.when(~F.col("has_timeline"), 1)).alias("n_without_timeline"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        requests.select("request_id", "requested_at")
        .join(resolved, "request_id", "left")
        .join(n_hist, "puuid", "left")
        .join(n_sel, "request_id", "left")
        .select(
            "request_id",
            "requested_at",
            F.col("puuid").isNotNull().alias("resolved"),
            F.when(F.col("puuid").isNull(), zero).otherwise(F.coalesce("n_history", zero)).alias("n_history"),
            F.coalesce(F.col("n_selected"), zero).alias("n_selected"),
            F.coalesce(F.col("n_without_timeline"), zero).alias("n_without_timeline"),
        )
    )


def locate_participants(kept_timeline_rosters: DataFrame) -> DataFrame:
    """Participant id of each rostered player: 1 + first roster position of the puuid.

    Input has ``match_id`` and ``roster`` (a kept timeline copy).
    """
    slots = kept_timeline_rosters.select("match_id", F.posexplode("roster").alias("pos", "puuid")).filter(
        F.col("puuid").isNotNull()
    )
    return slots.groupBy("puuid", "match_id").agg((F.min("pos") + 1).cast("int").alias("participant_id"))


def player_matches(
    history: DataFrame, match_docs: DataFrame, match_timelines: DataFrame
) -> DataFrame:
    """Every history entry: is the match stored, is its timeline, which participant is the player."""

    def stored(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.filter(is_valid_document())
            .select(match_id_from_path("file_path").alias("match_id"))
            .dropDuplicates()
            .withColumn(flag, F.lit(True))
        )

    rosters = kept_timelines(match_timelines, {"roster": F.col("metadata.participants")})
    located = locate_participants(rosters)
    return (
        history.join(stored(match_docs, "has_match"), "match_id", "left")
        .join(stored(match_timelines, "has_timeline"), "match_id", "left")
        .join(located, ["puuid", "match_id"], "left")
        .select(
            "puuid",
            "list_pos",
            "match_id",
            F.coalesce(F.col("has_match"), F.lit(False)).alias("has_match"),
            F.coalesce(F.col("has_timeline"), F.lit(False)).alias("has_timeline"),
            "participant_id",
        )
    )


def busiest_folder(landed: DataFrame) -> DataFrame:
    """The player folder with the most landed rows (ties to the smallest name), as one row."""
    counts = landed.select(folder_from_path("file_path").alias("player_name")).groupBy("player_name").count()
    return counts.orderBy(F.desc("count"), F.asc("player_name")).limit(1).select("player_name")


def current_puuid(profiles: DataFrame) -> DataFrame:
    """player_name and the puuid of its latest profile fetch."""
    return latest_profiles(profiles).select("player_name", "puuid")


def folder_matches(landed: DataFrame, player: DataFrame) -> DataFrame:
    """Match ids with a valid file in the chosen player's folder.

    ``player`` is a one-row DataFrame of ``player_name``.
    """
    files = landed.filter(is_valid_document()).select(
        folder_from_path("file_path").alias("player_name"), match_id_from_path("file_path").alias("match_id")
    )
    return files.join(player, "player_name").select("player_name", "match_id").dropDuplicates()
