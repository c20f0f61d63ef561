"""Landed documents: kept copies, document store, rejects and landing checks.

A match or timeline document can land many times: once in every tracked
player's folder that played it, again when it is re-downloaded, and as an
unreadable file.  Every analysis works on one *kept copy* per match id: the
valid landing with the earliest ``landed_at``, ties going to the smallest
``file_path``.

The kept copy is chosen with one ``min_by`` aggregate keyed by ``match_id``.
Partial aggregation collapses the copies of a match inside each input
partition before the shuffle, so a match landed a huge number of times (a hot
key) reaches its reducer as at most one row per map task.  The aggregate's
output is hash-partitioned by ``match_id``, which every later per-match and
per-participant step reuses without another exchange.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.paths import folder_from_path, is_valid_document, match_id_from_path

KEEP_ORDER = ("landed_at", "file_path")
"""Ordering that picks the kept copy: earliest landing, then smallest path."""


def n_entries(c: Column) -> Column:
    """Number of entries of an array or map, 0 when it is NULL."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def keep_first_copy(
    landed: DataFrame,
    values: Mapping[str, Column],
    extra_aggs: Mapping[str, Column] | None = None,
    order: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per match id with a valid landing: its kept copy.

    That is the earliest, or the smallest by ``order``.

    ``values`` are evaluated on each landed row before the aggregate, so only
    the document fields an analysis needs are read and shuffled.  The result
    holds ``match_id``, the kept copy's ``file_path`` and ``landed_at``,
    ``copies`` (number of valid landings) and the requested values.

    With ``partitions``, the copies are dealt to that many tasks before they are
    compared, for tables too large for the session's number of shuffle partitions.
    All copies of a match then travel to its task, not just one from each input task.
    """
    valid = landed.filter(is_valid_document()).withColumn("match_id", match_id_from_path("file_path"))
    # One small field of each document part rides along, so nested-field
    # pruning reads that field for the validity test instead of every field
    # of a part the requested values do not touch.
    kept = F.struct(
        F.col("file_path"),
        F.col("landed_at"),
        *[v.alias(k) for k, v in values.items()],
        F.col("metadata.matchId").alias("_probe_metadata"),
        F.col("info.gameId").alias("_probe_info"),
    )
    # The rows are sorted for the aggregate.  Cut down before that, they do not
    # take whole documents into memory.
    valid = valid.withColumn("_row", kept)
    if partitions:
        valid = valid.repartition(partitions, "match_id")
    aggs = [
        F.min_by("_row", F.struct(*[F.col(c) for c in KEEP_ORDER]) if order is None else order).alias("_kept"),
        F.count(F.lit(1)).alias("copies"),
    ]
    aggs += [v.alias(k) for k, v in (extra_aggs or {}).items()]
    out = valid.groupBy("match_id").agg(*aggs)
    return out.select(
        "match_id",
        "_kept.file_path",
        "_kept.landed_at",
        "copies",
        *[F.col(f"_kept.{k}").alias(k) for k in values],
        *list(extra_aggs or {}),
    )


def only_matches(landed: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Landed rows whose match is in ``ids`` (``match_id``), or with ``keep`` off those whose match is not.

    Applied to landed rows, before copies are compared, it spares the
    shuffle of all other documents' bodies.
    """
    keyed = landed.withColumn("_match_id", match_id_from_path("file_path"))
    wanted = ids.select(F.col("match_id").alias("_match_id")).distinct()
    return keyed.join(wanted, "_match_id", "left_semi" if keep else "left_anti").drop("_match_id")


PARTICIPANT_PARTS = (
    "championName",
    "individualPosition",
    "challenges",
    "totalMinionsKilled",
    "neutralMinionsKilled",
)
"""End-of-game participant fields the farming and summary analyses read."""


def _zip_parts(base: str, parts: tuple[str, ...]) -> Column:
    """``<base>`` (an array of structs) cut down to ``parts``, position by position.

    Each part is taken as its own array (``<base>.<part>``), which Spark
    prunes to that field; the parts are zipped back by position, so a kept
    copy carries, and the scan reads, only those fields.
    """
    first, *rest = parts
    arrays = {p: F.col(f"{base}.{p}") for p in parts}
    return F.transform(
        arrays[first],
        lambda value, i: F.struct(value.alias(first), *[F.get(arrays[p], i).alias(p) for p in rest]),
    )


def participant_parts(*parts: str) -> Column:
    """``info.participants`` cut down to the named fields (default PARTICIPANT_PARTS)."""
    return _zip_parts("info.participants", tuple(parts or PARTICIPANT_PARTS))


def participant_count() -> Column:
    """Number of entries of ``info.participants`` (0 when NULL), read through one field."""
    return n_entries(F.col("info.participants.participantId"))


def match_fields() -> dict[str, Column]:
    """Match document fields the farming and summary analyses read."""
    return {
        "roster": F.col("metadata.participants"),
        "game_id": F.col("info.gameId"),
        "game_creation": F.col("info.gameCreation"),
        "duration_s": F.col("info.gameDuration"),
        "game_mode": F.col("info.gameMode"),
        "participants": participant_parts(),
    }


SNAPSHOTS = "participantFrames"
EVENTS = "events"
FRAME_PARTS = (SNAPSHOTS, EVENTS)
"""Per-frame parts of a timeline: the participant snapshots and the events."""


def frame_parts(*parts: str) -> Column:
    """``info.frames`` cut down to the named per-frame parts, one entry per frame.

    Each part is taken as its own array (``info.frames.<part>``), which Spark
    prunes to that field, so a kept copy carries, and the scan reads, only
    the parts a job uses: snapshot jobs never shuffle events and kill-event
    jobs never shuffle snapshots.  Positions match the frame positions.
    """
    return _zip_parts("info.frames", parts)


def timeline_fields(*parts: str) -> dict[str, Column]:
    """Timeline fields the series analyses read: roster, game id and frame parts."""
    return {
        "roster": F.col("metadata.participants"),
        "game_id": F.col("info.gameId"),
        "frames": frame_parts(*(parts or FRAME_PARTS)),
    }


def kept_matches(match_docs: DataFrame, fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Kept copy of every match document with its header and participants."""
    return keep_first_copy(match_docs, fields or match_fields())


def kept_timelines(match_timelines: DataFrame, fields: Mapping[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Kept copy of every timeline document with its roster and frames."""
    return keep_first_copy(match_timelines, fields or timeline_fields(), partitions=partitions)


def frame_times() -> Column:
    """``info.frames`` reduced to each frame's timestamp: one entry per frame.

    Counting frames through one field lets the scan read that field alone
    rather than every snapshot and event.
    """
    return F.col("info.frames.timestamp")


def event_types() -> Column:
    """Per frame, the list of its events' types (NULL where a frame has no list)."""
    return F.transform(F.col("info.frames.events"), lambda events: events["type"])


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp (no zone attached)."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def newest_first(newest: Column) -> Column:
    """An order of copies: the latest landing first where ``newest`` is true, the earliest elsewhere; ties by path."""
    at = epoch_micros(F.col("landed_at"))
    return F.struct(F.when(newest, -at).otherwise(at), F.col("file_path"))


# ---------------------------------------------------------------------------
# Clean document tables
# ---------------------------------------------------------------------------


def load_matches(match_docs: DataFrame) -> DataFrame:
    """One clean row per stored match: its game header from the kept copy.

    ``n_folders`` counts the distinct player folders holding a valid copy.
    """
    kept = keep_first_copy(
        match_docs.withColumn("folder", folder_from_path("file_path")),
        {
            "game_id": F.col("info.gameId"),
            "game_mode": F.col("info.gameMode"),
            "duration_s": F.col("info.gameDuration"),
            "game_creation": F.col("info.gameCreation"),
            "n_participants": participant_count(),
        },
        extra_aggs={"n_folders": F.count_distinct("folder").cast("int")},
    )
    return kept.select(
        "match_id",
        "game_id",
        "game_mode",
        "duration_s",
        epoch_ms_to_timestamp(F.col("game_creation")).alias("game_start"),
        F.col("n_participants").cast("int").alias("n_participants"),
        "n_folders",
    )


def load_timelines(match_timelines: DataFrame) -> DataFrame:
    """One clean row per stored timeline with its frame and event counts."""
    kept = kept_timelines(
        match_timelines,
        {
            "game_id": F.col("info.gameId"),
            "roster_size": n_entries(F.col("metadata.participants")),
            "n_frames": n_entries(frame_times()),
            "n_events": F.aggregate(
                F.coalesce(event_types(), F.array()),
                F.lit(0).cast("bigint"),
                lambda acc, types: acc + n_entries(types).cast("bigint"),
            ),
            "n_kill_events": F.aggregate(
                F.coalesce(event_types(), F.array()),
                F.lit(0).cast("bigint"),
                lambda acc, types: acc
                + n_entries(F.filter(types, lambda t: t == "CHAMPION_KILL")).cast("bigint"),
            ),
        },
    )
    return kept.select(
        "match_id",
        "game_id",
        F.col("roster_size").cast("int"),
        F.col("n_frames").cast("int"),
        "n_events",
        "n_kill_events",
    )


def pair_match_timeline(match_docs: DataFrame, match_timelines: DataFrame) -> DataFrame:
    """Every stored match and whether a valid timeline exists for it.

    Driven by matches: a timeline without a match gives no row, and a match
    without a timeline is marked instead of failing the job.
    """
    matches = match_docs.filter(is_valid_document()).select(match_id_from_path("file_path").alias("match_id"))
    timelines = match_timelines.filter(is_valid_document()).select(
        match_id_from_path("file_path").alias("match_id"), F.lit(True).alias("t")
    )
    m = matches.dropDuplicates(["match_id"])
    t = timelines.groupBy("match_id").agg(F.max("t").alias("has_timeline"))
    return m.join(t, "match_id", "left").select(
        "match_id", F.coalesce(F.col("has_timeline"), F.lit(False)).alias("has_timeline")
    )


def orphan_timelines(match_docs: DataFrame, match_timelines: DataFrame) -> DataFrame:
    """Valid timelines whose match document never landed readable."""
    timelines = (
        match_timelines.filter(is_valid_document())
        .select(match_id_from_path("file_path").alias("match_id"), "landed_at")
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("landed_at").alias("first_landed_at"))
    )
    matches = match_docs.filter(is_valid_document()).select(match_id_from_path("file_path").alias("match_id"))
    return timelines.join(matches, "match_id", "left_anti")


def shared_matches(match_docs: DataFrame) -> DataFrame:
    """Matches stored in at least two player folders, with the folder list.

    Folders are first reduced to distinct (match, folder) pairs, so a match
    landed many times in one folder adds one entry, and the list per match is
    bounded by the number of tracked players who played it.
    """
    pairs = (
        match_docs.filter(is_valid_document())
        .select(match_id_from_path("file_path").alias("match_id"), folder_from_path("file_path").alias("folder"))
        .groupBy("match_id", "folder")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_folders"),
            F.sort_array(F.collect_list("folder")).alias("folders"),
            F.sum("n").alias("n_rows"),
        )
        .filter(F.col("n_folders") >= 2)
        .select("match_id", "n_folders", "folders", "n_rows")
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Paths landed more than once, valid or not, with plain repeats vs re-downloads.

    ``landed`` is :func:`matchframe.sources.landed_documents`.
    """
    return (
        landed.groupBy("kind", "file_path")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("landed_at").alias("n_times"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def quarantine(landed: DataFrame) -> DataFrame:
    """Every unreadable landed row, and whether a valid copy of it exists.

    ``landed`` is :func:`matchframe.sources.landed_documents`.  Repeated
    landings repeat, so a file that failed twice is listed twice.
    """
    keyed = landed.withColumn("match_id", match_id_from_path("file_path"))
    has_valid = (
        keyed.groupBy("kind", "match_id")
        .agg(F.max(F.col("valid").cast("int")).alias("_v"))
        .select("kind", "match_id", (F.col("_v") == 1).alias("has_valid_copy"))
    )
    bad = keyed.filter(~F.col("valid")).select("kind", "file_path", "landed_at", "match_id")
    return bad.join(has_valid, ["kind", "match_id"], "left").select(
        "kind",
        "file_path",
        "landed_at",
        "match_id",
        F.coalesce(F.col("has_valid_copy"), F.lit(False)).alias("has_valid_copy"),
    )


def late_files(match_docs: DataFrame, landed: DataFrame, max_delay_days: float = 7.0) -> DataFrame:
    """Valid landings more than ``max_delay_days`` after their game ended.

    The game end comes from the kept match copy (creation time plus length),
    so late timelines are judged against the same clock as late matches.
    ``landed`` is :func:`matchframe.sources.landed_documents`.
    """
    ends = kept_matches(
        match_docs,
        {"game_creation": F.col("info.gameCreation"), "duration_s": F.col("info.gameDuration")},
    ).select(
        "match_id",
        (F.col("game_creation") + F.col("duration_s") * F.lit(1000)).alias("end_ms"),
    )
    landings = landed.filter(F.col("valid")).select(
        "kind", match_id_from_path("file_path").alias("match_id"), "file_path", "landed_at"
    )
    landed_ms = epoch_micros(F.col("landed_at")) / F.lit(1000.0)
    delay = (landed_ms - F.col("end_ms")) / F.lit(86_400_000.0)
    return (
        landings.join(ends, "match_id")
        .withColumn("delay_days", delay)
        .filter(F.col("delay_days") > F.lit(float(max_delay_days)))
        .select("kind", "match_id", "file_path", "landed_at", "delay_days")
    )


def roster_mismatch(match_docs: DataFrame, match_timelines: DataFrame) -> DataFrame:
    """Does each match list the same players, in the same order, as its timeline?"""
    m = kept_matches(
        match_docs,
        {"m_roster": F.col("metadata.participants"), "match_size": participant_count()},
    ).select("match_id", "m_roster", "match_size")
    t = kept_timelines(
        match_timelines,
        {"t_roster": F.col("metadata.participants"), "timeline_size": n_entries(F.col("metadata.participants"))},
    ).select("match_id", "t_roster", "timeline_size")
    same = F.coalesce(F.col("m_roster") == F.col("t_roster"), F.lit(False)) | (
        F.col("m_roster").isNull() & F.col("t_roster").isNull()
    )
    return m.join(t, "match_id").select(
        "match_id",
        same.alias("same_roster"),
        (F.col("match_size") == F.col("timeline_size")).alias("same_size"),
        F.col("match_size").cast("int"),
        F.col("timeline_size").cast("int"),
    )


def minute_axis_check(match_docs: DataFrame, match_timelines: DataFrame) -> DataFrame:
    """Compare each game's frame count with the count its duration implies."""
    m = kept_matches(match_docs, {"duration_s": F.col("info.gameDuration")}).select("match_id", "duration_s")
    t = kept_timelines(match_timelines, {"n_frames": n_entries(frame_times())}).select(
        "match_id", "n_frames"
    )
    expected = (F.ceil(F.col("duration_s") / F.lit(60.0)) + F.lit(1)).cast("bigint")
    return (
        m.join(t, "match_id")
        .withColumn("expected_frames", expected)
        .select(
            "match_id",
            "duration_s",
            "expected_frames",
            (F.col("expected_frames") - F.lit(1)).alias("expected_intervals"),
            F.col("n_frames").cast("int"),
            (F.col("expected_frames") == F.col("n_frames")).alias("fits"),
        )
    )
