"""Flatten kept documents into participant, frame, kill-event and damage rows.

All generators run on the output of the kept-copy aggregate, which is
hash-partitioned by ``match_id``; ``posexplode`` keeps that partitioning, so
the flattened tables feed per-participant windows and aggregates with no
further shuffle.

Snapshots and events are exploded in separate branches and never in
sequence, so counts never multiply.  The per-frame combat metrics are
computed inside each frame row with higher-order functions over that frame's
events (a frame holds one minute of events), which needs neither a join nor
an events-by-snapshots explode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.documents import n_entries

KILL = "CHAMPION_KILL"
"""Event type of a champion kill; every other event type is ignored."""


def flatten_participants(
    kept_matches: DataFrame, extra: dict[str, str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per entry of ``info.participants``, aligned with the roster by position.

    ``participant_id`` is the 1-based position, not the entry's own field, and
    ``puuid`` is the roster entry at the same position (NULL past its end).
    ``extra`` maps further participant fields (carried by the kept copy) to
    output column names, appended after the standard columns; ``keep`` names
    further columns of the match to carry along.
    """
    exploded = kept_matches.select(
        "match_id",
        "roster",
        "game_id",
        "game_mode",
        "duration_s",
        *keep,
        F.posexplode("participants").alias("pos", "p"),
    )
    return exploded.select(
        "match_id",
        (F.col("pos") + 1).cast("int").alias("participant_id"),
        F.get(F.col("roster"), F.col("pos")).alias("puuid"),
        "game_id",
        "game_mode",
        "duration_s",
        F.col("p.championName").alias("champion_name"),
        F.col("p.individualPosition").alias("position"),
        F.col("p.challenges.kda").alias("kda"),
        F.col("p.totalMinionsKilled").alias("lane_cs"),
        F.col("p.neutralMinionsKilled").alias("neutral_cs"),
        *[F.col(f"p.{field}").alias(name) for field, name in (extra or {}).items()],
        *keep,
    )


def _frames(kept_timelines: DataFrame) -> DataFrame:
    return kept_timelines.select("match_id", F.posexplode("frames").alias("frame_idx", "frame"))


def _damage_sum(entries: Column, keep=None) -> Column:
    """Sum of magic + physical + true damage over entries; NULL parts count 0."""
    arr = F.coalesce(entries, F.array())
    if keep is not None:
        arr = F.filter(arr, keep)
    return F.aggregate(
        arr,
        F.lit(0).cast("bigint"),
        lambda acc, d: acc
        + F.coalesce(d["magicDamage"], F.lit(0).cast("bigint"))
        + F.coalesce(d["physicalDamage"], F.lit(0).cast("bigint"))
        + F.coalesce(d["trueDamage"], F.lit(0).cast("bigint")),
    )


def _contains(arr: Column, pid: Column) -> Column:
    return F.coalesce(F.array_contains(arr, pid), F.lit(False))


def _snapshot_metrics(entry: Column, kills: Column) -> Column:
    """Per snapshot entry: id, cumulative cs and gold, and this frame's combat."""
    pid = entry["key"].try_cast("int")

    def count(pred) -> Column:
        return F.size(F.filter(kills, pred)).cast("bigint")

    damage_done = F.aggregate(
        F.filter(kills, lambda e: (e["killerId"] == pid) | _contains(e["assistingParticipantIds"], pid)),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + _damage_sum(e["victimDamageDealt"], lambda d: d["participantId"] == pid),
    )
    damage_received = F.aggregate(
        F.filter(kills, lambda e: e["victimId"] == pid),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + _damage_sum(e["victimDamageReceived"]),
    )
    return F.struct(
        pid.alias("participant_id"),
        entry["value"]["minionsKilled"].alias("cs"),
        entry["value"]["totalGold"].alias("gold"),
        count(lambda e: e["killerId"] == pid).alias("kills"),
        count(lambda e: e["victimId"] == pid).alias("deaths"),
        count(lambda e: _contains(e["assistingParticipantIds"], pid)).alias("assists"),
        damage_done.alias("damage_done"),
        damage_received.alias("damage_received"),
    )


def snapshot_metrics(frames: Column) -> Column:
    """For each frame, the metrics of each of its participant snapshots.

    They take much less room than the frames with their kill events, so they
    are best worked out before documents are sorted and shuffled.
    """
    parts = F.transform(
        frames,
        lambda frame: F.struct(
            F.map_entries(frame["participantFrames"]).alias("snapshots"),
            F.filter(F.coalesce(frame["events"], F.array()), lambda e: e["type"] == KILL).alias("kills"),
        ),
    )
    return F.transform(parts, lambda part: F.transform(part["snapshots"], lambda s: _snapshot_metrics(s, part["kills"])))


def frame_metrics(kept_timelines: DataFrame) -> DataFrame:
    """One row per participant snapshot per frame: cs, gold and that frame's combat.

    ``kept_timelines`` holds ``snapshots``, which are :func:`snapshot_metrics`
    of the frames, or the ``frames`` themselves.

    Combat follows the kill events of the same frame; roles are independent,
    so one event can count as a kill, an assist and a death of different
    participants (or of the same one).  A repeated assister counts once.
    Damage done sums the victim-dealt entries bearing the participant's id in
    kills they made or assisted; damage received sums all victim-received
    entries of kills in which they died.  Snapshot keys that are not integers
    are dropped, and ids without a snapshot are counted nowhere.
    """
    known = "snapshots" in kept_timelines.columns
    snapshots = F.col("snapshots") if known else snapshot_metrics(F.col("frames"))
    frames = kept_timelines.select("match_id", F.posexplode(snapshots).alias("frame_idx", "snapshots"))
    per_snapshot = frames.select("match_id", "frame_idx", F.inline("snapshots"))
    return per_snapshot.filter(F.col("participant_id").isNotNull()).select(
        "match_id",
        "participant_id",
        F.col("frame_idx").cast("int").alias("frame_idx"),
        "cs",
        "gold",
        "kills",
        "deaths",
        "assists",
        "damage_done",
        "damage_received",
    )


def flatten_frames(kept_timelines: DataFrame) -> DataFrame:
    """One row per participant snapshot per frame with cumulative cs and gold."""
    frames = _frames(kept_timelines).select(
        "match_id", "frame_idx", F.explode("frame.participantFrames").alias("key", "snap")
    )
    return frames.select(
        "match_id",
        F.col("key").try_cast("int").alias("participant_id"),
        F.col("frame_idx").cast("int").alias("frame_idx"),
        F.col("snap.minionsKilled").alias("cs"),
        F.col("snap.totalGold").alias("gold"),
    ).filter(F.col("participant_id").isNotNull())


def flatten_kill_events(
    kept_timelines: DataFrame, keep_lists: bool = False, extra: dict[str, str] | None = None
) -> DataFrame:
    """One row per champion-kill event, with its 0-based frame and event position.

    ``event_idx`` counts every event type, so it is the position in the
    frame's whole events list.  With ``keep_lists`` the two damage lists are
    kept for :func:`flatten_damage`.  ``extra`` maps further event fields to
    output column names.
    """
    events = _frames(kept_timelines).select(
        "match_id", "frame_idx", F.posexplode("frame.events").alias("event_idx", "e")
    )
    cols = [
        "match_id",
        F.col("frame_idx").cast("int").alias("frame_idx"),
        F.col("event_idx").cast("int").alias("event_idx"),
        F.col("e.killerId").alias("killer_id"),
        F.col("e.victimId").alias("victim_id"),
        F.col("e.assistingParticipantIds").alias("assist_ids"),
        n_entries(F.col("e.victimDamageDealt")).cast("int").alias("n_dealt"),
        n_entries(F.col("e.victimDamageReceived")).cast("int").alias("n_received"),
    ]
    if keep_lists:
        cols += [F.col("e.victimDamageDealt").alias("dealt"), F.col("e.victimDamageReceived").alias("received")]
    cols += [F.col(f"e.{field}").alias(name) for field, name in (extra or {}).items()]
    return events.filter(F.col("e.type") == KILL).select(*cols)


def flatten_damage(kill_events: DataFrame) -> DataFrame:
    """One row per damage entry of each kill, on the dealt and received sides.

    ``kill_events`` is :func:`flatten_kill_events` with ``keep_lists=True``.
    The two lists are exploded as alternatives of one generator, never one
    after the other.
    """
    sides = kill_events.select(
        "match_id",
        "frame_idx",
        "event_idx",
        F.explode(
            F.array(
                F.struct(F.lit("dealt").alias("side"), F.col("dealt").alias("entries")),
                F.struct(F.lit("received").alias("side"), F.col("received").alias("entries")),
            )
        ).alias("s"),
    )
    entries = sides.select(
        "match_id", "frame_idx", "event_idx", F.col("s.side").alias("side"), F.posexplode("s.entries").alias("entry_idx", "d")
    )
    zero = F.lit(0).cast("bigint")
    return entries.select(
        "match_id",
        "frame_idx",
        "event_idx",
        "side",
        F.col("entry_idx").cast("int").alias("entry_idx"),
        F.col("d.participantId").alias("participant_id"),
        (
            F.coalesce(F.col("d.magicDamage"), zero)
            + F.coalesce(F.col("d.physicalDamage"), zero)
            + F.coalesce(F.col("d.trueDamage"), zero)
        ).alias("damage"),
    )


def missing_snapshots(kept_timelines: DataFrame) -> DataFrame:
    """Frames lacking the snapshot of some rostered participant.

    Expected ids are 1 to the roster size; ``missing_ids`` lists the absent
    ones in ascending order and ``n_present`` counts the frame's entries.
    """
    frames = kept_timelines.select(
        "match_id",
        F.sequence(F.lit(1), F.greatest(n_entries(F.col("roster")), F.lit(1))).alias("expected"),
        (n_entries(F.col("roster")) > 0).alias("has_roster"),
        F.posexplode("frames").alias("frame_idx", "frame"),
    )
    present = F.transform(F.map_keys(F.coalesce(F.col("frame.participantFrames"), F.create_map())), lambda k: k.try_cast("int"))
    missing = F.array_sort(F.array_except(F.col("expected"), present))
    return (
        frames.select(
            "match_id",
            F.col("frame_idx").cast("int").alias("frame_idx"),
            F.when(F.col("has_roster"), missing).otherwise(F.array().cast("array<int>")).alias("missing_ids"),
            n_entries(F.col("frame.participantFrames")).cast("int").alias("n_present"),
        )
        .filter(F.size("missing_ids") > 0)
    )


def kill_event_anomalies(kept_timelines: DataFrame) -> DataFrame:
    """Per timeline, kill events whose fields need care.

    Counts kills by minions or turrets (killer 0 or NULL), events repeating
    an assister, events missing a damage list, and events naming an id
    outside 1 to the roster size (a killer of 0 is not unknown).
    """
    events = kept_timelines.select(
        "match_id",
        n_entries(F.col("roster")).alias("roster_size"),
        F.explode("frames").alias("frame"),
    ).select("match_id", "roster_size", F.explode("frame.events").alias("e"))
    kills = events.filter(F.col("e.type") == KILL)
    size = F.col("roster_size")

    def outside(c: Column) -> Column:
        return c.isNotNull() & ((c < 1) | (c > size))

    assists = F.coalesce(F.col("e.assistingParticipantIds"), F.array().cast("array<int>"))
    killer = F.col("e.killerId")
    unknown = (
        (outside(killer) & (killer != 0))
        | outside(F.col("e.victimId"))
        | F.exists(assists, lambda a: outside(a))
    )
    return kills.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_kills"),
        F.count(F.when(killer.isNull() | (killer == 0), 1)).alias("n_no_killer"),
        F.count(F.when(F.size(F.array_distinct(assists)) < F.size(assists), 1)).alias("n_repeated_assist"),
        F.count(
            F.when(F.col("e.victimDamageDealt").isNull() | F.col("e.victimDamageReceived").isNull(), 1)
        ).alias("n_no_damage"),
        F.count(F.when(unknown, 1)).alias("n_unknown_ids"),
    )
