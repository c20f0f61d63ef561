"""Declared schemas of the landed tables and of the raw JSON documents.

Schemas are declared rather than inferred: inference would turn the
participant-snapshot object (keyed by participant id as text) into a struct
with numeric field names, and streaming sources need a schema up front.
"""

from __future__ import annotations

DAMAGE_ENTRY = (
    "STRUCT<participantId: INT, name: STRING, magicDamage: BIGINT, "
    "physicalDamage: BIGINT, trueDamage: BIGINT>"
)

EVENT = (
    "STRUCT<timestamp: BIGINT, type: STRING, participantId: INT, killerId: INT, "
    "victimId: INT, assistingParticipantIds: ARRAY<INT>, "
    f"victimDamageDealt: ARRAY<{DAMAGE_ENTRY}>, "
    f"victimDamageReceived: ARRAY<{DAMAGE_ENTRY}>>"
)

SNAPSHOT = (
    "STRUCT<participantId: INT, minionsKilled: BIGINT, jungleMinionsKilled: BIGINT, "
    "totalGold: BIGINT, currentGold: BIGINT, level: INT>"
)

METADATA = "STRUCT<dataVersion: STRING, matchId: STRING, participants: ARRAY<STRING>>"

MATCH_PARTICIPANT = (
    "STRUCT<participantId: INT, puuid: STRING, summonerName: STRING, "
    "championName: STRING, individualPosition: STRING, teamId: INT, win: BOOLEAN, "
    "kills: INT, deaths: INT, assists: INT, totalMinionsKilled: BIGINT, "
    "neutralMinionsKilled: BIGINT, goldEarned: BIGINT, challenges: STRUCT<kda: DOUBLE>>"
)

MATCH_INFO = (
    "STRUCT<gameId: BIGINT, gameCreation: BIGINT, gameDuration: BIGINT, "
    "gameMode: STRING, queueId: INT, platformId: STRING, "
    f"participants: ARRAY<{MATCH_PARTICIPANT}>>"
)

TIMELINE_INFO = (
    "STRUCT<frameInterval: BIGINT, gameId: BIGINT, frames: ARRAY<STRUCT<"
    f"timestamp: BIGINT, participantFrames: MAP<STRING, {SNAPSHOT}>, "
    f"events: ARRAY<{EVENT}>>>>"
)

MATCH_DOCUMENT = f"metadata {METADATA}, info {MATCH_INFO}"
TIMELINE_DOCUMENT = f"metadata {METADATA}, info {TIMELINE_INFO}"

MATCH_DOCS = f"file_path STRING, landed_at TIMESTAMP_NTZ, {MATCH_DOCUMENT}"
MATCH_TIMELINES = f"file_path STRING, landed_at TIMESTAMP_NTZ, {TIMELINE_DOCUMENT}"

SUMMONER_PROFILES = (
    "folder_name STRING, id STRING, accountId STRING, puuid STRING, name STRING, "
    "profileIconId INT, revisionDate BIGINT, summonerLevel INT, fetched_at TIMESTAMP_NTZ"
)

PROFILE_DOCUMENT = (
    "id STRING, accountId STRING, puuid STRING, name STRING, "
    "profileIconId INT, revisionDate BIGINT, summonerLevel INT"
)

MATCH_LISTS = "puuid STRING, start INT, fetched_at TIMESTAMP_NTZ, match_ids ARRAY<STRING>"

INGEST_REQUESTS = (
    "request_id BIGINT, summoner_name STRING, requested_at TIMESTAMP_NTZ, "
    "num_matches INT, force BOOLEAN"
)

TABLE_SCHEMAS = {
    "match_docs": MATCH_DOCS,
    "match_timelines": MATCH_TIMELINES,
    "summoner_profiles": SUMMONER_PROFILES,
    "match_lists": MATCH_LISTS,
    "ingest_requests": INGEST_REQUESTS,
}


# Narrowed reads.  Spark prunes nested fields a query projects through
# structs and single arrays of structs, but not through map values or arrays
# of arrays, and a NULL test of a whole struct projects no field at all.
# Jobs that analyse documents read them with these declared subsets, so the
# Parquet reader skips every other field; reading a subset never changes the
# values or the nullness of what it keeps.

DAMAGE_VALUES = "STRUCT<participantId: INT, magicDamage: BIGINT, physicalDamage: BIGINT, trueDamage: BIGINT>"

ANALYSIS_TIMELINES = (
    "file_path STRING, landed_at TIMESTAMP_NTZ, "
    "metadata STRUCT<matchId: STRING, participants: ARRAY<STRING>>, "
    "info STRUCT<gameId: BIGINT, frames: ARRAY<STRUCT<timestamp: BIGINT, "
    "participantFrames: MAP<STRING, STRUCT<minionsKilled: BIGINT, totalGold: BIGINT>>, "
    "events: ARRAY<STRUCT<type: STRING, killerId: INT, victimId: INT, assistingParticipantIds: ARRAY<INT>, "
    f"victimDamageDealt: ARRAY<{DAMAGE_VALUES}>, victimDamageReceived: ARRAY<{DAMAGE_VALUES}>>>>>>"
)
"""Timeline fields every series, flattening and kill-event job reads."""

KILL_DETAILS = (
    "file_path STRING, landed_at TIMESTAMP_NTZ, "
    "metadata STRUCT<matchId: STRING, participants: ARRAY<STRING>>, "
    "info STRUCT<gameId: BIGINT, frames: ARRAY<STRUCT<timestamp: BIGINT, "
    "events: ARRAY<STRUCT<timestamp: BIGINT, type: STRING, killerId: INT, victimId: INT, assistingParticipantIds: ARRAY<INT>, "
    f"victimDamageDealt: ARRAY<{DAMAGE_VALUES}>, victimDamageReceived: ARRAY<{DAMAGE_ENTRY}>>>>>>"
)
"""Timeline fields that tell when a kill happened and what dealt the damage."""

TIMELINE_COUNTS = (
    "file_path STRING, landed_at TIMESTAMP_NTZ, "
    "metadata STRUCT<matchId: STRING, participants: ARRAY<STRING>>, "
    "info STRUCT<gameId: BIGINT, frames: ARRAY<STRUCT<timestamp: BIGINT, events: ARRAY<STRUCT<type: STRING>>>>>"
)
"""Timeline fields that frame and event counts read."""

FRAME_TIMES = (
    "file_path STRING, landed_at TIMESTAMP_NTZ, metadata STRUCT<matchId: STRING>, "
    "info STRUCT<gameId: BIGINT, frames: ARRAY<STRUCT<timestamp: BIGINT>>>"
)
"""Timeline fields that counting frames reads."""
