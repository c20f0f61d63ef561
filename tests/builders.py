"""Build small landed match and timeline tables row by row for tests.

The players, ids and games are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchframe.schemas import MATCH_DOCS, MATCH_TIMELINES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def participant(puuid, lane_cs, neutral_cs, champion="Ahri", position="MIDDLE", kda=2.5, pid=None):
    return {
        "participantId": pid,
        "puuid": puuid,
        "summonerName": puuid,
        "championName": champion,
        "individualPosition": position,
        "teamId": 100,
        "win": True,
        "kills": 0,
        "deaths": 0,
        "assists": 0,
        "totalMinionsKilled": lane_cs,
        "neutralMinionsKilled": neutral_cs,
        "goldEarned": 0,
        "challenges": None if kda is None else {"kda": kda},
    }


def match_row(path, match_id, roster, players, duration_s, mode="CLASSIC", landed=T0, creation_ms=1_772_366_400_000):
    return {
        "file_path": path,
        "landed_at": landed,
        "metadata": {"dataVersion": "2", "matchId": match_id, "participants": roster},
        "info": {
            "gameId": 1,
            "gameCreation": creation_ms,
            "gameDuration": duration_s,
            "gameMode": mode,
            "queueId": 420,
            "platformId": "EUW1",
            "participants": players,
        },
    }


def snapshot(pid, cs, gold):
    return {
        "participantId": pid,
        "minionsKilled": cs,
        "jungleMinionsKilled": 0,
        "totalGold": gold,
        "currentGold": 0,
        "level": 1,
    }


def damage(pid, magic, physical, true, name=None):
    return {"participantId": pid, "name": name, "magicDamage": magic, "physicalDamage": physical, "trueDamage": true}


def event(kind="CHAMPION_KILL", killer=None, victim=None, assists=None, dealt=None, received=None):
    return {
        "timestamp": 0,
        "type": kind,
        "participantId": None,
        "killerId": killer,
        "victimId": victim,
        "assistingParticipantIds": assists,
        "victimDamageDealt": dealt,
        "victimDamageReceived": received,
    }


def frame(idx, snapshots, events):
    return {"timestamp": idx * 60_000, "participantFrames": snapshots, "events": events}


def timeline_row(path, match_id, roster, frames, landed=T0):
    return {
        "file_path": path,
        "landed_at": landed,
        "metadata": {"dataVersion": "2", "matchId": match_id, "participants": roster},
        "info": {"frameInterval": 60_000, "gameId": 1, "frames": frames},
    }


def broken_row(path, landed=T0):
    """A landed file that could not be parsed."""
    return {"file_path": path, "landed_at": landed, "metadata": None, "info": None}


def match_docs(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MATCH_DOCS)


def match_timelines(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MATCH_TIMELINES)
