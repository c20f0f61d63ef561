"""A three-player game whose every result was worked out by hand.

Roster ["pa", "pb", "pc"]; the subject is "pb" (position 1, participant 2),
240 s long with 24 lane and 4 neutral creeps.  Frames (cs, gold, events):

  0:  0,  500  2 kills 1, with no optional keys
  1:  5,  700  one non-kill event with no ids
  2: 12, 1100  1 kills 3; assists [2, 2]; dealt [(2,10,20,5), (1,100,0,0)]; received [(2,50,0,0)]
  3: 19, 1600  three times: 3 kills 2; received [(3,40,50,10)]
  4: 24, 2000  1 kills 3; no assists; dealt [(2,9,9,9)]
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders as b
from matchframe.operators import documents as docs
from matchframe.operators import farming as fm
from matchframe.operators import flatten, series

CS = [0, 5, 12, 19, 24]
GOLD = [500, 700, 1100, 1600, 2000]


def _frames():
    out = []
    for i in range(5):
        snaps = {str(p): b.snapshot(p, CS[i] if p == 2 else 3 * i, GOLD[i] if p == 2 else 500 + 100 * i) for p in (1, 2, 3)}
        if i == 0:
            events = [b.event(killer=2, victim=1)]
        elif i == 1:
            events = [b.event(kind="WARD_PLACED")]
        elif i == 2:
            events = [
                b.event(
                    killer=1,
                    victim=3,
                    assists=[2, 2],
                    dealt=[b.damage(2, 10, 20, 5), b.damage(1, 100, 0, 0)],
                    received=[b.damage(2, 50, 0, 0)],
                )
            ]
        elif i == 3:
            events = [b.event(killer=3, victim=2, received=[b.damage(3, 40, 50, 10)]) for _ in range(3)]
        else:
            events = [b.event(killer=1, victim=3, dealt=[b.damage(2, 9, 9, 9)])]
        out.append(b.frame(i, snaps, events))
    return out


ROSTER = ["pa", "pb", "pc"]


@pytest.fixture(scope="module")
def kept_timeline(spark):
    rows = [b.timeline_row("data/pb/match_G1_timeline.json", "G1", ROSTER, _frames())]
    return docs.kept_timelines(b.match_timelines(spark, rows))


@pytest.fixture(scope="module")
def participants(spark):
    players = [b.participant("pa", 10, 0), b.participant("pb", 24, 4), b.participant("pc", 30, 0)]
    rows = [b.match_row("data/pb/match_G1.json", "G1", ROSTER, players, 240)]
    return flatten.flatten_participants(docs.kept_matches(b.match_docs(spark, rows)))


@pytest.fixture(scope="module")
def cumulative(kept_timeline):
    return series.cumulative_series(flatten.frame_metrics(kept_timeline)).filter("participant_id = 2").orderBy("frame_idx")


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_farming_on_the_boundary(participants):
    row = fm.farming_report(participants).filter("participant_id = 2").collect()[0]
    assert row.puuid == "pb"
    assert row.cs_per_minute == pytest.approx(7.0)
    assert row.advice == "good"
    assert (row.gap_7, row.gap_9, row.gap_10) == pytest.approx((0.0, 168.0, 252.0))


def test_gold_potential_rows(participants):
    rows = fm.gold_potential(participants).filter("participant_id = 2").orderBy("target").collect()
    assert [r.target for r in rows] == [7, 9, 10]
    assert [r.missed_gold for r in rows] == pytest.approx([0.0, 168.0, 252.0])


def test_zscores_and_flags(kept_timeline):
    pace = series.pace_report(flatten.flatten_frames(kept_timeline)).filter("participant_id = 2").orderBy("frame_idx")
    z = _col(pace, "z")
    assert z == pytest.approx([-1.3658, -0.7967, 0.0, 0.7967, 1.3658], abs=1e-4)
    assert _col(pace, "flagged") == [False, False, True, False, False]
    summary = series.zscore_summary(pace).collect()[0]
    assert summary.flagged_frames == [2] and summary.advice == "review"


def test_cumulative_combat(cumulative):
    assert _col(cumulative, "kills") == [1, 1, 1, 1, 1]
    assert _col(cumulative, "assists") == [0, 0, 1, 1, 1]
    assert _col(cumulative, "deaths") == [0, 0, 0, 3, 3]
    assert _col(cumulative, "damage_done") == [0, 0, 35, 35, 35]
    assert _col(cumulative, "damage_received") == [0, 0, 0, 300, 300]
    assert _col(cumulative, "cs") == CS and _col(cumulative, "gold") == GOLD


def test_intervals_and_labels(cumulative):
    intervals = series.minute_intervals(cumulative).orderBy("minute")
    assert _col(intervals, "minute") == [0, 1, 2, 3]
    assert _col(intervals, "cs_diff") == [5, 7, 7, 5]
    assert _col(intervals, "kills_diff") == [0, 0, 0, 0]
    assert _col(intervals, "deaths_diff") == [0, 0, 3, 0]
    labels = series.label_weak_minutes(intervals).orderBy("minute")
    assert _col(labels, "label") == ["weak", "strong", "weak", "weak"]


def test_per_minute_averages(participants, cumulative):
    row = series.match_summary(participants, cumulative).collect()[0]
    got = [row[f"avg_{m}"] for m in ("cs", "gold", "kills", "assists", "deaths", "damage_done", "damage_received")]
    assert got == pytest.approx([6, 500, 0.25, 0.25, 0.75, 8.75, 75])
    assert row.kda == 2.5 and row.position == "MIDDLE"


def test_pace_bands(kept_timeline):
    pace = series.pace_report(flatten.flatten_frames(kept_timeline)).filter("participant_id = 2").orderBy("frame_idx")
    # rates 5, 6, 6.33, 6 after frame 0: all below 7
    assert _col(pace, "pace") == [None, "BAD", "BAD", "BAD", "BAD"]


def test_edge_cases(spark):
    # zero duration, a rate above 10, constant creep score
    players = [b.participant("x1", 0, 0), b.participant("x2", 50, 0, kda=None)]
    zero = b.match_row("data/x/match_Z0.json", "Z0", ["x1", "x2"], players, 0)
    fast = b.match_row("data/x/match_Z1.json", "Z1", ["x1", "x2"], players, 240)
    report = fm.farming_report(flatten.flatten_participants(docs.kept_matches(b.match_docs(spark, [zero, fast]))))
    rows = {(r.match_id, r.participant_id): r for r in report.collect()}
    z = rows[("Z0", 2)]
    assert z.cs_per_minute is None and z.advice is None and z.gap_7 is None
    f = rows[("Z1", 2)]
    assert f.cs_per_minute == pytest.approx(12.5)
    assert f.gap_7 < 0 and f.gap_9 < 0 and f.gap_10 < 0

    frames = [b.frame(i, {"1": b.snapshot(1, 4, 500)}, None) for i in range(3)]
    tl = docs.kept_timelines(b.match_timelines(spark, [b.timeline_row("data/x/match_Z1_timeline.json", "Z1", ["x1"], frames)]))
    pace = series.pace_report(flatten.flatten_frames(tl))
    assert all(r.z is None and not r.flagged for r in pace.collect())
    assert series.zscore_summary(pace).collect()[0].advice == "ok"


def test_label_boundary(spark):
    df = spark.createDataFrame([("m", 1, 0, 7, 2)], "match_id string, participant_id int, minute int, cs_diff bigint, deaths_diff bigint")
    assert series.label_weak_minutes(df).collect()[0].label == "strong"


def test_one_frame_gives_no_intervals(spark):
    frames = [b.frame(0, {"1": b.snapshot(1, 0, 500)}, [])]
    tl = docs.kept_timelines(b.match_timelines(spark, [b.timeline_row("data/x/match_O1_timeline.json", "O1", ["x1"], frames)]))
    cum = series.cumulative_series(flatten.frame_metrics(tl))
    assert cum.count() == 1
    assert series.minute_intervals(cum).count() == 0


def test_kept_copy_and_rejects(spark):
    players = [b.participant("pa", 10, 0)]
    early = b.T0.replace(hour=1)
    rows = [
        # the same match in two folders, once late, plus an unreadable landing
        b.match_row("data/Zoë B/match_K1.json", "K1", ["pa"], players, 600, landed=b.T0),
        b.match_row("data/Ann/match_K1.json", "K1", ["pa"], players, 600, landed=early),
        b.match_row("data/Bob/match_K1.json", "K1", ["pa"], players, 600, landed=early),
        b.broken_row("data/Ann/match_K2.json"),
    ]
    kept = docs.load_matches(b.match_docs(spark, rows)).collect()
    assert len(kept) == 1
    assert kept[0].match_id == "K1" and kept[0].n_folders == 3
    store = docs.keep_first_copy(b.match_docs(spark, rows), {"d": F.col("info.gameDuration")}).collect()[0]
    assert store.file_path == "data/Ann/match_K1.json" and store.copies == 3


def test_lane_opponent_gap(spark):
    # made-up game: MIDDLE has one player per team; TOP has two blue players, so it is skipped
    def p(puuid, team, position):
        row = b.participant(puuid, 0, 0, position=position)
        row["teamId"] = team
        return row

    players = [p("b1", 100, "MIDDLE"), p("r1", 200, "MIDDLE"), p("b2", 100, "TOP"), p("b3", 100, "TOP"), p("r2", 200, "TOP")]
    roster = [x["puuid"] for x in players]
    match = b.match_row("data/x/match_L1.json", "L1", roster, players, 1200)
    frames = []
    for i in range(16):
        snaps = {str(k): b.snapshot(k, 10 * i + k, 500 + 100 * i * k) for k in range(1, 6)}
        if i == 15:
            del snaps["2"]  # the red mid player's snapshot is missing at minute 15
        frames.append(b.frame(i, snaps, []))
    timeline = b.timeline_row("data/x/match_L1_timeline.json", "L1", roster, frames)
    fields = {**docs.match_fields(), "participants": docs.participant_parts(*docs.PARTICIPANT_PARTS, "teamId")}
    parts = flatten.flatten_participants(docs.kept_matches(b.match_docs(spark, [match]), fields), {"teamId": "team_id"})
    cum = series.cumulative_series(flatten.frame_metrics(docs.kept_timelines(b.match_timelines(spark, [timeline]))))
    rows = series.lane_opponent_gap(parts, cum).collect()
    assert [(r.position, r.blue_participant_id, r.red_participant_id) for r in rows] == [("MIDDLE", 1, 2)]
    r = rows[0]
    assert (r.cs_gap_10, r.gold_gap_10) == (-1, -1000)
    assert r.cs_gap_15 is None and r.gold_gap_15 is None


def test_minute_axis(spark):
    rows = [
        b.match_row(f"data/x/match_A{i}.json", f"A{i}", ["x"], [b.participant("x", 0, 0)], d)
        for i, d in enumerate([240, 241, 0, None])
    ]
    kept = docs.kept_matches(b.match_docs(spark, rows))

    def axis(kind):
        out = {}
        for r in series.minute_axis(kept, kind).collect():
            out.setdefault(r.match_id, []).append(r.minute)
        return {k: sorted(v) for k, v in out.items()}

    assert axis("frame") == {"A0": [0, 1, 2, 3, 4], "A1": [0, 1, 2, 3, 4, 5], "A2": [0]}
    assert axis("interval") == {"A0": [0, 1, 2, 3], "A1": [0, 1, 2, 3, 4]}
    with pytest.raises(ValueError):
        series.minute_axis(kept, "hour")
