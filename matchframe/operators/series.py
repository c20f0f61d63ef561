"""Per-participant series: cumulative metrics, minute intervals, z-scores, pace.

Every window here is partitioned by (match_id, participant_id).  The input
arrives hash-partitioned by match_id from the kept-copy aggregate, which
already satisfies that clustering, so running sums, leads, group means and
standard deviations add sorts but no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe import METRICS, PARTICIPANT_KEY

COMBAT = ("kills", "assists", "deaths", "damage_done", "damage_received")
"""Metrics that arrive per frame and are summed into running totals."""

PACE_RATES = (7, 9, 10, 12.6)
"""Creep-per-minute curves bounding the BAD, OKAY, GOOD and EXCELLENT bands."""

NEAR_MEAN_Z = 0.2
"""|z| below this flags a frame as near the mean, as the source analysis does."""

LOW_CS = 7
HIGH_DEATHS = 2
"""A minute is weak when it gains fewer creeps than LOW_CS or more deaths than HIGH_DEATHS."""


def _window(keys: Sequence[str] = PARTICIPANT_KEY, order: str | None = None) -> Window:
    w = Window.partitionBy(*keys)
    return w.orderBy(order) if order else w


def running_totals(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = PARTICIPANT_KEY, order: str = "frame_idx") -> DataFrame:
    """Inclusive running sums of ``cols`` within each key, in ``order``."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        df = df.withColumn(c, F.sum(c).over(w))
    return df


def cumulative_series(frame_metrics: DataFrame) -> DataFrame:
    """The seven cumulative metrics per participant and frame.

    cs and gold arrive cumulative; the five combat metrics are running sums
    of the per-frame values, so they never decrease with frame_idx.
    """
    out = running_totals(frame_metrics, COMBAT)
    return out.select(*PARTICIPANT_KEY, "frame_idx", *METRICS)


def gap_filled_series(series: DataFrame, frame_counts: DataFrame) -> DataFrame:
    """The cumulative series on a dense axis: every frame from a participant's first to the game's last.

    ``frame_counts`` holds ``n_frames`` per match.  Where a snapshot is missing
    (``filled``), or a value of it, the latest earlier value stands, and NULL
    if there is none.  Each row is repeated up to the participant's next one, so no
    join with an axis is needed.
    """
    w = _window(order="frame_idx")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = series.join(frame_counts.select("match_id", "n_frames"), "match_id")
    until = F.greatest(F.coalesce(F.lead("frame_idx").over(w), F.col("n_frames")) - 1, F.col("frame_idx"))
    known = [F.last(m, ignorenulls=True).over(so_far).alias(m) for m in METRICS]
    rows = counted.select(*PARTICIPANT_KEY, F.col("frame_idx").alias("_seen"), until.alias("_until"), *known)
    rows = rows.withColumn("frame_idx", F.explode(F.sequence("_seen", "_until")))
    return rows.select(*PARTICIPANT_KEY, "frame_idx", (F.col("frame_idx") > F.col("_seen")).alias("filled"), *METRICS)


def first_differences(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = PARTICIPANT_KEY,
    order: str = "frame_idx",
    out_order: str = "minute",
) -> DataFrame:
    """One row per consecutive pair: ``<c>_start`` and ``<c>_diff`` for each column.

    n rows give n - 1 rows; ``out_order`` is the earlier row's ``order`` value.
    """
    w = _window(keys, order)
    sel = [*keys, F.col(order).alias(out_order), F.lead(order).over(w).alias("_next")]
    for c in cols:
        sel += [F.col(c).alias(f"{c}_start"), (F.lead(c).over(w) - F.col(c)).alias(f"{c}_diff")]
    return df.select(*sel).filter(F.col("_next").isNotNull()).drop("_next")


def minute_intervals(series: DataFrame) -> DataFrame:
    """Per participant and game minute: start value and change of each metric."""
    return first_differences(series, METRICS)


def group_zscore(col: str, keys: Sequence[str] = PARTICIPANT_KEY) -> Column:
    """(x - mean) / population sd within the key; NULL when sd is 0."""
    w = _window(keys)
    x = F.col(col).cast("double")
    sd = F.stddev_pop(x).over(w)
    return F.when(sd != F.lit(0.0), (x - F.avg(x).over(w)) / sd)


def pace_band(cs: Column, frame_idx: Column) -> Column:
    """Band of the average creep rate so far; NULL at frame 0."""
    r = F.try_divide(cs.cast("double"), frame_idx.cast("double"))
    return (
        F.when(frame_idx == 0, F.lit(None).cast("string"))
        .when(r < F.lit(7.0), "BAD")
        .when(r < F.lit(9.0), "OKAY")
        .when(r < F.lit(10.0), "GOOD")
        .when(r >= F.lit(10.0), "EXCELLENT")
    )


def pace_report(frames: DataFrame, threshold: float = NEAR_MEAN_Z) -> DataFrame:
    """Per frame: cs, its z-score within the game, the near-mean flag, curves and band.

    Frames near the mean (|z| < threshold) are flagged, as in the source
    analysis; the z-score is over the cumulative creep score, frame 0
    included.
    """
    z = group_zscore("cs")
    out = frames.select(*PARTICIPANT_KEY, "frame_idx", "cs", z.alias("z"))
    cols = [
        *PARTICIPANT_KEY,
        "frame_idx",
        "cs",
        "z",
        F.coalesce(F.abs(F.col("z")) < F.lit(threshold), F.lit(False)).alias("flagged"),
    ]
    for rate in PACE_RATES:
        name = "curve_" + str(rate).replace(".", "_")
        cols.append((F.lit(float(rate)) * F.col("frame_idx")).alias(name))
    cols.append(pace_band(F.col("cs"), F.col("frame_idx")).alias("pace"))
    return out.select(*cols)


def zscore_summary(pace: DataFrame) -> DataFrame:
    """Per participant: flagged frames in order, and 'review' when there are any."""
    flagged = F.sort_array(F.collect_list(F.when(F.col("flagged"), F.col("frame_idx"))))
    return (
        pace.groupBy(*PARTICIPANT_KEY)
        .agg(flagged.alias("flagged_frames"))
        .withColumn("advice", F.when(F.size("flagged_frames") > 0, "review").otherwise("ok"))
    )


def outside_zscore_minutes(intervals: DataFrame, threshold: float = 2.0) -> DataFrame:
    """The conventional z-score test: minutes whose cs gain is far from the usual."""
    z = group_zscore("cs_diff")
    return intervals.select(*PARTICIPANT_KEY, "minute", "cs_diff", z.alias("z")).withColumn(
        "flagged", F.coalesce(F.abs(F.col("z")) >= F.lit(float(threshold)), F.lit(False))
    )


def weak_label(cs_diff: Column, deaths_diff: Column, low_cs: int = LOW_CS, high_deaths: int = HIGH_DEATHS) -> Column:
    return F.when((cs_diff < F.lit(low_cs)) | (deaths_diff > F.lit(high_deaths)), "weak").otherwise("strong")


def label_weak_minutes(intervals: DataFrame, low_cs: int = LOW_CS, high_deaths: int = HIGH_DEATHS) -> DataFrame:
    """Weak or strong per minute by the creep-score and deaths rule."""
    return intervals.select(
        *PARTICIPANT_KEY,
        "minute",
        "cs_diff",
        "deaths_diff",
        weak_label(F.col("cs_diff"), F.col("deaths_diff"), low_cs, high_deaths).alias("label"),
    )


def last_values(series: DataFrame) -> DataFrame:
    """Each participant's metrics at their largest frame_idx."""
    last = F.max_by(F.struct(*METRICS), F.col("frame_idx"))
    return series.groupBy(*PARTICIPANT_KEY).agg(last.alias("_last")).select(
        *PARTICIPANT_KEY, *[F.col(f"_last.{m}").alias(m) for m in METRICS]
    )


def match_summary(participants: DataFrame, series: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per participant with a timeline: header, KDA and per-minute averages.

    Averages divide the last cumulative value by the game length in minutes,
    so frame-0 values such as starting gold count; avg_cs counts minions only.
    ``keep`` names further participant columns to carry along.
    """
    d = F.col("duration_s") / F.lit(60.0)
    last = last_values(series)
    joined = participants.join(last, list(PARTICIPANT_KEY))
    return joined.select(
        *PARTICIPANT_KEY,
        "game_id",
        "duration_s",
        "champion_name",
        "position",
        "kda",
        *[F.try_divide(F.col(m).cast("double"), d).alias(f"avg_{m}") for m in METRICS],
        *keep,
    )


LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
"""Positions with one player per team, whose opponents are compared."""

BLUE, RED = 100, 200
"""Team ids of the two sides."""

GAP_MINUTES = (10, 15)
"""Game minutes at which lane opponents are compared."""


def lane_pairs(participants: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per classic match and lane with exactly one player per team.

    ``participants`` holds ``match_id``, ``participant_id``, ``game_mode``,
    ``position`` and ``team_id`` (and any ``extra`` columns, returned as
    ``blue_<c>`` and ``red_<c>``).  Each match-lane is one grouped row, so
    no pairs are formed by joining players to players.
    """
    lanes = participants.filter((F.col("game_mode") == "CLASSIC") & F.col("position").isin(*LANES))

    def side(team: int) -> Column:
        return F.col("team_id") == team

    cols = ["participant_id", *extra]
    return (
        lanes.groupBy("match_id", "position")
        .agg(
            F.count(F.when(side(BLUE), 1)).alias("_n_blue"),
            F.count(F.when(side(RED), 1)).alias("_n_red"),
            *[F.max(F.when(side(BLUE), F.col(c))).alias(f"blue_{c}") for c in cols],
            *[F.max(F.when(side(RED), F.col(c))).alias(f"red_{c}") for c in cols],
        )
        .filter((F.col("_n_blue") == 1) & (F.col("_n_red") == 1))
        .drop("_n_blue", "_n_red")
    )


def lane_opponent_gap(participants: DataFrame, series: DataFrame, minutes: tuple[int, ...] = GAP_MINUTES) -> DataFrame:
    """Per classic match and lane: creep-score and gold gap between the two opponents.

    ``participants`` holds ``match_id``, ``participant_id``, ``game_mode``,
    ``position`` and ``team_id``; ``series`` is the cumulative series.  A
    lane is compared only when each team has exactly one player in it (see
    :func:`lane_pairs`); the gap at minute m is the blue player's cumulative
    value at frame m minus the red player's, NULL when either lacks that
    frame's snapshot.  Both inputs stay partitioned by match_id.
    """
    paired = lane_pairs(participants)
    # Both sides' values come from one join of the series: each lane lists its
    # two players as rows, and one aggregate per lane puts them side by side.
    sides = paired.select(
        "match_id",
        "position",
        "blue_participant_id",
        "red_participant_id",
        F.explode(
            F.array(
                F.struct(F.lit("blue").alias("side"), F.col("blue_participant_id").alias("participant_id")),
                F.struct(F.lit("red").alias("side"), F.col("red_participant_id").alias("participant_id")),
            )
        ).alias("s"),
    ).select("match_id", "position", "blue_participant_id", "red_participant_id", "s.side", "s.participant_id")
    at = series.filter(F.col("frame_idx").isin(*minutes)).select(*PARTICIPANT_KEY, "frame_idx", "cs", "gold")
    joined = sides.join(at, list(PARTICIPANT_KEY), "left")

    def value(side: str, c: str, m: int) -> Column:
        return F.max(F.when((F.col("side") == side) & (F.col("frame_idx") == m), F.col(c)))

    return joined.groupBy("match_id", "position", "blue_participant_id", "red_participant_id").agg(
        *[
            (value("blue", c, m) - value("red", c, m)).alias(f"{c}_gap_{m}")
            for m in minutes
            for c in ("cs", "gold")
        ]
    )


def champion_matchups(participants: DataFrame) -> DataFrame:
    """Per lane position and champion pair meeting there: games and wins of the first.

    Built from :func:`lane_pairs` (``participants`` also holds
    ``champion_name`` and ``win``).  Every compared lane counts once from
    each side, so the rows for (A, B) and (B, A) mirror each other;
    ``win_share`` is wins over games, with a missing win flag counting as no
    win.  A popular matchup is one group, aggregated partially before the
    shuffle.
    """
    pairs = lane_pairs(participants, extra=["champion_name", "win"])
    sides = pairs.select(
        "position",
        F.explode(
            F.array(
                F.struct(
                    F.col("blue_champion_name").alias("champion"),
                    F.col("red_champion_name").alias("opponent"),
                    F.col("blue_win").alias("win"),
                ),
                F.struct(
                    F.col("red_champion_name").alias("champion"),
                    F.col("blue_champion_name").alias("opponent"),
                    F.col("red_win").alias("win"),
                ),
            )
        ).alias("s"),
    )
    return (
        sides.groupBy("position", F.col("s.champion").alias("champion"), F.col("s.opponent").alias("opponent"))
        .agg(F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("s.win"), 1)).alias("wins"))
        .withColumn("win_share", F.col("wins") / F.col("games"))
    )


def minute_axis(kept_matches: DataFrame, kind: str = "frame") -> DataFrame:
    """The time axis a game's duration implies: one row per (match_id, minute).

    The frame axis runs 0..ceil(d) and the interval axis 0..ceil(d) - 1, for
    d = duration in minutes; an interval axis of a zero-length game is empty
    and a NULL duration gives no rows.  Joining it with the frames shows where
    a timeline's frames and its duration disagree.
    """
    if kind not in ("frame", "interval"):
        raise ValueError("kind must be 'frame' or 'interval'")
    last = F.ceil(F.col("duration_s") / F.lit(60.0)).cast("int")
    if kind == "interval":
        last = last - 1
    axis = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return kept_matches.select("match_id", F.explode(axis).alias("minute"))
