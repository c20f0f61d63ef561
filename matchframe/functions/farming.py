"""Farming arithmetic: creep score per minute, advice and missed gold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD_RATE = 7.0
"""Creep score per minute at or above which farming is called good."""

TARGET_RATES = (7, 9, 10)
"""Target farming rates the missed gold is measured against."""

GOLD_PER_CS = 21
"""Gold earned per creep, used to price a farming gap."""


def minutes(duration_s: Column) -> Column:
    """Game length in fractional minutes."""
    return duration_s / F.lit(60.0)


def cs_per_minute(lane_cs: Column, neutral_cs: Column, duration_s: Column) -> Column:
    """(lane + neutral creeps) / minutes; NULL when the game has no length."""
    return F.try_divide((lane_cs + neutral_cs).cast("double"), minutes(duration_s))


def advice(rate: Column, threshold: float = GOOD_RATE) -> Column:
    """'good' at or above the threshold, 'improve' below, NULL for no rate."""
    return F.when(rate >= F.lit(threshold), F.lit("good")).when(rate < F.lit(threshold), F.lit("improve"))


def missed_gold(rate: Column, duration_s: Column, target: Column | float, gold_per_cs: float = GOLD_PER_CS) -> Column:
    """Gold missed against a target rate: d*t*g - d*rate*g (negative when beaten)."""
    d = minutes(duration_s)
    t = target if isinstance(target, Column) else F.lit(float(target))
    g = F.lit(float(gold_per_cs))
    return F.when(rate.isNotNull(), d * t * g - d * rate * g)
