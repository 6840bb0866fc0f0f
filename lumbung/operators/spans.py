"""Distinct counts over spans of days, from stored daily sketches.

A sketch is a few kilobytes that stand for a set; merging the sketches of two sets gives that of
their union, and a member of both counts once. So one sketch a day answers any span without the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%.
PRECISION = 14


def daily_sketches(df: DataFrame, day: Column, member: Column) -> DataFrame:
    """`day, sketch`: a sketch of the different members of each day; NULL days and members don't count."""
    rows = df.select(day.alias("day"), member.alias("member")).dropna()
    return rows.groupBy("day").agg(F.hll_sketch_agg("member", PRECISION).alias("sketch"))


def widen(sketches: DataFrame, days: int, wanted: int) -> DataFrame:
    """Sketches of the `wanted` days up to each day, from those of the `days` days up to each.

    Each sketch is handed on to the few later days whose spans it helps to cover. Spans
    may overlap, since members are never counted twice.
    """
    shifts = [*range(0, wanted - days, days), wanted - days]
    moved = sketches.select(F.explode(F.array(*map(F.lit, shifts))).alias("shift"), "day", "sketch")
    return moved.groupBy(F.date_add("day", F.col("shift")).alias("day")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def span_counts(store, name: str, sketches: DataFrame, calendar: DataFrame, spans: Sequence[int]) -> DataFrame:
    """The `calendar` (one column `day`) with `last_<n>`: about how many different members its last n days had.

    Longer spans are put together from shorter ones, each stored once under `name`.
    """
    result, days = calendar, 1
    for wanted in sorted(spans):
        sketches = store.write(widen(sketches, days, wanted), "sketches", f"{name}_{wanted}")
        days = wanted
        counts = sketches.select("day", F.hll_sketch_estimate("sketch").cast("double").alias(f"last_{wanted}"))
        result = result.join(counts, "day", "left")
    return result.fillna(0.0)
