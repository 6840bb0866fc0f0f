"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(*cols: str | Column) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under `order` (e.g. newest first).

    A NULL key is a group of its own. Written as `row_number() == 1` so that
    Catalyst plans a partial WindowGroupLimit before the shuffle: each map task
    keeps only its own best row per key, so a key holding a large share of the
    rows (a fleet customer) does not pile up in one reducer. Make `order` total if
    the choice must be repeatable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
