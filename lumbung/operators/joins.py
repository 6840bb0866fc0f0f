"""Lookups against reference tables that never drop or multiply the fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.operators.sequence import ordered_last

# NULL child keys are spread over this many salts; parents only have salt 0.
NULL_KEY_SALTS = 1024


def flag_orphans(
    child: DataFrame,
    child_key: Column,
    parent_keys: DataFrame,
    flag: str,
) -> DataFrame:
    """Adds `flag` = 1 where `child_key` matches no value of the one-column string `parent_keys`.

    The parent side is reduced to its distinct non-NULL keys first, so the left
    join can neither drop nor multiply child rows. A NULL child key is an orphan;
    such rows get a salt of their own (from a hash of the row), a second join column
    that is 0 for all parents, so that many NULLs do not land in one join partition. Spark
    broadcasts the parent side only when its measured size is below the broadcast
    threshold; otherwise both sides shuffle on the key and adaptive execution
    splits skewed partitions.
    """
    pcol = parent_keys.columns[0]
    parents = (
        parent_keys.where(F.col(pcol).isNotNull())
        .distinct()
        .select(F.col(pcol).alias("_parent_key"), F.lit(0).cast("long").alias("_parent_salt"), F.lit(1).alias("_found"))
    )
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in child.columns]), F.lit(NULL_KEY_SALTS)) + 1
    keyed = child.withColumn("_child_key", F.coalesce(child_key, F.lit(""))).withColumn(
        "_child_salt", F.when(child_key.isNull(), salt).otherwise(F.lit(0))
    )
    joined = keyed.join(
        parents, (F.col("_child_key") == F.col("_parent_key")) & (F.col("_child_salt") == F.col("_parent_salt")), "left"
    )
    return joined.withColumn(flag, F.when(F.col("_found").isNull(), 1).otherwise(0)).drop(
        "_child_key", "_child_salt", "_parent_key", "_parent_salt", "_found"
    )


def latest_value_per_key(
    df: DataFrame, key: str, order: Sequence[str], value: str, alias: str | None = None
) -> DataFrame:
    """One row per non-NULL `key` with the `value` of its greatest row under `order`.

    `order` columns are compared in turn, greatest first, NULL lowest. Computed as
    `max(struct(order..., value))`, an aggregate with a map-side partial step, so a
    key that owns a large share of rows is reduced before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(key, F.col("_best._v").alias(alias or value))
    )


def as_of_join(
    facts: DataFrame, at: Column, history: DataFrame, since: Column, by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Each row of `facts` with the `values` that held just before its time `at`.

    These come from the `history` row of the same `by` columns with the latest `since` before
    `at`, and are NULL if there is none. Facts are neither dropped nor multiplied. Both sides are sorted
    together by time, and the values handed down from row to row, so a key that owns much of
    either table is split over many tasks.
    """
    held = F.struct(*values)
    rows = facts.select(*by, at.alias("_time"), F.lit(0).alias("_kind"), F.struct("*").alias("_fact"))
    # At equal times facts come first: what starts at that moment doesn't hold before it.
    starts = history.select(*by, since.alias("_time"), F.lit(1).alias("_kind"), held.alias("_held"))
    both = rows.unionByName(starts, allowMissingColumns=True)
    filled = ordered_last(both, "_held", ["_time", "_kind"], by, out="_holds")
    return filled.where("_kind = 0").select("_fact.*", *[F.col(f"_holds.{name}").alias(name) for name in values])
