"""Finds the rows in which two large tables differ, by digests of ever smaller parts.

Both tables are cut into parts by a hash of the key, and each part is summed up in a digest. Only
parts whose digests differ are cut further. What is left to compare row by row is little if the tables
are nearly equal, and no pass shuffles more than one digest per part and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 4096


def _digests(rows: DataFrame, part: Column) -> DataFrame:
    """Number of rows of each part, and the sum of their hashes: equal for equal rows in any order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy(part.alias("part")).agg(F.struct(F.count("*"), total).alias("digest"))


def differing_rows(store, left: DataFrame, right: DataFrame, keys: Sequence[str], levels: int = 2) -> DataFrame:
    """`left` and `right`: the rows of each key (unique in both tables) whose rows differ, NULL where one lacks it.

    Both tables have the same columns and are read once per level; NULL equals NULL. `store` keeps
    the parts that differ.
    """
    place = F.xxhash64(*keys)
    sides = [left.select(*left.columns), right.select(*left.columns)]
    for level in range(1, levels + 1):
        part = F.pmod(place, F.lit(FAN_OUT**level))
        first, second = (_digests(side, part) for side in sides)
        joined = first.alias("a").join(second.alias("b"), "part", "full_outer")
        unlike = store.write(joined.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select("part"), "staging", "unlike_parts")
        sides = [side.join(unlike, part == F.col("part"), "left_semi") for side in sides]
    one, other = (side.select(F.struct(*left.columns).alias(name)) for side, name in zip(sides, ("left", "right")))
    same = reduce(Column.__and__, [F.col(f"left.{key}").eqNullSafe(F.col(f"right.{key}")) for key in keys])
    return one.join(other, same, "full_outer").where(~F.col("left").eqNullSafe(F.col("right")))
