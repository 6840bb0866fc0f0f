"""Previous-row lookups that stay parallel however large one group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.config import shared_folder


def ordered_lag(
    df: DataFrame,
    value: str | Column,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    out: str = "previous_value",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds `out`: the `value` of the previous row in `order` (ascending, NULLs first) within each `by` group.

    A plain `lag` over `Window.partitionBy(by)` sends each group to one task, and
    with no `by` the whole table. Here the rows are range-partitioned on
    (by, order) instead, so a group larger than a partition is cut into pieces
    held by consecutive partitions. The lag is taken inside each piece; the first
    row of a piece takes the last value of the same group's previous piece, found
    from summary rows of each piece's first and last group. Rows with equal sort keys stay in one piece.
    The range-partitioned rows are checkpointed once (one extra write of the
    input), so the pieces are the same in every branch that reads them.
    """
    by = list(by)
    sort_keys, ranged = _pieces(df, value, order, by, num_partitions)
    within = Window.partitionBy("_piece", *by).orderBy(*sort_keys)
    pieces = ranged.withColumn("_lag", F.lag("_v").over(within)).withColumn("_rn", F.row_number().over(within))
    times = F.struct(*[F.col(name) for name in _helpers(order) if name.startswith("_o")])
    ends = _cut_groups(ranged, by).groupBy("_piece", *by).agg(F.max_by("_v", times).alias("_last"))
    joined = _carried(pieces, ends, F.lag("_last").over(Window.partitionBy(*by).orderBy("_piece")), by)
    previous = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(out, previous).drop(*_helpers(order), "_lag", "_rn", "_carry")


def ordered_last(
    df: DataFrame,
    value: str | Column,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    out: str = "last_value",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds `out`: the latest `value` that isn't NULL at or before each row in `order`, within each `by` group.

    Groups of any size stay parallel, in the way of `ordered_lag`. Of rows with equal
    sort keys, any may come first.
    """
    by = list(by)
    sort_keys, ranged = _pieces(df, value, order, by, num_partitions)
    within = Window.partitionBy("_piece", *by).orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    pieces = ranged.withColumn("_seen", F.last("_v", ignorenulls=True).over(within))
    times = F.struct(*[F.col(name) for name in _helpers(order) if name.startswith("_o")])
    ends = _cut_groups(ranged, by).groupBy("_piece", *by).agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), times)).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    joined = _carried(pieces, ends, F.last("_last", ignorenulls=True).over(earlier), by)
    return joined.withColumn(out, F.coalesce("_seen", "_carry")).drop(*_helpers(order), "_seen", "_carry")


def _helpers(order: Sequence) -> list[str]:
    return [f"_o{i}" for i in range(len(order))] + ["_v", "_piece"]


def _pieces(
    df: DataFrame, value: str | Column, order: Sequence[str | Column], by: list[str], num_partitions: int | None
) -> tuple[list[Column], DataFrame]:
    """The sort keys, and the rows range-partitioned on (by, order) with their `_piece`, stored once."""
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    val = F.col(value) if isinstance(value, str) else value
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({f"_o{i}": c for i, c in enumerate(order_cols)}).withColumn("_v", val)
    sort_keys = [F.col(f"_o{i}").asc_nulls_first() for i in range(len(order_cols))]
    ranged = keyed.repartitionByRange(n, *[F.col(b).asc_nulls_first() for b in by], *sort_keys).withColumn(
        "_piece", F.spark_partition_id()
    )
    # Range bounds come from a sample, so every use of the pieces must read one
    # materialised copy; a reliable checkpoint also survives a lost executor.
    shared_folder(spark)
    return sort_keys, ranged.checkpoint(eager=True)


def _cut_groups(ranged: DataFrame, by: list[str]) -> DataFrame:
    """The rows of each piece's first and last group: only these can go on in other pieces."""
    group = F.struct(F.lit(0).alias("_all"), *by)
    edges = ranged.groupBy("_piece").agg(F.min(group).alias("_first"), F.max(group).alias("_final"))
    at_edge = group.eqNullSafe(F.col("_first")) | group.eqNullSafe(F.col("_final"))
    return ranged.join(F.broadcast(edges), "_piece").where(at_edge).drop("_first", "_final")


def _carried(pieces: DataFrame, ends: DataFrame, carried: Column, by: list[str]) -> DataFrame:
    """Adds `_carry`: what a group's earlier pieces hand to each piece, from two summary rows per piece at most."""
    carry = ends.withColumn("_carry", carried).select(
        F.col("_piece").alias("_cp"), *[F.col(b).alias(f"_cb_{b}") for b in by], "_carry"
    )
    match = F.col("_piece") == F.col("_cp")
    for b in by:
        match = match & F.col(b).eqNullSafe(F.col(f"_cb_{b}"))
    # One summary row per (piece, group): the join can neither drop nor multiply rows.
    return pieces.join(F.broadcast(carry), match, "left").drop("_cp", *[f"_cb_{b}" for b in by])
