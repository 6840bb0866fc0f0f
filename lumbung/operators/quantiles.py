"""Exact quantiles that stay parallel however large one group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.config import shared_folder


def exact_quantile(df: DataFrame, value: str | Column, quantile: float, by: Sequence[str] = (), out: str = "quantile_value") -> DataFrame:
    """The continuous quantile of `value` per `by` group, interpolated between its two neighbours.

    Rows are first counted per distinct value and range-partitioned, so a large group is
    cut into pieces in order of value. Piece sizes tell which piece holds the wanted
    positions, and only that piece is numbered. NULL values are left out; a group without
    any other value has no row.
    """
    spark, by = df.sparkSession, list(by)
    val = (F.col(value) if isinstance(value, str) else value).cast("double")
    counts = df.select(*by, val.alias("_v")).where(F.col("_v").isNotNull()).groupBy(*by, "_v").agg(F.count("*").alias("_n"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = counts.repartitionByRange(partitions, *by, "_v").withColumn("_piece", F.spark_partition_id())
    # Range bounds come from a sample, so sizes and values must come from one stored copy.
    shared_folder(spark)
    pieces = pieces.checkpoint()
    group = Window.partitionBy(*by)
    sizes = pieces.groupBy("_piece", *by).agg(F.sum("_n").alias("_size"))
    places = sizes.withColumn("_start", F.sum("_size").over(group.orderBy("_piece")) - F.col("_size")).withColumn(
        "_at", (F.sum("_size").over(group) - 1) * F.lit(float(quantile))
    )
    wanted = places.where((F.col("_start") <= F.ceil("_at")) & (F.col("_start") + F.col("_size") > F.floor("_at")))
    wanted = wanted.select(F.col("_piece").alias("_held"), *[F.col(b).alias(f"_by_{b}") for b in by], "_start", "_at")
    match = F.col("_piece") == F.col("_held")
    for b in by:
        match = match & F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    end = F.col("_start") + F.sum("_n").over(Window.partitionBy("_piece", *by).orderBy("_v"))
    numbered = pieces.join(wanted, match).withColumn("_end", end)

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("_n")), F.col("_v")))

    found = numbered.groupBy(*by).agg(
        value_at(F.floor("_at")).alias("_low"), value_at(F.ceil("_at")).alias("_high"), F.max(F.col("_at") - F.floor("_at")).alias("_share")
    )
    return found.select(*by, (F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_share")).alias(out))
