"""Which sold car a ticket means whose VIN was never sold as written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.plans import silver
from lumbung.plans.silver import STG_AFTER_SALES_SQL, STG_SALES_SQL
from lumbung.sources.tables import read_raw


def _shortened(text: Column) -> Column:
    """The text and every text that leaves out one of its characters."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.concat(F.array(text), F.transform(
        places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one character replaced, added or left out, or two neighbours swapped, turns `a` into `b`."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a)),
    ))
    return (F.levenshtein(a, b) == 1) | ((F.levenshtein(a, b) == 2) & (F.length(a) == F.length(b)) & swapped)


def likely_cars(orphans: DataFrame, cars: DataFrame) -> DataFrame:
    """`vin, tickets, candidates, sold_vin` for each distinct `vin` of `orphans`, one row per ticket.

    `cars` holds distinct VINs in the same letter case. A car of the same VIN is the only
    candidate; without one, all cars one slip away are. Two texts one slip apart agree
    after leaving out at most one character of each, so the cars are found by an equality
    join on these shorter texts, then compared exactly. `sold_vin` is set if only one fits.
    Both sides of that join are sorted and merged: Spark sizes them by the VINs alone, a
    fraction of their shorter texts, and would broadcast tables that no driver can hold.
    """
    counted = orphans.groupBy("vin").agg(F.count("*").alias("tickets"))
    same = counted.join(cars.withColumnRenamed("vin", "car"), F.col("vin") == F.col("car"), "left")
    wanted = same.where(F.col("car").isNull()).select("vin", F.explode(_shortened(F.col("vin"))).alias("short"))
    offered = cars.select(F.col("vin").alias("near"), F.explode(_shortened(F.col("vin"))).alias("short"))
    near = wanted.join(offered.hint("merge"), "short").where(one_slip_apart(F.col("vin"), F.col("near"))).select("vin", "near").distinct()
    found = near.groupBy("vin").agg(F.count("*").alias("near_cars"), F.min("near").alias("near"))
    candidates = F.when(F.col("car").isNotNull(), F.lit(1).cast("long")).otherwise(F.coalesce("near_cars", F.lit(0)))
    return same.join(found, "vin", "left").select(
        "vin", "tickets", candidates.alias("candidates"),
        F.when(candidates == 1, F.coalesce("car", "near")).alias("sold_vin"),
    )


def resolve_orphan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The likely cars of all orphan tickets that name a VIN."""
    sales_raw = read_raw(spark, folder, "sales_raw")
    tickets = silver.stg_after_sales(read_raw(spark, folder, "after_sales_raw"), sales_raw, DEFAULT_LOADED_AT)
    orphans = tickets.where("is_orphan_vin = 1").select(F.trim("vin").alias("vin")).where("vin != ''")
    cars = silver.typed_sales(sales_raw).select(F.upper("vin").alias("vin")).where("vin != ''").distinct()
    return likely_cars(orphans, cars)


# Compares every orphan VIN with every car.
RESOLVE_ORPHAN_TICKETS_SQL = f"""
WITH sales AS ({STG_SALES_SQL}), tickets AS ({STG_AFTER_SALES_SQL}),
cars AS (SELECT DISTINCT upper(vin) AS car FROM sales WHERE vin <> ''),
orphans AS (
  SELECT trim(vin, ' ') AS vin, count(*) AS tickets FROM tickets
  WHERE is_orphan_vin = 1 AND trim(vin, ' ') <> '' GROUP BY 1),
pairs AS (
  SELECT vin, car, damerau_levenshtein(vin, car) AS slips FROM orphans, cars
  WHERE abs(length(vin) - length(car)) <= 1 AND damerau_levenshtein(vin, car) <= 1
  QUALIFY slips = min(slips) OVER (PARTITION BY vin))
SELECT vin, any_value(tickets) AS tickets, count(car) AS candidates, CASE WHEN count(car) = 1 THEN min(car) END AS sold_vin
FROM orphans LEFT JOIN pairs USING (vin) GROUP BY vin
"""
