"""How many sold cars come back to the workshop, by years since their sale."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.operators.dedupe import latest_per_key
from lumbung.plans import silver
from lumbung.plans.silver import STG_AFTER_SALES_SQL, STG_SALES_SQL
from lumbung.sources.tables import read_raw

COHORT = ("invoice_year", "model", "service_year")


def retention_cohorts(sales: DataFrame, tickets: DataFrame, as_of: _dt.date) -> DataFrame:
    """Cars sold and cars returned per invoice year, model and year after sale.

    Takes silver sales and tickets. A year after sale has 365 days and counts only once
    it is complete at `as_of`. Sales whose VINs differ in letter case are one car, sold
    at the earliest date.
    """
    sold = sales.where(F.col("invoice_date").isNotNull()).select(F.upper("vin").alias("car"), "invoice_date", "model")
    cars = latest_per_key(sold, ["car"], [F.col("invoice_date").asc(), F.col("model").desc_nulls_last()]).select(
        "car", "invoice_date", "model", F.year("invoice_date").alias("invoice_year"),
        F.floor(F.date_diff(F.lit(as_of), "invoice_date") / 365).cast("int").alias("years"),
    ).where(F.col("years") >= 1)
    sizes = cars.groupBy("invoice_year", "model", "years").agg(F.count("*").alias("cars")).select(
        "invoice_year", "model", F.explode(F.sequence(F.lit(1), "years")).alias("service_year"), "cars", F.lit(0).alias("returned")
    )
    visits = tickets.where(F.col("service_date").isNotNull()).select(F.trim("vin").alias("car"), "service_date").distinct()
    year = F.floor(F.date_diff("service_date", "invoice_date") / 365).cast("int") + 1
    returned = cars.join(visits, "car").withColumn("service_year", year).where(F.col("service_year").between(1, F.col("years")))
    returned = returned.select("car", *COHORT).distinct().groupBy(*COHORT).agg(F.count("*").alias("returned"))
    both = sizes.unionByName(returned.withColumn("cars", F.lit(0)))
    return both.groupBy(*COHORT).agg(F.sum("cars").alias("cars"), F.sum("returned").alias("returned")).withColumn(
        "share", F.col("returned") / F.col("cars")
    )


def service_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cars back in the workshop per year after sale, as of 1 August 2026."""
    sales_raw = read_raw(spark, folder, "sales_raw")
    tickets = silver.stg_after_sales(read_raw(spark, folder, "after_sales_raw"), sales_raw, DEFAULT_LOADED_AT)
    return retention_cohorts(silver.stg_sales(sales_raw, DEFAULT_LOADED_AT), tickets, DEFAULT_LOADED_AT.date())


SERVICE_RETENTION_COHORTS_SQL = f"""
WITH sales AS ({STG_SALES_SQL}), tickets AS ({STG_AFTER_SALES_SQL}),
cars AS (
  SELECT upper(vin) AS car, invoice_date, model FROM sales WHERE invoice_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(vin) ORDER BY invoice_date, model DESC NULLS LAST) = 1
),
years AS (
  SELECT car, invoice_date, model, CAST(k AS INT) AS k FROM cars, range(1, 100) r(k)
  WHERE invoice_date + CAST(365 * k AS INT) <= DATE '2026-08-01'
)
SELECT CAST(year(invoice_date) AS INT) AS invoice_year, model, k AS service_year, count(*) AS cars,
  count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS share
FROM (
  SELECT y.*, EXISTS (
    SELECT 1 FROM tickets t WHERE trim(t.vin, ' ') = y.car AND t.service_date >= y.invoice_date + CAST(365 * (k - 1) AS INT)
      AND t.service_date < y.invoice_date + CAST(365 * k AS INT)) AS back
  FROM years y)
GROUP BY ALL
"""
