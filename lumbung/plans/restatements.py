"""How reported monthly sales moved afterwards, through late entries and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.plans.silver import SALES_ORDER, amount_sql, date_sql, ts_sql, typed_sales
from lumbung.sources.tables import read_raw


def _month(time: str) -> Column:
    """`yyyy-MM` of a date or time, in any session time zone."""
    return F.left(F.col(time).cast("string"), F.lit(7))


def monthly_restatements(sales_raw: DataFrame) -> DataFrame:
    """Changes of each invoice month's units and revenue, by the month in which rows were entered.

    A car's newest row of an entry month holds from then on and takes back what its row of
    the entry month before had counted. The sums of these signed changes are all that is
    shuffled beyond one row per car and entry month. Rows without a readable entry time never
    count; changes that cancel out within a month aren't listed.
    """
    entered = typed_sales(sales_raw).where(F.col("created_at").isNotNull()).withColumn("entry_month", _month("created_at"))
    held = latest_per_key(entered, ["vin", "entry_month"], desc_nulls_last(*SALES_ORDER)).select(
        "vin", "entry_month",
        F.when(F.col("price").isNotNull(), F.struct(_month("invoice_date").alias("periode"), "price")).alias("sale"),
    )
    earlier = F.lag("sale").over(Window.partitionBy("vin").orderBy("entry_month"))
    signed = held.withColumn("earlier", earlier).select("entry_month", F.explode(F.array(
        F.struct("sale", F.lit(1).alias("sign")), F.struct(F.col("earlier").alias("sale"), F.lit(-1).alias("sign")),
    )).alias("change")).select("entry_month", "change.sale.*", "change.sign").where(F.col("periode").isNotNull())
    changes = signed.groupBy("periode", "entry_month").agg(
        F.sum("sign").alias("units_change"), F.sum(F.col("sign") * F.col("price")).alias("revenue_change")
    ).where("units_change != 0 OR revenue_change != 0")
    so_far = Window.partitionBy("periode").orderBy("entry_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "*", F.sum("units_change").over(so_far).alias("units"), F.sum("revenue_change").over(so_far).alias("revenue")
    )


def restate_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Restatements of the months of all raw sales."""
    return monthly_restatements(read_raw(spark, folder, "sales_raw"))


# Builds the whole state at the end of each entry month, and compares it with the one before.
RESTATE_MONTHLY_SALES_SQL = f"""
WITH typed AS (
  SELECT trim(vin) AS vin, customer_id, upper(trim(model)) AS model, {date_sql('invoice_date')} AS invoice_date,
    {amount_sql('price')} AS price, {ts_sql('created_at')} AS created_at
  FROM sales_raw WHERE vin IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', created_at) AS m FROM typed WHERE created_at IS NOT NULL),
state AS (
  SELECT m, invoice_date, price FROM months JOIN typed ON created_at < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, vin ORDER BY created_at DESC, invoice_date DESC NULLS LAST,
    price DESC NULLS LAST, model DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
totals AS (
  SELECT m, strftime(invoice_date, '%Y-%m') AS periode, count(*) AS units, sum(price) AS revenue
  FROM state WHERE price IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT periode, m, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT periode FROM totals) CROSS JOIN months LEFT JOIN totals USING (periode, m)),
compared AS (
  SELECT *, units - coalesce(lag(units) OVER w, 0) AS units_change, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
  FROM filled WINDOW w AS (PARTITION BY periode ORDER BY m))
SELECT periode, strftime(m, '%Y-%m') AS entry_month, CAST(units_change AS BIGINT), CAST(revenue_change AS BIGINT),
  CAST(units AS BIGINT), CAST(revenue AS BIGINT)
FROM compared WHERE units_change <> 0 OR revenue_change <> 0
"""
