"""Gold marts: monthly sales by class and model, yearly service per customer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.bands import price_class, service_priority
from lumbung.functions.literals import ntz
from lumbung.operators.joins import latest_value_per_key
from lumbung.plans.silver import LOADED_AT_SQL

# Shown when a customer has no complete address.
NO_ADDRESS = "Alamat tidak tersedia"


def _stamp(loaded_at: _dt.datetime):
    return ntz(loaded_at).alias("_loaded_at")


def sales_facts(stg_sales: DataFrame) -> DataFrame:
    """Silver sales that count in the mart, with their month and price class."""
    return stg_sales.where(F.col("price").isNotNull() & F.col("invoice_date").isNotNull()).select(
        F.date_format("invoice_date", "yyyy-MM").alias("periode"),
        price_class("price").alias("class"),
        "model",
        "price",
    )


def dm_sales_by_model(stg_sales: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Units sold (`unit_terjual`) and revenue (`total`) per month, price class and model."""
    return (
        sales_facts(stg_sales)
        .groupBy("periode", "class", "model")
        .agg(F.count(F.lit(1)).alias("unit_terjual"), F.sum("price").alias("total"))
        .select("periode", "class", "model", "unit_terjual", "total", _stamp(loaded_at))
    )


def service_counts(stg_after_sales: DataFrame) -> DataFrame:
    """Tickets per customer and service year; orphan and repeated tickets count."""
    return (
        stg_after_sales.where(F.col("service_date").isNotNull())
        .groupBy("customer_id", F.year("service_date").alias("periode"))
        .agg(F.count(F.lit(1)).alias("count_service"))
    )


def customer_profile(
    stg_sales: DataFrame, stg_customers: DataFrame, stg_customer_addresses: DataFrame
) -> DataFrame:
    """Per customer: latest car bought, silver name and full address label.

    The latest car is the greatest invoice_date, then created_at, then VIN. Every
    part is reduced to one row per customer before the joins, so the joins can
    only add columns, and all three are partitioned on the customer key.
    """
    latest_car = latest_value_per_key(
        stg_sales, "customer_id", ["invoice_date", "created_at"], "vin"
    )
    names = (
        stg_customers.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("customer_id"))
        .agg(F.max("name").alias("customer_name"))
    )
    label = F.concat(
        F.col("address"), F.lit(", "), F.col("city"), F.lit(", "), F.col("province")
    )
    addresses = stg_customer_addresses.where(F.col("customer_id").isNotNull()).select(
        "customer_id", label.alias("full_address")
    )
    return latest_car, names, addresses


def dm_customer_service(
    stg_after_sales: DataFrame,
    stg_sales: DataFrame,
    stg_customers: DataFrame,
    stg_customer_addresses: DataFrame,
    loaded_at: _dt.datetime,
) -> DataFrame:
    """Yearly service count and priority per customer, with latest car, name and address."""
    counts = service_counts(stg_after_sales)
    latest_car, names, addresses = customer_profile(stg_sales, stg_customers, stg_customer_addresses)
    joined = (
        counts.join(latest_car, "customer_id", "left")
        .join(names, "customer_id", "left")
        .join(addresses, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        F.col("periode").cast("int").alias("periode"),
        "vin",
        "customer_name",
        F.coalesce("full_address", F.lit(NO_ADDRESS)).alias("address"),
        "count_service",
        service_priority("count_service").alias("priority"),
        _stamp(loaded_at),
    )


def dm_sales_by_model_sql(stg_sales_sql: str) -> str:
    """Reference SQL of the sales mart over a silver sales query."""
    return f"""
WITH s AS ({stg_sales_sql})
SELECT strftime(invoice_date, '%Y-%m') AS periode,
  CASE WHEN price < 250000000 THEN 'LOW' WHEN price <= 400000000 THEN 'MEDIUM' ELSE 'HIGH' END AS class,
  model, count(*) AS unit_terjual, CAST(sum(price) AS BIGINT) AS total, {LOADED_AT_SQL} AS _loaded_at
FROM s WHERE price IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
"""


def dm_customer_service_sql(tickets_sql: str, sales_sql: str, customers_sql: str, addresses_sql: str) -> str:
    """Reference SQL of the customer-service mart over the four silver queries."""
    return f"""
WITH t AS ({tickets_sql}), s AS ({sales_sql}), c AS ({customers_sql}), a AS ({addresses_sql}),
counts AS (
  SELECT customer_id, CAST(year(service_date) AS INT) AS periode, count(*) AS count_service
  FROM t WHERE service_date IS NOT NULL GROUP BY ALL),
car AS (
  SELECT customer_id, vin FROM s WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC NULLS LAST,
    created_at DESC NULLS LAST, vin DESC NULLS LAST) = 1),
names AS (SELECT id, max(name) AS customer_name FROM c GROUP BY id),
addr AS (SELECT customer_id, address || ', ' || city || ', ' || province AS full_address FROM a
  WHERE customer_id IS NOT NULL)
SELECT k.customer_id, k.periode, car.vin, names.customer_name,
  coalesce(addr.full_address, '{NO_ADDRESS}') AS address, k.count_service,
  CASE WHEN k.count_service > 10 THEN 'HIGH' WHEN k.count_service >= 5 THEN 'MED' ELSE 'LOW' END AS priority,
  {LOADED_AT_SQL} AS _loaded_at
FROM counts k
LEFT JOIN car ON k.customer_id = car.customer_id
LEFT JOIN names ON k.customer_id = names.id
LEFT JOIN addr ON k.customer_id = addr.customer_id
"""


def customer_value(stg_sales: DataFrame, stg_after_sales: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer: cars bought, total spend, first and last invoice day, and tickets serviced.

    Both facts are reduced per customer before they meet, so the join is between
    two per-customer tables on the same key; customers appear when they bought or
    serviced at least once (NULL customer ids are left out).
    """
    bought = (
        stg_sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("cars_bought"),
            F.sum("price").alias("total_spend"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
    )
    serviced = (
        stg_after_sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    names = stg_customers.groupBy(F.col("id").alias("customer_id")).agg(F.max("name").alias("customer_name"))
    joined = bought.join(serviced, "customer_id", "full_outer").join(names, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        F.coalesce("cars_bought", F.lit(0)).alias("cars_bought"),
        "total_spend",
        "first_invoice_date",
        "last_invoice_date",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
    )


def customer_value_sql(sales_sql: str, tickets_sql: str, customers_sql: str) -> str:
    """Reference SQL of `customer_value` over the silver queries."""
    return f"""
WITH s AS ({sales_sql}), t AS ({tickets_sql}), c AS ({customers_sql}),
b AS (SELECT customer_id, count(*) AS cars_bought, CAST(sum(price) AS BIGINT) AS total_spend,
  min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
  FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
v AS (SELECT customer_id, count(*) AS tickets FROM t WHERE customer_id IS NOT NULL GROUP BY 1),
n AS (SELECT id, max(name) AS customer_name FROM c GROUP BY 1)
SELECT coalesce(b.customer_id, v.customer_id) AS customer_id, n.customer_name,
  coalesce(b.cars_bought, 0) AS cars_bought, b.total_spend, b.first_invoice_date, b.last_invoice_date,
  coalesce(v.tickets, 0) AS tickets
FROM b FULL OUTER JOIN v ON b.customer_id = v.customer_id
LEFT JOIN n ON coalesce(b.customer_id, v.customer_id) = n.id
"""


def monthly_service_volume(stg_after_sales: DataFrame) -> DataFrame:
    """Tickets per service month and service type (trimmed, upper-cased), with orphan tickets.

    Rows without a service date are left out; an unknown or missing type is its
    own group. One aggregate with a map-side partial step.
    """
    return (
        stg_after_sales.where(F.col("service_date").isNotNull())
        .groupBy(
            F.date_format("service_date", "yyyy-MM").alias("service_month"),
            F.upper(F.trim("service_type")).alias("service_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("is_orphan_vin").cast("bigint").alias("orphan_tickets"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def monthly_service_volume_sql(tickets_sql: str) -> str:
    """Reference SQL of `monthly_service_volume` over a silver ticket query."""
    return f"""
WITH t AS ({tickets_sql})
SELECT strftime(service_date, '%Y-%m') AS service_month, upper(trim(service_type)) AS service_type,
  count(*) AS tickets, CAST(sum(is_orphan_vin) AS BIGINT) AS orphan_tickets,
  count(DISTINCT customer_id) AS customers
FROM t WHERE service_date IS NOT NULL GROUP BY ALL
"""


def service_intervals(stg_after_sales: DataFrame) -> DataFrame:
    """Days between consecutive services of a car, summarised per model and service type.

    Tickets with a VIN and a service date are ordered per VIN by service date,
    entry time and ticket; each ticket after the first gives the days since the
    car's previous service (repeats on the same day give 0). Per model and
    normalised service type: intervals, their exact median and mean.
    """
    from lumbung.operators.sequence import ordered_lag

    dated = stg_after_sales.where(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    lagged = ordered_lag(dated, "service_date", ["service_date", "created_at", "service_ticket"], ["vin"], "_prev")
    gaps = lagged.where(F.col("_prev").isNotNull()).select(
        "model",
        F.upper(F.trim("service_type")).alias("service_type"),
        F.datediff("service_date", "_prev").alias("days"),
    )
    return gaps.groupBy("model", "service_type").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.percentile(F.col("days").cast("double"), 0.5).alias("median_days"),
        F.avg("days").alias("mean_days"),
    )


def service_intervals_sql(tickets_sql: str) -> str:
    """Reference SQL of `service_intervals` over a silver ticket query."""
    return f"""
WITH t AS ({tickets_sql}),
l AS (SELECT model, upper(trim(service_type)) AS service_type, service_date,
  lag(service_date) OVER (PARTITION BY vin ORDER BY service_date ASC NULLS FIRST, created_at ASC NULLS FIRST,
    service_ticket ASC NULLS FIRST) AS prev
  FROM t WHERE vin IS NOT NULL AND service_date IS NOT NULL)
SELECT model, service_type, count(*) AS intervals,
  quantile_cont(date_diff('day', prev, service_date), 0.5) AS median_days,
  avg(date_diff('day', prev, service_date)) AS mean_days
FROM l WHERE prev IS NOT NULL GROUP BY ALL
"""
