"""How many different customers the workshop served lately, for every day of the business span."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.functions.parsing import parse_date
from lumbung.operators.spans import daily_sketches, span_counts
from lumbung.sources.tables import read_raw

FIRST_DAY, LAST_DAY = _dt.date(2021, 1, 1), _dt.date(2026, 7, 31)
SPANS = (7, 30, 90, 365)


def active_customers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers served in the week, month, quarter and year up to each day, within a few percent.

    Stores one sketch of customers per day; any other span can be counted from these.
    """
    store = run_store(spark, "activity")
    tickets = read_raw(spark, folder, "after_sales_raw")
    daily = store.write(daily_sketches(tickets, parse_date("service_date"), F.col("customer_id")), "sketches", "customers")
    days = spark.range((LAST_DAY - FIRST_DAY).days + 1).select(F.date_add(F.lit(FIRST_DAY), F.col("id").cast("int")).alias("day"))
    counts = span_counts(store, "customers", daily, days, SPANS)
    return counts.select(F.col("day").alias("service_day"), *[F.col(f"last_{n}").alias(f"customers_{n}") for n in SPANS])
