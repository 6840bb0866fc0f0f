"""Loads from daily extracts into tables stored in parts, and a mart kept current from what they change."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.functions.bands import service_priority
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_date
from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.plans import silver
from lumbung.plans.daily_extracts import extract_days
from lumbung.sources.partitions import PartitionedTable, changed_rows, replace_rows, upsert_parts
from lumbung.sources.store import TableStore
from lumbung.sources.tables import read_raw

MONTH_REPORT = (
    "extract_day string, invoice_month string, rows_before long, rows_after long, "
    "inserted long, corrected long, moved_in long, moved_out long"
)
CHANGE_REPORT = (
    "extract_day string, customer_id long, periode int, count_before long, count_after long, "
    "priority_before string, priority_after string"
)


def sales_by_month(store: TableStore) -> PartitionedTable:
    """Silver sales, stored by month of invoice; sales without a date together."""
    return PartitionedTable(store, "silver", "sales_by_month", F.date_format("invoice_date", "yyyy-MM"))


def load_sales(table: PartitionedTable, extract: DataFrame, loaded_at: _dt.datetime) -> list[tuple]:
    """Upserts one extract; returns what became of each touched month, as in `MONTH_REPORT` without the day.

    A stored sale gives way only to a row that ranks above it, so late and repeated extracts do no harm.
    """
    before = table.version().parts
    changes = upsert_parts(table, silver.stg_sales(extract, loaded_at), ["vin"], silver.SALES_ORDER)
    after = table.version().parts
    counts: dict[str | None, list[int]] = {}
    for row in changes.groupBy("_from", "_to", "_new").count().collect():
        month = counts.setdefault(row._to, [0, 0, 0, 0])
        kind = 0 if row._new else 1 if row._from == row._to else 2
        month[kind] += row["count"]
        if kind == 2:
            counts.setdefault(row._from, [0, 0, 0, 0])[3] += row["count"]

    def rows(parts, month):
        return parts[month].rows if month in parts else 0

    return [(month, rows(before, month), rows(after, month), *counts[month]) for month in sorted(counts, key=lambda m: m or "")]


def load_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the sales extracts day by day, rewriting only the months they touch; returns what each day did to them."""
    extracts = read_raw(spark, folder, "sales_daily")
    table = sales_by_month(run_store(spark, "sales-by-month"))
    report = [
        (day, *month) for day in extract_days(extracts)
        for month in load_sales(table, extracts.where(F.col("extract_day") == day), _dt.datetime.fromisoformat(day))
    ]
    return spark.createDataFrame(report, MONTH_REPORT)


def tickets_by_month(store: TableStore) -> PartitionedTable:
    """Bronze tickets, stored by month of service; tickets without a valid date together."""
    month = F.date_format(parse_date("service_date"), "yyyy-MM")
    return PartitionedTable(store, "bronze", "tickets_by_month", month)


def service_counts_by_year(store: TableStore) -> PartitionedTable:
    """Services per customer and year, stored by year."""
    return PartitionedTable(store, "gold", "service_counts", F.col("periode").cast("string"))


def publish_service_counts(mart: PartitionedTable, tickets: PartitionedTable, loaded_at: _dt.datetime) -> DataFrame:
    """Brings the mart up to the latest tickets, and returns the customer-years whose count changed.

    The mart records which version of the tickets it counts. Tickets that came since then count
    1, those that went count -1; a corrected ticket does both. A run that failed is made up for by the next.
    """
    state = mart.version()
    latest = tickets.version()
    changed = changed_rows(tickets, tickets.version(state.built_from or 0), latest)
    year = F.year(parse_date("service_date")).alias("periode")
    deltas = (
        changed.select("customer_id", year, "_sign").where("periode IS NOT NULL")
        .groupBy("customer_id", "periode").agg(F.sum("_sign").alias("delta")).where("delta != 0")
    )
    held = mart.read(version=state)
    counted = F.lit(None).cast("long") if held is None else F.col("held.count_service")
    if held is not None:
        same = F.col("deltas.customer_id").eqNullSafe(F.col("held.customer_id")) & (F.col("deltas.periode") == F.col("held.periode"))
        deltas = deltas.alias("deltas").join(held.alias("held"), same, "left")
    else:
        deltas = deltas.alias("deltas")
    before = F.coalesce(counted, F.lit(0))
    after = before + F.col("delta")
    changes = mart.store.write(
        deltas.select(
            "deltas.customer_id", "deltas.periode", before.alias("count_before"), after.alias("count_after"),
            F.when(before > 0, service_priority(before)).alias("priority_before"),
            F.when(after > 0, service_priority(after)).alias("priority_after"),
        ), "audit", "service_count_changes",
    )
    rows = changes.select(
        "customer_id", "periode", F.col("count_after").alias("count_service"),
        F.col("priority_after").alias("priority"), ntz(loaded_at).alias("_loaded_at"),
    )
    years = {str(row.periode) for row in changes.select("periode").distinct().collect()}
    replace_rows(mart, rows, ["customer_id", "periode"], years, gone=F.col("count_service") == 0, built_from=latest.number)
    return changes


def publish_service_mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the ticket extracts day by day and returns every change of a customer's yearly service count."""
    extracts = read_raw(spark, folder, "tickets_daily")
    store = run_store(spark, "service-counts")
    tickets, mart = tickets_by_month(store), service_counts_by_year(store)
    published = []
    for day in extract_days(extracts):
        extract = extracts.where(F.col("extract_day") == day).drop("extract_day")
        upsert_parts(tickets, latest_per_key(extract, ["service_ticket"], desc_nulls_last(*extract.columns)), ["service_ticket"])
        changes = publish_service_counts(mart, tickets, _dt.datetime.fromisoformat(day))
        published.append(changes.select(F.lit(day).alias("extract_day"), "*"))
    if not published:
        return spark.createDataFrame([], CHANGE_REPORT)
    return reduce(DataFrame.unionByName, published)
