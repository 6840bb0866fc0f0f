"""Loads from daily extracts: each day brings the new and changed rows of the source tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.functions.parsing import parse_timestamp
from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.operators.incremental import rows_after_watermark, upsert, watermark
from lumbung.plans import silver
from lumbung.plans.gating import gated_load
from lumbung.plans.gold import NO_ADDRESS
from lumbung.sources.store import TableStore
from lumbung.sources.tables import read_raw

# Bronze table and key of each extract.
EXTRACTS = {
    "customers_daily": ("customers_raw", "id"),
    "sales_daily": ("sales_raw", "vin"),
    "tickets_daily": ("after_sales_raw", "service_ticket"),
    "addresses_daily": ("customer_addresses_raw", "id"),
}
DAY_REPORT = (
    "extract_day string, bronze_failed long, silver_failed long, gold_failed long, "
    "units long, revenue long, services long, addressed long"
)


def extract_days(*extracts: DataFrame) -> list[str]:
    """The days that any of the extracts holds, in order."""
    return sorted({row.extract_day for extract in extracts for row in extract.select("extract_day").distinct().collect()})


def load_customers(store: TableStore, extract: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Upserts one extract into the stored silver customers, behind a strict created_at watermark.

    The first load takes every row. Customers that the extract lacks stay as they are;
    late rows, and rows as old as the newest stored one, are left out.
    """
    stored = store.read_or_none("silver", "customers")
    if stored is not None:
        extract = rows_after_watermark(extract, parse_timestamp("created_at"), watermark(stored, "created_at"))
    newest = latest_per_key(extract, ["id"], desc_nulls_last(parse_timestamp("created_at"), "name", "dob"))
    return store.write(upsert(stored, silver.stg_customers(newest, loaded_at), ["id"]), "silver", "customers")


def incremental_customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the customer extracts day by day; returns the silver table after the last."""
    extracts, store = read_raw(spark, folder, "customers_daily"), run_store(spark, "inc-customers")
    for day in extract_days(extracts):
        load_customers(store, extracts.where(F.col("extract_day") == day), _dt.datetime.fromisoformat(day))
    return store.read("silver", "customers")


def land_extract(store: TableStore, extract: DataFrame, name: str, key: str) -> DataFrame:
    """Upserts a day's rows into a bronze table; of rows with one key the greatest in column order counts."""
    batch = latest_per_key(extract, [key], desc_nulls_last(*extract.columns))
    return upsert(store.read_or_none("bronze", name), batch, [key])


def stored_totals(store: TableStore) -> tuple[int, int, int, int]:
    """Units, revenue, services and rows with an address in the stored marts; 0 without marts."""
    sales, services = store.read_or_none("gold", "dm_sales_by_model"), store.read_or_none("gold", "dm_customer_service")
    units = (0, 0) if sales is None else sales.agg(F.sum("unit_terjual"), F.sum("total")).first()
    counts = (0, 0) if services is None else services.agg(
        F.sum("count_service"), F.count_if(F.col("address") != NO_ADDRESS)
    ).first()
    return tuple(int(value or 0) for value in (*units, *counts))


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the gated load once per extract day; returns failing checks and mart totals of each day.

    A day that fails a gate leaves later layers as they were. Its rows stay in bronze, so
    the next day that passes brings silver and the marts up to date.
    """
    store = run_store(spark, "replay")
    extracts = {name: read_raw(spark, folder, name) for name in EXTRACTS}
    days = []
    for day in extract_days(*extracts.values()):
        landed = {
            ("bronze", table): land_extract(store, extracts[name].where(F.col("extract_day") == day).drop("extract_day"), table, key)
            for name, (table, key) in EXTRACTS.items()
        }
        bronze = {table: df for (_, table), df in store.write_many(landed).items()}
        result = gated_load(spark, store, bronze, _dt.datetime.fromisoformat(day), raise_on_failure=False)
        failed = dict.fromkeys(result.layers_run, 0)
        for row in result.report.where(F.col("status") == "fail").collect():
            failed[row.layer] += 1
        days.append((day, *(failed.get(layer) for layer in ("bronze", "silver", "gold")), *stored_totals(store)))
    return spark.createDataFrame(days, DAY_REPORT)
