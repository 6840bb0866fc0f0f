"""A load that sets rows aside instead of stopping: broken silver rows go to quarantine with their reasons."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT, run_store
from lumbung.operators.dedupe import desc_nulls_last
from lumbung.plans.gating import SILVER_TABLES, build_gold, write_gold, write_silver
from lumbung.plans.quality import SILVER_CHECKS, broken_checks
from lumbung.plans.warehouse_jobs import silver_tables
from lumbung.sources.store import TableStore

ROW_CHECKS = ("not_null", "accepted_values", "between", "length")
# What identifies a row of each table in the report.
ROW_KEYS = {
    "stg_customers": "id", "stg_sales": "vin", "stg_after_sales": "service_ticket", "stg_customer_addresses": "customer_id",
}


def with_reasons(table: DataFrame, name: str) -> DataFrame:
    """Adds `reasons`: every row check of error severity that the row breaks; empty for sound rows."""
    checks = [c for c in SILVER_CHECKS if c.table == name and c.name in ROW_CHECKS and c.severity == "error"]
    return table.withColumn("reasons", broken_checks(checks))


def mark_repeats(table: DataFrame, key: str) -> DataFrame:
    """Gives all but the newest of the sound rows that share `key` the reason `<key> unique`."""
    columns = [c for c in table.columns if c != "reasons"]
    sound = F.size("reasons") == 0
    # Broken rows need no rank; their hash spreads them over the partitions.
    spread = F.when(~sound, F.xxhash64(*columns))
    order = desc_nulls_last("created_at", *columns)
    ranked = table.withColumn("_spread", spread).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key, "_spread").orderBy(*order))
    )
    repeated = F.when(sound & (F.col("_rank") > 1), F.array(F.lit(f"{key} unique"))).otherwise(F.col("reasons"))
    return ranked.withColumn("reasons", repeated).drop("_spread", "_rank")


def quarantine_load(store: TableStore, tables: Mapping[str, DataFrame], loaded_at: _dt.datetime) -> DataFrame:
    """Writes sound silver rows, quarantined rows with reasons, and both marts from the sound rows.

    Returns `table_name, row_key, reasons` per quarantined row. Silver and quarantine
    together hold each built row once.
    """
    marked = {name: with_reasons(table, name) for name, table in tables.items()}
    marked["stg_after_sales"] = mark_repeats(marked["stg_after_sales"], "service_ticket")
    staged = store.write_many({("staging", name): table for name, table in marked.items()})
    sound, broken = {}, {}
    for (_, name), table in staged.items():
        sound[name] = table.where(F.size("reasons") == 0).drop("reasons")
        broken["quarantine", SILVER_TABLES[name]] = table.where(F.size("reasons") > 0)
    write_gold(store, build_gold(write_silver(store, sound), loaded_at))
    kept = store.write_many(broken)
    rows = [
        kept["quarantine", SILVER_TABLES[name]].select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.array_join("reasons", ", ").alias("reasons")
        )
        for name, key in ROW_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def quarantine_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the warehouse from dirty sources; returns the rows set aside and why."""
    return quarantine_load(run_store(spark, "quarantine"), silver_tables(spark, folder), DEFAULT_LOADED_AT)
