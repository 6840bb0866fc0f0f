"""The scheduled daily run: land the day's address files, then the gated load, incrementally.

Silver sales are upserted late-safe (the newest row per VIN wins whatever order
rows arrive in), silver tickets load behind their created_at watermark, silver
addresses are recomputed only for customers the day's files touched, and the
marts rebuild only the months and customer-years that the new rows touched.
Customers of the day's extract replace those with the same id.

A failed gate leaves later layers as they were. Extracts are therefore stored before the first
gate and wait until a silver load takes them, and the store keeps what the silver addresses
and the marts were last built from. The next run makes up for all that changed since then.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_timestamp
from lumbung.operators.dedupe import desc_nulls_last
from lumbung.operators.incremental import (
    replace_matching, rows_after_watermark, upsert, upsert_ranked, watermark,
)
from lumbung.plans import gold, silver
from lumbung.plans.address_landing import BRONZE_ADDRESSES, ingest_day
from lumbung.plans.bronze import address_table_view
from lumbung.sources.address_files import FILE_PREFIX, read_address_files
from lumbung.plans.gating import SILVER_TABLES, GateResult, gated_load
from lumbung.sources.partitions import PartitionedTable
from lumbung.sources.store import TableStore

# What the source database sends each day, and the keys.
EXTRACTS = {"customers_raw": "id", "sales_raw": "vin", "after_sales_raw": "service_ticket"}


def late_safe_order() -> list:
    return desc_nulls_last(*silver.SALES_ORDER) + [F.col("_loaded_at").asc()]


def last_build(store: TableStore, name: str) -> Row | None:
    """Source `version` and `loaded_at` of the last build recorded under `name`."""
    record = store.read_or_none("progress", name)
    return None if record is None else record.first()


def record_build(store: TableStore, name: str, version: int, loaded_at: _dt.datetime) -> None:
    """Notes which version of its source `name` was built from."""
    build = store.spark.range(1).select(F.lit(version).alias("version"), ntz(loaded_at).alias("loaded_at"))
    store.write(build, "progress", name)


def land_extracts(store: TableStore, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Stores the day's extracts, together with those of earlier days that no silver load has taken.

    Waiting rows give way to new ones with their key, so that a later extract can put right what
    blocked a load. Rows without a key don't wait: no correction could ever replace them.
    """
    waiting = {}
    for name, extract in raw.items():
        taken, held = last_build(store, f"extract_{name}"), store.version("extracts", name)
        if held is not None and (taken is None or taken.version < held):
            extract = upsert(store.read("extracts", name).dropna(subset=[EXTRACTS[name]]), extract, [EXTRACTS[name]])
        waiting["extracts", name] = extract
    return {name: df for (_, name), df in store.write_many(waiting).items()}


def sold_vins(store: TableStore, sales_raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """The VINs of all sales landed so far; each load adds a part of its own and leaves the others as they are."""
    load = f"{loaded_at:%Y%m%dT%H%M%S}"
    table = PartitionedTable(store, "bronze", "sold_vins", F.col("load"))
    table.replace(sales_raw.select("vin").distinct().withColumn("load", F.lit(load)), {load})
    return table.read().select("vin")


def refresh_addresses(
    old: DataFrame | None, bronze: DataFrame, touched_customers: DataFrame | None, loaded_at: _dt.datetime
) -> DataFrame:
    """Silver addresses with only the touched customers recomputed from bronze (all of them without a list).

    Customers are matched NULL-safely, so the NULL-customer group is refreshed too.
    """
    if old is None or touched_customers is None:
        return silver.stg_customer_addresses(address_table_view(bronze), loaded_at)
    touched = touched_customers.select(F.col("customer_id").alias("_t")).distinct()
    match = F.col("customer_id").eqNullSafe(F.col("_t"))
    fresh = silver.stg_customer_addresses(address_table_view(bronze.join(touched, match, "left_semi")), loaded_at)
    return old.join(touched, match, "left_anti").unionByName(fresh)


def incremental_silver(
    store: TableStore,
    bronze: Mapping[str, DataFrame],
    loaded_at: _dt.datetime,
    touched_customers: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Writes the next silver versions and returns them.

    `touched_customers` (a `customer_id` column) limits the address refresh to the
    customers whose bronze addresses may have changed.
    """
    old_sales = store.read_or_none("silver", SILVER_TABLES["stg_sales"])
    old_addresses = store.read_or_none("silver", SILVER_TABLES["stg_customer_addresses"])
    old_tickets = store.read_or_none("silver", SILVER_TABLES["stg_after_sales"])
    sales_batch = silver.stg_sales(bronze["sales_raw"], loaded_at)
    sales = upsert_ranked(old_sales, sales_batch, ["vin"], late_safe_order())
    mark = watermark(old_tickets, "created_at")
    fresh = rows_after_watermark(bronze["after_sales_raw"], parse_timestamp("created_at"), mark)
    # Cars of tickets may have been sold on any day so far.
    sold = sold_vins(store, bronze["sales_raw"], loaded_at)
    tickets = replace_matching(old_tickets, silver.stg_after_sales(fresh, sold, loaded_at), ["service_ticket"])
    built = {
        "stg_customers": replace_matching(
            store.read_or_none("silver", SILVER_TABLES["stg_customers"]),
            silver.stg_customers(bronze["customers_raw"], loaded_at), ["id"],
        ),
        "stg_sales": sales,
        "stg_after_sales": tickets,
        "stg_customer_addresses": refresh_addresses(
            old_addresses, bronze[BRONZE_ADDRESSES], touched_customers, loaded_at
        ),
    }
    written = {name: store.write(df, "silver", SILVER_TABLES[name]) for name, df in built.items()}
    record_build(store, "silver_addresses", store.version("bronze", BRONZE_ADDRESSES), loaded_at)
    for name in EXTRACTS:
        if (version := store.version("extracts", name)) is not None:
            record_build(store, f"extract_{name}", version, loaded_at)
    return written


def incremental_gold(store: TableStore, sv: Mapping[str, DataFrame], loaded_at: _dt.datetime) -> dict[str, DataFrame]:
    """Refreshes the touched months and customer-years of the stored marts (or builds them)."""
    from lumbung.plans.warehouse_jobs import refresh_sales_mart, refresh_service_mart

    last = last_build(store, "marts")
    sales, tickets = sv["stg_sales"], sv["stg_after_sales"]
    customers, addresses = sv["stg_customers"], sv["stg_customer_addresses"]
    if last is None:
        sales_mart = gold.dm_sales_by_model(sales, loaded_at)
        service_mart = gold.dm_customer_service(tickets, sales, customers, addresses, loaded_at)
    else:
        old_sales = store.read("silver", SILVER_TABLES["stg_sales"], last.version)
        sales_mart = refresh_sales_mart(
            store, old_sales, sales, store.read("gold", "dm_sales_by_model"), loaded_at, since=last.loaded_at
        )
        fresh = tickets.where(F.col("_loaded_at") > ntz(last.loaded_at))
        counted = store.read("silver", SILVER_TABLES["stg_after_sales"], last_build(store, "marts_tickets").version)
        service_mart = refresh_service_mart(
            store, tickets, fresh, sales, customers, addresses, store.read("gold", "dm_customer_service"), loaded_at,
            replaced=counted.join(fresh.select("service_ticket"), "service_ticket", "left_semi"),
        )
    marts = {
        "dm_sales_by_model": store.write(sales_mart, "gold", "dm_sales_by_model"),
        "dm_customer_service": store.write(service_mart, "gold", "dm_customer_service"),
    }
    record_build(store, "marts_tickets", store.version("silver", SILVER_TABLES["stg_after_sales"]), loaded_at)
    record_build(store, "marts", store.version("silver", SILVER_TABLES["stg_sales"]), loaded_at)
    return marts


def daily_run(
    spark: SparkSession,
    store: TableStore,
    raw: Mapping[str, DataFrame],
    drop_folder: str,
    day: _dt.date,
    loaded_at: _dt.datetime,
    raise_on_failure: bool = True,
) -> GateResult:
    """Lands `day`'s address files from every branch, then runs the gated incremental load.

    `raw` holds the day's extracts of customers_raw, sales_raw and after_sales_raw: all rows, or
    only new and changed ones.
    """
    previous = store.read_or_none("bronze", BRONZE_ADDRESSES)
    built = last_build(store, "silver_addresses")
    up_to_date = built is not None and built.version == store.version("bronze", BRONZE_ADDRESSES)
    day_files = f"{drop_folder.rstrip('/')}/*/{FILE_PREFIX}_{day:%Y%m%d}.csv"
    ingest_day(spark, store, drop_folder, day)
    bronze = {**land_extracts(store, raw), BRONZE_ADDRESSES: store.read("bronze", BRONZE_ADDRESSES)}
    # Customers whose address may have changed: those named by the day's lines, and
    # the previous owners of the address ids those lines carry.
    lines = read_address_files(spark, day_files).select("id", "customer_id")
    touched = lines.select("customer_id")
    if previous is not None:
        touched = touched.unionByName(previous.join(lines.select("id"), "id", "left_semi").select("customer_id"))
    return gated_load(
        spark,
        store,
        bronze,
        loaded_at,
        raise_on_failure=raise_on_failure,
        build_silver_layer=lambda st, b: incremental_silver(st, b, loaded_at, touched if up_to_date else None),
        build_gold_layer=lambda st, sv: incremental_gold(st, sv, loaded_at),
    )
