"""Runnable warehouse jobs: each takes a Spark session and the folder of raw tables.

A job reads `customers_raw`, `sales_raw`, `after_sales_raw` and `address_drops`
(`<folder>/<name>.parquet`) with their declared schemas, writes what it builds into
a fresh warehouse under the session's shared folder (`spark.checkpoint.dir`), and
returns its result as a DataFrame read back from the written table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT, SECOND_LOADED_AT, run_store
from lumbung.functions.bands import price_class
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_date, parse_timestamp
from lumbung.operators import contract
from lumbung.operators.dedupe import desc_nulls_last
from lumbung.operators.incremental import (
    append,
    insert_if_absent,
    replace_matching,
    rows_after_watermark,
    upsert,
    upsert_new_columns,
    upsert_ranked,
    watermark,
)
from lumbung.plans import gold, quality, silver
from lumbung.plans.bronze import (
    CUSTOMER_ADDRESSES_RAW_SQL,
    address_table_view,
    customer_addresses_raw,
    land_address_lines,
)
from lumbung.plans.gating import GateFailed, gated_load, write_gold, write_silver
from lumbung.sources.address_files import lines_from_table
from lumbung.sources.store import TableStore
from lumbung.sources.tables import read_raw

# The first run of a two-run incremental job takes rows dated before this day.
SPLIT_DATE = _dt.date(2025, 1, 1)


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables of `folder`, read with their declared schemas."""
    return {
        name: read_raw(spark, folder, name)
        for name in ("customers_raw", "sales_raw", "after_sales_raw", "address_drops")
    }


def bronze_tables(spark: SparkSession, folder: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """The landed raw tables plus the bronze address table built from the drop lines."""
    raw = raw_tables(spark, folder)
    addresses = customer_addresses_raw(raw.pop("address_drops"))
    if store is not None:
        addresses = store.write(addresses, "bronze", "customer_addresses_raw")
    return {**raw, "customer_addresses_raw": addresses}


def silver_tables(spark: SparkSession, folder: str, loaded_at=DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """The four silver models over the raw tables, not written."""
    raw = raw_tables(spark, folder)
    addresses = address_table_view(customer_addresses_raw(raw["address_drops"]))
    return {
        "stg_customers": silver.stg_customers(raw["customers_raw"], loaded_at),
        "stg_sales": silver.stg_sales(raw["sales_raw"], loaded_at),
        "stg_after_sales": silver.stg_after_sales(raw["after_sales_raw"], raw["sales_raw"], loaded_at),
        "stg_customer_addresses": silver.stg_customer_addresses(addresses, loaded_at),
    }


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------

def extract_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the three operational tables in bronze unchanged; returns their row counts."""
    store = run_store(spark, "extract")
    parts = []
    for name in ("customers_raw", "sales_raw", "after_sales_raw"):
        written = store.write(read_raw(spark, folder, name), "bronze", name)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_new_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Offers every raw sale to an empty bronze sales table, appending only unseen VINs.

    Rows are offered by parsed created_at (NULL last), then by their text; the
    first row offered per exact VIN is stored, NULL VINs never. Offering the rows
    a second time changes nothing.
    """
    store = run_store(spark, "insert-sales")
    raw = read_raw(spark, folder, "sales_raw")
    order = [parse_timestamp("created_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("vin", "customer_id", "model", "invoice_date", "price", "created_at")
    ]
    first = store.write(insert_if_absent(None, raw, ["vin"], order), "bronze", "sales_raw")
    return store.write(insert_if_absent(first, raw, ["vin"], order), "bronze", "sales_raw")


def load_with_schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the drop lines' schema before landing them; reports breaches instead of loading."""
    store = run_store(spark, "contract")
    batch = spark.read.parquet(f"{folder.rstrip('/')}/address_drops.parquet")
    rules = [
        contract.columns_match_ordered_list(["id", "customer_id", "address", "city", "province", "created_at"]),
        contract.column_count_equal(6),
        contract.of_type("id", "BIGINT"),
    ]
    report = contract.breach_report(spark, batch, rules)
    if not contract.breaches(batch.schema, rules):
        store.write(land_address_lines(None, lines_from_table(batch)), "bronze", "customer_addresses_raw")
    return report


# ---------------------------------------------------------------------------
# Silver and gold builds
# ---------------------------------------------------------------------------

def build_stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers, written to the silver layer."""
    store = run_store(spark, "stg-customers")
    df = silver.stg_customers(read_raw(spark, folder, "customers_raw"), DEFAULT_LOADED_AT)
    return store.write(df, "silver", "customers")


def build_stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales (one row per trimmed VIN), written to the silver layer."""
    store = run_store(spark, "stg-sales")
    df = silver.stg_sales(read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT)
    return store.write(df, "silver", "sales")


def build_stg_after_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickets with orphan flags, written to the silver layer."""
    store = run_store(spark, "stg-after-sales")
    df = silver.stg_after_sales(
        read_raw(spark, folder, "after_sales_raw"), read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT
    )
    return store.write(df, "silver", "after_sales")


def build_stg_customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze addresses landed from the drop lines, then each customer's newest in silver.

    The landing feeds the silver model in the same plan; only silver is written.
    """
    store = run_store(spark, "stg-addresses")
    bronze = customer_addresses_raw(read_raw(spark, folder, "address_drops"))
    df = silver.stg_customer_addresses(address_table_view(bronze), DEFAULT_LOADED_AT)
    return store.write(df, "silver", "customer_addresses")


def build_dm_sales_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly sales mart; silver sales feed it in the same plan, unwritten."""
    store = run_store(spark, "dm-sales")
    sales = silver.stg_sales(read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT)
    return store.write(gold.dm_sales_by_model(sales, DEFAULT_LOADED_AT), "gold", "dm_sales_by_model")


def _service_mart(spark: SparkSession, folder: str) -> DataFrame:
    tables = silver_tables(spark, folder)
    return gold.dm_customer_service(
        tables["stg_after_sales"],
        tables["stg_sales"],
        tables["stg_customers"],
        tables["stg_customer_addresses"],
        DEFAULT_LOADED_AT,
    )


def build_dm_customer_service(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly customer-service mart; each silver input is reduced per customer in one plan."""
    store = run_store(spark, "dm-service")
    return store.write(_service_mart(spark, folder), "gold", "dm_customer_service")


# ---------------------------------------------------------------------------
# Quality reports and the gated load
# ---------------------------------------------------------------------------

def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 bronze checks over the raw tables and the landed address table."""
    store = run_store(spark, "bronze-quality")
    return quality.bronze_quality(spark, bronze_tables(spark, folder, store))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 29 silver checks over the four silver tables, written first."""
    store = run_store(spark, "silver-quality")
    return quality.silver_quality(spark, write_silver(store, silver_tables(spark, folder)))


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 gold checks over both marts, written first."""
    store = run_store(spark, "gold-quality")
    sales = silver.stg_sales(read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT)
    marts = write_gold(
        store,
        {
            "dm_sales_by_model": gold.dm_sales_by_model(sales, DEFAULT_LOADED_AT),
            "dm_customer_service": _service_mart(spark, folder),
        },
    )
    return quality.gold_quality(spark, marts)


def gated_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The gated bronze-silver-gold load; returns the reports of the layers that ran.

    The load itself ends in `GateFailed` naming the failing checks; this job returns
    the report the failure carries, so the verdict per check can be inspected.
    """
    store = run_store(spark, "gated-load")
    try:
        return gated_load(spark, store, bronze_tables(spark, folder, store), DEFAULT_LOADED_AT).report
    except GateFailed as failure:
        return failure.result.report


# ---------------------------------------------------------------------------
# Two-run incremental loads
# ---------------------------------------------------------------------------

def _split(raw: DataFrame, date_col: str):
    early = F.coalesce(parse_date(date_col) < F.lit(SPLIT_DATE), F.lit(False))
    return raw.where(early), raw.where(~early)


# The late-safe order: build_stg_sales' order, then the stored row on a full tie.
def late_safe_order() -> list:
    """Silver sales order, then the stored row on a full tie."""
    return desc_nulls_last(*silver.SALES_ORDER) + [F.col("_loaded_at").asc()]


def incremental_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 loads sales invoiced before 2025; run 2 loads the rest behind a strict created_at watermark."""
    store = run_store(spark, "inc-sales")
    run1, run2 = _split(read_raw(spark, folder, "sales_raw"), "invoice_date")
    stored = store.write(silver.stg_sales(run1, DEFAULT_LOADED_AT), "silver", "sales")
    mark = watermark(stored, "created_at")
    batch = silver.stg_sales(rows_after_watermark(run2, parse_timestamp("created_at"), mark), SECOND_LOADED_AT)
    return store.write(upsert(stored, batch, ["vin"]), "silver", "sales")


def late_safe_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run 2 takes every remaining row; a batch row wins its VIN only if it ranks first."""
    store = run_store(spark, "late-safe-sales")
    run1, run2 = _split(read_raw(spark, folder, "sales_raw"), "invoice_date")
    stored = store.write(silver.stg_sales(run1, DEFAULT_LOADED_AT), "silver", "sales")
    batch = silver.stg_sales(run2, SECOND_LOADED_AT)
    return store.write(upsert_ranked(stored, batch, ["vin"], late_safe_order()), "silver", "sales")


def incremental_tickets_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 loads tickets serviced before 2025; run 2 the rest behind a strict created_at watermark."""
    store = run_store(spark, "inc-tickets")
    sales_raw = read_raw(spark, folder, "sales_raw")
    run1, run2 = _split(read_raw(spark, folder, "after_sales_raw"), "service_date")
    stored = store.write(silver.stg_after_sales(run1, sales_raw, DEFAULT_LOADED_AT), "silver", "after_sales")
    mark = watermark(stored, "created_at")
    batch = silver.stg_after_sales(
        rows_after_watermark(run2, parse_timestamp("created_at"), mark), sales_raw, SECOND_LOADED_AT
    )
    return store.write(replace_matching(stored, batch, ["service_ticket"]), "silver", "after_sales")


def upsert_with_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts a later batch that brings `price_class`; stored rows keep theirs as NULL."""
    store = run_store(spark, "new-columns")
    run1, run2 = _split(read_raw(spark, folder, "sales_raw"), "invoice_date")
    stored = store.write(silver.stg_sales(run1, DEFAULT_LOADED_AT), "silver", "sales")
    batch = silver.stg_sales(run2, SECOND_LOADED_AT).withColumn("price_class", price_class("price"))
    return store.write(upsert_new_columns(stored, batch, ["vin"]), "silver", "sales")


def refresh_sales_mart(
    store: TableStore,
    old_sales: DataFrame,
    new_sales: DataFrame,
    mart: DataFrame,
    loaded_at: _dt.datetime,
    since: _dt.datetime | None = None,
) -> DataFrame:
    """Rebuilds, from all of `new_sales`, the months touched by rows stamped `loaded_at` (or later than `since`).

    Touched months are those of the winning new rows and those the replaced rows
    occupied in `old_sales` (read from its stored version before the swap). Groups
    left empty disappear because a touched month is replaced as a whole.
    """
    stamp = F.col("_loaded_at")
    winners = new_sales.where(stamp == ntz(loaded_at) if since is None else stamp > ntz(since))
    month = F.date_format("invoice_date", "yyyy-MM").alias("periode")
    replaced = old_sales.join(winners.select("vin"), "vin", "left_semi")
    touched = store.write(
        winners.select(month).unionByName(replaced.select(month)).where(F.col("periode").isNotNull()).distinct(),
        "staging",
        "touched_months",
    )
    rebuilt = gold.dm_sales_by_model(
        new_sales.where(F.col("invoice_date").isNotNull()).withColumn("periode", month).join(
            touched, "periode", "left_semi"
        ).drop("periode"),
        loaded_at,
    )
    return mart.join(touched, "periode", "left_anti").unionByName(rebuilt)


def refresh_sales_mart_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs; run 2 upserts late-safe and refreshes only the months it touched."""
    store = run_store(spark, "refresh-sales-mart")
    run1, run2 = _split(read_raw(spark, folder, "sales_raw"), "invoice_date")
    sales1 = store.write(silver.stg_sales(run1, DEFAULT_LOADED_AT), "silver", "sales")
    mart1 = store.write(gold.dm_sales_by_model(sales1, DEFAULT_LOADED_AT), "gold", "dm_sales_by_model")
    batch = silver.stg_sales(run2, SECOND_LOADED_AT)
    sales2 = store.write(upsert_ranked(sales1, batch, ["vin"], late_safe_order()), "silver", "sales")
    mart2 = refresh_sales_mart(store, sales1, sales2, mart1, SECOND_LOADED_AT)
    return store.write(mart2, "gold", "dm_sales_by_model")


def stale_profiles(mart: DataFrame, sales: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """(customer_id, periode) of mart rows whose latest car, name or address label changed."""
    latest_car, names, labels = gold.customer_profile(sales, customers, addresses)
    profile = latest_car.join(names, "customer_id", "full_outer").join(labels, "customer_id", "full_outer")
    current = mart.select("customer_id", "periode", "vin", "customer_name", F.col("address").alias("_label"))
    joined = current.join(profile.withColumnRenamed("vin", "_vin").withColumnRenamed("customer_name", "_name"),
                          "customer_id", "left")
    label = F.coalesce("full_address", F.lit(gold.NO_ADDRESS))
    changed = ~F.col("vin").eqNullSafe(F.col("_vin")) | ~F.col("customer_name").eqNullSafe(F.col("_name")) | (
        F.col("_label") != label
    )
    return joined.where(F.col("customer_id").isNotNull() & changed).select("customer_id", "periode")


def refresh_service_mart(
    store: TableStore,
    tickets: DataFrame,
    batch: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    mart: DataFrame,
    loaded_at: _dt.datetime,
    refresh_profiles: bool = True,
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Rebuilds every (customer_id, year) that `batch` brings a dated ticket to, from all `tickets`.

    `replaced` holds the former rows of corrected tickets, whose customer-years are rebuilt too.
    With `refresh_profiles`, rows whose customer's latest car, name or address
    changed are rebuilt too. A NULL customer_id is a key of its own here, so
    matching is NULL-safe.
    """
    moved = batch.select("customer_id", "service_date")
    if replaced is not None:
        moved = moved.unionByName(replaced.select("customer_id", "service_date"))
    touched = moved.where(F.col("service_date").isNotNull()).select(
        "customer_id", F.year("service_date").cast("int").alias("periode")
    )
    if refresh_profiles:
        touched = touched.unionByName(stale_profiles(mart, sales, customers, addresses))
    touched = store.write(touched.distinct(), "staging", "touched_customer_years")
    t = touched.select(F.col("customer_id").alias("_c"), F.col("periode").alias("_p"))
    tickets_touched = tickets.join(
        t,
        F.col("customer_id").eqNullSafe(F.col("_c")) & (F.year("service_date") == F.col("_p")),
        "left_semi",
    )
    rebuilt = gold.dm_customer_service(tickets_touched, sales, customers, addresses, loaded_at)
    kept = mart.join(
        t, F.col("customer_id").eqNullSafe(F.col("_c")) & (F.col("periode") == F.col("_p")), "left_anti"
    )
    return kept.unionByName(rebuilt)


def refresh_customer_service_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs of tickets; run 2 appends the rest and rebuilds the customer-years it touched."""
    store = run_store(spark, "refresh-service-mart")
    raw = raw_tables(spark, folder)
    run1, run2 = _split(raw["after_sales_raw"], "service_date")
    first = write_silver(
        store,
        {
            "stg_sales": silver.stg_sales(raw["sales_raw"], DEFAULT_LOADED_AT),
            "stg_customers": silver.stg_customers(raw["customers_raw"], DEFAULT_LOADED_AT),
            "stg_customer_addresses": silver.stg_customer_addresses(
                address_table_view(customer_addresses_raw(raw["address_drops"])), DEFAULT_LOADED_AT
            ),
            "stg_after_sales": silver.stg_after_sales(run1, raw["sales_raw"], DEFAULT_LOADED_AT),
        },
    )
    sales, customers = first["stg_sales"], first["stg_customers"]
    addresses, tickets1 = first["stg_customer_addresses"], first["stg_after_sales"]
    mart1 = store.write(
        gold.dm_customer_service(tickets1, sales, customers, addresses, DEFAULT_LOADED_AT), "gold", "dm_customer_service"
    )
    batch = silver.stg_after_sales(run2, raw["sales_raw"], SECOND_LOADED_AT)
    tickets2 = store.write(append(tickets1, batch), "silver", "after_sales")
    batch = tickets2.where(F.col("_loaded_at") == ntz(SECOND_LOADED_AT))
    # Sales, customers and addresses are the same in both runs, so only tickets touch rows.
    mart2 = refresh_service_mart(
        store, tickets2, batch, sales, customers, addresses, mart1, SECOND_LOADED_AT, refresh_profiles=False
    )
    return store.write(mart2, "gold", "dm_customer_service")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the two-run loads.
# ---------------------------------------------------------------------------

_T1 = "TIMESTAMP '2026-08-01 00:00:00'"
_T2 = "TIMESTAMP '2026-08-02 00:00:00'"
_EARLY = "coalesce({d} < DATE '2025-01-01', false)"


def _split_sql(table: str, date_col: str) -> str:
    early = _EARLY.format(d=silver.date_sql(date_col))
    return (
        f"run1 AS (SELECT * FROM {table} WHERE {early}),\n"
        f"run2_all AS (SELECT * FROM {table} WHERE NOT {early})"
    )


INCREMENTAL_SALES_LOAD_SQL = f"""
WITH {_split_sql('sales_raw', 'invoice_date')},
s1 AS ({silver.stg_sales_sql('run1', _T1)}),
run2 AS (SELECT * FROM run2_all WHERE {silver.ts_sql('created_at')} >
  (SELECT coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00') FROM s1)),
s2 AS ({silver.stg_sales_sql('run2', _T2)})
SELECT * FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.vin = s1.vin)
UNION ALL SELECT * FROM s2
"""

INCREMENTAL_TICKETS_LOAD_SQL = f"""
WITH {_split_sql('after_sales_raw', 'service_date')},
s1 AS ({silver.stg_after_sales_sql('run1', 'sales_raw', _T1)}),
run2 AS (SELECT * FROM run2_all WHERE {silver.ts_sql('created_at')} >
  (SELECT coalesce(max(created_at), TIMESTAMP '1970-01-01 00:00:00') FROM s1)),
s2 AS ({silver.stg_after_sales_sql('run2', 'sales_raw', _T2)})
SELECT * FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.service_ticket = s1.service_ticket)
UNION ALL SELECT * FROM s2
"""

UPSERT_WITH_NEW_COLUMNS_SQL = f"""
WITH {_split_sql('sales_raw', 'invoice_date')},
s1 AS ({silver.stg_sales_sql('run1', _T1)}),
s2 AS ({silver.stg_sales_sql('run2_all', _T2)})
SELECT *, CAST(NULL AS VARCHAR) AS price_class FROM s1 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.vin = s1.vin)
UNION ALL
SELECT *, CASE WHEN price < 250000000 THEN 'LOW' WHEN price <= 400000000 THEN 'MEDIUM'
  WHEN price IS NOT NULL THEN 'HIGH' END AS price_class FROM s2
"""

INSERT_NEW_SALES_SQL = f"""
SELECT vin, customer_id, model, invoice_date, price, created_at FROM sales_raw WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY {silver.ts_sql('created_at')} ASC NULLS LAST,
  vin ASC NULLS LAST, customer_id ASC NULLS LAST, model ASC NULLS LAST, invoice_date ASC NULLS LAST,
  price ASC NULLS LAST, created_at ASC NULLS LAST) = 1
"""

EXTRACT_RAW_TABLES_SQL = """
SELECT 'customers_raw' AS table_name, count(*) AS rows FROM customers_raw
UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw
UNION ALL SELECT 'after_sales_raw', count(*) FROM after_sales_raw
"""


def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: cars bought, total spend, first and last purchase, and tickets serviced."""
    store = run_store(spark, "customer-value")
    tables = silver_tables(spark, folder)
    summary = gold.customer_value(tables["stg_sales"], tables["stg_after_sales"], tables["stg_customers"])
    return store.write(summary, "gold", "customer_value")


CUSTOMER_VALUE_SUMMARY_SQL = gold.customer_value_sql(
    silver.STG_SALES_SQL, silver.STG_AFTER_SALES_SQL, silver.STG_CUSTOMERS_SQL
)

_SALES_RANK = (
    "created_at DESC NULLS LAST, invoice_date DESC NULLS LAST, price DESC NULLS LAST, "
    "model DESC NULLS LAST, customer_id DESC NULLS LAST"
)

_LATE_SAFE_CTES = f"""{_split_sql('sales_raw', 'invoice_date')},
s1 AS ({silver.stg_sales_sql('run1', _T1)}),
s2 AS ({silver.stg_sales_sql('run2_all', _T2)}),
u AS (SELECT *, 1 AS origin FROM s1 UNION ALL SELECT *, 2 AS origin FROM s2),
final AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY vin ORDER BY {_SALES_RANK}, origin ASC) = 1)"""

LATE_SAFE_SALES_LOAD_SQL = f"""
WITH {_LATE_SAFE_CTES}
SELECT vin, customer_id, model, invoice_date, price, created_at, _loaded_at FROM final
"""

REFRESH_SALES_MART_PERIODS_SQL = f"""
WITH {_LATE_SAFE_CTES},
winners AS (SELECT * FROM final WHERE origin = 2),
touched AS (
  SELECT strftime(invoice_date, '%Y-%m') AS p FROM winners WHERE invoice_date IS NOT NULL
  UNION
  SELECT strftime(invoice_date, '%Y-%m') FROM s1 WHERE invoice_date IS NOT NULL AND vin IN (SELECT vin FROM winners)),
mart AS ({gold.dm_sales_by_model_sql("SELECT * EXCLUDE (origin) FROM final")})
SELECT periode, class, model, unit_terjual, total,
  CASE WHEN periode IN (SELECT p FROM touched) THEN {_T2} ELSE {_T1} END AS _loaded_at
FROM mart
"""

_ADDR_SQL = silver.stg_customer_addresses_sql(CUSTOMER_ADDRESSES_RAW_SQL)

REFRESH_CUSTOMER_SERVICE_MART_SQL = f"""
WITH {_split_sql('after_sales_raw', 'service_date')},
t1 AS ({silver.stg_after_sales_sql('run1', 'sales_raw', _T1)}),
t2 AS ({silver.stg_after_sales_sql('run2_all', 'sales_raw', _T2)}),
all_tickets AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2),
touched AS (SELECT DISTINCT customer_id, year(service_date) AS y FROM t2 WHERE service_date IS NOT NULL),
mart AS ({gold.dm_customer_service_sql("SELECT * FROM all_tickets", silver.STG_SALES_SQL, silver.STG_CUSTOMERS_SQL, _ADDR_SQL)})
SELECT customer_id, periode, vin, customer_name, address, count_service, priority,
  CASE WHEN EXISTS (SELECT 1 FROM touched WHERE touched.customer_id IS NOT DISTINCT FROM mart.customer_id
    AND touched.y = mart.periode) THEN {_T2} ELSE {_T1} END AS _loaded_at
FROM mart
"""

LOAD_WITH_SCHEMA_CONTRACT_SQL = """
WITH cols AS (SELECT column_name, row_number() OVER () AS pos, column_type FROM (DESCRIBE address_drops)),
expected AS (SELECT * FROM (VALUES (1, 'id'), (2, 'customer_id'), (3, 'address'), (4, 'city'), (5, 'province'),
  (6, 'created_at')) e(pos, name))
SELECT 'match_ordered_list' AS rule, CAST(coalesce(e.pos, c.pos) AS INT) AS position,
  coalesce(e.name, c.column_name) AS column_name, e.name AS expected, c.column_name AS actual
FROM expected e FULL OUTER JOIN cols c ON e.pos = c.pos
WHERE e.name IS NULL OR c.column_name IS NULL OR lower(e.name) <> lower(c.column_name)
UNION ALL
SELECT 'column_count_equal', NULL, NULL, '6', CAST(count(*) AS VARCHAR) FROM cols HAVING count(*) <> 6
UNION ALL
SELECT 'of_type', NULL, 'id', 'BIGINT', upper(column_type) FROM cols
WHERE lower(column_name) = 'id' AND upper(column_type) <> 'BIGINT'
"""


def gated_load_sql(bronze_sql: str, silver_sql: str, gold_sql: str) -> str:
    """Reference SQL of a gated load's report: a layer's rows appear only if no earlier layer failed."""
    return f"""
WITH b AS ({bronze_sql}), s AS ({silver_sql}), g AS ({gold_sql})
SELECT 'bronze' AS layer, * FROM b
UNION ALL
SELECT 'silver', * FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE status = 'fail')
UNION ALL
SELECT 'gold', * FROM g WHERE NOT EXISTS (SELECT 1 FROM b WHERE status = 'fail')
  AND NOT EXISTS (SELECT 1 FROM s WHERE status = 'fail')
"""


def _suite_sqls():
    addr = silver.stg_customer_addresses_sql(CUSTOMER_ADDRESSES_RAW_SQL)
    silver_sql = {
        "stg_customers": silver.STG_CUSTOMERS_SQL,
        "stg_sales": silver.STG_SALES_SQL,
        "stg_after_sales": silver.STG_AFTER_SALES_SQL,
        "stg_customer_addresses": addr,
    }
    gold_sql = {
        "dm_sales_by_model": gold.dm_sales_by_model_sql(silver.STG_SALES_SQL),
        "dm_customer_service": gold.dm_customer_service_sql(
            silver.STG_AFTER_SALES_SQL, silver.STG_SALES_SQL, silver.STG_CUSTOMERS_SQL, addr
        ),
    }
    return (
        quality.report_sql(quality.BRONZE_CHECKS, {"customer_addresses_raw": CUSTOMER_ADDRESSES_RAW_SQL}),
        quality.report_sql(quality.SILVER_CHECKS, silver_sql),
        quality.report_sql(quality.GOLD_CHECKS, gold_sql),
    )


GATED_WAREHOUSE_LOAD_SQL = gated_load_sql(*_suite_sqls())


def monthly_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, orphan tickets and distinct customers per service month and normalised service type."""
    store = run_store(spark, "service-volume")
    tickets = silver.stg_after_sales(
        read_raw(spark, folder, "after_sales_raw"), read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT
    )
    return store.write(gold.monthly_service_volume(tickets), "gold", "monthly_service_volume")


MONTHLY_SERVICE_SUMMARY_SQL = gold.monthly_service_volume_sql(silver.STG_AFTER_SALES_SQL)

BRONZE_QUALITY_REPORT_SQL, SILVER_QUALITY_REPORT_SQL, GOLD_QUALITY_REPORT_SQL = _suite_sqls()
BUILD_STG_CUSTOMERS_SQL = silver.STG_CUSTOMERS_SQL
BUILD_STG_SALES_SQL = silver.STG_SALES_SQL
BUILD_STG_AFTER_SALES_SQL = silver.STG_AFTER_SALES_SQL
BUILD_STG_CUSTOMER_ADDRESSES_SQL = _ADDR_SQL
BUILD_DM_SALES_BY_MODEL_SQL = gold.dm_sales_by_model_sql(silver.STG_SALES_SQL)
BUILD_DM_CUSTOMER_SERVICE_SQL = gold.dm_customer_service_sql(
    silver.STG_AFTER_SALES_SQL, silver.STG_SALES_SQL, silver.STG_CUSTOMERS_SQL, _ADDR_SQL
)


def service_interval_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive services of a car, per model and normalised service type."""
    store = run_store(spark, "service-intervals")
    tickets = silver.stg_after_sales(
        read_raw(spark, folder, "after_sales_raw"), read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT
    )
    return store.write(gold.service_intervals(tickets), "gold", "service_intervals")


SERVICE_INTERVAL_BY_MODEL_SQL = gold.service_intervals_sql(silver.STG_AFTER_SALES_SQL)
