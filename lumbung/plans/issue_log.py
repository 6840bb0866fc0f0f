"""Broken data checks, each followed from the row that brought it to the one that mended it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.operators.sequence import ordered_lag
from lumbung.plans.quality import MODELS, SERVICE_TYPES, SILVER_CHECKS, Check, broken_checks
from lumbung.plans.silver import SALES_ORDER, amount_sql, date_sql, ts_sql, typed_addresses, typed_sales, typed_tickets
from lumbung.sources.address_files import lines_from_table
from lumbung.sources.tables import read_raw

SUBJECT = ["table_name", "row_key"]


def _broken(rows: DataFrame, table: str, checks: Sequence[Check]) -> Column:
    """The row-level checks of `table` that each cleaned row breaks."""
    # Columns that cleaning itself computes aren't there, and can't break a check.
    return broken_checks([c for c in checks if c.table == table and c.name != "unique" and c.column in rows.columns])


def _versions(rows: DataFrame, table: str, key: str, checks: Sequence[Check]) -> DataFrame:
    """`table_name, row_key, at, broken` of cleaned rows with an entry time."""
    return rows.select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.col("created_at").alias("at"),
        _broken(rows, table, checks).alias("broken"),
    )


def ever_broken(rows: DataFrame, table: str, key: str, checks: Sequence[Check]) -> DataFrame:
    """All rows of the keys of which at least one row breaks a check; a NULL key is a key of its own.

    Other keys have no issue to follow, so their rows need not be compared and sorted.
    """
    keys = rows.where(F.size(_broken(rows, table, checks)) > 0).select(F.col(key).alias("_broken_key")).distinct()
    # Hashing these few keys spares the sort of all rows, which a key with very many rows would do in one task.
    return rows.join(keys.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("_broken_key")), "left_semi")


def _one_per_time(rows: DataFrame, key: str) -> DataFrame:
    """The greatest row, in column order, of each key and entry time."""
    greatest = F.max(F.struct(*rows.columns)).alias("row")
    return rows.groupBy(F.col(key).alias("_key"), F.col("created_at").alias("_at")).agg(greatest).select("row.*")


def follow_issues(versions: DataFrame) -> DataFrame:
    """`table_name, row_key, check_name, opened, closed` for each unbroken series of versions with an issue.

    Takes `table_name, row_key, at, broken`, with one row for each subject and time. Only
    the versions where an issue begins or ends are kept to pair them up. A subject with
    very many versions is split over many tasks. `closed` is NULL while the issue lasts.
    """
    before = ordered_lag(versions, "broken", ["at"], SUBJECT, out="before")
    before = before.withColumn("before", F.coalesce("before", F.array().cast("array<string>")))
    turns = before.select(*SUBJECT, "at", F.explode(F.concat(
        F.transform(F.array_except("broken", "before"), lambda c: F.struct(c.alias("check_name"), F.lit(True).alias("begins"))),
        F.transform(F.array_except("before", "broken"), lambda c: F.struct(c.alias("check_name"), F.lit(False).alias("begins"))),
    )).alias("turn")).select(*SUBJECT, "turn.*", "at")
    issue = [*SUBJECT, "check_name"]
    # Beginnings and ends of an issue alternate, so each end follows its own beginning.
    # Both ended and lasting issues are taken from the stored turns, so that versions are compared once.
    turns = ordered_lag(turns, "at", ["at"], issue, out="opened")
    ended = turns.where("NOT begins").select(*issue, "opened", F.col("at").alias("closed"))
    last = turns.groupBy(*issue).agg(F.max(F.struct("at", "begins")).alias("last")).where("last.begins")
    return ended.unionByName(last.select(*issue, F.col("last.at").alias("opened")), allowMissingColumns=True)


def track_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The issues of all rows of sales, tickets and address lines ever entered."""
    sales = typed_sales(read_raw(spark, folder, "sales_raw")).where("created_at IS NOT NULL")
    sales = ever_broken(sales, "stg_sales", "vin", SILVER_CHECKS)
    sales = latest_per_key(sales, ["vin", "created_at"], desc_nulls_last(*SALES_ORDER))
    tickets = typed_tickets(read_raw(spark, folder, "after_sales_raw")).where("created_at IS NOT NULL")
    tickets = ever_broken(tickets, "stg_after_sales", "service_ticket", SILVER_CHECKS)
    lines = lines_from_table(read_raw(spark, folder, "address_drops")).where("id IS NOT NULL")
    addresses = typed_addresses(lines).where("created_at IS NOT NULL")
    addresses = ever_broken(addresses, "stg_customer_addresses", "id", SILVER_CHECKS)
    return follow_issues(
        _versions(sales, "stg_sales", "vin", SILVER_CHECKS)
        .unionByName(_versions(_one_per_time(tickets, "service_ticket"), "stg_after_sales", "service_ticket", SILVER_CHECKS))
        .unionByName(_versions(_one_per_time(addresses, "id"), "stg_customer_addresses", "id", SILVER_CHECKS))
    )


def _flags_sql(table: str, key: str, rows: str, broken: dict[str, str]) -> str:
    """A row for each version and check, telling whether the version breaks it."""
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{check}' AS check_name, created_at AS entered, "
        f"coalesce({condition}, false) AS bad FROM {rows}" for check, condition in broken.items()
    )


def _missing_sql(*columns: str) -> dict[str, str]:
    return {f"{column} not_null": f"{column} IS NULL" for column in columns}


def _token_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NULL', 'null') THEN {column} END"


def _place_sql(column: str) -> str:
    return f"upper(substr(trim({column}), 1, 1)) || lower(substr(trim({column}), 2))"


TRACK_QUALITY_ISSUES_SQL = f"""
WITH sales AS (
  SELECT * FROM (
    SELECT trim(vin) AS vin, customer_id, upper(trim(model)) AS model, {date_sql('invoice_date')} AS invoice_date,
      {amount_sql('price')} AS price, {ts_sql('created_at')} AS created_at
    FROM sales_raw WHERE vin IS NOT NULL)
  WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin, created_at ORDER BY invoice_date DESC NULLS LAST,
    price DESC NULLS LAST, model DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
tickets AS (
  SELECT * FROM (
    SELECT service_ticket, upper(vin) AS vin, customer_id, upper(model) AS model,
      {date_sql('service_date')} AS service_date, service_type, {ts_sql('created_at')} AS created_at
    FROM after_sales_raw)
  WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_ticket, created_at ORDER BY vin DESC NULLS LAST,
    customer_id DESC NULLS LAST, model DESC NULLS LAST, service_date DESC NULLS LAST, service_type DESC NULLS LAST) = 1),
lines AS (
  SELECT id, customer_id, {_token_sql('address')} AS address, {_token_sql('city')} AS city,
    {_token_sql('province')} AS province, {ts_sql('created_at')} AS created_at
  FROM (
    SELECT * FROM address_drops
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY id DESC NULLS LAST, customer_id DESC NULLS LAST,
      address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST, created_at DESC NULLS LAST) = 1)),
addresses AS (
  SELECT * FROM (
    SELECT id, customer_id, trim(address) AS address, {_place_sql('city')} AS city, {_place_sql('province')} AS province, created_at
    FROM lines WHERE id IS NOT NULL AND created_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY customer_id DESC NULLS LAST, address DESC NULLS LAST,
    city DESC NULLS LAST, province DESC NULLS LAST) = 1),
flags AS (
{_flags_sql('stg_sales', 'vin', 'sales', _missing_sql('customer_id', 'model', 'invoice_date', 'price') | {
    'model accepted_values': f'model NOT IN {MODELS}', 'price between': 'price NOT BETWEEN 1 AND 5000000000'})}
UNION ALL
{_flags_sql('stg_after_sales', 'service_ticket', 'tickets', _missing_sql('service_ticket', 'vin', 'service_date', 'service_type') | {
    'service_type accepted_values': f'service_type NOT IN {SERVICE_TYPES}'})}
UNION ALL
{_flags_sql('stg_customer_addresses', 'id', 'addresses', _missing_sql('customer_id', 'city', 'province', 'address') | {
    'city length': 'length(city) NOT BETWEEN 2 AND 100'})}),
series AS (
  SELECT *, lag(bad, 1, false) OVER w AS was_bad,
    min(CASE WHEN NOT bad THEN entered END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed
  FROM flags WINDOW w AS (PARTITION BY table_name, row_key, check_name ORDER BY entered))
SELECT table_name, row_key, check_name, entered AS opened, closed FROM series WHERE bad AND NOT was_bad
"""
