"""Silver models: typed, cleaned and deduplicated copies of the raw tables.

Each model is a pure function of DataFrames and a load stamp; it never writes,
collects or reads the clock. `*_SQL` constants state the same results in DuckDB
SQL over the raw tables and are used as reference answers in the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_amount, parse_date, parse_timestamp, standardize_dob
from lumbung.functions.text import company_flag, sentence_case
from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.operators.joins import flag_orphans


def _stamp(loaded_at: _dt.datetime):
    return ntz(loaded_at).alias("_loaded_at")


def stg_customers(customers_raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """One row per raw customer: name trimmed, birth date standardised, company flag, typed time."""
    return customers_raw.select(
        "id",
        F.trim("name").alias("name"),
        standardize_dob("dob").alias("dob"),
        F.col("dob").alias("dob_raw"),
        company_flag("name").alias("is_company"),
        parse_timestamp("created_at").alias("created_at"),
        _stamp(loaded_at),
    )


# Newest row first: created_at, then the other columns, all descending, NULL last.
SALES_ORDER = ("created_at", "invoice_date", "price", "model", "customer_id")


def typed_sales(sales_raw: DataFrame) -> DataFrame:
    """Raw sales with VIN keyed (trimmed), model normalised and text typed; NULL VINs dropped."""
    return sales_raw.where(F.col("vin").isNotNull()).select(
        F.trim("vin").alias("vin"),
        "customer_id",
        F.upper(F.trim("model")).alias("model"),
        parse_date("invoice_date").alias("invoice_date"),
        parse_amount("price").alias("price"),
        parse_timestamp("created_at").alias("created_at"),
    )


def stg_sales(sales_raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """One row per trimmed VIN, the newest correction winning."""
    typed = typed_sales(sales_raw)
    latest = latest_per_key(typed, ["vin"], desc_nulls_last(*SALES_ORDER))
    return latest.select(*typed.columns, _stamp(loaded_at))


def typed_tickets(after_sales_raw: DataFrame) -> DataFrame:
    """Raw tickets with VIN and model upper-cased and dates typed."""
    return after_sales_raw.select(
        "service_ticket",
        F.upper("vin").alias("vin"),
        "customer_id",
        F.upper("model").alias("model"),
        parse_date("service_date").alias("service_date"),
        "service_type",
        parse_timestamp("created_at").alias("created_at"),
    )


def stg_after_sales(
    after_sales_raw: DataFrame, sales_raw: DataFrame, loaded_at: _dt.datetime
) -> DataFrame:
    """One row per raw ticket; VIN and model upper-cased, dates typed, orphans flagged.

    A ticket is an orphan when its upper-cased VIN equals the upper-cased VIN of no
    raw sales row (untrimmed); a NULL VIN is an orphan.
    """
    tickets = typed_tickets(after_sales_raw)
    sold = sales_raw.select(F.upper("vin").alias("vin"))
    flagged = flag_orphans(tickets, F.col("vin"), sold, "is_orphan_vin")
    return flagged.select(
        "service_ticket",
        "vin",
        "customer_id",
        "model",
        "service_date",
        "service_type",
        "is_orphan_vin",
        "created_at",
        _stamp(loaded_at),
    )


def typed_addresses(addresses_raw: DataFrame) -> DataFrame:
    """Landed addresses, trimmed, with places in sentence case and typed times."""
    return addresses_raw.select(
        "id",
        "customer_id",
        F.trim("address").alias("address"),
        sentence_case("city").alias("city"),
        sentence_case("province").alias("province"),
        parse_timestamp("created_at").alias("created_at"),
    )


def stg_customer_addresses(addresses_raw: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Each customer's newest landed address, trimmed, with places in sentence case.

    NULL customer_id rows form one group. Newest is the greatest parsed created_at,
    then the greatest id (NULL last); the remaining columns only make the choice
    repeatable.
    """
    typed = typed_addresses(addresses_raw)
    latest = latest_per_key(
        typed,
        ["customer_id"],
        desc_nulls_last("created_at", "id", "address", "city", "province"),
    )
    return latest.select(*typed.columns, _stamp(loaded_at))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, with the default load stamp.
# ---------------------------------------------------------------------------

LOADED_AT_SQL = "TIMESTAMP '2026-08-01 00:00:00'"

TIMESTAMP_RE_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"
DATE_RE_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def ts_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {TIMESTAMP_RE_SQL}) THEN try_cast({col} AS TIMESTAMP) END"


def date_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {DATE_RE_SQL}) THEN try_cast({col} AS DATE) END"


def amount_sql(col: str) -> str:
    digits = f"replace(replace(trim({col}), '.', ''), ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN try_cast({digits} AS BIGINT) END"


STG_CUSTOMERS_SQL = f"""
SELECT id, trim(name) AS name,
  coalesce(
    CASE
      WHEN regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(dob AS DATE)
      WHEN regexp_full_match(dob, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_cast(replace(dob, '/', '-') AS DATE)
      WHEN regexp_full_match(dob, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        THEN try_cast(substr(dob, 7, 4) || '-' || substr(dob, 4, 2) || '-' || substr(dob, 1, 2) AS DATE)
      WHEN regexp_full_match(dob, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND CAST(substr(dob, 4, 2) AS INT) > 12
        THEN try_cast(substr(dob, 7, 4) || '-' || substr(dob, 1, 2) || '-' || substr(dob, 4, 2) AS DATE)
      WHEN regexp_full_match(dob, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
        THEN try_cast(substr(dob, 7, 4) || '-' || substr(dob, 4, 2) || '-' || substr(dob, 1, 2) AS DATE)
    END, DATE '1900-01-01') AS dob,
  dob AS dob_raw,
  CASE WHEN regexp_matches(trim(name), '^(?i)(PT|CV|UD)([^\\p{{L}}\\p{{Nd}}_]|$)') THEN 1 ELSE 0 END AS is_company,
  {ts_sql('created_at')} AS created_at,
  {LOADED_AT_SQL} AS _loaded_at
FROM customers_raw
"""

def stg_sales_sql(source: str = "sales_raw", loaded_at_sql: str = LOADED_AT_SQL) -> str:
    """Reference SQL of `stg_sales` over a raw sales relation."""
    return f"""
WITH typed AS (
  SELECT trim(vin) AS vin, customer_id, upper(trim(model)) AS model,
    {date_sql('invoice_date')} AS invoice_date,
    {amount_sql('price')} AS price,
    {ts_sql('created_at')} AS created_at
  FROM {source} WHERE vin IS NOT NULL)
SELECT vin, customer_id, model, invoice_date, price, created_at, {loaded_at_sql} AS _loaded_at
FROM typed
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY created_at DESC NULLS LAST,
  invoice_date DESC NULLS LAST, price DESC NULLS LAST, model DESC NULLS LAST,
  customer_id DESC NULLS LAST) = 1
"""


def stg_after_sales_sql(
    source: str = "after_sales_raw", sales_source: str = "sales_raw", loaded_at_sql: str = LOADED_AT_SQL
) -> str:
    """Reference SQL of `stg_after_sales` over raw ticket and sales relations."""
    return f"""
WITH sold AS (SELECT DISTINCT upper(vin) AS vin FROM {sales_source} WHERE vin IS NOT NULL)
SELECT t.service_ticket, upper(t.vin) AS vin, t.customer_id, upper(t.model) AS model,
  {date_sql('t.service_date')} AS service_date, t.service_type,
  CASE WHEN s.vin IS NULL THEN 1 ELSE 0 END AS is_orphan_vin,
  {ts_sql('t.created_at')} AS created_at,
  {loaded_at_sql} AS _loaded_at
FROM {source} t LEFT JOIN sold s ON upper(t.vin) = s.vin
"""


STG_SALES_SQL = stg_sales_sql()
STG_AFTER_SALES_SQL = stg_after_sales_sql()


def _sentence_sql(col: str) -> str:
    return f"upper(substr(trim({col}), 1, 1)) || lower(substr(trim({col}), 2))"


def stg_customer_addresses_sql(bronze_sql: str) -> str:
    """Reference SQL of `stg_customer_addresses` over a bronze address query."""
    return f"""
WITH bronze AS ({bronze_sql}),
typed AS (
  SELECT id, customer_id, trim(address) AS address, {_sentence_sql('city')} AS city,
    {_sentence_sql('province')} AS province, {ts_sql('created_at')} AS created_at
  FROM bronze)
SELECT id, customer_id, address, city, province, created_at, {LOADED_AT_SQL} AS _loaded_at
FROM typed
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST,
  id DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST) = 1
"""
