"""Every address a customer has had, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_date, parse_timestamp
from lumbung.functions.text import sentence_case
from lumbung.operators.joins import as_of_join
from lumbung.operators.sequence import ordered_lag
from lumbung.plans.gold import NO_ADDRESS
from lumbung.plans.silver import date_sql, ts_sql
from lumbung.sources.address_files import lines_from_table
from lumbung.sources.tables import read_raw

PLACE = ("address", "city", "province")


def address_moments(lines: DataFrame) -> DataFrame:
    """What each customer's address was known to be at each time: `customer_id, valid_from, place`.

    Lines without a customer or a valid time are left out. Of a customer's lines with one time
    the greatest id counts, then the greatest file name and line number.
    """
    typed = lines.select(
        "customer_id", parse_timestamp("created_at").alias("valid_from"), "id", "file_name", "line_no",
        F.trim("address").alias("address"), sentence_case("city").alias("city"), sentence_case("province").alias("province"),
    ).dropna(subset=["customer_id", "valid_from"])
    return typed.groupBy("customer_id", "valid_from").agg(
        F.max(F.struct("id", "file_name", "line_no", *PLACE)).alias("line")
    ).select("customer_id", "valid_from", F.struct(*[F.col(f"line.{c}").alias(c) for c in PLACE]).alias("place"))


def address_history(lines: DataFrame) -> DataFrame:
    """One row per stretch of time in which a customer's address stayed the same.

    `lines` are typed lines of the address files; `address_moments` says which of them count. A
    stretch ends where the next one begins; the last has no end and is current. Neither the
    order of files nor repeats matter.
    """
    moments = address_moments(lines)
    compared = ordered_lag(moments, "place", ["valid_from"], by=["customer_id"], out="before")
    stretches = compared.where(~F.col("place").eqNullSafe(F.col("before"))).drop("before")
    # In descending order of time, the previous row is the next stretch.
    latest_first = ntz("9999-12-31 23:59:59") - F.col("valid_from")
    ended = ordered_lag(stretches, "valid_from", [latest_first], by=["customer_id"], out="valid_to")
    return ended.select("customer_id", "place.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def build_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the address history of all landed lines as a silver table."""
    lines = lines_from_table(read_raw(spark, folder, "address_drops"))
    return run_store(spark, "address-history").write(address_history(lines), "silver", "address_history")


def services_with_address(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Every ticket with a valid service date, with the address its customer had at the end of that day.

    `address` is the full label, or says that there is none if any part is missing.
    """
    dated = tickets.select("service_ticket", "customer_id", parse_date("service_date").alias("service_date")).where(
        "service_date IS NOT NULL"
    )
    midnight = F.date_add("service_date", 1).cast("timestamp_ntz")
    known = as_of_join(dated, midnight, address_moments(lines), F.col("valid_from"), ["customer_id"], ["place"])
    label = F.concat("place.address", F.lit(", "), "place.city", F.lit(", "), "place.province")
    return known.select(
        "service_ticket", "customer_id", "service_date", "place.city", "place.province",
        F.coalesce(label, F.lit(NO_ADDRESS)).alias("address"),
    )


def services_with_address_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """All workshop tickets with the address of the day, for reporting past work by place."""
    lines = lines_from_table(read_raw(spark, folder, "address_drops"))
    return services_with_address(read_raw(spark, folder, "after_sales_raw"), lines)


SERVICES_WITH_ADDRESS_OF_DAY_SQL = f"""
WITH lines AS (
  SELECT {", ".join(f"CASE WHEN {c} IN ('', 'NULL', 'null') THEN NULL ELSE {c} END AS {c}" for c in PLACE)},
    customer_id, {ts_sql('created_at')} AS valid_from, id, file_name, line_no FROM address_drops
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY id DESC NULLS LAST,
    customer_id DESC NULLS LAST, address_drops.address DESC NULLS LAST, address_drops.city DESC NULLS LAST,
    address_drops.province DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
moments AS (
  SELECT customer_id, valid_from, trim(address) AS address,
    upper(substr(trim(city), 1, 1)) || lower(substr(trim(city), 2)) AS city,
    upper(substr(trim(province), 1, 1)) || lower(substr(trim(province), 2)) AS province
  FROM lines WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from
    ORDER BY id DESC NULLS LAST, file_name DESC, line_no DESC) = 1),
tickets AS (
  SELECT service_ticket, customer_id, {date_sql('service_date')} AS service_date FROM after_sales_raw)
SELECT service_ticket, t.customer_id, service_date, city, province,
  coalesce(address || ', ' || city || ', ' || province, '{NO_ADDRESS}') AS address
FROM (SELECT *, CAST(service_date + 1 AS TIMESTAMP) AS midnight FROM tickets WHERE service_date IS NOT NULL) t
ASOF LEFT JOIN moments m ON t.customer_id = m.customer_id AND t.midnight > m.valid_from
"""
