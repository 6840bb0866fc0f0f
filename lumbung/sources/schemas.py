"""Declared schemas of the raw inputs. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _extract(table: StructType) -> StructType:
    return StructType([StructField("extract_day", StringType(), True), *table.fields])


CUSTOMERS_RAW = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("dob", StringType()),
    ("created_at", StringType()),
)

SALES_RAW = _schema(
    ("vin", StringType()),
    ("customer_id", LongType()),
    ("model", StringType()),
    ("invoice_date", StringType()),
    ("price", StringType()),
    ("created_at", StringType()),
)

AFTER_SALES_RAW = _schema(
    ("service_ticket", StringType()),
    ("vin", StringType()),
    ("customer_id", LongType()),
    ("model", StringType()),
    ("service_date", StringType()),
    ("service_type", StringType()),
    ("created_at", StringType()),
)

# One daily customer-address CSV file, columns as in its header.
ADDRESS_FILE = _schema(
    ("id", LongType()),
    ("customer_id", LongType()),
    ("address", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("created_at", StringType()),
)

# Lines of the address files as landed with their file name and line number.
ADDRESS_DROPS = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    *[(f.name, f.dataType) for f in ADDRESS_FILE.fields],
)

# The bronze address table: the file columns, plus where each stored row came from.
CUSTOMER_ADDRESSES_RAW = ADDRESS_FILE

RAW_SCHEMAS: dict[str, StructType] = {
    "customers_raw": CUSTOMERS_RAW,
    "sales_raw": SALES_RAW,
    "after_sales_raw": AFTER_SALES_RAW,
    "address_drops": ADDRESS_DROPS,
    # Daily extracts: the columns of a raw table behind the day they were extracted.
    "customers_daily": _extract(CUSTOMERS_RAW),
    "sales_daily": _extract(SALES_RAW),
    "tickets_daily": _extract(AFTER_SALES_RAW),
    "addresses_daily": _extract(ADDRESS_FILE),
}
