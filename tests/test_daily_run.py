"""Two scheduled daily runs over clean data built here equal one full build."""

import datetime as dt
import os
import tempfile

import pytest
from lumbung.sources.schemas import  SALES_RAW
from lumbung.sources.tables import MissingColumnError, conform

T1 = dt.datetime(2026, 8, 1)
T2 = dt.datetime(2026, 8, 2)

# Customers, cars and tickets below are made up for the test.
CUSTOMERS = [(i, f"Pelanggan {i}", "1990-01-02", "2020-01-01 00:00:00.000") for i in range(1, 7)]
SALES_DAY1 = [
    ("AAA0001AAA", 1, "KARSA", "2025-01-10", "390.000.000", "2025-01-10 10:00:00.000"),
    ("AAA0002AAA", 2, "BAYU", "2025-01-11", "200.000.000", "2025-01-11 10:00:00.000"),
    ("AAA0003AAA", 3, "TIRTA", "2025-02-01", "450.000.000", "2025-02-01 10:00:00.000"),
]
SALES_DAY2 = SALES_DAY1 + [
    # A correction moves the only February sale into March, emptying February.
    ("AAA0003AAA", 3, "TIRTA", "2025-03-02", "455.000.000", "2025-03-03 10:00:00.000"),
    ("AAA0004AAA", 4, "LINTANG", "2025-01-20", "300.000.000", "2025-01-20 10:00:00.000"),
]
TICKETS_DAY1 = [(f"T100-a{i:04d}", "AAA0001AAA", 1, "KARSA", "2025-05-01", "PM", "2025-05-01 10:00:00.000") for i in range(4)]
TICKETS_DAY1.append(("T100-a0100", "AAA0002AAA", 2, "BAYU", "2025-05-02", "PM", "2025-05-02 10:00:00.000"))
TICKETS_DAY2 = TICKETS_DAY1 + [
    ("T100-b0001", "AAA0001AAA", 1, "KARSA", "2025-06-01", "GR", "2025-06-01 10:00:00.000"),
    ("T100-b0002", "AAA0002AAA", 2, "BAYU", "2026-01-05", "BP", "2026-01-05 10:00:00.000"),
]


def _drop(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,customer_id,address,city,province,created_at\n" + "".join(lines))


def _rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.drop("_loaded_at").collect()), key=repr)


def test_conform_fails_on_missing_declared_column(spark):
    df = spark.createDataFrame([("v", 1)], "vin string, customer_id bigint")
    with pytest.raises(MissingColumnError):
        conform(df, SALES_RAW)
