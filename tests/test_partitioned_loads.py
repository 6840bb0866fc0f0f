"""Tables stored in parts, against plain dictionaries; all rows are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumbung.plans import silver
from lumbung.plans.partitioned_loads import (
    load_sales, publish_service_counts, sales_by_month, service_counts_by_year, tickets_by_month,
)
from lumbung.sources.partitions import PartitionedTable, upsert_parts

DAY = dt.datetime(2026, 6, 24)
SALES = "vin string, customer_id long, model string, invoice_date string, price string, created_at string"
TICKETS = "service_ticket string, vin string, customer_id long, model string, service_date string, service_type string, created_at string"


def sale(vin, date, created, price="300.000.000"):
    return vin, 1, "KARSA", date, price, f"2026-06-{created:02d} 08:00:00"


def test_a_load_rewrites_only_touched_months(spark, store):
    table = sales_by_month(store)
    first = [sale("A", "2026-04-02", 1), sale("B", "2026-05-02", 1), sale("C", "2026-05-03", 1), sale("D", None, 1)]
    assert load_sales(table, spark.createDataFrame(first, SALES), DAY) == [
        (None, 0, 1, 1, 0, 0, 0), ("2026-04", 0, 1, 1, 0, 0, 0), ("2026-05", 0, 2, 2, 0, 0, 0)]
    april = table.version().parts["2026-04"]
    folder = april.path.removeprefix("file:")
    files = sorted(os.listdir(folder))

    second = [sale("B", "2026-06-01", 2), sale("C", "2026-05-04", 2), sale("E", "2026-06-03", 2), sale("D", None, 1), sale("A", "2026-05-01", 0)]
    second[-1] = (*second[-1][:5], "2026-05-31 08:00:00")
    batch = spark.createDataFrame(second, SALES)
    assert load_sales(table, batch, DAY) == [("2026-05", 2, 1, 0, 1, 0, 1), ("2026-06", 0, 2, 1, 0, 1, 0)]
    assert table.version().parts["2026-04"] == april and sorted(os.listdir(folder)) == files
    assert load_sales(table, batch, DAY) == []
    whole = silver.stg_sales(spark.createDataFrame(first + second, SALES), DAY)
    assert Counter(table.read().drop("_loaded_at").collect()) == Counter(whole.drop("_loaded_at").collect())


def test_a_failed_write_leaves_the_table_readable(spark, store):
    table = PartitionedTable(store, "silver", "letters", F.col("part"))
    upsert_parts(table, spark.createDataFrame([(1, "a"), (2, "b")], "id long, part string"), ["id"])
    broken = spark.createDataFrame([(1, "b"), (3, "no/name")], "id long, part string")
    with pytest.raises(ValueError, match="names of parts"):
        upsert_parts(table, broken, ["id"])
    with pytest.raises(Exception, match="(?i)divi"):
        upsert_parts(table, spark.createDataFrame([(1, "b")], "id long, part string").withColumn("id", F.col("id") / F.lit(0)), ["id"])
    assert {tuple(row) for row in table.read().collect()} == {(1, "a"), (2, "b")} and table.version().number == 1


def test_new_columns_and_emptied_parts(spark, store):
    table = PartitionedTable(store, "silver", "wide", F.col("part"))
    assert table.read() is None
    upsert_parts(table, spark.createDataFrame([(1, "a"), (None, "b")], "id long, part string"), ["id"])
    upsert_parts(table, spark.createDataFrame([(None, "c", 5)], "id long, part string, more int"), ["id"])
    assert {tuple(row) for row in table.read().collect()} == {(1, "a", None), (None, "c", 5)}
    assert set(table.version().parts) == {"a", "c"} and set(table.version(1).parts) == {"a", "b"}
    assert table.read(["missing"]).collect() == []


def test_service_counts_follow_moved_and_corrected_tickets(spark, store):
    draw = random.Random(8)
    tickets, mart = tickets_by_month(store), service_counts_by_year(store)
    stored, total = {}, Counter()
    for day in range(4):
        batch = {}
        for _ in range(40):
            key = f"T{draw.randrange(60)}"
            date = draw.choice(["2024-05-01", "2025-01-31", "2025-12-31", "2026-01-01", "2026-02-30", None])
            batch[key] = (key, "V", draw.choice([1, 2, 3, None]), "M", date, "PM", "2026-01-01 00:00:00")
        upsert_parts(tickets, spark.createDataFrame(list(batch.values()), TICKETS), ["service_ticket"])
        # The second day's publication fails; the third makes up for it.
        if day == 1:
            stored |= batch
            continue
        before = Counter(total)
        stored |= batch
        total = Counter((row[2], int(row[4][:4])) for row in stored.values() if row[4] and row[4] != "2026-02-30")
        changes = publish_service_counts(mart, tickets, DAY).collect()
        assert {(r.customer_id, r.periode): (r.count_before, r.count_after) for r in changes} == {
            key: (before[key], total[key]) for key in before | total if before[key] != total[key]}
        assert {(r.customer_id, r.periode): r.count_service for r in mart.read().collect()} == dict(total)
        assert all((r.priority_before is None) == (r.count_before == 0) for r in changes)
    assert publish_service_counts(mart, tickets, DAY).collect() == []
