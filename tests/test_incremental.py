"""Incremental loads: idempotence, order independence and equality with full rebuilds."""

import datetime as dt

from pyspark.sql import functions as F

from compare import duck, rows_of_spark, rows_of_sql, diff
from lumbung.config import DEFAULT_LOADED_AT, SECOND_LOADED_AT
from lumbung.operators.incremental import insert_if_absent, upsert, upsert_new_columns, upsert_ranked, watermark
from lumbung.plans import gold, silver, warehouse_jobs
from lumbung.sources.tables import read_raw


def _rows(df, drop=("_loaded_at",)):
    return sorted((tuple((v is None, v) for v in r) for r in df.drop(*drop).collect()), key=repr)


def _plain(rows):
    return sorted((tuple((v is None, v) for v in r) for r in rows), key=repr)


def test_upsert_replaces_and_inserts(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert _rows(upsert(t, b, ["k"])) == _plain([(1, "a"), (2, "B"), (3, "C")])


def test_upsert_ranked_is_idempotent_and_order_free(spark):
    order = [F.col("ts").desc_nulls_last(), F.col("v").desc_nulls_last()]
    a = spark.createDataFrame([(1, 5, "x"), (2, 1, "y"), (3, None, "n")], "k int, ts int, v string")
    b = spark.createDataFrame([(1, 4, "older"), (2, 9, "newer"), (3, 1, "dated"), (4, 1, "new")], "k int, ts int, v string")
    ab = upsert_ranked(upsert_ranked(None, a, ["k"], order), b, ["k"], order)
    ba = upsert_ranked(upsert_ranked(None, b, ["k"], order), a, ["k"], order)
    assert _rows(ab) == _rows(ba) == _plain([(1, 5, "x"), (2, 9, "newer"), (3, 1, "dated"), (4, 1, "new")])
    assert _rows(upsert_ranked(ab, b, ["k"], order)) == _rows(ab)


def test_insert_if_absent_keeps_first_offered(spark):
    order = [F.col("ts").asc_nulls_last()]
    t = spark.createDataFrame([("A", 1)], "k string, ts int")
    b = spark.createDataFrame([("A", 0), ("B", 3), ("B", 2), (None, 1), ("b", 1)], "k string, ts int")
    out = insert_if_absent(t, b, ["k"], order)
    assert _rows(out) == _plain([("A", 1), ("B", 2), ("b", 1)])
    assert _rows(insert_if_absent(out, b, ["k"], order)) == _rows(out)


def test_upsert_new_columns_keeps_everything(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B", "x")], "k int, v string, extra string")
    out = upsert_new_columns(t, b, ["k"])
    assert out.columns == ["k", "v", "extra"]
    assert _rows(out) == _plain([(1, "a", None), (2, "B", "x")])


def test_watermark_of_empty_is_epoch(spark):
    empty = spark.createDataFrame([], "created_at timestamp_ntz")
    assert watermark(empty, "created_at") == dt.datetime(1970, 1, 1)
    assert watermark(None, "created_at") == dt.datetime(1970, 1, 1)


def test_late_safe_load_equals_full_build(spark, sf001):
    got = warehouse_jobs.late_safe_sales_load(spark, sf001)
    full = silver.stg_sales(read_raw(spark, sf001, "sales_raw"), DEFAULT_LOADED_AT)
    assert _rows(got) == _rows(full)
    stamps = {r[0] for r in got.select("_loaded_at").distinct().collect()}
    assert stamps == {DEFAULT_LOADED_AT, SECOND_LOADED_AT}


def test_sales_mart_refresh_equals_full_build(spark, sf001):
    got = warehouse_jobs.refresh_sales_mart_periods(spark, sf001)
    full = gold.dm_sales_by_model(silver.stg_sales(read_raw(spark, sf001, "sales_raw"), DEFAULT_LOADED_AT), DEFAULT_LOADED_AT)
    assert _rows(got) == _rows(full)


def test_service_mart_refresh_equals_full_build(spark, sf001):
    got = warehouse_jobs.refresh_customer_service_mart(spark, sf001)
    tables = warehouse_jobs.silver_tables(spark, sf001)
    full = gold.dm_customer_service(
        tables["stg_after_sales"], tables["stg_sales"], tables["stg_customers"], tables["stg_customer_addresses"],
        DEFAULT_LOADED_AT,
    )
    assert _rows(got) == _rows(full)


def test_incremental_sales_load_matches_reference(spark, sf001):
    got = rows_of_spark(warehouse_jobs.incremental_sales_load(spark, sf001))
    assert not diff(got, rows_of_sql(duck(sf001), warehouse_jobs.INCREMENTAL_SALES_LOAD_SQL))


def test_incremental_tickets_load_matches_reference(spark, sf001):
    got = rows_of_spark(warehouse_jobs.incremental_tickets_load(spark, sf001))
    assert not diff(got, rows_of_sql(duck(sf001), warehouse_jobs.INCREMENTAL_TICKETS_LOAD_SQL))


def test_insert_new_sales_matches_reference(spark, sf001):
    got = rows_of_spark(warehouse_jobs.insert_new_sales(spark, sf001))
    assert not diff(got, rows_of_sql(duck(sf001), warehouse_jobs.INSERT_NEW_SALES_SQL))


def test_upsert_with_new_columns_matches_reference(spark, sf001):
    got = rows_of_spark(warehouse_jobs.upsert_with_new_columns(spark, sf001))
    assert not diff(got, rows_of_sql(duck(sf001), warehouse_jobs.UPSERT_WITH_NEW_COLUMNS_SQL))


def test_equal_time_row_dropped_by_watermark_kept_by_late_safe(spark):
    from lumbung.functions.parsing import parse_timestamp
    from lumbung.operators.incremental import rows_after_watermark
    from lumbung.plans.warehouse_jobs import late_safe_order
    from lumbung.sources.schemas import SALES_RAW

    stored = silver.stg_sales(spark.createDataFrame(
        [("OLD0001AAA", 1, "KARSA", "2025-01-01", "1", "2025-01-05 10:00:00.000")], SALES_RAW), DEFAULT_LOADED_AT)
    # Same entry time as the stored maximum, and one late row entered earlier.
    new = spark.createDataFrame([
        ("NEW0001AAA", 2, "BAYU", "2025-01-05", "2", "2025-01-05 10:00:00.000"),
        ("NEW0002AAA", 3, "BAYU", "2025-01-04", "3", "2025-01-04 09:00:00.000"),
    ], SALES_RAW)
    mark = watermark(stored, "created_at")
    strict = upsert(stored, silver.stg_sales(rows_after_watermark(new, parse_timestamp("created_at"), mark),
                                             SECOND_LOADED_AT), ["vin"])
    assert sorted(r.vin for r in strict.collect()) == ["OLD0001AAA"]
    late_safe = upsert_ranked(stored, silver.stg_sales(new, SECOND_LOADED_AT), ["vin"], late_safe_order())
    assert sorted(r.vin for r in late_safe.collect()) == ["NEW0001AAA", "NEW0002AAA", "OLD0001AAA"]


def test_ranked_upsert_is_independent_of_batching_and_order(spark):
    import random

    from lumbung.operators.dedupe import latest_per_key

    rng = random.Random(21)
    rows = [(rng.randint(1, 40), rng.choice([None, *range(10)]), f"v{i}") for i in range(400)]
    order = [F.col("ts").desc_nulls_last(), F.col("v").desc_nulls_last()]
    want = _rows(latest_per_key(spark.createDataFrame(rows, "k int, ts int, v string"), ["k"], order), drop=())
    for _ in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cuts = sorted(rng.sample(range(1, len(shuffled)), 3))
        batches = [shuffled[a:b] for a, b in zip([0, *cuts], [*cuts, len(shuffled)])]
        stored = None
        for batch in batches:
            stored = upsert_ranked(stored, spark.createDataFrame(batch, "k int, ts int, v string"), ["k"], order)
        assert _rows(stored, drop=()) == want
