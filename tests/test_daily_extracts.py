"""Loads from daily extracts, address history, quarantine and retention on small made-up rows."""

import datetime as dt

from lumbung.config import run_store
from lumbung.operators.checks import expect_row_values_to_have_data_for_every_n_datepart
from lumbung.plans.address_history import address_history
from lumbung.plans.daily_extracts import land_extract, load_customers, stored_totals
from lumbung.plans.quarantine import mark_repeats, with_reasons
from lumbung.plans.retention import retention_cohorts

DAY = dt.datetime(2026, 6, 24)


def test_customers_are_replaced_by_id_and_late_rows_are_left_out(spark):
    store = run_store(spark, "customers-test")
    columns = "id long, name string, dob string, created_at string"
    first = [(1, "Ani", None, "2026-06-01 08:00:00"), (2, "Budi", None, "2026-06-03 08:00:00"), (3, "Cici", None, "bad")]
    load_customers(store, spark.createDataFrame(first, columns), DAY)
    later = [
        (1, "Ani Baru", None, "2026-06-04 08:00:00"), (1, "Ani Lama", None, "2026-06-03 09:00:00"),
        (2, "Late", None, "2026-06-02 08:00:00"), (4, "Equal", None, "2026-06-03 08:00:00"), (5, "Edi", None, "2026-06-05 08:00:00"),
    ]
    out = load_customers(store, spark.createDataFrame(later, columns), DAY + dt.timedelta(days=1))
    assert {(r.id, r.name, r._loaded_at.day) for r in out.collect()} == {(1, "Ani Baru", 25), (2, "Budi", 24), (3, "Cici", 24), (5, "Edi", 25)}


def test_landing_an_extract_keeps_the_greatest_row_of_a_key(spark):
    store = run_store(spark, "landing-test")
    store.write(spark.createDataFrame([(1, "old"), (2, "stays")], "id long, name string"), "bronze", "people")
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (1, None), (3, "new")], "id long, name string")
    assert {tuple(r) for r in land_extract(store, batch, "people", "id").collect()} == {(1, "b"), (2, "stays"), (3, "new")}
    assert stored_totals(store) == (0, 0, 0, 0)


def test_address_history_joins_equal_neighbours_and_ignores_order(spark):
    columns = "file_name string, line_no int, id long, customer_id long, address string, city string, province string, created_at string"
    lines = [
        ("a.csv", 1, 1, 7, "Jl. A", "kota x", None, "2026-01-01 00:00:00"),
        ("b.csv", 1, 2, 7, " Jl. A ", "KOTA X", None, "2026-02-01 00:00:00"),
        ("c.csv", 1, 4, 7, "Jl. B", "Kota x", None, "2026-03-01 00:00:00"),
        ("c.csv", 2, 3, 7, "Jl. C", "Kota x", None, "2026-03-01 00:00:00"),
        ("d.csv", 1, 5, 7, "Jl. A", "Kota x", None, "2026-04-01 00:00:00"),
        ("d.csv", 2, 6, 8, None, None, None, "2026-04-01 00:00:00"),
        ("d.csv", 3, 7, None, "Jl. D", "Kota x", None, "2026-04-01 00:00:00"),
        ("d.csv", 4, 8, 9, "Jl. D", "Kota x", None, "2026-04-01"),
    ]
    month = {m: dt.datetime(2026, m, 1) for m in range(1, 5)}
    expected = {
        (7, "Jl. A", month[1], month[3], False), (7, "Jl. B", month[3], month[4], False),
        (7, "Jl. A", month[4], None, True), (8, None, month[4], None, True),
    }
    for rows in (lines, lines[::-1] + lines):
        out = address_history(spark.createDataFrame(rows, columns))
        assert out.count() == 4
        assert {(r.customer_id, r.address, r.valid_from, r.valid_to, r.is_current) for r in out.collect()} == expected


def test_quarantine_names_every_broken_check_and_all_but_the_newest_repeat(spark):
    columns = (
        "service_ticket string, vin string, customer_id long, model string, service_date date, service_type string, "
        "is_orphan_vin int, created_at timestamp_ntz"
    )
    day = DAY.date()
    rows = [
        ("T1", "V1", 1, "M", day, "PM", 0, DAY), ("T1", "V1", 1, "M", day, "GR", 0, DAY + dt.timedelta(hours=1)),
        ("T1", None, 1, "M", day, "XX", 1, DAY + dt.timedelta(days=2)), ("T2", "V2", 1, "M", day, "BP", 0, None),
        ("T2", "V2", 1, "M", day, "BP", 0, None),
    ]
    marked = mark_repeats(with_reasons(spark.createDataFrame(rows, columns), "stg_after_sales"), "service_ticket")
    found = sorted((r.service_ticket, r.service_type, ", ".join(r.reasons)) for r in marked.collect())
    assert found == [
        ("T1", "GR", ""), ("T1", "PM", "service_ticket unique"), ("T1", "XX", "service_type accepted_values, vin not_null"),
        ("T2", "BP", ""), ("T2", "BP", "service_ticket unique"),
    ]


def test_retention_counts_complete_years_only(spark):
    sold = dt.date(2024, 1, 1)
    sales = spark.createDataFrame(
        [("v1", sold, "M"), ("V1", sold + dt.timedelta(days=9), "N"), ("V2", sold, "M"), ("V3", dt.date(2026, 1, 1), "M")],
        "vin string, invoice_date date, model string",
    )
    visits = [("V1 ", sold), ("V1", sold + dt.timedelta(days=364)), ("V2", sold + dt.timedelta(days=365)), (None, sold), ("V2", sold - dt.timedelta(days=1))]
    tickets = spark.createDataFrame(visits, "vin string, service_date date")
    out = retention_cohorts(sales, tickets, sold + dt.timedelta(days=730)).collect()
    assert sorted(tuple(r) for r in out) == [(2024, "M", 1, 2, 1, 0.5), (2024, "M", 2, 2, 1, 0.5)]


def test_missing_hours_are_found_in_wall_time(spark):
    start = dt.datetime(2026, 3, 29)
    times = spark.createDataFrame([(start + dt.timedelta(hours=h, minutes=59),) for h in range(24) if h != 2], "t timestamp_ntz")

    def gaps(df):
        out = expect_row_values_to_have_data_for_every_n_datepart(
            spark, df, "t", "hour", test_start_date=start, test_end_date=start + dt.timedelta(days=1))
        return [r.bucket for r in out.collect()]

    assert gaps(times) == [start + dt.timedelta(hours=2)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert gaps(times) == [start + dt.timedelta(hours=2)]
        assert gaps(times.unionByName(spark.createDataFrame([("2026-03-29 02:00:00",)], "t string").selectExpr("cast(t as timestamp_ntz) t"))) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
