"""Silver and gold models on small rows built here, odd rows included."""

import datetime as dt


from lumbung.plans import gold, silver
from lumbung.plans.bronze import address_table_view, customer_addresses_raw
from lumbung.sources.schemas import ADDRESS_DROPS, AFTER_SALES_RAW, CUSTOMERS_RAW, SALES_RAW

T = dt.datetime(2026, 8, 1)


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, SALES_RAW)


def test_stg_sales_keeps_newest_correction_per_trimmed_vin(spark):
    raw = sales_rows(spark, [
        ("ABC1234DEF", 1, "karsa ", "2025-01-10", "390.000.000", "2025-01-10 10:00:00.000"),
        (" ABC1234DEF", 1, "KARSA", "2025-02-10", "395.000.000", "2025-01-12 10:00:00.000"),
        ("ABC1234DEF", 1, "KARSA", "2025-02-10", "395.000.000", "2025-01-12 10:00:00.000"),
        (None, 2, "BAYU", "2025-01-01", "1", "2025-01-01 00:00:00"),
        ("XYZ0001AAA", 3, "Bayu", "2025-02-30", "Rp 1", "garbage"),
        ("XYZ0001AAA", 4, "BAYU", "2025-03-01", "1.250,50", None),
    ])
    out = {r.vin: r for r in silver.stg_sales(raw, T).collect()}
    assert set(out) == {"ABC1234DEF", "XYZ0001AAA"}
    a = out["ABC1234DEF"]
    assert (a.model, a.invoice_date, a.price) == ("KARSA", dt.date(2025, 2, 10), 395000000)
    # Both created_at are NULL; the later invoice date wins the tie.
    x = out["XYZ0001AAA"]
    assert (x.customer_id, x.invoice_date, x.price, x.created_at) == (4, dt.date(2025, 3, 1), 125050, None)
    assert x._loaded_at == T


def test_stg_after_sales_flags_orphans_without_multiplying(spark):
    sales = sales_rows(spark, [
        ("abc1234def", 1, "KARSA", "2025-01-01", "1", "2025-01-01 00:00:00"),
        ("ABC1234DEF", 1, "KARSA", "2025-01-01", "1", "2025-01-02 00:00:00"),
        ("TRM0001XYZ ", 1, "KARSA", "2025-01-01", "1", "2025-01-02 00:00:00"),
    ])
    tickets = spark.createDataFrame([
        ("T100-aaaaa", "Abc1234def", 1, "karsa", "2025-03-01", "PM", "2025-03-01 10:00:00"),
        ("T100-aaaaa", "Abc1234def", 1, "karsa", "2025-03-01", "PM", "2025-03-01 10:00:00"),
        ("T100-bbbbb", "ZZZ9999ZZZ", 2, "BAYU", "tbd", "XX", "2025-03-01 10:00:00"),
        ("T100-ccccc", None, None, "BAYU", "2025-03-02", "GR", "2025-03-01 10:00:00"),
        ("T100-ddddd", "trm0001xyz", 1, "BAYU", "2025-03-02", "GR", "2025-03-01 10:00:00"),
    ], AFTER_SALES_RAW)
    out = silver.stg_after_sales(tickets, sales, T).orderBy("service_ticket").collect()
    assert [r.is_orphan_vin for r in out] == [0, 0, 1, 1, 1]
    assert out[0].vin == "ABC1234DEF" and out[0].model == "KARSA"
    assert out[2].service_date is None and out[2].service_type == "XX"


def test_stg_customers_one_row_per_raw_row(spark):
    raw = spark.createDataFrame([
        (1, "  PT Maju  ", None, "2020-01-01 00:00:00.000"),
        (2, "Udin", "14/01/1995", "2020-01-01 00:00:00"),
        (3, None, "31/02/1990", ""),
    ], CUSTOMERS_RAW)
    out = silver.stg_customers(raw, T).orderBy("id").collect()
    assert [(r.name, r.is_company, r.dob, r.dob_raw) for r in out] == [
        ("PT Maju", 1, dt.date(1900, 1, 1), None),
        ("Udin", 0, dt.date(1995, 1, 14), "14/01/1995"),
        (None, 0, dt.date(1900, 1, 1), "31/02/1990"),
    ]
    assert out[2].created_at is None


def drops(spark, rows):
    return spark.createDataFrame(rows, ADDRESS_DROPS)


def test_addresses_newest_per_customer_with_sentence_case(spark):
    d = drops(spark, [
        ("branch_000/customer_addresses_20240101.csv", 1, 10, 7, "Jl. A, No. 1", "KOTA LIRANG", "JAWA LOR", "2024-01-01 18:00:00.000"),
        ("branch_001/customer_addresses_20240105.csv", 1, 11, 7, " Jl. B ", " kota lirang", "Jawa Lor", "2024-01-05 18:00:00.000"),
        ("branch_001/customer_addresses_20240105.csv", 1, 11, 7, " Jl. B ", " kota lirang", "Jawa Lor", "2024-01-05 18:00:00.000"),
        ("branch_002/customer_addresses_20240106.csv", 1, 12, 8, "Jl. C", "NULL", "null", "2024-01-06 18:00:00.000"),
    ])
    out = {r.customer_id: r for r in silver.stg_customer_addresses(address_table_view(customer_addresses_raw(d)), T).collect()}
    assert (out[7].id, out[7].address, out[7].city, out[7].province) == (11, "Jl. B", "Kota lirang", "Jawa lor")
    assert out[8].city is None and out[8].province is None


def test_bronze_address_upsert_strictly_newer_and_earliest_file_on_ties(spark):
    d = drops(spark, [
        ("branch_001/customer_addresses_20240102.csv", 2, 5, 1, "new", "A", "B", "2024-01-02 10:00:00"),
        ("branch_000/customer_addresses_20240103.csv", 1, 5, 1, "later same time", "A", "B", "2024-01-02 10:00:00"),
        ("branch_000/customer_addresses_20240101.csv", 1, 5, 1, "old", "A", "B", "2024-01-01 10:00:00"),
        ("branch_000/customer_addresses_20240101.csv", 2, None, 9, "no id", "A", "B", "2024-01-01 10:00:00"),
        ("branch_000/customer_addresses_20240101.csv", 2, None, 9, "no id", "A", "B", "2024-01-01 10:00:00"),
        ("branch_000/customer_addresses_20240104.csv", 1, None, 9, "no id", "A", "B", "2024-01-04 10:00:00"),
    ])
    rows = customer_addresses_raw(d).collect()
    keyed = [r for r in rows if r.id is not None]
    assert len(keyed) == 1 and keyed[0].address == "new"
    assert sorted(r._file_name for r in rows if r.id is None) == [
        "branch_000/customer_addresses_20240101.csv", "branch_000/customer_addresses_20240104.csv"
    ]


def test_sales_mart_bands_and_example(spark):
    s = spark.createDataFrame([
        ("V1", 1, "KARSA", dt.date(2025, 1, 5), 390_000_000),
        ("V2", 2, "KARSA", dt.date(2025, 1, 20), 390_000_000),
        ("V3", 3, "BAYU", dt.date(2025, 1, 20), 249_999_999),
        ("V4", 3, "BAYU", dt.date(2025, 1, 20), 250_000_000),
        ("V5", 3, "BAYU", dt.date(2025, 1, 20), 400_000_000),
        ("V6", 3, "BAYU", dt.date(2025, 1, 20), 400_000_001),
        ("V7", 3, None, dt.date(2025, 1, 20), 1),
        ("V8", 3, "BAYU", None, 1),
        ("V9", 3, "BAYU", dt.date(2025, 1, 20), None),
    ], "vin string, customer_id bigint, model string, invoice_date date, price bigint")
    out = {(r.periode, r["class"], r.model): (r.unit_terjual, r.total) for r in gold.dm_sales_by_model(s, T).collect()}
    assert out == {
        ("2025-01", "MEDIUM", "KARSA"): (2, 780_000_000),
        ("2025-01", "LOW", "BAYU"): (1, 249_999_999),
        ("2025-01", "MEDIUM", "BAYU"): (2, 650_000_000),
        ("2025-01", "HIGH", "BAYU"): (1, 400_000_001),
        ("2025-01", "LOW", None): (1, 1),
    }


def test_customer_service_mart_priorities_and_fallbacks(spark):
    def tickets_for(cust, n, year=2025):
        return [(f"T{cust}-{i}", "V", cust, "M", dt.date(year, 1, 1), "PM", 0, None, T) for i in range(n)]

    rows = tickets_for(1, 4) + tickets_for(2, 5) + tickets_for(3, 10) + tickets_for(4, 11) + tickets_for(None, 2)
    rows.append(("T9", "V", 1, "M", None, "PM", 1, None, T))
    tickets = spark.createDataFrame(
        rows,
        "service_ticket string, vin string, customer_id bigint, model string, service_date date, "
        "service_type string, is_orphan_vin int, created_at timestamp_ntz, _loaded_at timestamp_ntz",
    )
    sales = spark.createDataFrame([
        ("OLD", 2, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1)),
        ("NEW", 2, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)),
        ("UNDATED", 2, None, dt.datetime(2025, 1, 1)),
    ], "vin string, customer_id bigint, invoice_date date, created_at timestamp_ntz")
    customers = spark.createDataFrame([(2, "Budi"), (3, "PT X")], "id bigint, name string")
    addresses = spark.createDataFrame([
        (2, "Jl. A", "Kota", "Prov"), (3, "Jl. B", None, "Prov"),
    ], "customer_id bigint, address string, city string, province string")
    out = {r.customer_id: r for r in gold.dm_customer_service(tickets, sales, customers, addresses, T).collect()}
    assert {k: v.priority for k, v in out.items()} == {1: "LOW", 2: "MED", 3: "MED", 4: "HIGH", None: "LOW"}
    assert out[1].count_service == 4
    assert (out[2].vin, out[2].customer_name, out[2].address) == ("NEW", "Budi", "Jl. A, Kota, Prov")
    assert out[3].address == "Alamat tidak tersedia" and out[3].vin is None
    assert out[None].customer_name is None and out[None].periode == 2025


def test_session_time_zone_does_not_shift_times(spark):
    raw = sales_rows(spark, [("ABC1234DEF", 1, "KARSA", "2025-03-09", "1", "2025-03-09 02:30:00.000")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = silver.stg_sales(raw, T).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.created_at == dt.datetime(2025, 3, 9, 2, 30) and r._loaded_at == T
