import datetime as dt

from pyspark.sql import functions as F

from lumbung.functions import company_flag, parse_amount, parse_date, parse_timestamp, sentence_case, standardize_dob


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_timestamp_accepts_zero_to_six_fraction_digits(spark):
    got = _one(
        spark,
        ["2024-01-02 03:04:05", "2024-01-02 03:04:05.1", "2024-01-02 03:04:05.123456",
         "2024-01-02 03:04:05.1234567", "2024-02-30 00:00:00", "2024-01-02T03:04:05", "", None, " 2024-01-02 03:04:05"],
        parse_timestamp,
    )
    assert got[:3] == [
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5, 100000),
        dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
    ]
    assert got[3:] == [None] * 6


def test_parse_date_is_strict(spark):
    got = _one(spark, ["2025-06-30", "2025-02-30", "30/06/2025", "", None, "2025-6-30"], parse_date)
    assert got == [dt.date(2025, 6, 30), None, None, None, None, None]


def test_birth_dates_by_shape(spark):
    got = _one(
        spark,
        ["1998-08-04", "1980/11/15", "14/01/1995", "03-25-1990", "25-03-1990", "03-04-1990",
         "31/02/1990", "1900-01-01", None, "unknown", " 1988-07-12"],
        standardize_dob,
    )
    fallback = dt.date(1900, 1, 1)
    assert got == [
        dt.date(1998, 8, 4), dt.date(1980, 11, 15), dt.date(1995, 1, 14), dt.date(1990, 3, 25),
        dt.date(1990, 3, 25), dt.date(1990, 4, 3), fallback, fallback, fallback, fallback, fallback,
    ]


def test_amounts(spark):
    got = _one(
        spark,
        ["365.000.000", "1.250,50", "Rp 1", "-5.000", "0", " 365.000.000 ", "365000000", "", ".", None,
         "99999999999999999999"],
        parse_amount,
    )
    assert got == [365000000, 125050, None, None, 0, 365000000, 365000000, None, None, None, None]


def test_company_flag(spark):
    got = _one(
        spark,
        ["PT Maju", "cv. Maju", "Udin", "PT. Maju", "cv Maju", "Ptolema", "  ud Sentosa", "UD", "PT_X", "Ptélan", None],
        company_flag,
    )
    assert got == [1, 1, 0, 1, 1, 0, 1, 1, 0, 0, 0]


def test_sentence_case(spark):
    got = _one(spark, ["DKI JAKARTA", " kota lirang", "Jakarta Pusat", "", None, "ÉLAN raya"], sentence_case)
    assert got == ["Dki jakarta", "Kota lirang", "Jakarta pusat", "", None, "Élan raya"]


def test_text_with_a_trailing_line_break_is_rejected(spark):
    from pyspark.sql import functions as F

    from lumbung.functions.parsing import FALLBACK_DOB, parse_amount, parse_date, parse_timestamp, standardize_dob

    row = spark.range(1).select(
        parse_date(F.lit("2026-06-01\n")), parse_timestamp(F.lit("2026-06-01 10:00:00\n")), parse_amount(F.lit("100\n")), standardize_dob(F.lit("1990-01-02\n"))
    ).first()
    assert tuple(row) == (None, None, None, FALLBACK_DOB)


def test_parent_keys_of_any_first_character_match(spark):
    from pyspark.sql import functions as F

    from lumbung.operators.joins import flag_orphans

    child = spark.createDataFrame([("\0" + "7",), (None,), ("",), ("x",)], "vin string")
    parents = spark.createDataFrame([("\0" + "7",), ("",), (None,)], "vin string")
    flags = {r["vin"]: r["orphan"] for r in flag_orphans(child, F.col("vin"), parents, "orphan").collect()}
    assert flags == {"\0" + "7": 0, None: 1, "": 0, "x": 1}


def test_file_names_without_a_day_have_none(spark):
    from pyspark.sql import functions as F

    from lumbung.sources.address_files import file_date

    row = spark.range(1).select(file_date(F.lit("b/customer_addresses_latest.csv")), file_date(F.lit("b/customer_addresses_20260601.csv"))).first()
    assert row[0] is None and str(row[1]) == "2026-06-01"
