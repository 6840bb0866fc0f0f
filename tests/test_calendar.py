"""Calendar attributes and fiscal calendars."""

import datetime as dt

from lumbung.functions.calendar import add_calendar_attributes, epoch_seconds_utc, localize, round_to_day
from lumbung.plans import calendar_jobs
from lumbung.sources.schemas import AFTER_SALES_RAW, SALES_RAW


def test_golden_days(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 29),), (dt.date(2020, 12, 1),)], "d date")
    rows = add_calendar_attributes(df, "d").orderBy("d").collect()
    got = [
        (r.day_of_week, r.iso_day_of_week, r.day_of_year, r.week_start_date, r.week_end_date, r.week_of_year,
         r.iso_week_start_date, r.iso_week_end_date, r.iso_week_of_year, r.day_name, r.month_name)
        for r in rows
    ]
    assert got == [
        (1, 7, 334, dt.date(2020, 11, 29), dt.date(2020, 12, 5), 48, dt.date(2020, 11, 23), dt.date(2020, 11, 29), 48, "Sun", "Nov"),
        (3, 2, 336, dt.date(2020, 11, 29), dt.date(2020, 12, 5), 48, dt.date(2020, 11, 30), dt.date(2020, 12, 6), 49, "Tue", "Dec"),
    ]


def test_epoch_and_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 6, 7, 14, 35, 20, 999000),)], "t timestamp_ntz")
    r = df.select(
        localize("t", "UTC", "Asia/Jakarta").alias("local"),
        localize("t", "UTC", "America/Los_Angeles").alias("la"),
        epoch_seconds_utc("t").alias("epoch"),
    ).collect()[0]
    assert r.local == dt.datetime(2021, 6, 7, 21, 35, 20, 999000)
    assert r.epoch == 1623076520
    days = df.select(round_to_day(localize("t", "UTC", "Asia/Jakarta")), round_to_day(localize("t", "UTC", "America/Los_Angeles"))).first()
    assert tuple(days) == (dt.date(2021, 6, 8), dt.date(2021, 6, 7))


def test_fiscal_jobs_keep_every_day_and_sale(spark, tmp_path):
    """The sales are made up for the test; one carries a placeholder date."""
    days = ["2026-01-15", "2026-02-10", "2026-07-20", "9999-12-31"]
    sales = [(f"AAA000{i}AAA", 1, "KARSA", day, "300.000.000", "2026-01-01 10:00:00.000") for i, day in enumerate(days)]
    spark.createDataFrame(sales, SALES_RAW).write.parquet(f"{tmp_path}/sales_raw.parquet")
    spark.createDataFrame([], AFTER_SALES_RAW).write.parquet(f"{tmp_path}/after_sales_raw.parquet")
    calendar = {r.date_day: r.fiscal_year_number for r in calendar_jobs.fiscal_year_dates(spark, str(tmp_path)).collect()}
    assert len(calendar) == 187
    assert (calendar[dt.date(2026, 1, 15)], calendar[dt.date(2026, 7, 20)]) == (2025, 2026)
    assert calendar_jobs.date_dimension(spark, str(tmp_path)).count() == 187
    rows = calendar_jobs.sales_by_fiscal_period(spark, str(tmp_path)).collect()
    assert sum(r.unit_terjual for r in rows) == 4
    assert sum(r.unit_terjual for r in rows if r.fiscal_year_number is None) == 1


def test_tables_without_dates_give_empty_calendars(spark, tmp_path):
    for name, schema in (("sales_raw", SALES_RAW), ("after_sales_raw", AFTER_SALES_RAW)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (calendar_jobs.date_dimension, calendar_jobs.fiscal_year_dates, calendar_jobs.fiscal_periods):
        assert job(spark, str(tmp_path)).collect() == []
