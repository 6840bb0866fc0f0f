"""Calendar and time-series jobs over the raw-table folder.

Calendars cover the business span found in the data (the first to the last
invoice or service date), so they grow with it; facts meet calendars through
equi-joins on the date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.functions import calendar as cal
from lumbung.functions.bands import price_class
from lumbung.functions.parsing import parse_date, parse_timestamp
from lumbung.operators import calendar as calendars
from lumbung.operators import checks as C
from lumbung.plans import gold, silver
from lumbung.plans.check_jobs import SILVER_CTES_SQL
from lumbung.plans.silver import STG_SALES_SQL, date_sql, ts_sql
from lumbung.sources.tables import read_raw

# Dealer local time: Western Indonesia Time, UTC+7 all year.
DEALER_TIME_ZONE = "Asia/Jakarta"
# Retail calendar: years close with January, weeks start on Sunday, and a year is
# numbered by the calendar year before the one it closes in.
FISCAL_YEAR_END_MONTH = 1
FISCAL_WEEK_START_DAY = 1
FISCAL_SHIFT_YEAR = 1
# A fiscal year is known once the closing months on both sides of it are: 430 days reach them.
FISCAL_MARGIN = _dt.timedelta(days=430)
# Days outside this range stand for a missing date and don't stretch the calendars.
PLAUSIBLE_DAYS = (_dt.date(1900, 1, 1), _dt.date(2999, 12, 31))

SERVICE_ANOMALY_AS_OF = _dt.date(2026, 8, 1)
LAST_MONTH_AS_OF = _dt.date(2026, 7, 15)
RECORD_AGE_AS_OF = _dt.date(2026, 7, 1)


EMPTY_SPAN = (_dt.date(2021, 1, 1), _dt.date(2021, 1, 1))


def _sales(spark, folder) -> DataFrame:
    return silver.stg_sales(read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT)


def _tickets(spark, folder) -> DataFrame:
    return silver.stg_after_sales(
        read_raw(spark, folder, "after_sales_raw"), read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT
    )


def business_span(spark: SparkSession, folder: str) -> tuple[_dt.date, _dt.date]:
    """First and last day (exclusive end) of the typed invoice and service dates in the raw tables.

    A narrow scan of two columns and one aggregate; no deduplication is needed
    to find the span. Placeholders such as 9999-12-31 don't count. Without any date the span is empty.
    """
    sales = read_raw(spark, folder, "sales_raw").select(parse_date("invoice_date").alias("d"))
    tickets = read_raw(spark, folder, "after_sales_raw").select(parse_date("service_date").alias("d"))
    days = sales.unionByName(tickets).where(F.col("d").between(*PLAUSIBLE_DAYS))
    lo, hi = days.agg(F.min("d"), F.max("d")).first()
    if lo is None:
        return EMPTY_SPAN
    return lo, hi + _dt.timedelta(days=1)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The day-level date dimension over the business span."""
    start, end = business_span(spark, folder)
    if (start, end) == EMPTY_SPAN:
        return calendars.date_dimension(spark, start, end + _dt.timedelta(days=1)).limit(0)
    return calendars.date_dimension(spark, start, end)


def _fiscal_calendar(spark: SparkSession, folder: str, build: Callable[..., DataFrame]) -> DataFrame:
    """A fiscal calendar built with a margin around the business span, then cut to the span."""
    start, end = business_span(spark, folder)
    first = start - FISCAL_MARGIN
    days = build(
        calendars.date_spine(spark, first, end + FISCAL_MARGIN),
        FISCAL_YEAR_END_MONTH, FISCAL_WEEK_START_DAY, FISCAL_SHIFT_YEAR, range_start=first,
    )
    return days.where((F.col("date_day") >= F.lit(start)) & (F.col("date_day") < F.lit(end)))


def fiscal_year_dates(spark: SparkSession, folder: str) -> DataFrame:
    """52/53-week fiscal years over the business span."""
    return _fiscal_calendar(spark, folder, calendars.fiscal_year_dates)


def fiscal_periods(spark: SparkSession, folder: str) -> DataFrame:
    """4-5-4 fiscal periods and 13-week quarters over the business span."""
    return _fiscal_calendar(spark, folder, calendars.fiscal_periods)


def sales_by_fiscal_period(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per fiscal year, 4-5-4 period, price class and model.

    Counts every priced and dated sale; one dated with a placeholder has no fiscal year.
    """
    sales = _sales(spark, folder).where(F.col("price").isNotNull() & F.col("invoice_date").isNotNull())
    periods = fiscal_periods(spark, folder).select(
        F.col("date_day").alias("invoice_date"), "fiscal_year_number", "fiscal_period_number", "fiscal_quarter_number"
    )
    return (
        sales.join(periods, "invoice_date", "left")
        .groupBy(
            "fiscal_year_number", "fiscal_quarter_number", "fiscal_period_number",
            price_class("price").alias("class"), "model",
        )
        .agg(F.count(F.lit(1)).alias("unit_terjual"), F.sum("price").alias("total"))
    )


def sales_calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of each dated silver sale's invoice day."""
    sales = _sales(spark, folder).where(F.col("invoice_date").isNotNull()).select("vin", "invoice_date")
    attrs = [
        "day_of_week", "iso_day_of_week", "day_of_year", "week_start_date", "week_end_date", "week_of_year",
        "iso_week_start_date", "iso_week_of_year", "month_number", "quarter", "day_name", "month_name",
    ]
    return cal.add_calendar_attributes(sales, "invoice_date", attrs)


SALES_CALENDAR_ATTRIBUTES_SQL = SILVER_CTES_SQL + """
SELECT vin, invoice_date, CAST(dayofweek(invoice_date) + 1 AS INT) AS day_of_week,
  CAST(isodow(invoice_date) AS INT) AS iso_day_of_week, CAST(dayofyear(invoice_date) AS INT) AS day_of_year,
  CAST(invoice_date - CAST(dayofweek(invoice_date) AS INT) AS DATE) AS week_start_date,
  CAST(invoice_date - CAST(dayofweek(invoice_date) AS INT) + 6 AS DATE) AS week_end_date,
  CAST(ceil(dayofyear(invoice_date) / 7) AS INT) AS week_of_year,
  CAST(date_trunc('week', invoice_date) AS DATE) AS iso_week_start_date,
  CAST(weekofyear(invoice_date) AS INT) AS iso_week_of_year,
  CAST(month(invoice_date) AS INT) AS month_number, CAST(quarter(invoice_date) AS INT) AS quarter,
  strftime(invoice_date, '%a') AS day_name, strftime(invoice_date, '%b') AS month_name
FROM stg_sales WHERE invoice_date IS NOT NULL
"""


def localize_ticket_times(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket entry times (UTC wall time) in dealer local time, epoch seconds and nearest day."""
    raw = read_raw(spark, folder, "after_sales_raw")
    created = F.col("created_at")
    typed = raw.select("service_ticket", parse_timestamp(created).alias("created_at")).where(
        F.col("created_at").isNotNull()
    )
    local = cal.localize("created_at", "UTC", DEALER_TIME_ZONE)
    return typed.select(
        "service_ticket",
        "created_at",
        local.alias("created_local"),
        cal.epoch_seconds_utc("created_at").alias("epoch_seconds"),
        cal.round_to_day(local).alias("nearest_day"),
    )


LOCALIZE_TICKET_TIMES_SQL = f"""
WITH t AS (SELECT service_ticket, {ts_sql('created_at')} AS created_at FROM after_sales_raw)
SELECT service_ticket, created_at, created_at + INTERVAL 7 HOUR AS created_local,
  CAST(floor(epoch(created_at)) AS BIGINT) AS epoch_seconds,
  CAST(created_at + INTERVAL 19 HOUR AS DATE) AS nearest_day
FROM t WHERE created_at IS NOT NULL
"""


def select_last_month_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickets serviced in the calendar month before as_of, labelled with that month."""
    as_of = F.lit(LAST_MONTH_AS_OF)
    month_start = F.trunc(F.add_months(as_of, -1), "month")
    month_end = F.last_day(month_start)
    d = F.col("service_date")
    return (
        _tickets(spark, folder)
        .where((d >= month_start) & (d <= month_end))
        .select("service_ticket", "service_date", month_start.alias("month_start"),
                F.date_format(month_start, "MMM").alias("month_name"))
    )


SELECT_LAST_MONTH_TICKETS_SQL = SILVER_CTES_SQL + """
SELECT service_ticket, service_date, DATE '2026-06-01' AS month_start, 'Jun' AS month_name
FROM stg_after_sales WHERE service_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
"""


def sales_record_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every dated silver sale before as_of, in month boundaries crossed and in days."""
    as_of = F.lit(RECORD_AGE_AS_OF)
    return (
        _sales(spark, folder)
        .where(F.col("invoice_date").isNotNull())
        .select(
            "vin",
            "invoice_date",
            cal.months_between_boundaries(as_of, "invoice_date").alias("months_since"),
            F.datediff(as_of, "invoice_date").alias("days_since"),
        )
    )


SALES_RECORD_AGE_SQL = f"""
WITH stg_sales AS ({STG_SALES_SQL})
SELECT vin, invoice_date,
  CAST((2026 * 12 + 7) - (year(invoice_date) * 12 + month(invoice_date)) AS INT) AS months_since,
  CAST(DATE '2026-07-01' - invoice_date AS INT) AS days_since
FROM stg_sales WHERE invoice_date IS NOT NULL
"""


def sales_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose mart revenue differs from the silver sales revenue."""
    sales = _sales(spark, folder)
    mart = gold.dm_sales_by_model(sales, DEFAULT_LOADED_AT)
    facts = sales.where(F.col("price").isNotNull() & F.col("invoice_date").isNotNull()).withColumn(
        "periode", F.date_format("invoice_date", "yyyy-MM")
    )
    out = C.equal_expression(mart, F.sum("total"), facts, F.sum("price"), by=["periode"])
    return out.select("periode", "left_value", "right_value", "abs_diff", "rel_diff")


SALES_MART_RECONCILIATION_SQL = f"""
WITH stg_sales AS ({STG_SALES_SQL}),
mart AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, sum(price) AS total FROM stg_sales
  WHERE price IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1),
facts AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, sum(price) AS total FROM stg_sales
  WHERE price IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1)
SELECT coalesce(m.periode, f.periode) AS periode, CAST(coalesce(m.total, 0) AS BIGINT) AS left_value,
  CAST(coalesce(f.total, 0) AS BIGINT) AS right_value,
  CAST(abs(coalesce(m.total, 0) - coalesce(f.total, 0)) AS BIGINT) AS abs_diff,
  CASE WHEN coalesce(m.total, 0) > 0 THEN abs(coalesce(m.total, 0) - coalesce(f.total, 0)) / coalesce(m.total, 0) END AS rel_diff
FROM mart m FULL OUTER JOIN facts f ON m.periode = f.periode
WHERE coalesce(m.total, 0) <> coalesce(f.total, 0)
"""


def service_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Recent days whose ticket volume breaks from the trailing trend (log differences, 3 sigma)."""
    tickets = _tickets(spark, folder).where(F.col("service_date").isNotNull())
    out = C.expect_column_values_to_be_within_n_moving_stdevs(
        tickets, None, "service_date", period="day", lookback_periods=1, trend_periods=7,
        test_periods=14, sigma_threshold=3, as_of=SERVICE_ANOMALY_AS_OF, metric=F.count(F.lit(1)),
    )
    return out.select(
        F.col("metric_period").cast("date").alias("service_date"),
        F.col("metric").alias("ticket_count"),
        "metric_value",
        "score",
    )


SERVICE_VOLUME_ANOMALIES_SQL = SILVER_CTES_SQL + """,
daily AS (SELECT service_date, count(*) AS ticket_count FROM stg_after_sales WHERE service_date IS NOT NULL GROUP BY 1),
f AS (SELECT *, CASE WHEN ticket_count > 0 THEN ln(ticket_count) ELSE 0 END AS fx FROM daily),
v AS (SELECT *, fx - coalesce(lag(fx) OVER (ORDER BY service_date), 0) AS metric_value FROM f),
s AS (SELECT *, avg(metric_value) OVER w AS m, stddev_samp(metric_value) OVER w AS sd FROM v
  WINDOW w AS (ORDER BY service_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT service_date, ticket_count, metric_value, CASE WHEN sd <> 0 THEN (metric_value - m) / sd END AS score
FROM s WHERE service_date >= DATE '2026-07-18' AND service_date < DATE '2026-08-01'
  AND sd <> 0 AND abs((metric_value - m) / sd) > 3
"""


def _week_start_sql(d: str) -> str:
    return f"CAST({d} - CAST(dayofweek({d}) AS INT) AS DATE)"


def _iso_week_start_sql(d: str) -> str:
    return f"CAST({d} - CAST(isodow({d}) - 1 AS INT) AS DATE)"


DATE_DIMENSION_SQL = SILVER_CTES_SQL + f""",
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT {date_sql('invoice_date')} AS d FROM sales_raw
  UNION ALL SELECT {date_sql('service_date')} FROM after_sales_raw)
  WHERE d BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM span),
b AS (SELECT date_day, CAST(date_day - INTERVAL 1 YEAR AS DATE) AS py, CAST(date_day - 364 AS DATE) AS pyoy FROM days)
SELECT date_day, CAST(date_day - 1 AS DATE) AS prior_date_day, CAST(date_day + 1 AS DATE) AS next_date_day,
  py AS prior_year_date_day, pyoy AS prior_year_over_year_date_day,
  dayofweek(date_day) + 1 AS day_of_week, isodow(date_day) AS day_of_week_iso,
  strftime(date_day, '%A') AS day_of_week_name, strftime(date_day, '%a') AS day_of_week_name_short,
  dayofmonth(date_day) AS day_of_month, dayofyear(date_day) AS day_of_year,
  {_week_start_sql('date_day')} AS week_start_date, CAST({_week_start_sql('date_day')} + 6 AS DATE) AS week_end_date,
  {_week_start_sql('pyoy')} AS prior_year_week_start_date, CAST({_week_start_sql('pyoy')} + 6 AS DATE) AS prior_year_week_end_date,
  CAST(ceil(dayofyear(date_day) / 7) AS INT) AS week_of_year,
  {_iso_week_start_sql('date_day')} AS iso_week_start_date, CAST({_iso_week_start_sql('date_day')} + 6 AS DATE) AS iso_week_end_date,
  {_iso_week_start_sql('pyoy')} AS prior_year_iso_week_start_date,
  CAST({_iso_week_start_sql('pyoy')} + 6 AS DATE) AS prior_year_iso_week_end_date,
  weekofyear(date_day) AS iso_week_of_year,
  CAST(ceil(dayofyear(pyoy) / 7) AS INT) AS prior_year_week_of_year, weekofyear(pyoy) AS prior_year_iso_week_of_year,
  month(date_day) AS month_of_year, strftime(date_day, '%B') AS month_name, strftime(date_day, '%b') AS month_name_short,
  CAST(date_trunc('month', date_day) AS DATE) AS month_start_date, last_day(date_day) AS month_end_date,
  CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date, last_day(py) AS prior_year_month_end_date,
  quarter(date_day) AS quarter_of_year, CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
  CAST(date_trunc('quarter', date_day) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
  year(date_day) AS year_number, CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
  make_date(year(date_day), 12, 31) AS year_end_date
FROM b
"""


# Fiscal calendar as in the retail-calendar definition: rank the weeks starting in
# the closing month by the distance of their last day to the month's last day.
FISCAL_YEAR_DATES_SQL = SILVER_CTES_SQL + f""",
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT {date_sql('invoice_date')} AS d FROM sales_raw
  UNION ALL SELECT {date_sql('service_date')} FROM after_sales_raw)
  WHERE d BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'),
dd AS (SELECT date_day, year(date_day) AS y, month(date_day) AS m, dayofweek(date_day) + 1 AS dow,
  last_day(date_day) AS me
  FROM (SELECT CAST(unnest(generate_series(lo - 430, hi + 430, INTERVAL 1 DAY)) AS DATE) AS date_day FROM span)),
year_month_end AS (SELECT DISTINCT y - 1 AS fy, me FROM dd WHERE m = 1),
weeks AS (SELECT y, m, date_day AS ws, CAST(date_day + 6 AS DATE) AS we FROM dd WHERE dow = 1),
year_week_ends AS (SELECT DISTINCT y - 1 AS fy, we FROM weeks WHERE m = 1),
closest AS (SELECT w.fy, w.we, rank() OVER (PARTITION BY w.fy ORDER BY abs(date_diff('day', w.we, e.me))) AS r
  FROM year_week_ends w JOIN year_month_end e ON w.fy = e.fy),
ranges AS (SELECT fy, CAST(lag(we) OVER (ORDER BY we) + 1 AS DATE) AS fs, we AS fe FROM closest WHERE r = 1),
fiscal AS (
  SELECT d.date_day, r.fy AS fiscal_year_number, r.fs AS fiscal_year_start_date, r.fe AS fiscal_year_end_date,
    w.ws AS week_start_date, w.we AS week_end_date,
    dense_rank() OVER (PARTITION BY r.fy ORDER BY w.ws) AS fiscal_week_of_year
  FROM dd d JOIN ranges r ON d.date_day BETWEEN r.fs AND r.fe
  JOIN weeks w ON d.date_day BETWEEN w.ws AND w.we
  WHERE r.fs IS NOT NULL)
"""

FISCAL_PERIODS_SQL = FISCAL_YEAR_DATES_SQL + """,
w13 AS (SELECT *, (fiscal_week_of_year - 1) % 13 AS w13_number,
  CAST(least(floor((fiscal_week_of_year - 1) / 13.0), 3) AS INT) AS quarter_number FROM fiscal),
periods AS (SELECT *, CASE WHEN fiscal_week_of_year = 53 THEN 3 WHEN w13_number BETWEEN 0 AND 3 THEN 1
  WHEN w13_number BETWEEN 4 AND 8 THEN 2 ELSE 3 END AS period_of_quarter FROM w13),
numbered AS (SELECT *, quarter_number * 3 + period_of_quarter AS fiscal_period_number FROM periods)
SELECT date_day, fiscal_year_number, week_start_date, week_end_date, fiscal_week_of_year,
  dense_rank() OVER (PARTITION BY fiscal_period_number ORDER BY fiscal_week_of_year) AS fiscal_week_of_period,
  fiscal_period_number, quarter_number + 1 AS fiscal_quarter_number, period_of_quarter AS fiscal_period_of_quarter
FROM numbered QUALIFY date_day BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)
"""

FISCAL_YEAR_DATES_SQL = FISCAL_YEAR_DATES_SQL + """
SELECT * FROM fiscal WHERE date_day BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)
"""

SALES_BY_FISCAL_PERIOD_SQL = f"""
WITH fp AS ({FISCAL_PERIODS_SQL}), s AS ({STG_SALES_SQL})
SELECT fp.fiscal_year_number, fp.fiscal_quarter_number, fp.fiscal_period_number,
  CASE WHEN s.price < 250000000 THEN 'LOW' WHEN s.price <= 400000000 THEN 'MEDIUM' ELSE 'HIGH' END AS class,
  s.model, count(*) AS unit_terjual, CAST(sum(s.price) AS BIGINT) AS total
FROM s LEFT JOIN fp ON s.invoice_date = fp.date_day
WHERE s.price IS NOT NULL AND s.invoice_date IS NOT NULL
GROUP BY ALL
"""


def check_mart_units_match_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose mart units differ from the silver sales with price and date in that month."""
    sales = _sales(spark, folder)
    mart = gold.dm_sales_by_model(sales, DEFAULT_LOADED_AT)
    facts = sales.where(F.col("price").isNotNull() & F.col("invoice_date").isNotNull()).withColumn(
        "periode", F.date_format("invoice_date", "yyyy-MM")
    )
    out = C.equal_expression(mart, F.sum("unit_terjual"), facts, F.count(F.lit(1)), by=["periode"])
    return out.select("periode", F.col("left_value").alias("mart_units"), F.col("right_value").alias("silver_rows"))


CHECK_MART_UNITS_MATCH_SILVER_SQL = f"""
WITH mart AS ({gold.dm_sales_by_model_sql(STG_SALES_SQL)}),
s AS ({STG_SALES_SQL}),
l AS (SELECT periode, sum(unit_terjual) AS v FROM mart GROUP BY 1),
r AS (SELECT strftime(invoice_date, '%Y-%m') AS periode, count(*) AS v FROM s
  WHERE price IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1)
SELECT coalesce(l.periode, r.periode) AS periode, CAST(coalesce(l.v, 0) AS BIGINT) AS mart_units,
  CAST(coalesce(r.v, 0) AS BIGINT) AS silver_rows
FROM l FULL OUTER JOIN r ON l.periode = r.periode WHERE coalesce(l.v, 0) <> coalesce(r.v, 0)
"""
