"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from lumbung.plans import (
    address_history, calendar_jobs, check_jobs, issue_log, orphan_vins, restatements, retention, warehouse_jobs,
)

CASES = {
    "extract_raw_tables": (warehouse_jobs.extract_raw_tables, warehouse_jobs.EXTRACT_RAW_TABLES_SQL),
    "sales_mart_reconciliation": (calendar_jobs.sales_mart_reconciliation, calendar_jobs.SALES_MART_RECONCILIATION_SQL),
    "service_volume_anomalies": (calendar_jobs.service_volume_anomalies, calendar_jobs.SERVICE_VOLUME_ANOMALIES_SQL),
    "sales_calendar_attributes": (calendar_jobs.sales_calendar_attributes, calendar_jobs.SALES_CALENDAR_ATTRIBUTES_SQL),
    "localize_ticket_times": (calendar_jobs.localize_ticket_times, calendar_jobs.LOCALIZE_TICKET_TIMES_SQL),
    "select_last_month_tickets": (calendar_jobs.select_last_month_tickets, calendar_jobs.SELECT_LAST_MONTH_TICKETS_SQL),
    "sales_record_age": (calendar_jobs.sales_record_age, calendar_jobs.SALES_RECORD_AGE_SQL),
    "date_dimension": (calendar_jobs.date_dimension, calendar_jobs.DATE_DIMENSION_SQL),
    "fiscal_year_dates": (calendar_jobs.fiscal_year_dates, calendar_jobs.FISCAL_YEAR_DATES_SQL),
    "fiscal_periods": (calendar_jobs.fiscal_periods, calendar_jobs.FISCAL_PERIODS_SQL),
    "sales_by_fiscal_period": (calendar_jobs.sales_by_fiscal_period, calendar_jobs.SALES_BY_FISCAL_PERIOD_SQL),
    "check_mart_units_match_silver": (
        calendar_jobs.check_mart_units_match_silver, calendar_jobs.CHECK_MART_UNITS_MATCH_SILVER_SQL),
    "gated_warehouse_load": (warehouse_jobs.gated_warehouse_load, warehouse_jobs.GATED_WAREHOUSE_LOAD_SQL),
}
CASES["customer_value_summary"] = (warehouse_jobs.customer_value_summary, warehouse_jobs.CUSTOMER_VALUE_SUMMARY_SQL)
CASES["service_retention_cohorts"] = (retention.service_retention_cohorts, retention.SERVICE_RETENTION_COHORTS_SQL)
CASES["service_interval_by_model"] = (
    warehouse_jobs.service_interval_by_model, warehouse_jobs.SERVICE_INTERVAL_BY_MODEL_SQL)
CASES["monthly_service_summary"] = (warehouse_jobs.monthly_service_summary, warehouse_jobs.MONTHLY_SERVICE_SUMMARY_SQL)
CASES["services_with_address_of_day"] = (
    address_history.services_with_address_of_day, address_history.SERVICES_WITH_ADDRESS_OF_DAY_SQL)
CASES["restate_monthly_sales"] = (restatements.restate_monthly_sales, restatements.RESTATE_MONTHLY_SALES_SQL)
CASES["resolve_orphan_tickets"] = (orphan_vins.resolve_orphan_tickets, orphan_vins.RESOLVE_ORPHAN_TICKETS_SQL)
CASES["track_quality_issues"] = (issue_log.track_quality_issues, issue_log.TRACK_QUALITY_ISSUES_SQL)
for _job in ("build_stg_customers", "build_stg_sales", "build_stg_after_sales", "build_stg_customer_addresses",
             "build_dm_sales_by_model", "build_dm_customer_service", "bronze_quality_report",
             "silver_quality_report", "gold_quality_report", "late_safe_sales_load", "refresh_sales_mart_periods", "refresh_customer_service_mart",
             "incremental_sales_load", "incremental_tickets_load", "insert_new_sales", "upsert_with_new_columns",
             "load_with_schema_contract"):
    CASES[_job] = (getattr(warehouse_jobs, _job), getattr(warehouse_jobs, _job.upper() + "_SQL"))
for _name in dir(check_jobs):
    if _name.startswith("check_") and _name.upper() + "_SQL" in dir(check_jobs):
        CASES[_name] = (getattr(check_jobs, _name), getattr(check_jobs, _name.upper() + "_SQL"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    problem = diff(got, want)
    assert not problem, problem
