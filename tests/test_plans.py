"""The physical plans keep the properties the jobs rely on at scale."""

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.plans import check_jobs, silver
from lumbung.sources.tables import read_raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(silver.stg_sales(read_raw(spark, sf001, "sales_raw"), DEFAULT_LOADED_AT))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert "PushedFilters: [IsNotNull(vin)]" in plan


def test_row_checks_read_only_their_columns(spark, sf001):
    plan = plan_of(check_jobs.check_ticket_vin_not_null(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "EqualTo(service_type,PM)" in scan and "IsNull(vin)" in scan
    assert "model" not in scan.split("PushedFilters")[0]
    assert "Exchange" not in plan


def test_mart_check_prunes_the_orphan_join(spark, sf001):
    plan = plan_of(check_jobs.check_monthly_customer_count(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) == 1 and "after_sales_raw.parquet" in scans[0]
