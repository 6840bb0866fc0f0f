"""Layer quality suites: declared checks, one report row per check.

A check counts failures on one column of one table:

  not_null         rows where the column is NULL
  unique           distinct non-NULL values that occur more than once
  accepted_values  distinct non-NULL values outside the list (exact comparison)
  between          rows outside inclusive bounds (NULL passes)
  length           rows whose length in characters is outside inclusive bounds
  regex            rows that do not match the pattern (NULL passes)

All checks of a table share one read and one grouped aggregate, whose map-side
partial step leaves a row for each distinct value of a `unique` column and each
kind of failure before the shuffle. The report is a small DataFrame; only a gate
collects it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]
# Checks that count distinct values; the others count rows.
VALUE_CHECKS = ("unique", "accepted_values")


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    values: tuple = ()
    min_value: object = None
    max_value: object = None
    pattern: str | None = None
    severity: str = "error"  # "error" fails the layer, "warn" only reports
    warn_if: str = "!= 0"  # condition on the failure count that makes a warning
    error_if: str = "!= 0"  # condition on the failure count that makes an error


def not_null(table: str, *columns: str) -> list[Check]:
    """One not-NULL check per column."""
    return [Check(table, c, "not_null") for c in columns]


def unique(table: str, column: str) -> Check:
    """Distinct non-NULL values must occur once."""
    return Check(table, column, "unique")


def accepted_values(table: str, column: str, values: Sequence) -> Check:
    """Distinct non-NULL values must be in the list."""
    return Check(table, column, "accepted_values", values=tuple(values))


def between(table: str, column: str, min_value=None, max_value=None, severity: str = "error") -> Check:
    """Non-NULL values must lie within the inclusive bounds."""
    return Check(table, column, "between", min_value=min_value, max_value=max_value, severity=severity)


def length_between(table: str, column: str, min_value=None, max_value=None) -> Check:
    """Non-NULL lengths in characters must lie within the inclusive bounds."""
    return Check(table, column, "length", min_value=min_value, max_value=max_value)


def regex(table: str, column: str, pattern: str) -> Check:
    """Non-NULL values must match the pattern."""
    return Check(table, column, "regex", pattern=pattern)


def _outside(value: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (value < F.lit(lo))
    if hi is not None:
        cond = cond | (value > F.lit(hi))
    return value.isNotNull() & cond


def _row_failure(check: Check) -> Column:
    c = F.col(check.column)
    if check.name == "not_null":
        return c.isNull()
    if check.name == "between":
        return _outside(c, check.min_value, check.max_value)
    if check.name == "length":
        return _outside(F.char_length(c), check.min_value, check.max_value)
    if check.name == "regex":
        return c.isNotNull() & ~c.rlike(check.pattern)
    if check.name == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    raise ValueError(f"not a row-level check: {check.name}")


def broken_checks(checks: Sequence[Check]) -> Column:
    """The row-level checks that a row breaks, as sorted `column check` texts."""
    named = [F.when(_row_failure(c), F.lit(f"{c.column} {c.name}")) for c in checks]
    return F.array_sort(F.array_compact(F.array(*named)))


def _status(check: Check, failures: str) -> Column:
    """`fail` when a check of error severity meets `error_if`, `warn` when it meets `warn_if`, else `pass`."""
    def meets(condition: str) -> Column:
        return F.expr(f"`{failures}` {condition}")

    if check.severity == "error":
        return F.when(meets(check.error_if), "fail").when(meets(check.warn_if), "warn").otherwise("pass")
    return F.when(meets(check.warn_if), "warn").otherwise("pass")


def _finds(check: Check) -> Column:
    """Rows that count for the check: failing ones, or any value of a column that must be unique."""
    return F.col(check.column).isNotNull() if check.name == "unique" else _row_failure(check)


def _findings(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """How many rows (`_n`) each check finds, by its place in `checks` (`_check`) and, for value checks, by value.

    There is a column for each type of value, so that values are compared as they are.
    """
    types = {c.column: df.select(c.column).schema[0].dataType for c in checks if c.name in VALUE_CHECKS}
    fields = {kind: f"_v{i}" for i, kind in enumerate(types.values())}

    def found(place: int, check: Check) -> Column:
        own = types[check.column] if check.name in VALUE_CHECKS else None
        values = [(F.col(check.column) if kind == own else F.lit(None).cast(kind)).alias(name) for kind, name in fields.items()]
        return F.when(_finds(check), F.struct(F.lit(place).alias("_check"), *values))

    keys = [found(i, c) for i, c in enumerate(checks) if c.name == "unique"]
    others = [found(i, c) for i, c in enumerate(checks) if c.name != "unique"]
    # Most rows fail nothing, so they only hand on the values that must be unique.
    failing = reduce(Column.__or__, [_finds(c) for c in checks if c.name != "unique"], F.lit(False))
    sound = F.array(*keys) if keys else F.lit(None)
    each = df.select(F.explode(F.when(failing, F.array(*keys, *others)).otherwise(sound)).alias("_found"))
    rows = each.where(F.col("_found").isNotNull()).select("_found.*")
    return rows.groupBy("_check", *fields.values()).agg(F.count(F.lit(1)).alias("_n"))


def check_failures(spark: SparkSession, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of the checks on one table: `table_name, column_name, check_name, failures, status`.

    The table is read once for all of its checks.
    """
    checks = sorted(checks, key=lambda c: c.name in VALUE_CHECKS)

    def failures(place: int, check: Check) -> Column:
        own = F.col("_check") == place
        if check.name == "unique":
            return F.count_if(own & (F.col("_n") > 1))
        if check.name == "accepted_values":
            return F.count_if(own)
        return F.coalesce(F.sum(F.when(own, F.col("_n"))), F.lit(0))

    counts = _findings(df, checks).agg(*[failures(i, c).alias(f"_f{i}") for i, c in enumerate(checks)])
    report = [
        F.struct(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.name).alias("check_name"),
            F.col(f"_f{i}").cast("bigint").alias("failures"),
            _status(c, f"_f{i}").alias("status"),
        )
        for i, c in enumerate(checks)
    ]
    return counts.select(F.explode(F.array(*report)).alias("_r")).select("_r.*")


def quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """One row per check: `table_name, column_name, check_name, failures, status`.

    By default status is `pass` when nothing fails, otherwise `warn` for warn-only
    checks and `fail` for the rest; a check's `warn_if` and `error_if` conditions
    on the failure count (such as `> 10`) change where those lines fall.
    """
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = [check_failures(spark, tables[t], cs) for t, cs in by_table.items()]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# The warehouse's suites.
# ---------------------------------------------------------------------------

SERVICE_TYPES = ("BP", "PM", "GR")
# The dealer's model catalogue.
MODELS = ("KARSA", "LINTANG", "BAYU", "SEMBRANI", "TIRTA", "GARDA MAX")

BRONZE_CHECKS: list[Check] = [
    *not_null("customers_raw", "id", "name"),
    *not_null("sales_raw", "vin", "price", "customer_id"),
    *not_null("after_sales_raw", "service_ticket", "service_type"),
    *not_null("customer_addresses_raw", "id", "customer_id", "city"),
    unique("customers_raw", "id"),
    unique("after_sales_raw", "service_ticket"),
    unique("customer_addresses_raw", "id"),
    accepted_values("after_sales_raw", "service_type", SERVICE_TYPES),
]

SILVER_CHECKS: list[Check] = [
    *not_null("stg_customers", "id", "name", "is_company", "created_at"),
    *not_null("stg_sales", "vin", "customer_id", "model", "invoice_date", "price"),
    *not_null(
        "stg_after_sales", "service_ticket", "vin", "service_date", "service_type", "is_orphan_vin"
    ),
    *not_null("stg_customer_addresses", "customer_id", "city", "province", "address"),
    unique("stg_customers", "id"),
    unique("stg_sales", "vin"),
    unique("stg_after_sales", "service_ticket"),
    unique("stg_customer_addresses", "customer_id"),
    accepted_values("stg_customers", "is_company", (0, 1)),
    accepted_values("stg_after_sales", "is_orphan_vin", (0, 1)),
    accepted_values("stg_after_sales", "service_type", SERVICE_TYPES),
    accepted_values("stg_sales", "model", MODELS),
    # Birth dates: the 1900-01-01 fallback and future dates only warn.
    between("stg_customers", "dob", _dt.date(1900, 1, 2), _dt.date(2025, 12, 31), severity="warn"),
    between("stg_sales", "price", 1, 5_000_000_000),
    length_between("stg_customer_addresses", "city", 2, 100),
]

GOLD_CHECKS: list[Check] = [
    *not_null("dm_sales_by_model", "periode", "class", "model", "unit_terjual", "total"),
    *not_null(
        "dm_customer_service", "customer_id", "periode", "customer_name", "count_service", "priority"
    ),
    regex("dm_sales_by_model", "periode", r"^[0-9]{4}-[0-9]{2}$"),
    accepted_values("dm_sales_by_model", "class", ("LOW", "MEDIUM", "HIGH")),
    accepted_values("dm_customer_service", "priority", ("HIGH", "MED", "LOW")),
    between("dm_sales_by_model", "unit_terjual", 1, None),
    between("dm_sales_by_model", "total", 1, None),
    between("dm_customer_service", "periode", 2000, 2100),
    between("dm_customer_service", "count_service", 1, None),
]


def bronze_quality(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 14 checks of the landed raw tables."""
    return quality_report(spark, tables, BRONZE_CHECKS)


def silver_quality(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 29 checks of the silver tables."""
    return quality_report(spark, tables, SILVER_CHECKS)


def gold_quality(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 17 checks of the marts."""
    return quality_report(spark, tables, GOLD_CHECKS)


@dataclass
class Verdict:
    """What a gate saw in a collected report."""

    rows: list = field(default_factory=list)

    @property
    def failed(self) -> list[str]:
        return [f"{r.table_name}.{r.column_name}:{r.check_name}" for r in self.rows if r.status == "fail"]

    @property
    def warned(self) -> list[str]:
        return [f"{r.table_name}.{r.column_name}:{r.check_name}" for r in self.rows if r.status == "warn"]


def report_sql(checks: Sequence[Check], tables: Mapping[str, str]) -> str:
    """Reference SQL (DuckDB) of a suite; `tables` maps each table name to a query."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in tables.items())
    selects = []
    for c in checks:
        if c.name == "not_null":
            fail = f"(SELECT count(*) FROM {c.table} WHERE {c.column} IS NULL)"
        elif c.name == "unique":
            fail = (
                f"(SELECT count(*) FROM (SELECT {c.column} FROM {c.table} WHERE {c.column} IS NOT NULL "
                f"GROUP BY 1 HAVING count(*) > 1))"
            )
        elif c.name == "accepted_values":
            vals = ", ".join(repr(v) if isinstance(v, str) else str(v) for v in c.values)
            fail = (
                f"(SELECT count(DISTINCT {c.column}) FROM {c.table} WHERE {c.column} IS NOT NULL "
                f"AND {c.column} NOT IN ({vals}))"
            )
        else:
            value = f"length({c.column})" if c.name == "length" else c.column
            if c.name == "regex":
                cond = f"NOT regexp_matches({c.column}, '{c.pattern}')"
            else:
                conds = []
                lit = (lambda v: f"DATE '{v}'") if isinstance(c.min_value or c.max_value, _dt.date) else str
                if c.min_value is not None:
                    conds.append(f"{value} < {lit(c.min_value)}")
                if c.max_value is not None:
                    conds.append(f"{value} > {lit(c.max_value)}")
                cond = " OR ".join(conds)
            fail = f"(SELECT count(*) FROM {c.table} WHERE {c.column} IS NOT NULL AND ({cond}))"
        if c.severity == "error":
            status = (
                f"CASE WHEN {fail} {c.error_if} THEN 'fail' WHEN {fail} {c.warn_if} THEN 'warn' ELSE 'pass' END"
            )
        else:
            status = f"CASE WHEN {fail} {c.warn_if} THEN 'warn' ELSE 'pass' END"
        selects.append(
            f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.name}' AS check_name, "
            f"CAST({fail} AS BIGINT) AS failures, {status} AS status"
        )
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(selects)


def report_totals(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals of a report: checks run, passed, warned and failed (per `by` columns, such as layer)."""
    grouped = report.groupBy(*by) if by else report.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.sum("failures").alias("failing_rows"),
    )
