"""Data checks as DataFrame -> violations DataFrame.

Every check takes the table first and returns its violating rows (row checks) or
violating groups with their metric (aggregate checks). An empty result passes.
Shared conventions:

  where   an optional row filter (Column or SQL text) applied first
  by      optional grouping columns for aggregate checks; a group exists only if it
          has rows, and a NULL metric passes
  bounds  `min_value`, `max_value` inclusive unless `strictly`; either may be None

Row checks are narrow (filter/project, no shuffle). Aggregate checks are one
`groupBy().agg()` with a map-side partial step. Set checks reduce the data to its
distinct values before comparing with the (small, literal) set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.literals import ntz
from lumbung.operators.quantiles import exact_quantile
from lumbung.operators.sequence import ordered_lag


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _filter(df: DataFrame, where: str | Column | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def _bounds_violation(value: Column, min_value, max_value, strictly: bool = False) -> Column:
    """True when a non-NULL value is outside the bounds; NULL value passes."""
    if min_value is None and max_value is None:
        raise ValueError("at least one of min_value and max_value is required")
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & (value > F.lit(min_value) if strictly else value >= F.lit(min_value))
    if max_value is not None:
        ok = ok & (value < F.lit(max_value) if strictly else value <= F.lit(max_value))
    return F.coalesce(~ok, F.lit(False))


# ---------------------------------------------------------------------------
# General
# ---------------------------------------------------------------------------

def expression_is_true(
    df: DataFrame,
    expression: Column | str,
    by: Sequence[str] | None = None,
    aggregates: dict[str, Column] | None = None,
    where: str | Column | None = None,
    test_condition: str = "= true",
) -> DataFrame:
    """Rows (or groups, when `aggregates` are given) where `expression` is false; NULL passes.

    A SQL text expression is tested as `(expression) test_condition`. With
    `aggregates`, the table is first reduced by `by` to those named metrics and
    `expression` is evaluated on the aggregated rows.
    """
    if isinstance(expression, str):
        expression = F.expr(f"({expression}) {test_condition}")
    df = _filter(df, where)
    if aggregates:
        grouped = df.groupBy(*(by or [])) if by else df.groupBy()
        df = grouped.agg(*[a.alias(n) for n, a in aggregates.items()])
    return df.where(F.coalesce(~expression, F.lit(False)))


def expression_between(
    df: DataFrame,
    expression: Column,
    min_value=None,
    max_value=None,
    strictly: bool = False,
    by: Sequence[str] | None = None,
    name: str = "expression",
    where: str | Column | None = None,
) -> DataFrame:
    """Rows, or groups when `by` is given (then `expression` must aggregate), outside the bounds."""
    df = _filter(df, where)
    if by is not None:
        df = df.groupBy(*by).agg(expression.alias(name)) if by else df.agg(expression.alias(name))
        value = F.col(name)
    else:
        df = df.withColumn(name, expression)
        value = F.col(name)
    return df.where(_bounds_violation(value, min_value, max_value, strictly))


# ---------------------------------------------------------------------------
# Column values
# ---------------------------------------------------------------------------

def expect_column_values_to_be_null(df, column, where=None) -> DataFrame:
    """Rows where the column is not NULL."""
    return _filter(df, where).where(_col(column).isNotNull())


def expect_column_values_to_not_be_null(df, column, where=None) -> DataFrame:
    """Rows where the column is NULL."""
    return _filter(df, where).where(_col(column).isNull())


def expect_column_values_to_be_unique(df, column, where=None) -> DataFrame:
    """Repeated non-NULL values with `n_records`."""
    return expect_compound_columns_to_be_unique(df, [column], "any_value_is_missing", where)


def expect_column_values_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    where=None,
):
    """Rows whose value is outside the bounds; NULL passes."""
    return _filter(df, where).where(_bounds_violation(_col(column), min_value, max_value, strictly))


def expect_column_values_to_be_in_set(df, column, value_set: Sequence, where=None) -> DataFrame:
    """Every row outside the set; NULL fails."""
    c = _col(column)
    return _filter(df, where).where(c.isNull() | ~c.isin(*value_set))


def expect_column_values_to_not_be_in_set(df, column, value_set: Sequence, where=None) -> DataFrame:
    """Rows inside the set, once each however often the set lists a value; NULL passes."""
    return _filter(df, where).where(F.coalesce(_col(column).isin(*dict.fromkeys(value_set)), F.lit(False)))


def _monotonic(df, column, sort_column, strictly, by, where, step, direction: int) -> DataFrame:
    df = _filter(df, where)
    sort_cols = [sort_column] if isinstance(sort_column, (str, Column)) else list(sort_column)
    out = ordered_lag(df, _col(column), sort_cols, by or [], "previous_value")
    value, prev = _col(column), F.col("previous_value")
    if step is not None:
        gain = (value - prev) if direction > 0 else (prev - value)
        bad = gain != F.lit(step)
    elif direction > 0:
        bad = value <= prev if strictly else value < prev
    else:
        bad = value >= prev if strictly else value > prev
    return out.where(F.coalesce(bad, F.lit(False)))


def expect_column_values_to_be_increasing(
    df, column, sort_column=None, strictly=True, by=None, where=None, step=None
) -> DataFrame:
    """Rows not above their predecessor in `sort_column` order (per `by` group).

    The output keeps the row and adds `previous_value`. The first row of a group,
    and a row whose predecessor is NULL, pass. The predecessor comes from
    `ordered_lag`, so neither a huge group nor an ungrouped table lands in one task.
    """
    return _monotonic(df, column, sort_column or column, strictly, by, where, step, +1)


def expect_column_values_to_be_decreasing(
    df, column, sort_column=None, strictly=True, by=None, where=None, step=None
) -> DataFrame:
    """Mirror of `expect_column_values_to_be_increasing`."""
    return _monotonic(df, column, sort_column or column, strictly, by, where, step, -1)


def expect_column_values_to_have_consistent_casing(
    df, column, display_inconsistent_columns: bool = True
) -> DataFrame:
    """Distinct values whose lower-cased form is shared with another distinct value.

    Lists `value, value_lower` (as the column's name and `<name>_lower`) when
    `display_inconsistent_columns`, else one summary row with the count.
    """
    name = column if isinstance(column, str) else "value"
    distinct = df.select(_col(column).alias(name)).distinct()
    lowered = distinct.withColumn(f"{name}_lower", F.lower(F.col(name)))
    clashes = lowered.groupBy(f"{name}_lower").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    inconsistent = lowered.join(clashes.select(f"{name}_lower"), f"{name}_lower", "left_semi")
    if display_inconsistent_columns:
        return inconsistent.select(name, f"{name}_lower")
    return inconsistent.agg(F.count(F.lit(1)).alias("inconsistent_values")).where("inconsistent_values > 0")


# ---------------------------------------------------------------------------
# Strings
# ---------------------------------------------------------------------------

def expect_column_value_lengths_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    where=None,
):
    """Rows whose length in characters is outside the bounds; NULL passes."""
    return _filter(df, where).where(
        _bounds_violation(F.char_length(_col(column)), min_value, max_value, strictly)
    )


def expect_column_value_lengths_to_equal(df, column, value: int, where=None) -> DataFrame:
    """Rows whose length in characters differs from `value`; NULL passes."""
    return _filter(df, where).where(F.coalesce(F.char_length(_col(column)) != value, F.lit(False)))


def _flags(pattern: str, flags: str) -> str:
    return f"(?{flags}){pattern}" if flags else pattern


def expect_column_values_to_match_regex(df, column, regex: str, where=None, flags: str = ""):
    """Rows where the pattern matches nowhere in the value; NULL passes."""
    return _filter(df, where).where(~_col(column).rlike(_flags(regex, flags)))


def expect_column_values_to_not_match_regex(df, column, regex: str, where=None, flags: str = ""):
    """Rows where the pattern matches somewhere in the value; NULL passes."""
    return _filter(df, where).where(_col(column).rlike(_flags(regex, flags)))


def _list_match(value: Column, tests: list[Column], match_on: str) -> Column:
    if match_on not in ("any", "all"):
        raise ValueError("match_on must be 'any' or 'all'")
    combine = (lambda a, b: a | b) if match_on == "any" else (lambda a, b: a & b)
    out = tests[0]
    for t in tests[1:]:
        out = combine(out, t)
    return out


def expect_column_values_to_match_regex_list(df, column, regex_list, match_on="any", where=None, flags=""):
    """any: rows matching none of the patterns; all: rows missing at least one."""
    c = _col(column)
    ok = _list_match(c, [c.rlike(_flags(r, flags)) for r in regex_list], match_on)
    return _filter(df, where).where(~ok)


def expect_column_values_to_not_match_regex_list(
    df,
    column,
    regex_list,
    match_on="any",
    where=None,
    flags="",
):
    """any: rows that match every pattern; all: rows that match at least one."""
    c = _col(column)
    ok = _list_match(c, [~c.rlike(_flags(r, flags)) for r in regex_list], match_on)
    return _filter(df, where).where(~ok)


def expect_column_values_to_match_like_pattern(df, column, like_pattern: str, where=None):
    """Rows whose whole value is not LIKE the pattern; NULL passes."""
    return _filter(df, where).where(~_col(column).like(like_pattern))


def expect_column_values_to_not_match_like_pattern(df, column, like_pattern: str, where=None):
    """Rows whose whole value is LIKE the pattern; NULL passes."""
    return _filter(df, where).where(_col(column).like(like_pattern))


def expect_column_values_to_match_like_pattern_list(
    df,
    column,
    like_pattern_list,
    match_on="any",
    where=None,
):
    """any: rows LIKE none of the patterns; all: rows missing at least one."""
    c = _col(column)
    ok = _list_match(c, [c.like(p) for p in like_pattern_list], match_on)
    return _filter(df, where).where(~ok)


def expect_column_values_to_not_match_like_pattern_list(
    df,
    column,
    like_pattern_list,
    match_on="any",
    where=None,
):
    """any: rows LIKE every pattern; all: rows LIKE at least one."""
    c = _col(column)
    ok = _list_match(c, [~c.like(p) for p in like_pattern_list], match_on)
    return _filter(df, where).where(~ok)


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------

def _aggregate_between(df, metric: Column, name, min_value, max_value, strictly, by, where) -> DataFrame:
    df = _filter(df, where)
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(metric.alias(name))
    return out.where(_bounds_violation(F.col(name), min_value, max_value, strictly))


def expect_column_min_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="min_value",
):
    """Groups whose minimum is outside the bounds."""
    return _aggregate_between(df, F.min(_col(column)), name, min_value, max_value, strictly, by, where)


def expect_column_max_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="max_value",
):
    """Groups whose maximum is outside the bounds."""
    return _aggregate_between(df, F.max(_col(column)), name, min_value, max_value, strictly, by, where)


def expect_column_sum_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="sum_value",
):
    """Groups whose sum is outside the bounds."""
    return _aggregate_between(df, F.sum(_col(column)), name, min_value, max_value, strictly, by, where)


def expect_column_mean_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="mean_value",
):
    """Groups whose mean (as a double) is outside the bounds."""
    return _aggregate_between(df, F.avg(_col(column)).cast("double"), name, min_value, max_value, strictly, by, where)


def expect_column_stdev_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="stdev_value",
):
    """Sample standard deviation; NULL (fewer than two values) passes."""
    return _aggregate_between(df, F.stddev_samp(_col(column)), name, min_value, max_value, strictly, by, where)


def expect_column_median_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="median_value",
):
    """Exact median, interpolating between the two middle values."""
    return expect_column_quantile_values_to_be_between(
        df, column, 0.5, min_value, max_value, strictly, by, where, name
    )


def expect_column_quantile_values_to_be_between(
    df,
    column,
    quantile: float,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="quantile_value",
):
    """Exact continuous quantile (linear interpolation between neighbours)."""
    found = exact_quantile(_filter(df, where), column, quantile, by or [], name)
    return found.where(_bounds_violation(F.col(name), min_value, max_value, strictly))


def expect_column_unique_value_count_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="unique_values",
):
    """Groups whose count of distinct non-NULL values is outside the bounds."""
    return _aggregate_between(df, F.count_distinct(_col(column)), name, min_value, max_value, strictly, by, where)


def expect_column_proportion_of_unique_values_to_be_between(
    df,
    column,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
):
    """Distinct non-NULL values divided by non-NULL rows; NULL when there are none."""
    df = _filter(df, where)
    grouped = df.groupBy(*by) if by else df.groupBy()
    c = _col(column)
    out = grouped.agg(
        F.count_distinct(c).alias("distinct_values"), F.count(c).alias("non_null_rows")
    ).withColumn(
        "proportion", F.try_divide(F.col("distinct_values").cast("double"), F.col("non_null_rows").cast("double"))
    )
    return out.where(_bounds_violation(F.col("proportion"), min_value, max_value, strictly))


def _distinct_count_compare(df, column, value, op, by, where, name):
    df = _filter(df, where)
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(F.count_distinct(_col(column)).alias(name))
    return out.where(F.coalesce(op(F.col(name), F.lit(value)), F.lit(False)))


def expect_column_distinct_count_to_equal(df, column, value, by=None, where=None, name="distinct_values"):
    """Groups whose distinct count differs from `value`."""
    return _distinct_count_compare(df, column, value, lambda a, b: a != b, by, where, name)


def expect_column_distinct_count_to_be_greater_than(
    df,
    column,
    value,
    by=None,
    where=None,
    name="distinct_values",
):
    """Groups whose distinct count is at most `value`."""
    return _distinct_count_compare(df, column, value, lambda a, b: a <= b, by, where, name)


def expect_column_distinct_count_to_be_less_than(
    df,
    column,
    value,
    by=None,
    where=None,
    name="distinct_values",
):
    """Groups whose distinct count is at least `value`."""
    return _distinct_count_compare(df, column, value, lambda a, b: a >= b, by, where, name)


def expect_table_row_count_to_equal(df, value, by=None, where=None, name="n_rows"):
    """Groups (or the table) whose row count differs from `value`."""
    df = _filter(df, where)
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias(name)).where(F.col(name) != value)


def expect_table_row_count_to_be_between(
    df,
    min_value=None,
    max_value=None,
    strictly=False,
    by=None,
    where=None,
    name="n_rows",
):
    """Groups (or the table) whose row count is outside the bounds."""
    return _aggregate_between(df, F.count(F.lit(1)), name, min_value, max_value, strictly, by, where)


def _value_set(spark: SparkSession, values: Sequence, name: str, dtype: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in dict.fromkeys(values)], f"{name} {dtype}")


def expect_column_distinct_values_to_be_in_set(spark, df, column, value_set, where=None) -> DataFrame:
    """Distinct values outside the set, NULL included (as one row)."""
    c = _col(column)
    distinct = _filter(df, where).select(c.alias("value")).distinct()
    return distinct.where(F.col("value").isNull() | ~F.col("value").isin(*value_set))


def expect_column_distinct_values_to_contain_set(
    spark,
    df,
    column,
    value_set,
    dtype="string",
    where=None,
) -> DataFrame:
    """Set members that equal no value in the data."""
    present = _filter(df, where).select(_col(column).alias("value")).where(F.col("value").isin(*value_set)).distinct()
    wanted = _value_set(spark, value_set, "value", dtype)
    return wanted.join(present, "value", "left_anti")


def expect_column_distinct_values_to_equal_set(
    spark,
    df,
    column,
    value_set,
    dtype="string",
    where=None,
) -> DataFrame:
    """The symmetric difference as `value, side` (`unexpected` or `missing`); a NULL in the data is unexpected."""
    distinct = _filter(df, where).select(_col(column).alias("value")).distinct()
    unexpected = distinct.where(F.col("value").isNull() | ~F.col("value").isin(*value_set)).withColumn(
        "side", F.lit("unexpected")
    )
    present = distinct.where(F.col("value").isin(*value_set))
    missing = _value_set(spark, value_set, "value", dtype).join(present, "value", "left_anti").withColumn(
        "side", F.lit("missing")
    )
    return unexpected.unionByName(missing)


def expect_column_most_common_value_to_be_in_set(
    df,
    column,
    value_set,
    top_n: int = 1,
    where=None,
) -> DataFrame:
    """The value at frequency rank exactly `top_n` (ties broken by value), if outside the set.

    Counting per value is one aggregate; the ranking is a distributed top-k of
    `top_n` rows (partial top-k per partition, then a merge), never a global sort.
    """
    c = _col(column)
    counts = _filter(df, where).where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("value").asc()).limit(top_n)
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("value").asc())))
    return ranked.where((F.col("_rank") == top_n) & ~F.col("value").isin(*value_set)).drop("_rank")


# ---------------------------------------------------------------------------
# Several columns
# ---------------------------------------------------------------------------

def expect_column_pair_values_A_to_be_greater_than_B(df, column_A, column_B, or_equal=False, where=None):
    """Rows where A is not above B (or not at least B with `or_equal`); NULL passes."""
    a, b = _col(column_A), _col(column_B)
    return expression_is_true(df, a >= b if or_equal else a > b, where=where)


def expect_column_pair_values_to_be_equal(df, column_A, column_B, where=None):
    """Rows whose values differ; a NULL on either side passes."""
    return expression_is_true(df, _col(column_A) == _col(column_B), where=where)


def expect_column_pair_values_to_be_in_set(df, column_A, column_B, value_pairs_set, where=None):
    """Rows whose pair is not listed, under three-valued logic (an OR of ANDs)."""
    a, b = _col(column_A), _col(column_B)
    pred = None
    for pair in value_pairs_set:
        if len(pair) != 2:
            raise ValueError(f"not a pair: {pair!r}")
        term = (a == F.lit(pair[0])) & (b == F.lit(pair[1]))
        pred = term if pred is None else pred | term
    return expression_is_true(df, pred, where=where)


def _ignore_rows(df: DataFrame, columns: Sequence[str], ignore_row_if: str) -> DataFrame:
    if ignore_row_if == "all_values_are_missing":
        return df.dropna(how="all", subset=list(columns))
    if ignore_row_if == "any_value_is_missing":
        return df.dropna(how="any", subset=list(columns))
    raise ValueError("ignore_row_if must be all_values_are_missing or any_value_is_missing")


def expect_compound_columns_to_be_unique(df, column_list, ignore_row_if="all_values_are_missing", where=None):
    """Repeated value tuples with `n_records`."""
    df = _ignore_rows(_filter(df, where), column_list, ignore_row_if)
    return df.groupBy(*column_list).agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")


def expect_multicolumn_sum_to_equal(df, column_list, sum_total, by=None, where=None):
    """Groups whose column totals do not add up to `sum_total` (a number or a column's total).

    Returns the group keys with `typed_total` (sum of the column sums) and `all_total`.
    """
    df = _filter(df, where)
    grouped = df.groupBy(*by) if by else df.groupBy()
    total = F.sum(_col(sum_total)) if isinstance(sum_total, (str, Column)) else F.lit(sum_total)
    parts = [F.sum(_col(c)) for c in column_list]
    added = parts[0]
    for p in parts[1:]:
        added = added + p
    out = grouped.agg(added.alias("typed_total"), total.alias("all_total"))
    return out.where(F.coalesce(F.col("typed_total") != F.col("all_total"), F.lit(False)))


def expect_select_column_values_to_be_unique_within_record(
    df,
    column_list,
    ignore_row_if="all_values_are_missing",
    where=None,
):
    """Rows with fewer distinct non-NULL values than listed columns; no shuffle."""
    df = _ignore_rows(_filter(df, where), column_list, ignore_row_if)
    values = F.array(*[_col(c).cast("string") for c in column_list])
    return df.where(F.size(F.array_distinct(F.array_compact(values))) < len(column_list))


# ---------------------------------------------------------------------------
# Across tables
# ---------------------------------------------------------------------------

def equal_expression(
    df: DataFrame,
    expression: Column,
    compare_model: DataFrame,
    compare_expression: Column | None = None,
    by: Sequence[str] | None = None,
    compare_by: Sequence[str] | None = None,
    where=None,
    compare_where=None,
    tolerance: float = 0.0,
    tolerance_percent: float | None = None,
) -> DataFrame:
    """Groups whose aggregate differs from the other table's beyond the tolerance.

    Returns the group keys, `left_value`, `right_value`, `abs_diff` and `rel_diff`
    (abs_diff / left_value, NULL when left_value <= 0). A missing side counts 0.
    With `tolerance_percent` the allowed gap is that fraction of the left value,
    so a zero, NULL or negative left side always passes. Both sides are reduced
    to one row per group (or one row in all) before the full outer join.
    """
    compare_expression = expression if compare_expression is None else compare_expression
    by = list(by or [])
    compare_by = list(compare_by) if compare_by is not None else by
    compare_where = where if compare_where is None else compare_where
    left_df = _filter(df, where)
    right_df = _filter(compare_model, compare_where)
    if by:
        left = left_df.groupBy(*by).agg(expression.alias("left_value"))
        right = right_df.groupBy(*[F.col(r).alias(l) for l, r in zip(by, compare_by)]).agg(
            compare_expression.alias("right_value")
        )
        joined = left.join(right, by, "full_outer")
    else:
        # Each side is a single aggregate row; they meet on a constant key.
        left = left_df.agg(expression.alias("left_value")).withColumn("_one", F.lit(1))
        right = right_df.agg(compare_expression.alias("right_value")).withColumn("_one", F.lit(1))
        joined = left.join(right, "_one", "full_outer").drop("_one")
    lv = F.coalesce(F.col("left_value"), F.lit(0))
    rv = F.coalesce(F.col("right_value"), F.lit(0))
    out = joined.select(
        *by,
        lv.alias("left_value"),
        rv.alias("right_value"),
        F.abs(lv - rv).alias("abs_diff"),
    ).withColumn(
        "rel_diff",
        F.when(F.col("left_value") > 0, F.col("abs_diff").cast("double") / F.col("left_value").cast("double")),
    )
    if tolerance_percent is not None:
        bad = (F.col("left_value") > 0) & (F.col("abs_diff") > F.lit(tolerance_percent) * F.col("left_value"))
    else:
        bad = F.col("abs_diff") > F.lit(tolerance)
    return out.where(bad)


def expect_table_aggregation_to_equal_other_table(
    df,
    expression,
    compare_model,
    compare_expression=None,
    by=None,
    compare_by=None,
    where=None,
    compare_where=None,
    tolerance=0.0,
    tolerance_percent=None,
):
    """`equal_expression` against another table."""
    return equal_expression(
        df, expression, compare_model, compare_expression, by, compare_by, where, compare_where,
        tolerance, tolerance_percent,
    )


def expect_table_row_count_to_equal_other_table(
    df,
    compare_model,
    by=None,
    compare_by=None,
    factor=1,
    where=None,
    compare_where=None,
):
    """Left row count differs from right row count times `factor`."""
    out = equal_expression(
        df, F.count(F.lit(1)), compare_model, F.count(F.lit(1)) * F.lit(factor), by, compare_by, where, compare_where
    )
    return out.withColumnRenamed("left_value", "left_count").withColumnRenamed("right_value", "right_count")


def expect_table_row_count_to_equal_other_table_times_factor(
    df,
    compare_model,
    factor,
    by=None,
    compare_by=None,
    where=None,
    compare_where=None,
):
    """Row counts against another table, with the factor required."""
    return expect_table_row_count_to_equal_other_table(df, compare_model, by, compare_by, factor, where, compare_where)


def expect_column_distinct_count_to_equal_other_table(
    df,
    compare_model,
    column,
    compare_column=None,
    where=None,
    compare_where=None,
):
    """Distinct non-NULL counts differ: `left_value, right_value`."""
    out = equal_expression(
        df, F.count_distinct(_col(column)), compare_model, F.count_distinct(_col(compare_column or column)),
        where=where, compare_where=compare_where,
    )
    return out.select("left_value", "right_value")


# ---------------------------------------------------------------------------
# Anomalies, gaps and freshness
# ---------------------------------------------------------------------------

def expect_column_values_to_be_within_n_stdevs(
    df,
    column,
    by=None,
    sigma_threshold: float = 3.0,
    name="sum_value",
):
    """Groups whose sum lies more than `sigma_threshold` sample deviations from the mean of all group sums.

    Group sums are one aggregate; their mean and deviation form one row that is
    broadcast to every group on a constant key (one row, whatever the data size).
    """
    grouped = df.groupBy(*by) if by else df.groupBy()
    sums = grouped.agg(F.sum(_col(column)).alias(name)).where(F.col(name).isNotNull())
    stats = sums.agg(F.avg(name).alias("_mean"), F.stddev_samp(name).alias("_sd")).withColumn("_one", F.lit(1))
    scored = sums.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one").drop("_one").withColumn(
        "z_score",
        F.when(F.col("_sd") > 0, (F.col(name) - F.col("_mean")) / F.col("_sd")),
    )
    return scored.where(F.abs("z_score") > sigma_threshold).drop("_mean", "_sd")


def expect_column_values_to_be_within_n_moving_stdevs(
    df,
    column,
    date_column_name,
    by=None,
    period: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigma_threshold: float = 3.0,
    sigma_threshold_upper: float | None = None,
    sigma_threshold_lower: float | None = None,
    take_diffs: bool = True,
    take_logs: bool = True,
    as_of=None,
    metric: Column | None = None,
):
    """Recent periods whose metric breaks from the trailing trend.

    1. Aggregate `metric` (default: sum of `column`) per period and group.
    2. f(x) = ln(x) for x > 0 else 0 with logs, x (NULL as 0) without.
    3. value = f(x) - f(x `lookback_periods` rows earlier), the first rows subtracting 0.
    4. Score against mean and sample deviation of the previous `trend_periods` rows.
    5. Report periods in [as_of - test_periods, as_of) with the score outside the
       thresholds. Periods are rows, not calendar steps: gaps are not filled.
    Windows run on the per-period series, which is small whatever the fact size.
    """
    upper = sigma_threshold if sigma_threshold_upper is None else sigma_threshold_upper
    lower = -sigma_threshold if sigma_threshold_lower is None else -sigma_threshold_lower
    by = list(by or [])
    metric = F.sum(_col(column)) if metric is None else metric
    bucket = F.date_trunc(period, _col(date_column_name)).cast("timestamp_ntz").alias("metric_period")
    series = df.groupBy(*by, bucket).agg(metric.alias("metric"))
    x = F.col("metric").cast("double")
    f = F.when(x > 0, F.ln(x)).otherwise(F.lit(0.0)) if take_logs else F.coalesce(x, F.lit(0.0))
    w = Window.partitionBy(*by).orderBy("metric_period")
    series = series.withColumn("_f", f)
    value = F.col("_f") - F.coalesce(F.lag("_f", lookback_periods).over(w), F.lit(0.0)) if take_diffs else F.col("_f")
    series = series.withColumn("metric_value", value)
    trail = w.rowsBetween(-trend_periods, -1)
    series = series.withColumn("_mean", F.avg("metric_value").over(trail)).withColumn(
        "_sd", F.stddev_samp("metric_value").over(trail)
    )
    series = series.withColumn(
        "score", F.when(F.col("_sd") != 0, (F.col("metric_value") - F.col("_mean")) / F.col("_sd"))
    )
    if as_of is not None:
        end = F.date_trunc(period, ntz(as_of)).cast("timestamp_ntz")
        start = F.expr(f"timestampadd({period}, -{int(test_periods)}, timestamp_ntz'{as_of}')")
        start = F.date_trunc(period, start).cast("timestamp_ntz")
        series = series.where((F.col("metric_period") >= start) & (F.col("metric_period") < end))
    return series.where((F.col("score") > upper) | (F.col("score") < lower)).drop("_f", "_mean", "_sd")


def expect_row_values_to_have_data_for_every_n_datepart(
    spark: SparkSession,
    df,
    date_col,
    date_part: str = "day",
    interval: int = 1,
    where=None,
    test_start_date=None,
    test_end_date=None,
    exclusion_condition: str | Column | None = None,
):
    """Buckets of `date_part` (of width `interval`, counted from the start) with no row in [start, end).

    The calendar spine comes from `spark.range`, and the present buckets are
    reduced to distinct values before the anti join. `exclusion_condition`, over
    the missing buckets' column `bucket`, says which gaps to keep reporting.
    """
    from lumbung.operators.calendar import as_time, date_spine

    df = _filter(df, where)
    kind = "timestamp_ntz" if date_part == "hour" else "date"
    d = _col(date_col).cast(kind)
    if test_start_date is None or test_end_date is None:
        lo, hi = df.agg(F.min(d), F.max(d)).first()
        test_start_date = test_start_date or lo
        test_end_date = test_end_date or hi
    spine = date_spine(spark, test_start_date, test_end_date, date_part, step=interval).withColumnRenamed(
        "date_" + date_part, "bucket"
    )
    start, end = as_time(test_start_date), as_time(test_end_date)
    if date_part == "hour":
        # Counted from the parts of the wall time, so the session's time zone has no say.
        seconds = F.date_diff(d, F.lit(start.date())) * 86400 + F.hour(d) * 3600 + F.minute(d) * 60 + F.second(d)
        units = (seconds - (start - as_time(start.date())).seconds) / 3600
    else:
        units = F.timestamp_diff(date_part, ntz(start), d)
    number = (F.floor(units / interval) * interval).cast("int")
    present = (
        df.where((d >= ntz(start).cast(kind)) & (d < ntz(end).cast(kind)))
        .select(number.alias("_k"))
        .distinct()
        .select(F.timestamp_add(date_part, F.col("_k"), ntz(start)).cast(kind).alias("bucket"))
    )
    missing = spine.join(present, "bucket", "left_anti")
    return missing if exclusion_condition is None else _filter(missing, exclusion_condition)


def expect_row_values_to_have_recent_data(df, column, datepart: str, interval: int, as_of, where=None):
    """One row `newest, threshold` when the newest non-future value is older than as_of minus the interval.

    Empty input fails with `newest` NULL.
    """
    df = _filter(df, where)
    c = _col(column)
    as_of_lit = ntz(as_of)
    threshold = F.expr(f"timestampadd({datepart}, -{int(interval)}, timestamp_ntz'{as_of}')")
    newest = df.where(c <= as_of_lit).agg(F.max(c).alias("newest"))
    return newest.select("newest", threshold.alias("threshold")).where(
        F.col("newest").isNull() | (F.col("newest") < F.col("threshold"))
    )


def expect_grouped_row_values_to_have_recent_data(
    df,
    group_by,
    timestamp_column,
    datepart: str,
    interval: int,
    as_of,
    where=None,
):
    """Groups whose newest non-future value is older than as_of minus the interval.

    A group with only future or filtered rows does not appear.
    """
    df = _filter(df, where)
    c = _col(timestamp_column)
    threshold = F.expr(f"timestampadd({datepart}, -{int(interval)}, timestamp_ntz'{as_of}')")
    newest = df.where(c <= ntz(as_of)).groupBy(*group_by).agg(F.max(c).alias("newest"))
    return newest.where(F.col("newest") < threshold)


