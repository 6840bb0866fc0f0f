"""Generic checks against brute-force Python over small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumbung.operators import checks as C

ROWS = [
    (1, "a", 10.0, "x", dt.date(2024, 1, 1)),
    (2, "A", 20.0, "x", dt.date(2024, 1, 2)),
    (3, "b", None, "y", dt.date(2024, 1, 2)),
    (4, None, 40.0, "y", None),
    (5, "b", 5.0, None, dt.date(2024, 1, 10)),
    (6, "c", 5.0, "y", dt.date(2024, 1, 3)),
]
SCHEMA = "idx int, s string, n double, g string, d date"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(frame):
    return sorted(r.idx for r in frame.collect())


def test_expression_is_true_with_sql_text(df):
    assert ids(C.expression_is_true(df, "n > 6")) == [5, 6]
    assert ids(C.expression_is_true(df, "n > 6", test_condition="= false")) == [1, 2, 4]


def test_null_checks(df):
    assert ids(C.expect_column_values_to_not_be_null(df, "s")) == [4]
    assert ids(C.expect_column_values_to_be_null(df, "s", where=F.col("g") == "y")) == [3, 6]


def test_between_and_lengths(df):
    assert ids(C.expect_column_values_to_be_between(df, "n", 5, 20)) == [4]
    assert ids(C.expect_column_values_to_be_between(df, "n", 5, 20, strictly=True)) == [2, 4, 5, 6]
    assert ids(C.expect_column_value_lengths_to_equal(df, "s", 1)) == []
    with pytest.raises(ValueError):
        C.expect_column_values_to_be_between(df, "n")


def test_sets(df, spark):
    assert ids(C.expect_column_values_to_be_in_set(df, "s", ["a", "b"])) == [2, 4, 6]
    assert ids(C.expect_column_values_to_not_be_in_set(df, "s", ["b", "b"])) == [3, 5]
    got = sorted((r.value is None, r.value) for r in C.expect_column_distinct_values_to_be_in_set(spark, df, "s", ["a"]).collect())
    assert got == [(False, "A"), (False, "b"), (False, "c"), (True, None)]
    assert [r.value for r in C.expect_column_distinct_values_to_contain_set(spark, df, "s", ["a", "z"]).collect()] == ["z"]
    sides = {(r.value, r.side) for r in C.expect_column_distinct_values_to_equal_set(spark, df, "g", ["x", "q"]).collect()}
    assert sides == {("y", "unexpected"), (None, "unexpected"), ("q", "missing")}


def test_regex_and_like_lists(df):
    assert ids(C.expect_column_values_to_match_regex(df, "s", "^[a-z]$")) == [2]
    assert ids(C.expect_column_values_to_match_regex(df, "s", "^[a-z]$", flags="i")) == []
    assert ids(C.expect_column_values_to_match_regex_list(df, "s", ["a", "b"], "any")) == [2, 6]
    assert ids(C.expect_column_values_to_match_regex_list(df, "s", ["a", "b"], "all")) == [1, 2, 3, 5, 6]
    # Negated list with any: a violation must match every pattern.
    assert ids(C.expect_column_values_to_not_match_regex_list(df, "s", ["b", "^b$"], "any")) == [3, 5]
    assert ids(C.expect_column_values_to_not_match_regex_list(df, "s", ["a", "c"], "all")) == [1, 6]
    assert ids(C.expect_column_values_to_match_like_pattern_list(df, "s", ["a%", "b%"])) == [2, 6]
    assert ids(C.expect_column_values_to_not_match_like_pattern(df, "s", "b")) == [3, 5]


def test_aggregates_by_group(df):
    def groups(frame, name):
        return {r.g: r[name] for r in frame.collect()}

    assert groups(C.expect_column_min_to_be_between(df, "n", 6, None, by=["g"]), "min_value") == {"y": 5.0, None: 5.0}
    assert groups(C.expect_column_sum_to_be_between(df, "n", None, 30, by=["g"]), "sum_value") == {"y": 45.0}
    med = groups(C.expect_column_median_to_be_between(df, "n", 100, None, by=["g"]), "median_value")
    assert med == {"x": 15.0, "y": 22.5, None: 5.0}
    assert groups(C.expect_column_stdev_to_be_between(df, "n", None, 1, by=["g"]), "stdev_value") == {
        "x": pytest.approx(7.0710678), "y": pytest.approx(24.7487373)
    }
    rows = C.expect_table_row_count_to_equal(df, 2, by=["g"]).collect()
    assert {(r.g, r.n_rows) for r in rows} == {("y", 3), (None, 1)}


def test_uniqueness(df, spark):
    assert [(r.s, r.n_records) for r in C.expect_column_values_to_be_unique(df, "s").collect()] == [("b", 2)]
    pairs = spark.createDataFrame([(1, None), (1, None), (None, None), (None, None), (2, 3)], "a int, b int")
    assert C.expect_compound_columns_to_be_unique(pairs, ["a", "b"]).count() == 1
    assert C.expect_compound_columns_to_be_unique(pairs, ["a", "b"], "any_value_is_missing").count() == 0
    casing = C.expect_column_values_to_have_consistent_casing(df, "s").collect()
    assert sorted(r.s for r in casing) == ["A", "a"]


def test_within_record_and_pairs(spark):
    rows = spark.createDataFrame(
        [(1, "a", "b", "c"), (2, "a", "a", "c"), (3, None, None, "c"), (4, None, None, None), (5, "a", None, "b")],
        "idx int, x string, y string, z string",
    )
    assert ids(C.expect_select_column_values_to_be_unique_within_record(rows, ["x", "y", "z"])) == [2, 3, 5]
    assert ids(C.expect_column_pair_values_to_be_equal(rows, "x", "y")) == [1]
    assert ids(C.expect_column_pair_values_to_be_in_set(rows, "x", "z", [("a", "c")])) == [5]
    with pytest.raises(ValueError):
        C.expect_column_pair_values_to_be_in_set(rows, "x", "z", [("a", "b", "c")])


def test_increasing_with_groups_and_nulls(spark):
    rows = spark.createDataFrame(
        [(1, "g", 1, 10), (2, "g", 2, 10), (3, "g", 3, None), (4, "g", 4, 5), (5, "h", 1, 1), (6, "h", 2, 2)],
        "idx int, grp string, t int, v int",
    )
    assert ids(C.expect_column_values_to_be_increasing(rows, "v", "t", by=["grp"])) == [2]
    assert ids(C.expect_column_values_to_be_increasing(rows, "v", "t", strictly=False, by=["grp"])) == []
    assert ids(C.expect_column_values_to_be_decreasing(rows, "v", "t", by=["grp"])) == [2, 6]
    assert ids(C.expect_column_values_to_be_increasing(rows, "v", "t", by=["grp"], step=1)) == [2]


def test_reconciliation(spark):
    left = spark.createDataFrame([("m1", 100), ("m2", 50), ("m3", 0)], "k string, v bigint")
    right = spark.createDataFrame([("m1", 101), ("m2", 50), ("m4", 7)], "k string, v bigint")
    got = {r.k: (r.left_value, r.right_value) for r in C.equal_expression(left, F.sum("v"), right, by=["k"]).collect()}
    assert got == {"m1": (100, 101), "m4": (0, 7)}
    tol = C.equal_expression(left, F.sum("v"), right, by=["k"], tolerance_percent=0.02).collect()
    assert tol == []
    counts = C.expect_table_row_count_to_equal_other_table(left, right, factor=2).collect()
    assert [(r.left_count, r.right_count) for r in counts] == [(3, 6)]


def test_z_scores_and_moving_stdevs(spark):
    rows = [(k, float(v)) for k, v in enumerate([10, 11, 9, 10, 12, 10, 11, 9, 10, 500])]
    df = spark.createDataFrame(rows, "k int, v double")
    out = C.expect_column_values_to_be_within_n_stdevs(df, "v", by=["k"], sigma_threshold=2).collect()
    assert [r.k for r in out] == [9]
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i % 3 if i != 20 else 1000.0) for i in range(25)]
    series = spark.createDataFrame(days, "d date, v double")
    spikes = C.expect_column_values_to_be_within_n_moving_stdevs(
        series, "v", "d", as_of=dt.date(2024, 1, 26), test_periods=10, sigma_threshold=3
    ).collect()
    assert dt.date(2024, 1, 21) in [r.metric_period.date() for r in spikes]
    assert all(r.metric_period.date() >= dt.date(2024, 1, 16) for r in spikes)


def test_gaps_and_freshness(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 4, 7)], "d date")
    gaps = C.expect_row_values_to_have_data_for_every_n_datepart(spark, days, "d", "day")
    assert sorted(r.bucket for r in gaps.collect()) == [dt.date(2024, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    weekdays = C.expect_row_values_to_have_data_for_every_n_datepart(
        spark, days, "d", "day", exclusion_condition="dayofweek(bucket) NOT IN (1, 7)"
    )
    assert sorted(r.bucket for r in weekdays.collect()) == [dt.date(2024, 1, 3), dt.date(2024, 1, 5)]
    ts = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 1, 9)), ("c", dt.datetime(2030, 1, 1))],
        "g string, t timestamp_ntz",
    )
    assert C.expect_row_values_to_have_recent_data(ts, "t", "day", 1, dt.datetime(2024, 1, 10)).count() == 0
    assert C.expect_row_values_to_have_recent_data(ts, "t", "day", 1, dt.datetime(2024, 1, 12)).count() == 1
    stale = C.expect_grouped_row_values_to_have_recent_data(ts, ["g"], "t", "day", 3, dt.datetime(2024, 1, 10))
    assert [r.g for r in stale.collect()] == ["a"]


def test_most_common_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None]], "m string")
    assert C.expect_column_most_common_value_to_be_in_set(df, "m", ["a"]).count() == 0
    assert [r.value for r in C.expect_column_most_common_value_to_be_in_set(df, "m", ["b"]).collect()] == ["a"]


def test_ordered_lag_matches_python_with_a_hot_group(spark):
    from lumbung.operators.sequence import ordered_lag

    # One group holds most rows, so it is cut across many range partitions.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}", (i * 7919) % 1000, None if i % 97 == 0 else i % 13) for i in range(3000)]
    rows += [(5000, None, 1, 1), (5001, None, 2, 5)]
    df = spark.createDataFrame(rows, "idx int, grp string, t int, v int")
    got = {r.idx: r.previous_value
           for r in ordered_lag(df, "v", ["t", "idx"], ["grp"], num_partitions=16).collect()}
    small = {r.idx: r.previous_value for r in ordered_lag(df, "v", ["t", "idx"], ["grp"]).collect()}
    assert small == got
    want = {}
    groups = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        prev = None
        for k, r in enumerate(members):
            want[r[0]] = prev if k else None
            prev = r[3]
    assert got == want
    flat = {r.idx: r.previous_value
            for r in ordered_lag(df, "v", ["t", "idx"], [], num_partitions=16).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert flat == {r[0]: (ordered[k - 1][3] if k else None) for k, r in enumerate(ordered)}


def test_ticket_concentration(spark):
    from lumbung.plans.check_jobs import ticket_concentration

    rows = [(1,)] * 6 + [(2,), (3,), (4,), (5,), (None,), (None,)]
    tickets = spark.createDataFrame(rows, "customer_id bigint")
    out = ticket_concentration(tickets, top_n=1, max_share=0.4).collect()
    assert [(r.top_customer_tickets, r.all_tickets) for r in out] == [(6, 12)]
    assert ticket_concentration(tickets, top_n=1, max_share=0.5).count() == 0
    assert ticket_concentration(tickets, top_n=4, max_share=0.5).count() == 1


def test_lags_of_many_groups_join_only_summaries(spark):
    from lumbung.operators.sequence import ordered_lag

    rows = spark.range(200).selectExpr("id % 100 AS grp", "id AS t")
    plan = ordered_lag(rows, "t", ["t"], ["grp"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
