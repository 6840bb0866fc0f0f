"""Every generic check on a day at a workshop: once with a rule the visits keep, once with one they break.

The visits are made up for the test. A check returns the rows or groups that break its rule.
"""

import datetime as dt

import pytest

from lumbung.operators import checks as C

VISITS = [
    # ticket, vin, kind, parts, labour, bill, opened, plate
    ("T1", "KAR0001AAA", "PM", 400, 100, 500, dt.date(2026, 6, 1), "B 1234 XY"),
    ("T2", "LIN0002BBB", "GR", 900, 300, 1200, dt.date(2026, 6, 2), "D 77 AB"),
    ("T3", "KAR0001AAA", "GR", 150, 250, 400, dt.date(2026, 6, 3), "B 1234 XY"),
    ("T4", "BAY0003CCC", "BP", 2000, 1500, 3500, dt.date(2026, 6, 5), None),
    ("T5", "TIR0004DDD", "PM", 380, 120, 500, dt.date(2026, 6, 6), "L 9 Q"),
]


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(
        VISITS, "ticket string, vin string, kind string, parts int, labour int, bill int, opened date, plate string"
    )


# name: check, arguments that hold, arguments that fail
ROW_RULES = {
    "bill adds up": (C.expression_is_true, ("parts + labour = bill",), ("parts > labour",)),
    "plates missing": (C.expect_column_values_to_be_null, ("plate", "ticket = 'T4'"), ("plate",)),
    "plates present": (C.expect_column_values_to_not_be_null, ("vin",), ("plate",)),
    "one ticket per visit": (C.expect_column_values_to_be_unique, ("ticket",), ("vin",)),
    "bill in range": (C.expect_column_values_to_be_between, ("bill", 400, 3500), ("bill", 401, 3500)),
    "known kinds": (C.expect_column_values_to_be_in_set, ("kind", ["PM", "GR", "BP"]), ("kind", ["PM", "GR"])),
    "barred kinds": (C.expect_column_values_to_not_be_in_set, ("kind", ["XX"]), ("kind", ["BP"])),
    "days go on": (C.expect_column_values_to_be_increasing, ("opened", "ticket"), ("bill", "ticket")),
    "vin length": (C.expect_column_value_lengths_to_equal, ("vin", 10), ("vin", 9)),
    "plate length": (C.expect_column_value_lengths_to_be_between, ("plate", 5, 9), ("plate", 6, 9)),
    "vin shape": (C.expect_column_values_to_match_regex, ("vin", "^[A-Z]{3}[0-9]{4}"), ("vin", "^KAR")),
    "vin without blanks": (C.expect_column_values_to_not_match_regex, ("vin", r"\s"), ("plate", r"\s")),
    "vin of some model": (C.expect_column_values_to_match_regex_list, ("vin", ["^KAR|^LIN", "^BAY", "^TIR"]), ("vin", ["^KAR", "^BAY"])),
    "ticket pattern": (C.expect_column_values_to_match_like_pattern, ("ticket", "T_"), ("ticket", "T1%")),
    "no old tickets": (C.expect_column_values_to_not_match_like_pattern, ("ticket", "OLD%"), ("ticket", "%5")),
    "bill above parts": (C.expect_column_pair_values_A_to_be_greater_than_B, ("bill", "parts"), ("parts", "labour")),
    "parts are not the bill": (C.expect_column_pair_values_to_be_equal, ("bill", "bill"), ("bill", "parts")),
    "visit unique by car and day": (C.expect_compound_columns_to_be_unique, (["vin", "opened"],), (["kind", "bill"],)),
    "cheapest bill": (C.expect_column_min_to_be_between, ("bill", 400, 400), ("bill", 500, None)),
    "dearest bill": (C.expect_column_max_to_be_between, ("bill", None, 3500), ("bill", None, 3000)),
    "takings": (C.expect_column_sum_to_be_between, ("bill", 6100, 6100), ("bill", 7000, None)),
    "mean bill": (C.expect_column_mean_to_be_between, ("bill", 1220, 1220), ("bill", 1300, None)),
    "middle bill": (C.expect_column_median_to_be_between, ("bill", 500, 500), ("bill", 501, None)),
    "cars seen": (C.expect_column_distinct_count_to_equal, ("vin", 4), ("vin", 5)),
    "more than three cars": (C.expect_column_distinct_count_to_be_greater_than, ("vin", 3), ("vin", 4)),
    "fewer than five cars": (C.expect_column_distinct_count_to_be_less_than, ("vin", 5), ("vin", 4)),
    "visits that day": (C.expect_table_row_count_to_equal, (5,), (6,)),
    "busy enough": (C.expect_table_row_count_to_be_between, (1, 5), (6, 9)),
}


@pytest.mark.parametrize("name", ROW_RULES)
def test_rule_holds_or_breaks(visits, name):
    check, holds, breaks = ROW_RULES[name]
    assert check(visits, *holds).count() == 0
    assert check(visits, *breaks).count() > 0
