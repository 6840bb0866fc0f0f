"""Restatements, orphan VINs, issue series and predictions on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lumbung.plans.issue_log import ever_broken, follow_issues, track_quality_issues
from lumbung.plans.orphan_vins import likely_cars, one_slip_apart
from lumbung.plans.quality import not_null
from lumbung.plans.restatements import monthly_restatements
from lumbung.plans.returning_cars import return_rates, returning_cars
from lumbung.sources.schemas import ADDRESS_DROPS, AFTER_SALES_RAW, SALES_RAW


def test_a_moved_sale_lowers_one_month_and_raises_another(spark):
    rows = [
        ("AAA1", 1, "KARSA", "2025-01-10", "100", "2025-01-10 08:00:00"),
        ("BBB2", 1, "KARSA", "2025-01-11", "50", "2025-01-11 08:00:00"),
        ("AAA1 ", 1, "KARSA", "2025-02-01", "120", "2025-03-02 08:00:00"),
        ("AAA1 ", 1, "KARSA", "2025-02-01", "120", "2025-03-02 08:00:00"),
        ("CCC3", 1, "KARSA", "2025-01-20", "70", "not a time"),
        ("DDD4", 1, "KARSA", "2025-01-20", None, "2025-01-20 08:00:00"),
        (None, 1, "KARSA", "2025-01-20", "5", "2025-01-20 08:00:00"),
    ]
    found = {tuple(row) for row in monthly_restatements(spark.createDataFrame(rows, SALES_RAW)).collect()}
    assert found == {
        ("2025-01", "2025-01", 2, 150, 2, 150), ("2025-01", "2025-03", -1, -100, 1, 50), ("2025-02", "2025-03", 1, 120, 1, 120),
    }
    assert monthly_restatements(spark.createDataFrame([], SALES_RAW)).count() == 0


def test_orphans_find_the_car_one_slip_away(spark):
    cars = ["ABC1234DEF", "ABC1234DEG", "XYZ9876QRS", "A", "KLM5555NOP"]
    orphans = ["ABC1234DEF", "ABC1234DE", "XYZ9867QRS", "XYZ9876QRSS", "LKM5555NOQ", "KLM5555NOP", "KLM555NOP", "ZZZ", "B", "XYZ9876QRSS"]
    found = likely_cars(spark.createDataFrame([(v,) for v in orphans], "vin string"), spark.createDataFrame([(v,) for v in cars], "vin string"))
    assert {tuple(row) for row in found.collect()} == {
        ("ABC1234DEF", 1, 1, "ABC1234DEF"), ("ABC1234DE", 1, 2, None), ("XYZ9867QRS", 1, 1, "XYZ9876QRS"),
        ("XYZ9876QRSS", 2, 1, "XYZ9876QRS"), ("LKM5555NOQ", 1, 0, None), ("KLM5555NOP", 1, 1, "KLM5555NOP"),
        ("KLM555NOP", 1, 1, "KLM5555NOP"), ("ZZZ", 1, 0, None), ("B", 1, 1, "A"),
    }


def test_shorter_texts_of_vins_are_never_broadcast(spark):
    vins = spark.range(20).selectExpr("concat('ABC', 100 + id) AS vin")
    plan = likely_cars(vins, vins)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [short" in plan and "HashJoin [short" not in plan


def test_one_slip_matches_every_edit(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice("AB1") for _ in range(draw.randint(1, 5))) for _ in range(60)]

    def edits(text):
        for i in range(len(text) + 1):
            yield from (text[:i] + c + text[i:] for c in "AB1")
            yield from (text[:i] + c + text[i + 1:] for c in "AB1" if i < len(text))
            yield text[:i] + text[i + 1:]
            yield text[:i] + text[i + 1:i + 2] + text[i:i + 1] + text[i + 2:]

    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts if a != b], "a string, b string")
    for a, b, near in pairs.select("a", "b", one_slip_apart(F.col("a"), F.col("b"))).collect():
        assert near == (b in set(edits(a))), (a, b)


def test_issues_open_close_and_return(spark):
    day = [dt.datetime(2025, 1, i) for i in range(1, 8)]
    rows = [
        ("t", "1", day[1], ["x", "y"]), ("t", "1", day[2], ["x"]), ("t", "1", day[3], []), ("t", "1", day[5], ["x"]),
        ("t", "2", day[1], []), ("t", "2", day[2], ["y"]), ("u", "1", day[4], ["x"]), ("u", "1", day[6], []), ("u", None, day[0], ["x"]),
    ]
    versions = spark.createDataFrame(rows, "table_name string, row_key string, at timestamp_ntz, broken array<string>")
    assert {tuple(row) for row in follow_issues(versions.repartition(4)).collect()} == {
        ("t", "1", "x", day[1], day[3]), ("t", "1", "y", day[1], day[2]), ("t", "1", "x", day[5], None),
        ("t", "2", "y", day[2], None), ("u", "1", "x", day[4], day[6]), ("u", None, "x", day[0], None),
    }
    assert follow_issues(versions.limit(0)).count() == 0
    # The turns are stored, so the plan of the result doesn't derive them from the versions again.
    assert "Generate" not in follow_issues(versions)._jdf.queryExecution().sparkPlan().toString()


def test_only_keys_that_ever_broke_a_check_are_compared(spark):
    rows = [("a", 1), ("a", None), ("a", 1), ("b", 2), ("b", 2), (None, None), (None, 3), ("", 4)]
    kept = ever_broken(spark.createDataFrame(rows, "k string, v int"), "t", "k", not_null("t", "v"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("a", 1), ("a", None), ("a", 1), (None, None), (None, 3)], key=str)
    assert "Sort [k" not in kept._jdf.queryExecution().executedPlan().toString()


def test_issues_of_tables_with_missing_keys_and_repeats(spark, tmp_path):
    day = [dt.datetime(2025, 1, i) for i in range(1, 6)]
    time = [str(d) for d in day]
    sales = [
        ("V1", 1, "KARSA", "2025-01-01", "5", time[0]), ("V1 ", None, "KARSA", "2025-01-01", "5", time[1]),
        ("V1 ", None, "KARSA", "2025-01-01", "5", time[1]), ("V1", 1, "KARSA", "2025-01-01", "5", time[2]),
        ("V2", 1, "KARSA", "2025-01-01", "5", time[0]), ("V3", 1, "KARSA", "2025-01-01", "5", time[0]),
        # Of two rows with equal times only the one with the later invoice counts, and it is sound.
        ("V3", None, "KARSA", "2024-01-01", "5", time[0]), (None, None, None, None, None, time[0]), ("V4", None, "KARSA", "2025-01-01", "5", "soon"),
    ]
    tickets = [
        (None, "V1", 1, "KARSA", "2025-01-01", "PM", time[0]), (None, "V2", 1, "KARSA", None, "PM", time[1]),
        (None, "V2", 1, "KARSA", "2025-01-01", "PM", time[2]), ("", "V2", 1, "KARSA", "2025-01-01", "XX", time[3]),
        ("T1", "V2", 1, "KARSA", "2025-01-01", "PM", time[3]),
    ]
    lines = [
        ("f", 1, 1, 1, "Road 1", "Bogor", "Jawa", time[0]), ("f", 2, 1, 1, "Road 1", "NULL", "Jawa", time[1]),
        ("f", 2, 1, 1, "Road 1", "NULL", "Jawa", time[1]), ("f", 3, None, 1, None, None, None, time[0]), ("f", 4, 2, 1, "Road 2", "Bogor", "Jawa", time[0]),
    ]
    for name, rows, schema in (("sales_raw", sales, SALES_RAW), ("after_sales_raw", tickets, AFTER_SALES_RAW), ("address_drops", lines, ADDRESS_DROPS)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(row) for row in track_quality_issues(spark, str(tmp_path)).collect()} == {
        ("stg_sales", "V1", "customer_id not_null", day[1], day[2]),
        ("stg_after_sales", None, "service_ticket not_null", day[0], None),
        ("stg_after_sales", None, "service_date not_null", day[1], day[2]),
        ("stg_after_sales", "", "service_type accepted_values", day[3], None),
        ("stg_customer_addresses", "1", "city not_null", day[1], None),
    }


def test_scores_ignore_whatever_is_dated_later(spark):
    draw, start = random.Random(4), dt.date(2025, 1, 1)
    sales, tickets = [], []
    for i in range(300):
        sold = start - dt.timedelta(days=draw.randint(1, 1500))
        sales.append((f"car{i}", i, "KARSA", str(sold), "1", f"{sold} 08:00:00"))
        for day in range(30, 2000, 120 if i % 2 else 700):
            tickets.append((f"T{i}-{day}", f"CAR{i} ", i, "KARSA", str(sold + dt.timedelta(days=day)), "PM", "2025-01-01 00:00:00"))
    later = [("car0", 0, "KARSA", "2025-02-01", "1", "2025-02-01 08:00:00"), ("new", 0, "KARSA", "2025-02-01", "1", "2025-02-01 08:00:00")]

    def scores(sales, tickets):
        rows = returning_cars(spark.createDataFrame(sales, SALES_RAW), spark.createDataFrame(tickets, AFTER_SALES_RAW), start).collect()
        return {r["vin"]: r["score"] for r in rows}, {r["vin"]: r["returned"] for r in rows}

    known, returned = scores(sales, tickets)
    assert len(known) == 300 and all(0 <= score <= 1 for score in known.values())
    assert all(returned[f"CAR{i}"] for i in range(1, 300, 2))
    assert sum(known[f"CAR{i}"] for i in range(1, 300, 2)) > 1.3 * sum(known[f"CAR{i}"] for i in range(0, 300, 2))
    changed, none = scores(sales + later, [t for t in tickets if t[4] < "2025-01-01"])
    assert changed == {vin: score for vin, score in known.items() if vin != "CAR0"} and not any(none.values())
    assert scores([], []) == ({}, {})
    assert return_rates([])[0, 0] == 0.5
