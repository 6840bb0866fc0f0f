"""Span counts, table comparison and load audits against plain Python; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lumbung.operators.reconcile import differing_rows
from lumbung.operators.spans import daily_sketches, span_counts
from lumbung.plans.load_audit import lost_rows


def test_span_counts_are_close_to_exact_ones(spark, store):
    draw = random.Random(4)
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(draw.randrange(120)), int(draw.paretovariate(0.3)) % 9000) for _ in range(30_000)]
    rows = [row for row in rows if row[0].day != 13] + [(None, 1), (start, None)]
    visits = spark.createDataFrame(rows, "day date, customer long")
    calendar = visits.select("day").union(spark.sql("SELECT DATE'2025-06-01'")).dropna().distinct()
    sketches = store.write(daily_sketches(visits, F.col("day"), F.col("customer")), "sketches", "visits")
    for row in span_counts(store, "visits", sketches, calendar, [7, 30, 100]).collect():
        for span in (7, 30, 100):
            exact = {c for d, c in rows if d and c is not None and row.day - dt.timedelta(span) < d <= row.day}
            assert row[f"last_{span}"] == pytest.approx(len(exact), rel=0.05)


def test_names_exactly_the_rows_that_differ(spark, store):
    left = [(i, "a" if i % 7 else None, i * 2) for i in range(3000)] + [(None, "x", 1)]
    changed = {5: (5, "b", 10), 7: (7, "a", 14), 100: None, None: (None, "x", 2)}
    right = [changed.get(row[0], row) for row in left]
    right = [row for row in right if row] + [(4000, "new", None)]
    frames = [spark.createDataFrame(rows, "id long, name string, n long") for rows in (left, right)]
    found = {(r.left and tuple(r.left), r.right and tuple(r.right)) for r in differing_rows(store, *frames, ["id"]).collect()}
    assert found == {
        ((5, "a", 10), (5, "b", 10)), ((7, None, 14), (7, "a", 14)), ((100, "a", 200), None),
        ((None, "x", 1), (None, "x", 2)), (None, (4000, "new", None)),
    }
    assert differing_rows(store, frames[0], frames[0], ["id"]).count() == 0


def test_loads_behind_a_watermark_lose_late_rows(spark, store):
    rows = [
        ("d1", 1, "a", "2026-01-05 00:00:00"), ("d1", 2, "b", "bad"), ("d1", 3, "c", "2026-01-01 00:00:00"),
        ("d2", 1, "a2", "2026-01-05 00:00:00"), ("d2", 3, "late", "2026-01-04 00:00:00"), ("d2", 4, "late", "2026-01-02 00:00:00"),
        ("d2", 5, "ok", "2026-01-06 00:00:00"), ("d3", 2, "b2", "2026-01-07 00:00:00"), ("d3", 6, None, None),
    ]
    extracts = spark.createDataFrame(rows, "extract_day string, id long, name string, created_at string")
    assert {tuple(row) for row in lost_rows(store, extracts, "people", "id").collect()} == {
        ("people", "1", "stale", "name"), ("people", "3", "stale", "name, created_at"),
        ("people", "4", "missing", None), ("people", "6", "missing", None),
    }
    assert lost_rows(store, extracts.limit(0), "people", "id").count() == 0
