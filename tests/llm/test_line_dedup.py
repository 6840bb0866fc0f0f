"""Repeated lines against a plain loop over documents; all texts are made up for the tests."""

import random
import time

import pytest

from lumbung.config import run_store
from lumbung.llm.line_dedup import LineIndex, drop_repeated_lines

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """Kept text, lines and dropped lines per document, in one pass in order of the ids."""
    owner, result = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
            if len(key) < 10 or owner.setdefault(key, doc_id) == doc_id:
                kept.append(line)
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def found(df):
    return {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in df.collect()}


@pytest.fixture()
def index(spark):
    return LineIndex(run_store(spark, "lines"), fan_in=2)


def test_equals_a_plain_loop(spark, index):
    draw = random.Random(5)
    pool = ["short", "", "  ", "A license line of the corpus", "a LICENSE line of the corpus \t", "ÉTÉ chaud et sec",
            "été chaud et sec", "exactly 10", "nine char", "\x0bpadded line here\x0c", " padded line here"]
    pool += [f"line number {n} of the pool" for n in range(40)]
    rows = [(i, None if i % 17 == 0 else "\n".join(draw.choices(pool, k=draw.randrange(12)))) for i in range(-20, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(drop_repeated_lines(docs, index, batches=5)) == expected(rows)


def test_later_batches_meet_the_stored_runs(spark, index):
    days = [[(10 * day + i, f"shared by all days\nonly on day {day} and {i % 3}") for i in range(6)] for day in range(5)]
    got = {}
    for rows in days:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        index = LineIndex(index.store, index.fan_in)
        got |= found(drop_repeated_lines(docs, index, batches=1))
    assert got == expected([row for rows in days for row in rows])
    assert [level for level, _ in index.runs] == [2, 0]
    again = spark.createDataFrame(days[-1], "doc_id long, text string")
    assert found(drop_repeated_lines(again, index, batches=1)).items() <= got.items()


def test_odd_rows_and_columns(spark, index):
    rows = [(1, "the same line", "x", 5), (1, "the same line", "y", 5), (None, "the same line\nkept without id", "z", 5),
            (None, None, None, None), (2, "the same line\n", "w", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, n_lines int")
    got = sorted((r.doc_id or 9, r.owner or "", r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, index).collect())
    assert got == [(1, "x", "the same line", 1, 0), (1, "y", "the same line", 1, 0), (2, "w", "", 2, 1),
                   (9, "", "", 1, 0), (9, "z", "kept without id", 2, 1)]
    assert drop_repeated_lines(docs.limit(0), index).collect() == []


def test_long_documents_take_linear_time(spark, index):
    text = "\n".join(f"this is line {n} of a long text" for n in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    started = time.monotonic()
    assert found(drop_repeated_lines(docs, index)) == {1: (text, 100_000, 0), 2: ("", 100_000, 100_000)}
    assert time.monotonic() - started < 60


def test_runs_are_joined_without_a_shuffle(spark, index):
    lines = spark.range(1000).selectExpr("xxhash64(id) AS hash", "id AS check", "id AS owner")
    index.add(lines)
    stored = index.read(index.runs[0][1])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lines.groupBy("hash", "check").count().join(stored, ["hash", "check"], "left_anti")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
