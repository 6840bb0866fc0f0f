"""As-of joins against a loop over all rows; the rows are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lumbung.operators.joins import as_of_join


def test_equals_a_plain_search_however_the_rows_are_cut(spark):
    draw = random.Random(2)
    history = [(draw.choice([1, 1, 1, 2, None]), since, draw.choice(["x", "y", None]), since) for since in range(0, 200, 3)]
    facts = [(draw.choice([1, 1, 1, 2, 3, None]), draw.randrange(-5, 210), "x") for _ in range(300)]
    facts += facts[:20]

    def held(key, at):
        known = [row for row in history if row[0] == key and row[1] < at]
        return max(known, key=lambda row: row[1])[2:] if known else (None, None)

    wanted = Counter((key, at, place, *held(key, at)) for key, at, place in facts)
    left = spark.createDataFrame(facts, "key long, at long, value string").withColumnRenamed("value", "note")
    right = spark.createDataFrame(history, "key long, since long, value string, number long")
    joined = as_of_join(left, F.col("at"), right, F.col("since"), ["key"], ["value", "number"])
    assert Counter(tuple(row) for row in joined.collect()) == wanted
    assert as_of_join(left, F.col("at"), right.limit(0), F.col("since"), ["key"], ["value"]).where("value IS NULL").count() == 320
