"""Exact quantiles agree with Spark's own aggregate, whatever the split into pieces."""

import random

import pytest
from pyspark.sql import functions as F

from lumbung.operators.quantiles import exact_quantile


@pytest.mark.parametrize("quantile", [0, 0.5, 0.95, 1])
def test_equals_the_percentile_aggregate(spark, quantile):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *range(60)])) for _ in range(800)]
    df = spark.createDataFrame([*rows, ("one", 3), ("empty", None)], "g string, n int")
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("n", quantile).alias("q")).collect() if r.q is not None}
    assert {r.g: r.quantile_value for r in exact_quantile(df, "n", quantile, ["g"]).collect()} == pytest.approx(want)
    whole = df.agg(F.percentile("n", quantile)).first()[0]
    assert exact_quantile(df, "n", quantile).first()[0] == pytest.approx(whole)
