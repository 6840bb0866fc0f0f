from lumbung.config import run_folder
from lumbung.sources.buckets import read_buckets, write_buckets


def test_stored_side_is_joined_without_a_shuffle(spark):
    path = run_folder(spark, "keys")
    written = write_buckets(spark.range(500).selectExpr("id AS key", "id * 2 AS value"), ["key"], 8, path)
    name = written.select("*")._jdf.queryExecution().analyzed().collectLeaves().head().catalogTable().get().identifier().table()
    spark.sql(f"DROP TABLE {name}")
    stored = read_buckets(spark, ["key"], 8, path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.range(400, 600).withColumnRenamed("id", "key").join(stored, "key")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
