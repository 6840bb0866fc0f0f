"""What loads behind a watermark lose, found by comparing them with complete loads of the same extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_timestamp
from lumbung.operators.incremental import EPOCH
from lumbung.operators.reconcile import differing_rows
from lumbung.plans.daily_extracts import EXTRACTS
from lumbung.sources.store import TableStore
from lumbung.sources.tables import read_raw


def complete_load(extracts: DataFrame, key: str) -> DataFrame:
    """The newest row of each key over all extract days; of equal times the greatest row in column order."""
    columns = [name for name in extracts.columns if name != "extract_day"]
    newest = F.max(F.struct(parse_timestamp("created_at").alias("time"), F.struct(*columns).alias("row")))
    return extracts.groupBy(F.col(key).alias("_key")).agg(newest.alias("newest")).select("newest.row.*")


def watermark_load(extracts: DataFrame, key: str) -> DataFrame:
    """What daily loads leave that take only rows newer than all stored ones; the first takes every row.

    A load stores the newest row, or none, so the watermark of a day is the greatest time of
    all earlier days. With these few values known, one pass finds each key's last accepted row.
    """
    columns = [name for name in extracts.columns if name != "extract_day"]
    time = parse_timestamp("created_at")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = extracts.groupBy(F.col("extract_day").alias("day")).agg(F.max(time).alias("latest")).select(
        "day", F.coalesce(F.max("latest").over(so_far), ntz(EPOCH)).alias("mark"), F.row_number().over(
            Window.orderBy("day")).alias("run"),
    )
    taken = extracts.join(marks, F.col("extract_day") == F.col("day")).where((F.col("run") == 1) | (time > F.col("mark")))
    last = F.max(F.struct("run", time.alias("time"), F.struct(*columns).alias("row")))
    return taken.groupBy(F.col(key).alias("_key")).agg(last.alias("last")).select("last.row.*")


def lost_rows(store: TableStore, extracts: DataFrame, name: str, key: str) -> DataFrame:
    """Keys that a watermark load lacks (`missing`) or holds an old row of (`stale`), with the columns that differ."""
    complete = store.write(complete_load(extracts, key), "complete", name)
    marked = store.write(watermark_load(extracts, key), "watermark", name)
    changed = F.concat_ws(", ", *[
        F.when(~F.col(f"left.{column}").eqNullSafe(F.col(f"right.{column}")), F.lit(column)) for column in complete.columns
    ])
    missing = F.col("right").isNull()
    return differing_rows(store, complete, marked, [key]).select(
        F.lit(name).alias("table_name"), F.col(f"left.{key}").cast("string").alias("row_key"),
        F.when(missing, "missing").otherwise("stale").alias("difference"), F.when(~missing, changed).alias("changed_columns"),
    )


def audit_watermark_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Audits the loads of all daily extracts."""
    store = run_store(spark, "load-audit")
    return reduce(DataFrame.unionByName, [
        lost_rows(store, read_raw(spark, folder, name), name, key) for name, (_, key) in EXTRACTS.items()
    ])
