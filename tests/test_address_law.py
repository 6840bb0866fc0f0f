"""Landing all drop lines at once equals loading the files one at a time in date order."""

import datetime as dt
import random

from pyspark.sql.types import StructType

from lumbung.plans.bronze import address_table_view, land_address_lines
from lumbung.sources.address_files import CSV_OPTIONS, FILE_GLOB, LISTING_TASKS, few_listing_tasks, read_address_files, typed_lines
from lumbung.sources.schemas import ADDRESS_DROPS, ADDRESS_FILE


def sequential(lines):
    """Files in order of (date in name, name); per file the newest line per id (lower line on ties);
    a stored row is replaced only by a strictly newer created_at; NULL ids are appended once."""
    def ts(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f") if text else None
        except ValueError:
            return None

    files = sorted({l[0] for l in lines}, key=lambda f: (f.split("_")[-1], f))
    stored, loose = {}, {}
    for f in files:
        mine = sorted((l for l in lines if l[0] == f), key=lambda l: l[1])
        best = {}
        for l in mine:
            if l[2] is None:
                loose.setdefault((l[0], l[1]), l)
                continue
            cur = best.get(l[2])
            key = ts(l[7])
            if cur is None or (key is not None and (ts(cur[7]) is None or key > ts(cur[7]))):
                best[l[2]] = l
        for i, l in best.items():
            cur = stored.get(i)
            if cur is None or (ts(l[7]) is not None and (ts(cur[7]) is None or ts(l[7]) > ts(cur[7]))):
                stored[i] = l
    rows = list(stored.values()) + list(loose.values())
    return sorted((tuple(r[2:]) for r in rows), key=repr)


def test_one_shot_landing_equals_sequential_loads(spark):
    rng = random.Random(3)
    # Lines below are made up for the test.
    lines, seen = [], set()
    for _ in range(600):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        name = f"branch_{rng.randint(0, 3):03d}/customer_addresses_{day:%Y%m%d}.csv"
        line = rng.randint(1, 6)
        if (name, line) in seen:
            continue
        seen.add((name, line))
        stamp = rng.choice([
            f"{day} 18:00:00.000", f"{day} 18:00:00.000", f"{day - dt.timedelta(days=rng.randint(0, 9))} 09:30:00.000",
            "2024-01-10 12:00:00.000", "", "bad",
        ])
        ident = rng.choice([None] + list(range(1, 40)))
        lines.append((name, line, ident, rng.randint(1, 9), f"Jl. {rng.randint(1, 99)}", "Kota", "Prov", stamp or None))
    df = spark.createDataFrame(lines, ADDRESS_DROPS)
    got = sorted((tuple(r) for r in address_table_view(land_address_lines(None, df)).collect()), key=repr)
    assert got == sequential(lines)


def test_landing_reads_each_line_once(spark):
    lines = spark.createDataFrame([("b/f.csv", 1, 1, 1, "a", "c", "p", "2025-01-01 00:00:00")], ADDRESS_DROPS)
    stored = land_address_lines(None, lines)
    plan = land_address_lines(stored, lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2


def test_column_names_are_read_in_the_header_only(spark):
    raw = spark.createDataFrame([("Id", "customerId", "b/f.csv"), ("1", "2", "b/f.csv")], "_c0 string, _c1 string, _path string")
    plan = typed_lines(raw, schema=StructType(ADDRESS_FILE.fields[:2]))._jdf.queryExecution().optimizedPlan().toString()
    naming = [line for line in plan.splitlines() if "regexp_replace" in line]
    assert naming and all("CASE WHEN (line_no" in line for line in naming)


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    # Files made up for the test.
    (tmp_path / "b").mkdir()
    for n in range(2 * LISTING_TASKS):
        (tmp_path / f"b/customer_addresses_{20250000 + n}.csv").write_text("id,customer_id,address,city,province,created_at\n1,1,a,c,p,x\n")
    context = spark.sparkContext

    def tasks(group, work):
        context.setJobGroup(group, group)
        work()
        context.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(context.statusTracker().getJobInfo, context.statusTracker().getJobIdsForGroup(group))
        return max(context.statusTracker().getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds)

    paths = f"{tmp_path}/{FILE_GLOB}"
    assert tasks("plain", lambda: spark.read.options(**CSV_OPTIONS).csv(paths)) == 2 * LISTING_TASKS
    assert tasks("few", lambda: read_address_files(spark, paths)) <= LISTING_TASKS
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with few_listing_tasks(spark):
        assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) == LISTING_TASKS
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
