"""Removes lines that an earlier document already holds.

An index remembers a hash of every line seen so far, with the document that holds it. It is
kept as sorted runs in levels: each new batch of lines is merged against all runs (an anti
join on sorted buckets, which leaves the runs where they are), and what it brings becomes a
new run. A level that is full is compacted into one run of the next level, so a line takes
part in few rewrites, and a batch meets few runs, however long the index grows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.expressions import bind, lower_ascii
from lumbung.llm.storage import scratch_path
from lumbung.sources.buckets import default_buckets, read_buckets, write_buckets
from lumbung.sources.store import TableStore

BLANKS = " \t\n\x0b\x0c\r"
MIN_LENGTH = 10
# Two 64-bit hashes tell lines of the whole corpus apart.
HASH = ["hash", "check"]
# Stands for the id of rows without one, which come after all others.
NO_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """What makes lines equal: blanks at both ends and the case of A to Z don't count. NULL if too short."""
    key = lower_ascii(F.btrim(line, F.lit(BLANKS)))
    return F.when(F.char_length(key) >= MIN_LENGTH, key)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineIndex:
    """Hashes of the lines seen so far (`hash, check, owner`), as sorted runs in levels.

    The list of runs is a versioned table of `store`: a batch counts once its list is
    written, and one that fails leaves the former list readable. An index that exists
    under `store` is continued, in the same session or in a later one.
    """

    def __init__(self, store: TableStore, fan_in: int = 3):
        self.store, self.fan_in = store, fan_in
        listed = store.read_or_none("lines", "runs")
        rows = [] if listed is None else listed.orderBy("number").collect()
        self.runs = [(row.level, row.path) for row in rows]
        self.buckets = rows[0].buckets if rows else default_buckets(store.spark)

    def read(self, path: str) -> DataFrame:
        return read_buckets(self.store.spark, HASH, self.buckets, path)

    def _write(self, lines: DataFrame, level: int) -> tuple[int, str]:
        path = f"{self.store.root}/lines/level-{level}-{uuid.uuid4().hex[:12]}"
        write_buckets(lines, HASH, self.buckets, path)
        return level, path

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds lines (`hash, check, owner`) that no run holds yet, and returns them.

        Of lines that the batch repeats, the one with the smallest owner counts. They are
        reduced before the shuffle, so a line of very many documents costs no more than others.
        A line that a run holds for the same owner is returned too: adding a batch again, as
        after a failure, gives the same lines.
        """
        fresh = lines.groupBy(*HASH).agg(F.min("owner").alias("owner"))
        for _, path in self.runs:
            held = self.read(path).toDF("held", "held_check", "holder")
            same = (F.col("hash") == F.col("held")) & (F.col("check") == F.col("held_check"))
            fresh = fresh.join(held, same & (F.col("owner") != F.col("holder")), "left_anti")
        runs = [*self.runs, self._write(fresh, 0)]
        added = runs[-1][1]
        while [level for level, _ in runs[-self.fan_in:]] == [runs[-1][0]] * self.fan_in:
            merged = self._union([path for _, path in runs[-self.fan_in:]])
            merged = merged.groupBy(*HASH).agg(F.min("owner").alias("owner"))
            runs[-self.fan_in:] = [self._write(merged, runs[-1][0] + 1)]
        listed = [(number, level, path, self.buckets) for number, (level, path) in enumerate(runs)]
        schema = "number int, level int, path string, buckets int"
        self.store.write(self.store.spark.createDataFrame(listed, schema).coalesce(1), "lines", "runs")
        self.runs = runs
        return self.read(added)

    def _union(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.read(path) for path in paths])


def _kept_positions(lines: Column, owned: Column) -> Column:
    """Positions of the lines to keep: short ones, and those whose hash is in `owned`.

    Owned hashes are sorted together with the lines' hashes, in front of equal ones, so
    each run of equal hashes shows at its start whether it stays. No step compares every
    line with every hash, so long documents take no more time a line than short ones.
    """
    marks = F.transform(owned, lambda h: F.struct(h.alias("hash"), F.lit(-1).alias("at")))
    places = F.transform(lines, lambda line, at: F.struct(_hash(line_key(line)).alias("hash"), at.alias("at")))

    def pick(run_of):
        starts = F.filter(
            F.sequence(F.lit(0), F.size(run_of) - 1),
            lambda i: F.when(i == 0, True).otherwise(~F.get(run_of, i)["hash"].eqNullSafe(F.get(run_of, i - 1)["hash"])),
        )
        return bind(starts, lambda start: F.flatten(F.filter(
            F.transform(start, lambda a, i: F.slice(run_of, a + 1, F.coalesce(F.get(start, i + 1), F.size(run_of)) - a)),
            lambda run: run[0]["hash"].isNull() | (run[0]["at"] < 0),
        )))

    kept = bind(F.sort_array(F.concat(marks, places)), pick)
    return F.sort_array(F.filter(F.transform(kept, lambda place: place["at"]), lambda at: at >= 0))


def _hash(key: Column) -> Column:
    return F.when(key.isNotNull(), F.xxhash64(key))


def hashed_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`hash, check, owner` of every line that is long enough to count."""
    owner = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    keys = docs.select(owner.alias("owner"), F.explode(_lines(F.col(text))).alias("line")).select(
        "owner", line_key(F.col("line")).alias("key")
    )
    return keys.where(F.col("key").isNotNull()).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("check"), "key").alias("check"), "owner"
    )


def keep_owned_lines(docs: DataFrame, owned: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with only the lines that `owned` (`hash, check, owner`) gives them, and short ones.

    Adds `n_lines` (before) and `n_dropped`, in place of columns with these names.
    """
    given = owned.groupBy("owner").agg(F.collect_list("hash").alias("hashes"))
    rows = docs.select(F.struct("*").alias("row"))
    owner = F.coalesce(F.col(f"row.{doc_id}").cast("long"), F.lit(NO_ID))
    lines = _lines(F.col(f"row.{text}"))
    hashes = F.coalesce("hashes", F.array().cast("array<bigint>"))
    kept = bind(lines, lambda every: bind(_kept_positions(every, hashes), lambda at: F.struct(
        F.array_join(F.transform(at, lambda i: F.get(every, i)), "\n").alias("text"),
        F.size(every).cast("long").alias("n_lines"),
        (F.size(every) - F.size(at)).cast("long").alias("n_dropped"),
    )))
    joined = rows.join(given, owner == F.col("owner"), "left").select("row", kept.alias("kept"))
    columns = [F.col("kept.text").alias(text) if c == text else F.col(f"row.`{c}`")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, "kept.n_lines", "kept.n_dropped")


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, batches: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` without the lines that a document with a smaller id, or the index, already holds.

    Lines of fewer than ten characters always stay. A document keeps every line it holds
    first, repeats included. The ids are taken in rising order in `batches` parts, each of
    which joins the index as one run; the index may hold lines of earlier calls.

    A NULL text counts as one empty line. Rows that share an id count as one document, rows
    without an id as one that comes last. Other columns stay; `n_lines` and `n_dropped` are added.
    """
    bounds = docs.select(F.percentile_approx(F.col(doc_id).cast("long"), [i / batches for i in range(1, batches)])).first()[0]
    batch = sum(((F.col("owner") > bound).cast("int") for bound in bounds or []), F.lit(0))
    path = scratch_path(docs.sparkSession, "lines")
    hashed_lines(docs, doc_id, text).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = docs.sparkSession.read.schema("hash long, check long, owner long, batch int").parquet(path)
    added = [index.add(lines.where(F.col("batch") == i).drop("batch")) for i in range(batches)]
    return keep_owned_lines(docs, reduce(DataFrame.unionByName, added), doc_id, text)
