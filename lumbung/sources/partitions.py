"""Tables stored in parts, of which a write replaces only those that it touches.

A table's parts (say, one per month) are Parquet folders of their own. A small versioned list
says which folder holds each part. A write puts the new content of the touched parts into new
folders and then stores the next version of the list. Until then readers see the former list,
so a write that fails changes nothing; all other parts keep their files. Any two
versions can be compared by reading the parts that differ.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumbung.sources.store import TableStore

NO_VALUE = "__none__"
_PART = "_part"
_LIST = "value string, path string, rows long, columns string, built_from long"


@dataclass(frozen=True)
class Part:
    """Where the rows of one part lie, and how many there are."""

    path: str
    rows: int


@dataclass(frozen=True)
class Version:
    """One state of a table: its parts by value, its columns, and the source version it was built from."""

    number: int
    parts: dict[str | None, Part]
    schema: StructType | None
    built_from: int | None


class PartitionedTable:
    """The table `layer.name` of a store, cut into parts by the text that `by` gives for each row.

    Values of `by` become folder names: letters, digits, `_`, `.` and `-`. Rows for which it is NULL form
    a part of their own.
    """

    def __init__(self, store: TableStore, layer: str, name: str, by: Column):
        self.store, self.layer, self.name, self.by = store, layer, name, by
        # Stored versions never change, so each is read once.
        self._known = {0: Version(0, {}, None, None)}

    def version(self, number: int | None = None) -> Version:
        """The given version, or the latest; version 0 is the table before its first write."""
        listed = f"{self.name}.parts"
        number = (self.store.version(self.layer, listed) or 0) if number is None else number
        if number not in self._known:
            rows = self.store.read(self.layer, listed, number).collect()
            parts = {row.value: Part(row.path, row.rows) for row in rows if row.path is not None}
            schema = StructType.fromJson(json.loads(rows[0].columns))
            self._known[number] = Version(number, parts, schema, rows[0].built_from)
        return self._known[number]

    def read(self, values: Collection[str | None] | None = None, version: Version | None = None) -> DataFrame | None:
        """The rows of the given parts, or of all; None before the first write."""
        version = version or self.version()
        if version.schema is None:
            return None
        paths = [part.path for value, part in version.parts.items() if values is None or value in values]
        if not paths:
            return self.store.spark.createDataFrame([], version.schema)
        return self.store.spark.read.schema(version.schema).parquet(*paths)

    def replace(self, rows: DataFrame | None, values: Collection[str | None], built_from: int | None = None) -> Version:
        """Makes `rows` the whole content of the parts `values`; parts left without rows disappear.

        Columns that the table lacks are added to it, NULL in all older rows; it keeps its own.
        """
        old = self.version()
        parts = {value: part for value, part in old.parts.items() if value not in values}
        schema = old.schema
        if rows is not None:
            known = set() if schema is None else set(schema.names)
            schema = StructType(list(schema or []) + [field for field in rows.schema if field.name not in known])
            parts |= self._write(rows, values)
        columns = schema.json()
        listed = [(value, part.path, part.rows, columns, built_from) for value, part in parts.items()]
        listed = listed or [(None, None, 0, columns, built_from)]
        self.store.write(self.store.spark.createDataFrame(listed, _LIST).coalesce(1), self.layer, f"{self.name}.parts")
        return self.version()

    def _write(self, rows: DataFrame, values: Collection[str | None]) -> dict[str | None, Part]:
        folder = f"{self.store.table_path(self.layer, self.name)}/{uuid.uuid4().hex}"
        # Rebalancing gives each part few files, and splits a part that holds much of the rows.
        marked = rows.withColumn(_PART, F.coalesce(self.by, F.lit(NO_VALUE))).hint("rebalance", _PART)
        marked.write.partitionBy(_PART).parquet(folder)
        written = self.store.spark.read.schema(f"{_PART} string").parquet(folder).groupBy(_PART).count().collect()
        unusable = [row[_PART] for row in written if not re.fullmatch(r"[\w.-]+", row[_PART])]
        if unusable:
            raise ValueError(f"not usable as names of parts: {unusable}")
        found = {None if row[_PART] == NO_VALUE else row[_PART]: Part(f"{folder}/{_PART}={row[_PART]}", row["count"])
                 for row in written}
        if not set(found) <= set(values):
            raise ValueError(f"rows of parts that are not replaced: {sorted(set(found) - set(values), key=str)}")
        return found


def same_key(left: str, right: str, keys: Sequence[str]) -> Column:
    """Equality of the keys of two aliased frames; NULL equals NULL."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return condition


def upsert_parts(
    table: PartitionedTable, batch: DataFrame, keys: Sequence[str], ranks: Sequence[str] | None = None
) -> DataFrame:
    """Upserts `batch` (one row per key) and returns its rows that changed the table, with `_from` and `_to`.

    A stored row gives way to a batch row that ranks above it: the greater one in the columns
    `ranks`, compared in turn, NULL lowest. Without `ranks` any row that differs replaces it.
    `_to` is the part a row went to, `_from` that of the row it replaced, and `_new` says that there was none.

    Of parts that are not touched only keys and compared columns are read. The stored
    side is filtered by the batch's keys first, which for a small batch takes no shuffle.
    """
    compared = F.struct(*(ranks or [name for name in batch.columns if name not in keys]))
    held = table.read()
    if held is None:
        judged = batch.withColumn("_from", F.lit(None).cast("string")).withColumn("_new", F.lit(True))
    else:
        brought = [field for field in batch.schema if field.name not in held.columns]
        held = held.select("*", *[F.lit(None).cast(field.dataType).alias(field.name) for field in brought])
        wanted = batch.select(*keys).alias("wanted")
        known = held.select(*keys, compared.alias("_held"), table.by.alias("_from")).alias("known")
        known = known.join(wanted, same_key("known", "wanted", keys), "left_semi").alias("known")
        joined = batch.select("*", compared.alias("_mine")).alias("batch").join(known, same_key("batch", "known", keys), "left")
        wins = F.col("_mine") > F.col("_held") if ranks else ~F.col("_mine").eqNullSafe(F.col("_held"))
        new = F.col("_held").isNull()
        judged = joined.where(new | wins).select("batch.*", "_from", new.alias("_new")).drop("_mine")
    changes = table.store.write(judged.withColumn("_to", table.by), "staging", f"{table.name}_changes")
    touched = {row[0] for row in changes.select("_to").union(changes.where("NOT _new").select("_from")).distinct().collect()}
    if touched:
        replace_rows(table, changes.drop("_from", "_to", "_new"), keys, touched)
    return changes


def replace_rows(
    table: PartitionedTable, rows: DataFrame, keys: Sequence[str], values: Collection[str | None],
    gone: Column | None = None, built_from: int | None = None,
) -> Version:
    """Puts `rows` in the place of stored rows with their keys, in the parts `values`; rows marked `gone` only leave."""
    held = table.read(values)
    fresh = rows if gone is None else rows.where(~gone)
    if held is not None:
        kept = held.alias("held").join(rows.select(*keys).alias("rows"), same_key("held", "rows", keys), "left_anti")
        fresh = kept.unionByName(fresh, allowMissingColumns=True)
    return table.replace(fresh, values, built_from)


def changed_rows(table: PartitionedTable, before: Version, after: Version) -> DataFrame | None:
    """The rows by which two versions differ, from the parts that differ, with `_sign` 1 (came) or -1 (went).

    Rows that a rewritten part kept appear once with each sign, so they cancel out in sums.
    """
    values = {
        value for value in before.parts.keys() | after.parts.keys() if before.parts.get(value) != after.parts.get(value)
    }
    came, went = table.read(values, after), table.read(values, before)
    signed = [rows.withColumn("_sign", F.lit(sign)) for rows, sign in ((came, 1), (went, -1)) if rows is not None]
    if len(signed) < 2:
        return signed[0] if signed else None
    return signed[0].unionByName(signed[1], allowMissingColumns=True)
