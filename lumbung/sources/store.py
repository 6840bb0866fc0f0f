"""Warehouse tables as versioned Parquet folders under one root.

Each write of a table goes to a new folder `<root>/<layer>/<table>/v=<n>`; a
version counts once Spark's `_SUCCESS` marker is in it. Readers take the newest
complete version, so a job may read a table and write its next version in the
same plan (an upsert), and a job that dies mid-write leaves the previous version
readable. Because each read starts from written files, it also cuts the lineage
of long load chains.

Paths may be on any Hadoop file system the session can reach (HDFS, object
stores, a shared mount); listing goes through the Hadoop FileSystem API.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class TableStore:
    """Bronze, silver and gold tables kept under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        """Folder of a table, holding one sub-folder per version."""
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        """The Hadoop file system of `path`, or None when the session has no JVM gateway."""
        try:
            sc = self.spark.sparkContext
            jvm = sc._jvm
            hadoop_conf = sc._jsc.hadoopConfiguration()
        except Exception:
            return None, None
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(hadoop_conf), jpath

    def _list(self, layer: str, name: str) -> list[tuple[str, bool, bool]]:
        """(entry name, is a folder, has a `_SUCCESS` marker) for each entry of the table folder."""
        fs, jpath = self._fs(self.table_path(layer, name))
        if fs is None:
            local = _local(self.table_path(layer, name))
            if not os.path.isdir(local):
                return []
            return [
                (e, os.path.isdir(os.path.join(local, e)), os.path.exists(os.path.join(local, e, "_SUCCESS")))
                for e in os.listdir(local)
            ]
        if not fs.exists(jpath):
            return []
        return [
            (st.getPath().getName(), st.isDirectory(), fs.exists(st.getPath().suffix("/_SUCCESS")))
            for st in fs.listStatus(jpath)
        ]

    def _versions(self, layer: str, name: str) -> list[int]:
        return sorted(
            int(m.group(1))
            for entry, is_dir, done in self._list(layer, name)
            if is_dir and done and (m := _VERSION.match(entry))
        )

    def _next_version(self, layer: str, name: str) -> int:
        seen = [int(m.group(1)) for entry, _, _ in self._list(layer, name) if (m := _VERSION.match(entry))]
        return max(seen, default=0) + 1

    # -- reads and writes --------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        """True when the table has a complete version."""
        return bool(self._versions(layer, name))

    def version(self, layer: str, name: str) -> int | None:
        """Number of the newest complete version, or None."""
        versions = self._versions(layer, name)
        return versions[-1] if versions else None

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        """The given version of the table, or the newest complete one."""
        latest = version or self.version(layer, name)
        if latest is None:
            raise FileNotFoundError(f"no stored version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(f"{self.table_path(layer, name)}/v={latest:06d}")

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        """The newest complete version, or None when there is none."""
        return self.read(layer, name) if self.exists(layer, name) else None

    def write_many(
        self, tables: Mapping[tuple[str, str], DataFrame], parallelism: int = 4
    ) -> dict[tuple[str, str], DataFrame]:
        """Writes independent tables as concurrent Spark jobs and returns them as read back.

        Small tables leave most of a cluster idle when written one after another;
        submitting them together lets the scheduler run their tasks side by side.
        """
        items = list(tables.items())
        if len(items) <= 1 or parallelism <= 1:
            return {key: self.write(df, *key) for key, df in items}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
            futures = {key: pool.submit(self.write, df, *key) for key, df in items}
            return {key: f.result() for key, f in futures.items()}

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Stores `df` as the next version of the table and returns that version as read back."""
        version = self._next_version(layer, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(layer, name)}/v={version:06d}")
        return self.read(layer, name)


def write_table(
    store: TableStore,
    df: DataFrame,
    layer: str,
    name: str,
    loaded_at,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stores `df` with a `_loaded_at` stamp (zone-less wall time) as the table's next version."""
    from lumbung.functions.literals import ntz

    return store.write(df.withColumn("_loaded_at", ntz(loaded_at)), layer, name, partition_by)
