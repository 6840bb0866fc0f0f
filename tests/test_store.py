"""Versioned tables: readers see only complete versions; writes never reuse a number."""

import os

from lumbung.sources.store import TableStore


def test_unfinished_version_is_ignored_and_skipped(spark, store):
    first = store.write(spark.createDataFrame([(1,)], "a int"), "silver", "t")
    assert [r.a for r in first.collect()] == [1]
    # A writer that died mid-way leaves a version folder without its _SUCCESS marker.
    path = store.table_path("silver", "t")
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(os.path.join(local, "v=000002"))
    assert store.version("silver", "t") == 1
    assert [r.a for r in store.read("silver", "t").collect()] == [1]
    store.write(spark.createDataFrame([(3,)], "a int"), "silver", "t")
    assert store.version("silver", "t") == 3
    assert [r.a for r in store.read("silver", "t").collect()] == [3]


def test_write_many_writes_each_table_once(spark, store):
    tables = {("gold", f"m{i}"): spark.createDataFrame([(i,)], "a int") for i in range(5)}
    written = store.write_many(tables)
    assert {key: [r.a for r in df.collect()] for key, df in written.items()} == {
        ("gold", f"m{i}"): [i] for i in range(5)
    }
    assert all(store.version("gold", f"m{i}") == 1 for i in range(5))


def test_missing_table_reads_as_none(spark, store):
    assert store.read_or_none("bronze", "nothing") is None
    assert not store.exists("bronze", "nothing")
    assert isinstance(store, TableStore)


def test_cluster_session_without_shared_folder_is_refused():
    import pytest

    from lumbung.config import shared_folder

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(Session())
