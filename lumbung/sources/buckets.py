"""Tables stored in sorted buckets of a key, so that a join on the key need not shuffle them again.

The rows of a key always lie in the same bucket. A join of two tables with equally many
buckets, or of one with an input shuffled into as many partitions, reads bucket by bucket.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def default_buckets(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, so that shuffled inputs line up with them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _table_name(path: str) -> str:
    """Catalog name of the table at `path`; the session's catalog is what knows about buckets."""
    return "bucketed_" + re.sub(r"\W", "_", path.split(":", 1)[-1]).strip("_").lower()


def write_buckets(df: DataFrame, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """Writes `df` to the new folder `path`, bucketed and sorted by `keys`, and returns it as read back.

    An input that is already partitioned by `keys` into as many parts is written without a shuffle,
    one file a bucket.
    """
    name = _table_name(path)
    df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """The table that `write_buckets` left at `path`, also in a session that didn't write it."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        by = ", ".join(f"`{key}`" for key in keys)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)
