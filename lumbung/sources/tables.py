"""Reading declared tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumbung.sources.schemas import RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the source."""


def conform(df: DataFrame, schema: StructType, source: str = "source") -> DataFrame:
    """Projects `df` onto a declared schema, failing when a declared column is missing.

    Names match case-insensitively; each column is cast to its declared type (a
    no-op when it already has it). Extra source columns are dropped, which lets
    Catalyst prune them from the scan.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"{source} lacks declared column(s): {', '.join(missing)}")
    return df.select(
        [F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scans a Parquet table and conforms it to `schema`."""
    return conform(spark.read.parquet(path), schema, source=path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads raw table `name` (`<folder>/<name>.parquet`) with its declared schema."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads an operational table over JDBC, split into ranges of a numeric key when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return conform(reader.load(), schema, source=table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Appends (or overwrites) a table in an operational database over JDBC."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
