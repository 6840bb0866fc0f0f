"""Daily customer-address CSV drops.

Branches drop one file a day, `<branch>/customer_addresses_YYYYMMDD.csv`, with the
header `id,customer_id,address,city,province,created_at`, commas between fields and
double quotes around fields that need them (a quote inside is doubled). The text
`NULL`, `null` and the empty field all mean NULL.

Files are read in one scan whatever their number; each keeps its own line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from lumbung.sources.schemas import ADDRESS_FILE

# Text that the address files use for a missing value.
NULL_TOKENS = ("", "NULL", "null")

FILE_PREFIX = "customer_addresses"
FILE_GLOB = f"*/{FILE_PREFIX}_*.csv"

CSV_OPTIONS = {
    # Headers are read as rows: each file's own header names its columns.
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


# Above 32 paths Spark lists each in a task of its own, and starting a task takes far longer than listing a file.
LISTING_TASKS = 64
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Files of reads defined inside, and of streams while they run inside, are listed in at most `LISTING_TASKS` tasks."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


def snake_case(name: Column) -> Column:
    """`Customer ID` and `customerId` become `customer_id`."""
    words = F.regexp_replace(F.trim(name), "([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(F.regexp_replace(words, "[^0-9A-Za-z]+", "_"), "^_|_$", ""))


def null_token(col: str | Column) -> Column:
    """NULL when the text is one of the null tokens, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NULL_TOKENS), c)


def file_date(file_name: str | Column) -> Column:
    """The day in a drop file's name (`..._YYYYMMDD.csv`), or NULL when it names none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_timestamp(F.regexp_extract(c, r"(\d{8})\.csv$", 1), F.lit("yyyyMMdd")).cast("date")


def daily_file_path(folder: str, branch: str, day) -> str:
    """Path of one branch's file for `day` (a date)."""
    return f"{folder.rstrip('/')}/{branch}/{FILE_PREFIX}_{day:%Y%m%d}.csv"


# The declared header, all text as read.
ADDRESS_FILE_TEXT = StructType([StructField(f.name, StringType(), True) for f in ADDRESS_FILE.fields])


def read_address_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    name_depth: int = 2,
    schema: StructType = ADDRESS_FILE,
) -> DataFrame:
    """Reads address files (paths or globs) into typed lines.

    Returns `file_name, line_no` plus the declared file columns. `file_name` is the
    last `name_depth` segments of the path (`branch/customer_addresses_...csv`) and
    `line_no` counts data lines from 1 within each file. Header names are taken in
    snake case; text fields map the null tokens to NULL and keep all other text,
    spaces and quotes included; ids that are empty or not whole numbers are NULL.
    `created_at` stays text. A named path that does not exist fails the read, and so
    does a file that lacks a declared column. Columns may stand in any order.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    with few_listing_tasks(spark):
        raw = spark.read.options(**CSV_OPTIONS).csv(paths)
    return typed_lines(raw.withColumn("_path", F.col("_metadata.file_path")), name_depth, schema)


def typed_lines(raw: DataFrame, name_depth: int = 2, schema: StructType = ADDRESS_FILE) -> DataFrame:
    """Types CSV rows read as text, headers included, with their file path in `_path`, into numbered lines.

    Rows of one file must arrive in file order (as a whole-file read gives them).
    """
    cells = F.array(*[F.col(c) for c in raw.columns if c != "_path"])
    by_file = Window.partitionBy("_path").orderBy("_pos")
    rows = raw.select(cells.alias("_cells"), "_path", F.monotonically_increasing_id().alias("_pos"))
    header = F.transform("_cells", snake_case)
    segments = "/".join([r"[^/]+"] * name_depth)
    # Read from the first row alone and handed to the others: names are slow to compare.
    layout = F.struct(
        F.regexp_extract("_path", rf"({segments})$", 1).alias("file_name"),
        F.struct(*[F.array_position(header, F.lit(f.name)).cast("int").alias(f.name) for f in schema.fields]).alias("places"),
    )
    numbered = rows.withColumn("line_no", (F.row_number().over(by_file) - 1).cast("int"))
    lines = numbered.withColumn("_layout", F.when(F.col("line_no") == 0, layout)).withColumn(
        "_layout", F.first("_layout").over(by_file)
    ).where(F.col("line_no") > 0)

    def field(f: StructField) -> Column:
        place = F.col("_layout")["places"][f.name]
        missing = F.raise_error(F.concat(F.lit(f"no column {f.name} in the header of "), F.col("_path"))).cast("string")
        text = null_token(F.when(place == 0, missing).otherwise(F.get("_cells", place - 1)))
        return (text if f.dataType == StringType() else text.try_cast(f.dataType)).alias(f.name)

    return lines.select(F.col("_layout.file_name"), "line_no", *[field(f) for f in schema.fields])


def read_daily_address_file(spark: SparkSession, folder: str, branch: str, day) -> DataFrame:
    """One branch's file for one day; fails when that file is absent."""
    return read_address_files(spark, daily_file_path(folder, branch, day))


def read_daily_csv(spark: SparkSession, folder: str, prefix: str, day, schema: StructType) -> DataFrame:
    """`<folder>/<prefix>_YYYYMMDD.csv` for `day`, read like the address files with any declared schema.

    Fails when the file is absent.
    """
    return read_address_files(spark, f"{folder.rstrip('/')}/{prefix}_{day:%Y%m%d}.csv", name_depth=1, schema=schema)


def lines_from_table(drops: DataFrame) -> DataFrame:
    """Drop lines held as a table with the file text as it stands.

    Rows that share `file_name` and `line_no` are one line; the greatest row in
    column order is kept. The null tokens of the text fields become NULL, as a
    CSV read would make them.
    """
    rest = [c for c in drops.columns if c not in ("file_name", "line_no")]
    one = drops.groupBy("file_name", "line_no").agg(F.max(F.struct(*rest)).alias("_r"))
    text = [f.name for f in ADDRESS_FILE.fields if f.dataType.simpleString() == "string"]
    return one.select(
        "file_name",
        "line_no",
        *[
            (null_token(F.col(f"_r.{c}")) if c in text else F.col(f"_r.{c}")).alias(c)
            for c in rest
        ],
    )
