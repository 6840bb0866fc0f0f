"""Bronze: raw tables landed as they are, and the upserted address table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.parsing import parse_timestamp
from lumbung.operators.incremental import upsert_ranked
from lumbung.sources.address_files import file_date, lines_from_table
from lumbung.sources.schemas import ADDRESS_FILE

ADDRESS_COLUMNS = [f.name for f in ADDRESS_FILE.fields]
# Stored with each bronze address row: the file and line it was landed from.
LINEAGE_COLUMNS = ["_file_name", "_line_no"]

def address_order() -> list:
    """Which line wins an id: the newest created_at (unparseable lowest), then the
    earliest file by the date in its name, then its name, then the lowest line."""
    return [
        parse_timestamp("created_at").desc_nulls_last(),
        file_date("_file_name").asc_nulls_last(),
        F.col("_file_name").asc_nulls_last(),
        F.col("_line_no").asc_nulls_last(),
    ]


def land_address_lines(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upserts typed drop lines into the bronze address table on `id`.

    A stored row is replaced only by a line with a strictly newer created_at;
    between equal times the earlier file and then the lower line win, which is
    what loading the files one at a time in date order gives. Because the rule
    ranks stored and new lines together, replaying a file changes nothing and
    files may arrive in any order or in any grouping. Lines with a NULL id are
    appended once each, remembered by their file and line.
    """
    batch = lines.select(
        *ADDRESS_COLUMNS,
        F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"),
    )
    # One ranking of all rows, so that the files are read only once.
    rows = batch.withColumn("_new", F.lit(True))
    if stored is not None:
        rows = stored.withColumn("_new", F.lit(False)).unionByName(rows)
    loose = F.col("id").isNull()
    rows = rows.withColumns({f"_loose{c}": F.when(loose, F.col(c)) for c in LINEAGE_COLUMNS})
    order = [F.when(loose, F.col("_new")).asc_nulls_first(), *address_order(), F.col("_new").asc()]
    landed = upsert_ranked(None, rows, ["id", *[f"_loose{c}" for c in LINEAGE_COLUMNS]], order)
    return landed.select(*ADDRESS_COLUMNS, *LINEAGE_COLUMNS)


def customer_addresses_raw(address_drops: DataFrame) -> DataFrame:
    """The bronze address table after landing every drop line held in a table."""
    return land_address_lines(None, lines_from_table(address_drops))


def address_table_view(bronze: DataFrame) -> DataFrame:
    """The bronze address table as its users see it, without lineage columns."""
    return bronze.select(*ADDRESS_COLUMNS)


# Reference SQL (DuckDB): the bronze address table from the drop lines.
CUSTOMER_ADDRESSES_RAW_SQL = r"""
WITH one_line AS (
  SELECT * FROM address_drops
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY id DESC NULLS LAST,
    customer_id DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
    province DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
mapped AS (
  SELECT file_name, line_no, id, customer_id,
    CASE WHEN address IN ('', 'NULL', 'null') THEN NULL ELSE address END AS address,
    CASE WHEN city IN ('', 'NULL', 'null') THEN NULL ELSE city END AS city,
    CASE WHEN province IN ('', 'NULL', 'null') THEN NULL ELSE province END AS province,
    CASE WHEN created_at IN ('', 'NULL', 'null') THEN NULL ELSE created_at END AS created_at
  FROM one_line),
keyed AS (
  SELECT * FROM mapped WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      THEN try_cast(created_at AS TIMESTAMP) END DESC NULLS LAST,
    strptime(regexp_extract(file_name, '(\d{8})\.csv$', 1), '%Y%m%d') ASC,
    file_name ASC, line_no ASC) = 1)
SELECT id, customer_id, address, city, province, created_at FROM keyed
UNION ALL
SELECT id, customer_id, address, city, province, created_at FROM mapped WHERE id IS NULL
"""
