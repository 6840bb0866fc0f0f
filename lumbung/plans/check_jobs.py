"""The warehouse's named data checks, as runnable jobs over the raw-table folder.

Each job returns the violations of one check (empty when it passes), computed
with the generic checks in `lumbung.operators.checks` over the raw tables or over
the silver models built from them. `*_SQL` constants state the same results in
DuckDB SQL and serve as reference answers in the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_amount, parse_date, parse_timestamp
from lumbung.operators import checks as C
from lumbung.plans import silver
from lumbung.plans.bronze import CUSTOMER_ADDRESSES_RAW_SQL, address_table_view, customer_addresses_raw
from lumbung.plans.quality import MODELS, SERVICE_TYPES
from lumbung.plans.silver import (
    STG_AFTER_SALES_SQL,
    STG_CUSTOMERS_SQL,
    STG_SALES_SQL,
    amount_sql,
    date_sql,
    stg_customer_addresses_sql,
    ts_sql,
)
from lumbung.sources.tables import read_raw

# Time the freshness checks are judged at.
FRESHNESS_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)
# Days the ticket feed should cover without a gap: [start, end).
SERVICE_SPAN = (_dt.date(2021, 1, 1), _dt.date(2026, 8, 1))

# Customers whose vehicles are serviced under fleet contracts.
FLEET_CUSTOMERS = (1, 2, 3, 4)

# Known (city, province) pairs of the address feed, sentence-cased.
CITY_PROVINCE_PAIRS = (
    ("Kota lirang", "Jawa lor"),
    ("Sumber jati", "Jawa lor"),
    ("Tanah merang", "Banten kidul"),
    ("Kota sembada", "Banten kidul"),
    ("Pura kencana", "Daerah khusus ibu raya"),
    ("Kebon sari utara", "Daerah khusus ibu raya"),
    ("Kali wungu", "Jawa wetan"),
    ("Gunung larang", "Jawa wetan"),
    ("Batu kemuning", "Jawa tengah raya"),
    ("Rawa lumbu baru", "Jawa tengah raya"),
    ("Pangkal sari", "Sumatra kidul"),
    ("Muara jelita", "Sumatra kidul"),
    ("Tanjung élan", "Kepulauan sere"),
    ("Pulau mirah", "Kepulauan sere"),
)
# Known provinces, sentence-cased.
PROVINCES = (
    "Jawa lor",
    "Banten kidul",
    "Daerah khusus ibu raya",
    "Jawa wetan",
    "Jawa tengah raya",
    "Sumatra kidul",
    "Kepulauan sere",
)
# Island prefixes a landed province must start with.
PROVINCE_PREFIX_PATTERNS = ("Jawa %", "Banten %", "Sumatra %")
# Price text shapes: dotted thousands, or plain digits.
PRICE_PATTERNS = (r"^[0-9]{1,3}(\.[0-9]{3})*$", r"^[0-9]+$")
# Placeholder names entered instead of a real one.
NAME_PLACEHOLDERS = ("", "N/A", "TEST")
# Corrections are aged against this instant.
AGE_REFERENCE = _dt.datetime(2030, 1, 1, 0, 0, 0)


def _sales(spark, folder) -> DataFrame:
    return silver.stg_sales(read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT)


def _tickets(spark, folder) -> DataFrame:
    return silver.stg_after_sales(
        read_raw(spark, folder, "after_sales_raw"), read_raw(spark, folder, "sales_raw"), DEFAULT_LOADED_AT
    )


def _customers(spark, folder) -> DataFrame:
    return silver.stg_customers(read_raw(spark, folder, "customers_raw"), DEFAULT_LOADED_AT)


def _addresses(spark, folder) -> DataFrame:
    bronze = customer_addresses_raw(read_raw(spark, folder, "address_drops"))
    return silver.stg_customer_addresses(address_table_view(bronze), DEFAULT_LOADED_AT)


def _month(col) -> F.Column:
    return F.date_format(col, "yyyy-MM")


# Common CTE prefix for the reference SQL.
SILVER_CTES_SQL = f"""
WITH stg_sales AS ({STG_SALES_SQL}),
stg_after_sales AS ({STG_AFTER_SALES_SQL}),
stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_customer_addresses AS ({stg_customer_addresses_sql(CUSTOMER_ADDRESSES_RAW_SQL)})
"""

# ---------------------------------------------------------------------------
# Aggregates per group
# ---------------------------------------------------------------------------


def check_min_price_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose lowest silver price lies outside 100 million to 1 billion rupiah."""
    out = C.expect_column_min_to_be_between(
        _sales(spark, folder), "price", 100_000_000, 1_000_000_000, by=["model"], name="min_price"
    )
    return out.select("model", "min_price")


CHECK_MIN_PRICE_BY_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, min(price) AS min_price FROM stg_sales GROUP BY model
HAVING min(price) < 100000000 OR min(price) > 1000000000
"""


def check_max_service_date_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Service types (as stored) whose latest service date lies outside 2021 to 2026."""
    out = C.expect_column_max_to_be_between(
        _tickets(spark, folder), "service_date", _dt.date(2021, 1, 1), _dt.date(2026, 12, 31),
        by=["service_type"], name="max_service_date",
    )
    return out.select("service_type", "max_service_date")


CHECK_MAX_SERVICE_DATE_BY_TYPE_SQL = SILVER_CTES_SQL + """
SELECT service_type, max(service_date) AS max_service_date FROM stg_after_sales GROUP BY service_type
HAVING max(service_date) < DATE '2021-01-01' OR max(service_date) > DATE '2026-12-31'
"""


def check_customer_spend_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose total silver spend exceeds five billion rupiah."""
    out = C.expect_column_sum_to_be_between(
        _sales(spark, folder), "price", max_value=5_000_000_000, by=["customer_id"], name="total_price"
    )
    return out.select("customer_id", "total_price")


CHECK_CUSTOMER_SPEND_SUM_SQL = SILVER_CTES_SQL + """
SELECT customer_id, CAST(sum(price) AS BIGINT) AS total_price FROM stg_sales GROUP BY customer_id
HAVING sum(price) > 5000000000
"""


def check_mean_price_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose mean silver price lies outside 150 to 600 million rupiah."""
    out = C.expect_column_mean_to_be_between(
        _sales(spark, folder), "price", 150_000_000, 600_000_000, by=["model"], name="mean_price"
    )
    return out.select("model", "mean_price")


CHECK_MEAN_PRICE_BY_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, avg(price) AS mean_price FROM stg_sales GROUP BY model
HAVING avg(price) < 150000000 OR avg(price) > 600000000
"""


def check_price_stdev_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose sample standard deviation of silver prices exceeds 100 million rupiah."""
    out = C.expect_column_stdev_to_be_between(
        _sales(spark, folder), "price", 0, 100_000_000, by=["model"], name="stdev_price"
    )
    return out.select("model", "stdev_price")


CHECK_PRICE_STDEV_BY_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, stddev_samp(price) AS stdev_price FROM stg_sales GROUP BY model
HAVING stddev_samp(price) < 0 OR stddev_samp(price) > 100000000
"""


def check_median_price_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose exact median silver price lies outside 200 to 550 million rupiah."""
    out = C.expect_column_median_to_be_between(
        _sales(spark, folder), "price", 200_000_000, 550_000_000, by=["model"], name="median_price"
    )
    return out.select("model", "median_price")


CHECK_MEDIAN_PRICE_BY_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, quantile_cont(price, 0.5) AS median_price FROM stg_sales GROUP BY model
HAVING quantile_cont(price, 0.5) < 200000000 OR quantile_cont(price, 0.5) > 550000000
"""


def check_price_p95_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose exact 95th percentile of silver prices exceeds 540 million rupiah."""
    out = C.expect_column_quantile_values_to_be_between(
        _sales(spark, folder), "price", 0.95, max_value=540_000_000, by=["model"], name="p95_price"
    )
    return out.select("model", "p95_price")


CHECK_PRICE_P95_BY_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, quantile_cont(price, 0.95) AS p95_price FROM stg_sales GROUP BY model
HAVING quantile_cont(price, 0.95) > 540000000
"""


def check_monthly_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Service months with fewer than five distinct customers."""
    tickets = _tickets(spark, folder).where(F.col("service_date").isNotNull()).withColumn(
        "service_month", _month("service_date")
    )
    out = C.expect_column_unique_value_count_to_be_between(
        tickets, "customer_id", min_value=5, by=["service_month"], name="customers"
    )
    return out.select("service_month", "customers")


CHECK_MONTHLY_CUSTOMER_COUNT_SQL = SILVER_CTES_SQL + """
SELECT strftime(service_date, '%Y-%m') AS service_month, count(DISTINCT customer_id) AS customers
FROM stg_after_sales WHERE service_date IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) < 5
"""


def check_buyer_unique_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """One row when distinct buyers per silver sale with a buyer fall outside 0.6 to 1."""
    out = C.expect_column_proportion_of_unique_values_to_be_between(_sales(spark, folder), "customer_id", 0.6, 1.0)
    return out.select(
        F.col("distinct_values").alias("distinct_customers"), "non_null_rows", "proportion"
    )


CHECK_BUYER_UNIQUE_PROPORTION_SQL = SILVER_CTES_SQL + """
SELECT * FROM (
  SELECT count(DISTINCT customer_id) AS distinct_customers, count(customer_id) AS non_null_rows,
    CASE WHEN count(customer_id) > 0 THEN count(DISTINCT customer_id) / count(customer_id) END AS proportion
  FROM stg_sales) WHERE proportion < 0.6 OR proportion > 1.0
"""


def check_service_type_count_equal(spark: SparkSession, folder: str) -> DataFrame:
    """One row when silver tickets do not carry exactly three distinct service types."""
    out = C.expect_column_distinct_count_to_equal(_tickets(spark, folder), "service_type", 3, name="distinct_types")
    return out.select("distinct_types")


CHECK_SERVICE_TYPE_COUNT_EQUAL_SQL = SILVER_CTES_SQL + """
SELECT * FROM (SELECT count(DISTINCT service_type) AS distinct_types FROM stg_after_sales) WHERE distinct_types <> 3
"""


def check_models_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice months that sold three or fewer distinct models."""
    sales = _sales(spark, folder).where(F.col("invoice_date").isNotNull()).withColumn(
        "invoice_month", _month("invoice_date")
    )
    out = C.expect_column_distinct_count_to_be_greater_than(
        sales, "model", 3, by=["invoice_month"], name="distinct_models"
    )
    return out.select("invoice_month", "distinct_models")


CHECK_MODELS_PER_MONTH_SQL = SILVER_CTES_SQL + """
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, count(DISTINCT model) AS distinct_models
FROM stg_sales WHERE invoice_date IS NOT NULL GROUP BY 1 HAVING count(DISTINCT model) <= 3
"""


def check_workshop_count_below(spark: SparkSession, folder: str) -> DataFrame:
    """One row when tickets come from 1,000 or more workshops (first four ticket characters)."""
    tickets = read_raw(spark, folder, "after_sales_raw").withColumn("workshop", F.substring("service_ticket", 1, 4))
    out = C.expect_column_distinct_count_to_be_less_than(tickets, "workshop", 1000, name="distinct_workshops")
    return out.select("distinct_workshops")


CHECK_WORKSHOP_COUNT_BELOW_SQL = """
SELECT * FROM (SELECT count(DISTINCT substr(service_ticket, 1, 4)) AS distinct_workshops FROM after_sales_raw)
WHERE distinct_workshops >= 1000
"""


def check_invalid_type_count_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw service type outside BP, PM and GR, with its row count."""
    t = F.col("service_type")
    out = C.expect_table_row_count_to_equal(
        read_raw(spark, folder, "after_sales_raw"), 0, by=["service_type"],
        where=t.isNotNull() & ~t.isin(*SERVICE_TYPES),
    )
    return out.select("service_type", "n_rows")


CHECK_INVALID_TYPE_COUNT_ZERO_SQL = """
SELECT service_type, count(*) AS n_rows FROM after_sales_raw
WHERE service_type IS NOT NULL AND service_type NOT IN ('BP', 'PM', 'GR') GROUP BY service_type
"""


def check_file_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Address drop files holding fewer than 5 or more than 500 lines."""
    out = C.expect_table_row_count_to_be_between(
        read_raw(spark, folder, "address_drops"), 5, 500, by=["file_name"], name="n_rows"
    )
    return out.select("file_name", "n_rows")


CHECK_FILE_LINE_COUNT_SQL = """
SELECT file_name, count(*) AS n_rows FROM address_drops GROUP BY file_name
HAVING count(*) < 5 OR count(*) > 500
"""


def check_type_breakdown_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Service years whose PM, GR and BP counts do not add up to all tickets."""
    t = F.col("service_type")
    tickets = _tickets(spark, folder).where(F.col("service_date").isNotNull()).select(
        F.year("service_date").alias("service_year"),
        *[F.when(t == code, 1).otherwise(0).alias(f"is_{code.lower()}") for code in ("PM", "GR", "BP")],
        F.lit(1).alias("one"),
    )
    out = C.expect_multicolumn_sum_to_equal(tickets, ["is_pm", "is_gr", "is_bp"], "one", by=["service_year"])
    return out.select(
        F.col("service_year").cast("int").alias("service_year"),
        F.col("typed_total").cast("bigint").alias("typed_total"),
        F.col("all_total").cast("bigint").alias("all_total"),
    )


CHECK_TYPE_BREAKDOWN_SUMS_SQL = SILVER_CTES_SQL + """
SELECT CAST(year(service_date) AS INT) AS service_year,
  CAST(count(*) FILTER (WHERE service_type IN ('PM', 'GR', 'BP')) AS BIGINT) AS typed_total,
  CAST(count(*) AS BIGINT) AS all_total
FROM stg_after_sales WHERE service_date IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE service_type IN ('PM', 'GR', 'BP')) <> count(*)
"""

# ---------------------------------------------------------------------------
# Value sets
# ---------------------------------------------------------------------------


def check_raw_service_types_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw service types outside BP, PM and GR, NULL included."""
    out = C.expect_column_distinct_values_to_be_in_set(
        spark, read_raw(spark, folder, "after_sales_raw"), "service_type", SERVICE_TYPES
    )
    return out.select(F.col("value").alias("service_type"))


CHECK_RAW_SERVICE_TYPES_IN_SET_SQL = """
SELECT DISTINCT service_type FROM after_sales_raw
WHERE service_type IS NULL OR service_type NOT IN ('BP', 'PM', 'GR')
"""


def check_models_contain_set(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue models that no silver sale carries."""
    out = C.expect_column_distinct_values_to_contain_set(spark, _sales(spark, folder), "model", MODELS)
    return out.select(F.col("value").alias("model"))


CHECK_MODELS_CONTAIN_SET_SQL = SILVER_CTES_SQL + """
SELECT m.model FROM (VALUES ('KARSA'), ('LINTANG'), ('BAYU'), ('SEMBRANI'), ('TIRTA'), ('GARDA MAX')) m(model)
WHERE m.model NOT IN (SELECT model FROM stg_sales WHERE model IS NOT NULL)
"""


def check_provinces_equal_set(spark: SparkSession, folder: str) -> DataFrame:
    """Silver provinces outside the known set, and known provinces never seen."""
    out = C.expect_column_distinct_values_to_equal_set(spark, _addresses(spark, folder), "province", PROVINCES)
    return out.select(F.col("value").alias("province"), "side")


_PROVINCES_VALUES_SQL = ", ".join(f"('{p}')" for p in PROVINCES)
CHECK_PROVINCES_EQUAL_SET_SQL = SILVER_CTES_SQL + f""",
known AS (SELECT * FROM (VALUES {_PROVINCES_VALUES_SQL}) k(province)),
seen AS (SELECT DISTINCT province FROM stg_customer_addresses)
SELECT province, 'unexpected' AS side FROM seen WHERE province IS NULL OR province NOT IN (SELECT province FROM known)
UNION ALL
SELECT province, 'missing' AS side FROM known WHERE province NOT IN (SELECT province FROM seen WHERE province IS NOT NULL)
"""


def check_most_common_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row when the most frequent silver model is not KARSA."""
    out = C.expect_column_most_common_value_to_be_in_set(_sales(spark, folder), "model", ["KARSA"], top_n=1)
    return out.select(F.col("value").alias("model"), "n_rows")


CHECK_MOST_COMMON_MODEL_SQL = SILVER_CTES_SQL + """
SELECT model, n_rows FROM (
  SELECT model, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, model ASC) AS rk
  FROM stg_sales WHERE model IS NOT NULL GROUP BY model)
WHERE rk = 1 AND model NOT IN ('KARSA')
"""


def check_service_type_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tickets whose service type is not exactly BP, PM or GR; NULL fails."""
    out = C.expect_column_values_to_be_in_set(read_raw(spark, folder, "after_sales_raw"), "service_type", SERVICE_TYPES)
    return out.select("service_ticket", "service_type")


CHECK_SERVICE_TYPE_IN_SET_SQL = """
SELECT service_ticket, service_type FROM after_sales_raw
WHERE service_type IS NULL OR service_type NOT IN ('BP', 'PM', 'GR')
"""


def check_name_not_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers named with a placeholder: empty, N/A or TEST."""
    out = C.expect_column_values_to_not_be_in_set(read_raw(spark, folder, "customers_raw"), "name", NAME_PLACEHOLDERS)
    return out.select("id", "name")


CHECK_NAME_NOT_PLACEHOLDER_SQL = """
SELECT id, name FROM customers_raw WHERE name IN ('', 'N/A', 'TEST')
"""

# ---------------------------------------------------------------------------
# Row checks on the raw tables
# ---------------------------------------------------------------------------


def check_address_parts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose address, city and province are not all different."""
    out = C.expect_select_column_values_to_be_unique_within_record(
        read_raw(spark, folder, "address_drops"), ["address", "city", "province"]
    )
    return out.select("file_name", "line_no", "address", "city", "province")


CHECK_ADDRESS_PARTS_DISTINCT_SQL = """
SELECT file_name, line_no, address, city, province FROM address_drops
WHERE NOT (address IS NULL AND city IS NULL AND province IS NULL)
  AND len(list_distinct(list_filter([address, city, province], lambda x: x IS NOT NULL))) < 3
"""


def check_price_format_list(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prices that are neither dotted thousands nor plain digits."""
    out = C.expect_column_values_to_match_regex_list(read_raw(spark, folder, "sales_raw"), "price", PRICE_PATTERNS, "any")
    return out.select("vin", "price")


CHECK_PRICE_FORMAT_LIST_SQL = r"""
SELECT vin, price FROM sales_raw
WHERE NOT (regexp_matches(price, '^[0-9]{1,3}(\.[0-9]{3})*$') OR regexp_matches(price, '^[0-9]+$'))
"""


def check_address_not_padded_both(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose address starts and ends with white space."""
    out = C.expect_column_values_to_not_match_regex_list(
        read_raw(spark, folder, "address_drops"), "address", [r"^\s", r"\s$"], "any"
    )
    return out.select("file_name", "line_no", "address")


CHECK_ADDRESS_NOT_PADDED_BOTH_SQL = r"""
SELECT file_name, line_no, address FROM address_drops
WHERE regexp_matches(address, '^\s') AND regexp_matches(address, '\s$')
"""


def check_dob_like_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Raw birth dates not shaped like an ISO date."""
    out = C.expect_column_values_to_match_like_pattern(read_raw(spark, folder, "customers_raw"), "dob", "____-__-__")
    return out.select("id", "dob")


CHECK_DOB_LIKE_ISO_SQL = """
SELECT id, dob FROM customers_raw WHERE NOT (dob LIKE '____-__-__')
"""


def check_name_no_double_space(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer names containing two consecutive spaces."""
    out = C.expect_column_values_to_not_match_like_pattern(read_raw(spark, folder, "customers_raw"), "name", "%  %")
    return out.select("id", "name")


CHECK_NAME_NO_DOUBLE_SPACE_SQL = """
SELECT id, name FROM customers_raw WHERE name LIKE '%  %'
"""


def check_province_like_list(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose province starts with none of the known island prefixes."""
    out = C.expect_column_values_to_match_like_pattern_list(
        read_raw(spark, folder, "address_drops"), "province", PROVINCE_PREFIX_PATTERNS, "any"
    )
    return out.select("file_name", "line_no", "province")


CHECK_PROVINCE_LIKE_LIST_SQL = """
SELECT file_name, line_no, province FROM address_drops
WHERE NOT (province LIKE 'Jawa %' OR province LIKE 'Banten %' OR province LIKE 'Sumatra %')
"""


def check_city_not_padded(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose city starts or ends with a space."""
    out = C.expect_column_values_to_not_match_like_pattern_list(
        read_raw(spark, folder, "address_drops"), "city", [" %", "% "], "all"
    )
    return out.select("file_name", "line_no", "city")


CHECK_CITY_NOT_PADDED_SQL = """
SELECT file_name, line_no, city FROM address_drops WHERE city LIKE ' %' OR city LIKE '% '
"""


def check_drop_line_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines (file name, line number) that occur more than once."""
    out = C.expect_compound_columns_to_be_unique(read_raw(spark, folder, "address_drops"), ["file_name", "line_no"])
    return out.select("file_name", "line_no", "n_records")


CHECK_DROP_LINE_UNIQUE_SQL = """
SELECT file_name, line_no, count(*) AS n_records FROM address_drops
WHERE NOT (file_name IS NULL AND line_no IS NULL) GROUP BY ALL HAVING count(*) > 1
"""


def check_raw_vin_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw VIN texts that occur in more than one sales row."""
    out = C.expect_column_values_to_be_unique(read_raw(spark, folder, "sales_raw"), "vin")
    return out.select("vin", "n_records")


CHECK_RAW_VIN_UNIQUE_SQL = """
SELECT vin, count(*) AS n_records FROM sales_raw WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1
"""


def check_ticket_vin_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Periodic-maintenance tickets without a VIN."""
    out = C.expect_column_values_to_not_be_null(
        read_raw(spark, folder, "after_sales_raw"), "vin", where=F.col("service_type") == "PM"
    )
    return out.select("service_ticket", "customer_id", "service_date")


CHECK_TICKET_VIN_NOT_NULL_SQL = """
SELECT service_ticket, customer_id, service_date FROM after_sales_raw WHERE service_type = 'PM' AND vin IS NULL
"""


def check_vin_length_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale VINs that are not exactly ten characters long."""
    out = C.expect_column_value_lengths_to_equal(read_raw(spark, folder, "sales_raw"), "vin", 10)
    return out.select("vin", "created_at")


CHECK_VIN_LENGTH_EQUAL_SQL = """
SELECT vin, created_at FROM sales_raw WHERE length(vin) <> 10
"""


def check_vin_no_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticket VINs that contain white space."""
    out = C.expect_column_values_to_not_match_regex(read_raw(spark, folder, "after_sales_raw"), "vin", r"\s")
    return out.select("service_ticket", "vin")


CHECK_VIN_NO_WHITESPACE_SQL = r"""
SELECT service_ticket, vin FROM after_sales_raw WHERE regexp_matches(vin, '\s')
"""


def check_city_consistent_casing(spark: SparkSession, folder: str) -> DataFrame:
    """City spellings in the drops that differ from another only by letter case."""
    return C.expect_column_values_to_have_consistent_casing(read_raw(spark, folder, "address_drops"), "city")


CHECK_CITY_CONSISTENT_CASING_SQL = """
WITH d AS (SELECT DISTINCT city, lower(city) AS city_lower FROM address_drops)
SELECT city, city_lower FROM d WHERE city_lower IN (SELECT city_lower FROM d GROUP BY 1 HAVING count(*) > 1)
"""

# ---------------------------------------------------------------------------
# Row checks on silver
# ---------------------------------------------------------------------------


def check_company_dob_null(spark: SparkSession, folder: str) -> DataFrame:
    """Company customers whose raw birth date is filled."""
    out = C.expect_column_values_to_be_null(_customers(spark, folder), "dob_raw", where=F.col("is_company") == 1)
    return out.select("id", "name", "dob_raw")


CHECK_COMPANY_DOB_NULL_SQL = SILVER_CTES_SQL + """
SELECT id, name, dob_raw FROM stg_customers WHERE is_company = 1 AND dob_raw IS NOT NULL
"""


def check_entry_after_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales entered (by calendar date) before their invoice date."""
    sales = _sales(spark, folder)
    out = C.expect_column_pair_values_A_to_be_greater_than_B(
        sales, F.to_date("created_at"), F.col("invoice_date"), or_equal=True
    )
    return out.select("vin", "invoice_date", "created_at")


CHECK_ENTRY_AFTER_INVOICE_SQL = SILVER_CTES_SQL + """
SELECT vin, invoice_date, created_at FROM stg_sales WHERE CAST(created_at AS DATE) < invoice_date
"""


def check_ticket_model_matches_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose model differs from the model of the sold car with the same VIN."""
    sales = _sales(spark, folder).select("vin", F.col("model").alias("sale_model"))
    tickets = _tickets(spark, folder).select("service_ticket", "vin", F.col("model").alias("ticket_model"))
    # A ticket without a sale passes, so tickets without a VIN need not be shuffled.
    joined = tickets.join(sales, "vin")
    out = C.expect_column_pair_values_to_be_equal(joined, "ticket_model", "sale_model")
    return out.select("service_ticket", "vin", "ticket_model", "sale_model")


CHECK_TICKET_MODEL_MATCHES_SALE_SQL = SILVER_CTES_SQL + """
SELECT t.service_ticket, t.vin, t.model AS ticket_model, s.model AS sale_model
FROM stg_after_sales t LEFT JOIN stg_sales s ON t.vin = s.vin WHERE t.model <> s.model
"""


def check_city_province_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Silver addresses whose (city, province) is not a known pair."""
    out = C.expect_column_pair_values_to_be_in_set(_addresses(spark, folder), "city", "province", CITY_PROVINCE_PAIRS)
    return out.select("customer_id", "city", "province")


_PAIRS_SQL = " OR ".join(f"(city = '{c}' AND province = '{p}')" for c, p in CITY_PROVINCE_PAIRS)
CHECK_CITY_PROVINCE_PAIRS_SQL = SILVER_CTES_SQL + f"""
SELECT customer_id, city, province FROM stg_customer_addresses WHERE NOT ({_PAIRS_SQL})
"""


def check_service_dates_increasing(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose service date does not rise above the previous ticket of the same VIN."""
    out = C.expect_column_values_to_be_increasing(
        _tickets(spark, folder), "service_date", ["created_at", "service_ticket", "service_date"], by=["vin"]
    )
    return out.select("service_ticket", "vin", "service_date", F.col("previous_value").alias("previous_service_date"))


CHECK_SERVICE_DATES_INCREASING_SQL = SILVER_CTES_SQL + """
SELECT service_ticket, vin, service_date, previous_service_date FROM (
  SELECT *, lag(service_date) OVER (PARTITION BY vin ORDER BY created_at ASC NULLS FIRST,
    service_ticket ASC NULLS FIRST, service_date ASC NULLS FIRST) AS previous_service_date
  FROM stg_after_sales)
WHERE service_date <= previous_service_date
"""


def check_correction_age_decreasing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows entered at the same time as the previous row of their VIN."""
    raw = read_raw(spark, folder, "sales_raw")
    created = parse_timestamp("created_at")
    rows = raw.where(F.col("vin").isNotNull() & created.isNotNull()).select(
        F.trim("vin").alias("vin"),
        created.alias("created_at"),
        F.timestamp_diff("MICROSECOND", created, ntz(AGE_REFERENCE)).alias("age_us"),
    )
    out = C.expect_column_values_to_be_decreasing(rows, "age_us", "created_at", by=["vin"])
    return out.select("vin", "created_at", "age_us")


CHECK_CORRECTION_AGE_DECREASING_SQL = f"""
WITH r AS (
  SELECT trim(vin) AS vin, {ts_sql('created_at')} AS created_at FROM sales_raw WHERE vin IS NOT NULL),
a AS (
  SELECT vin, created_at, date_diff('microsecond', created_at, TIMESTAMP '2030-01-01 00:00:00') AS age_us
  FROM r WHERE created_at IS NOT NULL)
SELECT vin, created_at, age_us FROM (
  SELECT *, lag(age_us) OVER (PARTITION BY vin ORDER BY created_at) AS prev FROM a)
WHERE age_us >= prev
"""

# ---------------------------------------------------------------------------
# Across tables
# ---------------------------------------------------------------------------


def check_raw_vs_silver_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice months whose silver revenue is more than 2% away from raw revenue."""
    sales = _sales(spark, folder).withColumn("invoice_month", _month("invoice_date"))
    raw = read_raw(spark, folder, "sales_raw").select(
        _month(parse_date("invoice_date")).alias("invoice_month"), parse_amount("price").alias("price")
    )
    month_known = F.col("invoice_month").isNotNull()
    out = C.equal_expression(
        sales, F.sum("price"), raw, by=["invoice_month"], where=month_known, tolerance_percent=0.02
    )
    return out.select("invoice_month", "left_value", "right_value", "abs_diff", "rel_diff")


CHECK_RAW_VS_SILVER_REVENUE_SQL = SILVER_CTES_SQL + f""",
l AS (SELECT strftime(invoice_date, '%Y-%m') AS m, sum(price) AS v FROM stg_sales
  WHERE invoice_date IS NOT NULL GROUP BY 1),
r AS (SELECT strftime({date_sql('invoice_date')}, '%Y-%m') AS m, sum({amount_sql('price')}) AS v FROM sales_raw
  GROUP BY 1 HAVING m IS NOT NULL),
j AS (SELECT coalesce(l.m, r.m) AS invoice_month, CAST(coalesce(l.v, 0) AS BIGINT) AS left_value,
  CAST(coalesce(r.v, 0) AS BIGINT) AS right_value FROM l FULL OUTER JOIN r ON l.m = r.m)
SELECT invoice_month, left_value, right_value, abs(left_value - right_value) AS abs_diff,
  CASE WHEN left_value > 0 THEN abs(left_value - right_value) / left_value END AS rel_diff
FROM j WHERE left_value > 0 AND abs(left_value - right_value) > 0.02 * left_value
"""


def check_monthly_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice months whose silver sale rows differ from raw sale rows."""
    sales = _sales(spark, folder).withColumn("invoice_month", _month("invoice_date"))
    raw = read_raw(spark, folder, "sales_raw").withColumn("invoice_month", _month(parse_date("invoice_date")))
    out = C.expect_table_row_count_to_equal_other_table(
        sales, raw, by=["invoice_month"], where=F.col("invoice_month").isNotNull()
    )
    return out.select("invoice_month", "left_count", "right_count")


CHECK_MONTHLY_ROW_COUNTS_SQL = SILVER_CTES_SQL + f""",
l AS (SELECT strftime(invoice_date, '%Y-%m') AS m, count(*) AS n FROM stg_sales WHERE invoice_date IS NOT NULL GROUP BY 1),
r AS (SELECT strftime({date_sql('invoice_date')}, '%Y-%m') AS m, count(*) AS n FROM sales_raw GROUP BY 1 HAVING m IS NOT NULL)
SELECT coalesce(l.m, r.m) AS invoice_month, coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count
FROM l FULL OUTER JOIN r ON l.m = r.m WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)
"""


def check_ticket_counts_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Service years whose silver ticket rows differ from raw ticket rows."""
    tickets = _tickets(spark, folder).withColumn("service_year", F.year("service_date"))
    raw = read_raw(spark, folder, "after_sales_raw").withColumn("service_year", F.year(parse_date("service_date")))
    out = C.expect_table_row_count_to_equal_other_table(
        tickets, raw, by=["service_year"], factor=1, where=F.col("service_year").isNotNull()
    )
    return out.select(F.col("service_year").cast("int"), "left_count", "right_count")


CHECK_TICKET_COUNTS_KEPT_SQL = SILVER_CTES_SQL + f""",
l AS (SELECT year(service_date) AS y, count(*) AS n FROM stg_after_sales WHERE service_date IS NOT NULL GROUP BY 1),
r AS (SELECT year({date_sql('service_date')}) AS y, count(*) AS n FROM after_sales_raw GROUP BY 1 HAVING y IS NOT NULL)
SELECT CAST(coalesce(l.y, r.y) AS INT) AS service_year, coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count
FROM l FULL OUTER JOIN r ON l.y = r.y WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)
"""


def check_customer_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row when distinct silver buyers differ from distinct silver customers."""
    out = C.expect_column_distinct_count_to_equal_other_table(
        _sales(spark, folder), _customers(spark, folder), "customer_id", "id"
    )
    return out.select(
        F.col("left_value").cast("bigint").alias("left_distinct"),
        F.col("right_value").cast("bigint").alias("right_distinct"),
    )


CHECK_CUSTOMER_DISTINCT_COUNTS_SQL = SILVER_CTES_SQL + """
SELECT * FROM (SELECT (SELECT count(DISTINCT customer_id) FROM stg_sales) AS left_distinct,
  (SELECT count(DISTINCT id) FROM stg_customers) AS right_distinct) WHERE left_distinct <> right_distinct
"""

# ---------------------------------------------------------------------------
# Anomalies, gaps and freshness
# ---------------------------------------------------------------------------


def check_customer_spend_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose total spend lies more than three standard deviations from the mean."""
    out = C.expect_column_values_to_be_within_n_stdevs(
        _sales(spark, folder), "price", by=["customer_id"], sigma_threshold=3, name="total_price"
    )
    return out.select("customer_id", "total_price", "z_score")


CHECK_CUSTOMER_SPEND_OUTLIERS_SQL = SILVER_CTES_SQL + """,
g AS (SELECT customer_id, sum(price) AS total_price FROM stg_sales GROUP BY customer_id HAVING sum(price) IS NOT NULL),
s AS (SELECT avg(total_price) AS m, stddev_samp(total_price) AS sd FROM g)
SELECT customer_id, CAST(total_price AS BIGINT) AS total_price, (total_price - m) / sd AS z_score FROM g, s
WHERE sd > 0 AND abs((total_price - m) / sd) > 3
"""


def check_ticket_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days from 2021-01-01 to 2026-07-31 on which no service took place."""
    out = C.expect_row_values_to_have_data_for_every_n_datepart(
        spark, _tickets(spark, folder), "service_date", "day", 1,
        test_start_date=SERVICE_SPAN[0], test_end_date=SERVICE_SPAN[1],
    )
    return out.select(F.col("bucket").alias("missing_day"))


CHECK_TICKET_DAY_GAPS_SQL = SILVER_CTES_SQL + """
SELECT CAST(d AS DATE) AS missing_day
FROM generate_series(DATE '2021-01-01', DATE '2026-07-31', INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT service_date FROM stg_after_sales WHERE service_date IS NOT NULL)
"""


def check_ticket_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Opening hours (08:00 to 17:00, every day) in which no workshop ticket was written."""
    written = read_raw(spark, folder, "after_sales_raw").select(parse_timestamp("created_at").alias("written_at"))
    out = C.expect_row_values_to_have_data_for_every_n_datepart(
        spark, written, "written_at", "hour", 1, test_start_date=SERVICE_SPAN[0], test_end_date=SERVICE_SPAN[1],
        exclusion_condition=F.hour("bucket").between(8, 16),
    )
    return out.select(F.col("bucket").alias("missing_hour"))


CHECK_TICKET_HOUR_GAPS_SQL = f"""
SELECT h AS missing_hour
FROM generate_series(TIMESTAMP '2021-01-01 00:00:00', TIMESTAMP '2026-07-31 23:00:00', INTERVAL 1 HOUR) g(h)
WHERE hour(h) BETWEEN 8 AND 16 AND h NOT IN (
  SELECT date_trunc('hour', t) FROM (SELECT {ts_sql('created_at')} AS t FROM after_sales_raw) WHERE t IS NOT NULL)
"""


def check_fleet_ticket_share(spark: SparkSession, folder: str) -> DataFrame:
    """Service months in which the fleet accounts bring less than 5% or more than 15% of the tickets."""
    tickets = _tickets(spark, folder).where(F.col("service_date").isNotNull())
    months = tickets.groupBy(F.date_format("service_date", "yyyy-MM").alias("service_month")).agg(
        F.count("*").alias("tickets"), F.count_if(F.col("customer_id").isin(*FLEET_CUSTOMERS)).alias("fleet_tickets")
    )
    shares = months.withColumn("share", F.col("fleet_tickets") / F.col("tickets"))
    return C.expect_column_values_to_be_between(shares, "share", 0.05, 0.15)


CHECK_FLEET_TICKET_SHARE_SQL = SILVER_CTES_SQL + """
SELECT strftime(service_date, '%Y-%m') AS service_month, count(*) AS tickets,
  count(*) FILTER (customer_id IN (1, 2, 3, 4)) AS fleet_tickets,
  CAST(count(*) FILTER (customer_id IN (1, 2, 3, 4)) AS DOUBLE) / count(*) AS share
FROM stg_after_sales WHERE service_date IS NOT NULL GROUP BY 1 HAVING share < 0.05 OR share > 0.15
"""


def check_address_feed_recent(spark: SparkSession, folder: str) -> DataFrame:
    """One row when the newest address record is older than one day before as_of."""
    drops = read_raw(spark, folder, "address_drops").select(parse_timestamp("created_at").alias("created_at"))
    out = C.expect_row_values_to_have_recent_data(drops, "created_at", "day", 1, FRESHNESS_AS_OF)
    return out.select(F.col("newest").alias("newest_created_at"), "threshold")


CHECK_ADDRESS_FEED_RECENT_SQL = f"""
WITH t AS (SELECT {ts_sql('created_at')} AS c FROM address_drops),
n AS (SELECT max(c) AS newest_created_at FROM t WHERE c <= TIMESTAMP '2026-07-01 00:00:00')
SELECT newest_created_at, TIMESTAMP '2026-06-30 00:00:00' AS threshold FROM n
WHERE newest_created_at IS NULL OR newest_created_at < TIMESTAMP '2026-06-30 00:00:00'
"""


def check_stale_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Branches whose newest address drop is older than three days before as_of."""
    drops = read_raw(spark, folder, "address_drops").select(
        F.substring_index("file_name", "/", 1).alias("branch"), parse_timestamp("created_at").alias("created_at")
    )
    out = C.expect_grouped_row_values_to_have_recent_data(drops, ["branch"], "created_at", "day", 3, FRESHNESS_AS_OF)
    return out.select("branch", F.col("newest").alias("newest_created_at"))


CHECK_STALE_BRANCHES_SQL = f"""
WITH t AS (SELECT split_part(file_name, '/', 1) AS branch, {ts_sql('created_at')} AS c FROM address_drops)
SELECT branch, max(c) AS newest_created_at FROM t WHERE c <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY branch HAVING max(c) < TIMESTAMP '2026-06-28 00:00:00'
"""


# ---------------------------------------------------------------------------
# Further checks of the dealer data
# ---------------------------------------------------------------------------

# Largest share of tickets whose VIN was never sold before the feed is suspect.
MAX_ORPHAN_SHARE = 0.05


def check_service_before_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickets serviced before the invoice date of the silver sale with the same VIN.

    Tickets without a sale, and NULL dates, pass. One row per violating ticket row.
    """
    sales = _sales(spark, folder).select("vin", "invoice_date")
    tickets = _tickets(spark, folder).select("service_ticket", "vin", "service_date")
    # A ticket without a sale passes, so tickets without a VIN need not be shuffled.
    joined = tickets.join(sales, "vin")
    out = C.expect_column_pair_values_A_to_be_greater_than_B(joined, "service_date", "invoice_date", or_equal=True)
    return out.select("service_ticket", "vin", "service_date", "invoice_date")


CHECK_SERVICE_BEFORE_SALE_SQL = SILVER_CTES_SQL + """
SELECT t.service_ticket, t.vin, t.service_date, s.invoice_date
FROM stg_after_sales t LEFT JOIN stg_sales s ON t.vin = s.vin WHERE t.service_date < s.invoice_date
"""


def check_orphan_ticket_share(spark: SparkSession, folder: str) -> DataFrame:
    """One row when more than 5% of silver tickets name a VIN that was never sold."""
    out = C.expression_is_true(
        _tickets(spark, folder),
        F.col("orphan_share") <= MAX_ORPHAN_SHARE,
        aggregates={
            "orphan_tickets": F.sum("is_orphan_vin").cast("bigint"),
            "all_tickets": F.count(F.lit(1)),
            "orphan_share": F.try_divide(F.sum("is_orphan_vin").cast("double"), F.count(F.lit(1)).cast("double")),
        },
    )
    return out.select("orphan_tickets", "all_tickets", "orphan_share")


CHECK_ORPHAN_TICKET_SHARE_SQL = SILVER_CTES_SQL + """
SELECT * FROM (
  SELECT CAST(sum(is_orphan_vin) AS BIGINT) AS orphan_tickets, count(*) AS all_tickets,
    sum(is_orphan_vin) / count(*) AS orphan_share FROM stg_after_sales)
WHERE orphan_share > 0.05
"""


# Busiest customers looked at, and the largest share of tickets they may bring.
CONCENTRATION_TOP_CUSTOMERS = 4
MAX_TOP_CUSTOMER_SHARE = 0.5


def ticket_concentration(
    tickets: DataFrame, top_n: int = CONCENTRATION_TOP_CUSTOMERS, max_share: float = MAX_TOP_CUSTOMER_SHARE
) -> DataFrame:
    """One row when the `top_n` busiest customers bring more than `max_share` of all tickets.

    Counts per customer are one aggregate; the busiest are a distributed top-k of
    `top_n` rows, never a global sort. NULL customers are not a customer here.
    """
    per_customer = tickets.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = per_customer.orderBy(F.col("n").desc(), F.col("customer_id").asc()).limit(top_n)
    top_total = top.agg(F.sum("n").alias("top_customer_tickets")).withColumn("_one", F.lit(1))
    all_total = tickets.agg(F.count(F.lit(1)).alias("all_tickets")).withColumn("_one", F.lit(1))
    shares = top_total.join(all_total, "_one").select(
        F.coalesce("top_customer_tickets", F.lit(0)).cast("bigint").alias("top_customer_tickets"),
        "all_tickets",
        F.try_divide(F.col("top_customer_tickets").cast("double"), F.col("all_tickets").cast("double")).alias("share"),
    )
    return C.expression_is_true(shares, F.col("share") <= max_share)


def check_ticket_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """One row when the four busiest customers bring more than half of all silver tickets."""
    return ticket_concentration(_tickets(spark, folder))


CHECK_TICKET_CONCENTRATION_SQL = SILVER_CTES_SQL + """,
per AS (SELECT customer_id, count(*) AS n FROM stg_after_sales WHERE customer_id IS NOT NULL GROUP BY 1),
top AS (SELECT n FROM per ORDER BY n DESC, customer_id ASC LIMIT 4),
s AS (SELECT CAST(coalesce((SELECT sum(n) FROM top), 0) AS BIGINT) AS top_customer_tickets,
  (SELECT count(*) FROM stg_after_sales) AS all_tickets)
SELECT top_customer_tickets, all_tickets, top_customer_tickets / all_tickets AS share FROM s
WHERE top_customer_tickets / all_tickets > 0.5
"""
