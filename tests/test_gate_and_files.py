"""Gated loads, CSV address files and the file-drop stream, on small inputs written here."""

import datetime as dt
import os
import tempfile

import pytest

from lumbung.config import DEFAULT_LOADED_AT
from lumbung.plans.bronze import customer_addresses_raw
from lumbung.plans.gating import GateFailed, gated_load
from lumbung.sources.address_files import read_address_files, read_daily_address_file
from lumbung.sources.schemas import ADDRESS_DROPS, AFTER_SALES_RAW, CUSTOMERS_RAW, SALES_RAW

# Names, VINs and addresses below are made up for the tests.
CUSTOMERS = [(1, "PT Armada", None, "2020-01-01 00:00:00.000"), (2, "Budi", "1990-01-02", "2020-01-01 00:00:00.000")]
SALES = [("ABC1234DEF", 2, "KARSA", "2024-05-01", "390.000.000", "2024-05-01 10:00:00.000")]
DROPS = [("branch_000/customer_addresses_20240101.csv", 1, 1, 2, "Jl. A", "Kota Lirang", "Jawa Lor", "2024-01-01 18:00:00.000")]


def tickets(service_type):
    return [("T100-aaaaa", "ABC1234DEF", 2, "KARSA", "2024-06-01", service_type, "2024-06-01 10:00:00.000")]


def bronze(spark, service_type):
    return {
        "customers_raw": spark.createDataFrame(CUSTOMERS, CUSTOMERS_RAW),
        "sales_raw": spark.createDataFrame(SALES, SALES_RAW),
        "after_sales_raw": spark.createDataFrame(tickets(service_type), AFTER_SALES_RAW),
        "customer_addresses_raw": customer_addresses_raw(spark.createDataFrame(DROPS, ADDRESS_DROPS)),
    }


def test_clean_load_passes_every_layer(spark, store):
    result = gated_load(spark, store, bronze(spark, "PM"), DEFAULT_LOADED_AT)
    assert result.layers_run == ["bronze", "silver", "gold"] and not result.failed
    assert result.report.count() == 14 + 29 + 17
    assert store.read("gold", "dm_sales_by_model").count() == 1


def test_failing_bronze_blocks_silver_and_names_the_check(spark, store):
    with pytest.raises(GateFailed) as failure:
        gated_load(spark, store, bronze(spark, "XX"), DEFAULT_LOADED_AT)
    assert failure.value.result.failed == ["after_sales_raw.service_type:accepted_values"]
    assert "accepted_values" in str(failure.value)
    assert not store.exists("silver", "sales") and not store.exists("gold", "dm_sales_by_model")
    assert {r.layer for r in failure.value.result.report.collect()} == {"bronze"}


def test_warnings_do_not_block(spark, store):
    raw = bronze(spark, "PM")
    raw["customers_raw"] = spark.createDataFrame(CUSTOMERS + [(3, "Sari", "1900-01-01", "2020-01-01 00:00:00")], CUSTOMERS_RAW)
    result = gated_load(spark, store, raw, DEFAULT_LOADED_AT)
    assert result.warned == ["stg_customers.dob:between"] and result.layers_run[-1] == "gold"


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# File contents are made up for the tests.
DAY1 = (
    "Id,Customer ID,address,city,province,created_at\n"
    '10,7,"Jl. Mawar, No. 3","Kota ""Lama""",Jawa Lor,2024-01-01 18:00:00.000\n'
    "11,8,,NULL,null,2024-01-01 18:00:00.000\n"
    ",9, Jl. Spasi ,Kota,Prov,2024-01-01 18:00:00.000\n"
)
DAY2 = (
    "id,customer_id,address,city,province,created_at\n"
    "10,7,Jl. Baru,Kota,Prov,2024-01-02 18:00:00.000\n"
    "11,8,Jl. Lama,Kota,Prov,2023-12-31 18:00:00.000\n"
)


def test_csv_read_keeps_text_and_maps_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "branch_000/customer_addresses_20240101.csv", DAY1)
    rows = read_daily_address_file(spark, folder, "branch_000", dt.date(2024, 1, 1)).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.id) for r in rows] == [
        ("branch_000/customer_addresses_20240101.csv", 1, 10),
        ("branch_000/customer_addresses_20240101.csv", 2, 11),
        ("branch_000/customer_addresses_20240101.csv", 3, None),
    ]
    assert (rows[0].address, rows[0].city) == ("Jl. Mawar, No. 3", 'Kota "Lama"')
    assert (rows[1].address, rows[1].city, rows[1].province) == (None, None, None)
    assert rows[2].address == " Jl. Spasi "
    with pytest.raises(Exception):
        read_daily_address_file(spark, folder, "branch_000", dt.date(2024, 1, 2)).collect()


def test_load_with_contract_reports_instead_of_loading(spark):
    from lumbung.operators import contract

    batch = spark.createDataFrame([("f", 1, 2)], "file_name string, line_no int, id string")
    rules = [contract.columns_match_ordered_list(["id", "line_no"]), contract.column_count_equal(2),
             contract.of_type("id", "bigint")]
    merged, report = contract.load_with_contract(spark, None, batch, ["id"], rules)
    assert merged is None
    got = sorted((r.rule, r.position, r.column_name, r.expected, r.actual) for r in report.collect())
    assert got == [
        ("column_count_equal", None, None, "2", "3"),
        ("match_ordered_list", 1, "id", "id", "file_name"),
        ("match_ordered_list", 3, "id", None, "id"),
        ("of_type", None, "id", "BIGINT", "STRING"),
    ]
    ok = spark.createDataFrame([(1, 5)], "ID bigint, line_no int")
    merged, report = contract.load_with_contract(spark, None, ok, ["ID"], rules[:2] + [contract.of_type("id", "BIGINT")])
    assert report.count() == 0 and merged.count() == 1


def test_warn_and_error_thresholds(spark):
    from lumbung.plans.quality import Check, quality_report

    df = spark.createDataFrame([(None,), (None,), ("a",)], "c string")
    checks = [
        Check("t", "c", "not_null", error_if="> 5", warn_if="> 1"),
        Check("t", "c", "not_null", severity="warn", warn_if="> 2"),
        Check("t", "c", "unique", error_if="> 0"),
    ]
    rows = quality_report(spark, {"t": df}, checks).collect()
    assert [(r.check_name, r.failures, r.status) for r in rows] == [
        ("not_null", 2, "warn"), ("not_null", 2, "pass"), ("unique", 0, "pass")
    ]


def test_all_checks_of_a_table_share_one_read(spark, tmp_path):
    from lumbung.plans import quality

    rows = [("a", 1, 5), ("a", 1, None), (None, 2, 99), (None, 3, 5), ("", None, 7), ("b", 9, 5), ("b", 9, 5), ("c", 1, 5)]
    checks = [
        quality.unique("t", "k"), quality.accepted_values("t", "kind", (1, 2)), quality.unique("t", "kind"),
        *quality.not_null("t", "k", "v"), quality.between("t", "v", 1, 10), quality.length_between("t", "k", 1),
        quality.accepted_values("t", "k", ("a", "b")),
    ]
    spark.createDataFrame(rows, "k string, kind int, v bigint").write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    report = quality.quality_report(spark, {"t": stored}, checks)
    assert [(r.column_name, r.check_name, r.failures) for r in report.collect()] == [
        ("k", "not_null", 2), ("v", "not_null", 1), ("v", "between", 1), ("k", "length", 1),
        ("k", "unique", 2), ("kind", "accepted_values", 2), ("kind", "unique", 2), ("k", "accepted_values", 2),
    ]
    assert report._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
    none = quality.quality_report(spark, {"t": stored.limit(0)}, checks).collect()
    assert [r.failures for r in none] == [0] * len(checks)


def test_read_daily_csv_with_any_schema(spark):
    from lumbung.sources.address_files import read_daily_csv
    from lumbung.sources.store import write_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(folder, "orders_20240105.csv", "Order Id,amount\n1,NULL\n,7\n")
    df = read_daily_csv(spark, folder, "orders", dt.date(2024, 1, 5), orders_schema())
    assert [(r.file_name, r.line_no, r.order_id, r.amount) for r in df.orderBy("line_no").collect()] == [
        ("orders_20240105.csv", 1, 1, None), ("orders_20240105.csv", 2, None, "7")
    ]
    from lumbung.config import run_store

    stamped = write_table(run_store(spark, "stamp"), df, "bronze", "orders", dt.datetime(2024, 1, 6))
    assert {r._loaded_at for r in stamped.collect()} == {dt.datetime(2024, 1, 6)}


def orders_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType([StructField("order_id", LongType()), StructField("amount", StringType())])


def test_store_lists_versions_without_a_jvm_gateway(spark, store):
    from lumbung.sources.store import TableStore

    store.write(spark.createDataFrame([(1,)], "a int"), "silver", "t")
    store.write(spark.createDataFrame([(2,)], "a int"), "silver", "t")

    class NoGateway(TableStore):
        def _fs(self, path):
            return None, None

    plain = NoGateway(spark, store.root)
    assert plain.version("silver", "t") == 2 == store.version("silver", "t")
    assert [r.a for r in plain.read("silver", "t").collect()] == [2]


def test_report_totals(spark, store):
    from lumbung.plans.quality import report_totals

    result = gated_load(spark, store, bronze(spark, "PM"), DEFAULT_LOADED_AT)
    rows = {r.layer: r for r in report_totals(result.report, ["layer"]).collect()}
    assert (rows["bronze"].checks, rows["silver"].checks, rows["gold"].checks) == (14, 29, 17)
    assert sum(r.failed for r in rows.values()) == 0


def test_each_file_names_its_own_columns(spark, tmp_path):
    """The address lines are made up for the test."""
    def drop(branch, header, ids):
        (tmp_path / branch).mkdir()
        (tmp_path / branch / "customer_addresses_20250101.csv").write_text(
            f"{header},address,city,province,created_at\n{ids},Jl. 1,Kota Lirang,Jawa Lor,2025-01-01 18:00:00.000\n"
        )

    drop("a", "id,customer_id", "1,2")
    drop("b", "Customer ID,Id", "4,3")
    rows = read_address_files(spark, f"{tmp_path}/*/*.csv").orderBy("id").collect()
    assert [(r.id, r.customer_id, r.line_no, r.city) for r in rows] == [(1, 2, 1, "Kota Lirang"), (3, 4, 1, "Kota Lirang")]
    drop("c", "id,owner", "5,6")
    with pytest.raises(Exception, match="no column customer_id"):
        read_address_files(spark, f"{tmp_path}/*/*.csv").collect()
