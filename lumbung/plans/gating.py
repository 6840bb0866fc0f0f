"""The gated warehouse load: check bronze, build silver, check it, build gold, check it.

A layer is built only when the layer before it has no failing check; a warning
never blocks. A layer that fails its own checks stays written, and nothing of a
blocked layer is written. Reports are small (one row per check) and are the only
thing collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lumbung.functions.literals import ntz
from lumbung.plans import gold, quality, silver
from lumbung.plans.bronze import address_table_view
from lumbung.sources.store import TableStore

GATE_REPORT_SCHEMA = StructType(
    [StructField("layer", StringType())]
    + [
        StructField(n, LongType() if n == "failures" else StringType())
        for n in quality.REPORT_COLUMNS
    ]
)

# Stored names of the silver and gold tables.
SILVER_TABLES = {
    "stg_customers": "customers",
    "stg_sales": "sales",
    "stg_after_sales": "after_sales",
    "stg_customer_addresses": "customer_addresses",
}
GOLD_TABLES = ("dm_sales_by_model", "dm_customer_service")


@dataclass
class GateResult:
    """Report rows of every layer that ran, and what failed or warned."""

    report: DataFrame
    failed: list[str] = field(default_factory=list)
    warned: list[str] = field(default_factory=list)
    layers_run: list[str] = field(default_factory=list)


class GateFailed(RuntimeError):
    """Raised at the end of a gated load when any check failed; carries the result."""

    def __init__(self, result: GateResult):
        self.result = result
        super().__init__(
            "failing checks: " + ", ".join(result.failed)
            + (f" (warnings: {len(result.warned)})" if result.warned else "")
        )


def build_silver(
    raw: Mapping[str, DataFrame], loaded_at: _dt.datetime
) -> dict[str, DataFrame]:
    """The four silver models from the bronze tables (not yet written)."""
    return {
        "stg_customers": silver.stg_customers(raw["customers_raw"], loaded_at),
        "stg_sales": silver.stg_sales(raw["sales_raw"], loaded_at),
        "stg_after_sales": silver.stg_after_sales(raw["after_sales_raw"], raw["sales_raw"], loaded_at),
        "stg_customer_addresses": silver.stg_customer_addresses(
            address_table_view(raw["customer_addresses_raw"]), loaded_at
        ),
    }


def build_gold(silver_tables: Mapping[str, DataFrame], loaded_at: _dt.datetime) -> dict[str, DataFrame]:
    """Both marts from the silver tables (not yet written)."""
    return {
        "dm_sales_by_model": gold.dm_sales_by_model(silver_tables["stg_sales"], loaded_at),
        "dm_customer_service": gold.dm_customer_service(
            silver_tables["stg_after_sales"],
            silver_tables["stg_sales"],
            silver_tables["stg_customers"],
            silver_tables["stg_customer_addresses"],
            loaded_at,
        ),
    }


def write_silver(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes the silver tables concurrently under their stored names and returns them read back."""
    written = store.write_many({("silver", SILVER_TABLES[name]): df for name, df in tables.items()})
    return {name: written[("silver", SILVER_TABLES[name])] for name in tables}


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    """The latest stored silver tables by model name."""
    return {name: store.read("silver", stored) for name, stored in SILVER_TABLES.items()}


def write_gold(store: TableStore, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes the marts concurrently and returns them read back."""
    written = store.write_many({("gold", name): df for name, df in tables.items()})
    return {name: written[("gold", name)] for name in tables}


def gated_load(
    spark: SparkSession,
    store: TableStore,
    bronze_tables: Mapping[str, DataFrame],
    loaded_at: _dt.datetime,
    raise_on_failure: bool = True,
    build_silver_layer=None,
    build_gold_layer=None,
) -> GateResult:
    """Runs the three gates in order and writes each layer its gate lets through.

    `bronze_tables` holds customers_raw, sales_raw, after_sales_raw and
    customer_addresses_raw. `build_silver_layer(store, bronze_tables)` and
    `build_gold_layer(store, silver_tables)` write a layer and return its tables;
    by default they rebuild the layer in full. The result's report keeps one row
    per check that ran, with its layer. With `raise_on_failure`, the load ends
    with `GateFailed` naming the failing checks, after all allowed layers ran.
    """
    build_silver_layer = build_silver_layer or (
        lambda st, raw: write_silver(st, build_silver(raw, loaded_at))
    )
    build_gold_layer = build_gold_layer or (lambda st, sv: write_gold(st, build_gold(sv, loaded_at)))

    collected: list[tuple] = []
    result = GateResult(report=None)

    def run_gate(layer: str, report: DataFrame) -> bool:
        rows = report.collect()
        verdict = quality.Verdict(rows)
        collected.extend((layer, *[r[c] for c in quality.REPORT_COLUMNS]) for r in rows)
        result.failed.extend(verdict.failed)
        result.warned.extend(verdict.warned)
        result.layers_run.append(layer)
        return not verdict.failed

    if run_gate("bronze", quality.bronze_quality(spark, bronze_tables)):
        silver_tables = build_silver_layer(store, bronze_tables)
        if run_gate("silver", quality.silver_quality(spark, silver_tables)):
            gold_tables = build_gold_layer(store, silver_tables)
            run_gate("gold", quality.gold_quality(spark, gold_tables))

    result.report = spark.createDataFrame(collected, GATE_REPORT_SCHEMA)
    store.write(result.report.withColumn("_loaded_at", ntz(loaded_at)), "audit", "gate_report")
    if raise_on_failure and result.failed:
        raise GateFailed(result)
    return result
