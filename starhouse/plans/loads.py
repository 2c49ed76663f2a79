"""Layer loads: bronze from the raw extracts, silver from bronze, gold from silver.

Each load replaces its tables one at a time in a fixed order and stops at the
first failure; tables loaded before it keep their new rows, and the failed
table keeps its previous rows (see :class:`starhouse.sources.Warehouse`).
Every load returns an audit DataFrame with one row per table attempted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.gold import dim_customers, dim_products, fact_sales
from starhouse.plans.model import WarehouseLayers
from starhouse.plans.quality import quality_report
from starhouse.plans.reports import report_customers, report_products
from starhouse.plans.silver import DEFAULT_AS_OF, DEFAULT_LOADED_AT, SilverTables
from starhouse.schemas import (
    BRONZE_LOAD_ORDER,
    GOLD_DESCRIPTIONS,
    GOLD_OBJECT_TYPES,
    SILVER_LOAD_ORDER,
    schema,
)
from starhouse.sources.readers import RawSources
from starhouse.sources.warehouse import Warehouse

AUDIT_SCHEMA = "layer string, table_name string, rows_written bigint, status string, error string, seconds bigint"
GOLD_SCHEMA = "object_name string, object_type string, row_count bigint"
REFRESH_SCHEMA = "stage string, object_name string, rows_written bigint, status string"


@dataclass
class AuditRow:
    layer: str
    table_name: str
    rows_written: int
    status: str
    error: str | None
    seconds: int


class LoadError(RuntimeError):
    """A load stopped at a table; the message holds the table's whole error."""


def require_ok(audit: list[AuditRow]) -> list[AuditRow]:
    """``audit``, or a LoadError naming its failed table."""
    for a in audit:
        if a.status != "ok":
            raise LoadError(f"{a.layer}.{a.table_name} failed: {a.error}")
    return audit


def _rows_now(warehouse: Warehouse, layer: str, name: str) -> int:
    if warehouse.has_table(layer, name):
        return warehouse.row_count(layer, name)
    return 0


def load_tables(
    warehouse: Warehouse,
    layer: str,
    steps: Iterable[tuple[str, Callable[[], DataFrame]]],
    comments: dict[str, str] | None = None,
) -> list[AuditRow]:
    """Replace each table in order with the rows its step builds; stop at the first failure."""
    audit = []
    for name, build in steps:
        started = time.monotonic()
        try:
            rows = warehouse.refresh_table(build(), layer, name, schema(layer, name), (comments or {}).get(name))
            audit.append(AuditRow(layer, name, rows, "ok", None, int(time.monotonic() - started)))
        except Exception as error:  # the audit row records the failure, then the load stops
            audit.append(AuditRow(
                layer, name, _rows_now(warehouse, layer, name), "failed", str(error) or type(error).__name__,
                int(time.monotonic() - started),
            ))
            break
    return audit


def audit_frame(spark: SparkSession, audit: list[AuditRow]) -> DataFrame:
    return spark.createDataFrame(
        [(a.layer, a.table_name, a.rows_written, a.status, a.error, a.seconds) for a in audit], AUDIT_SCHEMA
    )


def load_bronze(warehouse: Warehouse, sources: RawSources) -> list[AuditRow]:
    """Reload the six raw tables unchanged, under their declared schemas."""
    spark = warehouse.spark
    return load_tables(
        warehouse, "bronze", [(name, lambda name=name: sources.read(spark, name)) for name in BRONZE_LOAD_ORDER]
    )


def bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table("bronze", name) for name in BRONZE_LOAD_ORDER}


def silver_tables(warehouse: Warehouse) -> SilverTables:
    return SilverTables(lambda name: warehouse.table("silver", name))


def load_silver(
    warehouse: Warehouse, as_of: date = DEFAULT_AS_OF, loaded_at: datetime = DEFAULT_LOADED_AT
) -> list[AuditRow]:
    """Rebuild the six silver tables from bronze with the cleansing rules."""
    tables = SilverTables.from_raw(bronze_tables(warehouse), as_of, loaded_at)
    return load_tables(
        warehouse, "silver", [(name, lambda name=name: tables.table(name)) for name in SILVER_LOAD_ORDER])


def build_gold(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> list[AuditRow]:
    """Build the star schema and both reports from one silver snapshot and publish them.

    Dimensions are written first; the fact and the reports read the written
    dimensions, so surrogate keys agree across all five objects.
    """
    silver = silver_tables(warehouse)

    def gold(name: str) -> DataFrame:
        return warehouse.table("gold", name)

    steps = [
        ("dim_customers", lambda: dim_customers(
            silver.customers, silver.demographics, silver.locations)),
        ("dim_products", lambda: dim_products(silver.products, silver.categories)),
        ("fact_sales", lambda: fact_sales(silver.sales, gold("dim_products"), gold("dim_customers"))),
        ("report_customers", lambda: report_customers(gold("fact_sales"), gold("dim_customers"), as_of)),
        ("report_products", lambda: report_products(gold("fact_sales"), gold("dim_products"), as_of)),
    ]
    return load_tables(warehouse, "gold", steps, GOLD_DESCRIPTIONS)


def gold_frame(spark: SparkSession, audit: list[AuditRow]) -> DataFrame:
    rows = [(a.table_name, GOLD_OBJECT_TYPES[a.table_name], a.rows_written) for a in audit]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def warehouse_layers(warehouse: Warehouse, as_of: date = DEFAULT_AS_OF) -> WarehouseLayers:
    """The published tables of every layer, as the quality suite reads them."""
    return WarehouseLayers(
        bronze_tables(warehouse), silver_tables(warehouse), lambda name: warehouse.table("gold", name), as_of)


def refresh_warehouse(
    warehouse: Warehouse,
    sources: RawSources,
    as_of: date = DEFAULT_AS_OF,
    loaded_at: datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Bronze, silver and gold in order, each only after the previous succeeded; then the quality suite."""
    spark = warehouse.spark
    rows: list[tuple[str, str, int, str]] = []
    for stage, run in (
        ("bronze", lambda: load_bronze(warehouse, sources)),
        ("silver", lambda: load_silver(warehouse, as_of, loaded_at)),
        ("gold", lambda: build_gold(warehouse, as_of)),
    ):
        audit = run()
        rows += [(stage, a.table_name, a.rows_written, a.status) for a in audit]
        if any(a.status != "ok" for a in audit):
            return spark.createDataFrame(rows, REFRESH_SCHEMA)
    stages = spark.createDataFrame(rows, REFRESH_SCHEMA)
    report = quality_report(warehouse_layers(warehouse, as_of)).select(
        F.lit("quality").alias("stage"),
        F.concat_ws(":", "check", "target").alias("object_name"),
        F.col("violations").alias("rows_written"),
        F.col("outcome").alias("status"),
    )
    return stages.unionByName(report)
