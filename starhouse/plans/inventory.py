"""Profiling of the published warehouse: objects with row counts, columns with NULL counts.

Each table is scanned once: one aggregate counts its rows and the NULLs of
every column, and the per-table results are stacked.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import BRONZE_LOAD_ORDER, GOLD_COLUMNS, LAYER_COLUMNS, SILVER_LOAD_ORDER
from starhouse.sources.warehouse import Warehouse

WAREHOUSE_OBJECTS = (
    [("bronze", n) for n in BRONZE_LOAD_ORDER]
    + [("silver", n) for n in SILVER_LOAD_ORDER]
    + [("gold", n) for n in GOLD_COLUMNS]
)


def table_inventory(warehouse: Warehouse, objects=WAREHOUSE_OBJECTS) -> DataFrame:
    """(layer, object_name, row_count) for every warehouse object."""
    frames = [
        warehouse.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "row_count"
        )
        for layer, name in objects
    ]
    return reduce(DataFrame.unionByName, frames)


def column_inventory(warehouse: Warehouse, objects=WAREHOUSE_OBJECTS) -> DataFrame:
    """(layer, object_name, column_name, position, data_type, is_nullable, null_count) per column."""
    frames = []
    for layer, name in objects:
        table = warehouse.table(layer, name)
        nullable = {f.name: f.nullable for f in table.schema.fields}
        declared = LAYER_COLUMNS[layer][name]
        nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in declared])
        stacked = ", ".join(
            f"'{c}', {i}, '{t}', {str(nullable.get(c, True)).lower()}, `{c}`"
            for i, (c, t) in enumerate(declared, start=1)
        )
        frames.append(
            nulls.selectExpr(
                f"stack({len(declared)}, {stacked}) AS (column_name, position, data_type, is_nullable, null_count)"
            ).select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("object_name"),
                "column_name",
                F.col("position").cast("int"),
                "data_type",
                F.col("is_nullable").cast("boolean"),
                F.col("null_count").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and, for text, empty values and total length of every column.

    Each table is read once: equal values of a column are counted together first,
    so a frequent value costs one row per task. An empty table has zeros.
    """
    frames = []
    for name, table in tables.items():
        fields = table.schema.fields
        values = table.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields])).alias("at", "value"))
        counted = values.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        stats = counted.groupBy("at").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"),
            F.sum(F.length("value") * F.col("n")).alias("text_length"),
        )
        columns = table.sparkSession.createDataFrame(
            [(name, f.name, i, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields, start=1)],
            "table_name string, column_name string, position int, is_text boolean")
        frames.append(columns.join(stats, F.col("position") == F.col("at") + 1, "left").select(
            "table_name", "column_name", "position",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")],
            *[F.when(F.col("is_text"), F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("empty_count", "text_length")],
        ))
    return reduce(DataFrame.unionByName, frames)
