"""Contiguous shards of near-equal byte size.

Rows are put in order once. The total of each partition, added up over the
partitions before it, turns a position inside a partition into a global byte
position, which is cut at equal targets. No task sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import staged


def assign_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards follow ``order`` and differ in total ``size`` by at most about one row.
    Rows that tie in ``order``, repeated rows included, keep one arbitrary order;
    nulls come first; a null size counts as 0. Columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    ordered = rows.select(
        F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)))
    keys = [f"order_{i}" for i in range(len(order))]
    placed = staged(
        ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")),
        "shards")

    # One row per partition, so the running totals fit one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    starts = parts.select(
        "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_size").over(Window.partitionBy()).alias("total"))

    inside = Window.partitionBy("part").orderBy("position")
    located = (
        placed.select("*", F.sum("size").over(inside).alias("size_to"), F.row_number().over(inside).alias("nth"))
        .join(F.broadcast(starts), "part")
        .select(
            "row", (F.col("rows_before") + F.col("nth") - 1).alias("global_row"),
            # The shard in which the middle of the row lies.
            F.expr(f"int(least({shards - 1}, (2 * (size_before + size_to) - size) * {shards} div greatest(2 * total, 1)))")
            .alias("shard")))
    firsts = located.groupBy("shard").agg(F.min("global_row").alias("first_row"))  # at most ``shards`` rows
    return located.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("global_row") - F.col("first_row")).alias("slot"))
