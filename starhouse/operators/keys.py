"""Surrogate keys and source preference.

A global ``row_number()`` with no partitioning runs in a single task, which
does not scale past one executor. :func:`surrogate_key` gives the same dense
1..N numbering with the work spread over range buckets: rows are range
partitioned on the total order, sorted, and written to the shared folder with
their bucket and position (which freezes both). Bucket sizes give each bucket's
offset (a table with one row per bucket, so its size is bounded by the bucket
count), and a key is its bucket's offset plus the row's position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import new_folder

# monotonically_increasing_id() holds the partition above these bits and the row's position below.
_POSITION_BITS = 33


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    buckets: int | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Add ``name``: a dense 1..N bigint key following the total order ``order_by``.

    ``order_by`` should be a total order (add tie-breakers); rows equal on all
    of it get distinct keys in an unspecified order. ``buckets`` defaults to
    the session's shuffle partition count. The ranged rows are written to
    ``staging_path`` (default: a new folder under the shared folder), so keys
    never change when a task is recomputed. Rows are shuffled and sorted once.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = staging_path or new_folder(spark, f"keys-{name}")
    (
        df.repartitionByRange(buckets, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(path)
    )
    bucket = F.shiftright("_place", _POSITION_BITS)
    placed = spark.read.parquet(path).withColumn("_bucket", bucket)
    sizes = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    # ``offsets`` has one row per bucket, at most ``buckets`` rows.
    return placed.join(F.broadcast(offsets), "_bucket").select(
        (F.col("_offset") + position + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )


def prefer_source(primary: Column, fallback: Column, missing: str = "n/a") -> Column:
    """``primary`` unless it is NULL or ``missing``; else ``fallback``; else ``missing``."""
    return F.coalesce(F.nullif(primary, F.lit(missing)), fallback, F.lit(missing))
