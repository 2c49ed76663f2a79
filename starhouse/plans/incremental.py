"""Sales tables kept up to date file by file, as extract files land and are sent again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.joins import skew_safe_join
from starhouse.plans.silver import DEFAULT_LOADED_AT, silver_sales
from starhouse.schemas import schema
from starhouse.session import staged

FILE_COLUMNS = "extract_file string, landed_at timestamp_ntz"


def new_deliveries(landing: DataFrame, held: DataFrame) -> DataFrame:
    """Lines of the newest delivery of each file that ``held`` lacks or has in an older delivery.

    ``landing`` and ``held`` have ``extract_file`` and ``landed_at``.
    """
    known = held.groupBy(F.col("extract_file").alias("_held_file")).agg(F.max("landed_at").alias("_held_at"))
    latest = landing.groupBy(F.col("extract_file").alias("_file")).agg(F.max("landed_at").alias("_latest"))
    new = staged(
        latest.join(known, F.col("_file") == F.col("_held_file"), "left")
        .where(F.col("_held_at").isNull() | (F.col("_latest") > F.col("_held_at")))
        .select("_file", "_latest"),
        "new-deliveries")
    lines = skew_safe_join(landing, new, "extract_file", "_file", "inner", spread_by=["sls_ord_num", "sls_prd_key"])
    return lines.where("landed_at = _latest")


def replace_files(lines: DataFrame, table_path: str) -> None:
    """Put ``lines`` in the table at ``table_path``, which has a partition per file, in place of what their files held."""
    # A digest, because a file name may hold anything, and a folder name may not.
    lines.withColumn("file_digest", F.sha2("extract_file", 256)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("file_digest").parquet(table_path)


def _opened(spark: SparkSession, table_path: str, table_schema: str) -> DataFrame:
    """The table at ``table_path``, made empty if it does not exist."""
    spark.createDataFrame([], table_schema).write.mode("ignore").parquet(table_path)
    columns = [c.split()[0] for c in table_schema.split(", ")]  # without those that name partitions
    return spark.read.schema(table_schema).parquet(table_path).select(*columns)


def update_silver_sales(landing: DataFrame, table_path: str, loaded_at: datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Clean the files of ``landing`` that the table at ``table_path`` lacks or holds in an older delivery.

    ``landing`` has the raw sales columns, ``extract_file`` and ``landed_at``. The
    table has a partition per file, and a newer delivery replaces its file's
    partition whole. What a file's rows say about their delivery is the only
    record of progress, so after a stop at any point a further run completes the work, and a
    run without new deliveries changes nothing. Returns the table.
    """
    cleaned = schema("silver", "crm_sales_details")
    table_schema = f"{FILE_COLUMNS}, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in cleaned.fields)}"
    held = _opened(landing.sparkSession, table_path, table_schema)
    replace_files(silver_sales(new_deliveries(landing, held), loaded_at, keep=["extract_file", "landed_at"]), table_path)
    return _opened(landing.sparkSession, table_path, table_schema)


SHARE_COLUMNS = f"{FILE_COLUMNS}, order_month date, order_number string, lines bigint, sales bigint, quantity bigint"
MONTH_COLUMNS = "order_month date, total_lines bigint, total_sales bigint, total_quantity bigint, total_orders bigint"


def update_monthly_sales(landing: DataFrame, folder: str) -> DataFrame:
    """Correct the monthly totals kept in ``folder`` by the deliveries that landed since the last run.

    ``shares`` holds what each file adds to each order and month; a newer delivery
    replaces its file's share, which takes the old one back. ``totals`` notes for each
    month the deliveries it was summed from, and a month is summed again, from the
    shares, only where these have changed. So a stop between the two writes is made good by
    the next run, and the order and grouping of deliveries do not matter. Returns a row per
    month that has lines.
    """
    spark, shares_path, totals_path = landing.sparkSession, f"{folder}/shares", f"{folder}/totals"
    lines = silver_sales(new_deliveries(landing, _opened(spark, shares_path, SHARE_COLUMNS)), keep=["extract_file", "landed_at"])
    replace_files(
        lines.groupBy("extract_file", "landed_at", F.trunc("sls_order_dt", "month").alias("order_month"), F.col("sls_ord_num").alias("order_number"))
        .agg(F.count("*").alias("lines"), F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("quantity")), shares_path)

    shares = _opened(spark, shares_path, SHARE_COLUMNS).where("order_month IS NOT NULL")
    table_schema = f"{MONTH_COLUMNS}, deliveries string"
    held = _opened(spark, totals_path, table_schema).select(F.col("order_month").alias("held_month"), F.col("deliveries").alias("held_deliveries"))
    now = shares.select("order_month", "extract_file", "landed_at").distinct().groupBy("order_month").agg(
        F.sum(F.xxhash64("extract_file", "landed_at").cast("decimal(38,0)")).cast("string").alias("deliveries"))
    changed = staged(
        now.join(held, F.col("order_month") == F.col("held_month"), "full").where(~F.col("deliveries").eqNullSafe(F.col("held_deliveries")))
        .select(F.coalesce("order_month", "held_month").alias("changed_month"), "deliveries"), "changed-months")
    # One row per month: small however many lines there are.
    orders = shares.join(F.broadcast(changed), F.col("order_month") == F.col("changed_month")).groupBy("order_month", "order_number").agg(
        *(F.sum(c).alias(c) for c in ("lines", "sales", "quantity")))
    totals = orders.groupBy("order_month").agg(
        F.sum("lines").alias("total_lines"), F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        F.count("order_number").alias("total_orders"))
    # A month that lost its last line stays as a row without lines, because only partitions that are written are replaced.
    changed.join(totals, F.col("order_month") == F.col("changed_month"), "left").select(
        F.col("changed_month").alias("order_month"), "total_lines", "total_sales", "total_quantity", "total_orders", "deliveries",
        F.col("changed_month").alias("month")).repartition(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(totals_path)
    return _opened(spark, totals_path, table_schema).where("total_lines > 0").drop("deliveries")
