"""How each customer changed over time, and how each month's sales changed after it was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.plans.silver import clean_customers, silver_sales
from starhouse.sources.warehouse import Warehouse

STATE = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer and version, with the dates between which it holds (the last one has no end).

    A row says how the customer is from its ``cst_create_date`` on; rows without id or
    date say nothing here. Of rows with one date the greatest state counts, NULL being
    the lowest value. Equal states in a row are one version.
    """
    dated = clean_customers(raw.where("cst_id IS NOT NULL AND cst_create_date IS NOT NULL"))
    days = dated.groupBy("cst_id", F.col("cst_create_date").alias("valid_from")).agg(F.max(F.struct(*STATE)).alias("state"))
    in_time = Window.partitionBy("cst_id").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "cst_id", F.row_number().over(in_time).alias("version_no"), "state.*", "valid_from",
        F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


def load_customer_history(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace ``silver.customer_history`` and ``silver.customer_undated``; returns the history.

    The second table takes the rows with an id but no date, unchanged.
    """
    warehouse.refresh_table(customer_history(raw), "silver", "customer_history")
    warehouse.refresh_table(raw.where("cst_id IS NOT NULL AND cst_create_date IS NULL"), "silver", "customer_undated")
    return warehouse.table("silver", "customer_history")


def month_close_restatement(landing: DataFrame, close_days: int = 45) -> DataFrame:
    """Each month's sales as known when it was closed and as known now, and where the difference comes from.

    A month closes ``close_days`` days after its end. At any time, the newest
    delivery of each file counts. Sales of files that first landed after the close are
    late; the rest of the difference are corrections. Without any file before the
    close, only the current sales are known.
    """
    lines = silver_sales(landing, keep=["extract_file", "landed_at"]).where("sls_order_dt IS NOT NULL")
    shares = lines.groupBy("extract_file", "landed_at", F.trunc("sls_order_dt", "month").alias("order_month")).agg(F.sum("sls_sales").alias("sales"))
    # Deliveries are few: one row each, however many lines they have.
    in_time = Window.partitionBy("extract_file").orderBy("landed_at")
    deliveries = landing.select("extract_file", "landed_at").distinct().select(
        "*", F.lead("landed_at").over(in_time).alias("replaced_at"), F.first("landed_at").over(in_time).alias("first_at"))
    closes = F.date_add(F.add_months("order_month", 1), close_days).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    at_close = (F.col("landed_at") < closes) & (current | (F.col("replaced_at") >= closes))
    known = shares.join(deliveries, ["extract_file", "landed_at"]).where(current | at_close)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("sales"))), F.lit(0))

    any_file = landing.agg(F.min("landed_at")).scalar() < closes
    months = known.groupBy("order_month").agg(
        total(at_close).alias("closed"), total(current).alias("current_sales"), total(current & (F.col("first_at") >= closes)).alias("late"))
    return months.select(
        "order_month", F.when(any_file, F.col("closed")).alias("closed_sales"), "current_sales", F.when(any_file, F.col("late")).alias("late_sales"),
        F.when(any_file, F.col("current_sales") - F.col("closed") - F.col("late")).alias("corrected_sales")).orderBy("order_month")
