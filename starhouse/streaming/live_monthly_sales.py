"""Monthly totals kept current while sales lines stream in.

Each batch adds its lines, summed per month, order and customer, to a table with a
partition per batch and month. The months that the batch touched are then added up anew from
there, so a line counts in its own month however late it comes, and no state has to
expire. The new totals are published in one step. A batch that is run again after a
stop replaces its own partition and gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.plans.silver import silver_sales
from starhouse.sources.warehouse import Warehouse

PARTS = "order_number string, customer_id bigint, sales bigint, quantity bigint, batch bigint, order_month date"


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_month").agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"), F.count_distinct("customer_id").alias("total_customers"))


def start_live_monthly_sales(raw_lines: DataFrame, warehouse: Warehouse, name: str = "live_monthly_sales") -> StreamingQuery:
    """Keep ``gold.name`` current with ``raw_lines``, a stream of raw sales lines; processes what is there and stops.

    Sums and progress lie in the warehouse's folder; start it again with the same one to go on.
    """
    spark, parts = warehouse.spark, f"{warehouse.root}/{name}-parts"
    if not warehouse.has_table("gold", name):
        # Also where a session has a catalog of its own and only the folder is left from before.
        spark.createDataFrame([], PARTS).drop("batch", "order_month").write.mode("ignore").parquet(parts)
        warehouse.refresh_table(_totals(spark.read.schema(PARTS).parquet(parts)), "gold", name)

    def add(batch: DataFrame, batch_id: int) -> None:
        silver_sales(batch).where("sls_order_dt IS NOT NULL").groupBy(
            F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"), F.trunc("sls_order_dt", "month").alias("order_month")
        ).agg(F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("quantity")).write.mode("overwrite").partitionBy(
            "order_month").parquet(f"{parts}/batch={batch_id}")
        held = spark.read.schema(PARTS).parquet(parts)
        # Later batches than this one can only be left over from before a restart of the progress.
        months = [r[0] for r in held.where(F.col("batch") == batch_id).select("order_month").distinct().collect()]
        new = _totals(held.where((F.col("batch") <= batch_id) & F.col("order_month").isin(months)))
        others = warehouse.table("gold", name).where(~F.col("order_month").isin(months))
        warehouse.refresh_table(others.union(new).coalesce(1), "gold", name)

    return raw_lines.writeStream.foreachBatch(add).option("checkpointLocation", f"{warehouse.root}/{name}-progress").trigger(availableNow=True).start()
