"""Product analytics on silver sales lines: margins at the cost of the day, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numeric import ratio
from starhouse.operators.joins import lookup_join
from starhouse.session import staged


def product_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and gross margin per product and order year.

    A line costs what the product version in force on its order date costs: the
    one with the latest start by then, and of equal starts the greatest id. Lines
    without such a version, quantity or amount count in ``total_sales`` only.

    Lines are summed per product and day first. Versions and days then lie in one
    ordered sequence per product, in which each day takes the last cost before it.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")
    ).agg(
        F.sum("sls_sales").alias("sales"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("whole_sales"),
        F.sum(F.when(whole, F.col("sls_quantity"))).alias("units"),
    )
    versions = products.where(F.col("prd_start_dt").isNotNull()).select(
        F.col("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day"), "prd_id", "prd_cost")
    # Versions that start on a day come before that day's lines.
    order = Window.partitionBy("product_number").orderBy("day", F.col("prd_id").asc_nulls_last())
    cost = F.last("prd_cost", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    costed = (
        versions.unionByName(days, allowMissingColumns=True)
        .withColumn("cost", cost)
        .where(F.col("prd_id").isNull())
        .groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.sum("sales").alias("total_sales"),
            F.coalesce(F.sum(F.when(F.col("cost").isNotNull(), F.col("whole_sales"))), F.lit(0)).alias("costed_sales"),
            F.coalesce(F.sum(F.col("units") * F.col("cost")), F.lit(0)).alias("total_cost"),
        )
    )
    margin = F.col("costed_sales") - F.col("total_cost")
    return costed.withColumn("gross_margin", margin).withColumn(
        "margin_pct", ratio(F.col("gross_margin") * 100, F.col("costed_sales"))
    ).orderBy("product_number", "order_year")


def bought_together(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often in one order with each product, with confidence and lift.

    Repeated lines of an order count once, and lines of unknown products do not
    count. Partners with equal order counts rank by product number.
    """
    known = products.select(F.col("prd_key").alias("_known")).distinct()
    items = staged(
        lookup_join(sales.select("sls_ord_num", "sls_prd_key"), known, "sls_prd_key", "_known", "inner",
                    spread_by=["sls_ord_num"])
        .select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"))
        .distinct(),
        "order-items")
    partners = items.withColumnRenamed("product_number", "partner_number")
    pairs = (
        items.join(partners, "order_number").where("product_number < partner_number")
        .groupBy("product_number", "partner_number").agg(F.count(F.lit(1)).alias("orders_together")))
    both_ways = pairs.select(F.explode(F.array(
        F.struct("product_number", "partner_number", "orders_together"),
        F.struct(F.col("partner_number").alias("product_number"), F.col("product_number").alias("partner_number"),
                 "orders_together"))).alias("pair")).select("pair.*")
    best = Window.partitionBy("product_number").orderBy(F.col("orders_together").desc(), "partner_number")
    top = both_ways.withColumn("partner_rank", F.row_number().over(best)).where(F.col("partner_rank") <= n)

    orders = items.groupBy("product_number").agg(F.count(F.lit(1)).alias("product_orders"))
    partner_orders = orders.select(
        F.col("product_number").alias("partner_number"), F.col("product_orders").alias("partner_orders"))
    all_orders = items.agg(F.count_distinct("order_number")).scalar().cast("decimal(18,0)")
    return top.join(orders, "product_number").join(partner_orders, "partner_number").select(
        "product_number", "partner_number", "partner_rank", "orders_together", "product_orders",
        ratio(F.col("orders_together") * 100, F.col("product_orders")).alias("confidence_pct"),
        ratio(F.col("orders_together").cast("decimal(18,0)") * all_orders,
              F.col("product_orders").cast("decimal(18,0)") * F.col("partner_orders").cast("decimal(18,0)")).alias("lift"),
    ).orderBy("product_number", "partner_rank")
