"""Ranking of products and customers by sales and by order counts.

The variants differ in join type and tie rule, so they return different rows:
products group by name and customers by surrogate key. Totals are computed
per fact key before the join, and only the top-n machinery of
:mod:`starhouse.operators.ranking` ever brings rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.ordering import asc_last
from starhouse.functions.text import full_name_or_null
from starhouse.operators.ranking import top_n
from starhouse.plans.explore import per_dimension


def product_sales(fact: DataFrame, prod: DataFrame, matched_only: bool = False) -> DataFrame:
    """Total sales per product name. Unless ``matched_only``, unmatched lines form the NULL name."""
    if matched_only:
        per_key = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
            F.sum("sales_amount").alias("_sales")
        )
        names = prod.select("product_key", "product_name")
        return per_key.join(names, "product_key", "inner").groupBy("product_name").agg(
            F.sum("_sales").alias("total_sales")
        )
    return per_dimension(
        fact, prod, "product_key", [F.col("product_name")],
        {"total_revenue": (F.sum("sales_amount"), F.sum("total_revenue"))},
    )


def customer_sales(fact: DataFrame, cust: DataFrame, matched_only: bool = False) -> DataFrame:
    """Total sales per customer key with ``full_name``; unless ``matched_only`` the NULL key collects the rest."""
    name = full_name_or_null(F.col("first_name"), F.col("last_name")).alias("full_name")
    if matched_only:
        per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
            F.sum("sales_amount").alias("total_sales")
        )
        return per_key.join(cust.select("customer_key", name), "customer_key", "inner")
    return per_dimension(
        fact, cust, "customer_key", [F.col("customer_key"), name],
        {"total_revenue": (F.sum("sales_amount"), F.sum("total_revenue"))},
    )


def customer_orders(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Distinct orders per matched customer key, with ``full_name``."""
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders")
    )
    name = full_name_or_null(F.col("first_name"), F.col("last_name")).alias("full_name")
    return per_key.join(cust.select("customer_key", name), "customer_key", "inner")


def top_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """Exactly n product names with the highest sales (NULL total first); ties by name."""
    return top_n(
        product_sales(fact, prod), "total_revenue", n, "row_number", True, [asc_last("product_name")]
    ).select("product_name", "total_revenue")


def top_products_ranked(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """Product names with sales rank at most n, ties included, with the rank."""
    return top_n(
        product_sales(fact, prod), "total_revenue", n, "rank", True, rank_col="rank_products"
    ).select("product_name", "total_revenue", "rank_products")


def bottom_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """Exactly n product names with the lowest sales (NULL total last); ties by name."""
    return top_n(
        product_sales(fact, prod), "total_revenue", n, "row_number", False, [asc_last("product_name")]
    ).select("product_name", "total_revenue")


def bottom_products_ranked(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """Product names with rank from the bottom at most n over matched lines; rank not returned."""
    return top_n(
        product_sales(fact, prod, matched_only=True), "total_sales", n, "rank", False
    ).select("product_name", "total_sales")


def top_customers(fact: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    """Exactly n customers by sales (NULL total first), ties by key with the NULL key last."""
    return top_n(
        customer_sales(fact, cust), "total_revenue", n, "row_number", True, [asc_last("customer_key")]
    ).select("customer_key", "full_name", "total_revenue")


def top_customers_dense(fact: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    """Every matched customer whose total is among the n highest distinct totals."""
    ranked = top_n(
        customer_sales(fact, cust, matched_only=True), "total_sales", n, "dense_rank", True,
        rank_col="sales_rank",
    )
    return ranked.select(
        "customer_key", F.col("full_name").alias("customer_name"), "total_sales", "sales_rank"
    )


def fewest_orders_customers(fact: DataFrame, cust: DataFrame, n: int = 3) -> DataFrame:
    """The n matched customers with the fewest distinct orders, ties by key."""
    return top_n(
        customer_orders(fact, cust), "total_orders", n, "row_number", False, [asc_last("customer_key")]
    ).select("customer_key", "full_name", "total_orders")


def lowest_order_levels(fact: DataFrame, cust: DataFrame, n: int = 3) -> DataFrame:
    """Every matched customer in the n lowest distinct order counts, with ``order_level``."""
    return top_n(
        customer_orders(fact, cust), "total_orders", n, "dense_rank", False, rank_col="order_level"
    ).select("customer_key", "full_name", "total_orders", "order_level")


def order_count_distribution(fact: DataFrame) -> DataFrame:
    """Customers per distinct-order count; all NULL-key lines count as one customer."""
    per_customer = fact.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    return (
        per_customer.groupBy("total_orders")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(asc_last("total_orders"))
    )


def rank_comparison(fact: DataFrame, cust: DataFrame, n: int = 20) -> DataFrame:
    """Row number, rank and dense rank by distinct orders for the first n matched customers.

    Every customer ranked above one of the first n rows is itself among them,
    so ranks computed over those n rows equal ranks over all customers.
    """
    order = [F.col("total_orders").desc_nulls_first(), asc_last("customer_key")]
    first = customer_orders(fact, cust).orderBy(*order).limit(n)
    by_orders = Window.orderBy(F.col("total_orders").desc_nulls_first())
    return first.select(
        "customer_key",
        "full_name",
        "total_orders",
        F.row_number().over(Window.orderBy(*order)).alias("row_num"),
        F.rank().over(by_orders).alias("rnk"),
        F.dense_rank().over(by_orders).alias("dense_rnk"),
    )
