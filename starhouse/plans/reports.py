"""Customer and product reports: one row per customer or product with dated sales.

Both reports aggregate the dated fact lines per surrogate key first (with two
exact distinct counts) and join the dimension to those per-key rows. The fact
and the dimension must come from one snapshot, so every non-NULL fact key has
a dimension row; ``check_orphans`` verifies this.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_literal, month_boundaries, year_boundaries
from starhouse.functions.numeric import ratio
from starhouse.functions.ordering import asc_last
from starhouse.functions.text import full_name
from starhouse.operators.ranking import top_n
from starhouse.plans.analytics import dated, spending_segment
from starhouse.schemas import column_names


def _per_key(
    fact: DataFrame, key: str, other_key: str, distinct_name: str, selling_price: bool = False, long_keys: bool = False
) -> DataFrame:
    """Per ``key`` of the dated lines: distinct orders, sums, first and last order, distinct ``other_key``.

    Lines are reduced to one row per (key, order) and, separately, to the
    distinct (key, other_key) pairs; both shuffle partially aggregated rows
    spread over orders or pairs, so a key holding a large share of the lines
    is split across tasks. The results are stacked and grouped once by
    key, so no join is needed and the NULL key is simply one more group.
    Sums travel with the orders, or, where keys have many lines (``long_keys``), by
    themselves: each task then holds few of them, and nothing but its key per order.
    With ``selling_price`` the mean of sales / quantity over the lines is added.
    """
    lines = dated(fact)
    unit_price = F.try_divide(F.col("sales_amount"), F.col("quantity"))
    sums = [
        F.sum("sales_amount").alias("_sales"),
        F.sum("quantity").alias("_quantity"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum(unit_price).alias("_price_sum"),
        F.count(unit_price).alias("_price_n"),
    ]
    if long_keys:
        per_order = lines.select(key, "order_number").distinct().unionByName(
            lines.groupBy(key).agg(*sums), allowMissingColumns=True)
    else:
        per_order = lines.groupBy(key, "order_number").agg(*sums)
    pairs = lines.select(key, other_key).distinct()
    measures = [
        F.count("order_number").alias("total_orders"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_quantity").alias("total_quantity"),
        F.min("_first").alias("_first_order"),
        F.max("_last").alias("_last_order"),
        F.count(other_key).alias(distinct_name),
    ]
    if selling_price:
        measures.append((F.sum("_price_sum") / F.sum("_price_n")).alias("avg_selling_price"))
    return per_order.unionByName(pairs, allowMissingColumns=True).groupBy(key).agg(*measures)


def age_group(age: Column) -> Column:
    return (
        F.when(age.isNull(), "Unknown")
        .when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def _per_month(total: Column, lifespan: Column) -> Column:
    """``total`` when the lifespan is 0, else the exact ratio per month."""
    return F.when(lifespan == 0, total.cast("double")).otherwise(ratio(total, lifespan))


def _per_order(total_sales: Column, total_orders: Column) -> Column:
    return F.when(total_orders == 0, F.lit(0.0)).otherwise(ratio(total_sales, total_orders))


def report_customers(fact: DataFrame, cust: DataFrame, as_of: date) -> DataFrame:
    """Profile, age group, segment, recency and spending KPIs per customer with dated sales.

    All dated lines without a customer form one row with a NULL key, NULL
    number and age, and the name ' '.
    """
    per_key = _per_key(fact, "customer_key", "product_key", "total_products")
    profile = cust.select(
        F.col("customer_key").alias("_dim_key"), "customer_number", "first_name", "last_name", "birthdate"
    )
    joined = per_key.join(profile, F.col("customer_key") == F.col("_dim_key"), "left")
    lifespan = month_boundaries(F.col("_first_order"), F.col("_last_order"))
    today = date_literal(as_of)
    out = joined.select(
        F.col("_dim_key").alias("customer_key"),
        "customer_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        year_boundaries(F.col("birthdate"), today).alias("age"),
        F.col("_last_order").alias("last_order_date"),
        month_boundaries(F.col("_last_order"), today).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
    )
    return out.select(
        *out.columns[:4],
        age_group(F.col("age")).alias("age_group"),
        spending_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        *out.columns[4:],
        _per_order(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        _per_month(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_spend"),
    ).select(*column_names("gold", "report_customers"))


def product_segment(total_sales: Column) -> Column:
    """Low (up to 90,000), Mid (up to 130,000), else High Performance (NULL included)."""
    return (
        F.when(total_sales <= 90000, "Low Performance")
        .when(total_sales <= 130000, "Mid Performance")
        .otherwise("High Performance")
    )


def _product_rows(fact: DataFrame, prod: DataFrame, selling_price: bool = False) -> DataFrame:
    per_key = _per_key(fact, "product_key", "customer_key", "total_customers", selling_price, long_keys=True)
    attrs = prod.select(
        F.col("product_key").alias("_dim_key"), "product_name", "category", "subcategory", "cost"
    )
    return per_key.join(attrs, F.col("product_key") == F.col("_dim_key"), "inner").withColumn(
        "lifespan", month_boundaries(F.col("_first_order"), F.col("_last_order"))
    )


def report_products(fact: DataFrame, prod: DataFrame, as_of: date) -> DataFrame:
    """Category, performance segment, recency and sales KPIs per product with dated, matched sales."""
    rows = _product_rows(fact, prod)
    lifespan, orders, sales = F.col("lifespan"), F.col("total_orders"), F.col("total_sales")
    return rows.select(
        F.col("_dim_key").alias("product_key"),
        "product_name",
        "category",
        "subcategory",
        product_segment(sales).alias("product_segment"),
        F.col("_last_order").alias("last_sale_date"),
        month_boundaries(F.col("_last_order"), date_literal(as_of)).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "lifespan",
        _per_order(sales, orders).alias("avg_order_revenue"),
        _per_month(orders, lifespan).alias("avg_monthly_orders"),
        _per_month(sales, lifespan).alias("avg_monthly_sales"),
    )


def catalog_segment(total_sales: Column) -> Column:
    """High-Performer (above 50,000), Mid-Range (from 10,000), else Low-Performer (NULL included)."""
    return (
        F.when(total_sales > 50000, "High-Performer")
        .when(total_sales >= 10000, "Mid-Range")
        .otherwise("Low-Performer")
    )


def report_products_catalog(fact: DataFrame, prod: DataFrame, as_of: date) -> DataFrame:
    """The product report in its documented catalog form: cost, average selling price, three tiers."""
    rows = _product_rows(fact, prod, selling_price=True)
    lifespan, orders, sales = F.col("lifespan"), F.col("total_orders"), F.col("total_sales")
    return rows.select(
        F.col("_dim_key").alias("product_key"),
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.col("_last_order").alias("last_sale_date"),
        month_boundaries(F.col("_last_order"), date_literal(as_of)).alias("recency_in_months"),
        catalog_segment(sales).alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        F.col("avg_selling_price").cast("double").alias("avg_selling_price"),
        _per_order(sales, orders).alias("avg_order_revenue"),
        _per_month(sales, lifespan).alias("avg_monthly_revenue"),
    )


def report_customers_top_sales(report: DataFrame, n: int = 10) -> DataFrame:
    """The n customer report rows with the highest total sales (NULL highest)."""
    return top_n(report, "total_sales", n, "row_number", True, [asc_last("customer_key")])
