"""Exploration of the star schema: dimensions, date ranges, headline measures and magnitudes.

Fact-to-dimension breakdowns aggregate the fact per surrogate key first and
join the dimension to those per-key totals, so the join sees one row per key
instead of one per order line; the dimension attributes are grouped after.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_literal, month_boundaries, year_boundaries
from starhouse.functions.numeric import exact_mean, ratio
from starhouse.functions.ordering import asc_last, desc_first
from starhouse.functions.text import full_name_or_null
from starhouse.operators.aggregates import magnitude


def distinct_countries(cust: DataFrame) -> DataFrame:
    """Distinct customer countries, ascending with NULL last."""
    return cust.select("country").distinct().orderBy(asc_last("country"))


def product_hierarchy(prod: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name), ascending with NULL last."""
    cols = ["category", "subcategory", "product_name"]
    return prod.select(*cols).distinct().orderBy(*[asc_last(c) for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the span between them in year and month boundaries."""
    first, last = F.col("first_order_date"), F.col("last_order_date")
    return fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    ).select(
        first,
        last,
        year_boundaries(first, last).alias("order_range_years"),
        month_boundaries(first, last).alias("order_range_months"),
    )


def customer_age_range(cust: DataFrame, as_of: date) -> DataFrame:
    """Oldest and youngest birthdates with their ages (year boundaries) at ``as_of``."""
    oldest, youngest = F.col("oldest_birthdate"), F.col("youngest_birthdate")
    today = date_literal(as_of)
    return cust.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    ).select(
        oldest,
        year_boundaries(oldest, today).alias("oldest_age"),
        youngest,
        year_boundaries(youngest, today).alias("youngest_age"),
    )


def sales_measures(fact: DataFrame) -> DataFrame:
    """Total sales and quantity, plain mean price, line count and distinct orders."""
    return fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("price").cast("double").alias("avg_price"),
        F.count("order_number").alias("total_order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def entity_counts(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Distinct products and customers of the dimensions, and distinct ordering customers."""
    return fact.agg(F.count_distinct("customer_key").alias("total_ordering_customers")).select(
        prod.agg(F.count_distinct("product_key")).scalar().alias("total_products"),
        cust.agg(F.count_distinct("customer_key")).scalar().alias("total_customers"),
        "total_ordering_customers",
    )


KPI_NAMES = [
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total Orders",
    "Total Products",
    "Total Customers",
    "Ordering Customers",
]


def kpi_report(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """The seven headline KPIs as (measure_name, measure_value) rows, from one fact pass.

    Values are exact decimals with two places; sums may exceed the range of a bigint.
    """
    def total(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(28,0)"))

    one_row = fact.agg(
        total("sales_amount").alias("Total Sales"),
        total("quantity").alias("Total Quantity"),
        exact_mean(total("price"), F.count("price")).alias("Average Price"),
        F.count_distinct("order_number").alias("Total Orders"),
        F.count_distinct("customer_key").alias("Ordering Customers"),
    ).select(
        "Total Sales",
        "Total Quantity",
        "Average Price",
        "Total Orders",
        prod.agg(F.count_distinct("product_key")).scalar().alias("Total Products"),
        cust.agg(F.count_distinct("customer_key")).scalar().alias("Total Customers"),
        "Ordering Customers",
    )
    values = [F.col(f"`{n}`").cast("decimal(38,2)").alias(n) for n in KPI_NAMES]
    stacked = ", ".join(f"'{n}', `{n}`" for n in KPI_NAMES)
    return one_row.select(*values).selectExpr(
        f"stack({len(KPI_NAMES)}, {stacked}) AS (measure_name, measure_value)"
    )


def customers_by_country(cust: DataFrame) -> DataFrame:
    return magnitude(cust, ["country"], F.count("customer_key"), "total_customers")


def customers_by_gender(cust: DataFrame) -> DataFrame:
    return magnitude(cust, ["gender"], F.count("customer_key"), "total_customers")


def products_by_category(prod: DataFrame) -> DataFrame:
    return magnitude(prod, ["category"], F.count("product_key"), "total_products")


def avg_cost_by_category(prod: DataFrame) -> DataFrame:
    """Mean cost per category rounded to 2 places (filled zero costs count)."""
    return magnitude(prod, ["category"], ratio(F.sum("cost"), F.count("cost")), "avg_cost")


def per_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: list[Column],
    measures: dict[str, tuple[Column, Column]],
) -> DataFrame:
    """Additive fact measures per dimension attributes, over every fact line.

    ``measures`` maps a name to (per-line aggregate, combining aggregate over
    the per-key totals). Fact lines are reduced to one row per ``key`` before
    the left join; lines with no dimension row fall in the NULL attributes.
    """
    per_key = fact.groupBy(F.col(key).alias("_fact_key")).agg(
        *[line.alias(n) for n, (line, _) in measures.items()]
    )
    dim_cols = dim.select(F.col(key).alias("_dim_key"), *attributes)
    joined = per_key.join(dim_cols, F.col("_fact_key") == F.col("_dim_key"), "left")
    attr_names = [c for c in dim_cols.columns if c != "_dim_key"]
    return joined.groupBy(*attr_names).agg(*[combine.alias(n) for n, (_, combine) in measures.items()])


def revenue_by_category(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Total sales per product category; unmatched lines fall in the NULL category."""
    out = per_dimension(
        fact, prod, "product_key", [F.col("category")],
        {"total_revenue": (F.sum("sales_amount"), F.sum("total_revenue"))},
    )
    return out.orderBy(desc_first("total_revenue"))


def items_by_country(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Total quantity per customer country; unmatched lines fall in the NULL country."""
    out = per_dimension(
        fact, cust, "customer_key", [F.col("country")],
        {"total_sold_items": (F.sum("quantity"), F.sum("total_sold_items"))},
    )
    return out.orderBy(desc_first("total_sold_items"))


def revenue_by_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Total sales per customer; lines without a customer form one NULL row."""
    out = per_dimension(
        fact, cust, "customer_key",
        [F.col("customer_key"), full_name_or_null(F.col("first_name"), F.col("last_name")).alias("full_name")],
        {"total_revenue": (F.sum("sales_amount"), F.sum("total_revenue"))},
    )
    return out.select("customer_key", "full_name", "total_revenue").orderBy(desc_first("total_revenue"))
