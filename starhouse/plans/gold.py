"""Silver to gold: the customer and product dimensions and the sales fact.

Dimensions are numbered with distributed dense surrogate keys. The fact swaps
business keys for surrogate keys with two left joins; both join keys are
skewed in real sales data (one reseller account, a few best sellers), so the
lines stay where they are while the dimensions' keys fit in every executor, and
heavy keys are spread over several tasks beyond that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.operators.keys import prefer_source, surrogate_key
from starhouse.schemas import column_names


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the customer number.

    A customer with two ERP rows gets two dimension rows. ``customer_key``
    numbers rows by ``customer_id``; rows of one customer are ordered by their
    remaining columns. Gender is the CRM value unless missing, else the ERP one.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = (
        customers.join(demo, F.col("cst_key") == F.col("_demo_cid"), "left")
        .join(loc, F.col("cst_key") == F.col("_loc_cid"), "left")
    )
    base = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_last() for c in base.columns]
    return surrogate_key(base, order, "customer_key", buckets).select(
        *column_names("gold", "dim_customers")
    )


def dim_products(
    products: DataFrame, categories: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Current product versions (no end date) left-joined to their category.

    ``product_key`` numbers rows by start date, product number and product id.
    """
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = products.where(F.col("prd_end_dt").isNull())
    base = current.join(cats, F.col("cat_id") == F.col("_cat_id"), "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("start_date", "product_number", "product_id")]
    order += [F.col(c).asc_nulls_last() for c in base.columns if c not in ("start_date", "product_number", "product_id")]
    return surrogate_key(base, order, "product_key", buckets).select(
        *column_names("gold", "dim_products")
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines with business keys swapped for the dimensions' surrogate keys.

    Unmatched lines stay with a NULL key; a number or id with two dimension
    rows repeats the line once per row. The product key is the current version's.
    """
    prod = products.select(F.col("product_number").alias("_product_number"), "product_key")
    cust = customers.select(F.col("customer_id").alias("_customer_id"), "customer_key")
    # The salt hashes the order number and product, which vary within any heavy key.
    spread_by = ["sls_ord_num", "sls_prd_key"]
    with_product = lookup_join(sales, prod, "sls_prd_key", "_product_number", "left", spread_by=spread_by)
    with_both = lookup_join(with_product, cust, "sls_cust_id", "_customer_id", "left", spread_by=spread_by, counted_on=sales)
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


class GoldTables:
    """The star schema of one silver snapshot, each table fetched when it is first asked for."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = table

    @property
    def dim_customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def dim_products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")
