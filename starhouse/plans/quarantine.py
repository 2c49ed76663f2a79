"""Sales lines sorted into sound ones, which are cleaned, and faulty ones, which are set aside with their faults."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import parse_int_date
from starhouse.operators.cleanse import repaired_amounts
from starhouse.operators.joins import lookup_join
from starhouse.plans.silver import DEFAULT_LOADED_AT, silver_sales
from starhouse.schemas import column_names
from starhouse.session import staged
from starhouse.sources.warehouse import Warehouse


def with_broken_rules(raw: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw sales lines with ``broken_rules``: the names of the rules they break, joined by commas, '' for none.

    date: a date is missing or no calendar date from 1900-01-01 to 2050-01-01;
    date_order: ordered after shipping or due date; amounts: the repaired amounts
    are missing, not positive or inconsistent; product, customer: unknown to silver.
    Nothing that a line holds makes the check fail.
    """
    lines = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    known_products = products.select(F.col("prd_key").alias("_product")).distinct()
    known_customers = customers.select(F.col("cst_id").alias("_customer")).distinct()
    matched = lookup_join(raw, known_products, "sls_prd_key", "_product", "left", spread_by=lines)
    matched = lookup_join(matched, known_customers, "sls_cust_id", "_customer", "left", spread_by=lines, counted_on=raw)

    ordered, shipped, due = (
        parse_int_date(F.col(c), guard=True, on_error="null") for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    quantity, raw_price = F.col("sls_quantity"), F.col("sls_price")
    sales, price = repaired_amounts(F.col("sls_sales"), quantity, raw_price)
    # Quantity times price may exceed a bigint; such a line has no sound amount.
    computable = quantity.isNull() | raw_price.isNull() | F.try_multiply(quantity, F.abs(raw_price)).isNotNull()
    sound = F.when(computable, (sales > 0) & (quantity > 0) & (price > 0) & (sales == F.try_multiply(quantity, price)))
    return matched.select(*column_names("bronze", "crm_sales_details"), F.concat_ws(
        ",",
        F.when(ordered.isNull() | shipped.isNull() | due.isNull(), "date"),
        F.when((ordered > shipped) | (ordered > due), "date_order"),
        F.when(~F.coalesce(sound, F.lit(False)), "amounts"),
        F.when(F.col("_product").isNull(), "product"),
        F.when(F.col("_customer").isNull(), "customer"),
    ).alias("broken_rules"))


def load_sound_sales(
    warehouse: Warehouse, raw: DataFrame, products: DataFrame, customers: DataFrame,
    loaded_at: datetime = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Replace ``silver.sales_accepted`` and ``silver.sales_quarantine``; returns the quarantine.

    Each line lands in exactly one of them: cleaned in the first, as sent and with its faults in the second.
    """
    checked = staged(with_broken_rules(raw, products, customers), "checked-sales")
    sound = checked.where("broken_rules = ''").drop("broken_rules")
    warehouse.refresh_table(silver_sales(sound, loaded_at), "silver", "sales_accepted")
    warehouse.refresh_table(checked.where("broken_rules != ''"), "silver", "sales_quarantine")
    return warehouse.table("silver", "sales_quarantine")
