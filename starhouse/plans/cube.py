"""Sales, orders and customers at every level of country, category and year."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.joins import lookup_join
from starhouse.session import staged

COLUMNS = ["country", "category", "order_year"]
LEVELS = [c for n in range(len(COLUMNS) + 1) for c in combinations(COLUMNS, n)]


def _at_all_levels(place: Column) -> Column:
    """``place`` (a struct of COLUMNS) once per level, with the columns that the level does not name set to NULL."""
    def at(level: tuple[str, ...]) -> Column:
        kept = [(place[c] if c in level else F.when(F.lit(False), place[c])).alias(c) for c in COLUMNS]
        return F.struct(F.lit(",".join(level)).alias("grouped_by"), *kept)
    return F.array(*(at(level) for level in LEVELS))


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per level (``grouped_by`` names its columns) and combination of values that occurs.

    NULL values of a named column are a value of their own. Distinct orders and
    customers are exact at every level: each order (or customer) is reduced to the few
    combinations it occurs in, and counts once for each of them, so nothing but these counts
    is summed across tasks.
    """
    spread_by = ["order_number", "product_key"]
    countries = customers.select(F.col("customer_key").alias("_customer"), "country")
    categories = products.select(F.col("product_key").alias("_product"), "category")
    located = lookup_join(fact, countries, "customer_key", "_customer", "left", spread_by=spread_by)
    lines = staged(
        lookup_join(located, categories, "product_key", "_product", "left", spread_by=spread_by, counted_on=fact)
        .select(F.struct("country", "category", F.year("order_date").alias("order_year")).alias("place"), "order_number", "customer_key", "sales_amount"),
        "cube-lines")

    nothing = F.lit(None).cast("bigint")

    def occurrences(key: str) -> DataFrame:
        places = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("place").alias("places"))
        return places.select(F.explode(F.array_distinct(F.flatten(F.transform("places", _at_all_levels)))).alias("p")).groupBy("p").agg(
            F.count("*").alias("n"))

    sales = lines.groupBy("place").agg(F.sum("sales_amount").alias("s")).select(F.explode(_at_all_levels(F.col("place"))).alias("p"), "s")
    parts = (sales.select("p", "s", nothing.alias("o"), nothing.alias("c"))
             .union(occurrences("order_number").select("p", nothing, "n", nothing))
             .union(occurrences("customer_key").select("p", nothing, nothing, "n")))
    return parts.groupBy("p").agg(
        F.sum("s").alias("total_sales"), F.coalesce(F.sum("o"), F.lit(0)).alias("total_orders"), F.coalesce(F.sum("c"), F.lit(0)).alias("total_customers"),
    ).select("p.*", "total_sales", "total_orders", "total_customers").orderBy("grouped_by", *COLUMNS)
