"""Trends, cumulative measures, performance, segmentation and shares.

Time series aggregate the fact to one row per month or year first; windows
then run over those few rows (one per calendar month present), never over
order lines. Per-product windows are partitioned by product name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import month_boundaries
from starhouse.functions.numeric import exact_quotient, ratio
from starhouse.functions.ordering import asc_last, desc_first
from starhouse.plans.explore import per_dimension

MIN_MONTHS = 12
VIP_SPEND = 5000


def dated(fact: DataFrame) -> DataFrame:
    """Fact lines with an order date."""
    return fact.where(F.col("order_date").isNotNull())


def sales_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Sales, distinct customers and quantity per calendar month (or year) present."""
    if grain == "month":
        bucket = F.trunc("order_date", "month").alias("order_month")
    elif grain == "year":
        bucket = F.year("order_date").cast("int").alias("order_year")
    else:
        raise ValueError("grain must be 'month' or 'year'")
    out = dated(fact).groupBy(bucket).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    )
    return out.orderBy(out.columns[0])


def monthly_sales(fact: DataFrame, *extra: Column) -> DataFrame:
    """Sum of sales per month present, plus ``extra`` aggregates."""
    return dated(fact).groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales_amount").alias("monthly_sales"), *extra
    )


def cumulative_sales(fact: DataFrame, window: int = 3) -> DataFrame:
    """Monthly sales, running total, and the moving mean of the monthly mean price.

    The moving mean covers this and up to ``window - 1`` preceding months
    present (rows, not calendar months), rounded half away from zero to 2
    places. Monthly means are exact decimals, so the result is exact.
    """
    months = monthly_sales(fact, exact_quotient(F.sum("price"), F.count("price")).alias("_avg_price"))
    by_month = Window.orderBy("order_month")
    return months.select(
        "order_month",
        "monthly_sales",
        F.sum("monthly_sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total_sales"),
        # The first rounding takes out what the cut-off monthly means lack, so that an exact half stays one.
        F.round(F.round(F.avg("_avg_price").over(by_month.rowsBetween(-(window - 1), 0)), 16), 2)
        .cast("double")
        .alias("moving_avg_price_3m"),
    ).orderBy("order_month")


def ytd_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    in_year = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sales(fact).select(
        "order_month", "monthly_sales", F.sum("monthly_sales").over(in_year).alias("ytd_sales")
    ).orderBy("order_month")


def product_performance(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Yearly sales per product name against its own mean year and its previous year with sales."""
    per_key = dated(fact).groupBy(
        F.year("order_date").cast("int").alias("order_year"), F.col("product_key").alias("_fact_key")
    ).agg(F.sum("sales_amount").alias("_sales"))
    names = prod.select(F.col("product_key").alias("_dim_key"), "product_name")
    yearly = (
        per_key.join(names, F.col("_fact_key") == F.col("_dim_key"), "left")
        .groupBy("order_year", "product_name")
        .agg(F.sum("_sales").alias("current_sales"))
    )
    per_name = Window.partitionBy("product_name")
    total = F.sum("current_sales").over(per_name)
    years = F.count("current_sales").over(per_name)
    prior = F.lag("current_sales").over(per_name.orderBy("order_year"))
    # diff_avg = current - total / years, computed as one correctly rounded division
    # of exact integers, (current * years - total) / years.
    out = yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        F.round(exact_quotient(total, years), 2).cast("double").alias("avg_sales"),
        ((F.col("current_sales").cast("decimal(38,0)") * years - total).cast("double") / years).alias("diff_avg"),
        prior.alias("py_sales"),
    ).withColumn("diff_py", F.col("current_sales") - F.col("py_sales"))
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        F.when(F.col("diff_avg") > 0, "Above Avg").when(F.col("diff_avg") < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        "diff_py",
        F.when(F.col("py_sales").isNull(), "No Prior Year")
        .when(F.col("diff_py") > 0, "Increase")
        .when(F.col("diff_py") < 0, "Decrease")
        .otherwise("No Change")
        .alias("py_change"),
    ).orderBy(asc_last("product_name"), "order_year")


def cost_range(cost: Column) -> Column:
    """Cost band; bounds are inclusive and NULL falls into the last band."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when(cost.between(501, 1000), "501-1000")
        .otherwise("Above 1000")
    )


def cost_segments(prod: DataFrame) -> DataFrame:
    """Number of products per cost band."""
    return (
        prod.groupBy(cost_range(F.col("cost")).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(desc_first("total_products"))
    )


def spending_segment(lifespan: Column, total_sales: Column, min_months: int = MIN_MONTHS, vip_spend: int = VIP_SPEND) -> Column:
    """VIP (long-lived and above the spend), Regular (long-lived), else New."""
    return (
        F.when((lifespan >= min_months) & (total_sales > vip_spend), "VIP")
        .when((lifespan >= min_months) & (total_sales <= vip_spend), "Regular")
        .otherwise("New")
    )


def customer_segments(fact: DataFrame, min_months: int = MIN_MONTHS, vip_spend: int = VIP_SPEND) -> DataFrame:
    """Customers per spending segment; the NULL-key group is not counted."""
    per_customer = dated(fact).groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_sales"),
        month_boundaries(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    segment = spending_segment(F.col("lifespan"), F.col("total_sales"), min_months, vip_spend)
    return (
        per_customer.groupBy(segment.alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(desc_first("total_customers"))
    )


def segment_migration(fact: DataFrame, min_months: int = MIN_MONTHS, vip_spend: int = VIP_SPEND) -> DataFrame:
    """Customers by spending segment at the end of each year and of the year before.

    A segment at a year's end counts the customer's lines up to then. Every year
    from the first order to the last is listed; a customer appears in the year of
    the first order, from no segment, and in each year after it. Lines are summed
    per customer and year first, so windows and repeats stay within a customer's years.
    """
    lines = dated(fact).where(F.col("customer_key").isNotNull())
    last_year = lines.agg(F.year(F.max("order_date"))).scalar()
    years = lines.groupBy("customer_key", F.year("order_date").alias("active_year")).agg(
        F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    by_year = Window.partitionBy("customer_key").orderBy("active_year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, 0)
    segment = spending_segment(
        month_boundaries(F.min("first").over(so_far), F.max("last").over(so_far)), F.sum("sales").over(so_far),
        min_months, vip_spend)
    until = F.coalesce(F.lead("active_year").over(by_year) - 1, last_year)
    return (
        years.select("customer_key", "active_year", segment.alias("to_segment"), until.alias("until"))
        .withColumn("before", F.lag("to_segment").over(by_year))
        .withColumn("order_year", F.explode(F.sequence("active_year", "until")))
        # In years without orders the segment stays.
        .withColumn("from_segment", F.when(F.col("order_year") == F.col("active_year"), F.col("before"))
                    .otherwise(F.col("to_segment")))
        .groupBy("order_year", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("order_year", "from_segment", "to_segment")
    )


def category_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Category sales, overall sales, exact percentage share and a printable label, over all lines."""
    totals = per_dimension(
        fact, prod, "product_key", [F.col("category")],
        {"total_sales": (F.sum("sales_amount"), F.sum("total_sales"))},
    )
    overall = totals.agg(F.sum("total_sales")).scalar()
    pct = F.round(
        F.try_divide(F.col("total_sales").cast("decimal(22,0)") * F.lit(100), F.col("overall_sales").cast("decimal(20,0)")),
        2,
    ).cast("decimal(24,2)")
    return (
        totals.withColumn("overall_sales", overall)
        .withColumn("_pct", pct)
        .select(
            "category",
            "total_sales",
            "overall_sales",
            F.col("_pct").cast("double").alias("pct_of_total"),
            F.concat(F.col("_pct").cast("string"), F.lit("%")).alias("pct_of_total_label"),
        )
        .orderBy(desc_first("total_sales"))
    )


def monthly_customers_approx(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++), with exact sales.

    At ``relative_error`` 0.01 the standard error is 1%, so every month is well
    within 5% of the exact count, while the sketch per month stays a few KB.
    """
    return (
        dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.approx_count_distinct("customer_key", relative_error).alias("approx_customers"),
            F.sum("sales_amount").alias("total_sales"),
        )
        .orderBy("order_month")
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Retention by acquisition month: customers active and sales per cohort and month offset.

    A customer's cohort is the month of their first dated order. For each
    cohort and each month boundary count since it, ``active_customers`` is the
    number of the cohort's customers with a dated line in that month,
    ``total_sales`` their sales, and ``retention_pct`` the active share of the
    cohort, exact and rounded to 2 places. Lines without a customer are left
    out. Lines are summed per customer and month first, so a customer has at most
    one row per month when their first month is found.
    """
    months = dated(fact).where(F.col("customer_key").isNotNull()).groupBy(
        "customer_key", F.trunc("order_date", "month").alias("order_month")
    ).agg(F.sum("sales_amount").alias("sales"))
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    cells = months.withColumn("cohort_month", first).groupBy(
        "cohort_month", month_boundaries(F.col("cohort_month"), F.col("order_month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales"))
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "total_sales",
            ratio(F.col("active_customers") * 100, F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def ship_delay_distribution(fact: DataFrame) -> DataFrame:
    """Sales lines per whole-day gap from order to shipping, with each gap's share of the lines.

    Only lines with both dates count; a negative gap is a line shipped before
    it was ordered. ``pct_of_lines`` is exact and rounded to 2 places.
    """
    gaps = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).groupBy(
        F.datediff("shipping_date", "order_date").alias("ship_delay_days")
    ).agg(F.count(F.lit(1)).alias("order_lines"))
    total = gaps.agg(F.sum("order_lines")).scalar()
    return gaps.select(
        "ship_delay_days",
        "order_lines",
        ratio(F.col("order_lines") * 100, total).alias("pct_of_lines"),
    ).orderBy("ship_delay_days")


def product_version_history(products: DataFrame) -> DataFrame:
    """Every silver product version with its number, validity window and whether it is current.

    Versions of one product key (category id and product number) are numbered
    1, 2, ... by start date, then version id; ``valid_to`` is the derived end
    date, NULL for the current version, and ``days_valid`` the length of a
    closed window in days. Runs as one window partitioned by product key.
    """
    per_key = Window.partitionBy("cat_id", "prd_key").orderBy(
        F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last()
    )
    return products.select(
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        F.row_number().over(per_key).alias("version"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
        (F.datediff("prd_end_dt", "prd_start_dt") + 1).alias("days_valid"),
    ).orderBy("cat_id", "prd_key", "version")
