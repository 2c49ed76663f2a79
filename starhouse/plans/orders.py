"""Analytics of whole orders: the backlog per day and how order values are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.numeric import ratio


def open_orders_by_day(sales: DataFrame) -> DataFrame:
    """Orders and lines placed but not yet shipped on each day, and their sales.

    A line is open from its order date to the day before its shipping date. Each
    opening and closing is one event, so no line is repeated per day; events are summed
    by day and then added up over the calendar. The lines of an order are first
    merged into the periods in which any of them is open.
    """
    lines = sales.where("sls_order_dt < sls_ship_dt").select(
        "sls_ord_num", F.col("sls_order_dt").alias("opened"), F.col("sls_ship_dt").alias("closed"), F.coalesce("sls_sales", F.lit(0)).alias("sales"))
    before = Window.partitionBy("sls_ord_num").orderBy("opened", "closed").rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = before.rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("opened") > F.max("closed").over(before), F.lit(True))
    periods = (lines.select("sls_ord_num", "opened", "closed").distinct().withColumn("starts", starts.cast("int"))
               .withColumn("period", F.sum("starts").over(up_to_here))
               .groupBy("sls_ord_num", "period").agg(F.min("opened").alias("opened"), F.max("closed").alias("closed")))

    def events(spans: DataFrame, orders, n_lines, amount) -> DataFrame:
        return spans.select(F.explode(F.array(*(
            F.struct(F.col(day).alias("open_day"), (orders * sign).alias("orders"), (n_lines * sign).alias("lines"), (amount * sign).alias("sales"))
            for day, sign in (("opened", 1), ("closed", -1))))).alias("e")).select("e.*")

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    daily = events(periods, one, zero, zero).union(events(lines, zero, one, F.col("sales"))).groupBy("open_day").agg(
        *(F.sum(c).alias(c) for c in ("orders", "lines", "sales")))
    calendar = lines.agg(F.min("opened").alias("first"), F.max("closed").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, date_sub(last, 1))")).alias("open_day"))
    so_far = Window.orderBy("open_day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return calendar.join(daily, "open_day", "left").select(
        "open_day", *(F.coalesce(F.sum(c).over(so_far), zero).alias(f"open_{c}") for c in ("orders", "lines", "sales"))).orderBy("open_day")


def order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Number, mean and spread of order values per month, per year and overall.

    Number and mean are exact. Percentiles are order values whose rank is off by at most
    1 / ``accuracy`` of the orders; they come from summaries that merge, so no period's
    orders meet in one task. Orders without a date or any amount are left out.
    """
    orders = sales.groupBy("sls_ord_num").agg(F.sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("day")).where(
        "value IS NOT NULL AND day IS NOT NULL")
    periods = F.array(
        F.struct(F.lit("month").alias("period_type"), F.trunc("day", "month").alias("period_start")),
        F.struct(F.lit("year").alias("period_type"), F.trunc("day", "year").alias("period_start")),
        F.struct(F.lit("all").alias("period_type"), F.lit(None).cast("date").alias("period_start")))
    spread = orders.select("value", F.explode(periods).alias("p")).groupBy("p.period_type", "p.period_start").agg(
        F.count("*").alias("orders"), ratio(F.sum("value"), F.count("*")).alias("avg_order_value"),
        F.percentile_approx("value", [0.1, 0.5, 0.9, 0.99], accuracy).alias("p"))
    return spread.select("period_type", "period_start", "orders", "avg_order_value",
                         *(F.col("p")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90", "p99")))).orderBy("period_type", "period_start")
