"""Approximate distinct customers over any range of days, from stored daily summaries.

Each day keeps a sketch of its customers. Sketches merge without loss, so runs of
2, 4, 8, ... days are merged once and kept as well, and any range of days is put together
from a few of them, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 16  # standard error 0.4 percent
LEVELS = 10  # the longest runs have 512 days
DAY_ZERO = "1900-01-01"


def _day_number(day: Column) -> Column:
    return F.date_diff(day, F.lit(DAY_ZERO).cast("date"))


def daily_reach(lines: DataFrame, day: str, customer: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Summaries of all runs of days: level, run (its number among runs of 2**level days) and sketch."""
    runs = lines.where(F.col(day).isNotNull() & F.col(customer).isNotNull()).groupBy(_day_number(F.col(day)).alias("run")).agg(
        F.hll_sketch_agg(customer, bits).alias("sketch"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    return runs.select(levels, "run", "sketch").groupBy("level", F.expr("shiftright(run, level)").alias("run")).agg(
        F.hll_union_agg("sketch").alias("sketch"))


def _runs(numbers: Column, level: int) -> Column:
    """Runs of one level as structs, without missing ones."""
    return F.transform(F.coalesce(F.filter(numbers, lambda n: n.isNotNull()), F.array().cast("array<int>")),
                       lambda n: F.struct(F.lit(level).alias("level"), n.alias("run")))


def reach_of(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first and last day, both included) with ``customers``, the estimated number of different ones.

    Reads the summaries only. A range without customers has 0.
    """
    # At each level, a range takes at most one run at either end; what lies between is left to longer runs.
    pieces = []
    for level in range(LEVELS):
        size = 1 << level
        low = F.ceil(_day_number(F.col("first")) / size).cast("int")
        high = F.floor((_day_number(F.col("last")) + 1) / size).cast("int")
        if level < LEVELS - 1:
            ends = F.array(F.when((low < high) & (low % 2 != 0), low), F.when((low < high) & (high % 2 != 0), high - 1))
        else:  # the longest runs take all that is left
            ends = F.when(low < high, F.sequence(low, F.greatest(high - 1, low)))
        pieces.append(_runs(ends, level))
    wanted = ranges.select("first", "last").distinct().select("first", "last", F.explode(F.flatten(F.array(*pieces))).alias("p")).select("first", "last", "p.*")
    found = wanted.join(summaries, ["level", "run"]).groupBy("first", "last").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    return ranges.join(found, ["first", "last"], "left").fillna(0, ["customers"])


def rolling_reach(summaries: DataFrame, days: DataFrame) -> DataFrame:
    """Customers of the 30 and 365 days that end with each ``reach_day``, and those of the 30 days who came back.

    Who came back is what both 30-day windows have together less what their union has.
    """
    ranges = {"now": (29, 0), "year": (364, 0), "before": (59, 30), "both": (59, 0)}
    windows = days.select("reach_day", F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), F.date_sub("reach_day", a).alias("first"), F.date_sub("reach_day", b).alias("last"))
        for name, (a, b) in ranges.items()))).alias("w")).select("reach_day", "w.*")
    found = reach_of(summaries, windows).groupBy("reach_day").agg(
        *(F.max(F.when(F.col("name") == n, F.col("customers"))).alias(n) for n in ranges))
    return found.select(
        "reach_day", F.col("now").alias("customers_30d"), F.col("year").alias("customers_365d"),
        F.greatest(F.lit(0), F.col("now") + F.col("before") - F.col("both")).cast("long").alias("returning_30d")).orderBy("reach_day")
