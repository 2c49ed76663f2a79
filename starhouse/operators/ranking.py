"""Top-n selection over aggregated groups, with the three SQL tie rules.

A window over the whole result (``rank().over(Window.orderBy(...))``) runs in
a single task. Here only n rows, or the n highest distinct values, ever meet
in one task; all other rows stay distributed:

* ``row_number``: exactly n rows (``orderBy(...).limit(n)``, a top-k per task).
* ``rank``: every row whose value ties or beats the n-th row's value. Their
  rank is 1 + the number of rows with a strictly better value, and all such
  rows lie among the first n, so ranks come from those n rows.
* ``dense_rank``: every row whose value is among the n best distinct values.

NULL values rank as the highest value: first when descending, last when
ascending. The small rank tables (at most n rows) are joined back by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIES = ("row_number", "rank", "dense_rank")


def _value_order(value: str, descending: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def top_n(
    df: DataFrame,
    value: str,
    n: int,
    ties: str = "row_number",
    descending: bool = True,
    tie_breakers: Sequence[Column] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Rows of ``df`` within the first ``n`` by ``value`` under the ``ties`` rule.

    ``tie_breakers`` order equal values (they decide which rows a
    ``row_number`` cut keeps). With ``rank_col`` the position, rank or dense
    rank is added as an int column of that name.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}")
    order = [_value_order(value, descending), *tie_breakers]
    if ties == "row_number":
        first = df.orderBy(*order).limit(n)
        if rank_col is None:
            return first
        return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

    if ties == "rank":
        first = df.select(value).orderBy(_value_order(value, descending)).limit(n)
        ranks = first.select(
            value, F.rank().over(Window.orderBy(_value_order(value, descending))).alias("_rank")
        ).distinct()
    else:
        first = df.select(value).distinct().orderBy(_value_order(value, descending)).limit(n)
        ranks = first.select(
            value, F.dense_rank().over(Window.orderBy(_value_order(value, descending))).alias("_rank")
        )
    # ``ranks`` holds at most n rows by construction, so broadcasting it is safe.
    ranks = ranks.withColumnRenamed(value, "_value")
    out = df.join(F.broadcast(ranks), F.col(value).eqNullSafe(F.col("_value")), "inner").drop("_value")
    if rank_col is None:
        return out.drop("_rank")
    return out.withColumn(rank_col, F.col("_rank").cast("int")).drop("_rank")
