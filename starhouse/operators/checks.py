"""Generic data-quality checks: each returns the offending rows or values.

Every check is a filter or a grouping, so it runs distributed; a check that
finds nothing returns an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.dates import date_literal, int_date_in_range
from starhouse.functions.ordering import asc_last
from starhouse.functions.text import strip_spaces
from starhouse.operators.joins import lookup_join


def repeated_keys(df: DataFrame, key: str, null_is_violation: bool = False) -> DataFrame:
    """(key_value, row_count) for key values held by more than one row.

    All NULL keys form one value; with ``null_is_violation`` that value is
    reported whenever any row has a NULL key (a primary key must not be NULL).
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    cond = F.col("row_count") > 1
    if null_is_violation:
        cond = cond | F.col("key_value").isNull()
    return counts.where(cond)


def untrimmed_values(df: DataFrame, col: str) -> DataFrame:
    """(value) for every row whose value has spaces at either end; repeats kept."""
    c = F.col(col)
    return df.where(c != strip_spaces(c)).select(c.alias("value"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, row_count) per distinct value, NULL being one value."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def int_date_faults(df: DataFrame, col: str) -> DataFrame:
    """(value) for every non-NULL YYYYMMDD integer failing the date guard; 0 is shown as NULL."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~int_date_in_range(c)).select(F.nullif(c, F.lit(0)).alias("value"))


def amount_faults(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) where sales != quantity * price or any is NULL or <= 0."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    bad = (
        (s != q * p)
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
    )
    return df.where(bad).select(sales, qty, price).distinct().orderBy(asc_last(sales), asc_last(qty), asc_last(price))


def dates_outside(df: DataFrame, col: str, earliest: date, latest: date) -> DataFrame:
    """Distinct non-NULL dates before ``earliest`` or after ``latest``."""
    c = F.col(col)
    return df.where((c < date_literal(earliest)) | (c > date_literal(latest))).select(col).distinct()


def orphans(fact: DataFrame, dims: Mapping[str, DataFrame], spread_by: list[str] | None = None) -> DataFrame:
    """Fact rows whose key in ``dims`` (key column -> dimension) is NULL or has no dimension row.

    Each dimension must be unique on its key. Both joins spread heavy keys,
    including the NULL key that all unmatched lines share; ``spread_by`` names
    the fact columns hashed into the salt (see :func:`lookup_join`).
    """
    marked = fact
    flags = []
    for i, (key, dim) in enumerate(dims.items()):
        flag = f"_found_{i}"
        keys = dim.select(F.col(key).alias(f"_dim_key_{i}"), F.lit(True).alias(flag))
        marked = lookup_join(
            marked, keys, key, f"_dim_key_{i}", "left", spread_by=spread_by
        ).drop(f"_dim_key_{i}")
        flags.append(flag)
    missing = F.lit(False)
    for flag in flags:
        missing = missing | F.col(flag).isNull()
    return marked.where(missing).drop(*flags)
