"""Reusable cleansing rules, each applied to a whole DataFrame.

All rules are built-in column expressions, so they stay inside whole-stage
code generation and need no shuffle, except ``dedup_latest`` (one shuffle on
the key, with the per-key limit applied before it) and ``derive_validity``
(one shuffle on the versioned key).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.dates import date_literal, parse_int_date, timestamp_ntz_literal
from starhouse.functions.text import strip_spaces


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    undated_wins: bool = True,
) -> DataFrame:
    """Drop rows with a NULL key and keep the newest row per key.

    A row whose ``order_by`` value is NULL counts as newer than any dated row
    (``undated_wins=False`` makes it lose instead). Remaining ties are broken
    by all other columns, so the result does not depend on partitioning.
    """
    newest = F.col(order_by).desc_nulls_first() if undated_wins else F.col(order_by).desc_nulls_last()
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != order_by]
    w = Window.partitionBy(*keys).orderBy(newest, *rest)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .withColumn("_newest", F.row_number().over(w))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def normalize_text(df: DataFrame, cols: Sequence[str], upper: bool = False) -> DataFrame:
    """Strip spaces at both ends of ``cols``; optionally upper-case them."""
    def rule(c: str) -> Column:
        v = strip_spaces(F.col(c))
        return F.upper(v) if upper else v

    return df.withColumns({c: rule(c) for c in cols})


def decode(code: Column, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Map the trimmed, upper-cased ``code`` through ``mapping``.

    ``default`` is used for any other value, NULL included: a literal string,
    a column (e.g. the trimmed input), or None for NULL.
    """
    key = F.upper(strip_spaces(code))
    out = None
    for raw, label in mapping.items():
        cond = key == F.lit(raw)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is None:
        return out
    fallback = F.lit(default) if isinstance(default, str) else default
    return out.otherwise(fallback)


def decode_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: Column | str | None = None
) -> DataFrame:
    """Replace ``col`` by its decoded label (see :func:`decode`)."""
    return df.withColumn(col, decode(F.col(col), mapping, default))


def parse_int_dates(
    df: DataFrame, cols: Sequence[str], guard: bool = False, on_error: str = "fail"
) -> DataFrame:
    """YYYYMMDD integers to dates (see :func:`starhouse.functions.parse_int_date`)."""
    return df.withColumns(
        {c: parse_int_date(F.col(c), guard=guard, on_error=on_error, label=c) for c in cols}
    )


def repaired_amounts(sales: Column, qty: Column, price: Column) -> tuple[Column, Column]:
    """Clean (sales, price) expressions; both read the raw values.

    Price NULL or at most 0 becomes sales / quantity rounded half away from
    zero (NULL when quantity is 0 or NULL). Sales NULL, at most 0, or unequal
    to quantity times the absolute price becomes that product. A comparison
    with NULL is no mismatch.
    """
    expected = qty * F.abs(price)
    clean_sales = F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected).otherwise(sales)
    derived = F.round(F.try_divide(sales.cast("decimal(20,0)"), qty.cast("decimal(20,0)")), 0)
    clean_price = F.when(price.isNull() | (price <= 0), derived.cast("bigint")).otherwise(price)
    return clean_sales, clean_price


def repair_amounts(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Apply :func:`repaired_amounts` in one projection."""
    clean_sales, clean_price = repaired_amounts(F.col(sales), F.col(qty), F.col(price))
    return df.withColumns({sales: clean_sales, price: clean_price})


def null_future_dates(df: DataFrame, col: str, as_of: date) -> DataFrame:
    """A date after ``as_of`` becomes NULL; old dates stay."""
    return df.withColumn(col, F.when(F.col(col) <= date_literal(as_of), F.col(col)))


def without_prefix(c: Column, prefix: str) -> Column:
    """``c`` without a leading, case-sensitive ``prefix``."""
    return F.when(c.startswith(prefix), c.substr(len(prefix) + 1, 1 << 30)).otherwise(c)


def normalize_key(df: DataFrame, col: str, prefix: str | None = None, remove: str | None = None) -> DataFrame:
    """Make ERP ids match CRM keys: strip a leading ``prefix`` and/or remove every ``remove``."""
    c = F.col(col)
    if prefix is not None:
        c = without_prefix(c, prefix)
    if remove is not None:
        c = F.replace(c, F.lit(remove), F.lit(""))
    return df.withColumn(col, c)


def category_id(key: Column) -> Column:
    """Characters 1 to 5 of a product key with '-' turned into '_'."""
    return F.replace(key.substr(1, 5), F.lit("-"), F.lit("_"))


def product_number(key: Column) -> Column:
    """The product key from character 7 to the end."""
    return key.substr(7, 1 << 30)


def split_key(df: DataFrame, col: str, category_col: str = "cat_id") -> DataFrame:
    """Split a product key into its category id and product number (replacing ``col``)."""
    return df.withColumns({category_col: category_id(F.col(col)), col: product_number(F.col(col))})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column by its default; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def validity_end(keys: Sequence[str], start: str, tie_breakers: Sequence[str] = ()) -> Column:
    """End date of a version: the next version's start date minus one day; NULL for the last.

    Versions are ordered by the raw ``start`` within ``keys``; ``tie_breakers``
    order versions with equal starts.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col(start).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers]
    )
    return F.date_sub(F.lead(F.col(start).cast("date")).over(w), 1)


def derive_validity(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Replace ``end`` with :func:`validity_end`; the source's end date is discarded."""
    return df.withColumn(end, validity_end(keys, start, tie_breakers))


def with_load_time(df: DataFrame, loaded_at) -> DataFrame:
    """Stamp every row with ``dwh_create_date``, the load time as a timestamp without time zone."""
    return df.withColumn("dwh_create_date", timestamp_ntz_literal(loaded_at))
