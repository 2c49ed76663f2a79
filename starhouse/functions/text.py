"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove U+0020 at both ends only; tabs and no-break spaces stay."""
    return F.trim(c, F.lit(" "))


def full_name_or_null(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a missing part reads as ''."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
