"""Date expressions.

Differences count calendar boundaries, as warehouse SQL dialects do for
``DATEDIFF(year|month, a, b)``: 31 January to 1 February is one month.
Spark's ``months_between`` counts whole months instead, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer dates outside this inclusive YYYYMMDD window are treated as missing.
INT_DATE_MIN = 19000101
INT_DATE_MAX = 20500101


def year_boundaries(start: Column, end: Column) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end`` (bigint)."""
    return (F.year(end) - F.year(start)).cast("bigint")


def month_boundaries(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end`` (bigint)."""
    return (
        (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    ).cast("bigint")


def int_date_in_range(value: Column) -> Column:
    """True when a YYYYMMDD integer passes the guard: positive, eight digits, in range."""
    return (
        (value > 0)
        & (F.length(value.cast("string")) == 8)
        & value.between(INT_DATE_MIN, INT_DATE_MAX)
    )


def parse_int_date(
    value: Column, *, guard: bool = False, on_error: str = "fail", label: str = "date"
) -> Column:
    """Turn a YYYYMMDD integer into a date.

    With ``guard`` a value failing :func:`int_date_in_range` becomes NULL. A value
    that reaches parsing but is no calendar date (not eight digits, or no such
    month or day) raises, unless ``on_error='null'``. The date is built from
    integer arithmetic, which is several times faster than parsing text; the
    expression is kept small (each part appears once) so the generated code
    stays compact, and the check does not depend on the session's ANSI setting.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    year = F.floor(value / 10000).cast("int")
    month = (F.floor(value / 100) % 100).cast("int")
    day = (value % 100).cast("int")
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    parsed = F.when(value.between(10000101, 99991231), midnight.cast("date"))
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit(f"unparsable {label}: "), value.cast("string"))).cast("date")
        parsed = F.coalesce(parsed, F.when(value.isNotNull(), failure))
    if guard:
        parsed = F.when(int_date_in_range(value), parsed)
    return parsed


def date_literal(value) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO string, independent of time zones."""
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("date")


def timestamp_ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime.datetime`` or ISO string."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
