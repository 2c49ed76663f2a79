"""Column expressions shared by every layer: dates, exact ratios, text and ordering."""

from starhouse.functions.dates import (
    date_literal,
    int_date_in_range,
    month_boundaries,
    parse_int_date,
    timestamp_ntz_literal,
    year_boundaries,
)
from starhouse.functions.numeric import exact_mean, ratio
from starhouse.functions.ordering import asc_last, desc_first
from starhouse.functions.text import full_name, full_name_or_null, strip_spaces

__all__ = [
    "asc_last",
    "desc_first",
    "exact_mean",
    "full_name",
    "full_name_or_null",
    "int_date_in_range",
    "month_boundaries",
    "parse_int_date",
    "ratio",
    "strip_spaces",
    "year_boundaries",
]
