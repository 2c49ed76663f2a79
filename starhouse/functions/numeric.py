"""Exact decimal arithmetic for averages and shares.

Money and counts are whole numbers. Ratios are computed in decimal and rounded
half away from zero, so ``201 / 200`` gives 1.01 (a double would give 1.0 or
1.01 depending on the engine), and only then turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any sum of bigints; division then keeps 18 decimal places.
_EXACT = "decimal(20,0)"


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a decimal with 18 places; NULL when dividing by zero."""
    return F.try_divide(numerator.cast(_EXACT), denominator.cast(_EXACT))


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact quotient rounded half away from zero to ``places``, as a double."""
    return F.round(exact_quotient(numerator, denominator), places).cast("double")


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded half away from zero, as a decimal; for a decimal total of any size.

    A quotient of such a total keeps too few decimal places to round, so only the
    remainder is divided.
    """
    size = F.abs(total)
    fraction = F.round(exact_quotient(size % count, count), places)
    whole = ((size - size % count) / count).cast("decimal(38,0)")
    return F.when(count > 0, F.sign(total).cast("decimal(1,0)") * (whole + fraction).cast(f"decimal(36,{places})"))
