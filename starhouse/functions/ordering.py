"""Sort keys with an explicit NULL position.

The warehouse treats NULL as the highest value: last when ascending, first when
descending. Spark's defaults are the opposite, so every sort states it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_last(c: str | Column) -> Column:
    """Ascending, NULL last."""
    return _col(c).asc_nulls_last()


def desc_first(c: str | Column) -> Column:
    """Descending, NULL first."""
    return _col(c).desc_nulls_first()
