"""Group-level measures used by exploration and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def magnitude(df: DataFrame, dims: Sequence[str], measure: Column, name: str) -> DataFrame:
    """One row per distinct ``dims`` (NULL is a group) with ``measure``, largest first."""
    return df.groupBy(*dims).agg(measure.alias(name)).orderBy(F.col(name).desc_nulls_first())
