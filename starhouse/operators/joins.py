"""An equi-join that survives heavy keys.

In a sort-merge join every row of one key goes to one task. When a single key
holds a large share of the left side (a reseller account with a tenth of all
sales lines, or the NULL key of unmatched lines), that task does a large share
of the work. :func:`skew_safe_join` counts the rows of every key and gives a key
of more than ``target_rows`` rows as many salts as keep each of its groups
below that. The few right rows of such a key are repeated once per salt, so
every left row meets exactly the right rows of its key, as in the plain join.

:func:`lookup_join` joins a long table to a lookup table of few, narrow columns. As
long as the lookup table fits in every executor, the long one is not moved at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_ROWS = 5_000_000
# Lookup tables up to this size, a few hundred MB in memory, are sent whole to every executor.
BROADCAST_ROWS = 4_000_000


def heavy_keys(df: DataFrame, key: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Keys of more than ``target_rows`` rows, with their number of salts: _heavy, _salts.

    At most rows / target_rows keys qualify. Twice the salts that equal groups
    would need leave room for an uneven hash.
    """
    return with_salts(df.groupBy(F.col(key).alias("_heavy")).agg(F.count(F.lit(1)).alias("_rows")), target_rows)


def with_salts(counted: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """:func:`heavy_keys` from rows already counted per key, in the columns _heavy and _rows."""
    return counted.where(F.col("_rows") > target_rows).select(
        "_heavy", F.ceil(2 * F.col("_rows") / target_rows).cast("int").alias("_salts"))


def salted(df: DataFrame, key: str, heavy: DataFrame, spread_by: list[str] | None = None) -> DataFrame:
    """``df`` with ``_salt``: below the key's number of salts for heavy keys, else 0."""
    hashed = F.xxhash64(*[F.col(c) for c in (spread_by or df.columns)])
    return (df.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("_heavy")), "left")
            .withColumn("_salt", F.coalesce(F.pmod(hashed, F.col("_salts")), F.lit(0)).cast("int"))
            .drop("_heavy", "_salts"))


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    target_rows: int = TARGET_ROWS,
    spread_by: list[str] | None = None,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)`` with heavy keys spread.

    ``how`` is 'left' or 'inner'. Right columns must not clash with left ones.
    ``spread_by`` names the left columns hashed into the salt (default: all);
    naming columns the query reads anyway keeps unused columns out of the scan.
    Whether a small right side is broadcast is left to Spark. ``heavy`` takes the
    :func:`heavy_keys` of ``left`` where they can be counted on a simpler table:
    a job with several joins counts all keys on its source, so no join runs twice.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports 'left' and 'inner'")
    if heavy is None:
        heavy = heavy_keys(left, left_key, target_rows)
    repeated = (
        right.join(F.broadcast(heavy), F.col(right_key) == F.col("_heavy"), "left")
        .withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_heavy", "_salts"))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt"))
    return salted(left, left_key, heavy, spread_by).join(repeated, same, how).drop("_salt", "_rsalt")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    spread_by: list[str] | None = None,
    counted_on: DataFrame | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """:func:`skew_safe_join` with a ``right`` of few, narrow columns, which is broadcast up to ``broadcast_rows`` rows.

    Then ``left`` is neither shuffled nor sorted and no keys are counted. A larger
    ``right``, or any in a session that has turned broadcasts off, is joined by shuffle, with the heavy keys
    counted on ``counted_on`` (default: ``left``).
    """
    turned_off = left.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if not turned_off and right.count() <= broadcast_rows:
        return left.join(F.broadcast(right), F.col(left_key) == F.col(right_key), how)
    return skew_safe_join(left, right, left_key, right_key, how, spread_by=spread_by,
                          heavy=None if counted_on is None else heavy_keys(counted_on, left_key))
