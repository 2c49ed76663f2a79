"""Preference formatting: one shared prompt, two completions with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def _render(turn: Column, template: str) -> Column:
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(between),
                    F.coalesce(turn["text"], F.lit("")), F.lit(after))


def format_preferences(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """One row per pair: ``prompt`` and the completions ``chosen`` and ``rejected``.

    ``turns`` has conv_id, side ('chosen' or 'rejected'), turn, role and text. The
    longest run of first turns that both sides share is rendered once, as prompt.
    What follows becomes a completion: an array of rendered turns, of which only
    the assistant's are ``trained``.

    Null and empty texts render as empty; turns with equal numbers are ordered by
    role and text. A side without turns has an empty completion, equal sides have
    two, and rows of a null conv_id form one pair. Other columns are ignored.
    """
    def side(name: str) -> Column:
        turn = F.struct("turn", "role", "text")
        return F.array_sort(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)

    def completion(name: str) -> Column:
        rest = F.slice(F.col(name), F.col("shared") + 1, F.greatest(F.size(name) - F.col("shared"), F.lit(0)))
        return F.transform(rest, lambda t: F.struct(
            _render(t, template).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))

    pairs = turns.groupBy("conv_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: (
        a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    first_other = F.array_position(same, False)
    shared = pairs.withColumn(
        "shared", F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int"))
    return shared.select(
        "conv_id",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared")), lambda t: _render(t, template)), "")
        .alias("prompt"),
        completion("chosen").alias("chosen"), completion("rejected").alias("rejected"),
        F.col("shared").alias("shared_turns"))
