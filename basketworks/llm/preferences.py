"""Formatting of preference data: one shared prompt and two masked completions per pair.

Turns stay rows throughout, so a conversation of any length is never gathered in one place. The
turns of both conversations are compared by position; the first position at which they differ ends
the prompt. Everything runs in built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> Column:
    """A turn as training text."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame, pair_column: str = "conv_id") -> DataFrame:
    """Training rows for pairs of conversations.

    ``turns`` has ``chosen`` (true for the preferred conversation), ``turn``, ``role`` and ``text``
    next to the pair's id. The result has one row per rendered turn: ``<pair>, part, turn, rendered,
    trained``, where ``part`` is ``prompt`` (the longest common prefix, once), ``chosen`` or
    ``rejected``, and ``trained`` marks the assistant turns of the completions, the only ones that a
    loss may count. Joined in order of ``turn``, a pair's prompt and one completion are its text.

    Conversations that are equal give a prompt alone. A NULL role is ``user``, a NULL text is empty
    and a NULL turn comes first. Repeated rows count once; different rows at the same place end the
    prompt there and all stay. Other columns are not read.
    """
    rows = turns.select(F.col(pair_column).alias("pair"), F.coalesce("chosen", F.lit(False)).alias("chosen"),
                        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                        F.coalesce("role", F.lit("user")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # Both conversations have a common turn exactly when one row stands for it on either side.
    shared = (rows.groupBy("pair", "turn", "role", "text")
              .agg(F.bool_or("chosen").alias("in_chosen"), F.bool_or(~F.col("chosen")).alias("in_rejected")))
    common = F.col("in_chosen") & F.col("in_rejected")
    differ = (shared.groupBy(F.col("pair").alias("_pair"), F.col("turn").alias("_turn"))
              .agg(F.bool_and(common).alias("same"), F.count(F.lit(1)).alias("n"))
              .where(~F.col("same") | (F.col("n") > 1))
              .groupBy("_pair").agg(F.min("_turn").alias("split")))
    placed = shared.join(differ, F.col("pair").eqNullSafe(F.col("_pair")), "left")
    prompt = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    sides = F.when(prompt, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(
        F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected")))))
    return (placed.withColumn("part", F.explode(sides))
            .select(F.col("pair").alias(pair_column), "part", "turn", rendered(F.col("role"), F.col("text"))
                    .alias("rendered"), ((F.col("part") != "prompt") & (F.col("role") == "assistant"))
                    .alias("trained")))
