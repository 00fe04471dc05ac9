"""Preference pairs for chat models: one shared prompt, two completions.

A chosen and a rejected conversation usually open with the same turns.  Those
are rendered once as the prompt; what follows on each side becomes a
completion whose segments say which text the model is to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _clean(text: Column) -> Column:
    """Text that cannot open or close a turn: markers in it get a blank inside."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _clean(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_clean(turn["text"]), F.lit(CLOSE + "\n"))


def _segments(turns: Column, learned_role: str) -> Column:
    """Two segments per turn, its header and its body; only bodies of the learned role are learned."""
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(_header(t), F.lit(False)),
        segment(_body(t), F.coalesce(t["role"] == learned_role, F.lit(False))))))


def preference_examples(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation id with its prompt and both masked completions.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, then role and text; exact
    repeats of a turn count once.  The prompt holds the longest run of leading
    turns with equal role and text (nulls equal nulls).  Equal conversations
    have empty completions; an id on one side only has an empty prompt and an
    empty completion on the other.  A turn without an id belongs to no known
    conversation: each gives a row of its own, as on one side only.
    """
    tagged = lambda turns, side: turns.select(
        "conv_id", F.struct("turn", "role", "text").alias("entry"), F.lit(side).alias("chosen"))
    side = lambda keep: F.transform(
        F.array_sort(F.array_distinct(F.collect_list(F.when(keep, F.col("entry"))))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    turns = tagged(chosen, True).unionByName(tagged(rejected, False))
    both = (turns.where("conv_id is not null").groupBy("conv_id")
            .agg(side(F.col("chosen")).alias("a"), side(~F.col("chosen")).alias("b")))
    alone = F.array(F.struct(F.col("entry.role").alias("role"), F.col("entry.text").alias("text")))
    none = F.slice(alone, 1, 0)
    both = both.unionByName(turns.where("conv_id is null").select(
        "conv_id", F.when(F.col("chosen"), alone).otherwise(none).alias("a"),
        F.when(F.col("chosen"), none).otherwise(alone).alias("b")))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False).cast("int")
    shared = both.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("a")))
    after = lambda turns: F.slice(turns, F.col("n_shared") + 1, F.greatest(F.size(turns), F.lit(1)))
    return shared.select(
        "conv_id", "n_shared",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_shared")),
                                 lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _segments(after("a"), learned_role).alias("chosen"),
        _segments(after("b"), learned_role).alias("rejected"))
