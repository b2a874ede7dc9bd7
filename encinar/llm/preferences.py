"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations start with are rendered once, as the prompt.
What follows is rendered for each, with the stretches that a model should
learn: the assistant's words and the end of its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def _render_turn(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render_turn), "")


def _learned(turns: Column, role: str) -> Column:
    """Start and end (characters, end excluded) of what is learned in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state, turn):
        end = state["at"] + F.length(_render_turn(turn))
        begin = end - F.length(turn["text"]) - F.lit(len(TURN_END))
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], own))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id", learn: str = "assistant") -> DataFrame:
    """One row per pair: the shared prompt and both completions with their learned stretches.

    Both inputs have ``pair, turn, role, text``. Turns follow their number;
    repeated rows count once, and turns with the same number follow in order
    of role and text. The prompt is the longest common run of equal turns from
    the start. A pair that is missing on one side has an empty completion
    there and an empty prompt. NULL roles and texts are rendered as empty;
    rows without a pair id are left out.

    Returns ``pair, prompt, prompt_turns, chosen, rejected, chosen_learned,
    rejected_learned``; the last two are lists of ``start, end`` in
    characters of the completion.
    """
    def side(conversations, name):
        return conversations.select(
            F.col(pair).alias("_pair"), F.col("turn").alias("_turn"), F.lit(name).alias("_side"),
            F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("_said"))

    both = side(chosen, "c").unionByName(side(rejected, "r")).filter(F.col("_pair").isNotNull())

    def said(name):
        return F.array_sort(F.collect_set(F.when(F.col("_side") == name, F.col("_said"))))

    turns = both.groupBy("_pair", "_turn").agg(said("c").alias("c"), said("r").alias("r"))
    pairs = (turns.groupBy("_pair").agg(F.array_sort(F.collect_list(F.struct("_turn", "c", "r"))).alias("t"))
             .withColumns({"c": F.flatten(F.transform("t", lambda x: x["c"])),
                           "r": F.flatten(F.transform("t", lambda x: x["r"]))}))
    # The first position at which they differ, or the length of the shorter one.
    shorter = F.least(F.size("c"), F.size("r"))
    differ = F.array_position(F.transform(F.arrays_zip("c", "r"), lambda x: ~x["c"].eqNullSafe(x["r"])), True)
    shared = F.when(differ > 0, F.least(shorter, differ.cast("int") - 1)).otherwise(shorter)
    pairs = pairs.withColumn("_shared", shared)

    def rest(name):
        return F.slice(name, F.col("_shared") + 1, F.greatest(F.size(name) - F.col("_shared"), F.lit(0)))

    return pairs.select(
        F.col("_pair").alias(pair), _render(F.slice("c", F.lit(1), F.col("_shared"))).alias("prompt"),
        F.col("_shared").alias("prompt_turns"), _render(rest("c")).alias("chosen"), _render(rest("r")).alias("rejected"),
        _learned(rest("c"), learn).alias("chosen_learned"), _learned(rest("r"), learn).alias("rejected_learned"))
