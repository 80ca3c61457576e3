"""Preference examples: a shared prompt and two completions with masks.

A chosen and a rejected conversation often begin alike. The turns that both
share from the start are rendered once, as the prompt; what follows in each is
a completion. Masks mark the parts of a completion that the model should learn:
the assistant's turns, with the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))


def _turns(talk: DataFrame, side: str) -> DataFrame:
    """One row per turn; of rows that repeat a turn, the smallest by role and text counts."""
    content = F.struct("role", F.coalesce("text", F.lit("")).alias("text"))
    return talk.groupBy("conv_id", "turn").agg(F.min(content).alias(side))


def _rendered(turns: Column) -> Column:
    """The text of an array of turns (turn, role, text)."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(TURN_END))), ""
    )


def _learned(turns: Column) -> Column:
    """Spans (start, end) of the assistant's words in the rendered turns, in characters."""
    spans = "array<struct<start: int, end: int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn["role"]))
        end = begin + F.length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        learned = F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct(end.alias("at"), learned.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conv_id that both tables have.

    Columns: conv_id, shared_turns, prompt, chosen, chosen_mask, rejected,
    rejected_mask. Both tables have conv_id, turn, role and text; further
    columns are ignored. A null text counts as empty; rows without conv_id or
    turn take no part. Conversations that are equal, or of which one ends where
    the other goes on, have an empty completion.
    """
    both = ["conv_id", "turn"]
    turns = _turns(chosen.dropna(subset=both), "good").join(
        _turns(rejected.dropna(subset=both), "bad"), both, "full"
    )
    first = F.min(F.when(~F.col("good").eqNullSafe(F.col("bad")), F.col("turn")))
    have_both = F.count("good") * F.count("bad") > 0

    def side(name: str) -> Column:
        turn = F.when(F.col(name).isNotNull(), F.struct("turn", f"{name}.role", f"{name}.text"))
        return F.array_sort(F.collect_list(turn))

    talks = turns.groupBy("conv_id").agg(
        first.alias("split"), have_both.alias("paired"), side("good").alias("good"), side("bad").alias("bad")
    )

    def shared(turn: Column) -> Column:
        return F.col("split").isNull() | (turn["turn"] < F.col("split"))

    prompt = F.filter("good", shared)
    good, bad = (F.filter(name, lambda t: ~shared(t)) for name in ("good", "bad"))
    return talks.where("paired").select(
        "conv_id",
        F.size(prompt).alias("shared_turns"),
        _rendered(prompt).alias("prompt"),
        _rendered(good).alias("chosen"),
        _learned(good).alias("chosen_mask"),
        _rendered(bad).alias("rejected"),
        _learned(bad).alias("rejected_mask"),
    )
