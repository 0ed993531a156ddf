"""Training pairs for preference tuning out of chosen and rejected conversations.

Both conversations of a pair usually begin with the same turns. The longest common run of
first turns is rendered once, as the prompt. What follows in each conversation is its
completion, cut into pieces marked by whether a model should learn them: the words
of the assistant, but neither turn headers nor other speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


END = "<|end|>\n"


def rendered(turns: Column) -> Column:
    """Turns as one text: a header line with the role, the words, and an end mark for each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def masked(turns: Column) -> Column:
    """Turns as pieces (text, learn) that add up to the rendered text."""
    def pieces(turn: Column) -> Column:
        learn = turn["role"] == LEARNED_ROLE
        return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("learn")),
                       F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), learn.alias("learn")))

    return F.flatten(F.transform(turns, pieces))


def format_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt, chosen, rejected, n_shared) from turns (pair_id, chosen, turn, role, text).

    ``chosen`` is true for turns of the preferred conversation. A missing role counts as
    ``user`` and a missing text as empty. Turns without a number come first; turns
    that share one are ordered by role and text, and repeated ones are kept. If a side is
    missing or all of its turns are shared, its completion is empty. Rows without a
    pair_id or without ``chosen`` belong to no pair and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = turns.where(F.col("pair_id").isNotNull() & F.col("chosen").isNotNull()).groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("good"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("bad"))
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_difference = F.array_position(same, F.lit(False))
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.size(side) + 1) for side in ("good", "bad")}
    return pairs.withColumn("n_shared", shared).select(
        "pair_id", rendered(F.slice("good", F.lit(1), F.col("n_shared"))).alias("prompt"),
        masked(rest["good"]).alias("chosen"), masked(rest["bad"]).alias("rejected"), "n_shared")
