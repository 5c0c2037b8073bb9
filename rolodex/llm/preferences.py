"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markup around a turn.
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Render `turns` (pair_id, side, turn, role, text), where `side` is chosen or rejected, as training pairs.

    Returns (pair_id, prompt_turns, prompt, chosen, chosen_mask, rejected,
    rejected_mask) for each pair. The prompt is the longest run of first turns
    that both sides share, rendered once; each completion is the rest of its
    side. A mask lists the spans [start, end), in characters of the completion,
    of what the assistant says with its end mark: the rest has no loss.

    Turns are in order of `turn`; if that repeats, in order of role and text. A
    null role or text counts as empty, other columns are ignored. Equal sides
    leave both completions empty, and a missing side is an empty conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("side in ('chosen', 'rejected')").select("pair_id", "side", F.struct("turn", role.alias("role"), text.alias("text")).alias("said"))
    gathered = lambda side: F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("said")))).alias(side)
    pairs = turns.groupBy("pair_id").agg(gathered("chosen"), gathered("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(split == 0, F.size(same)).otherwise(split - 1).cast("int"))
    head = lambda said: F.concat(F.lit(BEGIN), said["role"], F.lit("\n"))
    body = lambda said: F.concat(said["text"], F.lit(END))
    rendered = lambda said: F.array_join(F.transform(said, lambda x: F.concat(head(x), body(x))), "")
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    def mask(side: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def add(done: Column, said: Column) -> Column:
            begin = done["at"] + F.length(head(said))
            end = begin + F.length(body(said))
            span = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(said["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

        return F.aggregate(rest(side), start, add)["spans"].alias(f"{side}_mask")

    return pairs.select(
        "pair_id", "prompt_turns", rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        rendered(rest("chosen")).alias("chosen"), mask("chosen"), rendered(rest("rejected")).alias("rejected"), mask("rejected"),
    )
