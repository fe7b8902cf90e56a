"""Preference pairs as training text: one prompt, two completions, and what to learn in each.

Two conversations of a pair start alike. The turns they share become the
prompt, written once; what follows in each becomes its completion. Only the
assistant's words in a completion are learnt, so each completion comes with
their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import bind

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role and text) in order.

    Rows without a ``conv_id`` are left out; a null role or text is empty;
    repeated rows count once.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _learnt_spans(turns: Column) -> Column:
    """Start and length, in characters, of what the assistant says, its end mark included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, turn: Column) -> Column:
        begin = acc["at"] + F.length(_head(turn))
        size = F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size).alias("at"),
            F.when(turn["role"] == LEARNT_ROLE, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    return F.aggregate(turns, start, step)["spans"]


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format ``pair_id``, ``chosen`` and ``rejected`` (arrays of role and text).

    Returns ``pair_id``, ``prompt_turns``, ``prompt``, and for either side the
    completion (``chosen``, ``rejected``) with the spans to learn
    (``chosen_learnt``, ``rejected_learnt``). Turns are common while role and
    text agree from the start. Where one conversation is the beginning of the
    other its completion is empty; a null conversation counts as empty.
    """
    nothing = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select("pair_id", *[F.coalesce(F.col(s), nothing).alias(s) for s in ("chosen", "rejected")])
    agree = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    common = bind(
        agree, lambda x: F.when(F.array_contains(x, False), F.array_position(x, False) - 1).otherwise(F.size(x))
    )
    cut = sides.withColumn("prompt_turns", common.cast("int"))
    rest = {s: F.filter(s, lambda _, i: i >= F.col("prompt_turns")) for s in ("chosen", "rejected")}
    return cut.select(
        "pair_id",
        "prompt_turns",
        _render(F.filter("chosen", lambda _, i: i < F.col("prompt_turns"))).alias("prompt"),
        *[_render(turns).alias(s) for s, turns in rest.items()],
        *[_learnt_spans(turns).alias(f"{s}_learnt") for s, turns in rest.items()],
    )
