"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations of a pair start with are rendered once, as the
prompt.  What follows is rendered apart for each side, with the spans that the
loss covers: the replies of the assistant and their end marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no turn mark can be forged: a space parts ``<`` from ``|``."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(END + "\n"))


def render(turns: Column) -> Column:
    """All turns of an array as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def reply_spans(turns: Column) -> Column:
    """``start`` and ``length`` in characters of each assistant reply within the rendered turns."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        span = F.struct(start.alias("start"), F.length(_body(turn)).alias("length"))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + F.length(_body(turn))).alias("at"), spans.alias("spans"))

    empty = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])


def format_pairs(turns: DataFrame) -> DataFrame:
    """One row per pair from its turns (``pair_id``, ``chosen``, ``turn``, ``role``, ``text``).

    Columns: ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    and ``chosen_spans`` and ``rejected_spans``, the parts of each completion
    that the loss covers.  Exact repeats of a turn count once; turns that share
    a number are ordered by role and text, and a NULL number comes first.  NULL
    roles and texts are empty.  Equal sides share all turns and have empty
    completions; a missing side has an empty prompt and completion.  Turns
    without ``pair_id`` belong to no pair, and those without ``chosen`` to no side.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda which: F.array_sort(F.collect_set(F.when(F.col("chosen") == which, turn)))
    pairs = turns.where("pair_id is not null").groupBy("pair_id").agg(side(True).alias("good"), side(False).alias("bad"))
    said = lambda t: F.struct(t["role"], t["text"])
    parted = F.array_position(F.zip_with("good", "bad", lambda g, b: said(g).eqNullSafe(said(b)) & g.isNotNull() & b.isNotNull()), False)
    pairs = pairs.withColumn("prompt_turns", F.when(parted == 0, F.size("good")).otherwise(parted - 1).cast("int"))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1)))
    pairs = pairs.withColumns({"good_rest": rest("good"), "bad_rest": rest("bad")})
    return pairs.select(
        "pair_id",
        "prompt_turns",
        render(F.slice("good", 1, F.col("prompt_turns"))).alias("prompt"),
        render(F.col("good_rest")).alias("chosen"),
        render(F.col("bad_rest")).alias("rejected"),
        reply_spans(F.col("good_rest")).alias("chosen_spans"),
        reply_spans(F.col("bad_rest")).alias("rejected_spans"),
    )
