"""Dialogues rendered from the point of view of each speaker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.operators.components import settled
from questlog.operators.ordering import number_in_order

#: Turns of these roles instruct every speaker; nobody is trained to write them.
NARRATORS = ("system",)


def _inert(text: Column) -> Column:
    """Text whose turn markers are broken up with a space, so that it opens and closes no turn."""
    return F.regexp_replace(text, r"<\|(?=im_(?:start|end)\|>)", "< |")


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS, *, turns_per_part: int = 64) -> DataFrame:
    """Render each dialogue once for every speaker, who is then the assistant.

    ``turns`` has ``conv_id, turn, role, text``; the role names the speaker. The
    others become named users, narrators stay as they are. Each turn reads
    ``<|im_start|>role name=speaker`` (the name only for users), its text and
    ``<|im_end|>`` on lines of their own; the same markers inside a text or a name are
    broken up with a space, and a name stays on one line. ``spans`` are the
    ``[start, end)`` characters to train on: what the assistant says, with the end marker.

    Returns ``conv_id, speaker, part, n_turns, text, spans``. A dialogue has a row for
    every ``turns_per_part`` turns, so no row or task holds an endless one. An opening
    turn by a narrator heads every part, so that each can be trained on alone; but for
    these repeats, which ``n_turns`` leaves out, the parts make up the whole in order. Turns sort by number, role and text, repeated
    rows stay, null roles speak as ``unknown``, null texts are empty. A dialogue of
    narrators alone has nobody to train and gives no row.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("who"),
        _inert(F.coalesce("text", F.lit(""))).alias("said"),
    )
    said = number_in_order(said, ["conv_id", "turn", "who", "said"], "n")
    firsts = settled(said.groupBy(F.col("conv_id").alias("c")).agg(F.min("n").alias("first"), F.max("n").alias("last")))
    speakers = settled(said.where(~F.col("who").isin(*narrators)).select(F.col("conv_id").alias("k"), F.col("who").alias("speaker")).distinct())
    seen = said.join(firsts, F.col("conv_id").eqNullSafe(F.col("c"))).join(speakers, F.col("conv_id").eqNullSafe(F.col("k")))

    own = F.col("who") == F.col("speaker")
    head = (
        F.when(own, F.lit("assistant"))
        .when(F.col("who").isin(*narrators), F.col("who"))
        .otherwise(F.concat(F.lit("user name="), _inert(F.regexp_replace("who", r"[\r\n]+", " "))))
    )
    part, last_part = (F.floor((F.col(n) - F.col("first")) / turns_per_part) for n in ("n", "last"))
    opening = (F.col("n") == F.col("first")) & F.col("who").isin(*narrators)
    seen = seen.select(
        "conv_id",
        "speaker",
        F.explode(F.sequence(part, F.when(opening, last_part).otherwise(part))).alias("part"),
        part.alias("home"),
        F.struct(
            "n",
            F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
            F.concat("said", F.lit("<|im_end|>\n")).alias("body"),
            own.alias("own"),
        ).alias("t"),
    )
    parts = seen.groupBy("conv_id", "speaker", "part").agg(
        F.sort_array(F.collect_list("t")).alias("t"), F.count_if(F.col("home") == F.col("part")).cast("int").alias("n_turns")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done, t):
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.struct(begin.alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(t["own"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return parts.select(
        "conv_id",
        "speaker",
        "part",
        "n_turns",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("t", start, add)["spans"].alias("spans"),
    )
