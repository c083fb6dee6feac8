"""Chat formatting: one training text per participant of a dialogue, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, part_turns: int = 256, conv_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", system: str = "system") -> DataFrame:
    """Render every dialogue once for each participant, who speaks as the assistant.

    The other participants become users with their names; turns of ``system``
    stay instructions and are nobody's perspective. Returns ``conv_id``, ``part``,
    ``speaker``, ``text``, ``n_turns``, ``trained``: the (start, end) character
    spans of ``text`` that count for training, which are the speaker's own words
    with their closing mark, and ``offset``: the characters of the rendering
    before this part.

    Turns follow ``turn_col`` (nulls first), then speaker and text; rows equal in
    all of them are said twice. A rendering is stored in parts of ``part_turns``
    turn numbers, so no dialogue has to fit one row whole. Every participant gets
    every part, also those in which they say nothing; the texts of the parts in
    order are the whole dialogue. Null texts are empty, a null speaker is called
    ``unknown``, and ``<|`` inside a text is written ``<\\|`` so that it cannot pass
    for a mark. Rows without a dialogue id form one. An empty table, or a dialogue
    with system turns only, gives no rows.
    """
    said = turns.select(
        F.struct(F.col(conv_col).alias("conv_id")).alias("conv"),  # in a struct, null ids are equal to each other
        F.floor(F.coalesce(F.col(turn_col), F.lit(0)) / part_turns).alias("part"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
                 F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("<\\|")).alias("text")).alias("said"))
    parts = said.groupBy("conv", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    seen = parts.join(_perspectives(said, system), ["conv", "part"])

    def head(turn: Column) -> Column:
        return _head(F.when((turn["speaker"] == F.col("speaker")), F.lit("assistant")).otherwise(
            _seen_role(turn["speaker"], system)))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        (t["speaker"] == F.col("speaker")).alias("own")))
    rendered = seen.select("conv.conv_id", "part", "speaker", "offset", pieces.alias("pieces"))

    def span(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        own = F.when(piece["own"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.coalesce(own, none)).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), span)["spans"]
    return rendered.select(
        "conv_id", "part", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.size("pieces").alias("n_turns"), spans.alias("trained"), "offset")


def _seen_role(speaker: Column, system: str) -> Column:
    """What a speaker is called in the perspective of another."""
    named = F.concat(F.lit("user name="), F.regexp_replace(speaker, r"[\s<|>]+", "_"))
    return F.when(speaker == system, F.lit("system")).otherwise(named)


def _head(role: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def _perspectives(said: DataFrame, system: str) -> DataFrame:
    """(``conv``, ``part``, ``speaker``, ``offset``): every part of a dialogue for each of its participants."""
    role = _seen_role(F.col("said.speaker"), system)
    length = F.length(_head(role)) + F.length("said.text") + len(CLOSE)
    shares = said.groupBy("conv", "part", F.col("said.speaker").alias("speaker")).agg(
        F.sum(length).alias("length"), F.sum(len("assistant") - F.length(role)).alias("renamed"))
    lengths = shares.groupBy("conv", "part").agg(F.sum("length").alias("length"))
    speakers = shares.where(F.col("speaker") != system).select("conv", "speaker").distinct()
    every = lengths.join(speakers, "conv").join(shares.drop("length"), ["conv", "part", "speaker"], "left")
    before = Window.partitionBy("conv", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.sum(F.col("length") + F.coalesce("renamed", F.lit(0))).over(before)
    return every.select("conv", "part", "speaker", F.coalesce(offset, F.lit(0)).alias("offset"))
