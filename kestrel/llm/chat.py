"""Chat formatting of logged conversations.

Logs often hold a conversation several times, cut off after different turns. Each turn gets the hash of everything
up to it; a conversation whose last hash is found inside a longer one is a snapshot of it and goes. Only the
conversations that remain are put together and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _neutral(text: Column) -> Column:
    """Text in which the template's markers cannot be mistaken for markers: a space follows their first sign."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, and ``h1`` and ``h2`` over all turns up to it.

    A turn's hash covers its place, role and text, so hashes of turns add up by exclusive or in any order; two of
    them make 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text_hash")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = (turns.select("conv_id", "turn", "role", F.xxhash64(F.lit(1), "text").alias("text_hash"),
                           F.xxhash64(F.lit(2), "text").alias("other_hash")).distinct()
              .withColumn("place", F.row_number().over(order)))
    return hashed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64("place", "role", "text_hash")).over(upto).alias("h1"),
        F.bit_xor(F.xxhash64("role", "other_hash", "place")).over(upto).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that are no prefix of a longer one; of equal ones the first."""
    hashes = prefix_hashes(turns)
    ends = hashes.groupBy("conv_id").agg(F.max_by(F.struct("place", "h1", "h2"), "place").alias("end")).select("conv_id", "end.*")
    firsts = ends.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    inner = (hashes.join(ends.select("conv_id", F.col("place").alias("n_turns")), "conv_id")
             .where("place < n_turns").select("place", "h1", "h2").distinct())
    return firsts.join(inner, ["place", "h1", "h2"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``chat`` for each maximal conversation of ``(conv_id, turn, role, text)``.

    Turns stand in order of ``turn`` (NULL last), then role and text. Turns repeated whole count once. A NULL text is
    empty and a NULL role is ``unknown``; rows without ``conv_id`` belong to no conversation. Markers inside a text
    are broken up, so a text cannot end its own turn.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kept = maximal_conversations(turns)
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", F.xxhash64(F.lit(1), "text").alias("text_hash"), "text")
    return (turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
            .select("conv_id", "n_turns", F.array_join(F.transform(
                "turns", lambda t: F.concat(F.lit(START), _neutral(t["role"]), F.lit("\n"), _neutral(t["text"]),
                                            F.lit(END + "\n"))), "").alias("chat")))
