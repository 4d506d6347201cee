"""Rendering logged conversations as training text, each only once.

Chat logs often hold a snapshot of the conversation after every reply, so most
logged conversations are the beginning of a longer one. They are found by
hashes of turn prefixes: the hash after turn k combines the hashes of turns up
to k, and a conversation whose last hash occurs inside a longer one is a
snapshot of it. Of equal conversations the smallest id stays.

Turn hashes are combined by exclusive or, in which the turn's number takes
part. Like a sum, this can be taken over blocks of turns first, so a very long
conversation is not one task's work. Rendered text comes in parts of
``turns_a_part`` turns for the same reason. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_path

HASHES = ("_a", "_b")


def turns(logs: DataFrame, turns_a_part: int) -> DataFrame:
    """Distinct turns with their hashes and part number."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = (logs.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), *text).distinct())
    own = [F.xxhash64("turn", "role", "text").alias("_a"), F.xxhash64("text", "role", "turn", F.lit(1)).alias("_b")]
    return rows.select("*", *own, F.floor(F.greatest("turn", F.lit(0)) / turns_a_part).alias("part"))


def prefixes(rows: DataFrame) -> DataFrame:
    """For every turn, the hash and number of all turns up to it."""
    whole = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = rows.groupBy("conv_id", "part").agg(*[F.bit_xor(h).alias(h) for h in HASHES],
                                                   F.count(F.lit(1)).alias("_n"))
    before = per_part.select("conv_id", "part", *[F.coalesce(F.bit_xor(h).over(whole), F.lit(0)).alias(h + "0")
                                                  for h in HASHES],
                             F.coalesce(F.sum("_n").over(whole), F.lit(0)).alias("_n0"))
    inside = (Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, 0))
    within = rows.select("conv_id", "part", *[F.bit_xor(h).over(inside).alias(h) for h in HASHES],
                         F.count(F.lit(1)).over(inside).alias("_n"))
    return within.join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("_n") + F.col("_n0")).alias("n"),
        *[F.col(h).bitwiseXOR(F.col(h + "0")).alias(h) for h in HASHES])


def maximal_conversations(rows: DataFrame) -> DataFrame:
    """Ids of conversations that no other one continues or repeats before them."""
    every = prefixes(rows)
    ends = every.groupBy("conv_id").agg(F.max(F.struct("n", *HASHES)).alias("end")).select("conv_id", "end.*")
    distinct = ends.groupBy("n", *HASHES).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    # A prefix that goes on: more conversations reach it than end there.
    reached = every.groupBy("n", *HASHES).agg(F.count(F.lit(1)).alias("reached"))
    inner = reached.join(distinct, ["n", *HASHES]).where(F.col("reached") > F.col("copies"))
    return distinct.join(inner.select("n", *HASHES), ["n", *HASHES], "left_anti").select(
        "conv_id", F.col("n").alias("n_turns"), "copies")


def render(role: Column, text: Column) -> Column:
    """One turn in ChatML; its markers inside a role or text are broken up.

    A role is one line, so line ends in it become spaces.
    """
    role, text = (F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<| $1 |>") for c in (role, text))
    role = F.translate(role, "\r\n", "  ")
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_conversations(logs: DataFrame, turns_a_part: int = 1000) -> DataFrame:
    """Rendered text of every maximal conversation.

    ``logs`` has conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, part (from 0), n_turns of the whole conversation, copies
    (how many logs are equal to it) and text. Rows without conv_id are ignored,
    a null turn comes first, null roles and texts are empty, repeated rows count
    once, and different texts of the same turn are ordered by role and text.
    """
    spark = logs.sparkSession
    path = work_path(spark, "chat-turns")
    turns(logs, turns_a_part).write.parquet(path)
    rows = spark.read.parquet(path)
    shown = F.struct("turn", "role", "text")
    parts = (rows.join(maximal_conversations(rows), "conv_id").groupBy("conv_id", "part")
             .agg(F.first("n_turns").alias("n_turns"), F.first("copies").alias("copies"),
                  F.sort_array(F.collect_list(shown)).alias("shown")))
    body = F.array_join(F.transform("shown", lambda t: render(t["role"], t["text"])), "")
    return parts.select("conv_id", "part", "n_turns", "copies", body.alias("text"))
