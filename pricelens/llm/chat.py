"""Chat transcripts for training: logged snapshots collapsed to their longest form, then rendered.

A chat service logs a conversation again after every turn, so most logged
conversations are beginnings of longer ones. Every turn gets a hash of all
turns up to it. A conversation whose last hash is an earlier hash of another
one is dropped; of equal conversations the one with the smallest id stays.
Long conversations are handled in blocks of turns, so that no task has to hold
a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.operators.ranking import row_number_by
from pricelens.session import store

BLOCK_TURNS = 1024
LAST = (1 << 62) - 1


def turns_of(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their position in the conversation and their block; turns without a number come last."""
    number = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    turns = (conversations.where(F.col("conv_id").isNotNull())
             .select("conv_id", number.alias("place"), "role", "text").distinct())
    order = [F.col("place"), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    return (row_number_by(turns, order, ["conv_id"], "position")
            .withColumn("block", F.floor((F.col("position") - 1) / BLOCK_TURNS)))


def turn_hash(seed: int) -> Column:
    """Hash of a turn and its place; null and empty values differ."""
    values = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("role", "text")]
    return F.xxhash64(F.lit(seed), "place", *values)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, a, b, is_end): two hashes of all turns up to each turn, and their number."""
    hashed = turns.select("conv_id", "block", "position", turn_hash(1).alias("a"), turn_hash(2).alias("b"))
    so_far = W.partitionBy("conv_id", "block").orderBy("position").rowsBetween(W.unboundedPreceding, 0)
    within = hashed.select("conv_id", "block", F.count("*").over(so_far).alias("length"),
                           F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"), F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y"))
    whole = W.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    before = blocks.select("conv_id", "block", F.sum("n").over(whole).alias("total"),
                           F.coalesce(F.sum("n").over(earlier), zero).alias("n"),
                           F.coalesce(F.bit_xor("x").over(earlier), zero).alias("x"),
                           F.coalesce(F.bit_xor("y").over(earlier), zero).alias("y"))
    length = F.col("length") + F.col("n")
    return (within.join(before, ["conv_id", "block"])
            .select("conv_id", length.alias("length"), F.col("a").bitwiseXOR(F.col("x")).alias("a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("b"), (length == F.col("total")).alias("is_end"))
            .distinct())


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that neither begin another one nor repeat one with a smaller id."""
    prefixes = store(prefix_hashes(turns), "prefixes")
    key = ["length", "a", "b"]
    ends = prefixes.where("is_end").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return ends.join(prefixes.where("not is_end").select(*key).distinct(), key, "left_anti").select("conv_id")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Longest conversations as marked-up text: conv_id, part, n_turns and text.

    A conversation of up to 1,024 turns is one row with part 0; longer ones
    continue in further parts, which join to the whole text in order. Turns
    are sorted by number, then role and text; those without a number come
    last. A missing role is written as ``unknown``, a missing text as empty,
    and markers inside a role or text are defused. Repeated rows count once, rows without conv_id are no
    conversation, and other columns are ignored.
    """
    turns = store(turns_of(conversations), "turns")
    role, text = (F.replace(F.coalesce(c, F.lit(missing)), F.lit("<|"), F.lit("< |"))
                  for c, missing in (("role", "unknown"), ("text", "")))
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    kept = turns.join(longest_conversations(turns), "conv_id", "left_semi")
    parts = kept.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
    return parts.select("conv_id", F.col("block").alias("part"), F.size("lines").alias("n_turns"),
                        F.array_join(F.col("lines.line"), "").alias("text"))
