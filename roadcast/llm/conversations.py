"""Chat logs to training text, without the snapshots that longer logs contain.

A service that logs the whole conversation after every turn leaves many rows of
conversations that are beginnings of others. Each turn gets a hash of everything up to
it; a conversation whose last hash occurs inside another one is such a beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.session import cut_lineage

PART_TURNS = 64


def _turn_hash(*before: Column) -> list[Column]:
    """Two independent 64-bit hashes of the given columns, nulls told apart from texts."""
    marked = [c for column in before for c in (column.isNull(), column)]
    return [F.xxhash64(F.lit(salt), *marked) for salt in (1, 2)]


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """One row per distinct turn: ``conv_id``, ``position`` (from 1), the turn's own hashes
    ``h1``, ``h2``, and ``x1``, ``x2`` over all turns up to it.

    A turn's hash includes its position, so xor joins them in any grouping. The table is
    range-sorted and cut into partitions; positions and hashes are first built inside each
    cut, then carried over from the cuts before, so a conversation of any length is spread
    over many tasks.
    """
    d1, d2 = _turn_hash(F.col("role"), F.col("text"))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", d1.alias("d1"), d2.alias("d2")).distinct()
    cut = turns.repartitionByRange("conv_id", "turn", "d1", "d2").withColumn("cut", F.spark_partition_id())
    cut = cut_lineage(cut)

    inside = Window.partitionBy("conv_id", "cut").orderBy("turn", "d1", "d2")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)

    counts = cut.groupBy("conv_id", "cut").agg(F.count("*").alias("n"))
    counts = counts.select("conv_id", "cut", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = cut.withColumn("row", F.row_number().over(inside)).join(counts, ["conv_id", "cut"])
    placed = placed.withColumn("position", F.col("row") + F.col("before"))
    for h, d in (("h1", "d1"), ("h2", "d2")):
        placed = placed.withColumn(h, F.xxhash64("position", d))
    placed = cut_lineage(placed.select("conv_id", "cut", "turn", "d1", "d2", "position", "h1", "h2"))

    sums = placed.groupBy("conv_id", "cut").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
    carried = [F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(c) for s, c in (("s1", "c1"), ("s2", "c2"))]
    sums = sums.select("conv_id", "cut", *carried)
    hashed = placed.withColumn("r1", F.bit_xor("h1").over(upto)).withColumn("r2", F.bit_xor("h2").over(upto))
    hashed = hashed.join(sums, ["conv_id", "cut"])
    xor = [F.col(r).bitwiseXOR(F.col(c)).alias(x) for r, c, x in (("r1", "c1", "x1"), ("r2", "c2", "x2"))]
    return hashed.select("conv_id", "position", "h1", "h2", *xor)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of the conversations that are no beginning of a longer one; of
    equal conversations the one with the smallest id."""
    hashed = cut_lineage(prefix_hashes(conversations))
    last = F.max(F.struct("position", "x1", "x2")).alias("last")
    whole = hashed.groupBy("conv_id").agg(last).select("conv_id", "last.*")
    whole = whole.groupBy("position", "x1", "x2").agg(F.min("conv_id").alias("conv_id"))
    # Taking a turn's own hash out again gives the hash of a beginning that goes on.
    beginnings = hashed.where("position > 1").select(
        (F.col("position") - 1).alias("position"),
        F.col("x1").bitwiseXOR(F.col("h1")).alias("x1"),
        F.col("x2").bitwiseXOR(F.col("h2")).alias("x2"),
    )
    kept = whole.join(beginnings.distinct(), ["position", "x1", "x2"], "left_anti")
    return kept.select("conv_id", F.col("position").alias("n_turns"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup. Markup inside the text is broken up so that it cannot pose as
    a turn; a missing role is ``unknown``, a missing text empty."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.replace(F.coalesce(role, F.lit("unknown")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Training text of all maximal conversations: ``conv_id``, ``part``, ``n_turns`` of the whole
    conversation and ``text``. ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.

    A part holds the turns numbered from ``part * part_turns`` on, so a row stays small for a
    conversation of any length; parts in order give the whole. Turns are ordered by number,
    null first, then by content. Exact repeats of a turn appear once. Turns without a
    ``conv_id`` belong to no conversation and are left out. An empty table gives an empty result.
    """
    kept = maximal_conversations(conversations)
    turns = conversations.select("conv_id", "turn", "role", "text").join(kept, "conv_id")
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)))
    d1, d2 = _turn_hash(F.col("role"), F.col("text"))
    line = F.struct("turn", d1.alias("d1"), d2.alias("d2"), render_turn(F.col("role"), F.col("text")).alias("line"))
    parts = turns.groupBy("conv_id", "part", "n_turns").agg(F.collect_set(line).alias("lines"))
    text = F.array_join(F.transform(F.array_sort("lines"), lambda x: x["line"]), "")
    return parts.select("conv_id", "part", "n_turns", text.alias("text"))
