"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.session import cut_lineage

#: A key is crowded if it has over one part in ``PARTS`` of all rows, and more than ``LEAST_ROWS``.
#: So there are never more than ``PARTS`` crowded keys, however large the table is.
PARTS = 1000
LEAST_ROWS = 100


def crowded_keys(keys: DataFrame) -> DataFrame:
    """``key`` and ``parts`` of the crowded keys in a table of one column ``key``: the number of
    shares into which their rows are to be dealt. At most ``PARTS`` rows."""
    limit = max(LEAST_ROWS, keys.count() // PARTS)
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > limit)
    return cut_lineage(sizes.select("key", F.ceil(F.col("n") / limit).alias("parts")))


def spread_join(rows: DataFrame, key: Column, place: Column, lookup: DataFrame, crowded: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has one row per ``key`` and otherwise no
    column that ``rows`` has. Null keys match each other. The rows of a crowded key are dealt out by ``place``, a
    hash, and meet a copy of its lookup row in every share."""
    shares = F.broadcast(crowded.select(F.col("key").alias("__crowded"), F.col("parts").alias("__parts")))
    marked = rows.withColumn("__key", key).join(shares, F.col("__key").eqNullSafe(F.col("__crowded")), "left")
    dealt = marked.withColumn("__share", F.coalesce(F.pmod(place, F.col("__parts")), F.lit(0)))
    named = lookup.withColumnRenamed("key", "__lookup_key")
    copies = named.join(shares, F.col("__lookup_key").eqNullSafe(F.col("__crowded")), "left")
    copies = copies.withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__parts", F.lit(1)) - 1)))
    same = F.col("__key").eqNullSafe(F.col("__lookup_key")) & (F.col("__share") == F.col("__copy"))
    joined = dealt.drop("__crowded", "__parts").join(copies.drop("__crowded", "__parts"), same, "left")
    return joined.drop("__key", "__share", "__copy", "__lookup_key")
