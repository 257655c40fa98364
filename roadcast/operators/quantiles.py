"""Exact interpolated quantiles without gathering a column in one task.

``percentile`` keeps every distinct value of a group in one map, which does not
fit when a column has billions of distinct values. Here an approximate pass
(``percentile_approx``, rank error at most n / accuracy) brackets each wanted
order statistic between two values. Equal values are then counted together, all
below the bracket as one, and a running count over the distinct values inside it
finds the two order statistics around p x (n - 1). Linear interpolation between
them gives the same result as ``percentile``. A group of up to ``accuracy`` rows
is bracketed by its smallest and largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(values: DataFrame, probs: list[float], accuracy: int) -> DataFrame:
    """(key, i, p, n, pos, value, count, upto): the distinct values in the bracket of each
    probability, with ``upto`` rows not above them. A null value stands for all below."""
    counted = values.where(F.col("value").isNotNull()).groupBy("key", "value").agg(F.count("*").alias("count"))
    slack = 3.0 / accuracy
    ends = [max(0.0, p - slack) for p in probs] + [min(1.0, p + slack) for p in probs]
    stats = values.where(F.col("value").isNotNull()).groupBy("key").agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.percentile_approx("value", F.array(*[F.lit(end) for end in ends]), accuracy).alias("ends"),
    )
    small = F.col("n") <= accuracy
    brackets = [
        F.struct(
            F.lit(i).alias("i"), F.lit(p).alias("p"),
            F.when(small, F.col("low")).otherwise(F.col("ends")[i]).alias("low"),
            F.when(small, F.col("high")).otherwise(F.col("ends")[len(probs) + i]).alias("high"),
        )
        for i, p in enumerate(probs)
    ]
    targets = stats.select("key", "n", F.explode(F.array(*brackets)).alias("b")).select("key", "n", "b.*")
    near = counted.join(targets, "key").where(F.col("value") <= F.col("high"))
    value = F.when(F.col("value") >= F.col("low"), F.col("value"))
    merged = near.groupBy("key", "i", "p", "n", value.alias("value")).agg(F.sum("count").alias("count"))
    line = Window.partitionBy("key", "i").orderBy(F.col("value").asc_nulls_first())
    upto = F.sum("count").over(line.rowsBetween(Window.unboundedPreceding, 0))
    return merged.withColumn("upto", upto).withColumn("pos", F.col("p") * (F.col("n") - 1))


def exact_quantiles(values: DataFrame, probs: list[float], accuracy: int = 100_000) -> DataFrame:
    """(key, p, n, q) for each key of ``values`` (columns ``key``, ``value``; nulls
    ignored) and each probability in ``probs``."""
    ranked = ranked_values(values, probs, accuracy)

    def at(rank):
        """The value with ``rank`` rows before it: the first with more rows up to it."""
        return F.min(F.when(F.col("upto") > rank, F.col("value")))

    found = ranked.groupBy("key", "i", "p", "n", "pos").agg(at(F.floor("pos")).alias("v0"), at(F.ceil("pos")).alias("v1"))
    part = F.col("pos") - F.floor("pos")
    return found.select("key", "p", "n", (F.col("v0") + (F.col("v1") - F.col("v0")) * part).alias("q"))
