"""Seeded, partition-independent ordering of rows, and the splits built on it.

Rows that are interchangeable for a job (same stratum and same group columns)
are first collapsed into one group row with a count, so copies of one row, even
a third of the table, never meet in one task. Groups are ordered by a seeded
hash; each group's start position within its stratum comes from a window over
(stratum, hash bucket) plus the bucket's offset from a small table of bucket
totals. Splits and folds are then interval arithmetic on [start, start + n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config


def ordered_groups(
    df: DataFrame,
    strata: list[str],
    group_cols: list[str],
    seed: int = config.SEED,
    bucket_bits: int = 12,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (strata, group_cols) with ``_n`` rows, ``_start`` (rows of the same
    stratum ordered before it) and ``_total`` (rows in the stratum).

    ``carry`` names extra per-group values (equal within a group) to keep, taken
    with ``first``. The order is a seeded draw that depends only on the data.
    """
    carry = carry or {}
    groups = df.groupBy(*strata, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(name) for name, c in carry.items()]
    )
    groups = groups.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in group_cols]))
    groups = groups.withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    # Bucket totals: at most strata x 2^bucket_bits rows.
    buckets = groups.groupBy(*strata, "_b").agg(F.sum("_n").alias("_bn"))
    by_stratum = Window.partitionBy(*strata)
    buckets = buckets.withColumns(
        {
            "_off": F.coalesce(
                F.sum("_bn").over(by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_total": F.sum("_bn").over(by_stratum),
        }
    ).drop("_bn")
    within = Window.partitionBy(*strata, "_b").orderBy("_h", *group_cols).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.join(F.broadcast(buckets), [*strata, "_b"])
    return groups.withColumn("_start", F.col("_off") + F.coalesce(F.sum("_n").over(within), F.lit(0))).drop(
        "_off", "_b"
    )


def overlap(start: Column, n: Column, lo: Column, hi: Column) -> Column:
    """Size of [start, start + n) intersected with [lo, hi)."""
    return F.greatest(F.lit(0), F.least(start + n, hi) - F.greatest(start, lo))


def test_cut(total: Column, fraction: float = config.TEST_FRACTION) -> Column:
    """Test rows per stratum: round(fraction x n)."""
    return F.round(total * F.lit(fraction)).cast("long")


def with_split_counts(groups: DataFrame, fraction: float = config.TEST_FRACTION) -> DataFrame:
    """Add ``_test`` and ``_train``: how many of a group's rows fall in each split.
    The first round(fraction x n) positions of each stratum are test rows."""
    cut = test_cut(F.col("_total"), fraction)
    test = overlap(F.col("_start"), F.col("_n"), F.lit(0), cut)
    return groups.withColumns({"_test": test, "_train": F.col("_n") - test, "_cut": cut})


def _multiples_below(a: Column, f: int, k: int) -> Column:
    """Number of p in [0, a) with p mod k == f."""
    return F.greatest(F.lit(0), F.floor((a - F.lit(f) + F.lit(k - 1)) / F.lit(k)))


def fold_counts(start: Column, n: Column, folds: int) -> Column:
    """Array of per-fold row counts for positions [start, start + n), where
    position p belongs to fold p mod ``folds`` (fold sizes differ by at most one)."""
    return F.array(
        *[(_multiples_below(start + n, f, folds) - _multiples_below(start, f, folds)).cast("long") for f in range(folds)]
    )


def explode_fold_counts(df: DataFrame, counts: Column, count_name: str = "_n") -> DataFrame:
    """One row per (group, fold) with a non-zero count."""
    return (
        df.select("*", F.posexplode(counts).alias("fold", "_fold_n"))
        .where(F.col("_fold_n") > 0)
        .drop(count_name)
        .withColumnRenamed("_fold_n", count_name)
        .withColumn("fold", F.col("fold").cast("int"))
    )


def expand_counts(df: DataFrame, count_col: str, fanout: int = 1 << 16) -> DataFrame:
    """Replace each row by ``count_col`` copies of itself (the count column dropped).

    A count is first cut into pieces of at most ``fanout`` copies, which are dealt to all
    tasks, so no task generates a huge group.
    """
    rows = df.where(F.col(count_col) > 0)
    cuts = F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / fanout))
    cut = rows.withColumn("_piece", F.explode(cuts))
    cut = cut.repartition(*rows.columns, "_piece")
    copies = F.least(F.lit(fanout), F.col(count_col) - F.col("_piece") * fanout).cast("int")
    return cut.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_piece", "_copy", count_col)
