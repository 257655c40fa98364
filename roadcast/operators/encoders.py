"""Label codes: text -> 0-based rank in code-point order, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.operators.lookups import Lookup, join_lookup, materialize


def fit_label_codes(df: DataFrame, fields: dict[str, Column]) -> Lookup:
    """(field, label, code): each distinct non-null label of a field gets its
    0-based rank in code-point order. Distinct labels are found with one
    aggregation; only the distinct labels are ranked."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("field"), col.alias("label")) for name, col in fields.items()])).alias("s")
    ).select("s.*")
    labels = stacked.where(F.col("label").isNotNull()).distinct()
    ranked = labels.withColumn(
        "code", (F.row_number().over(Window.partitionBy("field").orderBy(F.col("label").cast("binary"))) - 1).cast("int")
    )
    return materialize(ranked)


def encode(df: DataFrame, codes: Lookup, field: str, column: str, out: str) -> DataFrame:
    """Add ``out`` = the code of ``column`` under ``field``; -1 for unseen or missing."""
    side = codes.df.where(F.col("field") == field).select(F.col("label").alias(column), F.col("code").alias(out))
    return join_lookup(df, Lookup(side, codes.rows), column).withColumn(out, F.coalesce(F.col(out), F.lit(-1)))
