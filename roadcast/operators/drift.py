"""How far the mix of values has moved from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_drift(rows: DataFrame, features: tuple[str, ...], month: str = "month") -> DataFrame:
    """Each month after the first against all earlier months together, per text feature.

    ``drift`` is half the sum of the absolute differences between the values' shares of the
    two periods: 0 for equal shares, 1 for no common value. ``top_value`` gained most, by
    ``top_rise``; ties go to the first in code-point order. A null is a value of its own, the last
    in order. Rows are counted per month and value first, so the windows see the counts only.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    counts = rows.select(F.col(month).alias("month"), values.alias("v")).groupBy("month", "v.feature", "v.value").agg(F.count("*").alias("n"))
    sizes = rows.groupBy(F.col(month).alias("month")).agg(F.count("*").alias("rows"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    sizes = sizes.withColumn("earlier_rows", F.sum("rows").over(earlier)).where("earlier_rows is not null")

    # A value counts in every later month too, where it may be missing.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    known = counts.groupBy("feature", "value").agg(by_month.alias("n"), F.min("month").alias("since"))
    months = F.broadcast(sizes)
    met = known.join(months, F.col("month") >= F.col("since"))
    now = F.coalesce(F.try_element_at("n", F.col("month")), F.lit(0))
    before = F.aggregate(F.map_entries("n"), F.lit(0).cast("long"), lambda sum_, e: sum_ + F.when(e["key"] < F.col("month"), e["value"]).otherwise(0))

    # Differences of shares over their common denominator are whole numbers, so ties are exact.
    whole = "decimal(19,0)"
    rise = (now.cast(whole) * F.col("earlier_rows").cast(whole) - before.cast(whole) * F.col("rows").cast(whole)).cast("decimal(38,0)")
    moved = met.select("month", "feature", "value", "rows", "earlier_rows", rise.alias("rise"))
    order = F.struct((-F.col("rise")).alias("fall"), F.col("value").isNull().alias("missing"), "value")
    summed = moved.groupBy("month", "feature", "rows", "earlier_rows").agg(
        F.sum(F.abs("rise")).cast("double").alias("distance"), F.min_by("value", order).alias("top_value"), F.max("rise").cast("double").alias("top")
    )
    pairs = F.col("rows").cast("double") * F.col("earlier_rows")
    return summed.select("month", "feature", "rows", "earlier_rows", (F.col("distance") / (2 * pairs)).alias("drift"), "top_value", (F.col("top") / pairs).alias("top_rise"))
