"""Location risk index: per-location components, min-max scaled and weighted
into a 0-100 score, banded at the quartiles of the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import round_half_even
from roadcast.operators.lookups import Lookup, join_lookup, materialize

COMPONENTS = {
    "frequency": "frequency",
    "duration": "avg_resolution",
    "priority": "pct_high_priority",
    "closure": "pct_road_closure",
}


def location_components(
    df: DataFrame,
    level: str = "corridor",
    excluded=config.RISK_EXCLUDED,
    min_incidents: int = config.RISK_MIN_INCIDENTS,
) -> DataFrame:
    """Per non-missing, non-excluded location with at least ``min_incidents`` rows:
    frequency, mean valid clearance (0 when none), high-priority and closure shares.

    Expects ``resolution_time_minutes``, ``priority`` and ``requires_road_closure``.
    The filter on excluded names runs before the aggregation, and partial
    aggregation collapses hot locations before the shuffle.
    """
    tenths = F.rint(F.col("resolution_time_minutes") * 10).cast("long")
    base = df.where(F.col(level).isNotNull())
    if excluded:
        base = base.where(~F.col(level).isin(list(excluded)))
    agg = base.groupBy(level).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum(tenths).alias("_tenths"),
        F.count(tenths).alias("_valid"),
        F.count_if(F.col("priority").eqNullSafe("High")).alias("_high"),
        F.count_if(F.col("requires_road_closure").eqNullSafe(True)).alias("_closed"),
    )
    return agg.where(F.col("frequency") >= min_incidents).select(
        level,
        "frequency",
        F.coalesce(F.col("_tenths") / (F.col("_valid") * 10.0), F.lit(0.0)).alias("avg_resolution"),
        (F.col("_high") / F.col("frequency")).alias("pct_high_priority"),
        (F.col("_closed") / F.col("frequency")).alias("pct_road_closure"),
    )


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row summary to every row of ``df``."""
    return df.join(F.broadcast(one_row), how="inner")


def risk_scores(components: DataFrame, level: str = "corridor", weights=None, bands=config.RISK_BANDS) -> DataFrame:
    """Score and band each location.

    Every component is min-max scaled over the locations (a constant component
    scales to 0); the score is 100 x the weighted sum, 1 dp halves even. Bands cut
    the rounded scores at their interpolated quartiles, right-closed, first match
    wins, so tied quartiles never fail.

    Minimum, maximum and quartiles come from one global aggregate; scores lie in
    [0, 100] at 1 dp, so the exact percentile holds at most 1,001 distinct values.
    """
    weights = weights or config.RISK_WEIGHTS
    stats = components.agg(
        *[F.min(c).alias(f"_min_{c}") for c in COMPONENTS.values()],
        *[F.max(c).alias(f"_max_{c}") for c in COMPONENTS.values()],
    )
    scaled = with_one_row(components, stats)
    total = F.lit(0.0)
    for key, c in COMPONENTS.items():
        span = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        norm = F.when(span > 0, (F.col(c) - F.col(f"_min_{c}")) / span).otherwise(F.lit(0.0))
        total = total + F.lit(weights[key]) * norm
    scored = scaled.withColumn("location_risk_score", round_half_even(total * 100.0, 1)).select(
        level, *COMPONENTS.values(), "location_risk_score"
    )
    quartiles = scored.agg(
        F.percentile("location_risk_score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")
    )
    score = F.col("location_risk_score")
    band = (
        F.when(score <= F.col("_q")[0], bands[0])
        .when(score <= F.col("_q")[1], bands[1])
        .when(score <= F.col("_q")[2], bands[2])
        .otherwise(bands[3])
    )
    return with_one_row(scored, quartiles).withColumn("location_risk_band", band).drop("_q")


def location_risk_index(df: DataFrame, level: str = "corridor", excluded=config.RISK_EXCLUDED, min_incidents: int = config.RISK_MIN_INCIDENTS) -> DataFrame:
    """Risk lookup: level, frequency, avg_resolution, pct_high_priority,
    pct_road_closure, location_risk_score, location_risk_band.

    The per-location components are persisted once (one row per location), so
    the scaling and quartile steps do not rescan the incidents."""
    components = materialize(location_components(df, level, excluded, min_incidents))
    return risk_scores(components.df, level)


def top_risk_locations(risk: DataFrame, level: str = "corridor", k: int = 8) -> DataFrame:
    """The ``k`` highest scores, ranked 1..k by score descending, ties by name."""
    top = risk.orderBy(F.col("location_risk_score").desc(), F.col(level).asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("location_risk_score").desc(), F.col(level).asc())
        ).cast("int"),
    )
    return ranked.select("rank", level, "frequency", "location_risk_score", "location_risk_band")


def attach_location_risk(df: DataFrame, risk: DataFrame | Lookup, level: str = "corridor") -> DataFrame:
    """Add the location's score and band; unmatched rows get band ``Unscored``."""
    side = risk if isinstance(risk, Lookup) else risk.select(level, "location_risk_score", "location_risk_band")
    if isinstance(side, Lookup):
        side = Lookup(side.df.select(level, "location_risk_score", "location_risk_band"), side.rows)
    out = join_lookup(df, side, level)
    return out.withColumn(
        "location_risk_band", F.coalesce(F.col("location_risk_band"), F.lit(config.UNSCORED_BAND))
    )
