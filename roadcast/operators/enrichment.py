"""Request enrichment from small lookup tables: display labels to data codes,
corridor map points and ordered diversion routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators.lookups import Lookup, join_lookup, materialize

ALIAS_FIELDS = ("cause", "vehicle_type", "corridor")


def alias_table(aliases: DataFrame) -> Lookup:
    """(field, label, code) with repeated (field, label) copies collapsed."""
    return materialize(aliases.groupBy("field", "label").agg(F.min("code").alias("code")))


def normalize_labels(df: DataFrame, aliases: Lookup, fields=ALIAS_FIELDS) -> DataFrame:
    """Replace each field's display label by its data code when the alias table
    has that exact label for that field; other values pass through unchanged.
    Each field is mapped once, never chained."""
    out = df
    for name in fields:
        side = aliases.df.where(F.col("field") == name).select(F.col("label").alias(name), F.col("code").alias("_code"))
        out = join_lookup(out, Lookup(side, aliases.rows), name)
        out = out.withColumn(name, F.coalesce(F.col("_code"), F.col(name))).drop("_code")
    return out


def geo_context(df: DataFrame, points: DataFrame | Lookup, corridor: str = "corridor", default=config.DEFAULT_POINT) -> DataFrame:
    """Add ``matched``, ``corridor_name``, ``lat`` and ``lng`` from the corridor's
    map point, or the default point when the corridor has none."""
    pts = points if isinstance(points, Lookup) else materialize(points)
    side = pts.df.select(
        F.col("corridor").alias(corridor), F.col("display_name").alias("_name"), F.col("lat").alias("_lat"),
        F.col("lng").alias("_lng"), F.lit(True).alias("_hit"),
    )
    out = join_lookup(df, Lookup(side, pts.rows), corridor)
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return out.withColumns(
        {
            "matched": matched,
            "corridor_name": F.when(matched, F.coalesce(F.col("_name"), F.col(corridor))).otherwise(F.col(corridor)),
            "lat": F.when(matched, F.col("_lat")).otherwise(F.lit(default[0])),
            "lng": F.when(matched, F.col("_lng")).otherwise(F.lit(default[1])),
        }
    ).drop("_name", "_lat", "_lng", "_hit")


def with_routes(df: DataFrame, diversions: DataFrame | Lookup, corridor: str = "corridor") -> DataFrame:
    """Add ``routes``: the corridor's ordered alternative routes (null when none)."""
    div = diversions if isinstance(diversions, Lookup) else materialize(diversions)
    side = div.df.select(F.col("corridor").alias(corridor), F.col("routes"))
    return join_lookup(df, Lookup(side, div.rows), corridor)


def explode_routes(df: DataFrame) -> DataFrame:
    """One row per route with its 1-based ``position``; one row with nulls when a
    corridor has no routes."""
    exploded = df.select("*", F.posexplode_outer("routes").alias("_pos", "route"))
    return exploded.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos", "routes")
