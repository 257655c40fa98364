"""Areas of any shape in which incidents cluster on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast import config
from roadcast.operators.components import connected_components
from roadcast.session import cut_lineage

#: Half of a cell's neighbours; the other half finds the cell from its own side.
FORWARD = ((0, 1), (1, -1), (1, 0), (1, 1))


def hotspot_areas(incidents: DataFrame, cell: float = 0.01, quantile: float = config.HOTSPOT_QUANTILE) -> DataFrame:
    """Groups of touching grid cells with many incidents each: the busiest cell, the number of cells and
    incidents, their mean point and their most frequent cause.

    ``incidents`` are typed rows. A cell is busy if it reaches the ``quantile`` of the counts of all cells
    with incidents. Everything after the first count works on one row per cell and cause.
    """
    lat_cell, lng_cell = (F.floor(F.col(name) / F.lit(cell)).cast("long") for name in ("latitude", "longitude"))
    located = incidents.where("latitude is not null and longitude is not null")
    counts = cut_lineage(
        located.groupBy(F.struct(lat_cell.alias("lat"), lng_cell.alias("lng")).alias("cell"), "event_cause").agg(
            F.count("*").alias("n"), F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lng_sum")
        )
    )
    cells = counts.groupBy("cell").agg(*[F.sum(name).alias(name) for name in ("n", "lat_sum", "lng_sum")])
    limit = cells.agg(F.percentile("n", F.lit(quantile)).alias("limit"))
    hot = cut_lineage(cells.crossJoin(F.broadcast(limit)).where("n >= limit").drop("limit"))

    steps = [F.struct((F.col("cell.lat") + up).alias("lat"), (F.col("cell.lng") + right).alias("lng")) for up, right in FORWARD]
    touching = hot.select(F.col("cell").alias("u"), F.explode(F.array(*steps)).alias("v")).join(hot.select(F.col("cell").alias("v")), "v")
    areas = connected_components(touching.select("u", "v")).withColumnRenamed("node", "cell")
    members = cut_lineage(hot.join(areas, "cell", "left").withColumn("area", F.coalesce("component", "cell")).drop("component"))

    causes = counts.where("event_cause is not null").join(members.select("cell", "area"), "cell").groupBy("area", "event_cause").agg(F.sum("n").alias("n"))
    top = causes.groupBy("area").agg(F.min(F.struct((-F.col("n")).alias("rank"), "event_cause")).alias("top"))
    sums = members.groupBy("area").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "cell")).alias("peak"), F.count("*").alias("cells"), F.sum("n").alias("incidents"),
        F.sum("lat_sum").alias("lat_sum"), F.sum("lng_sum").alias("lng_sum"),
    )
    return sums.join(top, "area", "left").select(
        F.col("peak.cell.lat").alias("peak_lat_cell"), F.col("peak.cell.lng").alias("peak_lng_cell"), "cells", "incidents",
        (F.col("lat_sum") / F.col("incidents")).alias("latitude"), (F.col("lng_sum") / F.col("incidents")).alias("longitude"),
        F.col("top.event_cause").alias("top_cause"),
    )
