"""Incidents that start close to an earlier one, in place and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions import minutes_between
from roadcast.functions.times import MICROS_PER_HOUR

EARTH_RADIUS_M = 6_371_000.0
NEAR_M = 1000.0
#: Height of a band of latitude in degrees: no point within ``NEAR_M`` is further than one band away.
BAND = math.degrees(NEAR_M / EARTH_RADIUS_M) * (1 + 1e-9)


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    rise, turn = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lng2 - lng1) / 2)
    half = rise * rise + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * turn * turn
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cells_around(band: Column) -> Column:
    """Number of cells a band is cut into: each at least as wide as ``NEAR_M`` reaches in the band or
    next to it. There are fewer towards the poles, and one at them."""
    furthest = F.least(F.greatest(F.abs((band - 1) * BAND - 90), F.abs((band + 2) * BAND - 90)), F.lit(90.0))
    reach = math.sin(NEAR_M / EARTH_RADIUS_M / 2) * (1 + 1e-9) / F.greatest(F.cos(F.radians(furthest)), F.lit(1e-12))
    return F.greatest(F.floor(math.pi / F.asin(F.least(F.lit(1.0), reach))), F.lit(1))


def _cell(band: Column, lng: Column) -> Column:
    return F.floor((lng + 180) / 360 * _cells_around(band))


def _cells_near(lat: Column, lng: Column) -> Column:
    """The up to nine cells that hold all points within ``NEAR_M``."""
    own = F.floor((lat + 90) / BAND)

    def across(band: Column) -> Column:
        cells = F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda step: F.pmod(_cell(band, lng) + step, _cells_around(band)))
        return F.transform(F.array_distinct(cells), lambda cell: F.struct(band.alias("band"), cell.alias("cell")))

    return F.flatten(F.transform(F.array(own - 1, own, own + 1), across))


def follow_on_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents that start within an hour after another one and at most 1,000 m from it: how many they
    follow, and the one of them that started last, with the minutes and metres between.

    ``incidents`` are typed rows, one per incident. Each is looked up in its own cell of a grid of
    place and hour only; the earlier ones are entered in all cells they can reach. Earlier incidents of
    one point and instant are entered once, with their number. These entries are up to 18 times as many
    rows as Spark expects, so they are merged with the others and never broadcast.
    """
    placed = incidents.where("start_datetime is not null and latitude between -90 and 90 and longitude between -180 and 180")
    placed = placed.select("id", "event_cause", "start_datetime", "latitude", "longitude")
    hour = F.floor(F.unix_micros("start_datetime") / MICROS_PER_HOUR)

    first = F.min(F.struct(F.col("id").alias("lead_id"), F.col("event_cause").alias("lead_cause"))).alias("lead")
    earlier = placed.groupBy(F.col("start_datetime").alias("lead_start"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")).agg(F.count("*").alias("n"), first)
    lead_hour = F.floor(F.unix_micros("lead_start") / MICROS_PER_HOUR)
    earlier = earlier.withColumn("place", F.explode(_cells_near(F.col("lat"), F.col("lng"))))
    earlier = earlier.withColumn("hour", F.explode(F.array(lead_hour, lead_hour + 1))).select("*", "place.*").drop("place")

    band = F.floor((F.col("latitude") + 90) / BAND)
    later = placed.withColumns({"band": band, "cell": F.pmod(_cell(band, F.col("longitude")), _cells_around(band)), "hour": hour})
    after = minutes_between(F.col("lead_start"), F.col("start_datetime"))
    pairs = later.join(earlier.hint("merge"), ["band", "cell", "hour"]).where((after > 0) & (after <= 60))
    pairs = pairs.withColumn("distance_m", distance_m(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude"))).where(F.col("distance_m") <= NEAR_M)
    lead = F.min(F.struct(after.alias("minutes_after"), "distance_m", "lead.lead_id", "lead.lead_cause")).alias("l")
    found = pairs.groupBy("id", "event_cause").agg(F.sum("n").alias("earlier_incidents"), lead)
    return found.select("id", "event_cause", "earlier_incidents", "l.lead_id", "l.lead_cause", "l.minutes_after", "l.distance_m")
