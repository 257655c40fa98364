"""What was known about a corridor at a given moment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions.times import MICROS_PER_HOUR

MICROS_PER_MINUTE = 60_000_000
COUNTS = ("open_incidents", "open_high_priority", "started_last_hour")


def _moments(incidents: DataFrame) -> DataFrame:
    """Every moment at which a corridor's counts change, and by how much: an incident opens, closes,
    is no longer recent, or becomes the last one cleared."""
    start, closed = F.unix_micros("start_datetime"), F.unix_micros("closed_datetime")
    longest = start + int(config.MAX_DURATION_MIN) * MICROS_PER_MINUTE
    until = F.when(closed.isNotNull(), F.least(closed, longest)).when(F.col("status") == "active", longest).otherwise(start)
    opens = (until > start).cast("long")
    high = opens * F.col("priority").eqNullSafe("High").cast("long")
    none = F.lit(None).cast("long")

    def change(at: Column, incident: Column | int, important: Column | int, recent: int, cleared: Column = none) -> Column:
        values = [F.lit(v).cast("long") if isinstance(v, int) else v for v in (incident, important, recent)]
        return F.struct(at.alias("at"), *[v.alias(name) for v, name in zip(values, COUNTS)], cleared.alias("cleared"))

    changes = F.array(
        change(start, opens, high, 1),
        change(F.greatest(until, start), -opens, -high, 0),
        change(start + 60 * MICROS_PER_MINUTE + 1, 0, 0, -1),
        F.when(F.col("resolution_time_minutes").isNotNull(), change(closed, 0, 0, 0, closed)),
    )
    placed = incidents.where("corridor is not null and start_datetime is not null")
    moments = placed.select("corridor", F.explode(F.array_compact(changes)).alias("c")).select("corridor", "c.*")
    return moments.groupBy("corridor", "at").agg(*[F.sum(name).alias(name) for name in COUNTS], F.max("cleared").alias("cleared"))


def situation_at(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """``requests`` (``request_id``, ``received_at``, ``corridor``) with the incidents open on their
    corridor at ``received_at``, those of high priority, those started in the hour before, and the
    time of the last clearance. ``incidents`` are typed rows, one per incident, with
    ``resolution_time_minutes``. An incident without a closing time counts as open for up to three days
    if it is active.

    Requests take their place among the moments at which counts change, and running totals give their
    values. A corridor's time line is cut into hours, whose totals are added up first, so that no task
    orders all of a busy corridor.
    """
    asked = requests.select("corridor", F.unix_micros("received_at").alias("at"), "request_id", "received_at")
    line = _moments(incidents).unionByName(asked, allowMissingColumns=True)
    line = line.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))

    totals = line.groupBy("corridor", "hour").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS], F.max("cleared").alias("cleared"))
    earlier = Window.partitionBy("corridor").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col("corridor").alias("of"), F.col("hour").alias("from"),
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in COUNTS],
        F.max("cleared").over(earlier).alias("cleared_before"),
    )
    upto = Window.partitionBy("corridor", "hour").orderBy("at", F.col("request_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = [F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in COUNTS]
    inside = line.select("corridor", "hour", "request_id", "received_at", *running, F.max("cleared").over(upto).alias("cleared"))
    placed = inside.where("request_id is not null").join(before, F.col("corridor").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("from")))
    return placed.select(
        "request_id", "received_at", "corridor", *[(F.col(name) + F.col(f"{name}_before")).alias(name) for name in COUNTS],
        F.timestamp_micros(F.coalesce("cleared", "cleared_before")).alias("last_cleared_at"),
    )
