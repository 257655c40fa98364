"""How many responders each police station needs at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions.times import MICROS_PER_DAY
from roadcast.operators import features as feat, labels, rules
from roadcast.session import read_table
from roadcast.sources.incidents import newest_versions, typed_incidents

HELD = ("officers", "barricades", "marshals", "tow_trucks")


def resource_peaks(incidents: DataFrame) -> DataFrame:
    """Most incidents and resources held at one moment, per station and UTC day.

    ``incidents`` are typed rows, one per incident, with ``resolution_class``. An incident holds
    its plan's resources from its start until just before its close. It is cut at midnight, and
    within a station's day everything that begins or ends at one moment is added up before the
    running totals are taken, so a window sees one row per moment of one day.
    """
    planned = rules.response_plan(incidents.where("police_station is not null"), "resolution_class", "event_cause")
    start, end = F.unix_micros("start_datetime"), F.unix_micros("closed_datetime")
    days = F.sequence(F.floor(start / MICROS_PER_DAY), F.floor((end - 1) / MICROS_PER_DAY))
    parts = planned.select("police_station", *HELD, start.alias("start"), end.alias("end"), F.explode(days).alias("day"))
    first, last = F.greatest("start", F.col("day") * MICROS_PER_DAY), F.least("end", (F.col("day") + 1) * MICROS_PER_DAY)
    turns = F.explode(F.array(F.struct(first.alias("at"), F.lit(1).alias("sign")), F.struct(last.alias("at"), F.lit(-1).alias("sign"))))
    moments = parts.select("police_station", "day", *HELD, turns.alias("t")).groupBy("police_station", "day", "t.at").agg(
        F.sum(F.when(F.col("t.sign") > 0, 1).otherwise(0)).alias("opened"),
        F.sum("t.sign").alias("incidents"),
        *[F.sum(F.col(name) * F.col("t.sign")).alias(name) for name in HELD],
    )
    upto = Window.partitionBy("police_station", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = moments.select("police_station", "day", "opened", *[F.sum(name).over(upto).alias(name) for name in ("incidents", *HELD)])
    return totals.groupBy("police_station", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.sum("opened").alias("incidents"), *[F.max(name).alias(f"peak_{name}") for name in ("incidents", *HELD)]
    )


def station_resource_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing peaks over the incident log with the later export merged in."""
    merged = newest_versions(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "incident_updates"))
    return resource_peaks(labels.labelled_rows(feat.with_durations(typed_incidents(merged))))
