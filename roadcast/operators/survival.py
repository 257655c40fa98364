"""How long incidents stay open, counting those whose end isn't known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast import config
from roadcast.functions import minutes_between, round_half_even


def clearance_curves(incidents: DataFrame) -> DataFrame:
    """Share of incidents still open after each minute at which one closes, per cause.

    ``incidents`` are typed rows, one per incident, with ``resolution_time_minutes``. Leaving out
    the incidents that are still open would make clearance look faster than it is. They are cut
    off instead: each counts as open up to its last change, and then neither as open nor as closed
    (the Kaplan-Meier estimate). Incidents that ended at an unknown time are left out.

    Rows are first counted per cause and tenth of a minute, up to the longest usable duration, so
    the windows see a bounded number of rows per cause however many incidents it has.
    """
    known_open = minutes_between(F.col("start_datetime"), F.col("modified_datetime"))
    still_open = (F.col("status") == "active") & F.col("closed_datetime").isNull() & (known_open > 0)
    cut_off = F.least(round_half_even(known_open, 1), F.lit(config.MAX_DURATION_MIN))
    closes = F.col("resolution_time_minutes").isNotNull()
    minutes = F.when(closes, F.col("resolution_time_minutes")).when(still_open, cut_off)
    timed = incidents.select("event_cause", minutes.alias("minutes"), closes.alias("closes")).where("event_cause is not null and minutes is not null")
    counts = timed.groupBy("event_cause", "minutes").agg(F.count("*").alias("n"), F.count_if("closes").alias("closed"))
    by_cause = Window.partitionBy("event_cause")
    from_here = by_cause.orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, 0)
    up_to_here = by_cause.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("n").over(from_here)).where("closed > 0")
    share = F.product((F.col("at_risk") - F.col("closed")) / F.col("at_risk")).over(up_to_here)
    return steps.select("event_cause", "minutes", "at_risk", "closed", share.alias("share_open"))
