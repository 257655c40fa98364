"""All versions of every incident, collected from one export after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions import parse_time
from roadcast.sources.incidents import COLUMN_NAMES, numbered_export, typed_incidents, version_columns, version_order

COMPARED = tuple(name for name in COLUMN_NAMES if name != "modified_datetime")


def add_export(history: DataFrame | None, raw: DataFrame, number: int) -> DataFrame:
    """The history with the rows of an export: one row per incident and instant of change, in the raw
    schema, with the number of the export it came from.

    Late rows take their place in time. Of several rows for one instant the last in the order of
    ``newest_versions`` counts, so adding an export again changes nothing. All rows without a
    readable time share one version.
    """
    rows = numbered_export(raw, number)
    rows = rows if history is None else history.unionByName(rows)
    instant = parse_time(F.col("modified_datetime")).alias("instant")
    chosen = rows.groupBy("id", instant).agg(F.max(version_order()).alias("v"))
    return chosen.select(*version_columns(F.col("v")), "v.export")


def version_changes(history: DataFrame) -> DataFrame:
    """Each version's number, the time in which it held, its state, and the columns that it changed."""
    typed = typed_incidents(history)
    line = Window.partitionBy("id").orderBy(F.col("modified_datetime").asc_nulls_first())
    whole = typed.withColumn("row", F.struct(*COMPARED))
    whole = whole.withColumns({
        "before": F.lag("row").over(line), "version": F.row_number().over(line), "valid_to": F.lead("modified_datetime").over(line),
    })
    differs = [F.when(~F.col(f"row.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in COMPARED]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return whole.select(
        "id", "version", F.col("modified_datetime").alias("valid_from"), "valid_to", "status", "priority", "closed_datetime", "last_modified_by_id",
        changed.alias("changed"),
    )
