"""Duration and severity labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast import config

CLASS_CODES = {"Quick": 0, "Moderate": 1, "Prolonged": 2}


def duration_class(minutes: Column) -> Column:
    """Quick for (0, 60], Moderate for (60, 240], Prolonged above; null for null or 0.0.

    Written as ``<=`` tests because a bucketizer would put 60.0 in the upper bin.
    """
    return (
        F.when(minutes > config.MODERATE_MAX_MIN, F.lit("Prolonged"))
        .when(minutes > config.QUICK_MAX_MIN, F.lit("Moderate"))
        .when(minutes > 0, F.lit("Quick"))
    )


def class_code(label: Column) -> Column:
    """Quick 0, Moderate 1, Prolonged 2; null otherwise."""
    out = F.lit(None).cast("int")
    for name, code in reversed(list(CLASS_CODES.items())):
        out = F.when(label == name, F.lit(code)).otherwise(out)
    return out


def label_columns(minutes: Column, priority: Column) -> dict[str, Column]:
    band = duration_class(minutes)
    severity = priority.eqNullSafe("High").cast("int")
    return {
        "res_time_binary": F.when(minutes.isNotNull(), (minutes > config.QUICK_MAX_MIN).cast("int")),
        "res_time_band": band,
        "res_time_band_code": class_code(band),
        "severity": severity,
        "severity_label": F.when(severity == 1, "High").otherwise("Low"),
    }


def with_duration_labels(df: DataFrame, minutes_col: str = "resolution_time_minutes", priority_col: str = "priority") -> DataFrame:
    """Add ``res_time_binary``, ``res_time_band``, ``res_time_band_code``, ``severity``
    and ``severity_label``. ``severity`` copies the high-priority flag."""
    return df.withColumns(label_columns(F.col(minutes_col), F.col(priority_col)))


def labelled_rows(df: DataFrame, minutes_col: str = "resolution_time_minutes") -> DataFrame:
    """Rows that have a duration class, with it in ``resolution_class``."""
    return df.withColumn("resolution_class", duration_class(F.col(minutes_col))).where(
        F.col("resolution_class").isNotNull()
    )
