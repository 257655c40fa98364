"""Loading the job inputs from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.session import read_table
from roadcast.sources.incidents import conform_raw, typed_incidents


def raw_incidents(spark: SparkSession, data_dir: str, table: str = "incidents") -> DataFrame:
    return conform_raw(read_table(spark, data_dir, table))


def incidents(spark: SparkSession, data_dir: str, table: str = "incidents") -> DataFrame:
    """The typed incident table (missing tokens nulled, times parsed)."""
    return typed_incidents(read_table(spark, data_dir, table))


def dealt_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed incident table, its rows dealt to all tasks before they are parsed. Only one task
    can read a block of a Parquet file, and exports often have few large blocks."""
    raw = read_table(spark, data_dir, "incidents")
    return typed_incidents(raw.repartition(F.monotonically_increasing_id()))
