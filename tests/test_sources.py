"""Readers: the CSV export reads back to the same typed table as the Parquet one."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import normalized
from roadcast.plans import inputs
from roadcast.session import fresh_dir, read_table, table_path
from roadcast.sources.incidents import RAW_SCHEMA, read_incidents_csv, time_parse_failures, typed_incidents


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_csv_export_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    raw = spark.read.parquet(os.path.join(folder, "incidents.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="roadcast-csv-"), "export")
    writer = raw.write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_incidents_csv(spark, out, multiline=True)
    assert back.schema == RAW_SCHEMA
    assert _rows(typed_incidents(back)) == _rows(typed_incidents(raw))


def test_parse_failure_report(spark):
    rows = [("a", "2024-01-01 10:00:00", "NA"), ("b", "01-01-2024 10:00", None), ("c", "junk", "2024-13-01 00:00:00")]
    raw = spark.createDataFrame(rows, "id string, start_datetime string, closed_datetime string")
    report = {r["column"]: (r["present"], r["unparseable"]) for r in time_parse_failures(raw).collect()}
    assert report["start_datetime"] == (3, 2)
    assert report["closed_datetime"] == (1, 1)
    assert report["end_datetime"] == (0, 0)


def test_stage_table_round_trip(spark, sf_small):
    from roadcast.plans.feature_jobs import feature_table
    from roadcast.sources.incidents import read_stage_table, write_table

    table = feature_table(spark, sf_small)
    root = tempfile.mkdtemp(prefix="roadcast-stage-")
    for fmt in ("parquet", "csv"):
        path = os.path.join(root, fmt)
        write_table(table, path, fmt=fmt)
        back = read_stage_table(spark, path, table.schema, fmt=fmt)
        assert back.columns == table.columns
        assert _rows(back) == _rows(table)


def test_one_large_block_is_parsed_by_all_tasks(spark, sf_small):
    data = fresh_dir(spark, "test")
    read_table(spark, sf_small, "incidents").coalesce(1).write.parquet(table_path(data, "incidents"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        dealt = inputs.dealt_incidents(spark, data)
        assert dealt.select(F.spark_partition_id()).distinct().count() > 1
        assert _rows(dealt) == _rows(inputs.incidents(spark, data))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
