"""Hand-computed cases at the edges: rounding ties, equal values, odd JSON, times and CSV fields."""

from __future__ import annotations

import datetime
import inspect
import os

from pyspark.sql import functions as F

from roadcast.functions import parse_time, share
from roadcast.operators import quantiles
from roadcast.plans import feature_jobs
from roadcast.plans.staffing_jobs import resource_peaks
from roadcast.session import fresh_dir
from roadcast.sources.incidents import conform_raw, write_table
from roadcast.sources.requests import parse_bodies
from roadcast.streaming import jobs


def test_shares_halfway_between_two_results(spark):
    rows = [(23, 80, 28.8), (1, 8, 12.5), (1, 16, 6.2), (3, 16, 18.8), (0, 5, 0.0)]
    got = spark.createDataFrame(rows, "part long, whole long, wanted double").withColumn("got", share(F.col("part"), F.col("whole"), 1, percent=True))
    assert [r.got for r in got.collect()] == [r[2] for r in rows]


def test_times_with_long_fractions(spark):
    text = "2024-01-02 03:04:05.1234567891+00:00"
    parsed = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(parse_time(F.col("t")))).first()[0]
    assert parsed == int(datetime.datetime(2024, 1, 2, 3, 4, 5, 123456, datetime.timezone.utc).timestamp() * 1_000_000 + 0.5)


def test_request_bodies_hold_one_object(spark):
    good = '{"cause":"a","corridor":"b","vehicle_type":"c","hour":5,"day_of_week":"Monday"}'
    bodies = [good, f" {good} ", good + " xyz", good + good, f"{good},{good}", "", "[]", f"[{good}]", good[:-1]]
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string")
    found = {r.request_id: r.reason for r in parse_bodies(rows).collect()}
    assert [found[i] for i in range(len(bodies))] == [None, None] + ["malformed_json"] * 7


def test_quartiles_rank_distinct_values_only(spark):
    values = spark.range(10_000).select(F.lit("k").alias("key"), F.when(F.col("id") < 9_900, 7.0).otherwise(F.col("id") * 1.0).alias("value"))
    found = {r.p: r.q for r in quantiles.exact_quantiles(values, [0.25, 0.5, 0.75, 0.995], accuracy=100).collect()}
    assert [found[p] for p in (0.25, 0.5, 0.75)] == [7.0] * 3 and abs(found[0.995] - 9949.005) < 1e-6
    assert quantiles.ranked_values(values, [0.5], accuracy=100).count() <= 102


def test_csv_export_gives_the_same_typed_table(spark, sf_small):
    raw = conform_raw(spark.read.parquet(os.path.join(sf_small, "incidents.parquet")))
    text = ' two\nlines, a "quote", a back\\slash and é '
    raw = raw.withColumn("description", F.when(F.crc32("id") % 3 == 0, F.lit(text)).otherwise(F.col("description")))
    target = fresh_dir(spark, "test")
    write_table(raw, f"{target}/csv", fmt="csv")
    write_table(raw, f"{target}/parquet")
    for kind in ("csv", "parquet"):
        jobs.ingest(spark, f"{target}/{kind}", f"{target}/typed_{kind}", kind=kind)
    one, two = (spark.read.parquet(f"{target}/typed_{kind}/table") for kind in ("csv", "parquet"))
    assert one.count() == two.count() and one.exceptAll(two).count() == 0


def test_modelling_table_and_risk_lookup_are_written(spark, sf_small):
    target = fresh_dir(spark, "test")
    feature_jobs.write_modeling_tables(spark, sf_small, target)
    table, index = (spark.read.parquet(f"{target}/{name}") for name in ("table", "location_risk"))
    incidents = spark.read.parquet(os.path.join(sf_small, "incidents.parquet")).count()
    assert table.count() == incidents and "location_risk_band" in table.columns
    assert index.select("corridor").distinct().count() == index.count() > 0


def test_resource_peaks_by_hand(spark):
    rows = [
        ("A", "2024-01-01 10:00:00", "2024-01-01 12:00:00", "Moderate"),
        ("A", "2024-01-01 12:00:00", "2024-01-01 13:00:00", "Moderate"),  # begins as the first closes
        ("A", "2024-01-01 23:00:00", "2024-01-03 01:00:00", "Prolonged"),  # three dates
        ("A", "2024-01-02 05:00:00", "2024-01-03 00:00:00", "Quick"),  # closes at midnight
        (None, "2024-01-02 05:00:00", "2024-01-02 06:00:00", "Quick"),
    ]
    table = spark.createDataFrame(rows, "police_station string, s string, e string, resolution_class string").select(
        "police_station", F.to_timestamp("s").alias("start_datetime"), F.to_timestamp("e").alias("closed_datetime"), "resolution_class", F.lit("x").alias("event_cause")
    )
    found = {str(r.day): (r.incidents, r.peak_incidents) for r in resource_peaks(table).collect()}
    assert found == {"2024-01-01": (3, 1), "2024-01-02": (2, 2), "2024-01-03": (1, 1)}
