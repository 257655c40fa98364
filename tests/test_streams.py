"""Streams equal their batch counterparts, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import normalized
from roadcast.operators import features as feat
from roadcast.sources.incidents import RAW_SCHEMA, conform_raw, typed_incidents
from roadcast.sources.requests import parse_requests
from roadcast.streaming import jobs


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _split_table(spark, source, folder, name, parts):
    """Write ``source`` as ``parts`` files of ``folder/<name>.parquet``; returns the part frames."""
    frames = source.randomSplit([1.0] * parts, seed=7)
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return frames


def test_stream_ingest_restart(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="roadcast-stream-")
    raw = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(os.path.join(folder, "incidents.parquet"))
    base = os.path.join(folder, "out")
    stream = lambda: conform_raw(jobs.table_stream(spark, folder, "incidents", RAW_SCHEMA))
    out = jobs.stream_ingest(spark, stream(), f"{base}/table", f"{base}/ckpt")
    assert out.count() == first.count()
    out = jobs.stream_ingest(spark, stream(), f"{base}/table", f"{base}/ckpt")
    assert out.count() == first.count()
    second.coalesce(1).write.mode("append").parquet(os.path.join(folder, "incidents.parquet"))
    out = jobs.stream_ingest(spark, stream(), f"{base}/table", f"{base}/ckpt")
    assert _rows(out) == _rows(typed_incidents(raw))


def test_stream_components_match_batch(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="roadcast-stream-")
    raw = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    _split_table(spark, raw, folder, "incidents", 3)
    base = os.path.join(folder, "out")
    stream = conform_raw(jobs.table_stream(spark, folder, "incidents", RAW_SCHEMA))
    live = jobs.stream_components(spark, stream, base)
    again = jobs.stream_components(spark, conform_raw(jobs.table_stream(spark, folder, "incidents", RAW_SCHEMA)), base)
    rows = feat.with_durations(typed_incidents(raw)).where(F.col("corridor").isNotNull())
    tenths = F.rint(F.col("resolution_time_minutes") * 10)
    batch = rows.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("frequency"), F.count(tenths).alias("valid_durations"),
        (F.sum(tenths) / (F.count(tenths) * 10.0)).alias("avg_resolution"),
        (F.count_if(F.col("priority").eqNullSafe("High")) / F.count(F.lit(1))).alias("pct_high_priority"),
        (F.count_if(F.col("requires_road_closure").eqNullSafe(True)) / F.count(F.lit(1))).alias("pct_road_closure"),
    )
    assert _rows(live) == _rows(batch)
    assert _rows(again) == _rows(batch)


def test_stream_parse_matches_batch_with_late_retries(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="roadcast-stream-")
    requests = spark.read.parquet(os.path.join(sf_small, "requests.parquet"))
    ordered = requests.orderBy(F.col("received_at").desc())
    _split_table(spark, ordered, folder, "requests", 3)
    base = os.path.join(folder, "out")
    out = jobs.stream_parse(spark, jobs.table_stream(spark, folder, "requests"), base)
    assert _rows(out) == _rows(parse_requests(requests))
    again = jobs.stream_parse(spark, jobs.table_stream(spark, folder, "requests"), base)
    assert _rows(again) == _rows(parse_requests(requests))


def test_stream_parse_combines_incrementally(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="roadcast-stream-")
    requests = spark.read.parquet(os.path.join(sf_small, "requests.parquet"))
    newer, older = requests.randomSplit([0.5, 0.5], seed=5)
    newer.coalesce(1).write.parquet(os.path.join(folder, "requests.parquet"))
    base = os.path.join(folder, "out")
    jobs.stream_parse(spark, jobs.table_stream(spark, folder, "requests"), base)
    older.coalesce(1).write.mode("append").parquet(os.path.join(folder, "requests.parquet"))
    out = jobs.stream_parse(spark, jobs.table_stream(spark, folder, "requests"), base)
    assert _rows(out) == _rows(parse_requests(requests))
    again = jobs.stream_parse(spark, jobs.table_stream(spark, folder, "requests"), base)
    assert _rows(again) == _rows(parse_requests(requests))
