"""Bracketed exact quantiles equal Spark's interpolated percentile."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from roadcast.operators.quantiles import exact_quantiles
from roadcast.plans.feature_jobs import column_medians, feature_medians


def test_bracketed_quantiles_match_percentile(spark):
    rng = random.Random(5)
    rows = [("wide", float(rng.randint(0, 5000))) for _ in range(20000)]
    rows += [("ties", float(rng.choice([1, 2, 2, 3]))) for _ in range(3000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["key"], r["p"]): r["q"] for r in exact_quantiles(df, probs, accuracy=200).collect()}
    want = df.where(F.col("value").isNotNull()).groupBy("key").agg(F.percentile("value", F.array(*[F.lit(p) for p in probs])).alias("q"))
    for r in want.collect():
        for p, q in zip(probs, r["q"]):
            assert got[(r["key"], p)] == pytest.approx(q, abs=1e-9), (r["key"], p)
    assert not any(k == "nulls" for k, _ in got)


def test_column_medians(spark):
    table = spark.createDataFrame([(1.0, 4, None), (2.0, 1, None), (10.0, 3, None), (4.0, None, None)], "even double, odd int, none double")
    rows = column_medians(table, ("odd", "even", "none", "absent")).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("odd", 1, 3.0), ("even", 2, 3.0), ("none", 3, 0.0), ("absent", 4, 0.0)]


def test_feature_medians(spark, sf_small):
    found = {r.feature: r.median for r in feature_medians(spark, sf_small).collect()}
    assert len(found) == 31
    incidents = spark.read.parquet(f"{sf_small}/incidents.parquet")
    latitudes = sorted(r[0] for r in incidents.select("latitude").collect() if r[0] is not None and r[0] == r[0])
    assert found["latitude"] == statistics.median(latitudes)
    assert found["is_authenticated"] == 1.0
