"""Request validation, the seeded split, weights and metrics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.operators import sampling
from roadcast.sources.requests import parse_requests

T0 = dt.datetime(2024, 1, 1)


def test_request_validation(spark):
    # Bodies made up for the test, including broken ones.
    bodies = [
        (1, '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": 17, "day_of_week": "Sunday", "latitude": 1.5}'),
        (2, '{"cause": "accident", "corridor": "A"'),
        (3, '{"cause": "accident", "vehicle_type": "taxi", "hour": 1, "day_of_week": "Monday"}'),
        (4, '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": "noon", "day_of_week": "Monday"}'),
        (5, '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": "7", "day_of_week": "sunday"}'),
        (6, '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": 25.0, "day_of_week": "Friday", "latitude": "1"}'),
        (7, '{"cause": 5, "corridor": "A", "vehicle_type": "taxi", "hour": 1, "day_of_week": "Friday"}'),
        (8, '[1, 2]'),
        (9, '{"cause": "accident", "corridor": null, "vehicle_type": "taxi", "hour": 1, "day_of_week": "Friday"}'),
        (10, '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": 1.5, "day_of_week": "Friday"}'),
    ]
    df = spark.createDataFrame([(i, T0, b) for i, b in bodies], "request_id long, received_at timestamp, body string")
    out = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert out[1]["valid"] and out[1]["day_index"] == 6 and out[1]["hour"] == 17 and out[1]["latitude"] == 1.5
    assert out[2]["reason"] == "malformed_json" and out[2]["cause"] is None
    assert out[3]["reason"] == "missing_corridor"
    assert out[4]["reason"] == "bad_hour"
    assert out[5]["valid"] and out[5]["hour"] == 7 and out[5]["day_index"] == 0
    assert out[6]["valid"] and out[6]["hour"] == 25 and out[6]["latitude"] is None
    assert out[7]["reason"] == "bad_cause"
    assert out[8]["reason"] == "malformed_json"
    assert out[9]["reason"] == "missing_corridor"
    assert out[10]["reason"] == "bad_hour"


def test_odd_bodies(spark):
    """Text after the object, repeated keys and a line end in the hour. The bodies are made up for the test."""
    good = '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": 17, "day_of_week": "Sunday"}'
    bodies = {
        good: None, f" {good} ": None, good + "]": "malformed_json", good + "] x": "malformed_json", good + "],[": "malformed_json",
        good + "," + good: "malformed_json", good + ',"x"': "malformed_json", good + "}": "malformed_json", "": "malformed_json",
        good[:-1] + ', "note": 1, "note": 2}': None, good.replace("17", '"17\\n"'): "bad_hour", good.replace("17", '"+17"'): None,
    }
    rows = [(i, T0, body) for i, body in enumerate(bodies)]
    parsed = parse_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string"))
    assert [r["reason"] for r in sorted(parsed.collect())] == list(bodies.values())
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1


def test_valid_requests_are_parsed_once(spark):
    """Bodies made up for the test, one of them null."""
    good = '{"cause": "accident", "corridor": "A", "vehicle_type": "taxi", "hour": 17, "day_of_week": "Sunday"}'
    rows = [(1, T0, good), (2, T0, "{"), (3, T0, None)]
    parsed = parse_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string"))
    valid = parsed.where("valid")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1
    assert [r["request_id"] for r in valid.collect()] == [1]
    assert sorted(r["request_id"] for r in parsed.where("not valid").collect()) == [2, 3]


def test_retries_keep_earliest(spark):
    body = '{"cause": "%s", "corridor": "A", "vehicle_type": "taxi", "hour": 1, "day_of_week": "Friday"}'
    rows = [(1, T0 + dt.timedelta(days=2), body % "late"), (1, T0, body % "early"), (1, T0, body % "zearly")]
    out = parse_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")).collect()
    assert len(out) == 1 and out[0]["cause"] == "early"


def _split_counts(spark, sizes, partitions):
    rows = [(f"{c}-{i}", c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, cls string").repartition(partitions)
    groups = sampling.with_split_counts(sampling.ordered_groups(df, ["cls"], ["id"]))
    return {r["cls"]: (r["t"], r["n"]) for r in groups.groupBy("cls").agg(F.sum("_test").alias("t"), F.sum("_n").alias("n")).collect()}, groups


def test_stratified_split_sizes_and_determinism(spark):
    sizes = {"Quick": 1469, "Moderate": 835, "Prolonged": 284}
    counts, g1 = _split_counts(spark, sizes, 3)
    assert {c: t for c, (t, _) in counts.items()} == {"Quick": 294, "Moderate": 167, "Prolonged": 57}
    _, g2 = _split_counts(spark, sizes, 7)
    test1 = {r["id"] for r in g1.where("_test > 0").collect()}
    test2 = {r["id"] for r in g2.where("_test > 0").collect()}
    assert test1 == test2


def test_split_of_copies_is_exact(spark):
    rows = [("hot", "Quick")] * 50 + [(f"q{i}", "Quick") for i in range(50)]
    df = spark.createDataFrame(rows, "id string, cls string")
    groups = sampling.with_split_counts(sampling.ordered_groups(df, ["cls"], ["id"]))
    agg = groups.agg(F.sum("_test"), F.sum("_train")).first()
    assert (agg[0], agg[1]) == (20, 80)
    parts = groups.select("id", F.col("_test").alias("_c"))
    assert sampling.expand_counts(parts, "_c", fanout=4).count() == 20


def test_fold_counts_deal_round_robin(spark):
    df = spark.createDataFrame([(s, n) for s, n in [(0, 7), (7, 3), (10, 13)]], "s long, n long")
    out = df.select(sampling.fold_counts(F.col("s"), F.col("n"), 5).alias("f")).collect()
    totals = [sum(r["f"][k] for r in out) for k in range(5)]
    assert totals == [5, 5, 5, 4, 4]
    assert [sum(r["f"]) for r in out] == [7, 3, 13]
