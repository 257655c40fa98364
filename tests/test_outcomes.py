"""Forecasts of outcomes: splits, what a model may know, and hand-computed drift and rankings."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from roadcast.operators.drift import monthly_drift
from roadcast.plans import outcome_jobs
from roadcast.session import fresh_dir

ROUNDS = 4  # enough to tell a trained model from none


def test_monthly_drift_by_hand(spark):
    first, second, third = (datetime.date(2024, m, 1) for m in (1, 2, 3))
    rows = [(first, "a"), (first, "b"), (second, "a"), (second, "b"), (third, None), (third, "c")]
    table = spark.createDataFrame(rows, "month date, cause string")
    found = {r.month: r for r in monthly_drift(table, ("cause",)).collect()}
    assert sorted(found) == [second, third]
    assert (found[second].drift, found[second].top_value, found[second].top_rise) == (0.0, "a", 0.0)
    # A tie between "c" and null goes to the text.
    assert (found[third].drift, found[third].top_value, found[third].top_rise) == (1.0, "c", 0.5)
    assert (found[third].rows, found[third].earlier_rows) == (2, 4)
    assert monthly_drift(table.limit(0), ("cause",)).count() == 0


def test_ranking_quality_by_hand(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.4), (0, 0.1)], "label int, p double")
    found = outcome_jobs.ranking_quality(scored, "label", "p")
    assert found["average_precision"] == pytest.approx((1 + 2 / 3) / 2)
    assert (found["recall"], found["closure_share"]) == (0.5, 0.5)


def test_split_takes_a_fifth_in_any_order(spark):
    rows = spark.range(503).select(F.concat(F.lit("i"), "id").alias("id"), (F.col("id") % 3 == 0).cast("int").alias("kind"))
    split = outcome_jobs.split_ids(rows, "kind")
    tests = {r.kind: r.n for r in split.where("split = 'test'").join(rows, "id").groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert tests == {1: round(168 * 0.2), 0: round(335 * 0.2)}
    again = outcome_jobs.split_ids(rows.orderBy(F.desc("id")).repartition(7), "kind")
    assert split.exceptAll(again).count() == 0


def test_clearance_forecast_covers_every_incident(spark, sf_small):
    found = outcome_jobs.clearance_minutes_forecast(spark, sf_small, ROUNDS).cache()
    merged = outcome_jobs.merge_incident_updates(spark, sf_small)
    assert found.count() == merged.count() == found.select("id").distinct().count()
    assert found.where("predicted_minutes is null or predicted_minutes <= 0").count() == 0
    known = found.where("actual_minutes > 0")
    assert known.where("split is null").count() == 0 == found.where("split is not null").count() - known.count()
    assert found.where("split = 'test'").count() == round(0.2 * known.count())


def test_factors_cover_nine_in_ten(spark):
    rows = [("a", float(i), 10.0) for i in range(1, 131)] + [("b", 3.0 * i, 7.0) for i in range(1, 20)] + [(None, 900.0, 1.0)]
    table = spark.createDataFrame(rows, "event_cause string, actual_minutes double, predicted_minutes double")
    found = {r.key: r.factor for r in outcome_jobs.calibrated_factors(table).collect()}
    ratios = sorted(actual / predicted for _, actual, predicted in rows)
    assert found == {"=a": 11.7, "*": pytest.approx(ratios[134])}  # the 117th of 130 and the 135th of 150
    assert sum(actual <= predicted * found["*"] for _, actual, predicted in rows) == 135
    assert outcome_jobs.calibrated_factors(table.limit(0)).count() == 0


def test_limits_hold_for_most_incidents(spark, sf_small):
    found = outcome_jobs.clearance_limits(spark, sf_small, ROUNDS).toPandas()
    known = found[found.actual_minutes > 0]
    sizes = known.split.value_counts()
    assert sizes["test"] == sizes["calibrate"] == round(0.2 * len(known)) and sizes.sum() == len(known)
    assert found.id.is_unique and found.split.notna().sum() == len(known)
    assert (found.limit_minutes > 0).all() and (found.predicted_minutes > 0).all()
    calibrated = known[known.split == "calibrate"]
    assert (calibrated.actual_minutes <= calibrated.limit_minutes).mean() >= 0.88


def test_closure_forecast_gives_probabilities(spark, sf_small):
    found = outcome_jobs.road_closure_forecast(spark, sf_small, ROUNDS).cache()
    assert found.where("closure_probability between 0 and 1").count() == found.count() > 0
    mean = {r.needs_closure: r.p for r in found.groupBy("needs_closure").agg(F.avg("closure_probability").alias("p")).collect()}
    assert mean[1] > mean[0]


def test_backtest_ignores_later_months(spark, sf_small):
    """Changing what happens from March on must not change the results up to February."""
    rows = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    later = F.col("start_datetime") >= "2024-03"
    changed = rows.withColumn("event_cause", F.when(later, "changed").otherwise(F.col("event_cause")))
    folder = fresh_dir(spark, "test")
    changed.write.parquet(f"{folder}/incidents.parquet")
    before, after = (
        {r.month: r for r in outcome_jobs.monthly_backtest(spark, source, ROUNDS).collect()} for source in (sf_small, folder)
    )
    months = [m for m in before if m < datetime.date(2024, 3, 1)]
    assert months and all(before[m] == after[m] for m in months)
    assert all(0 <= value <= 1 for r in before.values() for value in (r.accuracy, r.f1, r.baseline_f1))


def test_retraining_promotes_one_model(spark, sf_small):
    rows = outcome_jobs.retrain_on_updates(spark, sf_small, ROUNDS).collect()
    champion, challenger = sorted(rows, key=lambda r: r.model != "champion")
    assert champion.test_rows == challenger.test_rows > 0
    assert challenger.promoted == (challenger.f1 > champion.f1) != champion.promoted


def test_open_incidents_only(spark, sf_small):
    found = outcome_jobs.forecast_open_incidents(spark, sf_small)
    merged = outcome_jobs.merge_incident_updates(spark, sf_small)
    still_open = outcome_jobs.typed_incidents(merged).where("status = 'active' and closed_datetime is null")
    assert found.select("id").exceptAll(still_open.select("id")).count() == 0 and found.count() == still_open.count() > 0
    assert found.where("predicted_class is null or junction is null and junction_frequency != 0").count() == 0
