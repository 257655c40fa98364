"""Training, selection, save and reload of the duration-class model."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from roadcast.operators import training
from roadcast.plans import model_jobs, response_jobs
from roadcast.plans.inputs import incidents
from roadcast.session import fresh_dir, read_table, table_path


def test_split_job_counts(spark, sf_small):
    split = model_jobs.stratified_split(spark, sf_small)
    labelled = model_jobs.labelled_incidents(spark, sf_small)
    per_class = {r["resolution_class"]: r["count"] for r in labelled.groupBy("resolution_class").count().collect()}
    tests = {r["resolution_class"]: r["count"] for r in split.where(F.col("split") == "test").groupBy("resolution_class").count().collect()}
    assert split.count() == labelled.count()
    for cls, n in per_class.items():
        assert tests.get(cls, 0) == round(0.2 * n)
    weights = model_jobs.balanced_weights(spark, sf_small).agg(F.sum("weight")).first()[0]
    assert abs(weights - labelled.count()) < 1e-6


def test_out_of_fold_risk_excludes_own_fold(spark, sf_small):
    oof = model_jobs.out_of_fold_risk(spark, sf_small)
    assert oof.count() == incidents(spark, sf_small).count()
    sizes = [r["count"] for r in oof.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_large_fits_have_few_tasks():
    sizes = (1, 50_000, 170_000, 800_000, 6_400_000, 10_000_000)
    assert [training.task_count(rows) for rows in sizes] == [1, 1, 4, 16, 16, 25]
    assert [training.fits_at_once(rows) for rows in (1, 2_000_000, 10_000_000, 10**9)] == [24, 12, 2, 2]


def test_candidates_fitted_together_equal_single_fits(spark):
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("string").alias("stratum"), (F.col("id") % 3).alias("code"),
        (F.col("id") % 3 + F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("b"),
    )
    groups = training.split_groups(training.collapse_rows(rows, ["a", "b"], "code", "stratum")).persist()
    models, scores = training.fit_all(groups, ["a", "b"], 3, 1, ("gbt_slow", "gbt_deep"), folds=2)
    alone = training.fit_model(groups, ["a", "b"], 3, "gbt_deep", 1)
    assert models["gbt_deep"].importances() == alone.importances() and models["gbt_deep"].medians == alone.medians
    assert {name: len(found) for name, found in scores.items()} == {"gbt_slow": 2, "gbt_deep": 2}


def test_request_features_need_no_trained_model(spark, sf_small, monkeypatch):
    data = fresh_dir(spark, "test")
    for table in ("incidents", "requests", "label_aliases"):
        read_table(spark, sf_small, table).write.parquet(table_path(data, table))

    def found():
        return sorted(tuple(row) for row in response_jobs.request_features(spark, data).collect())

    with monkeypatch.context() as patched:
        patched.setattr(training, "fit_all", None)
        before = found()
    monkeypatch.setattr(training, "CANDIDATES", {"gbt_slow": training.CANDIDATES["gbt_slow"]})
    model_jobs.train_all(spark, data)
    assert before and found() == before
