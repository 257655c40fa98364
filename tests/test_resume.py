"""Streams and saved models follow the content of their input files."""

from __future__ import annotations

import os
import shutil

from roadcast.plans import model_jobs
from roadcast.session import input_state
from roadcast.streaming import jobs


def _write(table, folder, name):
    """One Parquet file of the given name in a table folder."""
    table.coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def test_stream_reads_added_files_only_and_notices_changed_ones(spark, sf_small, tmp_path):
    incidents = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    one, two, three = incidents.randomSplit([0.3, 0.3, 0.4], seed=1)
    folder = str(tmp_path / "data" / "incidents.parquet")
    _write(one, folder, "a")
    first = jobs.stream_ingest_incidents(spark, str(tmp_path / "data"))
    assert first.count() == one.count()
    old_files = set(first.inputFiles())
    _write(two, folder, "b")
    second = jobs.stream_ingest_incidents(spark, str(tmp_path / "data"))
    assert second.count() == one.count() + two.count()
    assert old_files < set(second.inputFiles())  # the first file was not read again
    state = input_state(spark, folder)
    _write(three, folder + "-new", "a")
    shutil.copy(f"{folder}-new/a.parquet", f"{folder}/a.parquet")
    assert input_state(spark, folder) != state
    assert jobs.stream_ingest_incidents(spark, str(tmp_path / "data")).count() == three.count() + two.count()


def test_interrupted_attempt_is_ignored(spark, tmp_path):
    target = str(tmp_path / "batches")
    batch = spark.range(5).selectExpr("id")
    batch.limit(2).write.parquet(f"{target}/rows/batch_id=0/attempt=0")  # left by a crash: no note of its end
    jobs.batch_writer(target)(batch, 0)
    jobs.batch_writer(target)(batch, 0)  # replayed
    assert jobs.read_batches(spark, target, "id long").count() == 5


def test_model_is_trained_anew_for_new_incidents(spark, sf_small, tmp_path):
    incidents = spark.read.parquet(os.path.join(sf_small, "incidents.parquet"))
    folder = str(tmp_path / "data" / "incidents.parquet")
    _write(incidents, folder, "a")
    one = model_jobs.train_all(spark, str(tmp_path / "data"), rounds=2)
    assert model_jobs.train_all(spark, str(tmp_path / "data"), rounds=2) == one
    _write(incidents, folder, "b")
    assert model_jobs.train_all(spark, str(tmp_path / "data"), rounds=2) != one
