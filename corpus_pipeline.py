"""A training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import decontamination, language, mixing, near_duplicates, secret_scan
from roadcast.llm.jobs import held_out
from roadcast.session import fresh_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter of text, whose language cannot be told, and fill in the
    predicted language where ``lang`` is missing."""
    model = language.train_languages(docs.where(~held_out(F.col("doc_id"))))
    predicted = docs.withColumn("__language", language.predicted_language(model, F.col("text")))
    known = predicted.where(F.col("__language.lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "__language.lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts in the order in which the training run reads them, one row per reading."""
    return mixing.training_order(mixing.curriculum(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``. Each result is written below the
    shared checkpoint folder, so a lost executor costs no finished stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
