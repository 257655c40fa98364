"""Corpus-preparation jobs over the tables of one data folder.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import (
    conversations,
    decontamination,
    language,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    pair_encoding,
    phrases,
    pseudonyms,
    quality,
    secret_scan,
)
from roadcast.session import job_dir, read_table


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, addresses and dates replaced by pseudonyms.

    The key comes from the setting ``spark.roadcast.pseudonym.key``; without it every run draws
    its own, and pseudonyms of different runs cannot be joined.
    """
    key = spark.conf.get("spark.roadcast.pseudonym.key", None)
    documents = read_table(spark, data_dir, "documents")
    replaced = pseudonyms.pseudonymise(documents, key.encode() if key else None)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents, with coverage and character span."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document in hexadecimal, and the smallest id of its group."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether it passes the limits of its language and source."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def held_out(id_column: Column) -> Column:
    """True for the third of all ids that is never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document by a model of the labelled documents not held out."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language.train_languages(documents.where("not held_out"))
    predicted = language.predicted_language(model, F.col("text"))
    return documents.select("doc_id", "held_out", predicted.alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_texts(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of all conversations that are no beginning of a longer one."""
    return conversations.format_chats(read_table(spark, data_dir, "conversations"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document and its positions in the training run, without the texts:
    range-sorted by first position; documents that the mix leaves out come last."""
    mixed = mixing.curriculum(read_table(spark, data_dir, "documents"))
    plan = mixed.select("doc_id", "size", "source", "source_size", "target", "taken", "positions")
    return plan.withColumn("position", F.array_min("positions")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: numbers of findings by kind, and all spans. The ledger of a data
    folder is kept below the checkpoint folder, so a second run scans only texts that are new."""
    ledger = job_dir(spark, "secret_ledger", data_dir)
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), ledger)

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    digest = F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256")
    counts = [of(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, digest, secret_scan.span_list(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = Path(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")
    encoded = pair_encoding.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def ranked_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most firmly."""
    mined = phrases.mine_phrases(read_table(spark, data_dir, "documents"))
    return mined.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
