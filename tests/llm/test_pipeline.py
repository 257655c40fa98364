"""The whole corpus pipeline from table to training texts. Credentials and texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from roadcast.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "the quick brown fox jumps over one lazy dog near the old river bank"


def _folder(spark, rows):
    folder = fresh_dir(spark, "test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _text(seed):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=6)) for _ in range(40))


def test_from_documents_to_training_texts(spark):
    rows = [(i, _text(i), "en" if i % 4 else None, f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, _text(1), "en", "s0", 1), (101, _text(50) + " " + BENCHMARK, "en", "s1", 1)]
    rows += [(102, _text(51) + " secret=abcdefghijklmnop", "en", "s1", 1), (103, "12 34 ?!", None, None, 1)]
    rows += [(104, None, "en", "s1", 1), (105, "", None, "s2", None), (3, _text(3), "en", "s0", 1)]
    read = corpus_pipeline.run(spark, _folder(spark, rows)).collect()
    texts = {r.doc_id: r.text for r in read}
    assert not set(texts) & {100, 101, 103, 104, 105}
    assert all(text == _text(i) for i, text in texts.items() if i < 100) and {r.lang for r in read} == {"en"}
    assert texts.get(102, _text(51) + " [SECRET]") == _text(51) + " [SECRET]"
    assert len(texts) > 25 and all(0 <= r.position <= 1 for r in read)


def test_empty_documents(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [])).count() == 0
