"""Every corpus operator on empty tables and on odd rows: nulls in every column, empty and
wordless texts, one very long text, repeated rows, and extra columns with clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadcast.llm import (
    conversations,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    pseudonyms,
    quality,
    secret_scan,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, blob int, size double, component string, html string"
LONG = "lorem ipsum dolor sit amet " * 40_000


def _row(doc_id, text, lang="en", source="s"):
    return (doc_id, text, lang, source, None, "x", 7, 0.5, "y", text)


def _items(spark):
    return spark.createDataFrame([(1, "one two three four five six seven"), (2, None), (None, "")], "item_id long, text string")


OPERATORS = {
    "pseudonyms": lambda spark, docs: pseudonyms.pseudonymise(docs, b"key"),
    "leaks": lambda spark, docs: decontamination.leaked_items(docs, _items(spark)),
    "without leaks": lambda spark, docs: decontamination.without_leaks(docs, _items(spark)),
    "licenses": lambda spark, docs: licenses.find_licenses(docs),
    "groups": lambda spark, docs: near_duplicates.near_duplicate_groups(docs),
    "one per group": lambda spark, docs: near_duplicates.one_per_group(docs),
    "quality": lambda spark, docs: quality.judge_quality(docs),
    "language": lambda spark, docs: docs.select("doc_id", language.predicted_language(language.train_languages(docs), F.col("text"))),
    "pages": lambda spark, docs: page_text.page_texts(docs),
    "mix": lambda spark, docs: mixing.curriculum(docs),
    "secrets": lambda spark, docs: secret_scan.find_secrets(docs),
    "masked": lambda spark, docs: secret_scan.mask_secrets(docs),
}
ONE_ROW_EACH = ("pseudonyms", "groups", "quality", "language", "pages", "mix", "secrets", "masked")


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    rows = [
        _row(1, None), _row(2, ""), _row(3, " \t\n"), _row(4, "?!"), _row(5, LONG), _row(6, "a b", None, None),
        _row(7, "same text here"), _row(7, "same text here"), _row(None, "no id at all"), _row(8, "é" * 50, "fr"),
    ]
    result = OPERATORS[name](spark, spark.createDataFrame(rows, SCHEMA)).collect()
    if name in ONE_ROW_EACH:
        assert len(result) == len(rows)
    else:
        assert len(result) <= len(rows)


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, position int, part string"
    assert conversations.format_chats(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 0, "user", "lost", 1, "p"), (1, None, None, None, 1, "p"), (1, 0, "user", "hi", 1, "p"), (1, 0, "user", "hi", 1, "p")]
    (row,) = conversations.format_chats(spark.createDataFrame(rows, schema)).collect()
    assert row.n_turns == 2
    assert row.text == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
