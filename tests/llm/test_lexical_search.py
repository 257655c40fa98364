"""Ranked search against a plain calculation of every score."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from roadcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, term string, m int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))


def plain_search(docs, items, k=10):
    """(item id, rank, document id, score) by scoring every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


def found(spark, docs, items, k=10):
    rows = spark.createDataFrame([(*d, "x", 3) for d in docs], DOCS)
    index = lexical_search.build_index(rows)
    return [tuple(r) for r in lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_real_tables(spark, sf_small, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    expected = in_order(plain_search(docs, items))
    assert len(expected) == 10 * len(items)
    assert in_order(found(spark, docs, items)) == expected
    # The same in several passes, with small parts and small tables of scores.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 200)
    monkeypatch.setattr(lexical_search, "MAX_CELLS", 500)
    assert in_order(found(spark, docs, items)) == expected


def test_odd_rows(spark):
    docs = [
        (5, "apple pie"), (3, "apple pie"), (3, "apple pie"), (None, "Apple, PIE"), (4, None), (6, ""), (7, "?! _"), (8, "été x_y 10"),
        (9, "apple " * 50_000), (10, "a b c d e f g h"),
    ]
    items = [(1, "apple apple"), (1, "apple apple"), (2, "ÉTÉ été y"), (3, None), (4, "unknown"), (None, "pie"), (6, "")]
    assert in_order(found(spark, docs, items)) == in_order(plain_search(docs, items))
    assert in_order(found(spark, docs, items, 2)) == in_order(plain_search(docs, items, 2))


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    assert found(spark, docs, items) == []
