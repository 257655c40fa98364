"""Phrase mining against plain counting of every run of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_phrases(docs, min_count=30, top=2000):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            inside = any(
                100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items() if len(q) > len(p)
            )
            if not inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def mined(spark, docs, **options):
    rows = [(i, text, lang, "x", 1) for i, (text, lang) in enumerate(docs)]
    result = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), **options)
    return sorted(tuple(r)[:8] for r in result.collect())


def test_real_texts(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text", "lang").collect()]
    expected = plain_phrases(docs, 12)
    assert len(expected) > 100
    assert mined(spark, docs, min_count=12) == expected


ODD = [
    ("New York City! new york, City", "en"), ("new  york\tcity", None), ("new york city", "und"), (None, "en"), ("", None), ("a\0b c a\1b c", "en"),
    ("é É é É", "fr"), ("la la la la la la", "fr"), ("la la la la la la", "fr"), ("x " * 50_000, "zz"), ("?!", "yy"),
]


def test_odd_texts(spark):
    assert mined(spark, ODD, min_count=2) == plain_phrases(ODD, 2)
    assert mined(spark, ODD, min_count=2, top=2) == plain_phrases(ODD, 2, 2)
    assert mined(spark, []) == []


def test_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With fingerprints of two bits nearly all phrases collide, and the result stays the same."""
    monkeypatch.setattr(phrases, "mix", lambda values: values & np.uint64(3))
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    counter = phrases._read_phrases([np.full(1 << 12, 255, np.uint8)] * 4)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 2), pa.array(["a b a b c", "b a, a b"]), pa.array([1, 2])], ["lang", "text", "id"])
    counts = Counter()
    for part in counter(iter([batch])):
        for row in part.to_pylist():
            counts[row["size"], row["phrase"]] += row["n"]
    expected = Counter({(0, ""): 9})
    for words in ("a b a b c", "b a", "a b"):
        words = words.split()
        expected.update((size, " ".join(words[i : i + size])) for size in range(1, 5) for i in range(len(words) - size + 1))
    assert counts == expected


@pytest.mark.parametrize("a,parts", [(3_000_000_000_000_000, 7_000_000_000_000_001), (30, 61), (1, 2)])
def test_score_is_exact(spark, a, parts):
    from pyspark.sql import functions as F

    assert spark.range(1).select(phrases.binding(F.lit(a), F.lit(parts))).first()[0] == 2_000_000 * a // parts
