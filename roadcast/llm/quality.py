"""Text-quality rules whose limits follow each language and source.

A fixed limit that suits one source rejects half of another. Here every measure is
summarised per language and source in a quantile sketch, and a document fails where it
lies far outside the middle half of its own kind. Sketches merge, so the limits of a small
source lean on those of its language, and a small language's on those of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.textblocks import WordHasher, blocks, mix, plain_words
from roadcast.session import cut_lineage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: The limits of the next larger group count as much as those of this many documents of a group.
WIDER_WEIGHT = 20
#: How many times the middle half's width a value may lie outside it.
REACH = 4.0
#: Measures with the least width of the middle half that is assumed.
MEASURES = {"word_length": 0.5, "symbols_per_word": 0.05, "repeated_lines_per_word": 0.01}
REPEATED = "repeated_words_share"
#: Most texts repeat nothing, so the middle half tells little about repeated passages. Their share
#: may lie as far above the group's 95th percentile as that lies above the median, or reach this.
LEAST_REPEATED_LIMIT = 0.05

COUNTS = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"


def _repeated_words(words, length: int) -> np.ndarray:
    """Number of words per text that lie in a window of ``length`` words found twice or more."""
    hashes, first, bounds = words.shingles(length)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.diff(words.bounds)[texts] >= length
    hashes, first, texts = hashes[whole], first[whole], texts[whole]
    hashes = hashes ^ mix(texts.astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(edges, first[twice], 1)
    np.add.at(edges, first[twice] + length, -1)
    inside = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    return np.diff(np.searchsorted(inside, words.bounds))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_texts(texts: pa.Array, hasher: WordHasher | None = None) -> pa.StructArray:
    """Counts of ``COUNTS`` for each text: words, their characters, symbols ``#*$%&|<>``, lines
    with a word that equal an earlier line, and words in repeated five-word windows."""
    hasher = hasher or WordHasher(plain_words())
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(b"#*$%&|<>")] = True
    starts_character = (np.arange(256) & 0xC0) != 0x80
    starts_character &= hasher.table != 0
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for block in blocks(texts):
        words = hasher.words(block)
        counts = (
            np.diff(words.bounds),
            block.count(starts_character[block.data]),
            block.count(is_symbol[block.data]),
            np.array([_repeated_lines(block.text(i)) for i in range(len(block))]),
            _repeated_words(words, WINDOW_WORDS),
        )
        for column, values in zip(columns, counts):
            column.append(values)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    arrays = [pa.array(np.concatenate([*c, np.empty(0, np.int64)]).astype(np.int64)) for c in columns]
    return pa.StructArray.from_arrays(arrays, list(names))


def text_counts(text: Column) -> Column:
    """The counts of ``count_texts`` as a struct column; a null text reads as empty."""

    @F.arrow_udf(COUNTS)
    def run(texts: pa.Array) -> pa.Array:
        return count_texts(texts)

    return run(text)


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Number of documents and the lowest and highest accepted value of each measure."""
    out = [*keys, "n"]
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest(high - low, F.lit(least)) * REACH
        out.append(F.struct((low - width).alias("low"), (high + width).alias("high")).alias(name))
    middle, upper = (F.kll_sketch_get_quantile_double(REPEATED, F.lit(q)) for q in (0.5, 0.95))
    high = F.greatest(2 * upper - middle, F.lit(LEAST_REPEATED_LIMIT))
    return sketches.select(*out, F.struct(F.lit(0.0).alias("low"), high.alias("high")).alias(REPEATED))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per ``lang`` and ``source`` with the limits of each measure: those of the
    group, its language and all documents, averaged. The more documents a group has, the more its own
    limits count (``WIDER_WEIGHT``)."""
    sketch = [F.kll_sketch_agg_double(name).alias(name) for name in (*MEASURES, REPEATED)]
    merge = [F.kll_merge_agg_double(name).alias(name) for name in (*MEASURES, REPEATED)]
    own = cut_lineage(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch))
    language = own.groupBy("lang").agg(F.sum("n").alias("n"), *merge)
    overall = language.agg(F.sum("n").alias("n"), *merge).where("n > 0")

    def named(limits: DataFrame, prefix: str) -> DataFrame:
        return limits.select([F.col(c).alias(f"{prefix}_{c}") for c in limits.columns])

    one, two, three = _limits(own, ["lang", "source"]), _limits(language, ["lang"]), _limits(overall, [])
    joined = one.join(named(two, "l"), F.col("lang").eqNullSafe(F.col("l_lang"))).crossJoin(F.broadcast(named(three, "a")))

    def averaged(own: Column, n: str, wider: Column) -> Column:
        return (own * F.col(n) + wider * WIDER_WEIGHT) / (F.col(n) + WIDER_WEIGHT)

    chosen = []
    for m in (*MEASURES, REPEATED):
        ends = [averaged(F.col(f"{m}.{end}"), "n", averaged(F.col(f"l_{m}.{end}"), "l_n", F.col(f"a_{m}.{end}"))).alias(end) for end in ("low", "high")]
        chosen.append(F.struct(*ends).alias(f"limit_{m}"))
    return joined.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *chosen)


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``doc_id``, the five counts, the measures, ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks texts of under ten words or with over a fifth of their words in
    repeated passages. They take no part in the sketches and are not kept. Null texts have
    no words; null languages and sources form groups of their own. Repeated rows are judged
    each. An empty table gives an empty result.
    """
    counted = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(lang_column).alias("lang"),
        F.col(source_column).alias("source"),
        text_counts(F.col(text_column)).alias("c"),
    ).select("doc_id", "lang", "source", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    measured = cut_lineage(
        counted.withColumn("base_failed", failed)
        .withColumn("word_length", F.col("word_chars") / words)
        .withColumn("symbols_per_word", F.col("n_symbols") / words)
        .withColumn("repeated_lines_per_word", F.col("n_dup_lines") / words)
        .withColumn("repeated_words_share", F.col("n_repeat_words") / words)
    )
    limits = adaptive_limits(measured.where(~F.col("base_failed")))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    inside = ~F.col("base_failed")
    for name in (*MEASURES, REPEATED):
        inside &= F.col(name).between(F.col(f"limit_{name}.low"), F.col(f"limit_{name}.high"))
    judged = measured.join(limits, same, "left").withColumn("kept", F.coalesce(inside, F.lit(False)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES, REPEATED)
