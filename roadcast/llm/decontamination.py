"""Benchmark items that occur inside training documents.

The share of an item's word shingles that a document contains tells whether it leaked.
MinHash finds sets of similar size well, but a short item in a long document hardly
changes the document's signature. Items are therefore partitioned by size, and for every
size class documents are read in overlapping windows of about twice that size: an item
up to the class's size lies whole in some window, where it makes up a fair share. A
window that shares one of its minimum hashes with an item makes the pair a candidate, and
the exact containment in the whole document decides.

With 64 minimum hashes, an item with 80% of its shingles in a window is missed less than
once in 100,000 times at the most unfavourable size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.textblocks import WordHasher, blocks, folded_words, mix

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 64
#: Benchmarks are searched in parts of about this many bytes of text, each sent to all tasks.
PART_BYTES = 16 << 20


class ItemIndex:
    """Signatures of some benchmark items, by size class."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        hasher = WordHasher(folded_words())
        self.ids = ids
        self.shingles: list[np.ndarray] = []
        for block in blocks(texts):
            hashes, _, bounds = hasher.words(block).shingles(SHINGLE_WORDS)
            self.shingles += [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        self.factors = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
        by_level: dict[int, list[int]] = {}
        for number, hashes in enumerate(self.shingles):
            if len(hashes):
                by_level.setdefault(math.ceil(math.log2(len(hashes))), []).append(number)
        self.levels = {level: self._signatures(np.array(numbers)) for level, numbers in sorted(by_level.items())}

    def _signatures(self, numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each hash function, the items' minima in order, the items, and a table of the
        minima's low bits that rules out most other values at once."""
        bits = min(max(math.ceil(math.log2(16 * len(numbers))), 12), 18)
        out = []
        for factor in self.factors:
            minima = np.array([((self.shingles[n] >> np.uint64(32)).astype(np.uint32) * factor).min() for n in numbers])
            order = np.argsort(minima, kind="stable")
            table = np.zeros(1 << bits, dtype=bool)
            table[minima & np.uint32((1 << bits) - 1)] = True
            out.append((minima[order], numbers[order], table))
        return out

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Pairs (text, item) with an equal minimum hash in some window of the text."""
        if not self.levels or not len(hashes):
            return []
        lowest = min(self.levels)
        width = 1 << lowest
        counts = -(-np.diff(bounds) // width)
        texts = np.repeat(np.arange(len(counts)), counts)
        firsts = np.concatenate(([0], np.cumsum(counts)))
        starts = bounds[texts] + (np.arange(len(texts)) - firsts[texts]) * width
        at = np.minimum(starts + np.arange(width)[:, None], bounds[texts + 1] - 1)
        short = (hashes >> np.uint64(32)).astype(np.uint32)[at]
        last = firsts[texts + 1] - 1
        nexts = [np.minimum(np.arange(len(texts)) + (1 << step), last) for step in range(max(self.levels) - lowest + 1)]
        found: set[tuple[int, int]] = set()
        for number, factor in enumerate(self.factors):
            minima = (short * factor).min(axis=0)
            for step, following in enumerate(nexts):
                minima = np.minimum(minima, minima[following])
                if lowest + step in self.levels:
                    values, items, table = self.levels[lowest + step][number]
                    maybe = np.flatnonzero(table[minima & np.uint32(len(table) - 1)])
                    left = np.searchsorted(values, minima[maybe], side="left")
                    right = np.searchsorted(values, minima[maybe], side="right")
                    for window, a, b in zip(maybe[right > left], left[right > left], right[right > left]):
                        found.update((int(texts[window]), int(item)) for item in items[a:b])
        return sorted(found)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """For each text, the contained items as ``(item_id, containment)``."""
        hasher = WordHasher(folded_words())
        sizes = np.zeros(len(texts), dtype=np.int64)
        items: list[int] = []
        shares: list[float] = []
        for block in blocks(texts):
            hashes, _, bounds = hasher.words(block).shingles(SHINGLE_WORDS)
            for text, item in self.candidates(hashes, bounds):
                share = float(np.isin(self.shingles[item], hashes[bounds[text] : bounds[text + 1]]).mean())
                if share >= MIN_CONTAINMENT:
                    sizes[block.first + text] += 1
                    items.append(item)
                    shares.append(share)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        found = pa.StructArray.from_arrays(
            [self.ids.take(pa.array(items, pa.int64())), pa.array(shares, pa.float64())], ["item_id", "containment"]
        )
        return pa.ListArray.from_arrays(offsets, found)


def _searches(benchmark: DataFrame, text_column: str, item_id: str, item_text: str) -> list[Column]:
    """One column per part of the benchmark: the items of that part each text contains."""
    items = benchmark.select(F.col(item_id).alias("item_id"), F.lower(F.coalesce(F.col(item_text), F.lit(""))).alias("text"))
    size = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    kind = items.schema["item_id"].dataType.simpleString()
    columns = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        index = ItemIndex(chosen.column("item_id").combine_chunks(), chosen.column("text").combine_chunks())
        columns.append(_search(index, kind)(F.lower(F.col(text_column))))
    return columns


def _search(index: ItemIndex, kind: str):
    @F.arrow_udf(f"array<struct<item_id: {kind}, containment: double>>")
    def run(texts: pa.Array) -> pa.Array:
        return index.search(texts)

    return run.asNondeterministic()


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that contains at least 80% of an
    item's distinct shingles of five words.

    Words are runs of letters and digits, case ignored. A text of one to four words has
    one shingle, all of it, so so short an item only matches a document that consists of it.
    Null and wordless texts and items match nothing. Repeated rows each get their findings.
    """
    found = F.concat(*_searches(benchmark, text_column, item_id, item_text))
    searched = documents.select(F.col(id_column).alias("doc_id"), found.alias("found"))
    return searched.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.item_id", "f.containment")


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    kept = documents
    for found in _searches(benchmark, text_column, item_id, item_text):
        kept = kept.where(F.size(found) == 0)
    return kept
