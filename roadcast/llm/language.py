"""Language identification by prediction by partial matching.

For every language a tree of byte contexts says how likely each next byte is. A byte
never seen after a context costs an escape and is looked up after the context without
its oldest byte, down to single bytes. With the counts frozen, the whole escape chain of
every (context, byte) pair has a fixed length in bits, so scoring a text is a table
look-up per byte: the language whose tree encodes the text in the fewest bits wins.

Before counting, A-Z is lower-cased, digits count as one byte and white space as another.
All other bytes and every context seen in training are kept, in sparse tables per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.textblocks import Block, blocks

#: Bytes of context in the deepest level of a tree.
DEPTH = 3
#: Texts read per language for the counts, about; a hash of the id chooses them.
SAMPLE_TEXTS = 2000
UNDETERMINED = "und"
PREDICTION = "struct<lang_pred: string, score: double>"


def folding() -> np.ndarray:
    """Byte table that merges letter case, digits and white space. No byte becomes zero."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[48:58] = 48
    table[[*range(0x00, 0x21), 0x7F]] = 32
    return table


def grams(block: Block) -> np.ndarray:
    """Each folded byte of a block with the three before it, as one number; a text begins after spaces."""
    data = folding()[block.data]
    starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    out = data.astype(np.uint32)
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(data), 32, np.uint32)
        earlier[back:] = data[:-back]
        for step in range(back):
            at = starts + step
            earlier[at[at < len(data)]] = 32
        out |= earlier << np.uint32(8 * back)
    return out


class Table:
    """Numbers under 32-bit keys above zero, looked up for whole arrays: a hash table in which a key
    that finds its place taken moves on to the next."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = 32 - max(4, int(2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << (32 - self.shift), np.uint32)
        self.values = np.zeros(len(self.keys), np.float32)
        keys, values = keys.astype(np.uint32), values.astype(np.float32)
        places = self._places(keys)
        while len(keys):
            free = self.keys[places] == 0
            self.keys[places[free]] = keys[free]
            placed = self.keys[places] == keys
            self.values[places[placed]] = values[placed]
            keys, values, places = keys[~placed], values[~placed], (places[~placed] + 1) % len(self.keys)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(0x9E3779B1)) >> np.uint32(self.shift)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 where it is missing, and whether it is there."""
        places = self._places(keys)
        there = self.keys[places]
        found = there == keys
        values = np.where(found, self.values[places], np.float32(0))
        open_ = np.flatnonzero(~found & (there != 0))
        places = places[open_]
        while len(open_):
            places = (places + 1) % len(self.keys)
            there = self.keys[places]
            hit = there == keys[open_]
            values[open_[hit]] = self.values[places[hit]]
            found[open_[hit]] = True
            left = ~hit & (there != 0)
            open_, places = open_[left], places[left]
        return values, found


class ContextTree:
    """Frozen counts of one language. For each length of context: the bits of every byte seen after a
    context, and the bits of the escape to the next shorter one. A symbol seen after a context has its
    share of the count plus one escape for each different symbol."""

    def __init__(self, found: np.ndarray, counts: np.ndarray):
        self.levels = []
        for depth in range(DEPTH, 0, -1):
            keys, at = np.unique(found & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            seen = np.bincount(at, counts)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            kinds = np.bincount(of)
            total = np.bincount(of, seen) + kinds
            self.levels.append((Table(keys, -np.log2(seen / total[of])), Table(contexts, -np.log2(kinds / total))))
        seen = np.bincount(found & 255, counts, 256)
        kinds = np.count_nonzero(seen)
        share = np.where(seen > 0, seen, kinds / 256) / (seen.sum() + kinds)
        self.single = -np.log2(share).astype(np.float32)

    def bits(self, found: np.ndarray) -> np.ndarray:
        """Code length of each byte of ``grams``."""
        costs = np.zeros(len(found), np.float32)
        left = np.arange(len(found))
        for depth, (symbols, escapes) in zip(range(DEPTH, 0, -1), self.levels):
            found = found & np.uint32((1 << 8 * (depth + 1)) - 1)
            values, known = symbols.get(found)
            costs[left] += values
            left, found = left[~known], found[~known]
            costs[left] += escapes.get(found >> np.uint32(8))[0]
        costs[left] += self.single[found & np.uint32(255)]
        return costs


@dataclass
class LanguageModel:
    """One tree per language."""

    languages: list[str]
    trees: list[ContextTree]

    def lengths(self, block: Block) -> np.ndarray:
        """Code length of each text of a block in bits, one column per language."""
        found = grams(block)
        out = np.zeros((len(block), len(self.languages)))
        filled = np.flatnonzero(np.diff(block.offsets) > 0)
        if len(filled):
            for number, tree in enumerate(self.trees):
                out[filled, number] = np.add.reduceat(tree.bits(found), block.offsets[filled], dtype=np.float64)
        return out

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """``PREDICTION`` for each text: the language and its share of the likelihood."""
        names, scores = [], []
        is_letter = np.zeros(256, dtype=bool)
        is_letter[[*range(65, 91), *range(97, 123)]] = True
        for block in blocks(texts):
            lengths = self.lengths(block) if self.languages else np.zeros((len(block), 1))
            best = lengths.argmin(axis=1)
            ahead = lengths - lengths.min(axis=1, keepdims=True)
            shares = 1 / np.exp2(-np.minimum(ahead, 1000)).sum(axis=1)
            letters = block.count(is_letter[block.data])
            for i, (language, share) in enumerate(zip(best.tolist(), shares.tolist())):
                known = self.languages and (letters[i] or any(map(str.isalpha, block.text(i).decode("utf-8", "replace"))))
                names.append(self.languages[language] if known else UNDETERMINED)
                scores.append(share if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_pandas()
        for language in languages.unique():
            for block in blocks(batch.column(1).filter(pa.array(languages == language))):
                found, counts = np.unique(grams(block), return_counts=True)
                name = pa.array([language] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([name, pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def train_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit the trees on about ``sample_texts`` labelled texts per language, chosen by a hash of
    the id. Rows without text or language are ignored; with none left the model knows no
    language and calls every text undetermined."""
    usable = labelled.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    usable = usable.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(v) for row in sizes for v in (row["lang"], min(1.0, sample_texts / row["count"]))])
    chosen = F.pmod(F.xxhash64("id", "lang"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = usable.where(chosen).select("lang", "text")

    counted = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    parts = {language: part for language, part in counted.groupby("lang")}
    languages = sorted(parts)  # without languages that have only empty texts
    return LanguageModel(languages, [ContextTree(parts[name]["gram"].to_numpy(), parts[name]["n"].to_numpy()) for name in languages])


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct column of ``lang_pred`` and ``score`` (0 to 1) for whole texts. A text that is null
    or has no letter is ``und`` with score 0."""

    @F.arrow_udf(PREDICTION)
    def run(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    # Evaluated once where it stands, not again in a filter pushed below it.
    return run.asNondeterministic()(text)
