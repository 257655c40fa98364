"""Word groups that occur together more often than their parts would suggest.

Every run of one to four words has a fingerprint, taken from prefix sums of a polynomial
over the words' hashes. A first pass per length counts fingerprints only, and only of runs
whose two shorter runs are frequent themselves, as no other run can be. What is frequent is
noted in a bitmap of fixed size. The last pass turns the frequent fingerprints back into
text: it compares all their occurrences word by word, so that runs which share a
fingerprint by chance are told apart, and counts the text itself. Rare runs, which make up
nearly all different ones, are never written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.textblocks import Block, WordHasher, blocks, mix
from roadcast.session import cut_lineage

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is left out if a longer one makes up this share of it, in percent.
ABSORBED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
PHRASE_BREAKS = b".,;:!?\n\v\f\r"
#: Size of the bitmap of frequent fingerprints: 8 MB. A fuller bitmap lets more rare runs through to the
#: exact counts, which drop them.
FILTER_BITS = 1 << 26
#: Fingerprints counted together in a task, and phrases.
COUNTED_TOGETHER, READ_TOGETHER = 1 << 21, 1 << 18
#: Fingerprints are shuffled by their part, many in one row, and added up one part at a time.
PARTS = 1 << 15


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By byte: lower-cased, the same with 0 for all bytes between words, and whether it ends a phrase."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    words, breaks = lower.copy(), np.zeros(256, bool)
    words[0] = 1
    words[[0x20, 0x09, *PHRASE_BREAKS]] = 0
    breaks[list(PHRASE_BREAKS)] = True
    return lower, words, breaks


class Runs:
    """The words of a block, and fingerprints of all runs of them inside a phrase."""

    def __init__(self, hasher: WordHasher, breaks: np.ndarray, block: Block, seeds: np.ndarray):
        self.words = hasher.words(block)
        count = len(self.words.starts)
        self.text = np.repeat(np.arange(len(block)), np.diff(self.words.bounds))
        self.phrase = np.cumsum(breaks[block.data])[self.words.starts] + self.text
        self.seed = seeds[self.text]
        with np.errstate(over="ignore"):
            self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words.hashes * hasher.powers[:count])))
        self.inverses = hasher.inverses

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``size`` words."""
        first = np.flatnonzero(self.phrase[size - 1 :] == self.phrase[: max(0, len(self.phrase) - size + 1)])
        with np.errstate(over="ignore"):
            return first, mix((self.sums[first + size] - self.sums[first]) * self.inverses[first] + self.seed[first] + np.uint64(size))


def _is_set(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bit = prints & np.uint64(FILTER_BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _seeds(languages: pa.Array) -> np.ndarray:
    """A number for each text's language, so that equal phrases of two languages differ."""
    coded = languages.dictionary_encode()
    values = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(values, np.uint64)[coded.indices.to_numpy()]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block, Runs]]:
    _, words, breaks = _tables()
    hasher = WordHasher(words)
    for batch in batches:
        seeds = _seeds(batch.column(0))
        for block in blocks(batch.column(1)):
            yield batch.slice(block.first, len(block)), block, Runs(hasher, breaks, block, seeds[block.first : block.first + len(block)])


def _packed(prints: np.ndarray, most: int) -> pa.RecordBatch:
    """One row for each part of the fingerprints: 32 bits of each, and its number up to ``most``."""
    keys = (prints >> np.uint64(32)) % np.uint64(PARTS) << np.uint64(32) | prints & np.uint64(0xFFFFFFFF)
    keys, counts = np.unique(keys, return_counts=True)
    parts, starts = np.unique(keys >> np.uint64(32), return_index=True)
    offsets = pa.py_buffer((np.append(starts, len(keys)) * 4).astype(np.int32))
    values = (keys.astype(np.uint32), np.minimum(counts, most).astype(np.uint32))
    lists = [pa.BinaryArray.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(v)]) for v in values]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists], ["part", "prints", "counts"])


def _count_fingerprints(size: int, shorter: np.ndarray | None, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for _, _, runs in _runs(batches):
            first, prints = runs.of(size)
            if shorter is not None:
                begins, parts = runs.of(size - 1)
                frequent = np.zeros(len(runs.text) + 1, bool)
                frequent[begins] = _is_set(shorter, parts)
                prints = prints[frequent[first] & frequent[first + 1]]
            held.append(prints)
            waiting += len(prints)
            if waiting >= COUNTED_TOGETHER:
                yield _packed(np.concatenate(held), most)
                held, waiting = [], 0
        if waiting:
            yield _packed(np.concatenate(held), most)

    return run


def _add_up(min_count: int):
    """The bitmap positions of fingerprints that reach ``min_count``, from rows in order of part."""

    def frequent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        enough = np.add.reduceat(counts, starts) >= min_count if len(starts) else starts > 0
        return pa.RecordBatch.from_arrays([pa.array((keys[starts][enough] & (FILTER_BITS - 1)) + 1)], ["bit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy() // 4
            new = [np.frombuffer(b"".join(column.to_pylist()), np.uint32) for column in batch.columns[1:]]
            part = np.repeat(batch.column(0).to_numpy().astype(np.int64), sizes) << 32
            keys, counts = np.concatenate((keys, part | new[0])), np.concatenate((counts, new[1]))
            ended = keys >> 32 < keys[-1] >> 32 if len(keys) else keys > 0
            yield frequent(keys[ended], counts[ended])
            keys, counts = keys[~ended], counts[~ended]
        yield frequent(keys, counts)

    return run


def frequent_fingerprints(texts: DataFrame, size: int, min_count: int, shorter: np.ndarray | None) -> np.ndarray:
    """Bitmap of the fingerprints that ``min_count`` runs of ``size`` words have."""
    packed = texts.mapInArrow(_count_fingerprints(size, shorter, min_count), "part: int, prints: binary, counts: binary")
    bits = packed.repartition("part").sortWithinPartitions("part").mapInArrow(_add_up(min_count), "bit: long")
    pieces = bits.groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in pieces.collect():
        bitmap[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _phrases_of(rows: pa.RecordBatch, block: Block, runs: Runs, bitmaps: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Text, number and one place of the frequent runs of a block, and the number of words of each text."""
    lower, folded, _ = _tables()
    found = runs.words
    offsets = np.concatenate(([0], np.cumsum(found.ends - found.starts))).astype(np.int32)
    letters = lower[block.data[folded[block.data] != 0]]
    words = pa.StringArray.from_buffers(len(found.starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    codes = words.dictionary_encode().indices.to_numpy()

    def batch(size: int, text: np.ndarray, phrase: pa.Array, n: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
        columns = [rows.column(0).take(pa.array(text)), pa.array(np.full(len(text), size, np.int32)), phrase, pa.array(n)]
        return pa.RecordBatch.from_arrays([*columns, rows.column(2).take(pa.array(text)), pa.array(word)], ["lang", "size", "phrase", "n", "doc_id", "word"])

    yield batch(0, np.arange(len(block)), pa.array([""] * len(block), pa.string()), np.diff(found.bounds), np.zeros(len(block), np.int64))
    for size, bitmap in enumerate(bitmaps, 1):
        first, prints = runs.of(size)
        chosen = _is_set(bitmap, prints)
        first = first[chosen]
        _, example, group, counts = np.unique(prints[chosen], return_index=True, return_inverse=True, return_counts=True)
        example = first[example]
        differs = np.zeros(len(first), bool)
        for step in range(size):
            differs |= codes[first + step] != codes[example[group] + step]
        np.subtract.at(counts, group[differs], 1)
        example, counts = np.concatenate((example, first[differs])), np.concatenate((counts, np.ones(differs.sum(), np.int64)))
        parts = [words.take(pa.array(example + step)) for step in range(size)]
        text = runs.text[example]
        yield batch(size, text, pc.binary_join_element_wise(*parts, " "), counts, example - found.bounds[text])


def _read_phrases(bitmaps: list[np.ndarray]):
    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(held).group_by(["lang", "size", "phrase"], use_threads=False)
        sums = groups.aggregate([("n", "sum"), ("doc_id", "first"), ("word", "first")])
        return iter(sums.select(["lang", "size", "phrase", "n_sum", "doc_id_first", "word_first"]).rename_columns(held[0].schema.names).to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for rows, block, runs in _runs(batches):
            for batch in _phrases_of(rows, block, runs, bitmaps):
                held.append(batch)
                waiting += len(batch)
            if waiting >= READ_TOGETHER:
                yield from counted(held)
                held, waiting = [], 0
        if held:
            yield from counted(held)

    return run


def count_phrases(documents: DataFrame, id_column: str, text_column: str, lang_column: str, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``size``, ``phrase``, ``n`` and one place (``doc_id`` and ``word`` number) of every run of up
    to ``max_words`` words that occurs ``min_count`` times in its language. Size 0 has all words' number."""
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    bitmaps = []
    for size in range(1, max_words + 1):
        bitmaps.append(frequent_fingerprints(texts, size, min_count, bitmaps[-1] if bitmaps else None))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_read_phrases(bitmaps), f"lang: string, size: int, phrase: string, n: long, doc_id: {id_type}, word: long")
    counts = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"), F.first("doc_id").alias("doc_id"), F.first("word").alias("word"))
    return cut_lineage(counts.where((F.col("size") == 0) | (F.col("n") >= min_count)))


def binding(a: Column, parts: Column) -> Column:
    """``2000000 * a / parts``, rounded down, in two steps that keep all products in 64 bits."""
    return F.call_function("div", 2000 * a, parts) * 1000 + F.call_function("div", (2000 * a) % parts * 1000, parts)


def mine_phrases(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language by how firmly they hold together.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language; ``score`` is a million if the parts never occur apart. ``doc_id`` and ``word`` say where
    one occurrence begins. Phrases that mostly occur inside one longer phrase are left out.

    Words are separated by spaces and tabs, and phrases do not reach over punctuation or line ends.
    Null texts have no words; documents without a language form the language ``und``. Repeated rows
    count each. An empty table gives an empty result.
    """
    counts = count_phrases(documents, id_column, text_column, lang_column, min_count, max_words)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), "doc_id", "word", words.alias("words"))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "size", "words", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"n_{side}")), ["lang", side])
    score = binding(F.col("a"), F.col("n_left") + F.col("n_right"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", F.col("n_left").alias("l"), F.col("n_right").alias("r"))).alias("cut"))

    length = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    inner = candidates.where("size > 2").select("lang", "a", "size", "words", length)
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longest"))

    kept = candidates.join(weakest, ["lang", "phrase"]).join(longer, ["lang", "phrase"], "left")
    kept = kept.where(F.col("longest").isNull() | (100 * F.col("longest") < ABSORBED_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "doc_id", "word"
    )
