"""Near-duplicate documents by SimHash, matched through Golay-code keys.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Documents whose fingerprints differ in at most three bits are linked,
and linked documents form groups.

To find such pairs without comparing all fingerprints, the 64 bits are cut into
two 23-bit segments A and B and an 18-bit rest C. The binary Golay code places
4,096 codewords among the 23-bit words so that any two words at most two bits
apart have a codeword within four bits of both; every word has one or six such
codewords, and their 12-bit indices serve as fuzzy keys. Three differing bits can
be spread over A, B and C in few ways, and each way leaves one of these keys equal:

- fuzzy A, fuzzy B and one exact half of C (C has at most one differing bit);
- exact A and fuzzy B, or fuzzy A and exact B;
- exact A and exact C, or exact B and exact C (all three bits in one segment).

Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.operators.components import connected_components
from roadcast.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CELL_ROWS = 2048

_GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space, XXH64 of
    each space-joined shingle; a bit is set if more than half of the hashes set it.
    Zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    spans = map(slice, starts[:count].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, count, 1 << 16):
        part = hashes[first : first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: F.Column, shingle_words: int = SHINGLE_WORDS) -> F.Column:
    """Column of 64-bit fingerprints as signed longs; a null text reads as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        values = (fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return run(text)


def _parity() -> np.ndarray:
    """The 11 check bits of each of the 4,096 codewords."""
    rest = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


def _near_patterns(parity: np.ndarray) -> np.ndarray:
    """For each of the 2,048 syndromes, the error patterns of at most four bits, as
    rows of six; -1 fills the rest of a row."""
    rows: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << bit for bit in bits)
            rows[(pattern & 2047) ^ int(parity[pattern >> 11])].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in rows])


def near_codewords(words: np.ndarray, parity: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, in rows of six
    filled up with -1."""
    near = patterns[(words & 2047) ^ parity[words >> 11]]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def match_keys(values: np.ndarray, parity: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the given fingerprints, and the row each key belongs to."""
    a = (values >> np.uint64(41)).astype(np.int64)
    b = (values >> np.uint64(18)).astype(np.int64) & 0x7FFFFF
    c = values.astype(np.int64) & 0x3FFFF
    fuzzy_a, fuzzy_b = near_codewords(a, parity, patterns), near_codewords(b, parity, patterns)
    both = np.where((fuzzy_a[:, :, None] < 0) | (fuzzy_b[:, None, :] < 0), -1, fuzzy_a[:, :, None] << 12 | fuzzy_b[:, None, :])
    both = both.reshape(len(values), 36)
    families = [
        np.where(both < 0, -1, both << 9 | (c >> 9)[:, None]),
        np.where(both < 0, -1, both << 9 | (c & 511)[:, None]),
        np.where(fuzzy_b < 0, -1, fuzzy_b << 23 | a[:, None]),
        np.where(fuzzy_a < 0, -1, fuzzy_a << 23 | b[:, None]),
        (a << 18 | c)[:, None],
        (b << 18 | c)[:, None],
    ]
    keys = np.concatenate([np.where(k < 0, -1, k | tag << 48) for tag, k in enumerate(families)], axis=1)
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], rows


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parity = _parity()
    patterns = _near_patterns(parity)
    for batch in batches:
        values = batch.column(0).to_numpy()
        for first in range(0, len(values), 4096):
            part = values[first : first + 4096]
            keys, rows = match_keys(part.view(np.uint64), parity, patterns)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "fp"])


def link_within_cells(cells: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the fingerprints of each cell (equal, adjacent ``cells``) that are linked
    by steps of at most ``max_bits`` bits. Returns each value that is not the first
    of its group, and the first one: a few links that connect the same values as all
    pairs would."""
    root = np.arange(len(values))
    left = root
    step = 0
    while True:
        step += 1
        left = left[left + step < len(values)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count(values[left] ^ values[left + step]) <= max_bits]
        one, two = root[close], root[close + step]
        while (apart := one != two).any():
            one, two = one[apart], two[apart]
            np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
            while not np.array_equal(root, root[root]):
                root = root[root]
            one, two = root[one], root[two]
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def _emit_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive sorted by cell; a cell cut by a batch end waits for the next."""
        held_cells, held_values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.concatenate((held_cells, batch.column(0).to_numpy()))
            values = np.concatenate((held_values, batch.column(1).to_numpy().view(np.uint64)))
            if not len(cells):
                continue
            cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
            held_cells, held_values = cells[cut:], values[cut:]
            yield _links(cells[:cut], values[:cut], max_bits)
        yield _links(held_cells, held_values, max_bits)

    return run


def _links(cells: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    u, v = link_within_cells(cells, values, max_bits)
    return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect the distinct fingerprints (column ``fp``) exactly
    as all pairs within ``max_bits`` (at most 3) bits do.

    A key shared by more than ``CELL_ROWS`` fingerprints is dealt out: its members go
    to slices, and every pair of slices is a cell of its own, so no task holds a whole
    crowded key and still every pair meets.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find pairs of at most 3 differing bits")
    keys = distinct.select("fp").mapInArrow(_emit_keys, "key long, fp long")
    crowd = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), slices).cast("int")
    members = keys.join(crowd, "key").select("key", "fp", slices.alias("slices"), own.alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    cells = members.select("key", "fp", "own", other).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp"
    )
    dealt = cells.repartition("cell").sortWithinPartitions("cell", "fp")
    return dealt.mapInArrow(_emit_links(max_bits), "u long, v long").distinct()


def _fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, first_id, component)`` for each distinct fingerprint of ``marked`` (``doc_id``, ``fp``):
    the smallest id that has it, and its group."""
    classes = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(classes, max_bits))
    return classes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, fp, component_id)`` per document: its fingerprint as a signed long and
    the smallest id of its group.

    Texts that are null or have no word get fingerprint zero and link like any other.
    Repeated rows stay repeated. A null id is never the smallest; a group of null ids
    only has a null ``component_id``. An empty table gives an empty result.
    """
    marked = cut_lineage(
        documents.select(
            F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle_words).alias("fp")
        )
    )
    placed = _fingerprint_groups(marked, max_bits)
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(lowest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def one_per_group(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents without near copies: exactly one row of each group stays, unchanged.

    It is the one with the smallest id; rows without an id come after all others, and among
    equal ids a hash of the text decides. Rows equal in both are copies, of which one stays.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    has_id = F.when(F.col(id_column).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(id_column).cast("string"), F.lit("\n")))
    key = F.unhex(F.sha2(F.concat(has_id, text).cast("binary"), 256))
    marked = cut_lineage(
        documents.select(F.col(id_column).alias("doc_id"), key.alias("key"), fingerprints(F.col(text_column), shingle_words).alias("fp"))
    )
    groups = _fingerprint_groups(marked, max_bits).select("fp", "component")
    # The first row of each fingerprint comes first, so no row of a large group moves.
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    first = marked.groupBy("fp").agg(F.min(rank).alias("first"))
    chosen = first.join(groups, "fp").groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.key").alias("__key"))
    kept = documents.withColumn("__key", key).join(chosen, "__key")
    copy = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return kept.withColumn("__copy", copy).where("__copy = 1").select(documents.columns)
