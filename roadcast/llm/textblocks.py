"""Vectorised word and shingle hashing over Arrow string columns.

A column is cut into blocks of whole texts of about ``BLOCK_BYTES`` bytes, so the
working arrays stay small whatever the batch size; a longer text forms a block of
its own. Inside a block every step is an array operation over all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value per byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def plain_words() -> np.ndarray:
    """Byte table for words as runs of anything but ASCII white space, case kept."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1
    table[list(_SPACES)] = 0
    return table


def folded_words() -> np.ndarray:
    """Byte table for words as runs of letters and digits with ASCII case folded.
    Bytes of non-ASCII characters count as letters."""
    table = np.zeros(256, dtype=np.uint8)
    for byte in range(256):
        if byte >= 0x80 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 0x80 else byte
    return table


@dataclass
class Block:
    """Some whole texts: ``data`` holds their bytes, text i spans
    ``offsets[i]:offsets[i + 1]``; ``first`` is the row number of text 0."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Number of set positions of a byte mask in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of a string column; null reads as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class WordHasher:
    """Finds words in blocks and hashes them; keeps its power tables between blocks."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.values = _byte_values()
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            with np.errstate(over="ignore"):
                for name, factor in (("powers", _MULTIPLIER), ("inverses", _INVERSE)):
                    steps = np.full(size + 1, factor & _MASK, dtype=np.uint64)
                    steps[0] = 1
                    setattr(self, name, np.cumprod(steps))

    def words(self, block: Block) -> Words:
        """Start, end, text number and 64-bit hash of every word of a block."""
        size = len(block.data)
        self._grow(size)
        folded = self.table[block.data]
        inside = np.zeros(size + 2, dtype=bool)
        inside[1:-1] = folded != 0
        cut = np.zeros(size + 1, dtype=bool)
        cut[block.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        with np.errstate(over="ignore"):
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(self.values[folded] * self.powers[:size], out=sums[1:])
            hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        bounds = np.searchsorted(starts, block.offsets)
        return Words(starts, ends, hashes, bounds)


@dataclass
class Words:
    """Words of a block; those of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, the word each begins with, and
        bounds per text. A text with fewer words has one shingle of all of them;
        one without words has none."""
        counts = np.diff(self.bounds)
        taken = np.where(counts == 0, 0, np.maximum(counts - length + 1, 1))
        bounds = np.concatenate(([0], np.cumsum(taken)))
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], taken)
        last = np.repeat(self.bounds[1:], taken)
        padded = np.concatenate((self.hashes, np.zeros(length, dtype=np.uint64)))
        hashes = np.zeros(len(first), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for step in range(length):
                at = first + step
                hashes = hashes * np.uint64(_MULTIPLIER) + np.where(at < last, padded[at], np.uint64(step + 1))
        return mix(hashes), first, bounds
