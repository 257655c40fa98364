"""License notices inside documents, with how much of a notice is there and where.

The notices' word runs are fingerprinted and winnowed into an inverted index: of every few
neighbouring fingerprints the smallest stands for all. Where a document's words hit the
index, the notice is aligned with the words around the hit, which tolerates changed,
missing and added words inside a band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.textblocks import WordHasher, blocks, folded_words

GRAM_WORDS = 3
WINNOW = 4
MIN_COVERAGE = 0.8

#: Wording of common license notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under "
        "the License."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL notice": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "MIT": "Released under the MIT License",
    "MIT notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "all rights reserved": "All rights reserved",
}

FINDINGS = "array<struct<license: string, coverage: double, start: long, end: long>>"


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every run of ``window`` hashes, the last of equals. A
    notice too short for more than one run keeps all its hashes."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(runs)) + window - 1 - runs.argmin(axis=1))


def align(notice: np.ndarray, words: np.ndarray, begins: np.ndarray, low: np.ndarray, high: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Most words of ``notice`` found in order near ``begins`` (one alignment per entry), and the
    position of the last one. ``step`` -1 reads ``words`` backwards; only words from ``low`` to
    before ``high`` count. Word i of the notice meets words up to ``band`` off its place."""
    band = max(2, len(notice) // 6)
    width = 2 * band + 1
    best = np.zeros((len(begins), width + 1), dtype=np.int32)
    for i, word in enumerate(notice):
        at = begins[:, None] + step * (i + np.arange(width) - band)
        inside = (at >= low[:, None]) & (at < high[:, None])
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        best[:, :-1] = np.maximum(best[:, :-1] + equal, best[:, 1:])
        best[:, :-1] = np.maximum.accumulate(best[:, :-1], axis=1)
    found = best[:, :-1].max(axis=1)
    return found, begins + step * (len(notice) - 1 + best[:, :-1].argmax(axis=1) - band)


class NoticeIndex:
    """Inverted index from winnowed fingerprints to their places in the notices."""

    def __init__(self, notices: dict[str, str]):
        self.names = list(notices)
        self.words, keys, places = [], [], []
        for number, block in enumerate(b for text in notices.values() for b in blocks(pa.array([text]))):
            words = WordHasher(folded_words()).words(block)
            hashes, _, _ = words.shingles(GRAM_WORDS)
            chosen = winnow(hashes, WINNOW)
            self.words.append(words.hashes)
            keys += hashes[chosen].tolist()
            places += [(number, int(place)) for place in chosen]
        order = np.argsort(np.array(keys, dtype=np.uint64))
        self.keys = np.array(keys, dtype=np.uint64)[order]
        self.places = np.array(places).reshape(-1, 2)[order]
        self.table = np.zeros(1 << 16, dtype=bool)
        self.table[self.keys & np.uint64(0xFFFF)] = True

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Notice numbers, and the words at which those notices would begin."""
        maybe = np.flatnonzero(self.table[hashes & np.uint64(0xFFFF)])
        left = np.searchsorted(self.keys, hashes[maybe], side="left")
        counts = np.searchsorted(self.keys, hashes[maybe], side="right") - left
        entry = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        notice, place = self.places[entry].T
        return notice, np.repeat(first[maybe], counts) - place

    def search(self, texts: pa.Array) -> pa.ListArray:
        """``FINDINGS`` for each text, by start."""
        hasher = WordHasher(folded_words())
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in blocks(texts):
            words = hasher.words(block)
            hashes, first, _ = words.shingles(GRAM_WORDS)
            notices, begins = self.hits(hashes, first)
            for notice in np.unique(notices):
                for text, found in self._matches(block, words, int(notice), np.unique(begins[notices == notice])):
                    rows[block.first + text].append(found)
        return pa.array([sorted(row, key=lambda f: (f["start"], f["license"])) for row in rows], pa.list_(FINDING))

    def _matches(self, block, words, notice: int, begins: np.ndarray):
        wanted = self.words[notice]
        # Hits that agree about where the notice begins, within the band, are one candidate.
        band = max(2, len(wanted) // 6)
        begins = begins[np.diff(begins, prepend=-(1 << 40)) > band]
        text = np.searchsorted(words.bounds, np.maximum(begins, 0) + len(wanted) // 2, side="right") - 1
        text = np.clip(text, 0, len(block) - 1)
        low, high = words.bounds[text], words.bounds[text + 1]
        found, last = align(wanted, words.hashes, begins, low, high, 1)
        _, start = align(wanted[::-1], words.hashes, begins + len(wanted) - 1, low, high, -1)
        covered = found / len(wanted)
        reported = -1
        for i in np.flatnonzero(covered >= MIN_COVERAGE):
            if start[i] <= reported:
                continue
            reported = last[i]
            body = block.data[block.offsets[text[i]] :]
            characters = [
                int(((body[: at - block.offsets[text[i]]] & 0xC0) != 0x80).sum()) for at in (words.starts[start[i]], words.ends[last[i]])
            ]
            yield int(text[i]), {"license": self.names[notice], "coverage": float(covered[i]), "start": characters[0], "end": characters[1]}


FINDING = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """``(doc_id, license, coverage, start, end)`` for every notice of which a document has at least
    80% of the words in order; the span is in characters, its end exclusive.

    Case and punctuation do not matter. Null texts have no findings, repeated rows each
    theirs. ``notices`` (name to wording) replaces the built-in ones; the index of all notices
    goes to every task, so it should stay within some megabytes.
    """
    index = NoticeIndex(notices or NOTICES)

    @F.arrow_udf(FINDINGS)
    def run(texts: pa.Array) -> pa.Array:
        return index.search(texts)

    searched = documents.select(F.col(id_column).alias("doc_id"), run.asNondeterministic()(F.col(text_column)).alias("found"))
    return searched.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
