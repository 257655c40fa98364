"""Byte-pair encoding of texts and decoding of token ids, in linear time.

Merging pairs one by one costs more the longer a word is. Here an Aho-Corasick automaton
finds the longest token that begins at every position of a word in one pass, and the word
is covered from left to right. Two tokens may stand next to each other only if merging the
text of both gives just these two again; such pairs are looked up in a table, which fills
as pairs are met. Where a token does not fit, the next shorter one that begins there is
tried, and where none is left the last token is taken back. A position given up is never
tried again, as the tokens before it are the only ones that can end there.

All new words of about a megabyte of text go through these steps together, as array
operations; words met before are looked up. The vocabulary is a file of the ``tokenizers`` library, whose own normaliser and
word splitter prepare the words.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WHITE_SPACE = " \t\n\v\f\r"
#: Texts encoded together, in bytes.
SLICE_BYTES = 1 << 20
#: Letters of new words that go through the automaton together; its matches take far more memory than the words.
LETTERS_TOGETHER = 1 << 19
#: Entries after which the tables of token pairs and of known words start anew, so that they stay small.
MAX_KNOWN = 1 << 17
NEVER = 1 << 62
#: Follows every word in the automaton's input; tokens that end a word include it.
WORD_END = "\0"
#: A private character that stands alone between runs of text.
MARK = "\ue000"


def spread(starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the chosen groups' members one after the other, and where each group begins."""
    bounds = np.concatenate(([0], np.cumsum(sizes[chosen])))
    return np.arange(bounds[-1]) + np.repeat(starts[chosen] - bounds[:-1], sizes[chosen]), bounds


class PairEncoder:
    """A vocabulary with word ends, as the JSON text of its file."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model, suffix = file["model"], file["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("continuing_subword_prefix") or model.get("unk_token") or file.get("decoder"):
            raise ValueError("only byte-pair vocabularies with word ends and without a decoder are supported")
        if any(token["normalized"] or token["lstrip"] or token["rstrip"] or token["single_word"] for token in file["added_tokens"]):
            raise ValueError("special tokens must stand for their exact text")
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self._special_pattern = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        library = Tokenizer.from_str(vocabulary)
        self._normalise, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._mark = self._split(MARK)[0][0]
        # Printable ASCII needs no library call: it is only lower-cased and cut by the file's pattern.
        printable = string.digits + string.ascii_letters + string.punctuation
        self._ascii_words = None
        if self._normalise(printable) == printable.lower():
            self._ascii_words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._read_merges(model, suffix)
        self._compatible: dict[int, bool] = {}
        self._forget_words()

    def _read_merges(self, model: dict, suffix: str) -> None:
        """Fill the automaton with every token that merging can produce."""
        ids = model["vocab"]
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: order of its merge, left and right half
        for order, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = order
            self.parts.setdefault(whole, (order, *pair))
        self.length = np.zeros(max(ids.values()) + 1, np.int64)
        self.shorter = np.full(len(self.length), -1)
        self.automaton = ahocorasick.Automaton()
        for text, token in ids.items():
            ends = text.endswith(suffix) and text != suffix
            symbols = text[: -len(suffix)] if ends else text
            if len(symbols) > 1 and (token not in self.parts or self._first_crossing(*self.parts[token][1:]) != self.parts[token][0]):
                continue
            symbols += WORD_END * ends
            self.length[token] = len(symbols)
            self.automaton.add_word(symbols, token)
        for symbols, token in self.automaton.items():
            prefixes = (self.automaton.get(symbols[:size], -1) for size in range(len(symbols) - 1, 0, -1))
            self.shorter[token] = next((p for p in prefixes if p >= 0), -1)
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stand at one end of a token while it is being merged, from the last to
        the first, each with the order of the merge that uses it up."""
        found, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until, token = self.parts[token][0], self.parts[token][side]
            found.append((token, until))
        return found

    def _first_crossing(self, left: int, right: int) -> int:
        """Order of the first merge across the border of two tokens when both are merged side by
        side; ``NEVER`` if there is none. Of equal merges the leftmost goes first."""
        first, merges, right_edge = NEVER, self.merges, self._edge(right, 1)
        for a, a_until in self._edge(left, 2):
            for b, b_until in right_edge:
                order = merges.get((a, b), NEVER)
                if order < a_until and order <= b_until:
                    first = min(first, order)
        return first

    def _fits(self, pair: int) -> bool:
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= MAX_KNOWN:
                self._compatible.clear()
            known = self._compatible[pair] = self._first_crossing(pair >> 32, pair & 0xFFFFFFFF) == NEVER
        return known

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the text of both tokens is encoded as just these two."""
        pairs, at = np.unique((left << 32) | right, return_inverse=True)
        return np.fromiter(map(self._fits, pairs.tolist()), bool, len(pairs))[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, given in the byte alphabet of the vocabulary, one after the
        other, and how many each word has. One step moves every unfinished word on by one try."""
        text = "".join([word + WORD_END for word in words])
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        longest = np.full(len(text) + 1, -1)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        longest[found[:, 0] + 1 - self.length[found[:, 1]]] = found[:, 1]  # the last one written is the longest

        chosen, before = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)  # by position: its token, the last token's position
        used, given_up = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool)
        at = np.concatenate(([0], stops))[:-1]
        filled = stops - at > 1
        at, stop = at[filled], stops[filled]
        token, last = longest[at], np.full(len(at), -1)
        while len(at):
            stuck = token < 0
            if stuck.any():
                given_up[at[stuck]] = True
                back = last[stuck]
                at[stuck], token[stuck], last[stuck] = back, chosen[back], before[back]
                used[back] = False
            end = at + self.length[token]
            fits = ~given_up[end]
            check = fits & (last >= 0)
            fits[check] = self.compatible(chosen[last[check]], token[check])
            here = at[fits]
            chosen[here], before[here], used[here] = token[fits], last[fits], True
            last[fits], at[fits] = here, end[fits]
            token = np.where(fits, longest[end], self.shorter[token])
            going = at < stop
            at, stop, token, last = at[going], stop[going], token[going], last[going]
        places = np.flatnonzero(used)
        return chosen[places], np.diff(np.searchsorted(places, np.concatenate(([0], stops))))

    def split_runs(self, runs: list[str]) -> list[list[str | int]]:
        """Words of runs of text without white space, and special tokens by their ids."""
        words: list[list[str | int]] = [[] for _ in runs]
        others = []
        for i, run in enumerate(runs):
            if self._special_pattern.search(run) or MARK in run:
                at = 0
                for match in self._special_pattern.finditer(run):
                    words[i] += [word for word, _ in self._split(self._normalise(run[at : match.start()]))]
                    words[i].append(self.special[match.group()])
                    at = match.end()
                words[i] += [word for word, _ in self._split(self._normalise(run[at:]))]
            elif self._ascii_words and run.isascii() and run.isprintable():
                words[i] = self._ascii_words(run.lower())
            else:
                others.append(i)
        # One library call splits all other runs, with a mark between them.
        current, at = [], iter(others)
        for word, _ in self._split(self._normalise("".join([f" {MARK} {runs[i]}" for i in others]))):
            if word == self._mark:
                current = words[next(at)]
            else:
                current.append(word)
        return words

    def _forget_words(self) -> None:
        self._numbers: dict[str | int, int] = {}
        self._tokens, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _known_tokens(self, split: list[list[str | int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each word, and where every number's tokens begin and how many they are.
        Words without a number get the next one and are encoded."""
        if len(self._numbers) >= MAX_KNOWN:
            self._forget_words()
        numbers, known = self._numbers, len(self._numbers)
        word_of = np.fromiter((numbers.setdefault(word, len(numbers)) for words in split for word in words), np.int64)
        new = list(islice(reversed(numbers), len(numbers) - known))[::-1]
        # A special token stands in the list of words as an empty word, and is put in afterwards.
        plain = [word if isinstance(word, str) else "" for word in new]
        ends = np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))
        cuts = [0, *(np.flatnonzero(np.diff(ends // LETTERS_TOGETHER)) + 1).tolist(), len(plain)]
        tokens, sizes = map(np.concatenate, zip(*[self.encode_words(plain[a:b]) for a, b in zip(cuts, cuts[1:])]))
        special = [i for i, word in enumerate(new) if not isinstance(word, str)]
        tokens = np.insert(tokens, np.cumsum(sizes)[special], [new[i] for i in special]) if special else tokens
        sizes[special] = 1
        self._tokens = np.concatenate((self._tokens, tokens.astype(np.int32)))
        self._sizes = np.concatenate((self._sizes, sizes))
        return word_of, np.cumsum(self._sizes) - self._sizes, self._sizes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; each different word of a slice is encoded once."""
        parts = [self._encode_slice(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        runs = pc.split_pattern_regex(texts, f"[{WHITE_SPACE}]+")
        coded = runs.flatten().dictionary_encode()
        split = self.split_runs(coded.dictionary.to_pylist())
        word_of, starts, sizes = self._known_tokens(split)
        at, bounds = spread(starts, sizes, word_of)  # tokens of the different runs
        run_words = np.fromiter(map(len, split), np.int64, len(split))
        run_bounds = bounds[np.concatenate(([0], np.cumsum(run_words)))]
        places, ends = spread(run_bounds[:-1], np.diff(run_bounds), coded.indices.to_numpy())
        offsets = runs.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]].astype(np.int32)), pa.array(self._tokens[at[places]]))


class TokenTexts:
    """Decoding table: the texts of all tokens in one buffer, and the offset of each."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        ids = file["model"]["vocab"] | {token["content"]: token["id"] for token in file["added_tokens"]}
        texts = [b""] * (max(ids.values()) + 1)
        for text, token in ids.items():
            texts[token] = text.encode()
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int32)
        self.data = b"".join(texts)
        self.known = np.array([bool(t) for t in texts])

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """The tokens' texts joined by spaces; ids outside the vocabulary are left out."""
        table = pa.StringArray.from_buffers(len(self.known), pa.py_buffer(self.offsets), pa.py_buffer(self.data))
        ids = ids.fill_null(pa.scalar([], ids.type))
        flat, offsets = pc.fill_null(ids.flatten(), -1).to_numpy(), ids.offsets.to_numpy()
        inside = (flat >= 0) & (flat < len(self.known))
        inside[inside] = self.known[flat[inside]]
        upto = np.concatenate(([0], np.cumsum(inside)))[offsets - offsets[0]]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), table.take(pa.array(flat[inside]))), " ")


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes; null reads as the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(row, end - row)
        row = end


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> PairEncoder:
    """The encoder, built once in each Python process."""
    return PairEncoder(vocabulary)


@lru_cache(maxsize=1)
def texts_of(vocabulary: str) -> TokenTexts:
    """The decoding table, built once in each Python process."""
    return TokenTexts(vocabulary)


def token_ids(text: Column, vocabulary: str) -> Column:
    """Token ids of a text as ``array<int>``; a null text has none."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return encoder_of(vocabulary).encode(texts)

    return run(text)


def token_text(ids: Column, vocabulary: str) -> Column:
    """The text of token ids: the tokens joined by spaces, word ends and special tokens included."""

    @F.arrow_udf("string")
    def run(values: pa.Array) -> pa.Array:
        return texts_of(vocabulary).decode(values)

    return run(ids)


def encode_documents(documents: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """All rows with their ``token_ids`` and the ``decoded`` text, which replace columns of these names.

    ``vocabulary`` is the content of the file. Strings of special tokens in a text become these
    tokens. Null, empty and blank texts have no tokens and decode to the empty text. Repeated rows
    are encoded each; an empty table stays empty.
    """
    encoded = documents.withColumn("token_ids", token_ids(F.col(text_column), vocabulary))
    return encoded.withColumn("decoded", token_text(F.col("token_ids"), vocabulary))
