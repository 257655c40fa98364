"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadcast.llm import jobs, pair_encoding


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def library_result(vocabulary, texts):
    library = Tokenizer.from_str(vocabulary)
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


def random_texts(alphabet, count, longest):
    draw = random.Random(5)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, longest))) for _ in range(count)]


ODD = [
    None, "", " \n\t", "a", "a" * 5000, "it's DON'T we'll 'S", "<|endoftext|>x <|ENDOFTEXT|> e<|startoftext|>́ ́a", "<|endoftext|><|endoftext|>",
    "Σίσυφος ΣΑΣ 漢字 x　y\u0085z\x1cq\x00w", "é é 😀😀 ﬁ İ", " ab ",
]


def test_same_as_library(vocabulary):
    texts = ODD + random_texts("abthein'<|>éß漢😀 \n\x1fΣA1", 2000, 60) + random_texts("theainorsw", 2000, 80)
    texts += random_texts([chr(c) for c in range(0x20, 0x3000)], 1000, 30)
    ids, decoded = library_result(vocabulary, texts)
    found = pair_encoding.PairEncoder(vocabulary).encode(pa.array(texts))
    assert found.to_pylist() == ids
    assert pair_encoding.TokenTexts(vocabulary).decode(found).to_pylist() == decoded


def test_unknown_ids_are_left_out(vocabulary):
    ids = pa.array([[320, None, -1, 10**6, 320], None, []], pa.list_(pa.int32()))
    assert pair_encoding.TokenTexts(vocabulary).decode(ids).to_pylist() == ["a</w> a</w>", "", ""]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        pair_encoding.PairEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8"))


def test_documents(spark, sf_small, vocabulary):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    ids, decoded = library_result(vocabulary, list(texts.values()))
    rows = {r.doc_id: r for r in jobs.encoded_documents(spark, sf_small).collect()}
    assert len(rows) == len(texts)
    for doc_id, own, text in zip(texts, ids, decoded):
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, own)), text)]
        assert [rows[doc_id].n_tokens, rows[doc_id].ids_sha256, rows[doc_id].decoded_sha256] == [len(own), *digests]


def test_clashing_columns_and_empty_table(spark, vocabulary):
    schema = "doc_id long, text string, token_ids string, decoded int"
    rows = [(1, "a b", "x", 1), (1, "a b", "x", 1), (None, None, None, None)]
    result = pair_encoding.encode_documents(spark.createDataFrame(rows, schema), vocabulary).collect()
    assert sorted((list(r.token_ids), r.decoded) for r in result) == [([], ""), ([320, 321], "a</w> b</w>"), ([320, 321], "a</w> b</w>")]
    assert pair_encoding.encode_documents(spark.createDataFrame([], schema), vocabulary).count() == 0


def test_new_words_are_encoded_in_small_groups(vocabulary, monkeypatch):
    """The words of one slice never all go through the automaton at once."""
    texts = [" ".join(random_texts("theainorsw", 400, 12)), "<|endoftext|> " + "ab" * 300]
    encoder, letters = pair_encoding.PairEncoder(vocabulary), []

    def encode(words, together=encoder.encode_words):
        letters.append(sum(map(len, words)))
        return together(words)

    monkeypatch.setattr(pair_encoding, "LETTERS_TOGETHER", 1000)
    monkeypatch.setattr(encoder, "encode_words", encode)
    assert encoder.encode(pa.array(texts)).to_pylist() == library_result(vocabulary, texts)[0]
    assert len(letters) > 2 and max(letters) < 2000
    assert encoder.encode(pa.array([None, " "])).to_pylist() == [[], []]
