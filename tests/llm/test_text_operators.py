"""Corpus operators on single texts, against brute force and known answers. All personal data,
credentials and pages here are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa

from roadcast.llm import decontamination, language, licenses, page_text, pseudonyms, quality
from roadcast.llm.textblocks import WordHasher, blocks, plain_words

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def _texts(seed: int, count: int, longest: int, words=WORDS) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choice(words) + dice.choice([" ", " ", "\n", "  "]) for _ in range(dice.randrange(longest))) for _ in range(count)]


def test_words_equal_in_text_have_equal_hashes():
    texts = ["a b\ta", "", None, "b", "é a"]
    hasher = WordHasher(plain_words())
    for size in (1, 1 << 20):  # one text per block, and all in one
        hashes = [h for block in blocks(pa.array(texts), size) for h in hasher.words(block).hashes.tolist()]
        names = [w for text in texts for w in (text or "").split()]
        assert len(hashes) == len(names)
        assert all((a == b) == (x == y) for a, x in zip(hashes, names) for b, y in zip(hashes, names))


def test_quality_counts_match_plain_counting():
    texts = _texts(1, 60, 80) + ["# $ a", "a\n\na\n \na", None, "x " * 5, "x " * 6]
    for text, row in zip(texts, quality.count_texts(pa.array(texts)).to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        }


def test_permutation_is_one_to_one_and_keyed():
    one, two = pseudonyms.Permutation(b"one"), pseudonyms.Permutation(b"two")
    for size in (1, 2, 97, 1000):
        assert sorted(one("n", i, size) for i in range(size)) == list(range(size))
    assert [one("n", i, 1000) for i in range(50)] != [two("n", i, 1000) for i in range(50)]


def test_pseudonyms_are_valid_and_linked():
    replacer = pseudonyms.Pseudonymiser(b"key")
    text, count = replacer.replace("4111 1111 1111 1111 and 4111111111111111, GB82WEST12345698765432, 2001-02-28, 28.02.2001, 10.1.2.3")
    one, two = re.findall(r"\d{4} \d{4} \d{4} \d{4}", text)[0], re.findall(r"\b\d{16}\b", text)[0]
    assert count == 6 and one.replace(" ", "") == two != "4111111111111111"
    assert pseudonyms.luhn_digit(two[:-1]) == two[-1]
    account = re.search(r"GB\d\d\w+", text)[0]
    assert pseudonyms.iban_digits("GB", account[4:]) == account[2:4]
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", text).groups()
    assert f"{day}.{month}.{year}" in text
    for invalid in ("4111111111111112", "2001-02-30", "300.1.1.1", "000-12-1234"):
        assert replacer.replace(invalid) == (invalid, 0)
    mail, _ = replacer.replace("Jo.Doe7@mail.example.org and jo.doe7@mail.example.org")
    assert mail.split(" and ")[0].lower() == mail.split(" and ")[1] and "doe" not in mail.lower()


def test_phone_numbers_are_linked_across_spellings():
    replacer = pseudonyms.Pseudonymiser(b"key")
    spellings = (
        ("49", "+49 151 12345678", "+4915112345678", "+49-151-1234-5678"),
        ("1", "+1 (555) 123-4567", "+15551234567", "(555) 123-4567", "555-123-4567"),
        ("351", "+351 912 345 678", "+351912345678"),
    )
    for code, *numbers in spellings:
        found = set()
        for number in numbers:
            text, count = replacer.replace(f"call {number} now")
            digits = re.sub(r"\D", "", text)
            assert count == 1 and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"call {number} now")
            found.add(digits if "+" in number else code + digits)
        assert len(found) == 1 and found.pop().startswith(code)
        assert re.sub(r"\D", "", numbers[0]) != re.sub(r"\D", "", replacer.replace(numbers[0])[0])


def test_leaks_match_exact_containment():
    names = [f"w{i}" for i in range(400)]
    items = [" ".join(random.Random(i).choices(names, k=5 + 7 * i)) for i in range(12)] + ["one two"]
    documents = []
    for i, item in enumerate(items * 4):
        words = item.split()
        if i % 3 == 1 and len(words) > 30:
            words[len(words) // 2] = "changed"
        if i % 3 == 2:
            words = words[: len(words) // 2]
        filler = random.Random(100 + i).choices(names, k=40 * (i % 11))
        documents.append(" ".join(filler + words + filler).upper() if i % 2 else " ".join(words))
    index = decontamination.ItemIndex(pa.array(range(len(items))), pa.array(items))

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for text, found in zip(documents, index.search(pa.array(documents)).to_pylist()):
        shares = {i: len(shingles(item) & shingles(text)) / len(shingles(item)) for i, item in enumerate(items)}
        assert {f["item_id"]: round(f["containment"], 6) for f in found} == {i: round(s, 6) for i, s in shares.items() if s >= 0.8}


def test_license_spans_with_changed_words():
    index = licenses.NoticeIndex(licenses.NOTICES)
    notice = licenses.NOTICES["MIT notice"].replace("free of charge", "at no cost").replace("merge,", "")
    text = f"Überschrift. {notice}. All RIGHTS reserved"
    found = index.search(pa.array([text, None, "nothing here", "all rights"])).to_pylist()
    assert [f["license"] for f in found[0]] == ["MIT notice", "all rights reserved"] and not any(found[1:])
    assert text[found[0][0]["start"] : found[0][0]["end"]] == notice
    assert 0.8 < found[0][0]["coverage"] < 1


def test_code_lengths_match_a_plain_walk_through_the_contexts():
    """The compiled tables give the same bits as looking up every context in turn."""
    texts = {"xx": _texts(5, 20, 40, ["ba", "bab", "aba"]), "yy": _texts(6, 20, 40, ["cda", "dac", "ab", "\u0434\u0430"])}
    fold = language.folding()
    counted, trees = {}, []
    for name, samples in texts.items():
        counted[name] = collections.Counter()
        for sample in samples:
            padded = b"   " + bytes(fold[list(sample.encode())])
            counted[name].update(padded[i : i + 4] for i in range(len(padded) - 3))
        grams = [int.from_bytes(gram, "big") for gram in counted[name]]
        trees.append(language.ContextTree(np.array(grams), np.array(list(counted[name].values()))))
    model = language.LanguageModel(list(texts), trees)

    def chance(counts, gram):
        escape = 1.0
        for used in (3, 2, 1, 0):
            seen = collections.Counter()
            for other, n in counts.items():
                if other[3 - used : 3] == gram[3 - used : 3]:
                    seen[other[3]] += n
            total = sum(seen.values()) + len(seen)
            if gram[3] in seen:
                return escape * seen[gram[3]] / total
            escape *= len(seen) / total if total else 1.0
        return escape / 256

    lines = ["babab cda", "", "Z\u0434\u0430 9", "ab"]
    (block,) = blocks(pa.array(lines))
    for number, counts in enumerate(counted.values()):
        for line, found in zip(lines, model.lengths(block)[:, number]):
            padded = b"   " + bytes(fold[list(line.encode())])
            bits = -sum(np.log2(chance(counts, padded[i : i + 4])) for i in range(len(padded) - 3))
            assert abs(found - bits) < 1e-3


def test_tables_find_every_key():
    keys = np.unique(np.random.default_rng(1).integers(1, 2**32, 50_000, dtype=np.uint32))
    table = language.Table(keys[::2], np.arange(len(keys[::2])))
    values, found = table.get(keys)
    assert found.tolist() == [i % 2 == 0 for i in range(len(keys))]
    assert values[::2].tolist() == list(range(len(keys[::2]))) and not values[1::2].any()


def test_close_languages_in_several_scripts(spark):
    """Invented languages: pairs share an alphabet and differ in which letters follow each other. One
    of each pair has few texts."""
    alphabets = {"la": "abcdefghijkl", "cy": "\u0430\u0431\u0432\u0433\u0434\u0435\u0436\u0437\u0438\u043a\u043b\u043c", "gr": "\u03b1\u03b2\u03b3\u03b4\u03b5\u03b6\u03b7\u03b8\u03b9\u03ba\u03bb\u03bc", "ja": "\u3042\u3044\u3046\u3048\u304a\u304b\u304d\u304f\u3051\u3053\u3055\u3057"}
    rows, held_out = [], []
    for script, letters in alphabets.items():
        for kind, texts in (("1", 60), ("2", 8)):
            dice = random.Random(script + kind)
            words = ["".join(dice.choices(letters, k=dice.randint(2, 6))) for _ in range(60)]
            made = [" ".join(dice.choices(words, k=30)) for _ in range(texts + 10)]
            rows += [(len(rows) + i, text, script + kind) for i, text in enumerate(made[10:])]
            held_out += [(text, script + kind) for text in made[:10]]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = model.predict(pa.array([text for text, _ in held_out])).field("lang_pred").to_pylist()
    assert found == [name for _, name in held_out]


def test_extractor_on_layouts_it_has_not_seen():
    model = page_text.train_extractor()
    scores = []
    for source in page_text.training_pages(100, seed=123):
        page = page_text.Page(source)
        wanted = collections.Counter(page.text(["data-article" in a for a in page.attributes]).split())
        got = collections.Counter(page_text.extract([source], model)[0].split())
        scores.append(2 * (wanted & got).total() / max(1, wanted.total() + got.total()))
    assert np.mean(scores) > 0.95


def test_extracted_text_is_clean():
    source = (
        "<html><head><title>no</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a><li><a href='/b'>More</a></ul></nav>"
        "<article><h1>Head &amp; line</h1><p>One <b>bold</b>\n  word<br>next" + " text" * 60 + "<p>Last &#233;nd" + " words" * 40 + "</article>"
        "<div class='comments'><p>I disagree with this</p></div><footer>&copy; someone</footer>"
    )
    (text,) = page_text.extract([source], page_text.train_extractor())
    assert text == "Head & line One bold word next" + " text" * 60 + " Last énd" + " words" * 40


def test_hidden_elements_end_without_their_end_tags():
    article = "<article><h1>Title</h1><p>" + "some words " * 60 + "</article>"
    starts = [
        "<html><head><title>no</title></head><body><form><select><option>A<option>B</select><button>Go</button></form>",
        "<html><head><meta charset=utf-8><title>no</title><style>p {}</style>",
        "<html><head><noscript><link href=x></noscript></head><body><div><select><option>A<option>B</div>",
        "<body><datalist><option>A<option>B</datalist><button><div>Go</div> on</button><svg><g><path d=''></g></svg>",
    ]
    for start in starts:
        page = page_text.Page(start + article)
        assert " ".join(text or "" for _, text in page.pieces).split() == ["Title", *["some", "words"] * 60]
    model = page_text.train_extractor()
    assert page_text.extract([start + article for start in starts[:2]], model) == ["Title " + "some words " * 59 + "some words"] * 2
