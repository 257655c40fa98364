"""Articles in common plain layouts, written here and not by the generator that the extractor learns from."""

from __future__ import annotations

import pytest

from roadcast.llm import page_text

MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact us</a></li></ul>"
TOP, FOOT = f"<nav>{MENU}</nav>", "<footer><p>Copyright 2024 Example Press. All rights reserved.</p></footer>"
COMMENTS = "<div class='comments'><h3>Comments</h3><div class='comment'><p>Readerremark about this story</p></div></div>"

LAYOUTS = {
    "article, one paragraph": "<article><p>{text}</p></article>",
    "article, heading": "<article><h1>A title</h1><p>{text}</p></article>",
    "lines in a div": "<div class=text>{lines}</div>",
    "plain div": "<div><h1>A title</h1><p>{text}</p></div>",
    "content div": "<div id=content><h1>A title</h1><p>{text}</p></div>",
    "blog": "<div id='content'><div class='post hentry'><h2 class='entry-title'>A title</h2><div class='entry-content'><p>{text}</p></div></div></div>",
    "three paragraphs": "<div id=content><h1>A title</h1><p>{first}</p><p>{second}</p><p>{third}</p></div>",
}


@pytest.fixture(scope="module")
def extractor():
    return page_text.train_extractor()


@pytest.fixture(scope="module")
def texts(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang = 'en'").orderBy("doc_id").select("text").collect()
    plain = [" ".join(r.text.split()) for r in rows if r.text and "<" not in r.text and "&" not in r.text]
    return [t for t in plain if 60 <= len(t.split()) <= 400][:150]


def kept(text: str, found: str) -> float:
    words = found.split()
    return len(text.split()) <= len(words) and text in found or sum(w in set(words) for w in text.split()) / len(text.split())


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("after", ["", COMMENTS])
def test_article_is_kept(extractor, texts, layout, after):
    pages = []
    for text in texts:
        words = text.split()
        cut = len(words) // 3
        first, second, third = (" ".join(part) for part in (words[:cut], words[cut : 2 * cut], words[2 * cut :]))
        body = LAYOUTS[layout].format(text=text, first=first, second=second, third=third, lines=f"{first}<br>{second}<br>{third}")
        pages.append(f"<html><head><title>t</title></head><body>{TOP}{body}{after}{FOOT}</body></html>")
    found = page_text.extract(pages, extractor)
    assert sum(kept(text, page) >= 0.95 for text, page in zip(texts, found)) >= 0.98 * len(texts)
    assert sum("Contact us" in page or "Copyright 2024" in page or "Readerremark" in page for page in found) <= 0.02 * len(texts)


def test_article_in_a_table_cell(extractor, texts):
    pages = [f"<table><tr><td>{MENU}</td><td><p>{text}</p></td></tr></table>" for text in texts]
    found = page_text.extract(pages, extractor)
    assert sum(kept(text, page) >= 0.95 for text, page in zip(texts, found)) >= 0.98 * len(texts)
    assert sum("Contact us" in page for page in found) <= 0.02 * len(texts)
