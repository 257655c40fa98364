"""Main text of web pages: boosted trees over DOM nodes, decoded along the tree.

Every element gets features of its tag, attributes, text and links, its place in the page
and its siblings, and the trees give the odds that it belongs to the article. Decoding then
picks the most likely labelling of the whole page in which the article is made of whole
branches: an element inside it can only be article or removed, and nothing inside a removed
element comes back.

The classifier learns from pages that ``training_pages`` lays out at random in many common
styles, where the article is known.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.trees import BoostedTrees, fit_trees

TRAINING_PAGES = 1200
BATCH_NODES = 20_000
#: Log-odds against each branch that starts an article or is removed from the one around it.
BRANCH_COST = 1.0

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<([/!?]?)([a-zA-Z][^\s/>]*)?((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template head title svg select option textarea iframe button".split())
RAW = frozenset("script style textarea title".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Hidden elements that end where the next of their kind begins.
ENDS_HIDDEN = frozenset("option select button".split())
#: What may stand in a head; anything else begins the body.
HEAD_CONTENT = frozenset("base link meta title style script noscript template head html".split())
ENDS_SAME = {"li": ("ul", "ol", "menu"), "tr": ("table",), "td": ("tr",), "th": ("tr",), "dd": ("dl",), "dt": ("dl",)}

TAGS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li table tr td blockquote pre figure figcaption nav header footer aside form dl"
).split()
#: Parts of class, id and role values that tell what an element is for.
MARKS = (
    "ad ads advert article banner body breadcrumb comment content cookie consent copyright disqus entry footer form header legal login main "
    "menu meta modal nav newsletter notice page pager popup post promo related reply search share sidebar social sponsor story subscribe tags text toolbar widget"
).split()
MARK_NUMBER = {mark: number for number, mark in enumerate(MARKS)}
TAG_NUMBER = {tag: number for number, tag in enumerate(TAGS)}


class Page:
    """Block elements of a page in document order.

    Per element: ``tag``, ``parent``, ``attributes`` as text, and counts of its own and, after
    parsing, its whole branch. ``pieces`` has the texts with the element each belongs to; a piece of
    None is a line break. Inline elements are no nodes; their text belongs to the block around them.
    """

    def __init__(self, source: str):
        self.tag, self.parent, self.attributes = ["html"], [-1], [""]
        self.pieces: list[tuple[int, str | None]] = []
        self.links: list[int] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._parse(source)

    def _close(self, upto: int) -> None:
        del self._open[upto:]

    def _parse(self, source: str) -> None:
        at, anchors = 0, 0
        hidden: list[str] = []  # the open hidden element and what is open inside it
        end = len(source)
        while at < end:
            match = TOKEN.search(source, at)
            stop = match.start() if match else end
            if hidden == ["head"] and source[at:stop].strip():
                hidden = []
            if stop > at and not hidden:
                self._text(source[at:stop], anchors)
            if not match:
                break
            at = match.end()
            slash, name, rest = match.groups()
            if slash is None or name is None:
                if slash == "" and name is None:  # a lone "<" is text
                    if not hidden:
                        self._text("<", anchors)
                    at = match.start() + 1
                continue
            if slash in ("!", "?"):
                continue
            name = name.lower()
            if hidden == ["head"] and not slash and name not in HEAD_CONTENT:
                hidden = []
            if name in RAW and not slash:
                close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
                at = close.end() if close else end
            elif name == "body":
                hidden = []
                if not slash:
                    self._element(name, rest)
            elif name == "a":
                anchors = 0 if slash else 1
            elif name in INLINE:
                continue
            elif name in HIDDEN or hidden:
                if slash and name not in hidden and any(name == other for other, _ in self._open[1:]):
                    hidden = []  # the element around the hidden one ends
                    self._close(max(i for i, (other, _) in enumerate(self._open) if other == name))
                elif slash or name in ENDS_HIDDEN:
                    if name in hidden:
                        del hidden[len(hidden) - 1 - hidden[::-1].index(name) :]
                if not slash and name not in VOID and not rest.endswith("/"):
                    hidden.append(name)
            elif name in VOID:
                self.pieces.append((self._open[-1][1], None))
            elif slash:
                place = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == name), 0)
                if place:
                    self._close(place)
            elif name != "html":
                self._element(name, rest)
                anchors = 0

    def _element(self, name: str, rest: str) -> None:
        limits = ENDS_SAME.get(name)
        for i in range(len(self._open) - 1, 0, -1):
            other = self._open[i][0]
            if other == "p" and name in ENDS_PARAGRAPH or limits and other == name:
                self._close(i)
                break
            if limits and other in limits or not limits and other != "p":
                break
        self.tag.append(name)
        self.parent.append(self._open[-1][1])
        self.attributes.append(rest)
        self._open.append((name, len(self.tag) - 1))

    def _text(self, text: str, anchors: int) -> None:
        if "&" in text:
            text = html.unescape(text)
        self.pieces.append((self._open[-1][1], text))
        self.links.append(len(text) if anchors else 0)

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tag)
        parent = self.parent
        own, linked, words = [0] * n, [0] * n, [0] * n
        links = iter(self.links)
        for node, text in self.pieces:
            if text is not None:
                own[node] += len(text) if not text.isspace() else 0
                words[node] += text.count(" ")
                linked[node] += next(links)
        length, link, nodes, paragraphs, stops = own[:], linked[:], [1] * n, [tag == "p" for tag in self.tag], words[:]
        depth, children, place = [0] * n, [0] * n, [0] * n
        for node in range(1, n):
            up = parent[node]
            depth[node], place[node] = depth[up] + 1, children[up]
            children[up] += 1
        for node in range(n - 1, 0, -1):
            up = parent[node]
            length[up] += length[node]
            link[up] += link[node]
            nodes[up] += nodes[node]
            paragraphs[up] += paragraphs[node]
            stops[up] += stops[node]
        before, seen = [0] * n, 0
        for node in range(n):
            before[node] = seen
            seen += own[node]
        columns = np.array([own, length, link, nodes, paragraphs, depth, children, place, before, stops], dtype=np.float32)
        own_, length_, link_, nodes_, paragraphs_, depth_, children_, place_, before_, stops_ = columns
        up = np.maximum(np.array(parent), 0)
        total = max(1, seen)
        shape = np.stack(
            [
                np.log1p(own_), np.log1p(length_), link_ / (length_ + 1), length_ / nodes_, np.log1p(nodes_), paragraphs_, depth_, children_,
                place_, children_[up] - place_, length_ / (length_[up] + 1), length_ / total, before_ / total, stops_ / (length_ + 1),
                length_[up] / nodes_[up], link_[up] / (length_[up] + 1), paragraphs_[up],
            ],
            axis=1,
        )
        marks = np.zeros((n, 2 * len(MARKS) + 2 * len(TAGS)), dtype=np.float32)
        for node in range(n):
            tag = TAG_NUMBER.get(self.tag[node])
            if tag is not None:
                marks[node, 2 * len(MARKS) + tag] = 1
            if node and parent[node]:
                # What the elements around it are counts for an element too.
                around = marks[parent[node]]
                marks[node, len(MARKS) : 2 * len(MARKS)] = np.maximum(around[: len(MARKS)], around[len(MARKS) : 2 * len(MARKS)])
                wrapped = around[2 * len(MARKS) :]
                marks[node, 2 * len(MARKS) + len(TAGS) :] = np.maximum(wrapped[: len(TAGS)], wrapped[len(TAGS) :])
            if self.attributes[node]:
                for name, *values in ATTRIBUTE.findall(self.attributes[node]):
                    if name in ("class", "id", "role"):
                        for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower()):
                            number = MARK_NUMBER.get(word, MARK_NUMBER.get(word.removesuffix("s")))
                            if number is not None:
                                marks[node, number] = 1
        return np.concatenate((shape, marks), axis=1)

    def decode(self, odds: np.ndarray) -> list[bool]:
        """Most likely article labels, given the log-odds of every element.

        An element is outside the article (its branches may still enter it), inside, or removed
        from it with all its content. Scores are log-odds gained over "not article". Most
        articles are one branch with little to remove, so every change along the tree has a price.
        """
        n = len(self.tag)
        outside, inside = [0.0] * n, odds.tolist()
        for node in range(n - 1, 0, -1):
            up = self.parent[node]
            outside[up] += max(outside[node], inside[node] - BRANCH_COST)
            inside[up] += max(inside[node], -BRANCH_COST)
        enters = [i > o + BRANCH_COST for i, o in zip(inside, outside)]
        written = {node for node, text in self.pieces if text and not text.isspace()}
        if written and not self._labels(enters, inside)[1]:
            # One article is expected and costs nothing: the likeliest branch with text of its own in it.
            for node in sorted(written, reverse=True):
                while self.parent[node] >= 0 and self.parent[node] not in written:
                    node = self.parent[node]
                    written.add(node)
            enters[max(sorted(written), key=inside.__getitem__)] = True
        return self._labels(enters, inside)[0]

    def _labels(self, enters: list[bool], inside: list[float]) -> tuple[list[bool], int]:
        """Article labels, and their number, if branches start where ``enters`` says."""
        state = [0] * len(enters)
        for node, enter in enumerate(enters):
            above = state[self.parent[node]] if node else 0
            if above == 0:
                state[node] = int(enter)
            else:
                state[node] = 1 if above == 1 and inside[node] > -BRANCH_COST else 2
        return [s == 1 for s in state], state.count(1)

    def text(self, chosen: list[bool]) -> str:
        """Text of the chosen elements in page order, every run of white space as one space."""
        parts, last = [], -1
        for node, text in self.pieces:
            if chosen[node]:
                if text is None or node != last:
                    parts.append(" ")
                parts.append(text or "")
                last = node
        return " ".join("".join(parts).split())


def extract(sources: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty if there is none."""
    out: list[str] = []
    first = 0
    while first < len(sources):
        pages, rows, size = [], [], 0
        while first < len(sources) and size < BATCH_NODES:
            page = Page(sources[first])
            pages.append(page)
            rows.append(page.features())
            size += len(page.tag)
            first += 1
        odds = model.score(np.concatenate(rows))
        at = 0
        for page in pages:
            out.append(page.text(page.decode(odds[at : at + len(page.tag)])))
            at += len(page.tag)
    return out


class _Layout:
    """Writes one random page; elements of the article carry ``data-article``."""

    def __init__(self, dice: random.Random):
        self.dice = dice

    def words(self, low: int, high: int) -> str:
        count = self.dice.randint(low, high)
        text = " ".join("".join(self.dice.choices("abcdefghilmnoprstuv", k=self.dice.randint(2, 9))) for _ in range(count))
        return text.capitalize() + self.dice.choice([".", "", ".", "!"])

    def named(self, tags: str, names: str, content: str) -> str:
        """An element with one of the tags, and usually one of the names as class or id."""
        tag = self.dice.choice(tags.split())
        where = self.dice.choice(["class", "class", "id"])
        affix = self.dice.choice(["", "", "site-", "main-" if "main" not in names else "", "box-"])
        named = f' {where}="{affix}{self.dice.choice(names.split())}"' if tag == "div" or self.dice.random() < 0.5 else ""
        return f"<{tag}{named}>{content}</{tag}>"

    def menu(self) -> str:
        items = "".join(f'<li><a href="/{i}">{self.words(1, 3)}</a></li>' for i in range(self.dice.randint(3, 12)))
        return self.dice.choice([f"<ul>{items}</ul>", items.replace("<li>", "").replace("</li>", " ")])

    def paragraphs(self, low: int, high: int, longest: int = 120) -> str:
        return "".join(f"<p>{self.words(3, self.dice.choice([12, 40, longest]))}</p>" for _ in range(self.dice.randint(low, high)))

    def clutter(self) -> str:
        """Something that is never part of the article."""
        kind = self.dice.randrange(9)
        if kind == 0:
            return self.named("div aside", "ad ads advert sponsor promo banner", self.words(3, 25))
        if kind == 1:
            return self.named("aside div", "sidebar widget related", f"<h3>{self.words(1, 4)}</h3>" + self.dice.choice([self.menu(), self.paragraphs(1, 3, 40)]))
        if kind == 2:
            return self.named("div", "cookie-notice consent cookie-banner notice legal-notice popup", f"<p>{self.words(8, 40)}</p>")
        if kind == 3:
            return f'<form action="/s">{self.words(1, 6)}<input name="q"><label>{self.words(1, 5)}</label></form>'
        if kind == 4:
            return self.named("div ul", "share social share-buttons tags", self.menu())
        if kind == 5:
            posts = "".join(self.named("div li", "comment reply", self.paragraphs(1, 3, 60)) for _ in range(self.dice.randint(1, 8)))
            return self.named("div section", "comments comment-list reader-comments disqus", f"<h3>{self.words(1, 3)}</h3>{posts}")
        if kind == 6:
            return self.named("div section", "newsletter subscribe login search", f"<p>{self.words(4, 20)}</p>")
        if kind == 7:
            return self.named("nav div", "breadcrumb menu pager toolbar", self.menu())
        return self.named("div section aside", "related promo related-posts", f"<h2>{self.words(1, 4)}</h2>{self.menu()}")

    def plain_article(self) -> str:
        """An article of one or two paragraphs, or of lines in the element around them, without much markup."""
        heading = f"<h1>{self.words(2, 10)}</h1>" if self.dice.random() < 0.4 else ""
        longest = self.dice.choice([60, 150, 400])
        if self.dice.random() < 0.35:
            text = self.dice.choice(["<br>", "<br><br>", "<br/>\n"]).join(self.words(10, longest) for _ in range(self.dice.randint(1, 6)))
        else:
            text = "".join(f"<p>{self.words(15, longest)}</p>" for _ in range(self.dice.choice([1, 1, 1, 2])))
        name = self.dice.choice(["", "", ' id="content"', ' class="content"', ' class="text"', ' class="post hentry"', ' class="entry-content"', ' id="main"'])
        start, end = self.dice.choice([("<article>", "</article>"), ("<main>", "</main>"), *[(f"<div{name}>", "</div>")] * 4])
        whole = f"{start}{heading}{text}{end}"
        if self.dice.random() < 0.3:
            whole = f"<div{name}>{whole}</div>"
        return re.sub(r"<(?!br)(\w+)", r"<\1 data-article", whole)

    def table_page(self) -> str:
        """Menu and article side by side in the cells of a table."""
        text = "".join(f"<p>{self.words(15, 200)}</p>" for _ in range(self.dice.choice([1, 1, 2, 5])))
        if self.dice.random() < 0.3:
            text = self.words(20, 300)
        heading = f"<h1>{self.words(2, 10)}</h1>" if self.dice.random() < 0.4 else ""
        article = re.sub(r"<(\w+)", r"<\1 data-article", f"<td>{heading}{text}</td>")
        cells = f"<td>{self.menu()}</td>{article}" + f"<td>{self.menu()}</td>" * (self.dice.random() < 0.3)
        return f"<html><body><table><tr>{cells}</tr></table></body></html>"

    def article(self) -> str:
        if self.dice.random() < 0.3:
            return self.plain_article()
        parts = [f"<h1>{self.words(3, 12)}</h1>"] if self.dice.random() < 0.8 else []
        if self.dice.random() < 0.2:  # a short one
            parts.append(f"<p>{self.words(1, 12)}</p>")
        for _ in range(0 if len(parts) == 2 else self.dice.randint(1, 9)):
            extra = self.dice.random()
            parts.append(self.paragraphs(1, 3))
            if extra < 0.15:
                parts.append(f"<h2>{self.words(2, 8)}</h2>")
            elif extra < 0.25:
                parts.append("<ul>" + "".join(f"<li>{self.words(3, 20)}</li>" for _ in range(4)) + "</ul>")
            elif extra < 0.3:
                parts.append(f"<blockquote><p>{self.words(8, 40)}</p></blockquote>")
            elif extra < 0.35:
                parts.append(f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>")
        body = re.sub(r"<(\w+)", r"<\1 data-article", "".join(parts))
        if self.dice.random() < 0.25:
            cut = body.rfind("<p", 0, max(3, len(body) // 2))
            body = body[: max(cut, 0)] + self.clutter() + body[max(cut, 0) :]
        if self.dice.random() < 0.2:
            body += self.clutter()
        if self.dice.random() < 0.1:
            return body
        whole = self.named("article article main section div div", "content post entry article story post-content article-body main-text", body)
        return re.sub(r"^<(\w+)", r"<\1 data-article", whole)

    def page(self) -> str:
        def some(limit: int) -> str:
            return "".join(self.clutter() for _ in range(self.dice.randint(0, limit)))

        if self.dice.random() < 0.06:
            return self.table_page()
        top = self.named("nav header header div", "header menu nav navigation", self.words(1, 4) * self.dice.randint(0, 1) + self.menu())
        foot = self.named("footer footer div", "footer copyright", self.words(2, 30) + self.menu() * self.dice.randint(0, 1))
        if self.dice.random() < 0.1:  # nothing but the article
            return f"<html><body>{self.article()}</body></html>" if self.dice.random() < 0.5 else self.article()
        middle = some(2) + self.article() + some(3)
        if self.dice.random() < 0.5:
            middle = self.named("div main", "page wrapper content container", middle)
        return f"<html><head><title>x</title></head><body>{top}{middle}{foot}</body></html>"


def training_pages(count: int = TRAINING_PAGES, seed: int = 11) -> list[str]:
    """Random pages of invented words in which ``data-article`` marks the article's elements."""
    dice = random.Random(seed)
    return [_Layout(dice).page() for _ in range(count)]


def train_extractor(pages: list[str] | None = None) -> BoostedTrees:
    """Fit the node classifier on marked pages, by default ``TRAINING_PAGES`` random ones."""
    parsed = [Page(source) for source in (training_pages() if pages is None else pages)]
    rows = np.concatenate([page.features() for page in parsed])
    labels = np.array(["data-article" in a for page in parsed for a in page.attributes], dtype=np.float64)
    return fit_trees(rows, labels)


RESULT = "struct<text: string, n_chars: long>"


def page_texts(pages: DataFrame, model: BoostedTrees | None = None, html_column: str = "html", text_column: str = "text", count_column: str = "n_chars") -> DataFrame:
    """The pages with their main text and its number of characters added; columns of these names
    are replaced. A null or empty page has an empty text. Rows stay as they are otherwise."""
    trained = model or train_extractor()

    @F.arrow_udf(RESULT)
    def run(sources: pa.Array) -> pa.Array:
        texts = extract([source or "" for source in sources.to_pylist()], trained)
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["text", "n_chars"])

    result = "__page_text"
    read = pages.withColumn(result, run.asNondeterministic()(F.col(html_column)))
    return read.withColumns({text_column: F.col(f"{result}.text"), count_column: F.col(f"{result}.n_chars")}).drop(result)
