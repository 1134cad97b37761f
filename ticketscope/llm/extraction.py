"""Main text of web pages by boosted trees over DOM nodes.

Every element that may stand apart gets features of its subtree (text density, links,
punctuation), attributes, depth and siblings, and boosted trees give the log
odds that it holds main text.  Decoding picks the likeliest set of elements
in which no element is kept inside a dropped one.

Such elements are blocks, elements of the page's own making, inline elements
whose name says what they are (an advert inside a sentence), and loose text
between blocks.

The trees are trained on composed pages: articles in many layouts, with the
navigation, notices, adverts, forms and comments that surround them, named
as web pages usually name them and sometimes not named at all.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketscope.llm.boosting import BoostedTrees

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style noscript template title svg iframe object textarea select button".split())
BLOCKS = set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: Text directly in these is an element of its own.
HOLDERS = set("html article div main section".split())
#: An element that starts closes an open one of these, up to the barriers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Words of tag names, classes, ids and roles, by what they usually mark.
NAMES = {
    "main": "article main content post entry story body text maincontent",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs toc tabs pagination pager links",
    "edge": "header footer masthead banner copyright bottom top contentinfo",
    "side": "aside sidebar side widget related recommended complementary rail teaser popular",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion affiliate",
    "notice": "cookie consent notice gdpr popup modal overlay newsletter subscribe alert",
    "form": "form search login signup register input field",
    "comment": "comment comments disqus reply replies discussion respond reviews",
}
GROUP = {word: k for k, words in enumerate(NAMES.values()) for word in words.split()}
PUNCTUATION = re.compile(r"[.,;:!?]")
WORDS = re.compile(r"[a-z]+")


def is_block(tag: str) -> bool:
    return tag in BLOCKS or "-" in tag


class Dom(HTMLParser):
    """Elements of a page and the text runs in them, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.groups = ["html"], [-1], [0], [set()]
        #: Element, line and text of each run.  Lines end where blocks do.
        self.runs: list[tuple[int, int, list[str]]] = []
        self.links, self.inner_tags = [0], [0]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden, self.linked = 0, 0
        self.fresh, self.line, self.loose = True, 0, {}
        self.feed(html)
        self.close()

    def _element(self, tag: str, groups: set[int]) -> int:
        parent = self.open[-1][1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.groups.append(groups)
        self.links.append(0)
        self.inner_tags.append(0)
        return len(self.tags) - 1

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag == "body":
            self._pop({"head"}, set())
        if tag in ("html", "body"):  # often left out, so never elements of their own
            return
        node = self.open[-1][1]
        self.inner_tags[node] += 1
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        groups = {GROUP[w] for w in WORDS.findall(f"{tag} {named}".lower()) if w in GROUP}
        if is_block(tag):
            self.fresh = True
            self._pop({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self._pop(*CLOSES[tag])
        if tag not in VOID and (is_block(tag) or groups):
            node = self._element(tag, groups)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.open.append((tag, node))
            self.hidden += tag in HIDDEN
            self.linked += tag == "a"

    def _pop(self, tags: set[str], barriers: set[str]) -> None:
        """Closes the innermost open element of ``tags`` and all inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.open[k][0]
            if tag in tags:
                for name, _ in self.open[k:]:
                    self.hidden -= name in HIDDEN
                    self.linked -= name == "a"
                    self.fresh |= is_block(name)
                del self.open[k:]
                return
            if tag in barriers:
                return

    def handle_endtag(self, tag):
        self._pop({tag}, set() if is_block(tag) or tag in HIDDEN else BLOCKS)

    def handle_data(self, data):
        if self.hidden or (self.fresh and not data.strip()):
            return
        node = self.open[-1][1]
        if self.fresh:
            self.fresh, self.line, self.loose = False, self.line + 1, {}
        if self.tags[node] in HOLDERS:
            if node not in self.loose:
                self.loose[node] = self._element("#text", set())
            node = self.loose[node]
        if not self.runs or self.runs[-1][:2] != (node, self.line):
            self.runs.append((node, self.line, []))
        self.runs[-1][2].append(data)
        if self.linked:
            self.links[node] += len(data)

    def blocks(self) -> list[tuple[int, str]]:
        """Text runs with their element, white space made single."""
        return [(node, " ".join("".join(parts).split())) for node, _, parts in self.runs]

    def text(self, kept: list[bool]) -> str:
        """One line for each block with text in elements that are ``kept``."""
        lines: dict[int, list[str]] = {}
        for node, line, parts in self.runs:
            if kept[node]:
                lines.setdefault(line, []).extend(parts)
        joined = (" ".join("".join(parts).split()) for parts in lines.values())
        return "\n".join(line for line in joined if line)


def features(dom: Dom, blocks: list[tuple[int, str]]) -> np.ndarray:
    """One row per element."""
    n, parents = len(dom.tags), dom.parents
    own, marks, first = [0] * n, [0] * n, [0] * n
    seen = 0
    for node, text in blocks:
        first[node] = first[node] or seen
        own[node] += len(text)
        marks[node] += len(PUNCTUATION.findall(text))
        seen += len(text)
    size, links, tags, marks = own[:], dom.links[:], dom.inner_tags[:], marks
    children: list[list[int]] = [[] for _ in range(n)]
    place = [0] * n
    for node in range(n - 1, 0, -1):
        up = parents[node]
        size[up] += size[node]
        links[up] += links[node]
        tags[up] += tags[node]
        marks[up] += marks[node]
        place[node] = len(children[up])
        children[up].append(node)
    above: list[set[int]] = [set()] * n
    rows = []
    for node in range(n):
        up = parents[node]
        if up >= 0:
            above[node] = above[up] | dom.groups[up]
        kin = children[up] if up >= 0 else [node]
        at = place[node]
        length = size[node]
        rows.append(
            [
                dom.depths[node],
                len(children[node]),
                len(kin),
                at / len(kin),
                length,
                own[node],
                links[node] / (length + 1),
                length / (tags[node] + 1),
                marks[node] / (length + 1),
                length / (seen + 1),
                first[node] / (seen + 1),
                size[kin[at - 1]] if at else 0,
                size[kin[at + 1]] if at + 1 < len(kin) else 0,
                dom.tags[node] in ("p", "blockquote", "pre"),
                dom.tags[node] == "#text",
                dom.tags[node][:1] == "h" and dom.tags[node][1:].isdigit(),
                *[k in dom.groups[node] for k in range(len(NAMES))],
                *[k in above[node] for k in range(len(NAMES))],
            ]
        )
    return np.array(rows, float)


def decode(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept elements that holds the parent of each."""
    value = odds.tolist()
    for node in range(len(value) - 1, 0, -1):
        value[parents[node]] += max(value[node], 0.0)
    kept = [True] * len(value)
    for node in range(1, len(value)):
        kept[node] = kept[parents[node]] and value[node] > 0
    return kept


def compose(rng: random.Random) -> tuple[str, str]:
    """A made-up page for training, whose main text is all in capitals."""

    def words(n: int) -> str:
        return " ".join("x" * rng.randint(1, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n)) + "."

    def named(tag: str, *names: str) -> str:
        inner = rng.choice(["{}", "<p>{}</p>", "<div>{}</div>"])
        if rng.random() < 0.5:
            tag = rng.choice([tag, tag, f"{rng.choice(['site', 'x', 'my'])}-{rng.choice(names)}"])
            return f"<{tag}>{inner}</{tag}>"
        return f'<div {rng.choice(["class", "id"])}="{rng.choice(names)}">{inner}</div>'

    def loose(n: int) -> str:
        return rng.choice([" ", " | ", "\n"]).join(f'<a href="/">{words(rng.randint(1, 3))}</a>' for _ in range(n))

    def links(n: int) -> str:
        if rng.random() < 0.2:
            return loose(n)
        return "<ul>" + "".join(f'<li><a href="/">{words(rng.randint(1, 3))}</a></li>' for _ in range(n)) + "</ul>"

    def paragraph() -> str:
        text = words(rng.choice([3, 8, 20, 60, 120])).upper()
        if rng.random() < 0.2:
            text = f"<b>{text}<br>"
        if rng.random() < 0.1:
            advert = f'<span class="{rng.choice(["advert", "ad", "sponsored", "promo"])}">{words(rng.randint(1, 8))}</span>'
            text = f"{words(4).upper()} {advert} {text}"
        return rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<div>{text}</div>"])

    title = f"<h1>{words(rng.randint(2, 12)).upper()}</h1>"
    lists = [f"<ul><li>{words(9).upper()}</li><li>{words(7).upper()}</li></ul>", f"<h2>{words(3).upper()}</h2>", ""]
    title = rng.choice([title, title, title, ""])
    article = title + "".join(paragraph() + rng.choice([*lists, "", ""]) for _ in range(rng.randint(1, 9)))
    if rng.random() < 0.2:
        article += named("aside", "ad", "related", "promo").format(words(rng.randint(3, 20)))
    wrap = ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', '<div id="post">{}</div>']
    wrap += ["<main><article>{}</article></main>", "<div>{}</div>", '<section class="entry-content">{}</section>']
    wrap += [f'<div class="{rng.choice("abcxyz")}{rng.randint(1, 99)}">{{}}</div>', "<my-story>{}</my-story>"]
    before = [
        named("nav", "menu", "navbar", "breadcrumbs").format(links(rng.randint(2, 12))),
        named("header", "header", "masthead", "top").format(words(rng.randint(1, 12))),
        named("div", "ad", "ads", "sponsored").replace("<div>", '<div class="ad">', 1).format(words(rng.randint(3, 30))),
        '<div class="cookie-notice">' + words(rng.randint(5, 30)) + "</div>",
        "<form><label>" + words(2) + "</label><input></form>",
        loose(rng.randint(2, 9)),
    ]
    after = [
        named("footer", "footer", "copyright", "bottom").format(words(rng.randint(3, 40))),
        named("aside", "sidebar", "related", "widget").format(links(rng.randint(2, 6)) + words(rng.randint(0, 20))),
        f'<{rng.choice(["section", "div"])} class="comments"><p>' + "</p><p>".join(words(rng.randint(3, 40)) for _ in range(4)),
        '<div class="newsletter">' + words(rng.randint(4, 15)) + "</div>",
    ]
    parts = [*rng.sample(before, rng.randint(1, 4)), rng.choice(wrap).format(article), *rng.sample(after, rng.randint(1, 3))]
    return "<html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>"


@cache
def trained(pages: int = 900, seed: int = 7) -> BoostedTrees:
    """Trees fitted on composed pages.  An element is main text if it holds
    any."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        dom = Dom(compose(rng))
        blocks = dom.blocks()
        main = [False] * len(dom.tags)
        for node, text in blocks:
            main[node] |= text.isupper()
        for node in range(len(main) - 1, 0, -1):
            main[dom.parents[node]] |= main[node]
        x.append(features(dom, blocks))
        y.extend(main)
    return BoostedTrees().fit(np.concatenate(x), np.array(y, float))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """Main text of each page, one line per block."""
    doms = [Dom(html) for html in pages]
    blocks = [dom.blocks() for dom in doms]
    rows = [features(d, b) for d, b in zip(doms, blocks)]
    odds = np.split(trees.margin(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    kept = [decode(dom.parents, o) for dom, o in zip(doms, odds)]
    return [dom.text(k) for dom, k in zip(doms, kept)]


def main_text(html: str = "html") -> Column:
    """Main text of a column of pages; empty for NULL, for pages without
    text and for pages that are all menus and notices."""
    trees = trained()

    @pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts: list[str] = []
            for k in range(0, len(pages), 256):
                texts += main_texts(pages.iloc[k : k + 256].tolist(), trees)
            yield pd.Series(texts, dtype=object)

    return extract(F.coalesce(F.col(html), F.lit("")))
