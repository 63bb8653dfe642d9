"""Extract the main text of web pages with a tree-structured graphical model.

Every element and every run of text of a page is a node that is main text or
not. How a node looks speaks for one of the two, and so does what its parent
is. Messages passed from the leaves to the root and back give the exact probability of
each node under the whole tree. The weights are trained on labelled pages.

Inline elements such as links or bold text are no nodes; they belong to the run of
text around them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small "
             "span strike strong sub sup time tt u var wbr".split())
UNSEEN = set("script style title template noscript iframe object svg math canvas audio video".split())  # hold no text of the page
WHOLE_PAGE = {"html", "head", "body"}  # these stand for the page itself, as they may be left out
VOID = set("area base col embed hr input link meta param source track".split())
# An element that begins ends these open ones, whose end tags may be left out.
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"},
        "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "option": {"option"}}
# Words in class names and ids that tell which part of a page an element is.
NAMES = {
    "menu": "nav navbar menu navigation breadcrumb breadcrumbs topnav toc pagination tabs links",
    "header": "header masthead branding logo topbar top banner",
    "footer": "footer copyright legal bottom colophon imprint credits",
    "sidebar": "sidebar aside widget related rail secondary recommended popular trending more teaser",
    "ad": "ad ads advert advertisement sponsor sponsored promo adsbygoogle commercial",
    "notice": "cookie cookies consent notice gdpr alert privacy popup modal overlay warning disclaimer paywall",
    "form": "form search newsletter subscribe subscription signup login contact",
    "comments": "comments comment disqus replies reply respond discussion feedback responses",
    "share": "share social follow tools print sharing",
    "main": "main content article post entry story text body maincontent",
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PARTS: dict[str, set[str]] = {}  # the parts of a page that each word of a name points to
for _part, _names in NAMES.items():
    for _word in _NAME_PARTS.findall(_names):
        _PARTS.setdefault(_word, set()).add(_part)
_AT_ONCE = 64  # pages handled together


@dataclass
class TextModel:
    """Weights of the looks of a node, and of each pair of parent and child."""

    looks: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray  # by child (element, text), state of the parent, state of the child


def main_text(html: str | Column, model: TextModel) -> Column:
    """The main text of each page: its blocks in page order, joined by line breaks.

    Character references are decoded and white space inside a block becomes one
    space. A page without main text, an empty and a null page give an empty text.
    """
    def extract(pages: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(pages), _AT_ONCE):
            found += _main_texts([page or "" for page in pages.slice(at, _AT_ONCE).to_pylist()], model)
        return pa.array(found, pa.string())

    return F.arrow_udf(extract, "string")(html)


def train(pages: list[str], steps: int = 150, rate: float = 0.2, decay: float = 1e-4) -> TextModel:
    """Fit the model to pages in which the attribute ``data-main`` (1 or 0) marks elements and all below them."""
    parsed = [_Page(page) for page in pages]
    looks: dict[str, int] = {}
    for page in parsed:
        for seen in page.looks():
            for look in seen:
                looks.setdefault(look, len(looks))
    forest = _Forest(parsed, looks)
    truth = np.concatenate([page.marks for page in parsed])
    weights = np.zeros(len(looks) + 8)
    seen_pairs = np.zeros((2, 2, 2))
    child = forest.parent >= 0
    np.add.at(seen_pairs, (forest.is_text[child], truth[forest.parent[child]], truth[child]), 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        main, pairs = forest.infer(weights[:-8], weights[-8:].reshape(2, 2, 2))
        looks_slope = np.bincount(forest.look, (main - truth)[forest.node], len(looks))
        slope = np.append(looks_slope, (pairs - seen_pairs).ravel()) / len(pages) + decay * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return TextModel(looks, weights[:-8], weights[-8:].reshape(2, 2, 2))


def _main_texts(pages: list[str], model: TextModel) -> list[str]:
    parsed = [_Page(page) for page in pages]
    forest = _Forest(parsed, model.looks)
    main, _ = forest.infer(model.weights, model.pairs)
    kept, texts, at = main >= 0.5, [], 0
    for page in parsed:
        texts.append("\n".join(text for text, keep in zip(page.texts, kept[at:at + len(page.texts)], strict=True) if text and keep))
        at += len(page.texts)
    return texts


class _Forest:
    """The trees of several pages as arrays."""

    def __init__(self, pages: list[_Page], looks: dict[str, int]) -> None:
        starts = np.cumsum([0] + [len(page.texts) for page in pages])
        self.parent = np.concatenate([np.where(np.array(page.parents) < 0, -1, np.array(page.parents) + start)
                                      for page, start in zip(pages, starts, strict=False)])
        depth = np.concatenate([page.depths for page in pages])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        self.is_text = np.concatenate([[text != "" for text in page.texts] for page in pages]).astype(int)
        known = [[looks[look] for look in seen if look in looks] for page in pages for seen in page.looks()]
        self.node = np.repeat(np.arange(len(known)), [len(seen) for seen in known])
        self.look = np.array([look for seen in known for look in seen], int)

    def infer(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each node to be main text, and the expected number of each pair of states."""
        n = len(self.parent)
        below = np.zeros((n, 2))  # what a node's looks and all nodes below say about its two states
        below[:, 1] = np.bincount(self.node, weights[self.look], n)
        up = np.zeros((n, 2))
        for nodes in reversed(self.levels[1:]):
            up[nodes] = _log_sum(pairs[self.is_text[nodes]] + below[nodes][:, None, :], 2)
            for state in (0, 1):
                np.add.at(below[:, state], self.parent[nodes], up[nodes, state])
        total, expected = below.copy(), np.zeros((2, 2, 2))
        for nodes in self.levels[1:]:
            others = total[self.parent[nodes]] - up[nodes]
            both = pairs[self.is_text[nodes]] + others[:, :, None]
            total[nodes] += _log_sum(both, 1)
            both += below[nodes][:, None, :]
            share = np.exp(both - _log_sum(_log_sum(both, 2), 1)[:, None, None])
            texts = self.is_text[nodes] == 1
            expected += share[~texts].sum(axis=0), share[texts].sum(axis=0)
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -60, 60))), expected


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    one, other = np.take(values, 0, axis), np.take(values, 1, axis)
    return np.logaddexp(one, other)


class _Page(HTMLParser):
    """The tree of a page: elements, and runs of text as leaves."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.depths, self.texts, self.marks, self.names = [-1], [0], [""], [0], [["tag page"]]
        self.parts: list[set[str]] = [set()]  # what the nearest element with a telling name points to
        self.sizes, self.linked = [0], [0]  # characters below each node, and those of them inside links
        self.open = [("page", 0)]
        self.run, self.run_linked, self.in_link, self.unseen = [], 0, False, []
        self.feed(html)
        self.close()
        self._end_run()
        for node in range(len(self.texts) - 1, 0, -1):
            self.sizes[self.parents[node]] += self.sizes[node]
            self.linked[self.parents[node]] += self.linked[node]

    def looks(self) -> list[list[str]]:
        """What speaks for or against each node: its names, how much text it has and how much of it is linked."""
        made, elsewhere = [], any("main" in parts for parts in self.parts)
        for node, (names, parts) in enumerate(zip(self.names, self.parts, strict=True)):
            size = self.sizes[node]
            kind = "text" if self.texts[node] else "element"
            share = 4 * self.linked[node] // size if size else -1
            under = [f"{kind} under {part}" for part in sorted(parts)] or [f"{kind} under no part, main part elsewhere: {elsewhere}"]
            made.append([*names, *under, f"{kind} size {min(size.bit_length(), 8)}", f"{kind} linked {share}"])
        return made

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen or tag in UNSEEN:
            if tag in UNSEEN:
                self.unseen.append(tag)
        elif tag in WHOLE_PAGE:
            self._end_run()
            self.marks[0] = int(dict(attrs).get("data-main") == "1")
        elif tag in INLINE:
            if tag == "a":
                self.in_link = True
            elif tag == "br":
                self.run.append(" ")
        else:
            self._end_run()
            while self.open[-1][0] in ENDS.get(tag, {"p"}):
                self.open.pop()
            values = dict(attrs)
            words = {word.lower() for key in ("class", "id", "role") for word in _NAME_PARTS.findall(values.get(key) or "")}
            parts = set().union(*(_PARTS.get(word, ()) for word in (*words, tag)))
            mark = values.get("data-main")
            node = self._add([f"tag {tag}", *(f"named like {part}" for part in sorted(parts))], "", parts, mark)
            if tag not in VOID:
                self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE and any(tag == other for other, _ in self.open[1:]):
            self._end_run()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.run_linked += len(data) * self.in_link

    def _add(self, names: list[str], text: str, parts: set[str] | None = None, mark: str | None = None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.texts.append(text)
        self.parts.append(parts or self.parts[parent])
        self.names.append(names)
        self.marks.append(self.marks[parent] if mark is None else int(mark == "1"))
        self.sizes.append(len(text))
        self.linked.append(0)
        return len(self.texts) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            ended = "ends a sentence" if text[-1] in ".!?…。！？" else "ends openly"
            node = self._add([ended, f"in {self.open[-1][0]}"], text)
            self.linked[node] = min(self.run_linked, len(text))
        self.run, self.run_linked = [], 0
