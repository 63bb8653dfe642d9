"""Made-up web pages whose main text is marked, to train the text extraction.

Pages are put together at random from the parts that pages usually have, in
different mark-up and with common class names, around an article. The attribute
``data-main`` tells of an element, and of all below it, whether it is main text.
"""

from __future__ import annotations

import numpy as np

from linesight.llm.main_text import NAMES

_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}
_SYLLABLES = "ta ne ro li ka mu se do vi pa ler con est ing ber schu ment ua que tion an der".split()


def labelled_pages(n: int = 400, seed: int = 0) -> list[str]:
    """HTML of ``n`` pages, the same ones for the same ``seed``."""
    rng = np.random.default_rng(seed)
    return [_page(rng) for _ in range(n)]


def _page(rng: np.random.Generator) -> str:
    chance = rng.choice([0.0, 0.0, 0.4, 0.8])  # of each part around the article

    def some(*parts: str) -> str:
        return "".join(_part(rng, part) for part in parts if rng.random() < chance)

    bare = int(rng.random() < 0.35)  # the text stands in the body itself
    article = _article(rng, "main") if bare else _part(rng, "main")
    beside = some("sidebar", "ad", "comments", "share")
    if bare:
        article += beside
    elif rng.random() < 0.4:
        article = f'<div{_name(rng, "main", 0.6)} data-main="1">{article}{beside}</div>'
    elif rng.random() < 0.2:
        article = f"<table><tr><td>{some('menu', 'sidebar')}</td><td>{article}</td></tr></table>{beside}"
    else:
        article += beside
    body = some("notice", "header", "menu", "ad", "form") + article + some("comments", "sidebar", "form", "notice", "ad", "footer")
    if not bare and rng.random() < 0.4:
        body = f'<div id="{rng.choice(["page", "wrapper", "container", "root"])}">{body}</div>'
    return f"<!DOCTYPE html><html><head><title>{_words(rng, 5)}</title></head><body data-main=\"{bare}\">{body}</body></html>"


def _part(rng: np.random.Generator, part: str) -> str:
    tag = _TAGS.get(part, rng.choice(["article", "main"]) if part == "main" else "div") if rng.random() < 0.5 else rng.choice(["div", "section"])
    main = int(part == "main")
    inside = {"main": _article, "menu": _links, "comments": _comments}.get(part, _small)(rng, part)
    return f'<{tag}{_name(rng, part, 0.95 if tag in ('div', 'section') else 0.5)} data-main="{main}">{inside}</{tag}>'


def _name(rng: np.random.Generator, part: str, chance: float) -> str:
    if rng.random() >= chance:
        return ""
    return f' {rng.choice(["class", "id"])}="{rng.choice(NAMES[part].split())}"'


def _article(rng: np.random.Generator, part: str) -> str:
    blocks = []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 12])):
        kind = rng.choice(["p", "p", "p", "p", "p", "text", "head", "head", "ul", "blockquote", "table", "figure", "pre", "div"])
        if kind == "ul":
            items = "".join(f"<li>{_prose(rng)}</li>" for _ in range(rng.integers(1, 6)))
            blocks.append(f"<ul>{items}</ul>")
        elif kind == "table":
            cells = "".join(f"<tr><td>{_words(rng, 2)}</td><td>{_words(rng, 1)}</td></tr>" for _ in range(rng.integers(1, 5)))
            blocks.append(f"<table>{cells}</table>")
        elif kind == "figure":
            blocks.append(f"<figure><img><figcaption>{_words(rng, 6)}</figcaption></figure>")
        elif kind == "head":
            blocks.append(_heading(rng))
        elif kind == "text":
            blocks.append(_prose(rng) + "<hr>")
        else:
            blocks.append(f"<{kind}>{_prose(rng)}</{kind}>")
    if rng.random() < 0.3:
        blocks.insert(rng.integers(len(blocks) + 1), _part(rng, rng.choice(["ad", "share", "sidebar", "form"])))
    inside = "".join(blocks)
    for _ in range(rng.choice([0, 0, 1, 2, 3])):
        wrap = rng.choice(["div", "section"])
        inside = f"<{wrap}{_name(rng, part, 0.3)}>{inside}</{wrap}>"
    title = f"<h1>{_words(rng, rng.integers(1, 12))}</h1>"
    if rng.random() < 0.3:
        title = f"<header>{title}<p>{_words(rng, 3)}</p></header>"
    return title * (rng.random() < 0.9) + inside


def _comments(rng: np.random.Generator, part: str) -> str:
    said = [f"<{tag}{_name(rng, part, 0.6)}><b>{_words(rng, 1)}</b><p>{_prose(rng)}</p></{tag}>"
            for tag in [rng.choice(["div", "li", "article"])] for _ in range(rng.integers(1, 6))]
    return _heading(rng) + "".join(said)


def _links(rng: np.random.Generator, part: str) -> str:
    links = [f'<a href="/">{_words(rng, rng.integers(1, 4))}</a>' for _ in range(rng.integers(2, 10))]
    return " | ".join(links) if rng.random() < 0.3 else "<ul><li>" + "</li><li>".join(links) + "</li></ul>"


def _small(rng: np.random.Generator, part: str) -> str:
    """The inside of a header, footer, sidebar, notice, advert, form or share bar."""
    text = _prose(rng, 3) if rng.random() < 0.7 else f"<p>{_prose(rng, 3)}</p>"
    more = _links(rng, part) if rng.random() < 0.4 else ""
    if part == "form":
        more = f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button>"
    elif part == "footer":
        text = "&copy; " + text
    elif part == "sidebar":
        text = _heading(rng) + text
    return text + more


def _heading(rng: np.random.Generator) -> str:
    tag = rng.choice(["h2", "h3", "h4"])
    return f"<{tag}>{_words(rng, rng.integers(1, 7))}</{tag}>"


def _prose(rng: np.random.Generator, most: int = 12) -> str:
    return " ".join(_words(rng, rng.integers(1, 20)) + "." for _ in range(rng.integers(1, most)))


def _words(rng: np.random.Generator, n: int) -> str:
    picked = rng.integers(len(_SYLLABLES), size=(n, 3)).tolist()
    sizes = rng.integers(1, 4, n).tolist()
    return " ".join("".join(_SYLLABLES[k] for k in word[:size]) for word, size in zip(picked, sizes, strict=True)).capitalize()
