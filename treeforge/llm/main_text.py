"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks: stretches of text between block-level tags.
The features of a block are the tags and class names it stands in, and the
length, links and punctuation of its text.  The field learns weights for the
features and for neighbouring labels from labelled pages, and Viterbi decoding
labels a whole page at once, so a block also counts by its surroundings.

The labelled pages are drawn from page layouts: articles in semantic tags or
in plain containers, with menus, sidebars, notices, adverts, forms and reader
comments around and between their paragraphs.

Defined results: a null or empty page has an empty text; unclosed tags,
comments and scripts reach to the end of what encloses them; white space in a
block becomes one space; a line break inside a paragraph is white space.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: Comments, elements without text of their own, tags, and declarations.  What is left open runs to the end of the
#: page, as in a browser, so no part of a broken page is read twice.  Only ``svg`` can close itself.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|object)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: An opening tag also ends these open elements, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())
#: Tags that make a part of the page by themselves.
PARTS = frozenset("article aside footer form header main nav".split())


@dataclass(slots=True)
class Block:
    text: str
    features: list[str]


def _named(attributes: str) -> list[str]:
    found = []
    for groups in NAMES.findall(attributes):
        for part in PART.findall("".join(groups)):
            part = part.lower()
            found.append("name:" + (part[:-1] if part.endswith("s") and len(part) > 3 else part))
    return found


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order, each with its text and features."""
    blocks: list[Block] = []
    # Open elements as (tag, features of all elements down to here, features of the innermost part of the page).
    stack: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
    pieces: list[str] = []
    linked, where, links, at = 0, stack[0], 0, 0

    def close() -> None:
        nonlocal pieces, linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            n = text.count(" ") + 1
            blocks.append(Block(text, [
                *where[1], *where[2], "leaf:" + where[0], f"words:{min(n.bit_length(), 7)}",
                f"linked:{min(4, 4 * linked // max(1, len(text)))}",
                "sentence" if text[-1] in ".!?:\"'”»…" else "open end"]))
        pieces, linked = [], 0

    for m in TAG.finditer(page):
        if m.start() > at:
            piece = page[at:m.start()]
            if not pieces or piece.strip():
                # The block stands where its first words stand.
                if not any(p.strip() for p in pieces):
                    where = next((e for e in reversed(stack) if e[0] not in INLINE), stack[0])
            pieces.append(piece)
            linked += len(piece) if links else 0
        at = m.end()
        ending, tag, attributes = m.group(2), m.group(3), m.group(4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if ending else 1
            continue
        close()
        if ending:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in CONTAINERS and tag not in CONTAINERS:
                    break
            links = 0
        elif tag not in EMPTY:
            ends = ENDS.get(tag, ()) if tag in ENDS else {"p"}
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    del stack[k:]
                    break
                if stack[k][0] in CONTAINERS:
                    break
            own = {"in:" + tag, *_named(attributes)} if attributes else {"in:" + tag}
            if attributes and HIDDEN.search(attributes):
                own.add("hidden")
            _, above, inner = stack[-1]
            if tag in PARTS or len(own) > 1:
                inner = frozenset("inner " + f for f in own)
            stack.append((tag, above if own <= above else above | own, inner))
    if at < len(page):
        if not any(p.strip() for p in pieces):
            where = next((e for e in reversed(stack) if e[0] not in INLINE), stack[0])
        pieces.append(page[at:])
    close()
    return blocks


# Labelled pages.  Names that authors give to the parts of a page:
TEXT_NAMES = ("content article post entry story main text body prose page-content article-body post-content "
              "entry-content").split()
OTHER_NAMES = ("menu nav navbar navigation breadcrumb sidebar widget related recommended ad ads advert advertisement "
               "banner promo sponsored sponsor notice cookie cookie-notice consent alert popup modal newsletter "
               "subscribe signup share social toolbar comments comment comment-list reply discussion respond footer "
               "copyright legal header masthead topbar login search form pagination tags meta byline").split()


def _words(draw: random.Random, low: int, high: int) -> str:
    words = ["".join(draw.choices("aeinorstlu", k=draw.randint(1, 9))) for _ in range(draw.randint(low, high))]
    return " ".join(words).capitalize() + draw.choice([".", ".", ".", "!", ""])


def labelled_page(draw: random.Random) -> tuple[str, list[int]]:
    """A made-up page and the label of each of its blocks: 1 for the article."""
    labels: list[int] = []

    def block(tag: str, label: int, low: int, high: int) -> str:
        labels.append(label)
        text = _words(draw, low, high)
        return f"<{tag}><a href='#'>{text}</a></{tag}>" if not label and draw.random() < 0.3 else f"<{tag}>{text}</{tag}>"

    def other(inside: bool) -> str:
        tag = draw.choice(["nav", "aside", "footer", "header", "form"] + ["div"] * 6 + ["section", "ul"] * 2)
        if inside and tag in ("footer", "header", "nav"):
            tag = "div"
        name = f' class="{draw.choice(OTHER_NAMES)}"' if tag in ("div", "section", "ul") or draw.random() < 0.3 else ""
        leaf = "li" if tag in ("ul", "nav") else draw.choice(["p", "div", "label", "span"])
        if leaf == "span":
            labels.append(0)
            return f"<{tag}{name}>{_words(draw, 1, 40)}</{tag}>"
        nested = draw.random() < 0.3
        body = "".join(block(leaf, 0, 1, 40 if draw.random() < 0.5 else 5) for _ in range(draw.randint(1, 6)))
        return f"<{tag}{name}>{'<div>' * nested}{body}{'</div>' * nested}</{tag}>"

    def article() -> str:
        tag = draw.choice(["article", "article", "main", "div", "section"])
        name = f' class="{draw.choice(TEXT_NAMES)}"' if tag in ("div", "section") or draw.random() < 0.3 else ""
        parts = [block("h1", 1, 1, 12)] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            if kind < 0.12:
                parts.append(other(True))
            else:
                leaf = draw.choice(["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre", "td", "div", "figcaption"])
                parts.append(block(leaf, 1, 1, 90 if draw.random() < 0.8 else 3))
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    before = "".join(other(False) for _ in range(draw.randint(0, 3)))
    middle = article()
    after = "".join(other(False) for _ in range(draw.randint(0, 4)))
    return f"<html><body>{before}{middle}{after}</body></html>", labels


class ConditionalRandomField:
    """Two labels, weights for named features, and weights for neighbouring labels."""

    def __init__(self, weights: dict[str, float], bias: float, steps: np.ndarray):
        self.weights, self.bias, self.steps = weights, bias, steps.tolist()

    @classmethod
    def train(cls, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 120,
              penalty: float = 2e-5) -> ConditionalRandomField:
        """Maximum likelihood with forward-backward sums over all pages at once, by Adam steps."""
        names = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
        longest = max(len(labels) for _, labels in pages)
        x = np.zeros((len(pages), longest, len(names) + 1), np.float32)
        y, there = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for i, (blocks, labels) in enumerate(pages):
            y[i, :len(labels)], there[i, :len(labels)] = labels, True
            for t, features in enumerate(blocks):
                x[i, t, [names[f] for f in features] + [len(names)]] = 1
        flat, total = x[there], there.sum()
        pairs = there[:, 1:]
        seen = np.bincount((2 * y[:, :-1] + y[:, 1:])[pairs], minlength=4).reshape(2, 2)
        theta = np.zeros(len(names) + 5)
        first = second = np.zeros_like(theta)
        for step in range(1, rounds + 1):
            steps = theta[-4:].reshape(2, 2)
            score = np.zeros((len(pages), longest, 2))
            score[there, 1] = flat @ theta[:-4]
            ahead, behind = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                into = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
                ahead[:, t] = np.where(there[:, t, None], score[:, t] + into, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                out = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
                behind[:, t] = np.where(there[:, t + 1, None], out, 0)
            norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
            chance = np.exp(ahead[..., 1] + behind[..., 1] - norm[:, None])
            both = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - norm[:, None, None, None])
            slope = np.concatenate([flat.T @ (y - chance)[there], (seen - both[pairs].sum(axis=0)).ravel()]) / total
            slope -= penalty * theta
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return cls({f: float(theta[k]) for f, k in names.items()}, float(theta[len(names)]), theta[-4:].reshape(2, 2))

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of a page, by Viterbi."""
        get, ((a, b), (c, d)) = self.weights.get, self.steps
        zero = one = 0.0
        back = []
        for k, features in enumerate(blocks):
            own = self.bias + sum(get(f, 0.0) for f in features)
            if k:
                stay, rise = zero + a >= one + c, one + d >= zero + b
                back.append((0 if stay else 1, 1 if rise else 0))
                zero, one = max(zero + a, one + c), own + max(zero + b, one + d)
            else:
                one = own
        labels = [int(one > zero)] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train_extractor(pages: int = 800, seed: int = 7) -> ConditionalRandomField:
    """A field trained on ``pages`` labelled pages."""
    draw = random.Random(seed)
    examples = []
    for _ in range(pages):
        page, labels = labelled_page(draw)
        examples.append(([b.features for b in leaf_blocks(page)], labels))
    return ConditionalRandomField.train(examples)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(train_extractor())

    def main_text(page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        labels = model.value.decode([b.features for b in blocks])
        return "\n".join(b.text for b, label in zip(blocks, labels) if label)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"],
                                "text": [main_text(page) for page in frame["html"]]})

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
