"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text between tags that
start a new line.  Features of a block are the tags it lies in, the words of
their class, id and role attributes, and the shape of its text.  The field
weighs them together with the label of the block before, and the Viterbi
algorithm finds the best labels of a whole page.  The weights are fitted on
pages composed here from common ways to mark up articles and what surrounds
them, so every block's label is known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from itinera.llm.batches import pieces
from itinera.sources.raw import read_table

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr "
             # Formulas run on in a line.
             "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
             "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|svg|iframe|object|annotation|annotation-xml|textarea|select"
# A new element of the key ends an open one of these.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("ul ol dl table body html article section div aside main td".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    rf"|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    text: str
    features: list[str]


def _attribute_words(rest: str) -> list[str]:
    """Words of the class, id and role attributes, in the singular."""
    names = " ".join("".join(m) for m in NAMED.findall(rest)).lower()
    return [w[:-1] if len(w) > 2 and w.endswith("s") else w for w in re.findall(r"[a-z]+", names)]


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, white space inside each turned into single blanks."""
    out: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    runs: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(runs).split())
        if text:
            words, share = text.count(" ") + 1, linked / len(text)
            inside = {f"in {tag}" for tag, _ in stack} | {f"named {w}" for _, names in stack for w in names}
            out.append(Block(text, [
                *sorted(inside), f"words {'1-2' if words < 3 else '3-9' if words < 10 else '10-29' if words < 30 else '30+'}",
                "linked" if share > 0.5 else "not linked", "sentence end" if text[-1] in ".!?:…" else "no sentence end",
                *["copyright"] * ("©" in text)]))
        runs.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            runs.append(text)
            if stack and any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            finish()
        if tag in VOID:
            if tag == "br":
                runs.append(" ")
        elif token["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        else:
            if tag not in INLINE:
                ended = ENDS.get(tag, set()) | {"p"}
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ended:
                        del stack[i:]
                    elif stack[i][0] in HOLDERS:
                        break
            stack.append((tag, _attribute_words(token["rest"])))
    finish()
    return out


@dataclass
class BlockField:
    """Weights of the field: score of label 1 (main text) over 0 by feature, and of each label after each other."""

    features: dict[str, float]
    bias: float
    follow: list[list[float]]

    def labels(self, page: list[Block]) -> list[int]:
        """Best labels of a page's blocks."""
        if not page:
            return []
        back, (low, high) = [], (0.0, 0.0)
        for k, block in enumerate(page):
            own = self.bias + sum(self.features.get(f, 0.0) for f in block.features)
            if k:
                f = self.follow
                to_low, to_high = (low + f[0][0], high + f[1][0]), (low + f[0][1], high + f[1][1])
                back.append((to_low[1] > to_low[0], to_high[1] > to_high[0]))
                low, high = max(to_low), max(to_high)
            high += own
        out = [int(high > low)]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]


def fit_field(pages: list[tuple[list[Block], list[int]]], steps: int = 150, rate: float = 0.3,
              shrink: float = 1e-3) -> BlockField:
    """Maximum-likelihood weights by gradient ascent over all pages at once (forward-backward)."""
    names = sorted({f for page, _ in pages for b in page for f in b.features})
    place = {f: i for i, f in enumerate(names)}
    longest = max(len(page) for page, _ in pages)
    count = len(pages)
    given = np.zeros((count, longest, len(names)), dtype=np.float32)
    truth = np.zeros((count, longest), dtype=np.int64)
    used = np.zeros((count, longest), dtype=bool)
    for i, (page, labels) in enumerate(pages):
        used[i, :len(page)] = True
        truth[i, :len(page)] = labels
        for k, block in enumerate(page):
            given[i, k, [place[f] for f in block.features]] = 1
    weights, bias, follow = np.zeros(len(names)), 0.0, np.zeros((2, 2))
    both = used[:, 1:] & used[:, :-1]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    squares = [np.zeros(len(names)), 0.0, np.zeros((2, 2))]
    for _ in range(steps):
        own = np.stack([np.zeros((count, longest)), given @ weights + bias], axis=2)
        ahead, behind = np.zeros((count, longest, 2)), np.zeros((count, longest, 2))
        ahead[:, 0] = own[:, 0]
        for k in range(1, longest):
            ahead[:, k] = own[:, k] + np.logaddexp.reduce(ahead[:, k - 1, :, None] + follow, axis=1)
        for k in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(follow + (own[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(used[:, k + 1, None], after, 0.0)
        score = ahead + behind
        total = np.logaddexp.reduce(score, axis=2, keepdims=True)
        error = np.where(used, truth - np.exp(score - total)[:, :, 1], 0.0)
        pair = np.exp(ahead[:, :-1, :, None] + follow + (own + behind)[:, 1:, None, :] - total[:, 1:, :, None])
        steps_up = [np.einsum("pk,pkf->f", error, given) / count - shrink * weights, error.sum() / count,
                    (seen - (pair * both[:, :, None, None]).sum(axis=(0, 1))) / count - shrink * follow]
        squares = [0.9 * s + 0.1 * g ** 2 for s, g in zip(squares, steps_up)]
        weights, bias, follow = (w + rate * g / (np.sqrt(s) + 1e-3) for w, g, s in
                                 zip((weights, bias, follow), steps_up, squares))
    return BlockField(dict(zip(names, weights.tolist())), float(bias), follow.tolist())


# Ways to hold the article; {} is its content.
ARTICLES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
            '<div class="content">{}</div>', '<div id="main-content">{}</div>', '<div class="post-body">{}</div>',
            '<div class="entry-content">{}</div>', '<section class="article">{}</section>', '<div role="main">{}</div>',
            '<article class="post">{}</article>', '<div class="story text">{}</div>']
# Blocks of an article; w is a title, s a sentence or more, a link text.
PARTS = ["<p>{s}</p>"] * 8 + ["<p><b>{s}<br></p>", "<p>{s} <a href='/x'>{w}</a> {s}</p>", "<h2>{w}</h2>", "<p>{w}</p>",
                              "<ul><li>{s}</li><li>{w}</li></ul>", "<blockquote>{s}</blockquote>", "<pre>{s}</pre>",
                              "<figure><figcaption>{w}</figcaption></figure>", "<table><tr><td>{w}</td><td>{w}</td></tr></table>"]
# What stands around an article, or in it, and is no part of it.
AROUND = ["<nav><ul><li><a href='/a'>{w}</a></li><li><a href='/b'>{w}</a></li><li><a href='/c'>{w}</a></li></ul></nav>",
          "<header><h1>{w}</h1><p>{s}</p></header>", '<div class="header">{w}</div>', "<footer>© {w} · {s}</footer>",
          '<div class="footer"><p>{s}</p></div>', "<aside><h3>{w}</h3><p>{s}</p></aside>",
          '<div class="sidebar"><p>{s}</p><ul><li><a href="/d">{w}</a></li></ul></div>', '<div class="ad">{s}</div>',
          '<div class="ads"><p>{s}</p></div>', '<div class="advert"><p>{s}</p></div>', '<div class="advertisement">{s}</div>',
          '<div class="sponsored"><p>{s}</p></div>', '<div class="promo banner"><p>{s}</p></div>',
          '<div class="cookie-notice"><p>{s}</p><button>{w}</button></div>', '<div id="cookie-consent">{s}</div>',
          '<div class="notice">{s}</div>', '<div class="gdpr popup"><p>{s}</p></div>', '<div class="alert" role="alert">{s}</div>',
          "<form><p>{s}</p><label>{w}</label><input><button>{w}</button></form>", '<div class="newsletter subscribe"><p>{s}</p></div>',
          '<div class="login search">{w}</div>', '<div class="menu"><a href="/e">{w}</a></div>',
          '<div class="breadcrumbs"><a href="/f">{w}</a></div>', '<div class="related"><h3>{w}</h3><a href="/g">{w}</a></div>',
          '<div class="share social">{w}</div>', '<div class="widget"><p>{s}</p></div>', "<title>{w}</title>"]
COMMENTS = ['<section class="comments"><h3>{w}</h3><p>{s}</p><p>{s}</p></section>', '<div id="comments"><div class="comment"><p>{s}</p></div></div>',
            '<div class="comment-list"><article class="comment"><p>{s}</p></article></div>', '<ol class="commentlist"><li>{s}</li></ol>',
            '<div class="replies responses"><p>{s}</p></div>', '<div class="discussion reviews"><p>{s}</p></div>']


def labelled_pages(count: int = 400, seed: int = 3) -> list[tuple[list[Block], list[int]]]:
    """Composed pages with the label of each block: 1 for main text."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    word = lambda: "".join(pick(["ka", "lo", "mi", "ten", "sur", "va"]) for _ in range(rng.integers(1, 4)))
    title = lambda: " ".join(word() for _ in range(rng.integers(1, 7)))
    said = lambda: ". ".join(" ".join(word() for _ in range(rng.integers(1, 25))) for _ in range(rng.integers(1, 4))) + "."

    def filled(template: str) -> str:
        return re.sub(r"\{([ws])\}", lambda m: title() if m[1] == "w" else said(), template)

    out = []
    for _ in range(count):
        inner = [(filled("<h1>{w}</h1>"), 1)] + [(filled(pick(PARTS)), 1) for _ in range(rng.integers(1, 9))]
        if rng.random() < 0.3:
            inner.insert(int(rng.integers(1, len(inner) + 1)), (filled(pick(AROUND[7:])), 0))
        if rng.random() < 0.2:
            inner.append((filled(pick(COMMENTS)), 0))
        before, after = pick(ARTICLES).split("{}")
        parts = [(filled(pick(AROUND)), 0) for _ in range(rng.integers(1, 5))] + [(before, 0), *inner, (after, 0)]
        parts += [(filled(pick(AROUND + COMMENTS * 3)), 0) for _ in range(rng.integers(1, 4))]
        page = blocks("<html><body>" + "".join(markup for markup, _ in parts) + "</body></html>")
        labels = [label for markup, label in parts for _ in blocks(markup)]
        out.append((page, labels))
    return out


def extract(pages: DataFrame, field: BlockField) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page: its blocks in order, an empty line between two.

    A null or empty page, and one without an article, has an empty text.
    """
    def main_text(page: str | None) -> str:
        found = blocks(page or "")
        return "\n\n".join(b.text for b, label in zip(found, field.labels(found)) if label)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(2)):
                texts = pa.array([main_text(p) for p in batch.column(2)[a:b].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], texts],
                                                 names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(read, T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract(read_table(spark, folder, "pages"), fit_field(labelled_pages()))
    return texts.selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
