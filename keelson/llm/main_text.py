"""Main text of web pages, with repeated page furniture found by a style tree per site.

The pages of a host are merged into one tree of element positions (tags and classes from the
root). A position is unimportant if, over the host's pages, both the text below it and the layout
of its children hardly vary, measured by their entropy. Such branches are removed from each page,
and so are branches whose tag or class names them as furniture: menus, adverts, comments and so
on. Where a page marks its article, the article is taken, and the tree judges the branches inside it.

Equal pages of a host count once, and so do equal articles, so a site full of copies keeps their text. A name
removes no branch that holds the page's article or most of its text.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from keelson.llm.tables import broadcast_if_small
from keelson.session import stage_table

#: Positions need this many pages of a host before the tree judges them.
MIN_PAGES = 5
#: Entropy, as a share of the highest possible, below which a position is furniture.
MIN_IMPORTANCE = 0.3
#: Elements nested deeper count as siblings, as in browsers. Pages that never close an element stay readable.
MAX_DEPTH = 64

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "br"}
_BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_ARTICLES = {"article", "main"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
_FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "option"}
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|nav\w*|menus?"
    r"|breadcrumbs?|sidebar|side|footer|pagination|pager|comments?|respond|disqus\w*|repl(?:y|ies)|share|sharing|social|related"
    r"|newsletter|subscribe|subscription|signup|login|search|widgets?|contentinfo|complementary|navigation)(?:$|[\s_-])",
    re.I,
)


@dataclass(eq=False)
class Branch:
    """A block element: its position, the page or article around it, and what was found below it."""

    tag: str
    path: str
    around: Branch | None = None
    above: tuple[Branch, ...] = ()
    by_tag: bool = False
    by_name: bool = False
    article: bool = False
    size: int = 0
    text: list[int] = field(default_factory=list)
    children: list[str] = field(default_factory=list)


def _is_furniture(branches: tuple[Branch, ...], root: Branch, main: Branch | None) -> bool:
    """Whether a tag or name among ``branches`` marks what is below as furniture."""
    holds_main = lambda b: b is main or main is not None and b in main.above
    return any(b.by_tag or b.by_name and not holds_main(b) and 2 * b.size <= root.size for b in branches)


def read_blocks(page: str | None) -> tuple[list[tuple[str, tuple[str, ...], bool, bool]], list[tuple[str, int, int, int]]]:
    """Blocks of text of a page in order, and its branches.

    A block has its text, the positions above it that the site's tree may judge, whether it is
    furniture by name, and whether it is in an article. A branch has its position and the hashes of
    its text, of its children's tags, and of the text of the article or page around it.
    """
    page = page or ""
    root = Branch("", "")
    stack = [root]
    found, closed, parts = [], [], []

    def end_block() -> None:
        if parts and (text := " ".join(entities.unescape("".join(parts)).split())):
            found.append((text, tuple(stack[1:])))
            key = xxhash.xxh64_intdigest(text)
            for branch in stack:
                branch.text.append(key)
                branch.size += len(text)
        parts.clear()

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            if (b := stack.pop()).text:
                closed.append(b)

    # No tag ends behind the last ">", so looking for one there would only take time.
    at, last = 0, page.rfind(">") + 1
    while token := _TOKEN.search(page, at, last):
        parts.append(page[at : token.start()])
        at = token.end()
        if not token[2]:
            if at == last and token[0].startswith("<!--") and not token[0].endswith("-->"):
                at = len(page)
            continue
        closing, tag = bool(token[1]), token[2].lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag == "hr":
            end_block()
        elif tag not in _BLOCKS or tag in _VOID:
            continue
        elif closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            close(depth) if depth else end_block()
        else:
            end_block()
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in _CLOSED_BY_NEXT:
                close(len(stack) - 1)
            if len(stack) > MAX_DEPTH:
                close(MAX_DEPTH)
            parent, names = stack[-1], " ".join(a or b or c for a, b, c in _NAMES.findall(token[3]))
            parent.children.append(tag)
            by_tag = tag in _FURNITURE_TAGS or tag == "header" and not parent.article
            by_name = tag not in ("html", "body") and bool(_FURNITURE_NAMES.search(names))
            path = f"{parent.path}/{tag}.{names}" if names else f"{parent.path}/{tag}"
            around = parent if parent.tag in _ARTICLES else parent.around or root
            stack.append(Branch(tag, path, around, tuple(stack[1:]), by_tag, by_name, parent.article or tag in _ARTICLES))
    parts.append(page[at:].partition("<!--")[0])
    close(1)

    articles = [b for b in closed if b.tag in _ARTICLES and not b.by_name]
    main = max(articles, key=lambda b: b.size, default=None)
    texts = {b: hash(tuple(b.text)) for b in {root, *(b.around for b in closed)}}

    def judged(b: Branch, in_article: bool) -> bool:
        # What surrounds an article is not judged for it, nor is the branch with most of a page's or article's text.
        return b.tag not in ("html", "body") and b.around.article == in_article and not (b.tag in _ARTICLES and 2 * b.size > b.around.size)

    blocks = [
        (text, tuple(b.path for b in above if judged(b, above[-1].article)), _is_furniture(above, root, main), bool(above) and above[-1].article)
        for text, above in found
    ]
    branches = [(b.path, hash(tuple(b.text)), hash(tuple(map(xxhash.xxh32_intdigest, b.children))), texts[b.around]) for b in closed]
    return blocks, branches


def _position(path: str) -> int:
    return xxhash.xxh64_intdigest(path) - (1 << 63)


def main_text(page: str | None, unimportant: set[int] = frozenset()) -> str:
    """The blocks of the article joined by empty lines, without furniture."""
    blocks, _ = read_blocks(page)
    blocks = [b for b in blocks if not b[2]]
    if any(b[3] for b in blocks):
        blocks = [b for b in blocks if b[3]]
    if unimportant:
        blocks = [b for b in blocks if not any(_position(p) in unimportant for p in b[1])]
    return "\n\n".join(b[0] for b in blocks)


_BRANCH = ArrayType(StructType([StructField(c, LongType()) for c in ("position", "content", "layout", "around")]))


@F.pandas_udf(_BRANCH)
def _branches(pages: pd.Series) -> pd.Series:
    def of(page):
        # Siblings at one position are one node of the site's tree.
        merged: dict[tuple[str, int], tuple[int, int]] = {}
        for path, content, layout, around in read_blocks(page)[1]:
            a, b = merged.get((path, around), (0, 0))
            merged[path, around] = (hash((a, content)), hash((b, layout)))
        return [{"position": _position(p), "content": a, "layout": b, "around": c} for (p, c), (a, b) in merged.items()]

    return pd.Series([of(p) for p in pages])


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series, unimportant: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, set() if u is None else set(u)) for p, u in zip(pages, unimportant)], dtype=object)


def _entropy(branches: DataFrame, what: str) -> DataFrame:
    """Entropy of column ``what`` at each position of a host, from 0 (always equal) to 1."""
    counts = branches.groupBy("host", "position", what).agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "position").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    return sums.where(F.col("pages") >= MIN_PAGES).select(
        "host", "position", (1 - F.col("s") / F.col("pages") / F.log("pages")).alias(what)
    )


def extract_main_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    The host is the part of ``url`` after the scheme, in lower case; rows without one form a host.
    A null html gives an empty text, and so does a page that holds furniture only. Repeated rows all
    stay, and no rows give an empty table.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^/:?#]+:)?//([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    branches = stage_table(hosted.select("host", F.inline(_branches("html"))).distinct(), "page-branches")
    importance = _entropy(branches, "content").join(_entropy(branches, "layout"), ["host", "position"])
    low = importance.where(F.greatest("content", "layout") < min_importance)
    low = stage_table(low.groupBy("host").agg(F.collect_list("position").alias("unimportant")), "unimportant-branches")
    texts = hosted.join(broadcast_if_small(low, F.size("unimportant") + 4), "host", "left")
    texts = texts.select("page_id", "url", _main_text("html", "unimportant").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
