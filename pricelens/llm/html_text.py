"""Main text of web pages: the contiguous region of markup with the largest score.

A page is a sequence of words and tags. Words score positive and tags
negative; words of page furniture (menus, adverts, comments) and of links
outside articles score negative too. The weights are log-odds learned from
pages that mark their article. One linear scan finds the region with the
largest sum. The text is that of the whole article around the region, or of
the smallest container that holds the region; furniture inside is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
ARTICLE = {"article", "main"}
# Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
# Elements that hold page furniture by their meaning.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Elements that hold the content, whatever their class, id and role say about the page's layout.
CONTENT = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
# Names of page furniture in class, id and role values.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "cookie", "cookies", "consent", "footer", "menu", "nav", "navbar", "navigation",
                   "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored",
                   "subscribe", "widget"}
# Words that may stand beside them in one name, as in "cookie-banner" or "site-footer".
BOX_WORDS = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container",
             "form", "header", "inner", "item", "items", "left", "links", "list", "main", "outer", "page", "post",
             "posts", "right", "section", "site", "slot", "stories", "top", "wrap", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# Elements that can hold a page's whole content.
CONTAINERS = {"article", "body", "center", "div", "main", "section", "td"}
DEFAULT_WEIGHTS = {"word": 1.0, "link word": -0.5, "furniture word": -5.0, "aside in article": 0.0}
TAG_WEIGHT = -0.1
# Furniture inside an article: left out of the text without ending the region.
ASIDE = "aside in article"


def names_furniture(name: str) -> bool:
    """True for "comments" and "comment-list-2", but not for "has-comments" or "related-work"."""
    words = set(re.findall(r"[^\W\d_]+", name))
    return not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | BOX_WORDS


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    if name in CONTENT or "=" not in attributes:
        return False
    return any(names_furniture(n) for values in NAMES.findall(attributes) for n in "".join(values).lower().split())


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, text, inside an article element) in page order; tags have the text that they leave behind."""
    at, articles, posts, links, skipped, depth = 0, 0, 0, 0, "", 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if text:
            kind = "link word" if links and not articles else "word"
            if skipped:
                kind = ASIDE if articles else "furniture word"
            yield kind, text, articles > 0
        if not tag:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        closing, kind = bool(tag[1]), ASIDE if skipped and articles else f"{tag[1]}{name}"
        if name in RAW and not closing:
            end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif name in ARTICLE:
            articles = max(0, articles + (-1 if closing else 1))
            posts = max(0, posts + (name == "article") * (-1 if closing else 1))
            # Comments are often articles within the article: they end no furniture around them.
            if name == "main" or posts == (0 if closing else 1):
                skipped = ""
        elif name == "a":
            links = 0 if closing else 1
        if skipped:
            depth += (name == skipped) * (-1 if closing else 1)
            skipped = skipped if depth else ""
        elif not closing and name not in VOID and is_furniture(name, tag[3], articles > 0):
            skipped, depth = name, 1
        yield kind, "" if name in INLINE else " ", articles > 0


def count_kinds(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """Words and tags by kind of token, inside and outside of articles."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for kind, text, in_article in tokens(page):
            (inside if in_article else outside)[kind] += len(text.split()) if kind.endswith("word") else 1
    return inside, outside


def weights_from(inside: Counter, outside: Counter) -> dict[str, float]:
    """Log-odds of lying inside the article, by kind of token; tags never score above zero."""
    weights = {k: float(np.log((inside[k] + 1) / (outside[k] + 1))) for k in inside | outside}
    weights |= {k: min(v, TAG_WEIGHT) for k, v in weights.items() if not k.endswith("word")} | {ASIDE: 0.0}
    learned = DEFAULT_WEIGHTS | weights
    return learned | {"word": max(learned["word"], 0.5), "link word": min(learned["link word"], -0.5),
                      "furniture word": min(learned["furniture word"], -1.0)}


def learn_weights(pages: list[str]) -> dict[str, float]:
    return weights_from(*count_kinds(pages))


def best_region(found: list[tuple[str, str, bool]], weights: dict[str, float]) -> tuple[int, int]:
    """First token of the region with the largest sum of weights, and the token after it."""
    total = best = 0.0
    start = first = last = 0
    for i, (kind, text, _) in enumerate(found):
        if kind.endswith("word"):
            total += weights[kind] * len(text.split())
        else:
            total += weights.get(kind, TAG_WEIGHT)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    return first, last


def articles_around(found: list[tuple[str, str, bool]], first: int, last: int) -> list[tuple[str, str, bool]]:
    """The tokens of all articles that the region touches, if they hold most of its words."""
    words = [0, 0]
    for kind, text, in_article in found[first:last]:
        words[in_article] += len(text.split()) if kind == "word" else 0
    if words[True] < words[False] or not words[True]:
        return []
    while first and found[first][2] and found[first - 1][2]:
        first -= 1
    while last < len(found) and found[last - 1][2] and found[last][2]:
        last += 1
    return [token for token in found[first:last] if token[2]]


def container_around(found: list[tuple[str, str, bool]], first: int, last: int) -> tuple[int, int, bool]:
    """Borders of the smallest container that holds the region's words, and whether it is the whole page."""
    words = [i for i in range(first, last) if found[i][0] == "word" and found[i][1].strip()]
    opened: list[tuple[str, int]] = []
    for i, (kind, _, _) in enumerate(found):
        if kind in CONTAINERS:
            opened.append((kind, i))
        elif kind[1:] in CONTAINERS and any(name == kind[1:] for name, _ in opened[-50:]):
            name = ""
            while name != kind[1:]:
                name, start = opened.pop()
            if words and start < words[0] and i > words[-1]:
                return start, i, name == "body"
    # What was never closed ends with the page.
    holding = [(start, name) for name, start in opened if words and start < words[0]]
    start, name = max(holding, default=(0, "body"))
    return start, len(found), name == "body"


def without_link_blocks(found: list[tuple[str, str, bool]], first: int, last: int) -> list[tuple[str, str, bool]]:
    """The tokens without blocks that consist of links alone, such as menus; those from first to last all stay."""
    kept, block, plain = [], [], False
    for i, token in enumerate([*found, ("", " ", False)]):
        kind, text, _ = token
        block.append(token)
        plain |= first <= i < last or kind == "word" and bool(text.strip())
        if text == " " and not kind.endswith("word"):
            kept += block if plain else block[-1:]
            block, plain = [], False
    return kept


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the article or container around the best region, blocks joined by one space."""
    found = list(tokens(page or ""))
    first, last = best_region(found, weights)
    if first == last:
        return ""
    content = articles_around(found, first, last)
    if not content:
        start, end, whole_page = container_around(found, first, last)
        content = found[start:end]
        if whole_page:
            content = without_link_blocks(content, first - start, last - start)
    kept = (html.unescape(t) for kind, t, _ in content if kind not in ("furniture word", ASIDE))
    return " ".join("".join(kept).split())


def fit_weights(pages: DataFrame, sample_rows: int = 500) -> dict[str, float]:
    """Learn from about ``sample_rows`` pages that mark their article; default weights without any.

    Tokens are counted where the pages lie; only the counts reach the driver.
    """
    labelled = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, sample_rows / max(1, labelled.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside, outside = count_kinds(batch["html"])
            yield pd.DataFrame([(k, inside[k], outside[k]) for k in inside | outside],
                               columns=["kind", "inside", "outside"])

    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (chosen.mapInPandas(count, "kind string, inside long, outside long")
            .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    return weights_from(*(Counter({r["kind"]: r[side] for r in rows}) for side in ("inside", "outside")))


def main_text_of(page: Column, weights: dict[str, float]) -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(page)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per page: page_id, url, text and its length n_chars.

    Null and empty pages, and pages without content words, get an empty text.
    Repeated rows stay repeated; other columns are ignored.
    """
    return (pages.select("page_id", "url", main_text_of(F.col("html"), weights).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
