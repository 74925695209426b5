"""Main text of web pages: what a page does not share with its neighbours.

A page is read into text blocks; menus, headers, footers, sidebars, notices,
adverts, forms, comments, scripts and styles are left out wherever the markup
names them.  Every page is then compared with the page of the same host whose
URL path is nearest: the two lists of blocks are aligned by longest common
subsequence and shared blocks are deleted, since templates repeat from page to
page and articles do not.  Short lines and quotes may stand in many articles,
though, so a shared block stays if an ``article`` or ``main`` element holds it.

Two pages whose blocks are mostly the same are copies of one article, so they do
not count as neighbours: the search goes on past them, however many there are.  A
page without a neighbour keeps what it marks as article, or everything if it
marks none.  Neighbours are found by a distributed ranking of the URLs and only
digests of blocks travel, so a host with a third of all pages is spread like any
other.  Null and empty pages give empty text; repeated pages each get a row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Hashable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import read_table, stored
from touchline.llm.url_filter import host_of, path_of
from touchline.operators.ranking import global_rank

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:script|style|template|noscript|svg|head)\b[^>]*>.*?(?:</(?:script|style|template|noscript|svg|head)\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SIDE_ELEMENTS = {"aside", "button", "dialog", "footer", "form", "iframe", "menu", "nav", "select", "textarea"}
SIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "contentinfo", "cookie",
              "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
              "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
# Words that say where or how something stands, not what it is: "top-menu" is a menu, "social-life" is no side matter.
PLACING_NAMES = {"area", "bar", "block", "body", "bottom", "box", "container", "content", "inner", "item", "left", "links", "list", "main", "page",
                 "right", "row", "section", "site", "slot", "top", "widget", "wrap", "wrapper"}
ARTICLE = {"article", "main"}
COPY_SHARE = 0.9


def is_side_matter(name: str, attributes: str | None) -> bool:
    """Whether an element's tag or one of its class, id and role names says that it is side matter."""
    if name in SIDE_ELEMENTS:
        return True
    if not attributes or name in {"html", "body"}:
        return False
    names = " ".join("".join(m) for m in NAMED.findall(attributes)).lower().split()
    parts = [set(re.split(r"[_-]+", n)) - PLACING_NAMES for n in names]
    return any(p and p <= SIDE_NAMES for p in parts)


def page_blocks(page: str | None) -> list[tuple[str, bool]]:
    """Text blocks in page order, each with whether an article holds it; named side matter is left out."""
    blocks, pieces, open_elements = [], [], []
    side = articles = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, articles > 0))
        pieces.clear()

    for match in TOKEN.finditer(page or ""):
        closing, name, attributes, text = match.groups()
        if text:
            if not side:
                pieces.append(text)
        elif name:
            name = name.lower()
            if name == "br":
                pieces.append(" ")
            if name not in INLINE:
                close_block()
                if not closing and open_elements and open_elements[-1][0] == "p":  # a paragraph ends where the next block starts
                    side -= open_elements.pop()[1]
            if closing:
                if name in (e[0] for e in open_elements):
                    while open_elements:
                        last, was_side, was_article = open_elements.pop()
                        side, articles = side - was_side, articles - was_article
                        if last == name:
                            break
            elif name not in VOID:
                is_side = is_side_matter(name, attributes) or (name == "header" and not articles)
                if is_side or side or name not in INLINE:
                    open_elements.append((name, is_side, name in ARTICLE))
                    side, articles = side + is_side, articles + (name in ARTICLE)
    close_block()
    return blocks


def read_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """Text blocks inside articles and outside them."""
    blocks = page_blocks(page)
    return [text for text, marked in blocks if marked], [text for text, marked in blocks if not marked]


def common_blocks(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of the two lists."""
    both = set(a) & set(b)
    places = [i for i, block in enumerate(a) if block in both]
    codes = {block: i for i, block in enumerate(both)}
    x, y = np.array([codes[a[i]] for i in places], np.int64), np.array([codes[block] for block in b if block in both], np.int64)
    lengths = np.zeros((len(x) + 1, len(y) + 1), np.int32)
    for i in range(len(x)):
        lengths[i + 1, 1:] = np.maximum.accumulate(np.maximum(lengths[i, 1:], lengths[i, :-1] + (y == x[i])))
    found, i, j = set(), len(x), len(y)
    while i and j:
        if lengths[i, j] == lengths[i - 1, j]:
            i -= 1
        elif lengths[i, j] == lengths[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.add(places[i])
    return found


def parsed_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host, path, a row number, the blocks of every page (``texts``) and whether an article holds each (``marked``)."""

    @F.pandas_udf("texts array<string>, marked array<boolean>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [page_blocks(page) for page in batch]
            yield pd.DataFrame({"texts": [[t for t, _ in r] for r in read], "marked": [[m for _, m in r] for r in read]})

    url = F.col("url")
    parsed = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), parse(F.col("html")).alias("p"))
    return parsed.select("page_id", "url", "host", "path", F.monotonically_increasing_id().alias("row"), "p.*")


def comparison(page: Column, other: Column) -> Column:
    """Whether a page is a copy of the other one, which of its blocks stay beside it, and how much of their paths is equal."""

    @F.pandas_udf("copy boolean, kept array<boolean>, closeness int")
    def compare(pages: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for path, digests, sizes, marked, other_path, other_digests in zip(*(pages[c] for c in pages), *(others[c] for c in others), strict=True):
            if other_digests is None:  # no page of this host on that side
                found.append((False, None, None))
                continue
            shared = common_blocks(digests.tolist(), other_digests.tolist())
            copy = sum(int(sizes[i]) for i in shared) > COPY_SHARE * int(sizes.sum())
            kept = None if copy else [bool(m) or i not in shared for i, m in enumerate(marked)]
            found.append((copy, kept, len(commonprefix([path, other_path]))))
        return pd.DataFrame(found, columns=["copy", "kept", "closeness"]).astype({"closeness": "Int32"})

    return compare(page, other)


def kept_blocks(ranked: DataFrame) -> DataFrame:
    """(row, kept): which blocks stay, for every page that loses some to its nearest neighbour.

    Every page looks to both sides of its rank for the nearest page of its host
    that is no copy.  A page that meets a copy goes on to where that copy's own
    search stands, so each round about doubles the distance and long series of
    copies take few rounds.
    """
    pages = ranked.select("rank", "host", F.struct("path", "digests", "sizes", "marked").alias("page"))
    others = ranked.select(F.col("rank").alias("target"), F.col("host").alias("other_host"), F.struct("path", "digests").alias("other"))
    side = F.explode(F.array(F.lit(-1), F.lit(1))).alias("side")
    searches = ranked.select("rank", side).select(
        "rank", "side", (F.col("rank") + F.col("side")).alias("target"), F.lit(False).alias("settled"),
        F.lit(None).cast("array<boolean>").alias("kept"), F.lit(None).cast("int").alias("closeness"),
    )
    while not searches.where(~F.col("settled")).isEmpty():
        met = searches.where(~F.col("settled")).select("rank", "side", "target").join(pages, "rank").join(others, "target", "left")
        same_host = F.coalesce(F.col("host") == F.col("other_host"), F.lit(False))
        other = F.struct(*[F.when(same_host, F.col(f"other.{c}")).alias(c) for c in ("path", "digests")])
        tried = met.select("rank", "side", F.when(same_host, F.col("target")).alias("target"), comparison(F.col("page"), other).alias("c")).select(
            "rank", "side", "target", "c.*"
        )
        onward = searches.select(F.col("rank").alias("target"), "side", F.col("target").alias("onward"))
        moved = tried.join(onward, ["target", "side"], "left").select(
            "rank", "side", F.when(F.col("copy"), F.col("onward")).otherwise(F.col("target")).alias("target"),
            (~F.col("copy") | F.col("onward").isNull()).alias("settled"), "kept", "closeness",
        )
        searches = stored(searches.where("settled").union(moved), "page-searches")
    nearest = F.when(F.col("kept").isNotNull(), F.struct("closeness", -F.col("side")))  # the page before wins a tie
    beside = searches.groupBy("rank").agg(F.max_by("kept", nearest).alias("kept"))
    alone = F.when(F.exists("marked", lambda m: m), F.col("marked"))
    kept = ranked.select("rank", "row", "marked").join(beside, "rank").select("row", F.coalesce("kept", alone).alias("kept"))
    return kept.where(F.exists("kept", lambda k: ~k))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""
    parsed = stored(parsed_pages(pages), "parsed-pages")
    digests, sizes = F.transform("texts", lambda t: F.xxhash64(t)), F.transform("texts", lambda t: F.length(t))
    blocks = parsed.where(F.size("texts") > 0).select("page_id", "url", "host", "path", "row", "marked", digests.alias("digests"), sizes.alias("sizes"))
    ranked = global_rank(blocks, [F.col(c) for c in ("host", "path", "page_id", "url", "digests")])
    kept = stored(kept_blocks(ranked), "kept-blocks")
    text = F.array_join(F.filter("texts", lambda _, i: F.coalesce(F.get("kept", i), F.lit(True))), "\n\n")
    return parsed.select("row", "page_id", "url", "texts").join(kept, "row", "left").select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    texts = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
