"""Main text of web pages, without what each site repeats on its pages.

A page is a tree of elements that hold blocks of text.  A block is part of its site's template if it stands in
the same kind of element on at least ``SUPPORT`` of the site's pages, and on ``LEAST`` of them.  Pages with the
same text count once, so copies of an article don't make it a template.  An element whose own blocks all
belong to the template is left out; any other keeps all of its blocks, wherever it stands on the page.
If nothing would be left, everything is kept.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles are left out by the names of their elements.  A name alone never hides most of a page's text, such as
a layout named after its sidebar, unless the page marks an article elsewhere.  Character references are decoded, white space
in a block becomes one space, and blocks are joined by one space.

Null and empty pages, and pages without text, give an empty text.  Pages without a host share
one template.  Repeated rows are extracted each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.rows import stored

SUPPORT, LEAST = 0.5, 3
PAGE = 0  # the key that stands once on every page
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
                    r"(?P<rest>(?>\"[^\"]*\"|'[^']*'|[^\"'>]|[\"'])*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PIECES = re.compile(r"[a-z]+")
# Elements whose content is never text, and is read up to the closing tag.
RAW = set("script style noscript template textarea title iframe svg".split())
# Elements that aren't part of an article.
ASIDE = set("head nav header footer aside form menu dialog button select".split())
# Words in a class, id or role that say the same.
ASIDE_NAMES = set("""ad ads advert adverts advertisement banner banners breadcrumb breadcrumbs comment
comments complementary contentinfo cookie cookies consent disqus footer header masthead menu menus
nav navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget""".split())
# Of these, the ones that say nothing in a longer name, such as share-prices or article-header.
WHOLE_NAMES = set("""ad ads banner banners comment complementary consent header notice notices popup promotion
related share sharing social sponsor widget""".split())
ARTICLES = {"article", "main"}
SLOTS = set("body main article section div td".split())
# Elements that end where the next of their kind begins.
UNCLOSED = {"p", "li"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
span strike strong sub sup svg time tt u var wbr""".split())


@dataclass
class Element:
    """An element with a name or a role in the layout; ``last`` is the last element inside it."""

    token: str
    parent: int
    holder: int
    aside: bool
    last: int = 0
    size: int = 0


@dataclass
class Block:
    """A block of text, the element it stands in, and a hash of both."""

    holder: int
    text: str
    key: int


def _said(names: str) -> set[str]:
    """What classes, ids and roles say their element is: whole names, and the telling words of longer ones."""
    return {n.strip("0123456789-_") for n in names.split()} | (set(PIECES.findall(names)) - WHOLE_NAMES)


def _hidden(elements: list[Element]) -> list[bool]:
    """Which elements are boilerplate by their names, or inside of such.

    An element that holds most of the page's text is not, unless an article stands outside of it.
    """
    def within(asides: list[bool]) -> list[bool]:
        hidden: list[bool] = []
        for e, aside in zip(elements, asides):  # parents come first
            hidden.append(aside or e.parent >= 0 and hidden[e.parent])
        return hidden

    large = [i for i, e in enumerate(elements) if e.aside and 2 * e.size > elements[0].size]
    hidden = within([e.aside and 2 * e.size <= elements[0].size for e in elements])
    articles = [i for i, e in enumerate(elements)
                if large and e.size and not hidden[i] and e.token.split(" ")[0] in ARTICLES]
    outer = {i for i in large if any(elements[a].last < i or a > elements[i].last for a in articles)}
    return within([hidden[i] or i in outer for i in range(len(elements))]) if outer else hidden


def read_page(text: str | None) -> list[Block]:
    """The text blocks of one page outside of boilerplate elements."""
    text, at = text or "", 0
    elements = [Element("", -1, 0, False)]
    opened, names_open = [("", 0)], Counter()
    blocks: list[list[tuple[int, str]]] = [[]]

    def leave(depth: int) -> None:
        while len(opened) > depth:
            name, element = opened.pop()
            names_open[name] -= 1
            elements[element].last = len(elements) - 1

    while at < len(text):
        tag = MARKUP.search(text, at)
        words = text[at:tag.start() if tag else len(text)]
        if words:
            blocks[-1].append((opened[-1][1], html.unescape(words)))
        if not tag:
            break
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name not in INLINE and blocks[-1]:
            blocks.append([])
        if tag["end"]:
            if names_open[name]:
                leave(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name))
            continue
        if name == "svg" and tag["rest"].endswith("/"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(text, at)
            at = end.end() if end else len(text)
            continue
        if name in UNCLOSED and opened[-1][0] == name:
            leave(len(opened) - 1)
        if name in VOID or tag["rest"].endswith("/"):
            continue
        names = [a or b or c for a, b, c in NAMES.findall(tag["rest"])] if "=" in tag["rest"] else []
        aside = name in ASIDE or name != "body" and not ASIDE_NAMES.isdisjoint(
            _said(" ".join(names).lower()))
        if not aside and (name in INLINE or not names and name not in SLOTS):
            continue
        parent = opened[-1][1]
        holder = elements[parent].holder if name in INLINE else len(elements)
        opened.append((name, len(elements)))
        names_open[name] += 1
        elements.append(Element(" ".join([name, *names]).lower(), parent, holder, aside))
    leave(0)
    for pieces in blocks:
        for element, words in pieces:
            elements[element].size += len(words.strip())
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
    hidden, found = _hidden(elements), []
    for pieces in blocks:
        shown = [(element, words) for element, words in pieces if not hidden[element]]
        words = " ".join("".join([w for _, w in shown]).split())
        if words:
            holder = elements[shown[0][0]].holder
            key = xxhash.xxh64_intdigest(f"{elements[holder].token}\n{words}".encode("utf-8", "replace"))
            found.append(Block(holder, words, key - 2 ** 63))
    return found


def main_text(blocks: list[Block], template: set[int]) -> str:
    """The blocks of all elements that hold any text of the page's own."""
    own = {b.holder for b in blocks if b.key not in template}
    return " ".join([b.text for b in blocks if b.holder in own or not own])


def site_templates(pages: DataFrame) -> DataFrame:
    """Each host's template: (host, template), the keys of its blocks, from all ``pages`` (host, html)."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for host, text in zip(batch["host"], batch["html"]):
                blocks = read_page(text)
                page = hash(tuple(b.key for b in blocks))
                found.update((host, b.key, page) for b in blocks)
                found.add((host, PAGE, page))
            yield pd.DataFrame(list(found), columns=["host", "key", "page"])

    counts = stored(pages.mapInPandas(keys, "host string, key long, page long").distinct()
                    .groupBy("host", "key").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST), "page-blocks")
    all_pages = counts.filter(F.col("key") == PAGE).select("host", F.col("n").alias("of_pages"))
    return (counts.filter(F.col("key") != PAGE).join(all_pages, "host")
            .filter(F.col("n") >= SUPPORT * F.col("of_pages"))
            .groupBy("host").agg(F.collect_list("key").alias("template")))


def host_parts(hosts: DataFrame, parts: int) -> DataFrame:
    """Into how many parts to split the pages of large hosts: (host, parts), from one row per page.

    A host is large if it has more than one of ``parts`` equal shares of all pages, so there are fewer than ``parts``.
    """
    counts = stored(hosts.groupBy("host").agg(F.count("*").alias("n")), "host-sizes")
    share = (counts.agg(F.sum("n")).first()[0] or 0) / parts
    return counts.filter(F.col("n") > share).select("host", F.ceil(F.col("n") / F.lit(share or 1)).alias("parts"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with the main text of each in a column ``text``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#]*@)?([^/:?#]*)", 1)),
                      F.lit(""))
    large = host_parts(pages.select(host.alias("host")), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    large = F.broadcast(large.select(F.col("host").alias("_host"), F.col("parts").alias("_parts")))
    n_parts = F.coalesce("_parts", F.lit(1))
    templates = (site_templates(pages.select(host.alias("host"), "html"))
                 .select(F.col("host").alias("_host"), F.col("template").alias("_template"))
                 .join(large, "_host", "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)))
                 .drop("_parts"))

    @F.pandas_udf("string")
    def text(htmls: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(read_page(h), set(() if t is None else t))
                          for h, t in zip(htmls, template)], dtype=object)

    return (pages.withColumn("_host", host).join(large, "_host", "left")
            .withColumn("_part", F.monotonically_increasing_id() % n_parts).join(templates, ["_host", "_part"], "left")
            .withColumn("text", text("html", "_template")).drop("_host", "_parts", "_part", "_template"))
