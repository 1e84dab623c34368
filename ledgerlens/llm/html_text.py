"""The main text of web pages, without what a site repeats on its pages.

Every block element is hashed with all it holds. Hashes found on many different pages of one host
belong to the site's template and are removed, as are elements that say themselves that they are no
article text, such as menus, adverts, forms and reader comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import settled
from ledgerlens.llm.url_filter import url_host

#: An element is template if it is on this many different pages of its host.
MIN_PAGES = 5

ARTICLE = {"article", "main"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"}
CONTAINERS = {"html", "body", "div", "section", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "caption",
              "figure", "address", "details", "summary", "fieldset", "hgroup", "center"}
NO_TEXT = {"head", "title", "nav", "menu", "header", "footer", "aside", "form", "script", "style", "noscript",
           "template", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Open elements that a new one of the kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
#: Words in class names, ids and roles of elements that hold no article text.
ASIDE = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar navigation newsletter
notice popup promo related search share sharing sidebar social sponsor sponsored subscribe widget""".split())
#: What may follow such a word in a name of two parts or more, as in ``ad-slot``; ``related-work`` is article text.
BOXES = set("""area bar block body bottom box btn button container content desktop form group heading icon inner item items left
link links list main menu mobile module overlay panel right row section slot text title top unit widget wrap wrapper""".split())
LAYOUT = {"with", "has", "no", "without"}


def _is_aside(attributes: dict[str, str | None]) -> bool:
    names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower().split()
    parts = [re.split(r"[-_]+", name.strip("-_")) for name in names]
    return "hidden" in attributes or any(
        p[0] not in LAYOUT and (p[-1] in ASIDE or (p[0] in ASIDE and (p[-1] in BOXES or p[-1].isdigit()))) for p in parts)


class _Element:
    __slots__ = ("tag", "dropped", "first", "digest", "in_article")

    def __init__(self, tag: str, dropped: bool, first: int, in_article: bool) -> None:
        self.tag, self.dropped, self.first, self.in_article = tag, dropped, first, in_article
        self.digest = xxhash.xxh64(tag)


class PageReader(HTMLParser):
    """Collects the text blocks of one page, and the hashes of elements that may be template."""

    def __init__(self, template: set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.template = template
        self.blocks: list[tuple[str, bool]] = []
        self.line: list[str] = []
        self.open: list[_Element] = [_Element("", False, 0, False)]
        self.tags: Counter[str] = Counter()
        self.hashes: set[int] = set()

    def read(self, page: str) -> str:
        self.feed(page)
        self.close()
        while len(self.open) > 1:
            self._end_last()
        self._end_line()
        has_article = any(inside for _, inside in self.blocks)
        return " ".join(text for text, inside in self.blocks if inside or not has_article)

    def _end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            self.blocks.append((text, self.open[-1].in_article))
        self.line.clear()

    def _end_last(self) -> None:
        self._end_line()
        element = self.open.pop()
        self.tags[element.tag] -= 1
        digest = element.digest.intdigest() - (1 << 63)
        self.open[-1].digest.update(digest.to_bytes(8, "little", signed=True))
        fixed = element.tag in ("html", "body") or element.tag in ARTICLE or (
            element.in_article and element.tag in PARAGRAPHS)
        if not (fixed or element.dropped) and len(self.blocks) > element.first:
            self.hashes.add(digest)
            element.dropped = digest in self.template
        if element.dropped:
            del self.blocks[element.first:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.line.append("" if tag == "wbr" else " ")
            return
        inside = self.open[-1].in_article
        dropped = tag not in ("html", "body") and (
            (tag in NO_TEXT and not (inside and tag == "header")) or (bool(attributes) and _is_aside(dict(attributes))))
        block = tag in PARAGRAPHS or tag in CONTAINERS or tag in ARTICLE or tag in NO_TEXT
        if not (block or dropped or self.tags[tag]):
            return  # inline markup
        self._end_line()
        if block:
            while self.open[-1].tag == "p" or self.open[-1].tag in ENDS.get(tag, ()):
                self._end_last()
        self.open.append(_Element(tag, dropped, len(self.blocks), self.open[-1].in_article or tag in ARTICLE))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self._end_last()
            self._end_last()

    def parse_comment(self, start: int, report: bool = True) -> int:
        """A comment without an end goes on to the end of the page, which is fed as a whole."""
        end = super().parse_comment(start, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_data(self, text: str) -> None:
        self.line.append(text)
        self.open[-1].digest.update(text.encode("utf-8", "replace"))


def page_elements(pages: DataFrame) -> DataFrame:
    """host, key, page (hash of its text) and elements of every row of ``pages`` (host, key, html)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            readers = [PageReader(set()) for _ in range(len(batch))]
            texts = [reader.read(html) for reader, html in zip(readers, batch["html"])]
            yield pd.DataFrame({"host": batch["host"], "key": batch["key"],
                                "page": [xxhash.xxh64(t).intdigest() - (1 << 63) for t in texts],
                                "elements": [list(reader.hashes) for reader in readers]})

    return pages.mapInPandas(read, "host string, key long, page long, elements array<long>")


def page_templates(found: DataFrame) -> DataFrame:
    """host, key and template, the page's own elements that are on many pages of its host, from ``page_elements``.

    Copies of one page count once.
    """
    elements = found.select("host", "key", "page", F.explode("elements").alias("element"))
    many = elements.select("host", "page", "element").distinct().groupBy("host", "element").count().filter(
        F.col("count") >= MIN_PAGES).select("host", "element")
    return elements.select("host", "key", "element").join(many, ["host", "element"]).groupBy("host", "key").agg(
        F.collect_set("element").alias("template"))


def _main_text(html: Column, template: Column) -> Column:
    @F.pandas_udf("string")
    def extracted(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([PageReader(set() if t is None else set(t)).read(p) for p, t in zip(pages, templates)],
                         dtype=object)

    return extracted(html, template)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    On pages with an article or main element only its text counts. Paragraphs of an article stay even
    if other pages repeat them. Blocks are joined by one space. Null and empty pages have an empty
    text, pages without a host share one template, and broken markup is read as far as it goes.
    """
    read = pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("key", F.xxhash64("html"))
    found = settled(page_elements(read.select("host", "key", "html")))  # else pages would be parsed twice
    known = read.join(page_templates(found), ["host", "key"], "left")
    return known.select("page_id", "url", _main_text(F.col("html"), F.col("template")).alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
