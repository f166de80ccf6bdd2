"""The main text of web pages.

Parser events are read once, in page order, into lines: one for each block of
text, with the tags met in it. The ratio of text to tags, smoothed over
neighbouring lines, is high in an article and low in menus and link lists. Lines
are parted at the average logarithm of the ratio, so that one very long paragraph
does not make all others look short. A region of the page (its article, its main
part, or a box outside them) is kept whole if one of its lines is in the upper
part. Boxes beside a kept one are kept too, unless they are mostly links: they
hold the short paragraphs of the same text. Parts that are marked as something
else (menus, footers, adverts, forms, comments) never count.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.tables import corpus_table

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
SURE_TEXT = 25  # letters per tag that make a line text, whatever the rest of the page holds

BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
NEVER_TEXT = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object
    select svg template textarea title""".split())
CONTAINERS = NEVER_TEXT | frozenset("article body div header li main ol p section span table td ul".split())
REGIONS = frozenset("article body div main section td".split())
# Names of classes, ids and roles that mark a part as no article text, and words that may stand beside them
# in one name, as in "cookie-notice" or "share-buttons". Other names with these words, as in "related-work", mark nothing.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    notification popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
BESIDE_MARKS = frozenset("""area articles bar block bottom box buttons container form global header inner items left
    links list main outer page panel posts primary right section site slot thread top unit wrapper""".split())


def marked(names: str) -> bool:
    """Whether one of the names, separated by spaces, marks a part as no article text."""
    for name in names.lower().split():
        words = {word for word in re.split(r"[-_\d]+", name) if word}
        if words & MARKS and words <= MARKS | BESIDE_MARKS:
            return True
    return False


class LineReader(HTMLParser):
    """Collects (region, text, tags, linked letters) for each block of text that may belong to the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # name, skipped, region
        self.above = [0]  # the region around each region
        self.link = False
        self.linked = 0
        self.article = 0  # depth of open article and main elements
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1][2] if self.open else 0, text, self.tags, self.linked))
            self.tags = self.linked = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        if tag == "br":
            self.text.append(" ")
        self.tags += 1
        self.link = self.link or tag == "a"
        # Some end tags may be left out: a block ends an open head or paragraph, an item the one before.
        if tag in BLOCKS and self.open and self.open[-1][0] in ("head", "p", "li" if tag == "li" else ""):
            self.open.pop()
        if tag not in CONTAINERS:
            return
        above = self.open[-1] if self.open else ("", False, 0)
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        skipped = above[1] or tag in NEVER_TEXT or tag == "header" and not self.article or (
            tag not in ("body", "article", "main") and marked(marks))
        region = above[2]
        if tag in REGIONS and not self.article:
            self.above.append(region)
            region = len(self.above) - 1
        self.article += tag in ("article", "main")
        self.open.append((tag, skipped, region))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # in HTML, "/>" closes nothing

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.link = self.link and tag != "a"
        if tag in CONTAINERS and any(o[0] == tag for o in self.open):
            while True:
                name = self.open.pop()[0]
                self.article -= name in ("article", "main")
                if name == tag:
                    break

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style") and not (self.open and self.open[-1][1]):
            self.text.append(data)
            self.linked += len(data.strip()) * self.link


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian average over neighbours; weights at the edges are scaled to a sum of one."""
    reach = math.ceil(3 * deviation)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, weights)[middle] / np.convolve(np.ones(len(values)), weights)[middle]


def main_text(html: str | None) -> str:
    """Blocks of the article in page order, one per line; empty if there are none."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    if not reader.lines:
        return ""
    regions = np.array([line[0] for line in reader.lines])
    letters, tags, linked = np.array([(len(text), max(1, tags), linked) for _, text, tags, linked in reader.lines]).T
    ratios = smoothed(np.log(letters / tags))
    kept = set(regions[ratios >= min(ratios.mean(), math.log(SURE_TEXT))].tolist())
    beside = {reader.above[region] for region in kept}
    for region in set(regions.tolist()) - kept:
        own = regions == region
        if reader.above[region] in beside and 2 * linked[own].sum() <= letters[own].sum():
            kept.add(region)
    return "\n".join(text for region, text, _, _ in reader.lines if region in kept)


def extract(html: Column) -> Column:
    """The main text of each page; empty for null and empty pages.

    Pages are read whole, each by itself: very long ones pass, and repeated rows get equal texts.
    """
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return texts(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page and its length in characters."""
    pages = corpus_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
