"""Main text of web pages by removal of site templates.

Menus, adverts, notices and footers repeat across the pages of a site. Every element subtree of a page is hashed, Spark
counts on how many pages of its host each hash occurs, and subtrees that recur on many of them are deleted. Elements that
are boilerplate by their tag, class or role are deleted as well, as their text may differ from page to page. Nothing
in an article is taken for a template, since articles quote and copy each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import stored

#: A subtree is a template if it occurs on so many pages of its host, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.5

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|template|noscript|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*(?:>|\Z))
      | <[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BLOCK = PROSE | frozenset("address article aside body caption dd details dialog div dl dt fieldset figcaption figure footer form header html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split())
MAIN = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head input menu nav object select".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice popup promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: A start tag ends an open element of the same kind; a paragraph ends before any block.
SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Page:
    """The element subtrees and text blocks of one page, read in one pass; tolerates missing and crossed end tags."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.subtrees: list[tuple[int, int, bool]] = []  # hash, number, within an article
        self.blocks: list[tuple[bool, tuple[int, ...], str]] = []  # in an article, enclosing subtrees, text
        self.open: list[tuple[str, int, int, bool, bool]] = []  # tag, start, number, dropped, in an article
        self.text: list[str] = []
        self.count = 0
        at = 0
        for token in TOKEN.finditer(html):
            self.text.append(html[at : token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag in BLOCK or tag == "br":
                self.text.append(" ")
            if tag and token["end"]:
                self._close(tag, at)
            elif tag and tag not in VOID:
                self._start(tag, token)
        self.text.append(html[at:])
        self._flush()
        while self.open:
            self._end(len(html))

    def _flush(self) -> None:
        text, self.text = "".join(self.text), []
        if not (self.open and self.open[-1][3]) and not text.isspace() and text:
            text = " ".join(unescape(text).split())
            if text:
                self.blocks.append((bool(self.open) and self.open[-1][4], tuple(x[2] for x in self.open), text))

    def _start(self, tag: str, token: re.Match) -> None:
        if tag in BLOCK:
            self._flush()
            ends = SAME_ENDS.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name == "p" or name in ends:
                    while len(self.open) > i:
                        self._end(token.start())
                    break
                if name in BLOCK:
                    break
        _, _, _, dropped, article = self.open[-1] if self.open else ("", 0, 0, False, False)
        if not dropped:
            names = {w for m in NAMES.finditer(token["attributes"]) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}
            whole = tag in ("html", "body", "main") or tag == "article" and not article
            dropped = tag in BOILERPLATE_TAGS or tag == "header" and not article or not whole and not names.isdisjoint(BOILERPLATE_NAMES)
            if dropped:
                self._flush()
        self.open.append((tag, token.start(), self.count, dropped, article or tag in MAIN))
        self.count += 1

    def _close(self, tag: str, at: int) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in BLOCK or self.open[i][3]:
                    self._flush()
                while len(self.open) > i:
                    self._end(at)
                return
            if self.open[i][0] in MAIN and tag not in ("body", "html"):
                return

    def _end(self, at: int) -> None:
        tag, start, number, _, article = self.open.pop()
        if tag in BLOCK and tag not in ("html", "body") and tag not in MAIN:
            self.subtrees.append((xxhash.xxh64_intdigest(" ".join(self.html[start:at].split()).encode("utf-8", "surrogatepass")) - (1 << 63), number, article))

    def main_text(self, templates: set[int]) -> str:
        """Blocks outside deleted subtrees, one a line; only those of articles if there are any."""
        gone = {number for digest, number, inside in self.subtrees if digest in templates and not inside}
        kept = [(article, text) for article, around, text in self.blocks if gone.isdisjoint(around)]
        article = [text for inside, text in kept if inside]
        return "\n".join(article or [text for _, text in kept])


def host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Columns host and templates: the hashes of subtrees that recur on the pages of ``pages`` (url, html).

    A host has at most as many templates as a page has elements, divided by ``min_share``.
    """
    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, digests = [], []
            for name, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {digest for digest, _, inside in Page(html.as_py() or "").subtrees if not inside}
                hosts += [name] * (len(own) + 1)
                digests += [None, *own]  # the null counts the page itself
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.int64())], ["host", "digest"])

    counts = pages.select(host().alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(subtrees, "host string, digest long").groupBy("host", "digest").count()
    counts = stored(counts.where(F.col("digest").isNull() | (F.col("count") >= min_pages)), "subtree-counts")
    hosts = counts.where("digest is null").select("host", F.col("count").alias("pages"))
    many = counts.where("digest is not null").join(hosts, "host").where(F.col("count") >= F.col("pages") * min_share)
    return many.groupBy("host").agg(F.collect_set("digest").alias("templates"))


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Columns page_id, url and text for every row of ``pages`` (page_id, url, html); a null html gives an empty text.

    Pages without a host in their url share one set of templates. Repeated rows are all returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py() or "").main_text(set(own or ())) for html, own in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    templates = stored(site_templates(pages, min_pages, min_share), "site-templates")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"), host().alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", "html", "templates").mapInArrow(extract, "page_id long, url string, text string")
