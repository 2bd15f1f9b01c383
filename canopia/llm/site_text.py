"""Main text of web pages, without the templates that a site repeats.

Markup settles much: scripts, navigation, forms and elements whose class names
them as adverts, notices or comments are never main text, and of a page that
marks its article, only that can be. For what is left the site decides: subtrees
of block elements are hashed, Spark counts in how many different pages of a host
each occurs, and subtrees found in a large share of their host's pages are
removed. Pages with the same main text count once, and a marked article of which
less than a quarter would stay is published again, not a template, and stays whole.

Broken markup is read as browsers do in the common cases: a new block ends an
open paragraph, and end tags without a start are ignored. Null pages are empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.llm.storage import look_up, map_batches, stored, unused, with_fields
from canopia.llm.words import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that hold all of a page or of its main text, and so are no templates.
WHOLE = frozenset({"html", "body", "main", "article"})
#: Elements that hold no main text wherever they stand.
NEVER = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script search select style svg "
    "template textarea title".split()
)
#: Names in class, id or role that mark what is not main text.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|"
    r"respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Open elements that a new element of the same group ends, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Page(HTMLParser):
    """Elements of a page in document order, and its text by element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.aside, self.article = ["#page"], [-1], [False], [False]
        self.text: list[tuple[int, str | None]] = []  # None ends a block
        self.open = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self._end(*ENDS[tag])
            self.text.append((self.open[-1], None))
        if tag in VOID:
            self.text.append((self.open[-1], " "))
            return
        up = self.open[-1]
        known = dict(attributes)
        named = " ".join(known.get(name) or "" for name in ("class", "id", "role"))
        inside = self.article[up] or tag in ("article", "main") or known.get("role") == "main"
        self.tags.append(tag)
        self.parents.append(up)
        self.aside.append(
            self.aside[up]
            or tag in NEVER
            or tag == "header" and not self.article[up]
            or tag not in ("html", "body", "main", "article") and (bool(named.strip() and ASIDE.search(named)) or "hidden" in known)
        )
        self.article.append(inside)
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))

    def _end(self, tags: set | frozenset, within: set | frozenset) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``within`` stands between."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                if any(self.tags[x] in BLOCKS for x in self.open[k:]):
                    self.text.append((self.open[-1], None))
                del self.open[k:]
                return
            if tag in within:
                return

    def undecided(self) -> dict[int, int]:
        """Hash of the subtree of every block element that markup leaves open; text counts without white space."""
        marked = any(a and not b for a, b in zip(self.article, self.aside))
        parts: list[list[str]] = [[tag] for tag in self.tags]
        for element, text in self.text:
            if text and not text.isspace():
                parts[element].append("".join(text.split()))
        out = {}
        for k in range(len(self.tags) - 1, 0, -1):  # children come after their parents
            digest = hashlib.blake2b("\0".join(parts[k]).encode("utf-8", "replace"), digest_size=8).digest()
            parts[self.parents[k]].append(digest.hex())
            if not self.aside[k] and (self.article[k] or not marked) and len(parts[k]) > 1 and self.tags[k] in BLOCKS - WHOLE:
                out[k] = int.from_bytes(digest, "big", signed=True)
        return out

    def main_text(self, templates: frozenset | set) -> str:
        """Blocks of main text, one per line, without subtrees whose hash is in ``templates``."""
        marked = any(a and not b for a, b in zip(self.article, self.aside))
        if templates and marked:
            whole, rest = self._blocks(marked, frozenset()), self._blocks(marked, templates)
            return rest if 4 * len(rest) >= len(whole) else whole
        return self._blocks(marked, templates)

    def _blocks(self, marked: bool, templates: frozenset | set) -> str:
        hashes = self.undecided() if templates else {}
        drop = [False] * len(self.tags)
        for k in range(len(self.tags)):
            gone = self.aside[k] or hashes.get(k) in templates if k in hashes else self.aside[k]
            drop[k] = gone or (k > 0 and drop[self.parents[k]])
        blocks, now = [], []
        for element, text in [*self.text, (0, None)]:
            if text is None:
                blocks.append(" ".join("".join(now).split()))
                now = []
            elif not drop[element] and (self.article[element] or not marked):
                now.append(text)
        return "\n".join(block for block in blocks if block)


def site_templates(pages: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """``host, templates``: hashes of the subtrees that recur on a host.

    They are in at least ``least_pages`` different pages, and in at least
    ``least_share`` of all different pages of the host.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            hosts, digests, keys = [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(html or "")
                found = {None, *page.undecided().values()}  # None counts the page itself
                text = page.main_text(frozenset()).encode("utf-8", "replace")
                digest = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)
                hosts += [host] * len(found)
                digests += [digest] * len(found)
                keys += found
            columns = [pa.array(hosts, pa.string()), pa.array(digests, pa.int64()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "key"])

    found = map_batches(pages.select("host", "html"), run, "host string, page long, key long").distinct()
    found = stored(found.groupBy("host", "key").count().where(F.col("count") >= least_pages), "site-subtrees")
    totals = found.where("key is null").select("host", F.col("count").alias("total"))
    found = found.where("key is not null").join(totals, "host").where(F.col("count") >= least_share * F.col("total"))
    return found.groupBy("host").agg(F.collect_list("key").alias("templates"))


def extract(pages: DataFrame, least_pages: int = 10, least_share: float = 0.2) -> DataFrame:
    """Add ``text``, the main text of ``html``; the host is taken from ``url``, and pages without one share a host."""
    pages = pages.drop("text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    templates = site_templates(pages.select(host.alias("host"), "html"), least_pages, least_share)
    own, found = unused(pages, "host"), unused(pages, "templates")
    templates = stored(templates.toDF(own, found), "site-templates")
    joined = look_up(pages, templates, host == F.col(own), F.size(found)).drop(own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [
                Page(html or "").main_text(set(keys or ()))
                for html, keys in zip(batch.column("html").to_pylist(), batch.column(found).to_pylist())
            ]
            names = [name for name in batch.schema.names if name != found]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], [*names, "text"])

    return map_batches(joined, run, with_fields(pages, "text string"))
