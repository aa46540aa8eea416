"""Main text of web pages, free of what a site repeats on its pages.

Each page is read once into text blocks and hashes of its element subtrees.  Spark
counts on how many different pages of a host each subtree stands; those on a large
share of them are the site's template and are left out, except in a part that the
page itself marks as its article.  If that part holds most of what is left, it is the
main text.  Elements whose tag or class names them as navigation, adverts, forms, notices or comments are left out
on any page, since their content may differ from page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.text_arrays import slices

MIN_PAGES = 10  # pages a subtree must stand on to count as template
MIN_SHARE = 0.3  # and the share of the host's pages
TEMPLATE_KEYS = 2_000_000  # template hashes that tasks hold at once; more are handled host group by host group

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|template|textarea|title|noscript|svg|iframe|select|object)\b[^<>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-z][^<>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE_TAGS = set("nav header footer aside form button menu dialog".split())
ASIDE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promoted promotion related replies reply respond search share sharing sidebar social sponsor sponsored
    subscribe widget widgets""".split())
MAIN_TAGS = {"article", "main"}
TEXT_TAGS = set("header h1 h2 h3 h4 h5 h6 p".split())  # in an article they hold its text, whatever their class says


@dataclass
class Element:
    tag: str
    aside: bool
    main: bool
    parts: list = field(default_factory=list)  # digests of text and children
    blocks: tuple[int, int] = (0, 0)


def _is_aside(tag: str, attrs: str, in_main: bool) -> bool:
    if in_main and tag in TEXT_TAGS:
        return False
    if tag in ASIDE_TAGS:
        return True
    words = (w for m in NAMES.finditer(attrs) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))
    return tag not in ("html", "body", *MAIN_TAGS) and any(w in ASIDE_NAMES for w in words)


def read_page(source: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """Text blocks ``(text, in main part)`` and subtrees ``(hash, first block, end block)`` of a page.

    Marked asides leave neither.  An element ends at its end tag, at that of an
    element around it, or with the page.
    """
    blocks: list[tuple[str, bool]] = []
    trees: list[tuple[int, int, int]] = []
    stack = [Element("", False, False)]
    pending: list[str] = []

    def text(piece: str) -> None:
        if piece and not stack[-1].aside:
            pending.append(piece)

    def flush() -> None:
        words = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if words:
            blocks.append((words, stack[-1].main))
            stack[-1].parts.append(words)

    def close() -> None:
        done = stack.pop()
        if done.aside:
            return
        digest = xxhash.xxh64_intdigest("\0".join([done.tag, *map(str, done.parts)]))
        stack[-1].parts.append(digest)
        if len(blocks) > done.blocks[0]:
            trees.append((digest, done.blocks[0], len(blocks)))

    at = 0
    for token in TOKEN.finditer(source):
        text(source[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                text(" ")
            continue
        if not tag:
            continue
        flush()
        if token["end"]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag not in VOID:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1].tag == tag:
                close()  # these end where the next one begins
            top = stack[-1]
            stack.append(Element(tag, top.aside or _is_aside(tag, token["attrs"], top.main), top.main or tag in MAIN_TAGS,
                                 blocks=(len(blocks), 0)))
    text(source[at:])
    flush()
    while len(stack) > 1:
        close()
    return blocks, trees


def host_of(url: str | None) -> str:
    """Lower-case host of an address; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _key(host: str, digest: int) -> int:
    return (digest ^ xxhash.xxh64_intdigest(host)) - 2**63


def main_text(source: str, host: str = "", template: np.ndarray | None = None) -> str:
    """Blocks of the page without template subtrees.

    Where the part that the page marks as its article holds most of this text, that part is
    taken, and whole, since articles of a site may share a title or an opening.  Where it
    holds less, as a teaser does, the text around it stays too.
    """
    blocks, trees = read_page(source)
    keep = np.ones(len(blocks), bool)
    if template is not None and len(template) and trees:
        keys = np.array([_key(host, t[0]) for t in trees], np.int64)
        spot = np.minimum(np.searchsorted(template, keys), len(template) - 1)
        for k in np.flatnonzero(template[spot] == keys):
            keep[trees[k][1]:trees[k][2]] = False
    marked, size = np.array([b[1] for b in blocks], bool), np.array([len(b[0]) for b in blocks], np.int64)
    keep |= marked
    if size[marked].sum() * 2 >= size[keep].sum():
        keep = marked if marked.any() else keep
    return "\n".join(b[0] for b, k in zip(blocks, keep) if k)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            rows = []
            for url, source in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
                host = host_of(url)
                blocks, trees = read_page(source or "")
                page = xxhash.xxh64_intdigest("\n".join(b[0] for b in blocks)) - 2**63
                rows += [(_key(host, digest), _key(host, 0), page) for digest in {0, *(t[0] for t in trees)}]
            yield pa.record_batch({name: pa.array([r[k] for r in rows], pa.int64()) for k, name in enumerate(("tree", "host", "page"))})


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Hashes ``(host, tree)`` of subtrees that recur across a host's pages; copies of a page count once."""
    seen = pages.mapInArrow(_subtrees, "tree long, host long, page long").distinct()
    counts = seen.groupBy("host", "tree").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= min_pages).checkpoint()
    size = counts.where("tree = host").select("host", F.col("n").alias("pages"))  # each page counts its host once
    return counts.where("tree <> host").join(size, "host").where(F.col("n") >= min_share * F.col("pages")).select("host", "tree")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", **limits: float) -> DataFrame:
    """Add ``main_text`` to pages, empty if there is none; replaces a column of that name.

    A null page is empty; pages without a host count as one host.
    """
    named = pages.select(F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    templates = site_templates(named, **limits).checkpoint()
    parts = 1 + templates.count() // TEMPLATE_KEYS
    rest = pages.drop("main_text")
    schema = T.StructType([*rest.schema.fields, T.StructField("main_text", T.StringType())])

    def extract(part: int, keys: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, html_col):
                    hosts = [host_of(u) for u in batch.column(url_col).to_pylist()]
                    own = [_key(h, 0) % parts == part for h in hosts]
                    batch = batch.filter(pa.array(own, pa.bool_()))
                    texts = [main_text(s or "", h, keys) for s, h in zip(batch.column(html_col).to_pylist(), (h for h, o in zip(hosts, own) if o))]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "main_text"])
        return run

    done = None
    for part in range(parts):
        own = templates if parts == 1 else templates.where(F.pmod("host", F.lit(parts)) == part)
        keys = np.sort(own.select("tree").toArrow()["tree"].to_numpy())
        texts = rest.mapInArrow(extract(part, keys), schema)
        done = texts if done is None else done.union(texts)
    return done

