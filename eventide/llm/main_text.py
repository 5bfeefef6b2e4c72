"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Each page is parsed into a tree of its blocks
and aligned with reference pages of its host by simple tree matching: nodes match when their
labels do, and the order of siblings is kept. Aligned nodes with equal text are the template;
slots that vary hold content. Slots that vary but are marked up as something else (menus,
footers, adverts, comments) are left out by their labels, which also serves hosts with a
single page.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, table_path

MAX_BROADCAST_BYTES = 64 << 20
SKETCH = 8  # hashes of three-word runs that tell whether two pages are near copies

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW_TAGS = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
              "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
              "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that a new one of the same kind closes.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OTHER_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
OTHER_NAMES = {"nav", "navbar", "navigation", "menu", "footer", "contentinfo", "sidebar", "complementary", "ad", "ads", "advert", "adverts",
               "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice", "notices", "alert",
               "comment", "comments", "breadcrumb", "breadcrumbs", "share", "social", "related", "newsletter", "subscribe", "popup",
               "modal", "search", "login"}
LAYOUT_WORDS = {"area", "bar", "block", "bottom", "box", "container", "content", "footer", "global", "header", "inner", "item", "items", "left", "links",
                "list", "main", "page", "panel", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "widget", "wrap", "wrapper"}
PAGE_HEADER = {"header", "masthead"}  # a header inside an article belongs to it


@dataclass
class Block:
    """A block element: its label, its own runs of text, and the blocks inside it."""

    label: str
    texts: list[int] = field(default_factory=list)
    children: list[Block] = field(default_factory=list)


@dataclass
class Page:
    root: Block
    texts: list[str]
    in_article: list[bool]
    headings: set[int]


def _names(attributes: str) -> set[str]:
    """Values of class, id and role, one by one."""
    return {w for _, value in ATTRIBUTE.findall(attributes) for w in value.lower().strip("\"'").split()} if attributes else set()


def _says(names: set[str], known: set[str]) -> bool:
    """Whether a name is made of known words and words of layout: ``ad-box`` is, ``related-work`` isn't."""
    for name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & known and words <= known | LAYOUT_WORDS:
            return True
    return False


def _wraps_page(html: str, at: int) -> bool:
    """Whether the form that opens here holds an article, as some site software wraps whole pages in one."""
    end = re.compile(r"</form\b", re.I).search(html, at)
    return bool(re.compile(r"<(?:article|main|h1)\b", re.I).search(html, at, end.start() if end else len(html)))


def parse_page(html: str) -> Page:
    """The page's blocks and texts, without what labels mark as something other than content."""
    page = Page(Block("page"), [], [], set())
    # Open elements: tag, its block, whether it is left out, whether it lies in an article.
    stack: list[tuple[str, Block, bool, bool]] = [("", page.root, False, False)]
    pending: list[str] = []

    def flush() -> None:
        if pending:
            tag, block, _, article = stack[-1]
            if text := " ".join(entities.unescape("".join(pending)).split()):
                block.texts.append(len(page.texts))
                if any(t in HEADINGS for t, *_ in stack):
                    page.headings.add(len(page.texts))
                page.texts.append(text)
                page.in_article.append(article)
            pending.clear()

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                if any(tag in BLOCK_TAGS for tag, *_ in stack[k:]):
                    flush()
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    at, size = 0, len(html)
    while at < size:
        found = TOKEN.search(html, at)
        if not stack[-1][2]:
            pending.append(html[at:found.start() if found else size])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in BLOCK_TAGS:
                flush()
            close({tag})
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        block = tag in BLOCK_TAGS
        if block:
            flush()
            close({"p"}, BLOCK_TAGS - {"p"})
            if tag in SELF_CLOSING:
                close(SELF_CLOSING[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in VOID_TAGS:
            if not stack[-1][2]:
                pending.append(" ")
            continue
        _, parent, left_out, article = stack[-1]
        names = _names(found[3])
        named = block and tag not in ("html", "body")  # a name says nothing about words inside a sentence
        left_out |= tag in OTHER_TAGS and not (tag == "form" and _wraps_page(html, at)) or named and _says(names, OTHER_NAMES) or not article and (
            tag in PAGE_HEADER or named and tag not in HEADINGS and _says(names, PAGE_HEADER))
        node = parent
        if block and not left_out:
            node = Block(f"{tag}.{'.'.join(sorted(n for n in names if not any(c.isdigit() for c in n)))}")
            parent.children.append(node)
        stack.append((tag, node, left_out, article or tag in ("article", "main")))
    flush()
    return page


def _shape(page: Page, block: Block) -> list:
    """[label, text hash, text numbers, children], with runs of equal childless blocks as one."""
    merged: list[Block] = []
    for child in block.children:
        if merged and not child.children and not merged[-1].children and merged[-1].label == child.label:
            merged[-1] = Block(child.label, merged[-1].texts + child.texts)
        else:
            merged.append(child)
    text = "\n".join(page.texts[i] for i in block.texts)
    return [block.label, zlib.crc32(text.encode()) if text else 0, block.texts, [_shape(page, x) for x in merged]]


def match_trees(a: list, b: list) -> tuple[int, list[int]]:
    """Simple tree matching: the most nodes that can be paired, and the texts of ``a`` that the
    pairing finds equal in ``b``."""
    if a[0] != b[0]:
        return 0, []
    best = [(0, [])] * (len(b[3]) + 1)
    for x in a[3]:
        row = [(0, [])]
        for k, y in enumerate(b[3]):
            size, same = match_trees(x, y)
            row.append(max(best[k + 1], row[k], (best[k][0] + size, best[k][1] + same), key=lambda m: m[0]))
        best = row
    return best[-1][0] + 1, best[-1][1] + (a[2] if a[1] and a[1] == b[1] else [])


def _sketch(page: Page) -> list[int]:
    words = [w for text in page.texts for w in text.split()]
    return sorted({zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(len(words) - 2)})[:SKETCH]


def main_text(html: str | None, references: list[tuple[list[int], list]] = ()) -> str:
    """The page's content, one line for each block.

    ``references`` are sketches and trees of other pages of the host. Those with nearly the same
    text are copies of this page and say nothing about the template. Headings always stay.
    """
    page = parse_page(html or "")
    kept = set(range(len(page.texts)))
    if any(page.in_article):
        kept = {i for i in kept if page.in_article[i]}
    if references:
        own, tree = set(_sketch(page)), _shape(page, page.root)
        for sketch, other in references:
            if 3 * len(own & set(sketch)) < SKETCH:
                kept -= set(match_trees(tree, other)[1]) - page.headings
    return "\n".join(page.texts[i] for i in sorted(kept))


def _reference_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in batch.column("html"):
            page = parse_page(html.as_py() or "")
            rows.append(json.dumps([_sketch(page), _shape(page, page.root)], separators=(",", ":")))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(rows, pa.string())], ["host", "tree"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, list] = {}
        texts = []
        for html, trees in zip(batch.column("html"), batch.column("trees"), strict=True):
            trees = trees.as_py() or []
            for tree in trees:
                if tree not in known:
                    known[tree] = json.loads(tree)
            texts.append(main_text(html.as_py(), [known[t] for t in trees]))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row: key, url and the page's main text, empty where there is none (as for null pages).

    Two pages of each host, the first and last by a hash of their html, serve as references, so
    a host's size doesn't matter. Pages without a url are extracted without references. Rows are
    handled one by one, so repeated rows get equal texts; other columns play no part.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    hashed = rows.where("host != '' and html is not null").select("host", F.xxhash64("html").alias("hash"))
    ends = materialize(hashed.groupBy("host").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high"))
    chosen = ends.select("host", F.explode(F.array("low", "high")).alias("hash"))
    if ends.count() * 100 <= MAX_BROADCAST_BYTES:
        chosen = F.broadcast(chosen)
    references = (rows.withColumn("hash", F.xxhash64("html")).join(chosen, ["host", "hash"]).select("host", "html")
                  .mapInArrow(_reference_rows, "host string, tree string").groupBy("host").agg(F.collect_set("tree").alias("trees")))
    references = materialize(references)
    size = references.select(F.sum(F.length(F.to_json("trees")))).first()[0] or 0
    joined = rows.join(F.broadcast(references) if size <= MAX_BROADCAST_BYTES else references, "host", "left")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, url string, text string"
    return joined.select("key", "url", "html", "trees").mapInArrow(_extract, schema).withColumnsRenamed({"key": key, "url": url})


def main_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
