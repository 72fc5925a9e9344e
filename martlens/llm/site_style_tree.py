"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements. A node is named by the
path of tags and classes that leads to it, and holds which layouts (sequences of
child elements) and which texts it had, each with the number of distinct pages. A
node's own importance is the entropy of its texts or, without texts, of its
layouts: 0 if all pages are alike there, 1 if each page differs. A branch's
importance is the mean over its nodes, weighted by pages. Menus, notices and
adverts recur from page to page: a branch in which no part reaches
``MIN_IMPORTANCE`` is cut whole from every page of the host.

What a page declares itself comes first: elements that HTML reserves for menus,
footers, forms and the like, or whose class or id names such a part, are always
noise and leave the page before the tree is built. Everything else is judged by the
tree. Content declared as ``article`` or ``main`` is a part of the tree of its own,
so that it lends no importance to what stands around it. There only whole sections
are cut, such as a box or a list that recurs: a heading or a table's head that
recurs in other text belongs to it. A page whose declared content would lose more
than half of its text keeps all of it: that is an article published on many pages,
not a repeated notice. A host with few pages is judged by the declarations alone.

Rules: null and empty pages have an empty text; a missing url makes a host of its
own; white space inside a block becomes one space, blocks are joined by an empty
line; an unclosed tag, script or comment reaches to the end of the page, as in a
browser; repeated rows are extracted alike and count once in the tree. Elements
nested deeper than ``DEPTH`` take their ancestor's name, and omitted end tags are
looked for over as many levels, so that time grows with a page's length alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.tables import store
from martlens.llm.text import slices

MIN_PAGES = 8
MIN_IMPORTANCE = 0.5

# Elements without text of the page, and elements that end the text before them.
RAW = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title"
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOISE_TAGS = set("nav footer aside form menu dialog button".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
NOISE_WORDS = set(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disclaimer disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related respond share sharing sidebar sidenav signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# A class such as has-sidebar or entry-header describes content beside or inside such a part.
STATES = set("has with without no not is hide show overflow".split())
CONTENT_WORDS = set("article content entry page post section story title".split())
# Elements that hold a part of an article; others are headings, paragraphs, rows and the like within one.
SECTIONS = set("div section ul ol dl table".split())
HEAD_TAGS = set("head meta link base title style script noscript template".split())
DEPTH = 64

# Quotes hold a value only after an equals sign; anywhere else they are part of a name.
_TAG = re.compile(r"""<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.I)
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in RAW.split("|")}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
_CLOSES_P = BLOCKS - {"html", "head", "body"}
_OTHER_BLOCKS = BLOCKS - {"p"}
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")


def _names_noise(name: str) -> bool:
    """Whether a class or id names a part of the page that is not its text."""
    words = [w.lower() for w in _WORD.findall(name)]
    if not words or words[0] in STATES:
        return False
    if CONTENT_WORDS & set(words):
        return bool(NOISE_WORDS & set(words) - {"header", "footer", "form", "banner"})
    return bool(NOISE_WORDS & set(words))


def _is_noise(tag: str, names: dict[str, str], in_main: bool) -> bool:
    if tag in NOISE_TAGS or (tag == "header" and not in_main):
        return True
    if names.get("role", "").lower() in NOISE_ROLES or _INVISIBLE.search(names.get("style", "")):
        return True
    if names.get("hidden", "false").lower() != "false":
        return True
    if tag in ("html", "body", "main", "article") and not _names_noise(names.get("class", "").split(" ")[0]):
        return False
    if tag in ("html", "body", "main"):
        return False
    return any(_names_noise(name) for k in ("class", "id") for name in names.get(k, "").split())


@dataclass(slots=True)
class _Element:
    tag: str
    path: str = ""
    noise: bool = False
    main: bool = False
    block: bool = False
    children: list[str] | None = None


def page_nodes(page: str) -> Iterator[tuple[str, bool, str | None, str | None]]:
    """What a page shows, in order: (path, inside declared main content, text, layout).

    Every text block has a row with its text, and every element with child elements
    a row with their names, once it ends. Declared noise is left out.
    """
    stack = [_Element("")]
    still_open: Counter[str] = Counter()
    parts: list[str] = []

    def ended() -> Iterator[tuple[str, bool, str | None, str | None]]:
        if not parts:
            return
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1].path, stack[-1].main, text, None

    def close(depth: int) -> Iterator[tuple[str, bool, str | None, str | None]]:
        for element in reversed(stack[depth:]):
            still_open[element.tag] -= 1
            if element.children and not element.noise:
                yield element.path, element.main, None, " ".join(element.children)
        del stack[depth:]

    def innermost(tag: str, borders: set[str]) -> int:
        """Where an element is open inside the nearest border, or where the stack ends."""
        for depth in range(len(stack) - 1, max(0, len(stack) - 1 - DEPTH), -1):
            if stack[depth].tag == tag:
                return depth
            if stack[depth].tag in borders:
                break
        return len(stack)

    at = 0
    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        if start > at and not stack[-1].noise:
            parts.append(page[at:start])
        if start == len(page):
            break
        found = _TAG.match(page, start)
        if found is None:
            markup = _MARKUP.match(page, start)
            if markup is None and not stack[-1].noise:
                parts.append("<")
            at = markup.end() if markup else start + 1
            continue
        at = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in _RAW_ENDS:
            if not closing and not attributes.endswith("/"):
                end = _RAW_ENDS[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        block = tag in BLOCKS
        if block:
            yield from ended()
        if closing:
            if still_open[tag]:
                depth = len(stack) - 1
                while stack[depth].tag != tag and (block or not stack[depth].block):
                    depth -= 1
                if stack[depth].tag == tag:
                    yield from close(depth)
            continue
        if tag in VOID:
            continue
        if still_open["head"] and tag not in HEAD_TAGS:
            yield from close(innermost("head", set()))
        if still_open["p"] and tag in _CLOSES_P:
            yield from close(innermost("p", _OTHER_BLOCKS))
        if still_open[tag] and tag in _BORDERS:
            yield from close(innermost(tag, _BORDERS[tag]))
        parent = stack[-1]
        element = _Element(tag, parent.path, parent.noise, parent.main, block)
        if attributes or block:
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
            element.noise = parent.noise or _is_noise(tag, names, parent.main)
            element.main = parent.main or tag in ("article", "main") or names.get("role", "").lower() in ("main", "article")
            if block and len(stack) <= DEPTH:
                name = f"{tag}.{names['class'].replace('/', ' ')}" if names.get("class") else tag
                element.path = f"{parent.path}/{name}"
                if parent.children is None:
                    parent.children = [name]
                elif parent.children[-1] != name:
                    parent.children.append(name)
        still_open[tag] += 1
        stack.append(element)
    yield from ended()
    yield from close(1)


_BORDERS = {
    "li": {"ul", "ol"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"},
}


_NODE_SCHEMA = pa.schema(
    {"host": pa.string(), "main": pa.bool_(), "path": pa.string(), "text": pa.string(), "layout": pa.string(), "digest": pa.int64()}
)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of every page, but for declared noise, with its distinct texts and layouts.

    A row without either stands for the page as a whole, once for each node.
    """
    for batch in slices(batches, "html"):
        rows: dict[tuple, None] = {}
        for host, page, key in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "digest"))):
            for path, main, text, layout in page_nodes(page or ""):
                if path:
                    rows[host, main, path, None, None, key] = rows[host, main, path, text, layout, key] = None
        columns = zip(*rows) if rows else [()] * len(_NODE_SCHEMA)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODE_SCHEMA)], schema=_NODE_SCHEMA)


_NODE = ("host", "main", "path")


def node_importance(pages: DataFrame) -> DataFrame:
    """The style tree of each host: host, main (declared content), path, m (distinct pages with the node), importance.

    A text or layout seen in k of the m pages has the entropy log k in base m: 0 when
    one page has it, 1 when all do. A node's importance is 1 less the mean entropy of
    its distinct texts or, if it has none, of its distinct layouts.
    """
    nodes = pages.mapInArrow(_nodes, "host string, main boolean, path string, text string, layout string, digest long")
    kind = F.expr("CASE WHEN text IS NOT NULL THEN 'text' WHEN layout IS NOT NULL THEN 'layout' ELSE 'page' END")
    seen = nodes.select(*_NODE, kind.alias("kind"), F.xxhash64("text", "layout").alias("value"), "digest").distinct()
    values = seen.groupBy(*_NODE, "kind", "value").agg(F.count("*").alias("k"))
    mean = lambda kind: F.avg(F.expr(f"if(kind = '{kind}', ln(k), NULL)"))
    return values.groupBy(*_NODE).agg(
        F.max(F.expr("if(kind = 'page', k, 0)")).alias("m"), F.coalesce(mean("text"), mean("layout")).alias("entropy")
    ).where(f"m >= {MIN_PAGES}").selectExpr(*_NODE, "m", "1 - entropy / ln(m) importance")


def noisy_branches(pages: DataFrame) -> DataFrame:
    """The branches of each host's style tree that matter too little: host, noise (main and path of each)."""
    nodes = store(node_importance(pages), "style-trees")
    above = F.expr("transform(sequence(2, size(split(path, '/'))), n -> array_join(slice(split(path, '/'), 1, n), '/'))")
    in_branch = nodes.select("host", "main", F.explode(above).alias("path"), "m", "importance")
    branches = in_branch.groupBy(*_NODE).agg(
        F.try_divide(F.sum(F.col("m") * F.col("importance")), F.sum("m")).alias("importance")
    )
    highest = branches.select("host", "main", F.explode(above).alias("path"), "importance")
    highest = highest.groupBy(*_NODE).agg(F.max("importance").alias("highest"))
    noisy = highest.where(F.col("highest") < MIN_IMPORTANCE)
    return noisy.groupBy("host").agg(F.collect_list(F.struct("main", "path")).alias("noise"))


def _in_noise(main: bool, path: str, noise: set[tuple[bool, str]]) -> bool:
    """Whether a node lies in a branch to be cut; in declared content, in a whole section of it."""
    while main and (main, path) in noise and path.rpartition("/")[2].partition(".")[0] not in SECTIONS:
        path = path.rpartition("/")[0]
    return (main, path) in noise


def shown_texts(page: str, noise: set[tuple[bool, str]]) -> list[str]:
    """The text blocks of a page that remain once its host's noisy branches are cut."""
    blocks = [(text, main, _in_noise(main, path, noise)) for path, main, text, _ in page_nodes(page) if text]
    declared = sum(len(text) for text, main, _ in blocks if main)
    lost = sum(len(text) for text, main, cut in blocks if main and cut)
    return [text for text, main, cut in blocks if not cut or (main and 2 * lost > declared)]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for page, noise in zip(batch.column("html").to_pylist(), batch.column("noise").to_pylist()):
            texts.append("\n\n".join(shown_texts(page or "", {(n["main"], n["path"]) for n in noise or ()})))
        lengths = pa.array(map(len, texts), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string()), lengths], ["page", "text", "n_chars"])


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """The main text of every page.

    Returns the other columns of ``pages``, text and n_chars (its length in
    characters). Columns of ``pages`` named text or n_chars are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("page"), F.col(html_col).alias("html"), host.alias("host")
    )
    seen = rows.select("host", "html", F.xxhash64("html").alias("digest"))
    noise = store(noisy_branches(seen), "noisy-branches")
    schema = StructType([rows.schema["page"], *StructType.fromDDL("text string, n_chars long")])
    return rows.join(noise, "host", "left").select("page", "html", "noise").mapInArrow(_extract, schema).select("page.*", "text", "n_chars")
