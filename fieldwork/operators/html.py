"""Saved web pages to relational rows: one lenient parse per page.

``pages.html`` is real-world HTML (unclosed tags, entities, scripts, pages
cut off mid-document), which Spark's XML functions reject. Each page is
parsed once, inside ``mapInPandas``, by a small tree builder over the
standard library's tokenizer that repairs documents the way browsers do for
the common cases: it adds missing html/head/body elements, closes an open
``p`` before block elements, ends list items, cells and rows implicitly, adds
``tbody`` around bare table rows, and treats void elements as empty. The
parse emits an element table; everything after it - headings, sections,
tables, links - is joins and windows on that table in Spark.

Node rows use nested-set numbering: ``node_no`` is the pre-order position
and ``last_no`` the number of the last descendant, so "inside element X" is
a range condition on the same page. A page that cannot be parsed counts as
an empty document; it never fails the job, and ``unreadable_pages`` lists it.
"""

from __future__ import annotations

from collections.abc import Collection
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# elements that never have content
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# elements a document places in its head while no body content has been seen
HEAD_ONLY = frozenset("base link meta title style script noscript template".split())
# start tags that close an open paragraph
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# elements that stop the search for an open element to close implicitly
SCOPE = frozenset("html body table td th caption button object template marquee applet".split())

NODE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("node_no", T.IntegerType()),
        T.StructField("parent_no", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("sib_pos", T.IntegerType()),
        T.StructField("last_no", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("own_text", T.StringType()),
        T.StructField("text", T.StringType()),  # text content as it stands
        T.StructField("spaced_text", T.StringType()),  # its text nodes joined by spaces
        T.StructField("attrs", T.ArrayType(T.StringType())),
        T.StructField("class_list", T.ArrayType(T.StringType())),
        T.StructField("href", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

PAGE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("body_text", T.StringType()),
        T.StructField("body_lines", T.StringType()),
    ]
)


def _collapse(s: str) -> str:
    return " ".join(s.split())


class _Tree(HTMLParser):
    """Browser-style tree builder; ``nodes`` are in document pre-order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.sib: list[int] = []
        self.n_children: list[int] = []
        self.attrs: list[list[tuple[str, str]]] = []
        self.own: list[list[str]] = []
        self.texts: list[tuple[int, str]] = []  # (element, text) in document order
        self.stack: list[int] = []
        self.head = -1
        self.body = -1
        self.failed = False

    # -- construction helpers
    def _new(self, tag: str, attrs, parent: int) -> int:
        i = len(self.tags)
        self.tags.append(tag)
        self.parent.append(parent)
        self.depth.append(0 if parent < 0 else self.depth[parent] + 1)
        self.sib.append(0 if parent < 0 else self.n_children[parent])
        if parent >= 0:
            self.n_children[parent] += 1
        self.n_children.append(0)
        self.attrs.append([(k.lower(), "" if v is None else v) for k, v in attrs])
        self.own.append([])
        return i

    def _ensure_html(self) -> None:
        if not self.tags:
            self.stack = [self._new("html", [], -1)]

    def _ensure_head(self) -> None:
        self._ensure_html()
        if self.head < 0:
            self.head = self._new("head", [], 0)

    def _ensure_body(self) -> None:
        if self.body >= 0:
            return
        self._ensure_head()
        self.stack = [0]
        self.body = self._new("body", [], 0)
        self.stack.append(self.body)

    def _open_index(self, names, boundary=SCOPE) -> int:
        """Stack position of the nearest open element in ``names`` within scope."""
        for pos in range(len(self.stack) - 1, -1, -1):
            t = self.tags[self.stack[pos]]
            if t in names:
                return pos
            if t in boundary:
                return -1
        return -1

    def _close_to(self, pos: int) -> None:
        if pos >= 1:
            del self.stack[pos:]

    def _current(self) -> int:
        return self.stack[-1]

    # -- tokenizer callbacks
    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag == "html":
            self._ensure_html()
            return
        if tag == "head":
            if self.body < 0 and self.head < 0:
                self._ensure_head()
                self.stack = [0, self.head]
            return
        if tag == "body":
            if self.body < 0:
                self._ensure_head()
                self.stack = [0]
                self.body = self._new("body", attrs, 0)
                self.stack.append(self.body)
            return
        if self.body < 0:
            if tag in HEAD_ONLY:
                self._ensure_head()
                parent = self._current() if self.stack and self.stack[-1] != 0 else self.head
                i = self._new(tag, attrs, parent)
                if tag not in VOID:
                    if self.stack[-1] != parent:
                        self.stack.append(parent)
                    self.stack.append(i)
                return
            self._ensure_body()
        self._implied_ends(tag)
        parent = self._current()
        if tag == "tr" and self.tags[parent] == "table":
            parent = self._new("tbody", [], parent)
            self.stack.append(parent)
        if tag in ("td", "th") and self.tags[parent] in ("table", "tbody", "thead", "tfoot"):
            if self.tags[parent] == "table":
                parent = self._new("tbody", [], parent)
                self.stack.append(parent)
            parent = self._new("tr", [], parent)
            self.stack.append(parent)
        i = self._new(tag, attrs, parent)
        if tag not in VOID:
            self.stack.append(i)

    def _implied_ends(self, tag: str) -> None:
        if tag in CLOSES_P:
            pos = self._open_index({"p"}, SCOPE | {"li", "dd", "dt"} if tag not in ("li", "dd", "dt") else SCOPE)
            self._close_to(pos)
        if tag in HEADINGS and self.tags[self._current()] in HEADINGS:
            self.stack.pop()
        if tag == "li":
            self._close_to(self._open_index({"li"}, SCOPE | {"ul", "ol"}))
        elif tag in ("dd", "dt"):
            self._close_to(self._open_index({"dd", "dt"}, SCOPE | {"dl"}))
        elif tag in ("td", "th"):
            self._close_to(self._open_index({"td", "th"}, {"tr", "table", "html"}))
        elif tag == "tr":
            self._close_to(self._open_index({"tr"}, {"table", "tbody", "thead", "tfoot", "html"}))
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_to(self._open_index({"tbody", "thead", "tfoot"}, {"table", "html"}))
        elif tag == "option":
            self._close_to(self._open_index({"option"}, SCOPE | {"select"}))

    def handle_startendtag(self, tag, attrs):
        # browsers ignore the self-closing flag on non-void elements
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in ("html", "body") or not self.tags:
            return
        if tag == "head":
            if self.body < 0:
                self.stack = [0]
            return
        if tag == "p" and self._open_index({"p"}) < 0:
            if self.body < 0:
                self._ensure_body()
            self._new("p", [], self._current())
            return
        for pos in range(len(self.stack) - 1, 0, -1):
            if self.tags[self.stack[pos]] == tag:
                self._close_to(pos)
                return

    def parse_marked_section(self, i, report=1):
        # browsers take every <![...> in a page for a comment
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not data:
            return
        if self.body < 0:
            cur = self.stack[-1] if self.stack else -1
            in_head_text = cur >= 0 and self.tags[cur] in ("title", "script", "style", "noscript", "template")
            if not in_head_text:
                if not data.strip():
                    return
                self._ensure_body()
        cur = self._current()
        self.own[cur].append(data)
        self.texts.append((cur, data))

    def finish(self) -> None:
        self.close()
        # like a browser, even an empty document gets html, head and body
        self._ensure_body()


def parse(html: str | None) -> _Tree | None:
    if html is None:
        return None
    tree = _Tree()
    try:
        tree.feed(html)
        tree.finish()
    except (AssertionError, ValueError, IndexError, RecursionError):
        # what the tokenizer can't read is an empty document; ``unreadable_pages`` lists these pages
        tree = _Tree()
        tree.finish()
        tree.failed = True
    return tree


def _rows(page_id: int, url: str | None, tree: _Tree, tags: Collection[str] | None) -> list[tuple]:
    n = len(tree.tags)
    last = list(range(n))
    for i in range(n - 1, 0, -1):
        p = tree.parent[i]
        if last[i] > last[p]:
            last[p] = last[i]
    wanted = [i for i in range(n) if tags is None or tree.tags[i] in tags]
    parts: dict[int, list[str]] = {i: [] for i in wanted}
    for el, text in tree.texts:
        j = el
        while j >= 0:
            if j in parts:
                parts[j].append(text)
            j = tree.parent[j]
    out = []
    for i in wanted:
        attrs = tree.attrs[i]
        amap = dict(attrs)
        classes = amap.get("class", "").split() if "class" in amap else []
        href = amap.get("href") if tree.tags[i] == "a" else None
        link = None
        if href is not None and url:
            try:
                link = urljoin(url, href.strip())
            except ValueError:
                link = None
        out.append(
            (
                page_id,
                i,
                None if tree.parent[i] < 0 else tree.parent[i],
                tree.depth[i],
                tree.sib[i],
                last[i],
                tree.tags[i],
                _collapse("".join(tree.own[i])),
                _collapse("".join(parts[i])),
                _collapse(" ".join(parts[i])),
                [f"{k}={v}" for k, v in attrs],
                classes,
                href,
                link,
            )
        )
    return out


_PAGES_PER_OUTPUT = 256  # node rows are handed back every this many pages


def _node_batches(batches, tags: Collection[str] | None = None):
    cols = [f.name for f in NODE_SCHEMA.fields]
    for pdf in batches:
        rows: list[tuple] = []
        urls = pdf["url"] if "url" in pdf else [None] * len(pdf)
        for i, (page_id, url, html) in enumerate(zip(pdf["page_id"], urls, pdf["html"]), start=1):
            tree = parse(html)
            if tree is not None:
                rows.extend(_rows(int(page_id), url, tree, tags))
            if i % _PAGES_PER_OUTPUT == 0 and rows:
                yield pd.DataFrame(rows, columns=cols)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def _text_batches(batches):
    for pdf in batches:
        ids, texts, lines = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            body_text, body_lines = "", None
            tree = parse(html)
            if tree is not None and tree.body >= 0:
                inside = []
                lo, hi = tree.body, tree.body
                # descendants of body are the elements created after it
                # whose ancestor chain reaches body
                for el, text in tree.texts:
                    j = el
                    while j > hi and tree.parent[j] >= 0:
                        j = tree.parent[j]
                    if j == lo:
                        inside.append(text)
                body_text = _collapse(" ".join(inside))
                body_lines = "\n".join(inside)
            ids.append(int(page_id))
            texts.append(body_text)
            lines.append(body_lines)
        yield pd.DataFrame({"page_id": ids, "body_text": texts, "body_lines": lines})


def html_nodes(pages: DataFrame, tags: Collection[str] | None = None) -> DataFrame:
    """Element table of every page (needs page_id, html; url resolves links).

    With ``tags``, only elements of these kinds have a row. Numbers and texts are
    those of the whole page.
    """
    cols = ["page_id", "html"] + (["url"] if "url" in pages.columns else [])
    return pages.select(*cols).mapInPandas(lambda batches: _node_batches(batches, tags), NODE_SCHEMA)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: body text (text nodes joined by spaces, collapsed) and raw lines."""
    return pages.select("page_id", "html").mapInPandas(_text_batches, PAGE_TEXT_SCHEMA)


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """page_id of every page that the parser gave up on and took for an empty document."""

    def failed(batches):
        for batch in batches:
            yield batch.loc[[html is not None and parse(html).failed for html in batch["html"]], ["page_id"]]

    return pages.select("page_id", "html").mapInPandas(failed, "page_id bigint")
