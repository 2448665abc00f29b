"""The main text of web pages by composite text density.

Each page is parsed into a tree. A node is dense if it has many characters per
tag and few of them are links; the node whose children's densities have the
largest sum holds the article. Parts that their tag, role or class names as
furniture (menus, adverts, notices, comments and so on) count for nothing. Layout
wrappers carry such names too ("has-sidebar", "text-widget"), so a class or id is
not believed where it would take away the page's article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE_TAGS = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search alert menu menubar".split())
#: Furniture unless they hold the article: many sites put a whole page into a form.
DOUBTFUL = frozenset("form dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promoted related reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A class or id that is just one of these is always believed: comments can be articles of their own.
TALK = frozenset("comment comments".split())
CONTENT_TAGS = frozenset("html body main article".split())
#: Open tags that a start tag ends, and the tags beyond which it ends none.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})
_SPACE = re.compile(r"\s+")
_NO_WORD = re.compile(r"[^a-z0-9]+")
_NUMBER = re.compile(r"\d+")


class Node:
    """An element with its text and child elements in page order."""

    __slots__ = ("tag", "parent", "content", "furniture", "names", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.content: list[Node | str] = []
        self.names: frozenset[str] = frozenset()
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.nodes = [self.root]
        self.open_tags: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as `<![if IE]>` are comments, whatever their keyword."""
        return self.parse_bogus_comment(i, report)

    def _return_to(self, node: Node) -> None:
        while self.open is not node:
            self.open_tags[self.open.tag] -= 1
            self.open = self.open.parent

    def _close(self, ends: set[str], stops: set[str]) -> None:
        if not self._within(ends):
            return
        at, found = self.open, None
        while at is not self.root and at.tag not in stops:
            if at.tag in ends:
                found = at
            at = at.parent
        if found:
            self._return_to(found.parent)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag not in INLINE:
            self._close(*_PARAGRAPH)
        if tag == "body":
            self._return_to(self.root)
        names = dict(attrs)
        called = f"{names.get('class') or ''} {names.get('id') or ''}".lower()
        furniture = tag not in CONTENT_TAGS and (
            tag in FURNITURE_TAGS or not TALK.isdisjoint(called.split()) or (names.get("role") or "").lower() in FURNITURE_ROLES or "hidden" in names
            or tag == "header" and not self._within({"article", "main"})
        )
        node = Node(tag, self.open, furniture)
        if tag not in CONTENT_TAGS and not furniture:
            kinds = {f"<{kind}>" for kind in (tag, (names.get("role") or "").lower()) if kind in DOUBTFUL}
            node.names = frozenset(_NUMBER.sub("", c) for c in called.split() if not FURNITURE_NAMES.isdisjoint(_NO_WORD.split(c))) | kinds
        self.open.content.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node
            self.open_tags[tag] += 1

    def _within(self, tags: Iterable[str]) -> bool:
        return any(self.open_tags[tag] for tag in tags)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        at = self.open
        while at is not self.root and at.tag != tag:
            if tag in INLINE and at.tag not in INLINE:
                return
            at = at.parent
        if at is not self.root:
            self._return_to(at.parent)

    def handle_data(self, data: str) -> None:
        self.open.content.append(data)


def _believe_names(nodes: list[Node]) -> None:
    """Mark elements with names of furniture, except those that hold the article.

    These are elements around `main` or the only `article`, and all with the same
    compound names that together have over half of the page's text outside links.
    """
    articles = [n for n in nodes if n.tag == "article"]
    holders: set[int] = set()
    for node in nodes:
        if node.tag == "main" or articles == [node]:
            above: list[Node] = []
            at: Node | None = node
            while at is not None and not at.furniture:
                above.append(at)
                at = at.parent
            if at is None:
                holders.update(map(id, above))
    plain: Counter[frozenset[str]] = Counter()
    nearest: dict[int, frozenset[str]] = {}
    for node in nodes:
        node.furniture |= id(node) not in holders and not FURNITURE_NAMES.isdisjoint(node.names)
        if not node.furniture and node.tag != "a" and (node.parent is None or id(node.parent) in nearest):
            nearest[id(node)] = node.names or (nearest[id(node.parent)] if node.parent else node.names)
            plain[nearest[id(node)]] += sum(len(_SPACE.sub(" ", c).strip()) for c in node.content if isinstance(c, str))
    bulk = {names for names, chars in plain.items() if names and 2 * chars > plain.total()}
    for node in reversed(nodes):
        if id(node) in holders or node.names in bulk and id(node) in nearest:
            holders.add(id(node))
            holders.add(id(node.parent))
        elif node.names:
            node.furniture = True


def _measure(nodes: list[Node]) -> Node:
    """Fill in counts and densities bottom-up; returns the body."""
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    for node in reversed(nodes):
        if node.furniture:
            continue
        node.chars += sum(len(_SPACE.sub(" ", c).strip()) for c in node.content if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            above = node.parent
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.furniture:
            plain, links = max(1, node.chars - node.link_chars), max(1, node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / links * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(ratio, 1 + 1e-9)) / base
    return body


def _blocks(node: Node) -> list[str]:
    """Texts of the blocks below a node, white space turned into single blanks."""
    blocks: list[str] = []
    words: list[str] = []

    def end() -> None:
        if text := _SPACE.sub(" ", "".join(words)).strip():
            blocks.append(text)
        words.clear()

    waiting: list[Node | str | None] = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif not item.furniture:
            if item.tag not in INLINE:
                end()
                waiting.append(None)
            waiting.extend(reversed(item.content))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of one page, a line per block; empty if there is none."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    _believe_names(parser.nodes)
    body = _measure(parser.nodes)
    sums = {id(n): 0.0 for n in parser.nodes}
    for node in parser.nodes:
        if node.parent is not None:
            sums[id(node.parent)] += node.density
    hidden: set[int] = set()
    best = body
    for node in parser.nodes:
        if node.furniture or node.parent is not None and id(node.parent) in hidden:
            hidden.add(id(node))
        elif sums[id(node)] > sums[id(best)]:
            best = node
    # What surrounds the densest part belongs to it while it is no thinner than the whole body.
    while best is not body and best.parent not in (None, body) and (best.tag in INLINE or best.parent.density >= body.density):
        best = best.parent
    return "\n".join(_blocks(best))


def _extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html; other columns are ignored).

    Returns page_id, url, text (blocks in page order joined by line feeds) and
    n_chars (its code points). A null or empty page gives an empty text.
    """
    types = dict(pages.dtypes)
    texts = pages.select("page_id", "url", "html").mapInArrow(_extracted, f"page_id {types['page_id']}, url {types['url']}, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
