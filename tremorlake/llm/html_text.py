"""Main text of web pages by scoring the document tree.

Paragraphs with running text give points, by their length and commas, to the elements around
them, less the further out. An element's points are discounted by the share of its text that lies
in links. The best element lies in the article, often as its longest section. All of the article
around it is kept, with short sections, headings, lists and references, and so are siblings that
are articles or running text themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never part of an article's text.
DROPPED = frozenset("script style noscript template head nav footer aside form button select option "
                    "textarea input iframe object embed svg canvas audio video map dialog menu "
                    "label fieldset datalist".split())
# Their content is plain characters up to their own end tag.
RAW = ("script", "style", "textarea", "title", "xmp", "iframe", "noframes", "noembed")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# A new element of the first kind ends an open element of the others, up to the nearest boundary.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BOUNDARY = frozenset("ul ol dl table tbody thead tfoot select body html div section article".split())
# Words in class, id and role that name page furniture, and reader comments among them.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|"
    r"disclaimer|footer|gdpr|masthead|menu|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|"
    r"recommend\w*|related|search|share|sharing|side|sidebar|skip|social|sponsor\w*|subscribe|subscription|"
    r"tags|toolbar|topbar|widget)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond|responses)(?:$|[\s_-])", re.I)
# A header is furniture unless it is the article's own; a layout "with-sidebar" is no sidebar.
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)(?:$|[\s_-])", re.I)
CONTAINER = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
LAYOUT = re.compile(r"(?:^|[\s_-])(?:has|no|with|without)[_-]\w+", re.I)
# Blogs note on a post what it is filed under and whether comments are open; that doesn't make it a menu.
FILED = re.compile(r"(?:^|\s)(?:(?:category|tag|type|status|format)-\S+|(?:comments?|pings?)-(?:open|closed))(?=\s|$)", re.I)

_TAG = re.compile(r"<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)"
                  r"((?>[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>)", re.S)
_NAMING = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    """An element: children are nodes and strings in page order."""

    __slots__ = ("tag", "names", "hidden", "parent", "children", "chars", "linked", "commas", "score", "headline")

    def __init__(self, tag: str, parent: Node | None, names: str = "", hidden: bool = False) -> None:
        self.tag, self.parent, self.names, self.hidden = tag, parent, names, hidden
        self.children: list = []
        self.chars = self.linked = self.commas = 0
        self.score = 0.0
        self.headline = tag == "h1"


def main_text(page: str | None) -> str:
    """The article's blocks, joined by blank lines. Null, empty and text-free pages give ""."""
    root = parse(page or "")
    _measure(root)
    _score(root)
    best = max(_elements(root), key=lambda n: n.score * (1 - _link_share(n)), default=root)
    if best.score <= 0:
        best = root
    blocks: list[list[str]] = [[]]
    for node in _with_siblings(_whole_article(best)):
        _collect(node, blocks)
        blocks.append([])
    texts = (_SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def parse(page: str) -> Node:
    """The element tree, built leniently: unknown end tags are skipped, open elements end with
    the page or with an element around them."""
    root = at = Node("html", None)
    end, last = 0, page.rfind(">")
    opened: Counter[str] = Counter()

    def leave(node: Node, to: Node) -> Node:
        while node is not to:
            opened[node.tag] -= 1
            node = node.parent
        return to

    while True:
        tag = _TAG.search(page, end) if end <= last else None  # without another ">", no tag can follow
        text = page[end:tag.start() if tag else len(page)]
        if text:
            at.children.append(html.unescape(text))
        if not tag:
            return root
        end = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            node = at if opened[name] else None
            while node is not None and node.tag != name:
                node = node.parent if name in INLINE and node.tag in INLINE or name not in INLINE else None
            if node is not None and node.parent is not None:
                at = leave(at, node.parent)
            continue
        if name in ("html", "body"):
            continue
        if name not in INLINE:
            at = leave(at, _closed_before(name, at))
        names, hidden = _named(tag[3]) if tag[3] else ("", False)
        node = Node(name, at, names, hidden)
        at.children.append(node)
        if name in RAW:
            stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, end)
            node.children.append(page[end:stop.start() if stop else len(page)])
            end = stop.end() if stop else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            opened[name] += 1
            at = node


def _closed_before(name: str, at: Node) -> Node:
    """Where a new block element goes once elements that it ends are closed."""
    ends = IMPLIED_END.get(name, ())
    node = at
    while node.parent is not None and node.tag not in BOUNDARY:
        if node.tag == "p" or node.tag in ends:
            at = node.parent
        node = node.parent
    return at


def _named(attributes: str) -> tuple[str, bool]:
    names, hidden = [], False
    for key, *values in _NAMING.findall(attributes):
        value = "".join(values)
        if key.lower() in ("hidden", "aria-hidden"):
            hidden |= value.lower() != "false"
        else:
            names.append(value)
    return " ".join(names), hidden


def _dropped(node: Node, article: set[Node]) -> bool:
    """Whether an element is furniture. Names don't make it so if it is in ``article``."""
    if node.tag in DROPPED or node.hidden:
        return True
    if node.tag == "header":  # a page's header, not the headline of an article
        up = node.parent
        while up is not None and up.tag not in ("article", "main") and not CONTAINER.search(up.names):
            up = up.parent
        return up is None
    names = LAYOUT.sub(" ", FILED.sub(" ", node.names)).strip() if node.names and node not in article else ""
    if not names or COMMENTS.search(names):
        return bool(names)
    if node.tag in ("article", "main"):
        return False
    return bool(FURNITURE.search(names) or HEADER.search(names) and not ARTICLE.search(names))


def _around_article(root: Node) -> set[Node]:
    """Elements that hold a headline and most of the page's running text, whatever they are named."""
    running: dict[Node, int] = {}
    order = [n for n in _elements(root) if n.tag not in DROPPED]
    for node in reversed(order):
        if node.tag == "p":
            running[node] = sum(len(c) for c in node.children if isinstance(c, str))
        if node.parent is not None:
            running[node.parent] = running.get(node.parent, 0) + running.get(node, 0)
            node.parent.headline |= node.headline
    return {n for n in order if n.headline and 2 * running.get(n, 0) > running.get(root, 0)}


def _measure(root: Node) -> None:
    """Counts each element's characters, those in links, and commas; removes what is never article text."""
    article = _around_article(root)
    stack: list[tuple[Node, int]] = [(root, 0)]
    order = []
    while stack:
        node, links = stack.pop()
        order.append((node, links))
        node.children = [c for c in node.children if isinstance(c, str) or not _dropped(c, article)]
        for child in node.children:
            if not isinstance(child, str):
                stack.append((child, links + (child.tag == "a")))
    for node, links in reversed(order):
        node.headline = node.tag == "h1" or any(c.headline for c in node.children if not isinstance(c, str))
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        node.chars += own
        node.linked += own if links else 0
        node.commas += sum(c.count(",") for c in node.children if isinstance(c, str))
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.commas += node.commas


def _link_share(node: Node) -> float:
    return node.linked / node.chars if node.chars else 0.0


def _elements(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack += [c for c in reversed(node.children) if not isinstance(c, str)]


def _score(root: Node) -> None:
    """Lets paragraphs, and elements with text of their own, pass points to what holds them."""
    for node in _elements(root):
        chars, commas, holder = node.chars, node.commas, node.parent
        if node.tag not in ("p", "pre", "blockquote"):
            own = [c for c in node.children if isinstance(c, str)]
            chars, commas = sum(len(c.strip()) for c in own), sum(c.count(",") for c in own)
            if node.tag not in ("li", "td"):
                holder = node
                if chars < 25 or node.tag in INLINE:
                    continue
        if not chars:
            continue
        points, share = (min(chars / 100, 3) + commas + 0.1) * (1 - _link_share(node)), 1.0
        while holder is not None and share > 0.05:
            holder.score += points * share
            holder, share = holder.parent, share * 0.5


def _whole_article(best: Node) -> Node:
    """The element that holds the article around ``best``: the outermost article element, or else
    main, or else one named as content or just any, out to where the headline is."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    around = around[:-1]  # the page itself is no container
    for tag in ("article", "main"):
        if found := [n for n in around if n.tag == tag]:
            return found[-1]
    named = [n for n in around if CONTAINER.search(n.names)]
    return next((n for n in [*named, *around] if n.headline), named[-1] if named else best)


def _with_siblings(best: Node) -> list[Node]:
    """The best element with the siblings that belong to its article, in page order."""
    if best.parent is None:
        return [best]
    siblings = [c for c in best.parent.children if not isinstance(c, str)]
    keep = []
    for i, sibling in enumerate(siblings):
        running = sibling.tag == "p" and sibling.chars > 80 and _link_share(sibling) < 0.25
        title = _link_share(sibling) < 0.5 and sibling.headline
        alike = sibling.score * (1 - _link_share(sibling)) >= max(10.0, 0.2 * best.score)
        if sibling is best or running or title or alike:
            keep.append(i)
    # What stands between parts of an article belongs to it, unless it is a list of links.
    return [s for i, s in enumerate(siblings) if i in keep or keep[0] < i < keep[-1] and _link_share(s) <= 0.6]


def _collect(root: Node, blocks: list[list[str]]) -> None:
    """Adds the text below an element to ``blocks``, a new one at every block boundary."""
    stack: list = [root]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        else:
            if (root.parent is None and item.tag in ("ul", "ol", "table", "div", "section") and item.chars
                    and _link_share(item) > 0.6):
                continue  # where the whole page is taken for the article, a list of links is a menu
            if item.tag not in INLINE:
                blocks.append([])
                stack.append(None)
            stack += reversed(item.children)


def extracted_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with its markup column replaced by ``text``, the page's main text ("" if none)."""
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*others, html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, "text"])

    schema = rows.drop(html_col).withColumn("text", F.lit("")).schema
    return rows.mapInArrow(extract, schema)
