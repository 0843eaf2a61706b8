"""The main text of web pages, by composite text density.

Prose has many characters per tag and few of them in links. Every node of a page
gets such a density, and the node whose children have the highest sum of densities
holds the article. Beside it, what is as dense as the sparsest node on the way up
to the body belongs to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# what never belongs to an article
_FURNITURE = frozenset(
    "aside button dialog footer form head iframe input menu nav noscript object script select"
    " style svg template textarea".split()
)
_FURNITURE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies"
    r"|respond|share|sharing|(?<!no-)sidebar|social|sponsor\w*|subscribe|toolbar"
    r"|(?<!elementor-)widgets?)(?=$|[\s_-])",  # Elementor calls every paragraph's box a widget
    re.IGNORECASE,
)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.IGNORECASE)
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
# an open element of the first kind ends where one of the others starts
_ENDS_BEFORE = {
    "p": _BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}


class _Node:
    __slots__ = ("tag", "parent", "children", "parts", "chars", "tags", "link_chars", "link_tags", "density", "doubt")

    def __init__(self, tag: str, parent: _Node | None) -> None:
        self.tag, self.parent = tag, parent
        self.children: list[_Node] = []
        self.parts: list[str | _Node] = []  # text and children in page order
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = 0.0
        # why it may be furniture: "form", "named", "comments", or "part" of a longer name
        self.doubt = ""


class _Page(HTMLParser):
    """The page's tree without furniture; tolerates tags that are never closed."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("html", None)
        self.open = [self.root]  # open elements, each inside the one before
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in `open`, by tag
        self.furniture: set[int] = set()  # nodes that are furniture whatever they hold
        self.feed(html)
        self.close()
        _prune(self.root, self.furniture)

    def _judge(self, node: _Node, attrs: list[tuple[str, str | None]]) -> None:
        tag = node.tag
        inside = self._enclosing(frozenset(["article", "main"]))
        if tag == "header" and inside is None or tag in _FURNITURE and tag != "form":
            self.furniture.add(id(node))
        elif tag == "form":
            node.doubt = "form"
        elif tag in ("html", "body", "main") or tag in _HEADINGS or tag == "article" and inside is None:
            return
        if _named_furniture(attrs):
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id"))
            whole = _named_furniture([(name, value) for name, value in attrs if name == "role"]) or any(
                _FURNITURE_NAMES.fullmatch(name) for name in named.split()
            )
            node.doubt = "comments" if _COMMENTS.search(named) else node.doubt or ("named" if whole else "part")

    def _enclosing(self, tags: frozenset[str]) -> int | None:
        """The place of the innermost open element with one of the tags."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=None)

    def _close(self, place: int | None) -> None:
        """Close the element at a place, and all inside it."""
        while place is not None and len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end_head(self) -> None:
        head = self._enclosing(frozenset(["head", *_IN_HEAD]))
        if head is not None and self.open[head].tag == "head":
            self._close(head)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _BLOCKS:
            for ended in ("p", "li", "dt", "dd", "td", "th", "tr"):
                if tag in _ENDS_BEFORE[ended]:
                    place = self._enclosing(frozenset([ended, "table", "ul", "ol", "dl"]))
                    if place is not None and self.open[place].tag == ended:
                        self._close(place)
        node = _Node(tag, self.open[-1])
        self._judge(node, attrs)
        node.parent.children.append(node)
        node.parent.parts.append(node)
        if tag not in _VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close(self._enclosing(frozenset([tag])))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self.open[-1].parts.append(data)


def _remove(nodes: list[_Node], gone: set[int]) -> None:
    for node in nodes:
        if any(id(c) in gone for c in node.children):
            node.children = [c for c in node.children if id(c) not in gone]
            node.parts = [p for p in node.parts if isinstance(p, str) or id(p) not in gone]


def _prune(root: _Node, furniture: set[int]) -> None:
    """Remove furniture. A form, or an element with a name like furniture's, stays if
    it holds the page's article or most of its text outside links. One whose name only
    has a part like furniture's, such as social-history, also stays inside an article
    if it is as dense as the article is."""
    _remove(_in_order(root), furniture)
    nodes = _in_order(root)
    if not any(n.doubt for n in nodes):
        return
    plain: dict[int, int] = {}
    holds: dict[int, set[str]] = {}
    for node in reversed(nodes):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        plain[id(node)] = 0 if node.tag == "a" else own + sum(plain[id(c)] for c in node.children)
        holds[id(node)] = {c.tag for c in node.children if c.tag in ("article", "main", "h1") and not c.doubt}
        holds[id(node)].update(*(holds[id(c)] for c in node.children))
    clear = [root]  # what no doubtful element holds
    for node in clear:
        clear.extend(c for c in node.children if not c.doubt)
    wanted = {"main"} if any(n.tag in ("article", "main") for n in clear) else {"article", "main"}
    gone = set()
    _set_densities(nodes)
    article: dict[int, _Node | None] = {id(root): None}  # each node's innermost article
    for node in nodes:
        around = node if node.tag in ("article", "main") else article[id(node)]
        article.update((id(c), around) for c in node.children)
        inside = article[id(node)]
        if node.doubt == "part" and inside is not None and node.density >= inside.density:
            continue
        if node.doubt:
            most = 2 * plain[id(node)] > plain[id(root)] and (node.doubt != "comments" or "h1" in holds[id(node)])
            if not most and not holds[id(node)] & wanted:
                gone.add(id(node))
    _remove(nodes, gone)


def _named_furniture(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        value
        and (
            name in ("class", "id")
            and _FURNITURE_NAMES.search(value) is not None
            or name == "role"
            and value.lower() in _FURNITURE_ROLES
        )
        for name, value in attrs
    )


def _in_order(root: _Node) -> list[_Node]:
    """All nodes, each before its descendants."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    return nodes


def _set_densities(nodes: list[_Node]) -> None:
    """Characters per tag, raised or lowered by how much of both is in links."""
    for node in reversed(nodes):
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.tags, node.link_chars, node.link_tags = 1, 0, 0
        for child in node.children:
            node.chars += child.chars
            node.tags += child.tags
            node.link_chars += child.link_chars
            node.link_tags += child.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
    whole = nodes[0]
    shared = whole.link_chars / max(whole.chars, 1)
    for node in nodes:
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, shared)


def _density(chars: int, tags: int, link_chars: int, link_tags: int, shared: float) -> float:
    if not chars:
        return 0.0
    base = log(chars / max(chars - link_chars, 1) * link_chars + shared * chars + e)
    odds = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * log(max(odds, 1.0) + e - 1) / log(base + e - 1)


def _with_runs(node: _Node, apart: set[int], shared: float) -> list[_Node]:
    """The node's children, with each run of bare text and inline elements as one. The
    nodes in apart belong to no run."""
    found: list[_Node] = []
    run: _Node | None = None
    for part in node.parts:
        if isinstance(part, _Node) and (part.tag in _BLOCKS or id(part) in apart):
            found.append(part)
            run = None
            continue
        if run is None:
            run = _Node("", node)
            found.append(run)
        run.parts.append(part)
        if isinstance(part, str):
            run.chars += len(part.strip())
        else:
            run.chars += part.chars
            run.tags += part.tags
            run.link_chars += part.link_chars
            run.link_tags += part.link_tags
    for run in found:
        if not run.tag:
            run.density = _density(run.chars, run.tags, run.link_chars, run.link_tags, shared)
    return found


def _blocks(node: _Node, blocks: list[list[str]]) -> None:
    """Append the node's text to the last block, starting blocks where tags do."""
    todo: list[_Node | str | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag in _BLOCKS:
            blocks.append([])
            todo += [None, *reversed(part.parts)]
        else:
            todo += [" "] * (part.tag == "br") + part.parts[::-1]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    if not html:
        return ""
    root = _Page(html).root
    nodes = _in_order(root)
    _set_densities(nodes)
    sums = {id(n): sum(c.density for c in n.children) or n.density for n in nodes}
    best = max(nodes, key=lambda n: sums[id(n)])
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    whole = next((n for n in path if n.tag == "article"), None)
    whole = whole or next((n for n in path if n.tag == "main"), None)
    blocks: list[list[str]] = [[]]
    if whole is not None:
        _blocks(whole, blocks)
    else:
        threshold = min(n.density for n in path)
        on_path = {id(n) for n in path[1:]}
        apart = {id(n) for n in path}
        shared = root.link_chars / max(root.chars, 1)
        todo = [root]
        while todo:
            node = todo.pop()
            if id(node) in on_path:
                todo += _with_runs(node, apart, shared)[::-1]
            elif node is best or node.tag in _HEADINGS or node.density >= threshold:
                blocks.append([])
                _blocks(node, blocks)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page (page_id, url, html): page_id, url, text and n_chars.

    A missing or empty page gives an empty text. Rows are independent, so repeated
    pages and missing ids stay as they are; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
