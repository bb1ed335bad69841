"""Main text of web pages by composite text density.

For every DOM node the density is its characters per tag, adjusted for links: text inside
links lowers it.  The subtree whose children's densities have the greatest sum holds the
article; the least density on the path from there to the body is the threshold that other
parts of the page must reach to belong to it.  Where the page marks articles, the search stays
within them: the one found is kept whole, and only other articles beside it, unless they are
mostly links, belong to the text too.  Elements that never hold article text (menus, forms,
adverts, notices, reader comments and so on) are cut before densities are computed.  Within an
article an element is cut only if its whole name says so: ``share-buttons`` goes,
``share-price`` stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without article text.
CUT_TAGS = frozenset(
    "head script style noscript template nav header footer aside form button select textarea input iframe object svg "
    "canvas audio video dialog menu".split())
#: Words in a class, id or role that mark the same kinds of element.
CUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead cookie cookies consent gdpr notice "
    "notices notification alert popup modal overlay newsletter subscribe signup login search share sharing social related "
    "recommended comment comments replies disqus respond pagination pager".split())
#: Words that go with the ones above and say nothing about the content themselves.
PLAIN_WORDS = frozenset(
    "area article bar block blocks body box button buttons card cards container content entry footer group icons inner item items "
    "link links list news page panel post posts row section site slot stories story top unit widget widgets wrap wrapper".split())
#: An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr"}, "tfoot": {"thead", "tbody", "tr"}}
_LIST_SCOPE = frozenset("ul ol dl table select html body".split())
_P_SCOPE = frozenset("table td th caption button object html body".split())
_ARTICLE = frozenset(("article", "main"))


class Node:
    __slots__ = ("tag", "words", "marked", "hidden", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        names = " ".join((attrs.get(k) or "") for k in ("class", "id", "role")).lower()
        self.words = set(re.findall("[a-z]+", names))
        #: Whether one of the names as a whole is about something other than the article.
        self.marked = any(not words.isdisjoint(CUT_WORDS) and words <= CUT_WORDS | PLAIN_WORDS
                          for words in (set(re.findall("[a-z]+", name)) for name in names.split()))
        self.hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()


class _Tree(HTMLParser):
    """A tolerant DOM: unclosed and misnested elements end where browsers end them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", {}, None)

    def _close(self, tags: set[str], scope: frozenset[str]) -> None:
        """End the nearest open element among ``tags``, if no element of ``scope`` stands between."""
        node = self.open
        while node.parent is not None and node.tag not in tags:
            if node.tag in scope:
                return
            node = node.parent
        if node.parent is not None:
            self.open = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            self._close({"head"}, frozenset())
            self.root.words |= Node(tag, dict(attrs), None).words if tag == "html" else set()
            return
        if tag in BLOCK:
            self._close({"p"}, _P_SCOPE)
        if tag in ENDS:
            self._close(ENDS[tag], _LIST_SCOPE)
        node = Node(tag, dict(attrs), self.open)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, frozenset() if tag in BLOCK else BLOCK)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _walk(root: Node) -> list[Node]:
    """All nodes, parents first."""
    nodes = [root]
    for node in nodes:
        nodes.extend(c for c in node.children if isinstance(c, Node))
    return nodes


def _cut(root: Node) -> None:
    """Remove the elements that cannot hold article text."""
    holds_article, inside = set(), {id(root): False}
    nodes = _walk(root)
    for node in reversed(nodes):
        if (node.tag in _ARTICLE or id(node) in holds_article) and node.parent is not None:
            holds_article.add(id(node.parent))
    for node in nodes[1:]:
        inside[id(node)] = inside[id(node.parent)] or node.tag in _ARTICLE
    for node in nodes:
        node.children = [c for c in node.children if not (isinstance(c, Node) and _is_cut(c, id(c) in holds_article, inside[id(c)]))]


def _is_cut(node: Node, holds_article: bool, in_article: bool) -> bool:
    if node.hidden:
        return True
    headline = in_article and (node.tag == "header" or "header" in node.words)  # the article's own heading
    if node.tag in CUT_TAGS:
        return not headline
    if node.tag in _ARTICLE:
        return not node.words.isdisjoint(("comment", "comments"))
    return not holds_article and not headline and (node.marked if in_article else not node.words.isdisjoint(CUT_WORDS))


def _measure(root: Node) -> list[Node]:
    """Compute composite densities and the sums over children."""
    nodes = _walk(root)
    for node in reversed(nodes):
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        inner = [c for c in node.children if isinstance(c, Node)]
        node.chars = own + sum(c.chars for c in inner)
        node.tags = sum(c.tags + 1 for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = node.tags + 1 if link else sum(c.link_tags for c in inner)
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        chars, tags, links = node.chars, max(1, node.tags), node.link_chars
        base = math.log(chars / max(1, chars - links) * links + share * chars + math.e)
        ratio = chars / max(1, links) * tags / max(1, node.link_tags)
        node.density = chars / tags * math.log(max(1.0, ratio) + 1) / math.log(base + 1) if chars else 0.0
    for node in nodes:
        node.total = sum(c.density if isinstance(c, Node) else float(len(c.strip())) for c in node.children)
    return nodes


def _text(parts: list[Node | str]) -> str:
    """Text in page order: white space becomes one space, also between blocks."""
    out: list[str] = []
    stack: list = list(reversed(parts))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        apart = part.tag in BLOCK or part.tag == "br"
        if apart:
            out.append(" ")
            stack.append(" ")
        stack.extend(reversed(part.children))
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article of one page as plain text; empty if there is none."""
    tree = _Tree()
    tree.feed(re.sub(r"<!\[[^>]*>", " ", html or ""))
    tree.close()
    root = tree.root
    _cut(root)
    nodes = _measure(root)
    if not root.chars:
        return ""
    articles = [n for top in nodes if top.tag == "article" and top.chars and 2 * top.link_chars <= top.chars for n in _walk(top)]
    target = max(articles or nodes, key=lambda n: n.total)  # of equal sums, the outermost
    path = [target]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold, on_path = min(n.density for n in path), {id(n) for n in path}
    # An article stays whole: one long paragraph may outweigh the rest of it.
    tags = [n.tag for n in path]
    whole = max((i for i, tag in enumerate(tags) if tag == "article"), default=max((i for i, tag in enumerate(tags) if tag == "main"), default=0))
    marked = tags[whole] in _ARTICLE
    for node in path[whole + 1:]:
        node.children = [c for c in node.children if id(c) in on_path or not marked and isinstance(c, str) or isinstance(c, Node)
                         and (c.tag == "article" or not marked and c.density >= threshold) and 2 * c.link_chars <= c.chars]
    return _text([root])


def extract_main_text(html: Column) -> Column:
    """The main text of an HTML column; NULL and pages without an article give an empty string."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype="object")

    return texts(html)
