"""Main text of web pages by tree scoring.

Paragraphs hand points for their length and commas to their ancestors, halved with
each level; a container's points are discounted by the share of its text that
lies in links. The container with the most points holds the article. What stands beside an article or main
element stays unless it consists of links, be it a title, a lead or a second article. On pages without such an
element, this holds for all text around the container.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that never hold article text.
DROPPED = frozenset("script style title noscript template head nav footer aside form button select textarea input dialog menu "
                    "iframe object svg canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
PARAGRAPH_ENDERS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                             "h5 h6 header hr main menu nav ol p pre section table ul".split())
CLOSED_BY_SAME = {"li": ("ul", "ol"), "td": ("tr",), "th": ("tr",), "tr": ("table",), "dt": ("dl",), "dd": ("dl",), "option": ("select",)}
# What a head may hold; any other element or text begins the body, as </head> may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Words in class, id or role that mark page furniture, unless they tell of a layout, as in "has-sidebar".
NAME_START = r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
FURNITURE = re.compile(
    NAME_START + r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?(?!-open|-closed)|complementary|contentinfo|cookies?|consent|disqus|footer|gdpr|"
    r"(?:page|site|top)[_-]header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|(?<![_-])widget)(?:$|[\s_-])", re.I)
# Furniture that may hold more prose than the article.
TALK = re.compile(NAME_START + r"(?:comments?(?!-open|-closed)|consent|cookies?|disqus|gdpr|related|replies)(?:$|[\s_-])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BODY = frozenset(("html", "body", "article", "main"))
WHITE_SPACE = re.compile(r"\s+")


class Node:
    """An element; its children are nodes and strings."""

    __slots__ = ("tag", "parent", "children", "dropped", "points", "chars", "linked", "marks")

    def __init__(self, tag: str, parent: "Node | None", dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list = []
        self.points, self.chars, self.linked = 0.0, 0, 0
        self.marks = ""


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing what authors leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.marked: list[Node] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in IN_HEAD:
            self._close("head", ("template",))
        if tag in ("html", "body"):
            return
        if tag in PARAGRAPH_ENDERS:
            self._close("p", PARAGRAPH_ENDERS - {"p"})
        if tag in CLOSED_BY_SAME:
            self._close(tag, CLOSED_BY_SAME[tag])
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        in_article = tag == "header" and self._inside(("article", "main"))
        dropped = tag in DROPPED or tag == "header" and not in_article or any(k == "hidden" for k, _ in attrs)
        node = Node(tag, self.at, dropped)
        if names and not dropped and FURNITURE.search(names):
            node.marks = names
            self.marked.append(node)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, ())

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close("head", ())
        self.at.children.append(data)

    def _inside(self, tags: tuple) -> bool:
        node = self.at
        while node is not None:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def _close(self, tag: str, barriers) -> None:
        node = self.at
        while node.parent is not None:
            if node.tag == tag:
                self.at = node.parent
                return
            if node.tag in barriers:
                return
            node = node.parent


def _blocks(top: Node) -> list[str]:
    """The text blocks below a node in page order, without dropped elements."""
    out, line = [], []

    def end() -> None:
        text = WHITE_SPACE.sub(" ", "".join(line)).strip()
        if text:
            out.append(text)
        line.clear()

    stack: list = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        elif not item.dropped:
            if item.tag not in INLINE:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return out


def _measure(root: Node) -> list[Node]:
    """Count each element's text and linked text and pass paragraph points upwards; returns all kept elements."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and not c.dropped)
    for node in reversed(order):
        own = "".join(c if isinstance(c, str) else " " for c in node.children)
        inline = [c for c in node.children if isinstance(c, Node) and not c.dropped and c.tag in INLINE]
        prose = len(own.strip()) + sum(c.chars for c in inline)
        node.chars = len(own.strip()) + sum(c.chars for c in node.children if isinstance(c, Node) and not c.dropped)
        node.linked = node.chars if node.tag == "a" else sum(c.linked for c in node.children if isinstance(c, Node) and not c.dropped)
        if prose and node.tag not in INLINE:
            points = (1 + own.count(",") + min(prose / 100, 3)) * (1 - sum(c.linked for c in inline) / max(prose, 1))
            above, share = node.parent, 1.0
            while above is not None and share > 0.1:
                above.points += points * share
                above, share = above.parent, share / 2
    return order


def _prose(root: Node) -> tuple[dict[Node, int], dict[Node, int], dict[Node, int], list[Node]]:
    """Characters outside links and headings: those below each kept element, those of the largest article or main
    in it, and those beside it that lie in no other marked element. Then the articles and mains that hold such text of their own."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and not c.dropped and c.tag not in HEADINGS and c.tag != "a")
    prose, article, free = {}, {}, {}
    for node in reversed(order):
        below = [c for c in node.children if c in prose]
        text = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        prose[node] = text + sum(prose[c] for c in below)
        free[node] = text + sum(free[c] for c in below if not c.marks)
        own = prose[node] if node.tag in ("article", "main") and not node.marks else 0
        article[node] = max([own, *(article[c] for c in below)])
    beside = {root: 0}
    for node in order[1:]:
        beside[node] = beside[node.parent] + free[node.parent] - (0 if node.marks else free[node])
    return prose, article, beside, [n for n in order if n.tag in ("article", "main") and not n.marks and free[n]]


def _within(node: Node | None, outer: Node) -> bool:
    while node is not None and node is not outer:
        node = node.parent
    return node is outer


def _drop_furniture(root: Node, marked: list[Node]) -> None:
    """Drop the elements that their names mark as furniture, but none that the article lies in.

    Comments and the like go first, unless the page has hardly any other prose and no article. Of the rest, an element stays if it holds
    half of the prose left and all articles, or an article with a quarter of the prose.
    """
    marked = [n for n in marked if n.tag not in BODY]
    for talk in (True, False):
        group = [n for n in marked if not n.dropped and (TALK.search(n.marks) is not None or not talk)]
        if not group:
            continue
        prose, article, beside, articles = _prose(root)
        for node in group:
            # Little prose is left without the element, and no article.
            needed = 2 * prose.get(node, 0) > prose[root] and all(_within(a, node) for a in articles)
            if TALK.search(node.marks):
                node.dropped = not needed or beside[node] >= 80
            else:
                node.dropped = not needed and 4 * article.get(node, 0) <= prose[root]


def _score(node: Node) -> float:
    return node.points * (1 - node.linked / max(node.chars, 1))


def _drop_links_around(node: Node, top: Node) -> None:
    """Take out what lies beside an element or its ancestors below ``top`` and has a quarter of its text or more in links; headings stay."""
    while node is not top:
        around = [c for c in node.parent.children if c is not node]
        inline = [c for c in around if isinstance(c, Node) and not c.dropped and c.tag in INLINE]
        chars = sum(len(c.strip()) for c in around if isinstance(c, str)) + sum(c.chars for c in inline)
        prose = 4 * sum(c.linked for c in inline) < chars
        node.parent.children = [c for c in node.parent.children if c is node or (
            prose if isinstance(c, str) or c.tag in INLINE else c.tag in HEADINGS or 4 * c.linked < c.chars or c.tag in VOID)]
        node = node.parent


def main_text(html: str | None) -> str:
    """The article of a page: one line per text block, in page order; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _drop_furniture(builder.root, builder.marked)
    nodes = _measure(builder.root)
    articles = [n for n in nodes if n.tag == "article" or n.tag == "main"]
    best = max(articles or nodes, key=_score)
    top = best.parent if articles and best.parent is not None else builder.root
    _drop_links_around(best, top)
    return "\n".join(_blocks(top))


def extract(html: Column) -> Column:
    """The main text of each page of a column; null, empty and text-free pages give an empty string.

    A page is read whole, however long, and its tree is walked without recursion, however deep. Memory grows with the longest page.
    """
    @F.arrow_udf("string")
    def main_texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return main_texts(html)
