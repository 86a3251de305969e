"""Main text of web pages by tree scoring.

Elements that never hold an article's text (menus, forms, adverts, comments and
so on) leave the tree first, by their tag or by their name. Each paragraph then gives points for its length and
its commas to its ancestors, fewer the further up, discounted by the share of
its text that is links. The container with most points is kept, with those of
its siblings that read like text too. Where an article lies in several
containers, the element that holds them all is kept in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CONTROLS = frozenset("button datalist input label legend select textarea".split())
DROPPED = CONTROLS | frozenset(
    "aside canvas dialog footer head header iframe menu nav noscript object script style svg template title".split()
)
HEAD = frozenset("base link meta noscript script style template title".split())
PARAGRAPHS = frozenset("p pre li td h1 h2 h3 h4 h5 h6 blockquote".split())
KEPT = frozenset("html body main article".split())
# A form with any of these wraps a page or a part of it. Other forms do with this much text for each visible control.
STRUCTURE = frozenset("article aside footer form h1 header main nav section".split())
CHARS_A_CONTROL = 200
GOOD_PART = 0.25
COMMENTS = frozenset("comment comments disqus replies reply".split())
# Words in class, id or role that mark what isn't the article.
ASIDE = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that leave such a name's meaning alone: main-nav, site-footer, comment-list.
NEUTRAL = frozenset(
    "area articles bar block bottom box buttons container global group icons inner item items left link links list main page "
    "posts primary right secondary section site slot top wrap wrapper".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSED_BY_SELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}


@lru_cache(10_000)
def marks(names: str) -> frozenset[str]:
    """The words of ``ASIDE`` in names that say nothing else: those of main-nav, but none of with-sidebar or share-price."""
    found: set[str] = set()
    for name in names.split():
        words = {w.lower() for w in WORD.findall(name)}
        if words <= ASIDE | NEUTRAL:
            found |= words & ASIDE
    return frozenset(found)


class Node:
    __slots__ = ("tag", "parent", "items", "dropped", "points", "links", "chars", "plain", "own", "chars_below", "links_below")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.items: list[Node | str] = []
        self.points = self.own = 0.0
        self.links = self.chars = self.plain = self.chars_below = self.links_below = 0


class Tree(HTMLParser):
    """Builds the tree of a page, forgiving missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]
        self.named: list[tuple[Node, bool]] = []
        self.forms: list[Node] = []
        self.in_head = False
        self.feed(html)
        self.close()
        if self.named or self.forms:
            self.drop_marked()

    def drop_marked(self) -> None:
        """Drop forms that are no wrappers, and whatever its name marks as not the article.

        If no paragraph is left then, the named element with most text comes
        back, but never reader comments.
        """
        controls: dict[int, int] = {}
        wrappers = set()
        for node in reversed(self.nodes):
            above = node.parent
            if above is None:
                continue
            if node.tag != "a":
                above.plain += node.plain
            if node.tag in STRUCTURE or id(node) in wrappers:
                wrappers.add(id(above))
            if n := controls.get(id(node), 0) + (node.tag in CONTROLS and node.tag != "label"):
                controls[id(above)] = controls.get(id(above), 0) + n
        for form in self.forms:
            form.dropped = id(form) not in wrappers and form.plain < CHARS_A_CONTROL * controls.get(id(form), 0)
        for node, _ in self.named:
            node.dropped = True
        if self.named and not self.readable():
            others = [node for node, comments in self.named if not comments]
            if others:
                max(others, key=lambda node: node.plain).dropped = False

    def readable(self) -> bool:
        """Whether a paragraph with text is left, or any text on pages without paragraphs."""
        texts = [node for node in self.nodes if node.plain and node.tag in PARAGRAPHS]
        left = {id(self.root)}
        for node in self.nodes:
            if node.parent is not None and not node.dropped and id(node.parent) in left:
                left.add(id(node))
        return any(id(node) in left for node in texts or [n for n in self.nodes if any(isinstance(x, str) and x.strip() for x in n.items)])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.in_head and tag not in HEAD:
            self.close_up_to("head", ())
            self.in_head = False
        if tag not in INLINE:
            self.close_up_to("p", ("table", "td", "li", "div", "article", "section", "body"))
        if tag in CLOSED_BY_SELF:
            self.close_up_to(tag, CLOSED_BY_SELF[tag])
        dropped = self.at.dropped or tag in DROPPED
        found: frozenset[str] = frozenset()
        if not dropped and attrs and tag not in KEPT:
            named = dict(attrs)
            dropped = "hidden" in named
            found = frozenset() if dropped else marks(" ".join(named.get(k) or "" for k in ("class", "id", "role")))
        node = Node("hidden" if tag == "input" and ("type", "hidden") in attrs else tag, self.at, dropped)
        self.at.items.append(node)
        self.nodes.append(node)
        if found:
            self.named.append((node, not found.isdisjoint(COMMENTS)))
        if tag == "form" and not dropped:
            self.forms.append(node)
        self.in_head = self.in_head or tag == "head"
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path") and self.at.tag == tag:
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        self.in_head = self.in_head and tag != "head"
        self.close_up_to(tag, ())

    def close_up_to(self, tag: str, scope: tuple[str, ...]) -> None:
        node = self.at
        while node.parent is not None and node.tag != tag:
            if node.tag in scope:
                return
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.items.append(data)
            self.at.plain += len(data.strip())


def walk(top: Node) -> Iterator[tuple[Node | str, Node, bool]]:
    """Texts and nodes below ``top`` in page order, as (item, holder, leaving); without recursion, so any depth will do."""
    stack = [(top, iter(top.items))]
    while stack:
        node, items = stack[-1]
        for item in items:
            yield item, node, False
            if isinstance(item, Node) and not item.dropped:
                stack.append((item, iter(item.items)))
                break
        else:
            stack.pop()
            if stack:
                yield node, stack[-1][0], True


def blocks(top: Node) -> list[str]:
    """Text of each block, with single blanks."""
    out: list[str] = []
    now: list[str] = []

    def end() -> None:
        if text := " ".join("".join(now).split()):
            out.append(text)
        now.clear()

    for item, _, _ in walk(top):
        if isinstance(item, str):
            now.append(item)
        elif item.tag == "br":
            now.append(" ")
        elif item.tag not in INLINE and not (item.dropped and item.tag in ("script", "style", "template")):
            end()
    end()
    return out


def score(root: Node) -> tuple[Node, list[Node]]:
    """Give every container its points; return the best one and all that hold text of their own."""
    nodes = [root]
    for item, holder, leaving in walk(root):
        if isinstance(item, str):
            n = len(item.strip())
            if not n:
                continue
            linked, node = False, holder
            while node.tag in INLINE and node.parent is not None:
                linked = linked or node.tag == "a"
                node = node.parent
            node.chars += n
            node.links += n * linked
            node.points += item.count(",") + item.count("、") + n / 100
        elif not leaving and not item.dropped:
            nodes.append(item)
    given = [(node, (1 + node.points) * (1 - node.links / node.chars)) for node in nodes if node.chars]
    for node in reversed(nodes):
        node.points = 0.0
        node.chars_below += node.chars
        node.links_below += node.links
        if node.parent is not None:
            node.parent.chars_below += node.chars_below
            node.parent.links_below += node.links_below
    for node, points in given:
        # text that stands in a container without a paragraph counts for that container
        above, share = (node.parent if node.tag in PARAGRAPHS else node), 1.0
        if above is not None:
            above.own += points
        while above is not None:
            above.points += points * share
            above, share = above.parent, share / 2
    return max(nodes, key=lambda node: node.points), [node for node in nodes if node.own]


def holder_of_all(best: Node, containers: list[Node]) -> Node:
    """The element whose children make up the article: the best container's parent, or one further up.

    It is the highest one that adds text with a good part of the best one's
    points, but none above an article or main element.
    """
    path = [best]
    while path[-1].parent is not None and (len(path) == 1 or path[-1].tag not in ("article", "main")):
        path.append(path[-1].parent)
    met = {id(node): k for k, node in enumerate(path)}
    added = [0.0] * len(path) + [0.0]  # the last is for text outside the path
    for node in containers:
        passed, at = [], node
        while at is not None and id(at) not in met:
            passed.append(id(at))
            at = at.parent
        level = len(path) if at is None else met[id(at)]
        met.update(dict.fromkeys(passed, level))
        added[level] += node.own
    return path[max(k for k in range(1, len(path)) if k == 1 or added[k] >= GOOD_PART * added[0])]


def drop_links(holder: Node, best: Node) -> None:
    """Drop what is mostly links from the holder and from the elements between it and its containers."""
    above_best = set()
    node = best
    while node is not holder:
        above_best.add(id(node))
        node = node.parent
    open_nodes = [holder]
    while open_nodes:
        for item in open_nodes.pop().items:
            if isinstance(item, Node) and not item.dropped and item.tag not in INLINE:
                if item.links_below >= 0.3 * max(1, item.chars_below) and id(item) not in above_best:
                    item.dropped = True
                elif not item.own and item.tag not in PARAGRAPHS:
                    open_nodes.append(item)


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty where there is none."""
    root = Tree(html).root
    best, containers = score(root)
    if not best.points:
        return ""
    if best.parent is None:
        return "\n".join(blocks(best))
    holder = holder_of_all(best, containers)
    drop_links(holder, best)
    kept = [item for item in holder.items if isinstance(item, Node) and not item.dropped and (item is best or item.chars_below)]
    return "\n".join(line for item in kept for line in blocks(item))


def extract(html: Column) -> Column:
    """Main text of each whole page; null and empty pages give an empty text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(run, "string")(html)
