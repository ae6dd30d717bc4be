"""Main text of web pages by composite text density.

A page is parsed into a tree that tolerates unclosed tags.  Every node's
density is its characters for each tag below it, lowered by the share of
characters and tags that belong to links.  A node's density sum adds those of
its children; the node with the largest sum is where the article's blocks
meet.  The smallest density on the path from that node to the body is the
threshold: a subtree below it on the way down is left out, unless it is a
block of the article itself.

Elements that never hold article text (navigation, headers and footers of the
page, scripts) and those that name themselves as adverts, notices or comments
are removed before densities are computed.  A name may also tell of the layout
(``with-sidebar``), and some sites wrap every page in a form, so a form or a
named element that holds an article or most of the page's text stays.  Where
an article outweighs all that lies beside it in the chosen subtree, only
headings and other articles stay with it.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "nav footer aside script style noscript template iframe object svg canvas button select textarea label legend dialog menu title head".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Start tags that end an open element of these kinds, up to the nearest holder.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
SECTIONS = frozenset("article main section div body html td ul ol table blockquote".split())
# Names of what is put into or around an article, and of a page's other parts.
ADDED = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|comments?|disqus|respond|share|social|related"
)
LAYOUT = re.compile(r"nav\w*|menu|breadcrumbs?|sidebar|side|header|masthead|footer|widget|login|search|pager|pagination")
# What may follow in such a name: ``share-buttons`` is one, ``share-price`` is none.
HOLDERS = frozenset(
    "area bar block body bottom box button buttons container content form inner item items label link links list message overlay panel "
    "policy post posts row section slot text title top unit wrap wrapper".split()
)
# Elements that are the text of an article; names of the layout do not concern them.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th span b i em strong a".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Names of what readers wrote, which may be longer than the article.
REPLIES = re.compile(r"(?:^|\s)(?:comments?|disqus|respond)(?:$|[\s_-])", re.I)
# Elements that may stand in a head, and those whose content belongs to them there.
HEAD, HEAD_HOLDERS = frozenset("head title meta link base style script noscript template".split()), frozenset({"noscript", "template"})
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())


class Node:
    __slots__ = ("tag", "parent", "children", "hidden", "chars", "tags", "link_chars", "link_tags", "density", "total", "names")

    def __init__(self, tag: str, parent: Node | None, hidden: bool = False, names: str = ""):
        self.tag, self.parent, self.hidden, self.names = tag, parent, hidden, names
        self.children: list[Node | str] = []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in HEAD:
            self._end({"head"}, HEAD_HOLDERS)  # the end tag of a head may be left out
        if tag == "body":
            return
        if tag in BLOCKS:
            self._end({"p"}, SECTIONS)  # a block ends an open paragraph
        if tag in ENDS:
            self._end(*ENDS[tag])
        own = dict(attrs)
        names = f"{own.get('class') or ''} {own.get('id') or ''}"
        hidden = (
            tag in HIDDEN or tag == "header" and not self._inside("article") or (own.get("role") or "").lower() in ROLES
            or "hidden" in own or "display:none" in (own.get("style") or "").replace(" ", "").lower()
        )
        node = Node(tag, self.at, hidden, names)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        node = self.at
        while node.parent and node.tag != tag:
            # The end of an inline element does not reach over a block.
            if tag not in BLOCKS and node.tag in BLOCKS:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        self.at.children.append(data)

    def _inside(self, tag: str) -> bool:
        node = self.at
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _end(self, tags, holders):
        node = self.at
        while node.parent and node.tag not in holders:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def _in_order(root: Node) -> list[Node]:
    """Visible nodes, parents before children; no recursion, so depth does not matter."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden)
    return out


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    """Whether an element is a form or one of its whole names tells that it is no article text."""
    if node.tag == "form":
        return True
    for name in node.names.lower().split():
        parts = re.split("[-_]+", name)
        while parts:
            last = parts.pop()
            if ADDED.fullmatch(last):
                return True
            if node.tag not in TEXT and LAYOUT.fullmatch(last):
                # An article's own header holds its title.
                return last != "header" or not (in_article or parts and parts[-1] in ("article", "entry", "post", "story"))
            if last not in HOLDERS and not last.isdigit():
                break
    return False


def _hide_by_name(root: Node) -> None:
    """Hide forms and elements named as something else than the article, unless the article is in them."""
    nodes = _in_order(root)
    for counted in (lambda n: not REPLIES.search(n.names), lambda n: True):
        # Characters outside links, and those of the longest innermost article, at or below each node.
        plain, article = {}, {}
        for n in reversed(nodes):
            below = [c for c in n.children if isinstance(c, Node) and not c.hidden]
            own = sum(len(c.strip()) for c in n.children if isinstance(c, str)) + sum(plain[c] for c in below)
            plain[n] = own if n.tag != "a" and counted(n) else 0
            article[n] = max((article[c] for c in below), default=0) or (plain[n] if n.tag in ("article", "main") else 0)
        if plain[root]:
            break
    inside = set()
    for n in nodes:
        if n.tag in ("article", "main") or n.parent in inside:
            inside.add(n)
        if n.tag not in ("article", "main") and _is_boilerplate(n, n in inside):
            holds = article[n] and 2 * article[n] >= article[root]
            # Beside a short article, an advert may be the longer text; a story is many times longer.
            most = 2 * plain[n] > article[root] if n in inside and article[root] else 2 * plain[n] > plain[root] and plain[n] > 4 * article[root]
            n.hidden = not holds and not most


def _measure(nodes: list[Node]) -> None:
    for n in reversed(nodes):
        below = [c for c in n.children if isinstance(c, Node) and not c.hidden]
        n.chars = sum(len(c.strip()) for c in n.children if isinstance(c, str)) + sum(c.chars for c in below)
        n.tags = sum(c.tags + 1 for c in below)
        n.link_chars = n.chars if n.tag == "a" else sum(c.link_chars for c in below)
        n.link_tags = n.tags + 1 if n.tag == "a" else sum(c.link_tags for c in below)
    body = nodes[0]
    ratio = body.link_chars / max(body.chars, 1)
    for n in reversed(nodes):
        plain = max(n.chars - n.link_chars, 1)
        base = math.log(n.chars / plain * n.link_chars + ratio * n.chars + math.e)
        part = n.chars / max(n.link_chars, 1) * max(n.tags, 1) / max(n.link_tags, 1)
        n.density = n.chars / max(n.tags, 1) * math.log(max(part, 1)) / base if n.chars else 0.0
        n.total = sum(c.density for c in n.children if isinstance(c, Node) and not c.hidden)


def _leave_article(top: Node) -> None:
    """Drop what lies beside the articles of ``top``, but for headings, if the longest article outweighs it."""
    articles, holders = [], set()
    for n in _in_order(top):
        if n.tag == "article" and n.parent not in holders:
            articles.append(n)
        if n.tag == "article" or n.parent in holders:
            holders.add(n)
    sizes = [n.chars for n in articles]
    if max(sizes, default=0) <= top.chars - sum(sizes):
        return
    path = set()
    for n in articles:
        while n is not top and n not in path:
            path.add(n)
            n = n.parent
    for holder in {n.parent for n in path}:
        holder.children = [c for c in holder.children if c in path or isinstance(c, Node) and c.tag in HEADINGS]


def _blocks(top: Node, threshold: float) -> list[str]:
    """Text of ``top`` in page order, a string for each block; sections below the threshold are left out."""
    out: list[str] = []
    now: list[str] = []

    def close():
        text = " ".join("".join(now).split())
        if text:
            out.append(text)
        now.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            now.append(item)
        elif item.tag == "br":
            now.append(" ")
        elif not item.hidden and not (item is not top and item.tag in SECTIONS and item.density < threshold and item.link_chars * 2 > item.chars):
            if item.tag in BLOCKS:
                close()
                stack.append(None)
            stack.extend(reversed(item.children))
    close()
    return out


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, parted by an empty line; empty when there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _hide_by_name(tree.root)
    nodes = _in_order(tree.root)
    _measure(nodes)
    articles = [n for n in nodes if n.tag in ("article", "main") and n.chars]
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        best = tree.root
    # Inline elements and paragraphs are parts of an article, never the whole.
    while best.parent and best.tag not in SECTIONS:
        best = best.parent
    node = best
    threshold = best.density
    while node:
        threshold = min(threshold, node.density)
        if node in articles:
            best = node
        node = node.parent
    if best.tag != "article":
        _leave_article(best)
    return "\n\n".join(_blocks(best, threshold))


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep`` with ``text`` and ``n_chars``, its number of characters; one row for each row."""
    def extract(batches):
        for rows in batches:
            out = rows[list(keep)].copy()
            out["text"] = [main_text(x) for x in rows["html"]]
            out["n_chars"] = out["text"].str.len().astype("int64") if len(out) else pd.Series(dtype="int64")
            yield out

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, F.col(html).alias("html")).mapInPandas(extract, f"{fields}, text string, n_chars long")
