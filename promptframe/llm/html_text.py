"""Main text of web pages by scoring the element tree.

Parts that never belong to an article (scripts, forms, menus, page headers and
footers, sidebars, notices, adverts, comments, by element or by words in their
class or id) are marked in the tree and not read. Every paragraph then earns
points for its length and commas, fewer the more of it is links, and passes them
to its ancestors, less with every level; text directly in a container counts as
a paragraph. The container with most points is the article, or the ``article`` or
``main`` element around it, together with siblings that score well or hold text
of some length. Names decide only where the part looks like what they say: an id such
as ``related-work`` above paragraphs of prose, or a form around the whole page, drops
nothing. Of an article's own header the headings are kept.

Malformed pages are read as browsers do in the common cases: end tags that may be
left out are implied, for marked parts too, and stray end tags are ignored.
Character references are decoded, white space within a block becomes one space,
and blocks are joined by one space in page order. A page that is null, empty or
without text gives an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.llm.common import whole_text
from promptframe.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Parts with an end tag of their own; start tags inside them end nothing around them.
ENCLOSED = set("script style noscript template head title button select textarea iframe object svg canvas audio video".split())
DROPPED = set("nav header footer aside menu dialog".split()) | ENCLOSED
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# What a form says about its fields, also where it encloses a whole page.
FIELD_TEXT = {"label", "legend"}
UNSEEN = {"script", "style", "noscript", "template"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd"}
# Text directly in these is a paragraph without a tag.
CONTAINERS = {"article", "body", "center", "details", "div", "form", "main", "section"}
# A start tag of these ends an open paragraph.
ENDS_PARAGRAPH = set("address article blockquote center dd details div dl dt fieldset figure form h1 h2 h3 h4 h5 h6 hr li main ol p pre section table ul".split()) | DROPPED - ENCLOSED
CELLS = {"td", "th", "caption"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
# Parts of a table end all that is open up to one of these.
TABLE_PARTS = dict.fromkeys(CELLS, {"tr", "table"} | ROW_GROUPS) | {"tr": {"table"} | ROW_GROUPS} | dict.fromkeys(ROW_GROUPS | {"caption"}, {"table"})
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Words of a class or id that name something other than the article.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])", re.I)
# What readers wrote, which can be longer than the article.
THREAD = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
# Words that also name subjects: with others beside them (market-share, related-work) they count if the part looks like it.
SUBJECTS = re.compile(r"(?:^|[_-])(?:header|menu|notices?|promo\w*|related|replies|share|sharing|social)(?:$|[_-])", re.I)
# A heading above what readers wrote.
THREAD_HEADING = re.compile(r"(?:\d+ )?(?:reader )?(?:comments?|replies|responses)(?: \(?\d+\)?)?:?", re.I)
# What such a word says about the page around it: has-sidebar, comments-open.
STATE = re.compile(r"(?<![^_-])(?:has|no|with)[_-].*|^.*[_-](?:open|enabled)(?![^_-])", re.I)
SEPARATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
# Characters from which text without a tag earns points, and from which a sibling's text is kept.
LEAST_SCORED, LEAST_KEPT = 25, 80


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "named", "in_article", "headline_only", "holds_blocks", "worth", "points")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Element | str] = []
        self.named: Element | None = parent and parent.named  # the innermost element around whose class or id names another part
        self.in_article = bool(parent) and (parent.in_article or parent.tag in ("article", "main"))
        # Of an article's own header only the headings are read.
        self.headline_only = tag == "header" or bool(parent) and parent.headline_only and tag not in HEADINGS
        self.holds_blocks = False
        self.worth: float | None = None
        self.points = 0.0


def names_other_part(words: str) -> bool:
    return bool(NOT_ARTICLE.search(words)) and any(NOT_ARTICLE.search(STATE.sub("", word)) for word in words.split())


def names_subject(words: str) -> bool:
    """Whether the words that name another part could as well name what an article is about."""
    named = [word for word in words.split() if NOT_ARTICLE.search(STATE.sub("", word))]
    return all(re.search("[_-]", word) and not NOT_ARTICLE.search(SUBJECTS.sub("-", word)) for word in named)


class Tree(HTMLParser):
    """Builds the tree; ``paragraphs`` lists its text blocks, ``named`` the class and id of elements named as other parts, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", None)
        self.paragraphs: list[Element] = []
        self.containers = [self.root]
        self.named: dict[Element, str] = {}
        self.articles: list[Element] = []
        self.headings: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.at = self.at.parent
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, self._paragraph_limits)
        if tag in ITEMS:
            self._close(ITEMS[tag], self._item_limits)
        elif tag in TABLE_PARTS:
            self._back_to(TABLE_PARTS[tag])
        named = dict(attrs)
        element = Element(tag, self.at)
        own_header = tag == "header" and element.in_article
        element.dropped = self.at.dropped or tag in DROPPED and not own_header or tag in FIELD_TEXT or "hidden" in named or named.get("role") in SEPARATE_ROLES
        self.at.children.append(element)
        if tag not in INLINE and tag not in VOID:
            around = self.at
            while around.tag in INLINE and not around.holds_blocks:
                around.holds_blocks = True
                self.containers.append(around)
                around = around.parent
        if tag in VOID:
            return
        self.at = element
        if element.dropped:
            return
        words = f"{named.get('class') or ''} {named.get('id') or ''}"
        if tag in ("article", "main"):
            self.articles.append(element)
        elif tag in HEADINGS:
            self.headings.append(element)
        elif tag == "form" or not own_header and names_other_part(words):
            element.named = element
            self.named[element] = words if tag != "form" else "form"
        if tag in PARAGRAPHS:
            self.paragraphs.append(element)
        elif tag in CONTAINERS:
            self.containers.append(element)

    _paragraph_limits = {"td", "th", "caption", "table", "article", "section", "div", "li"} | ENCLOSED
    _item_limits = ENDS_PARAGRAPH - {"address", "div", "p"} | CELLS | ENCLOSED

    def _close(self, tags: set[str], limits: set[str] = frozenset()) -> None:
        element = self.at
        while element.parent and element.tag not in tags and element.tag not in limits:
            element = element.parent
        if element.parent and element.tag in tags:
            self.at = element.parent

    def _back_to(self, tags: set[str]) -> None:
        element = self.at
        while element and element.tag not in tags and element.tag not in ENCLOSED:
            element = element.parent
        if element and element.tag in tags:
            self.at = element

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._close({tag}, ENDS_PARAGRAPH)
        elif tag in TABLE_PARTS or tag == "table" or tag in ENCLOSED:
            self._close({tag})
        else:
            self._close({tag}, CELLS)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped and not self.at.headline_only:
            self.at.children.append(data)

    def close(self) -> None:
        """Ends the page and puts text without a tag of its own into paragraphs."""
        super().close()
        for container in self.containers:
            if container.dropped:
                continue
            children, container.children = container.children, []
            for loose, run in groupby(children, lambda c: isinstance(c, str) or c.tag == "br" or c.tag in UNSEEN or c.tag in INLINE and not c.holds_blocks):
                run = list(run)
                if loose and any(not isinstance(c, str) or not c.isspace() for c in run):
                    paragraph = Element("", container)
                    paragraph.children = run
                    self.paragraphs.append(paragraph)
                    run = [paragraph]
                container.children += run


def blocks(element: Element, only_links: bool = False) -> list[str]:
    """Texts between block boundaries below ``element``, white space collapsed; of links alone if asked for."""
    found, line = [], []
    waiting: list[tuple[Element | str | None, bool]] = [(element, not only_links)]
    while waiting:
        item, counts = waiting.pop()
        if isinstance(item, str):
            if counts:
                line.append(item)
        elif item is None or item.tag in VOID or item.dropped and item.tag not in INLINE | UNSEEN:
            found.append("".join(line))
            line = []
        elif not item.dropped:
            inside = counts or item.tag == "a"
            edge = [] if item.tag in INLINE else [(None, inside)]
            waiting += edge + [(child, inside) for child in reversed(item.children)] + edge
    return [text for text in (" ".join(x.split()) for x in [*found, "".join(line)]) if text]


def link_density(element: Element) -> float:
    return sum(map(len, blocks(element, only_links=True))) / max(1, sum(map(len, blocks(element))))


def worth(paragraph: Element) -> float:
    """A paragraph's own points."""
    if paragraph.worth is None:
        text = " ".join(blocks(paragraph))
        scored = len(text) >= (1 if paragraph.tag else LEAST_SCORED)
        paragraph.worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_density(paragraph)) if scored else 0.0
    return paragraph.worth


def _article_elsewhere(tree: Tree, element: Element) -> bool:
    """Whether the page has an article besides an element named as another part."""
    around: set[Element | None] = {None}
    outer = element.parent
    while outer:
        around.add(outer)
        outer = outer.parent
    return any(a not in around and a.named in around and blocks(a) for a in tree.articles) or bool(THREAD.search(tree.named[element])) and any(
        p.named in around and sum(map(len, blocks(p))) >= LEAST_KEPT and link_density(p) < 0.3 for p in tree.paragraphs)


def name_threads(tree: Tree) -> None:
    """Treats a section that begins with a heading such as "3 comments" as if its class said so."""
    for heading in tree.headings:
        section = heading.parent
        text = blocks(heading)
        if section.tag not in ("section", "div") or section in tree.named or len(text) != 1 or not THREAD_HEADING.fullmatch(text[0]):
            continue
        first = next((c for c in section.children if not isinstance(c, str) or not c.isspace()), None)
        if first is heading:
            outer, waiting = section.named, [section]
            tree.named[section] = "comments"
            while waiting:
                element = waiting.pop()
                if element.named is outer:
                    element.named = section
                    waiting += [c for c in element.children if isinstance(c, Element)]


def _looks_like_prose(element: Element) -> bool:
    texts = blocks(element)
    return max(map(len, texts), default=0) >= LEAST_KEPT and link_density(element) < 0.3


def drop_named(tree: Tree) -> None:
    """Drops the elements named as other parts, except one that holds most of the page's points and is its only article."""
    if not tree.named:
        return
    held = dict.fromkeys(tree.named, 0.0)
    for paragraph in tree.paragraphs:
        if paragraph.named:
            held[paragraph.named] += worth(paragraph)
    for element in reversed(tree.named):
        if element.parent.named:
            held[element.parent.named] += held[element]
    total = sum(map(worth, tree.paragraphs))
    for element in tree.named:
        outer = element.parent.named
        subject = names_subject(tree.named[element]) and _looks_like_prose(element)
        element.dropped = bool(outer and outer.dropped) or not subject and (held[element] <= total / 2 or _article_elsewhere(tree, element))
        around = element.parent
        while element.dropped and around:
            around.worth, around = None, around.parent


def score(tree: Tree) -> None:
    for paragraph in tree.paragraphs:
        if paragraph.named and paragraph.named.dropped:
            continue
        points = worth(paragraph)
        ancestor, share = paragraph.parent, 1.0
        for level in range(1, 6):
            if ancestor is None:
                break
            ancestor.points += points * share
            ancestor, share = ancestor.parent, 1 / (2 * level)


def _belongs(sibling: Element, best: Element) -> bool:
    """Whether an element beside the best one is part of the article."""
    if sibling.points >= 0.2 * best.points > 0:
        return True
    long = sum(map(len, blocks(sibling))) >= LEAST_KEPT
    return (long or sibling.tag in {"", "p", "h1", "h2", "h3", "pre", "blockquote"}) and link_density(sibling) < 0.3


def main_text(html: str) -> str:
    tree = Tree()
    tree.feed(html)
    tree.close()
    name_threads(tree)
    drop_named(tree)
    score(tree)
    best, waiting = tree.root, [tree.root]
    while waiting:
        element = waiting.pop()
        if element.points > best.points:
            best = element
        waiting += [c for c in element.children if isinstance(c, Element) and not c.dropped]
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    # An element that alone fills its parent has its siblings further up.
    while best.parent and not any(c is not best and (c.strip() if isinstance(c, str) else blocks(c)) for c in best.parent.children):
        best.parent.points = max(best.points, best.parent.points)
        best = best.parent
    if not best.parent:
        return " ".join(blocks(best))
    kept = []
    for sibling in best.parent.children:
        if sibling is best or isinstance(sibling, Element) and _belongs(sibling, best):
            kept += blocks(sibling)
    return " ".join(kept)


def page_text(html: Column) -> Column:
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return extracted(whole_text(html))


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page; a column named ``into`` is replaced."""
    ship_package(pages.sparkSession)
    return pages.withColumn(into, page_text(F.col(html)))
