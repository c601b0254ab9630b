"""The article of a web page, found by scoring the page's tree.

Each block of text earns points for its length and its commas and passes them to the elements around it,
less with each step up. An element's points are discounted by the share of its text that links hold, and
the best element is the article's container; its siblings are kept where they read like the article too.
Elements that say what they are (menus, adverts, forms, comments and the like) are left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from sensorfield.llm.texts import measure_texts

#: Elements whose content is never text of the page.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "canvas", "textarea", "title", "object", "audio", "video")
#: Elements that never hold the article.
BOILERPLATE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main", "ol", "p", "pre", "search", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul"} | BOILERPLATE
#: Elements that a new one of the same kind ends, and those that reach no further up than the given ones.
ENDED_BY_NEXT = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "tr", "figcaption", "caption", "summary", "address"}
WHOLE = {"article", "main"}

#: Words in classes, ids and roles of what is not the article, and of what is.
AWAY = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promos promotion
    promoted banner banners cookie cookies consent gdpr notice notices alert alerts newsletter subscribe subscription signup
    sidebar sidebars side rail related recommended recommendations trending popular share sharing social comment comments
    commentary disqus reply replies respond responses discussion breadcrumb breadcrumbs menu menus nav navbar navigation footer header
    masthead popup modal overlay widget widgets pagination pager toolbar login search copyright legal skip tags complementary
    contentinfo dialog hidden outbrain taboola paywall""".split())
HERE = {"article", "body", "content", "entry", "main", "post", "page", "story", "text", "blog", "hentry", "wrapper", "container"}
#: First parts of names that only speak of another element, such as ``has-sidebar``.
ABOUT = {"has", "with", "no", "is", "not", "without"}

#: Characters that earn a block one more point, and the most points that length earns.
POINT_CHARS, LENGTH_POINTS = 100, 3
TAG_POINTS = {"article": 10, "main": 10, "section": 2, "div": 2, "td": 1, "blockquote": 1, "pre": 1, "ul": -2, "ol": -2, "table": -1}
NAME_POINTS = 5
#: Points pass upwards until they are divided by this number.
FAR = 2 ** 20
#: Share of the best score at which a sibling is kept, and the share of linked text up to which paragraphs beside it are.
SIBLING_SHARE, SIBLING_LINKS = 0.1, 0.33

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TAG = re.compile(rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>)", re.DOTALL)
_LOOSE_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>)", re.DOTALL)
_RAW_END = {tag: re.compile(rf"</{tag}[^>]*>|\Z", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """One element of the tree, with its score and the sizes of its text and linked text."""

    __slots__ = ("tag", "parent", "left_out", "here", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, here: bool = False):
        self.tag, self.parent, self.left_out, self.here = tag, parent, left_out, here
        self.score, self.chars, self.linked = None, 0, 0

    def within(self, tags: set[str]) -> Element | None:
        """The nearest element of one of the kinds, this one included."""
        found = self
        while found and found.tag not in tags:
            found = found.parent
        return found


def read_names(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes say that it is not the article, and that it is."""
    away = here = False
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _HIDDEN.search(value):
            return True, False
        if name in ("class", "id", "role"):
            for word in value.split():
                parts = [p.lower() for p in _PARTS.findall(word)]
                if parts and parts[0] not in ABOUT:
                    away |= not AWAY.isdisjoint(parts)
                    here |= HERE.issuperset(parts)
    return away and not here, here


def read_blocks(html: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The page's blocks of text in order, each with the element that holds it, and all elements."""
    root = Element("html", None, False)
    elements, blocks, pieces = [root], [], []
    current, opened = root, Counter(["html"])
    hidden, depth = "", 0  # an inline element that is left out, and how many of its kind are open
    link_chars = links = 0
    tag_pattern, at, last_end = _TAG, 0, html.rfind(">")

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((current, text))
            current.chars += len(text)
            current.linked += min(len(text), link_chars)
        pieces.clear()
        link_chars = 0

    def add(piece: str) -> None:
        nonlocal link_chars
        if piece and not current.left_out and not hidden:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if links:
                link_chars += len(piece.strip())

    def leave(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            opened[current.tag] -= 1
            current = current.parent

    while at < len(html):
        start = html.find("<", at)
        if not 0 <= start < last_end:
            break
        found = tag_pattern.match(html, start)
        if not found and html[start + 1:start + 2].isalpha() and tag_pattern is _TAG:
            tag_pattern = _LOOSE_TAG  # a quote stays open to the end: from here on, the next > ends a tag
            found = tag_pattern.match(html, start)
        if not found:
            add(html[at:start + 1])
            at = start + 1
            continue
        add(html[at:start])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag or tag in VOID:
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                at = _RAW_END[tag].search(html, at).end()
        elif tag in ("br", "td", "th", "hr"):
            if tag == "hr":
                close_block()
            else:
                pieces.append(" ")
        elif tag not in BLOCKS:
            if tag == "a":
                links = not closing
            if tag == hidden:
                depth += -1 if closing else 1
                hidden = hidden if depth else ""
            elif not hidden and not closing and attributes and not attributes.endswith("/") and read_names(attributes)[0]:
                hidden, depth = tag, 1
        elif closing:
            if opened[tag] and tag != "html":
                close_block()
                leave(current.within({tag}))
                hidden, links = "", 0
        else:
            close_block()
            hidden, links = "", 0
            if current.tag == "p":
                leave(current)
            if opened[tag] and tag in ENDED_BY_NEXT:
                last = current.within({tag} | ENDED_BY_NEXT[tag])
                if last.tag == tag:
                    leave(last)
            if tag == "body" and opened["head"]:
                leave(current.within({"head"}))
            away, here = read_names(attributes) if attributes and tag not in ("html", "body") else (False, False)
            if tag in WHOLE:
                away = "comment" in attributes.lower()
            away |= tag in BOILERPLATE or tag == "header" and not any(opened[t] for t in WHOLE)
            current = Element(tag, current, current.left_out or away, here)
            opened[tag] += 1
            elements.append(current)
    add(html[at:])
    close_block()
    return blocks, elements


def main_text(html: str) -> str:
    """The article's blocks in page order, one on each line; empty if the page has no text."""
    blocks, elements = read_blocks(html)
    for holder, text in blocks:
        points = 1 + text.count(",") + min(len(text) // POINT_CHARS, LENGTH_POINTS)
        above, share = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder, 1
        while above and share < FAR:
            if above.score is None:
                above.score = TAG_POINTS.get(above.tag, 0) + NAME_POINTS * above.here
            above.score += points / share
            above, share = above.parent, share * 2
    for element in reversed(elements):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    scored = [e for e in elements if e.score is not None]
    if not scored:
        return ""

    def value(element: Element) -> float:
        return element.score * (1 - element.linked / max(1, element.chars))

    best = max(scored, key=value)
    best = best.within(WHOLE) or best
    least = SIBLING_SHARE * value(best)
    kept = {id(best)}
    if best.tag not in WHOLE:
        for e in elements:
            if e.parent is best.parent and e.chars and e.linked <= SIBLING_LINKS * e.chars and (
                    e.tag in PARAGRAPHS or e.score is not None and value(e) >= least):
                kept.add(id(e))
    inside = {}
    for e in elements:
        inside[id(e)] = id(e) in kept or e.parent is not None and inside[id(e.parent)]
    return "\n".join(text for holder, text in blocks if inside[id(holder)])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """One row per page: its id and ``out_col``, the whole article without markup.

    White space inside a block becomes one blank, character references are decoded, and blocks stand on lines
    of their own. Null and empty pages, and pages without text of their own, give an empty text. Repeated
    rows and null ids stay.
    """
    def prepare():
        return lambda texts: [[main_text(text) for text in texts]]

    return measure_texts(pages, id_col, html_col, StructType([StructField(out_col, StringType())]), prepare)
