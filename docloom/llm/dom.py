"""Parse malformed HTML into a tree of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from html import unescape


class NodeKind(IntEnum):
    """Node category inferred from an element's tag and attributes."""

    (
        TEXT,
        PAGE,
        BOX,
        PARAGRAPH,
        HEADING,
        LIST,
        ITEM,
        FORM,
        ARTICLE,
        NAMED_CONTENT,
        CHROME,
        NAMED_CHROME,
    ) = range(12)


# Block-level tags by kind. All other elements are inline unless their attributes mark them as page chrome.
_TAGS_BY_KIND = {
    NodeKind.BOX: "div section center figure details fieldset hgroup",
    NodeKind.PARAGRAPH: "p pre blockquote address figcaption caption summary",
    NodeKind.HEADING: "h1 h2 h3 h4 h5 h6",
    NodeKind.LIST: "ul ol dl table thead tbody tfoot tr",
    NodeKind.ITEM: "li dt dd td th",
    NodeKind.FORM: "form",
    NodeKind.ARTICLE: "article main",
    NodeKind.CHROME: """nav menu header footer aside dialog button select label legend template
        svg canvas object audio video""",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = (
    "script style title textarea noscript iframe noembed noframes".split()
)
_SELF_CLOSING = {"svg", "math"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"tr", "td", "th"}

# ARIA roles and class/id keywords that indicate main content or boilerplate.
_KIND_BY_ROLE = dict.fromkeys(["main", "article"], NodeKind.ARTICLE) | dict.fromkeys(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split(),
    NodeKind.CHROME,
)
_CONTENT_WORDS = set(
    "article articlebody body content entry main post story text".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Dom:
    """Nodes of a batch of pages, stored as parallel lists in document order. Only leaves have non-empty ``texts``."""

    def __init__(self, pages: Iterable[str]):
        self.parents = []
        self.depths = []
        self.kinds = []
        self.texts = []
        self.link_chars = []
        self.page_offsets = [0]
        for html in pages:
            _PageParser(self).read(html)
            self.page_offsets.append(len(self.parents))

    def add(
        self, parent: int, kind: NodeKind, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.kinds.append(kind)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def normalize_whitespace(text: str) -> str:
    """Trim ASCII whitespace and collapse each run into a single space."""
    return b" ".join(text.encode().split()).decode()


class _PageParser:
    """Single-pass HTML parser. Unmatched end tags are ignored, and unclosed elements close with their parent."""

    def __init__(self, dom: Dom):
        self._dom = dom
        self._open = [("", dom.add(-1, NodeKind.PAGE))]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in _BREAK_TAGS:
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif tag in _END_TAGS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _END_TAGS[tag].search(html, pos).end()
                )
            elif (
                tag
                and tag not in _IGNORED_TAGS
                and not (tag in _SELF_CLOSING and attributes.endswith("/"))
            ):
                self._start(
                    tag,
                    (
                        _classify_element(tag, attributes)
                        if attributes
                        else _KIND_BY_TAG.get(tag)
                    ),
                )
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw:
            # Truncate numeric references to eight digits: that already exceeds Unicode, and int() rejects thousands.
            self._parts.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self._open_tags["a"]:
                self._link_chars += len(self._parts[-1])

    def _end_block(self) -> None:
        if self._parts and (text := normalize_whitespace("".join(self._parts))):
            self._dom.add(
                self._open[-1][1], NodeKind.TEXT, text, min(self._link_chars, len(text))
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, kind: NodeKind | None) -> None:
        if kind is not None:
            self._end_block()
        if tag in _KIND_BY_TAG and self._open_tags["p"]:
            self._close("p")
        while self._open[-1][0] in _CLOSED_BY.get(tag, ()):
            self._close(self._open[-1][0])
        parent = self._open[-1][1]
        self._open.append(
            (tag, parent if kind is None else self._dom.add(parent, kind))
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1


def _classify_element(tag: str, attributes: str) -> NodeKind | None:
    """Return the element's kind, or None if it is inline."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return NodeKind.CHROME
    kind = _KIND_BY_ROLE.get(attrs.get("role", "").lower(), _KIND_BY_TAG.get(tag))
    names = _LAYOUT_NAME.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "itemprop"))
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if kind != NodeKind.CHROME and words & _BOILERPLATE_WORDS:
        return NodeKind.NAMED_CHROME
    return (
        NodeKind.NAMED_CONTENT
        if kind in (NodeKind.BOX, NodeKind.ITEM) and words & _CONTENT_WORDS
        else kind
    )
