"""A lenient HTML tree builder that inserts implied tags and prunes content a browser would hide."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

from suntally.llm.css_cascade import Cascade, is_hiding_declaration
from suntally.llm.css_selectors import Element, parse_attributes


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, as defined by the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_TABLE_CONTAINERS = ROW_GROUPS | _tag_set("table tr")

# Scope boundaries: a search of the stack of open elements stops at these tags.
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("button caption marquee object")
_INLINE_SCOPE = _SCOPE | BLOCKS
# Maps a start tag to the open elements it implicitly closes and the scope boundaries for that search.
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("option optgroup"), _tag_set("select")),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}
# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 200
# Size of the LRU cache that lets elements with identical attribute markup share their parsed attributes.
_TAG_CACHE_SIZE = 4096

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,};?")
_VISIBILITIES = {"visible": True, "initial": True, "hidden": False, "collapse": False}


class Page:
    """A parsed HTML page, with its ``title`` and a ``body`` tree containing only visible content."""

    def __init__(self, html: str):
        html = (
            html.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )
        root = Element("html", {})
        self.title = None
        self.body = Element("body", {}, root)
        self._elements = [root, self.body]
        self._cascade = Cascade()
        self._open = [self.body]
        self._open_count = Counter()
        self._attributes = lru_cache(_TAG_CACHE_SIZE)(parse_attributes)
        self._build(_OVERLONG_CHAR_REF.sub("\ufffd", html))
        self._prune()

    def _build(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(unescape(html[position : match.start()]))
            closing_slash, name, raw_attributes = match.groups()
            position = match.end()
            if closing_slash:
                self._end(name.lower())
            elif (
                name
                and self._start(tag := name.lower(), raw_attributes)
                and tag in _RAW_TEXT_TAGS
            ):
                end = _RAW_TEXT_ENDS[tag].search(html, position).start()
                self._add_raw_text(tag, html[position:end])
                position = end
        self._add_text(unescape(html[position:]))

    def _prune(self) -> None:
        """Remove hidden content. Runs after parsing because a style sheet also applies to elements that precede it."""
        for element, style in zip(
            self._elements, self._cascade.styles(self._elements), strict=True
        ):
            parent, element.display = element.parent or element, style.get(
                "display", ""
            )
            element.shown = parent.shown and not _is_hidden(element, style)
            element.visible = element.shown and _VISIBILITIES.get(
                style.get("visibility"), parent.visible
            )
        for element in self._elements:
            is_text_visible = element.visible and not _is_collapsed_details(element)
            element.children = [
                child
                for child in element.children
                if getattr(child, "shown", is_text_visible)
            ]
            element.parent = None

    def _start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if tag in ("html", "body"):
            implied = self._elements[tag == "body"]
            implied.attributes = self._attributes(raw_attributes) | implied.attributes
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in _TABLE_PARTS
            and not self._open_count["table"]
        ):
            return False
        if tag in BLOCKS and self._open_count["p"]:
            self._close(("p",), _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        while (
            tag in _TABLE_PARTS
            and self._open[-1].tag not in _TABLE_CONTAINERS
            and self._open[-1].tag != "template"
        ):
            self._pop()
        if tag in CELLS and self._open[-1].tag != "tr":
            self._start("tr", "")
        elif tag == "tr" and self._open[-1].tag == "table":
            self._start("tbody", "")

        element = Element(tag, self._attributes(raw_attributes), self._open[-1])
        self._elements.append(element)
        self._open[min(len(self._open), _MAX_DEPTH) - 1].children.append(element)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag in ("svg", "math") or self._in_drawing())
        ):
            return False
        self._open.append(element)
        self._open_count[tag] += 1
        return True

    def _end(self, tag: str) -> None:
        if not self._open_count[tag]:
            if tag in ("p", "br") and self._start(tag, ""):
                self._pop()
        elif tag == "table" or tag in _TABLE_PARTS or tag in _NON_RENDERED_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        else:
            self._close((tag,), _SCOPE if tag in _INLINE_SCOPE else _INLINE_SCOPE)

    def _close(
        self, tags: frozenset[str] | tuple[str], scope_boundaries: frozenset[str]
    ) -> bool:
        """Close the innermost in-scope element in ``tags`` and its open descendants. Return whether one was found."""
        for depth in range(1, min(len(self._open), _MAX_DEPTH)):
            if self._open[-depth].tag in tags:
                for _ in range(depth):
                    self._pop()
                return True
            if self._open[-depth].tag in scope_boundaries:
                break
        return False

    def _pop(self) -> None:
        self._open_count[self._open.pop().tag] -= 1

    def _in_drawing(self) -> bool:
        return self._open_count["svg"] + self._open_count["math"] > 0

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "title" and self.title is None and not self._in_drawing():
            self.title = " ".join(unescape(text).split())
        elif tag == "style" and not self._open_count["template"]:
            self._cascade.add_sheet(text, self._open[-1].attributes.get("media", ""))
        self._add_text(unescape(text) if tag == "textarea" else text)


def _is_collapsed_details(element: Element | None) -> bool:
    return (
        element is not None
        and element.tag == "details"
        and "open" not in element.attributes
    )


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    """Return whether an element and its subtree are hidden. Animated transparent elements are assumed to fade in."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _NON_RENDERED_TAGS
        or _is_collapsed_details(element.parent)
        and (tag, element.places[1]) != ("summary", 1)
    ):
        return True
    hidden_by_default = (
        "hidden" in attributes
        or "popover" in attributes
        or tag == "dialog"
        and "open" not in attributes
    )
    hiding_props = {
        name for name, value in style.items() if is_hiding_declaration(name, value)
    }
    is_transparent = "opacity" in hiding_props and (
        "animation" in hiding_props or "animation" not in style
    )
    return (
        hidden_by_default
        and "display" not in style
        or "display" in hiding_props
        or "content-visibility" in hiding_props
        or is_transparent
    )
