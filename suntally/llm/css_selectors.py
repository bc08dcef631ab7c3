"""HTML element model, and CSS selector parsing and matching."""

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME = r"(?:[-\w]|\\[0-9a-fA-F]{1,6}\s?|\\.)++"
_ESCAPE = re.compile(r"\\(?:([0-9a-fA-F]{1,6})\s?|(.))")
# Text inside parentheses, allowing up to two further levels of nesting.
_BRACKETED = r"(?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+"
_SELECTOR_LIST_ITEM = re.compile(
    rf"(?:[^,(\[\\]++|\\.|\({_BRACKETED}\)|\[[^\][]*+\]|[(\[])++"
)
_SELECTOR_TOKEN = re.compile(
    rf"(?P<combinator>\s*+[>+~]\s*+|\s++)|(?P<sign>[#.]?)(?P<name>{_NAME}|\*)"
    rf"""|\[\s*(?P<attribute>{_NAME})\s*(?:(?P<operator>[~|^$*]?)=\s*(?P<value>"[^"]*"|'[^']*'|{_NAME})\s*)?\]"""
    rf"|:(?P<pseudo>:?[-\w]+)(?:\((?P<argument>{_BRACKETED})\))?|\[[^\][]*+\]|.",
    re.DOTALL,
)
_ATTRIBUTE_OPERATORS = {
    None: lambda actual, _: True,
    "": str.__eq__,
    "~": lambda actual, expected: expected in actual.split(),
    "|": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^": lambda actual, expected: bool(expected) and actual.startswith(expected),
    "$": lambda actual, expected: bool(expected) and actual.endswith(expected),
    "*": lambda actual, expected: bool(expected) and expected in actual,
}
_POSITIONAL_PSEUDO_CLASS = re.compile(r"(first|last|only|nth|nth-last)-(child|of-type)")
_AN_PLUS_B = re.compile(r"(?:([+-]?)([0-9]{0,9})n)?([+-]?[0-9]{1,9})?")
# Pseudo-classes that require user interaction, plus the legacy single-colon pseudo-elements.
_NEVER_MATCHING_PSEUDOS = "active focus focus-visible focus-within hover target visited after before first-letter first-line".split()
# Pseudo-classes that match when any of the listed attributes is present.
_STATE_ATTRIBUTES = {
    "checked": ("checked", "selected"),
    "disabled": ("disabled",),
    "link": ("href",),
    "open": ("open",),
}


def parse_attributes(markup: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        sys.intern(name.lower()): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


class Element:
    """An HTML element. ``shown`` is False if it takes up no space; ``visible`` is False if only its own text is hidden.

    ``tally`` counts child elements, in total (under ``*``) and per tag. ``places`` holds the element's 1-based position
    among all siblings and among those with the same tag. ``attributes`` may be shared, so never mutate it in place.
    """

    __slots__ = (
        "attributes",
        "children",
        "display",
        "parent",
        "places",
        "shown",
        "tag",
        "tally",
        "visible",
    )

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None" = None
    ):
        self.tag = sys.intern(tag)
        self.parent = parent
        self.children = []
        self.tally = {}
        self.attributes = attributes
        self.display = ""
        self.shown = True
        self.visible = True
        sibling_counts = parent.tally if parent else {}
        self.places = sibling_counts["*"], sibling_counts[tag] = (
            sibling_counts.get("*", 0) + 1,
            sibling_counts.get(tag, 0) + 1,
        )

    def keys(self) -> list[str]:
        """Return the universal, type, ID and class selectors that match this element."""
        classes = (f".{name}" for name in self.attributes.get("class", "").split())
        return ["*", self.tag, f"#{self.attributes.get('id', '')}", *classes]


Test = Callable[[Element], bool]


class CompoundSelector(NamedTuple):
    """One selector step: its required ``keys``, extra predicates, and the combinator linking it to the previous step."""

    combinator: str
    keys: list[str]
    tests: list[Test]

    def picks(self, element: Element, keys: set[str]) -> bool:
        return keys.issuperset(self.keys) and all(
            predicate(element) for predicate in self.tests
        )


class Selector(NamedTuple):
    steps: list[CompoundSelector]
    specificity: tuple[int, int, int]


def parse_selectors(text: str, match_unknown: bool) -> list[Selector]:
    """Parse a selector list. Unsupported conditions evaluate to ``match_unknown``."""
    return [
        _parse_selector(item.strip(), match_unknown)
        for item in _SELECTOR_LIST_ITEM.findall(text)
        if item.strip()
    ]


def _parse_selector(text: str, match_unknown: bool) -> Selector:
    steps = [CompoundSelector("", ["*"], [])]
    specificities = [(0, 0, 0)]
    for token in _SELECTOR_TOKEN.finditer(text):
        if token["name"] == "*":
            continue
        if token["combinator"]:
            steps.append(
                CompoundSelector(token["combinator"].strip() or " ", ["*"], [])
            )
        elif token["name"]:
            prefix = token["sign"]
            name = _unescape(token["name"])
            steps[-1].keys.append(prefix + name if prefix else name.lower())
            specificities.append((prefix == "#", prefix == ".", not prefix))
        else:
            predicate, specificity = _parse_condition(token, match_unknown)
            steps[-1].tests.append(predicate)
            specificities.append(specificity)
    return Selector(steps, tuple(map(sum, zip(*specificities, strict=True))))


def _parse_condition(
    token: re.Match, match_unknown: bool
) -> tuple[Test, tuple[int, int, int]]:
    """Return the predicate and specificity of an attribute selector or pseudo-class."""
    pseudo = (token["pseudo"] or "").lower()
    argument = token["argument"] or ""
    specificity = (0, 1, 0)
    if token["attribute"]:
        name = token["attribute"].lower()
        compare = _ATTRIBUTE_OPERATORS[token["operator"]]
        expected = _unescape((token["value"] or "").strip("\"'"))
        return (
            lambda element: name in element.attributes
            and compare(element.attributes[name], expected),
            specificity,
        )
    if pseudo in ("is", "not", "where"):
        negated = pseudo == "not"
        inner_match_unknown = match_unknown != negated
        selectors = parse_selectors(argument, inner_match_unknown)

        def predicate(element: Element) -> bool:
            keys = set(element.keys())
            matches = (
                steps[-1].picks(element, keys)
                and (len(steps) == 1 or inner_match_unknown)
                for steps, _ in selectors
            )
            return any(matches) != negated

        return predicate, max(
            (selector.specificity for selector in selectors if pseudo != "where"),
            default=(0, 0, 0),
        )
    return (
        _parse_pseudo_class(pseudo, argument) or (lambda _: match_unknown),
        specificity,
    )


def _parse_pseudo_class(name: str, argument: str) -> Test | None:
    if name in _NEVER_MATCHING_PSEUDOS or name.startswith(":"):
        return lambda _: False
    if name in _STATE_ATTRIBUTES:
        return lambda element: any(
            attribute in element.attributes for attribute in _STATE_ATTRIBUTES[name]
        )
    if name == "root":
        return lambda element: element.parent is None
    if name == "empty":
        return lambda element: not (element.children or element.tally)
    name_match = _POSITIONAL_PSEUDO_CLASS.fullmatch(name)
    formula = "".join(argument.lower().split())
    formula_match = _AN_PLUS_B.fullmatch(
        {"": "1", "odd": "2n+1", "even": "2n"}.get(formula, formula)
    )
    if not (name_match and formula_match):
        return None
    stride = (
        0
        if formula_match[2] is None
        else int(formula_match[1] + (formula_match[2] or "1"))
    )
    offset = int(formula_match[3] or 0)

    def predicate(element: Element) -> bool:
        position, count_key = (
            (element.places[0], "*")
            if name_match[2] == "child"
            else (element.places[1], element.tag)
        )
        count = element.parent.tally[count_key] if element.parent else 1
        delta = (
            count
            if name_match[1] == "only"
            else count + 1 - position if "last" in name_match[1] else position
        ) - offset
        return delta % stride == 0 and delta // stride >= 0 if stride else delta == 0

    return predicate


def _unescape(name: str) -> str:
    return _ESCAPE.sub(
        lambda escape: escape[2] or chr(min(int(escape[1], 16), 0x10FFFF)), name
    )
