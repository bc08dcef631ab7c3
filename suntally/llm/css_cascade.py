"""Resolve the CSS cascade for each element by importance, inline style, layer, specificity and source order.

Assumes a freshly loaded page on a desktop screen. If a selector or condition cannot be evaluated, its declarations
apply only if they show content rather than hide it, so uncertainty never causes visible text to be dropped.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from suntally.llm.css_selectors import Element, CompoundSelector, parse_selectors

SCREEN_WIDTH_PX, _PX_PER_EM = 1280, 16

_CSS_TOKEN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?|[^"'{};/]++|.""",
    re.DOTALL,
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|opacity|content-visibility|animation)(?:-name)?\s*:([^;!]*)(!\s*important)?"
)
_MEDIA_TERM = re.compile(r"\([^()]*\)|[-\w]+")
_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]{1,9}(?:\.[0-9]+)?)(px|r?em)\s*\)"
)
_MEDIA_TYPES = {
    "all": True,
    "and": True,
    "only": True,
    "screen": True,
    "print": False,
    "speech": False,
}
# Property values that hide an element or disable its animation.
_HIDDEN_VALUE_PATTERNS = {
    "display": "none",
    "visibility": "hidden|collapse",
    "opacity": "[0.]+%?",
    "content-visibility": "hidden",
    "animation": "none",
}
_EMPTY_SET = frozenset()


class _Block(NamedTuple):
    """Parser state for a CSS block: whether it applies (None if unknown), its selectors, and its layer rank."""

    applies: bool | None
    selectors: str = ""
    layer: float = math.inf


def is_hiding_declaration(name: str, value: str) -> bool:
    return bool(re.fullmatch(_HIDDEN_VALUE_PATTERNS[name], value))


def media_matches(queries: str) -> bool | None:
    """Return whether a media query list matches the assumed screen, or None if unknown."""

    def evaluate_term(text: str) -> bool | None:
        if width := _WIDTH.fullmatch(text):
            pixels = float(width[2]) * (1 if width[3] == "px" else _PX_PER_EM)
            return (
                pixels <= SCREEN_WIDTH_PX
                if width[1] == "min"
                else pixels >= SCREEN_WIDTH_PX
            )
        return _MEDIA_TYPES.get(text)

    def evaluate_query(text: str) -> bool | None:
        negated = text.startswith("not ")
        terms = _MEDIA_TERM.findall(text.removeprefix("not "))
        matches = (
            None
            if {"or", "not"} & set(terms)
            else _three_valued_and(*map(evaluate_term, terms))
        )
        return None if matches is None else matches != negated

    results = {evaluate_query(query.strip()) for query in queries.lower().split(",")}
    return True in results or (None if None in results else False)


class Cascade:
    """A page's CSS rules that affect visibility."""

    def __init__(self) -> None:
        # A flat list of steps (compound selectors), their indices by key, and the declaration for each final step.
        self._steps: list[CompoundSelector] = []
        self._by_key = defaultdict(list)
        self._declared = {}
        self._layers: dict[str | int, int] = {}

    def add_sheet(self, stylesheet: str, media: str = "") -> None:
        blocks = [_Block(media_matches(media))]
        buffer = []
        for token in [*_CSS_TOKEN.findall(stylesheet), ";"]:
            if token not in ("{", "}", ";"):
                buffer.append("" if token.startswith("/*") else token)
                continue
            statement = "".join(buffer).replace("<!--", "").strip()
            buffer = []
            if token == "{":
                blocks.append(self._nested(blocks[-1], statement))
                continue
            if statement.startswith("@layer"):
                self._layer(statement.removeprefix("@layer"))
            for name, value, important in _DECLARATION.findall(statement.lower()):
                self._add(blocks[-1], name, value.strip(), bool(important))
            if token == "}" and len(blocks) > 1:
                blocks.pop()

    def styles(self, elements: list[Element]) -> Iterator[dict[str, str]]:
        """Yield the cascaded values for each element. ``elements`` must cover the whole page in document order.

        Matched steps propagate to each element's children and later siblings, so matching never backtracks.
        State is retained only for the current element's ancestors.
        """
        match_states = {None: dict.fromkeys(" >+~", _EMPTY_SET)}
        for element in elements:
            declarations = []
            if self._steps:
                while next(reversed(match_states)) is not element.parent:
                    match_states.popitem()
                matched = self._matched(
                    element, parent_state := match_states[element.parent]
                )
                match_states[element] = {
                    " ": _union_steps(parent_state[" "], matched),
                    ">": matched,
                    "+": _EMPTY_SET,
                    "~": _EMPTY_SET,
                }
                parent_state.update(
                    {"+": matched, "~": _union_steps(parent_state["~"], matched)}
                )
                declarations = [
                    self._declared[index]
                    for index in matched
                    if index in self._declared
                ]
            if "style" in element.attributes:
                inline = enumerate(
                    _DECLARATION.findall(element.attributes["style"].lower())
                )
                declarations += [
                    (bool(important), True, (), order, name, value.strip())
                    for order, (name, value, important) in inline
                ]
            yield {name: value for *_, name, value in sorted(declarations)}

    def _nested(self, outer: _Block, prelude: str) -> _Block:
        if not prelude.startswith("@"):
            return outer._replace(
                applies=_three_valued_and(
                    outer.applies, None if outer.selectors else True
                ),
                selectors=prelude,
            )
        name, condition = re.match(r"@([-\w]*)(.*)", prelude, re.DOTALL).groups()
        if name == "layer":
            return outer._replace(layer=self._layer(condition))
        matches = media_matches(condition) if name.lower() == "media" else None
        return outer._replace(
            applies=_three_valued_and(outer.applies, matches, "keyframes" not in name)
        )

    def _layer(self, names: str) -> int:
        """Register the named layers and return the rank of the last one. Layers are ranked by first appearance."""
        layers = self._layers
        return [
            layers.setdefault(name.strip() or len(layers), len(layers))
            for name in names.split(",")
        ][-1]

    def _add(self, block: _Block, name: str, value: str, important: bool) -> None:
        shows_content = not is_hiding_declaration(name, value)
        layer = -block.layer if important else block.layer
        if not (shows_content if block.applies is None else block.applies):
            return
        for steps, specificity in parse_selectors(block.selectors, shows_content):
            for step in steps:
                self._by_key[step.keys[-1]].append(len(self._steps))
                self._steps.append(step)
            self._declared[len(self._steps) - 1] = (
                important,
                False,
                (layer, specificity),
                len(self._steps),
                name,
                value,
            )

    def _matched(
        self, element: Element, parent_state: dict[str, frozenset[int]]
    ) -> frozenset[int]:
        keys = set(element.keys())
        candidates = (
            (index, self._steps[index])
            for key in keys
            for index in self._by_key.get(key, ())
        )
        return frozenset(
            index
            for index, step in candidates
            if (not step.combinator or index - 1 in parent_state[step.combinator])
            and step.picks(element, keys)
        )


def _three_valued_and(*conditions: bool | None) -> bool | None:
    return False not in conditions and (None if None in conditions else True)


def _union_steps(steps: frozenset[int], new_steps: frozenset[int]) -> frozenset[int]:
    return steps if new_steps <= steps else steps | new_steps
