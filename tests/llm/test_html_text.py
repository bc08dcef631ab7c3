"""Tests for HTML text extraction using hand-written expected layouts and synthetic malformed markup."""

import html
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from suntally.llm.html_text import extract_text, render
from suntally.llm.html_tree import Page
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>four</div><div>five</div>": "Title\n\nOne two\n\nThree\n\nfour\nfive",
    "un<b>bro</b>ken <i> and</i> <i>apart</i><br>next<br><br>last": "unbroken and apart\nnext\n\nlast",
    "a &lt; b &amp;&nbsp;c < d &#x263A;": "a < b &\xa0c < d ☺",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e<li value=2>f</ol><li>g</ul>": (
        "- a\n- b\n  9. c\n  10. d\n      e\n  2. f\n- g"
    ),
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said<p>twice": "term\n  meaning\nother\n\n  said\n\n  twice",
    "<p>code:<pre>\n  x = <b>1</b>\n\n  y</pre>done": "code:\n\n  x = 1\n\n  y\n\ndone",
    "<table><caption>Fruit<tr><th>Name<th>Kg<tr><td>Pineapple<td>1<tr><td>Fig<td>20</table>": (
        "Fruit\nName       Kg\nPineapple  1\nFig        20"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f</table>": (
        "a  bb      c\n   d       e\nwide cell  f"
    ),
    "<table><tfoot><td>sum<td>3<tbody><td>東京<td>1<br>2</table>": "東京  1\n      2\nsum   3",
    "<table>stray<tr><td><table><tr><td>a<td>b</table><td>c</table>": "stray\na  b  c",
    "<head><title>T</title><style>p{}</style></head><script>'</p><p>no'</script><!-- <p>no -->yes": "yes",
    "<p hidden>no<p style='color:red; DISPLAY : none'>no<p style='opacity:0.5'>yes<template><p>no</template>": "yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div><dialog>no</dialog>": "yes",
    "<ul><li hidden>no<li>yes</ul><a title='1 > 0' href=x/>link</a><svg><title/><desc>no</desc></svg>": "- yes\n\nlink",
    "<p><b>bold<p>next</b></i></div>more</p>text</p>end<!-- never closed": "bold\n\nnextmore\n\ntext\n\nend",
    "<b><p>one </b>paragraph</p>": "one paragraph",
    "<style>/* p{display:none} */ .ad, aside {display: none} #own{display:block} @media print { p{display:none} }"
    "</style><p class='big ad'>no<p class=ad id=own>yes<aside>no</aside><p>too": "yes\n\ntoo",
    "<p class=ad>no<p>yes</p><style>.ad{display:none}</style>": "yes",
    "<style>p{display:none}</style><p>yes</p><style>p{display:block}</style>": "yes",
    "<style>b.ad, i#own{display:none} .ad{display:inline}</style><b class=ad>no</b><i id=own>no</i><u class=ad>a": "a",
    "<ol reversed><li>a<li hidden>no<li>b</ol><ol type=a start=26><li>c<li>d</ol>": "2. a\n1. b\n\nz. c\naa. d",
    "<ol type=I start=1994><li>a<li value=0>b</ol>": "MCMXCIV. a\n0. b",
    "a<span style='display:block'>b</span>c": "a\nb\nc",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><td>d</table>": "a  b\n   c\nd",
}
# (stylesheet, body) pairs for which a browser renders every "yes" and hides every "no".
CSS_CASCADE_CASES = [
    (
        ".tab{display:none} .tab.active{display:block}",
        "<div class='tab active'>yes</div><div class=tab>no",
    ),
    ("li{display:none} ul li{display:list-item}", "<ul><li>yes</ul><ol><li>no"),
    (
        ".b{display:none} .a{display:block} .c{display:none}",
        "<p class='a b'>yes<p class='c a'>no",
    ),
    (
        ".nav .sub{display:none}",
        "<div class=nav>yes<p><b class=sub>no</b></div><b class=sub>yes",
    ),
    ("p{display:none!important} #a{display:block}", "<p id=a style='display:block'>no"),
    ("p{display:none!important}", "<p style='display:block ! important'>yes"),
    ("", "<body hidden><p>no"),
    (
        "html.js p, :root>body>b{display:none}",
        "<html class=js><p>no</p><b>no</b><i><b>yes",
    ),
    (
        "",
        "<details>no<summary>yes</summary><summary>no</summary><p>no</details><details open>yes<p>yes",
    ),
    (
        "h1 + p, h2 ~ p{display:none}",
        "<p>yes<h1>yes</h1><p>no<p>yes<h2>yes</h2><div><p>yes</div><p>no",
    ),
    (
        "p:not(.on, [lang|=en]){display:none}",
        "<p class=on>yes<p lang=en-GB>yes<p lang=eng>no",
    ),
    (
        "[data-x='a,b'], [href$=\".pdf\"], [title^='']{display:none}",
        "<p data-x='a,b'>no<p title=t>yes<a href=a.pdf>no",
    ),
    (
        "li:nth-child(2n), li:last-child{display:none}",
        "<ul><li>yes<li>no<li>yes<li>no<li>no",
    ),
    (
        "p:nth-of-type(-n + 2), b:only-child{visibility:hidden}",
        "<h1>yes</h1><p>no<p>no<p>yes <b>no</b>",
    ),
    (
        "p:hover, p::before, p:after{display:none} b{display:none} p:hover b{display:inline}",
        "<p>yes<b>no",
    ),
    (
        ":where(#a){display:none} p{display:block} :is(#b, i){display:none}",
        "<p id=a>yes<p id=b class=c>no",
    ),
    (
        "p{display:none} input:checked + p{display:block}",
        "<input checked><p>yes</p><input><p>no",
    ),
    (
        ".md\\:hide, .\\31 st{display:none}",
        "<p class=md:hide>no<p class=1st>no<p class=md>yes",
    ),
    (
        "p{display:none} @media screen and (min-width:48em){p{display:block} b{display:none}}",
        "<p>yes<b>no",
    ),
    (
        "@media (max-width:600px), print{p{display:none}} @media not print{b{display:none}}",
        "<p>yes<b>no",
    ),
    (
        "p{opacity:0;animation:in 1s forwards} @keyframes in{to{opacity:1}} b{opacity:0.0}",
        "<p>yes<b>no",
    ),
    ("i::after{content:'}p{display:none}'} b{display:none", "<p>yes<b>no"),
    (
        "p{display:none} p:has(b){display:block} b:has(u), b:not(p b){display:none}",
        "<p><b>yes",
    ),
    (
        "p{display:none; &.on{display:block}} @supports (x:y){p{display:none}}",
        "<p class=on>yes",
    ),
    (
        "@layer a, b; @layer b{p{display:block} i{display:none}} @layer a{#x{display:none}}",
        "<p id=x>yes<i>no",
    ),
    (
        "p{display:hidden; visibility:none} b{display:inline} @layer{#x{display:none}}",
        "<p>yes <b id=x>yes",
    ),
    (
        "[hidden]{display:block}",
        "<p hidden>yes<template><style>p{display:none!important}</style></template>",
    ),
]
STRUCTURAL_TAGS = "a b blockquote br caption dd div dl dt h1 li ol option p pre select table tbody td th thead tr ul".split()


def render_html_text(source: str) -> str:
    return render(Page(source).body)


@pytest.mark.parametrize(("source", "expected"), LAYOUT_CASES.items())
def test_layout(source, expected):
    assert render_html_text(source) == expected


@pytest.mark.parametrize(("sheet", "body"), CSS_CASCADE_CASES)
def test_css_cascade(sheet, body):
    assert re.findall("yes|no", render_html_text(f"<style>{sheet}</style>{body}")) == [
        "yes"
    ] * body.count("yes")


def reference_selector_matches(
    path: list[list[str]], steps: list[tuple[str, str]]
) -> bool:
    """Match a selector by backtracking.

    For each element from the root to the target, ``path`` lists its preceding siblings' classes and then its own.
    """
    *preceding_steps, (combinator, class_name) = steps
    if not (path and path[-1] and path[-1][-1] == class_name):
        return False
    ancestors = [path[:depth] for depth in range(len(path))]
    siblings = [[*path[:-1], path[-1][:position]] for position in range(len(path[-1]))]
    candidates = {
        " ": ancestors,
        ">": ancestors[-1:],
        "~": siblings,
        "+": siblings[-1:],
    }[combinator]
    return not preceding_steps or any(
        reference_selector_matches(candidate, preceding_steps)
        for candidate in candidates
    )


@pytest.mark.parametrize("seed", range(5))
def test_random_stylesheets_match_reference_cascade(seed):
    rng = random.Random(seed)

    def generate_page(
        parent_path: list[list[str]], parent_visible: bool
    ) -> tuple[str, str]:
        source, expected, class_names = "", "", []
        for _ in range(rng.randint(0, 4 - len(parent_path))):
            path = [*parent_path, class_names := [*class_names, rng.choice("ab")]]
            matched_rules = [
                (len(steps), n, value)
                for n, (steps, value) in enumerate(rules)
                if reference_selector_matches(path, steps)
            ]
            word = f"{rng.random()} "
            visible = (
                parent_visible and max(matched_rules, default=["block"])[-1] == "block"
            )
            children = generate_page(path, visible)
            source += f"<div class={class_names[-1]}>{word}{children[0]}</div>"
            expected += visible * word + children[1]
        return source, expected

    for _ in range(60):
        selectors = [
            [(rng.choice(" >~+"), rng.choice("ab")) for _ in range(rng.randint(1, 3))]
            for _ in range(5)
        ]
        rules = [(steps, rng.choice(["none", "block"])) for steps in selectors]
        sheet = "".join(
            "".join(map(".".join, steps))[1:] + f"{{display:{value}}}"
            for steps, value in rules
        )
        source, expected = generate_page([], True)
        assert (
            render_html_text(f"{source}<style>{sheet}</style>").split()
            == expected.split()
        )


@pytest.mark.parametrize("long_cell", ["some words " * 30, "x" * 90, "東京" * 50])
def test_long_cell_preserves_column_alignment(long_cell):
    text = render_html_text(
        f"<table><tr><td>short<td>|<tr><td>{long_cell}<td>|</table>"
    )
    assert [line.index("|") for line in text.split("\n") if "|" in line] == [
        text.index("|")
    ] * 2
    assert text.replace("|", "").split() == ["short", *long_cell.split()]


@pytest.mark.parametrize(
    "row", ["<tr><td rowspan=65000>x", "<tr><td rowspan=0 colspan=1000>x", "<td>x<br>"]
)
def test_table_output_is_linear_in_cell_count_regardless_of_spans(row):
    small, large = (render_html_text("<table>" + row * count) for count in (2000, 8000))
    assert large.count("x") == 8000 and len(large) < 4.1 * len(small)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(STRUCTURAL_TAGS)),
        max_size=25,
    )
)
def test_renders_each_word_exactly_once_for_any_tag_order(tags):
    source = "".join(f"<{slash}{tag}>w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html_text(source)))) == list(
        range(len(tags))
    )


@settings(deadline=None)
@given(st.text("<>/!-='\" &;#aptd\n"))
def test_handles_malformed_markup(source):
    assert isinstance(render_html_text(source), str)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}()[];,:.#*>+~\\'\" =0n-",
                "p",
                ":not(",
                ":nth-child(",
                "@media",
                "@layer",
                "/*",
            ]
        )
    )
)
def test_handles_malformed_stylesheets(tokens):
    assert (
        render_html_text(f"<style>{''.join(tokens)}{{display:block}}</style><p>yes")
        == "yes"
    )


def test_oversized_numeric_reference_becomes_replacement_character():
    assert render_html_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<table><tr><td>", "<table>", "<ul><li>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render_html_text(f"{opening}x" * 3000).count("x") == 3000


def test_large_styled_page_has_bounded_memory_per_element():
    source = (
        "<style>.row .note{display:none}</style>"
        + '<div class="row">a<span class="note">b</span></div>' * 10_000
    )
    tracemalloc.start()
    try:
        text, (_, peak_bytes) = (
            render_html_text(source),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert text.split("\n") == ["a"] * 10_000 and peak_bytes / 20_000 < 500


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A &amp; B </title>"),
        (4, "x"),
        (4, "x"),
        (None, f"<p>{LONG_TEXT}"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, "A & B", ""),
        (4, None, "x"),
        (4, None, "x"),
        (None, None, LONG_TEXT),
    ]
    assert extract_text(pages_df).collect() == expected
    assert extract_text(pages_df.limit(0)).collect() == []
