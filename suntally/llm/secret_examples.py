"""Synthetic training data for the secret tagger: random credentials and hard negatives embedded in prose and code.

Real leaks cannot be collected as training data, so every credential here is randomly generated and grants no access.
"""

import random
import re
import string
from collections.abc import Sequence

_BASE62 = string.ascii_letters + string.digits
# A placeholder such as {base62:20-40} expands to 20-40 random characters from that alphabet. {word} is a corpus word
# and {term} is one of ``_TERMS``; both have title- and upper-case variants. {name} and {value} are nested templates.
_ALPHABETS = {
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "CODE": string.ascii_uppercase + string.digits,
    "digits": string.digits,
    "lower": string.ascii_lowercase,
    "UPPER": string.ascii_uppercase,
    "mask": "00000FFFF78",
}
_PLACEHOLDER = re.compile(r"\{(\w+):(\d+)-(\d+)\}|\{([^{}]*)\}")
_SHORT_WORD = re.compile(r"[^ ]{1,60}")
_FALLBACK_TEXT = "These ordinary words stand in for the text of a corpus, in case it has none of its own to offer."

# Guillemets delimit the secret. {a|b} picks one alternative at random.
_SECRET_TEMPLATES = (
    "«{ghp|gho|ghs|npm|hf|sk_live|sk_test|rk_live}_{base62:24-40}»",
    "«{sk|glpat|key|pypi}-{base62:20-48}»",
    "«{xoxb|xoxp}-{digits:10-13}-{digits:10-13}-{base62:24-24}»",
    "«AIza{base64url:35-35}»",
    "«{AKIA|ASIA}{CODE:16-16}»",
    "«eyJ{base62:17-33}.eyJ{base62:24-90}.{base64url:43-43}»",
    "«{base62:20-32}»",
    "«{base62:24-64}»",
    "«{base64url:22-44}»",
    "«{base64:40-88}»{|=|==}",
    "«{HEX:32-64}»",
    "«{hex:32-64}»",
    "Authorization: {Bearer|Basic|Token} «{base62:16-60}»",
    '{secret_key|access_key|client_secret|private_key|auth|credentials|token|api_key}{ = |: |=}"«{base62:16-44}»"',
    "{AWS_SECRET_ACCESS_KEY|SIGNING_KEY|AccountKey}=«{base64:40-60}»",
    "{pwd|pass|passphrase|password|passwd|DB_PASS}{=|: | = }«{base62:8-18}»",
    "{--password|password is|passphrase is|identified by} «{base62:8-18}»",
    "{pwd|pass|password}{=|: | is }«{word}{digits:2-5}»",
    "{postgres|mysql|mongodb|redis|amqp|https}://{word}:«{base62:10-20}»@{word}.example.com/{word}",
    "\n-----BEGIN {RSA |EC |OPENSSH |}PRIVATE KEY-----\n"
    "«{base64:64-64}\n{base64:64-64}\n{base64:64-64}\n{base64:9-60}»"
    "\n-----END {RSA |EC |OPENSSH |}PRIVATE KEY-----\n",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{||urn:uuid:}{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "{commit|revision|build|colour #|id} {hex:6-12}",
    "20{digits:2-2}-{digits:2-2}-{digits:2-2}T{digits:2-2}:{digits:2-2}:{digits:2-2}Z",
    "{v|version |python|utf|sha|x86_}{digits:1-3}.{digits:1-2}.{digits:1-2}",
    "+{digits:1-2} ({digits:3-3}) {digits:3-3}-{digits:4-4}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{digits:3-4}{-| }{digits:2-4}{-| }{digits:4-4}{-| }{digits:4-4}",
    "{order|invoice|ISBN|} {digits:6-20}",
    "{model|flight|part|} {CODE:4-10}",
    "{word}{.|_|}{word}{.|}{digits:0-4}@{word}{digits:0-2}.example.{com|org}",
    "{http|https}://{word}.example.com{|:8080}/{word}/{word}{digits:0-5}.html{|?page=2|?id=31}",
    "{word}{Word}{Word}{Word}{|()|2|V2}",
    "{Word}{Word}{Word}{digits:0-2}",
    "{WORD}{_| |!! }{WORD}{WORD}{_| |!! }{WORD}",
    "{word}{word}{word}{word}{word}",
    "{|/}{Word}/{Word}{Term}/{Term}{|_|.|/}{Word}{|/}{Term}",
    "{identified by|used by|password is|type is|Bearer|Token} {Term}{Term}",
    '{name|title|user|mode|key|Note}{ = "|: |=}{word}',
    "{password|token|secret|key|pass|passphrase|bearer|basic|auth}{ | is |, |. }{word}",
    '{password|token|secret|api_key}{ = "|: |=}{[REDACTED]|<hidden>|None|null|true}',
    "\n{Copyright (c) 20|SPDX-License-Identifier: Apache-|Licensed under CC-BY-}{digits:1-2}\n",
)
# Words commonly used in source code identifiers.
_TERMS = """
abs access account add addr address alloc api append arg args array ascii async attr auth base batch bin block bool buf
buffer build byte bytes cache call cert cfg char check class client close cmd code codec config conn connection const
context count create ctx data date db debug decode default dict digest dir doc dst encode entry env err error event
exception exec field file filter find flag float fmt format func get handle handler hash header hex host html http id
impl index info init input int interface io ip item iter json key len length lib line list load lock log manager map max
message meta method min mode module msg name net network node num obj object offset open option output param parse pass
password path pkg port prefix private proxy ptr public pwd query read ref request response result row secret self server
service session set size socket sql src ssl start state str stream string struct sys table test text thread time tmp
token type uint update url user utf util value version write xml
""".split()
_NESTED_TEMPLATES = {
    "name": (
        "{term}",
        "{term}{digits:0-2}",
        "{_|__|}{term}_{term}{_|}{term}",
        "{Term}{Term}",
        "{Term}{8|32|64|2Py}{Term}{|UDF|_1d}",
        "{term}{Term}{Term}",
        "{Term}{Term}{Term}{Term}",
        "{term}{Term}{To|By|Of|As|Is|In}{Term}{Or|And|At|If}{Term}{Term}{Term}",
        "{TERM}{Term}{digits:0-2}{Term}",
        "{Term}{UPPER:2-4}{Term}{V|v|}{digits:0-2}",
        "{UPPER:2-4}{v|}{digits:1-4}{Term}{|Error|Type}",
        "{term}{2|4|8|16|32|64}{term}",
        "{TERM}_{TERM}{digits:0-3}_{TERM}",
        "{TERM}_{UPPER:2-6}{v|}{digits:0-3}_{UPPER:2-4}{digits:0-3}",
        "{TERM}{TERM}{TERM}",
        "{lower:1-5}{digits:0-3}{lower:0-3}",
        "{term}-{term}-{lower:1-3}{digits:0-3}",
    ),
    "value": (
        "{name}",
        "{name}.{name}",
        "{name}({name}, {name}={digits:1-3})",
        '"{name}"',
        "'{name} {term} {term}'",
        "{None|True|null|false|[]|0}",
        "{|-}{digits:1-3}.{digits:1-30}{|e-07|E+300}",
        "{digits:1-40}",
        "0x{HEX:2-16}{||ULL}",
        "0x{hex:2-16}",
        "'{|0x}{mask:8-40}'",
        '"{alphabet}{|+/|_-}"',
        "'{alphabet}'",
        "b'\\x{hex:2-2}{base62:0-2}\\x{hex:2-2}\\u{HEX:4-4}{lower:0-3}\\n{Term}'",
        "r'{^|(?P<id>|\\b}[{a-zA-Z0-9_|0-9A-Fa-f|A-Za-z}]+{\\s*|\\d|$}'",
        '"%Y-%m-%dT%H:%M:%S{Z|.%fZ|}"',
        '"/{term}/{name}/{name}.{lower:1-3}"',
        '"https://{term}.example.org/{name}/{digits:1-8}/{name}{#|?q=|.}{name}"',
    ),
}
# Ways a string can appear in code. The string replaces the % sign.
_QUOTING_TEMPLATES = (
    "{name}{ = |=|: | := | => }{\"%\"|'%'|%}{||,|;}",
    "{name}({|self, |url, }{\"%\"|'%'})",
    '  "{name}": "%",',
    "{#|//|--} {term}{:|} %",
    "export {TERM}_{TERM}=%",
    "<{name}>%</{name}>",
)
_CODE_LINE_TEMPLATES = (
    "{name} = {value}",
    "    self.{name} = {value}",
    "{const|let|final int|static} {name} = {value};",
    "def {name}({name}, {name}={value}):",
    "class {name}({name}):",
    "from {name}.{name} import {name}, {name}",
    "    {return|raise|yield|assert|if|pass\n} {value}",
    "    {value}, {value},",
    '  "{name}": {value},',
    "{name}{: |=| }{value}",
    '<{name} {name}="{name}">{value}</{name}>',
    "{#|//|*} {Term} the {name} {is|by|of} {term} {name}.",
    "{pwd|pass|secret_key|auth|credentials|private_key|Authorization}{ = |=|: | is |, }{name}",
)


def generate_synthetic_examples(
    corpus_texts: list[str], count: int
) -> list[tuple[str, list[tuple[int, int]]]]:
    """Generate ``count`` (text, secret spans) pairs, using ``corpus_texts`` or synthetic code as context.

    A third of the examples contain a secret, and the rest contain a hard negative.
    """
    rng = random.Random(0)
    passages = [
        _SHORT_WORD.findall(text) or [""] for text in [*corpus_texts, _FALLBACK_TEXT]
    ]
    words = {
        "word": [
            word.lower() for passage in passages for word in passage if word.isalpha()
        ],
        "term": _TERMS,
    }

    def render_random_template(templates: Sequence[str]) -> str:
        return _PLACEHOLDER.sub(expand_placeholder, rng.choice(templates))

    def expand_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length, name = match.groups()
        if alphabet:
            return "".join(
                rng.choices(
                    _ALPHABETS[alphabet],
                    k=rng.randint(int(min_length), int(max_length)),
                )
            )
        if name.lower() in words:
            word = rng.choice(words[name.lower()])
            return (
                word.upper()
                if name.isupper()
                else word.title() if name.istitle() else word
            )
        if name == "alphabet":
            charsets = rng.sample(
                [_ALPHABETS[key] for key in ("lower", "UPPER", "digits")],
                rng.randint(1, 3),
            )
            return "".join(
                charset[: rng.choice((6, 10, 26, 26))] for charset in charsets
            )
        return (
            render_random_template(_NESTED_TEMPLATES[name])
            if name in _NESTED_TEMPLATES
            else rng.choice(name.split("|"))
        )

    def sample_words() -> list[str]:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return passage[start : start + rng.choice((0, 1, 3, 5, 12))]

    def sample_code_lines() -> list[str]:
        return [
            render_random_template(_CODE_LINE_TEMPLATES)
            for _ in range(rng.choice((0, 1, 1, 2)))
        ]

    examples = []
    for index in range(count):
        snippet = render_random_template(
            _HARD_NEGATIVE_TEMPLATES if index % 3 else _SECRET_TEMPLATES
        )
        separator, sample_context = (
            ("\n", sample_code_lines) if index % 2 else (" ", sample_words)
        )
        if index % 2 and not re.search(r"\s|=.", snippet):
            snippet = render_random_template(_QUOTING_TEMPLATES).replace("%", snippet)
        prefix = separator.join([*sample_context(), ""])
        spans = (
            [(len(prefix) + snippet.index("«"), len(prefix) + snippet.index("»") - 1)]
            if "«" in snippet
            else []
        )
        examples.append(
            (
                separator.join(
                    [prefix + re.sub("[«»]", "", snippet), *sample_context()]
                ),
                spans,
            )
        )
    return examples
