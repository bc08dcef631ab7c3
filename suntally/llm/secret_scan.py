"""Secret detection in text, using three regex patterns plus a conditional random field (CRF) for what they miss.

The CRF assigns a BIO (begin, inside, outside) tag to each alphanumeric token based on its shape, its neighbours and
the file type. It is trained on a bounded sample of the corpus labelled by the patterns, and on random credentials and
hard negatives injected into that sample and into synthetic source code.
A span on the Viterbi path is reported only if forward-backward also gives it a high marginal probability.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from suntally.llm.arrays import (
    GOLDEN_GAMMA,
    group_offsets,
    group_sums,
    group_ids,
    top_bits,
)
from suntally.llm.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    TAGS,
    Crf,
    fit_crf,
    inside_probabilities,
    candidate_token_mask,
    viterbi,
)
from suntally.llm.labelled import SampleLimits, fit_on_sample
from suntally.llm.secret_examples import generate_synthetic_examples
from suntally.llm.text import TextBatch, Tokens, map_texts, iter_slices, iter_windows

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

# A span needs at least one token that meets both this probability threshold and this minimum length. Shorter random
# strings are indistinguishable from abbreviations.
CONFIDENCE, SHORTEST_EVIDENCE = 0.9, 8

_FEATURE_BITS = 18
_NUM_SYNTHETIC_EXAMPLES = 12_000
# Number of context tokens on each side used for feature extraction.
_CONTEXT_TOKENS = 2
_TOKEN_DTYPE = np.dtype(
    [
        ("opens", bool),
        ("row", int),
        ("start", int),
        ("end", int),
        ("emissions", np.float32, len(TAGS)),
    ]
)
# Character classes: bit flags for token characters, followed by the separator groups.
_LOWER_HEX, _LOWER, _UPPER_HEX, _UPPER, _DIGIT, _FOREIGN = (
    1 << bit for bit in range(6)
)
_SEPARATORS = (" \t", "\r\n", "\"'`", "=", ":", "-_", "+/", ".", "@")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def fit_secret_tagger(
    documents: DataFrame, limits: SampleLimits = SampleLimits(400, 1 << 19)
) -> Crf:
    """Train a CRF tagger using a bounded sample of ``documents`` as background text. The input may be empty."""
    return Crf(
        *fit_on_sample(
            documents.select("doc_id", "text"),
            documents.select("doc_id"),
            _train_tagger,
            limits,
        )
    )


def scan_secrets(
    documents: DataFrame,
    tagger: Crf,
    confidence: float = CONFIDENCE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive).

    All ``PATTERNS`` matches are included, even where kinds overlap. Tagger spans are added unless matches already
    cover them. Spans are sorted by start, then by kind. Null and empty texts have no spans. Duplicate rows and null ids
    are scanned normally, and columns other than ``doc_id`` and ``text`` are ignored. No shuffle is required. Long
    texts are tagged in windows, which does not affect the result.

    An assignment's span covers only its value, or runs from the keyword through the value if ``whole_matches`` is set.
    """
    schema = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secret_spans(tagger, confidence, texts, whole_matches), schema
        )

    spans = map_texts(scan_batch, "array<struct<kind: string, start: long, end: long>>")
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    tagger: Crf,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Replace each contiguous run of secrets with ``mask`` and update ``length_column`` if it exists.

    Rows without secrets, including those with null text, are unchanged.
    """
    redacted_text = map_texts(
        partial(_redact_texts, tagger, confidence, mask), "string"
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_column in documents.columns:
        length = F.length("masked").cast(documents.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    masked_df = documents.select(
        struct("*").alias("row"), redacted_text.alias("masked")
    )
    return masked_df.select(row.alias("row")).select("row.*")


def _redact_texts(
    tagger: Crf, confidence: float, mask: str, texts: pa.Array
) -> pa.Array:
    def redact(text: str, spans: list[Span]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span.start > cursor or not segments:
                segments.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return mask.join([*segments, text[cursor:]])

    pairs = zip(texts, _find_secret_spans(tagger, confidence, texts), strict=True)
    return pa.array(
        [redact(text.as_py(), spans) if spans else None for text, spans in pairs],
        pa.string(),
    )


def _find_pattern_matches(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the regex matches for each text. Arrow's faster engine prefilters the texts that Python must search."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans_by_row[row].append(
                        Span(kind, match.start() if whole_matches else start, end)
                    )
    return spans_by_row


def _find_secret_spans(
    tagger: Crf, confidence: float, texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = _find_pattern_matches(texts, whole_matches)
    for row, predicted in groupby(
        _predict_spans(tagger, confidence, texts), itemgetter(0)
    ):
        covered = np.zeros(texts[row].as_buffer().size, bool)
        for span in spans_by_row[row]:
            covered[span.start : span.end] = True
        spans_by_row[row] += [
            Span(TAGGED, start, end)
            for _, start, end in predicted
            if not covered[start:end].all()
        ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _predict_spans(
    tagger: Crf, confidence: float, texts: pa.Array
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(row, start, end)`` for each Viterbi span that meets the confidence and token length thresholds."""
    for tokens in _find_candidate_chains(tagger, texts):
        lengths = np.diff(np.flatnonzero(tokens["opens"]), append=len(tokens))
        tags = viterbi(tokens["emissions"], tagger.transitions, lengths)
        is_secret = tags != OUTSIDE
        has_secret = group_sums(is_secret, lengths)
        to_score = np.repeat(has_secret, lengths)
        probs = np.zeros(len(tokens))
        probs[to_score] = inside_probabilities(
            tokens["emissions"][to_score], tagger.transitions, lengths[has_secret]
        )
        is_confident = (probs >= confidence) & (
            tokens["end"] - tokens["start"] >= SHORTEST_EVIDENCE
        )

        continues = np.append((tags == INSIDE) & ~tokens["opens"], False) & np.insert(
            is_secret, 0, False
        )
        first_idx = np.flatnonzero(is_secret & ~continues[:-1])
        last_idx = np.flatnonzero(is_secret & ~continues[1:])
        for first, last in zip(first_idx, last_idx, strict=True):
            if is_confident[first : last + 1].any():
                yield tokens["row"][first], tokens["start"][first], tokens["end"][last]


def _find_candidate_chains(tagger: Crf, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield complete chains of adjacent candidate tokens. Each window's last chain carries over to the next window."""
    file_types = _classify_files(texts)
    pending = np.zeros(0, _TOKEN_DTYPE)
    chain_is_open = False
    for batch, tokens, core, _, offset in iter_windows(
        texts, str.isalnum, _CONTEXT_TOKENS
    ):
        emissions = tagger.emissions(
            _extract_features(batch, tokens, file_types)[:, core]
        )
        candidates = np.flatnonzero(candidate_token_mask(emissions, tagger.transitions))
        rows, starts, ends = (
            arr[core][candidates]
            for arr in (group_ids(tokens.counts), tokens.starts, tokens.ends)
        )
        is_start = (np.diff(candidates, prepend=-1 if chain_is_open else -2) > 1) | (
            np.diff(rows, prepend=0) > 0
        )
        shift = offset - batch.bounds[rows]
        chains = np.rec.fromarrays(
            [is_start, rows, starts + shift, ends + shift, emissions[candidates]],
            _TOKEN_DTYPE,
        )
        chains = np.concatenate([pending, chains])
        chain_is_open = len(emissions) - 1 in candidates[-1:]
        last_chain_start = np.flatnonzero(chains["opens"]).max(initial=0)
        yield chains[:last_chain_start]
        pending = chains[last_chain_start:]
    yield pending


def _train_tagger(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    corpus = [text for batch in batches for text in batch["text"].to_pylist()]
    examples = [(text, []) for text in corpus] + generate_synthetic_examples(
        corpus, _NUM_SYNTHETIC_EXAMPLES
    )
    injected_spans = (spans for _, spans in examples)
    features = []
    tags = []
    for chunk in iter_slices(pa.array([text for text, _ in examples])):
        texts = TextBatch(chunk.to_pylist())
        tokens = texts.tokens(str.isalnum)
        features.append(
            _extract_features(texts, tokens, _classify_files(chunk)).astype(np.int32)
        )
        tags.append(np.full(len(tokens.starts), OUTSIDE))
        for offset, matches in zip(
            texts.bounds, _find_pattern_matches(chunk), strict=False
        ):
            for start, end in [span[1:] for span in matches] + next(injected_spans):
                first = tokens.ends.searchsorted(offset + start, "right")
                span_tags = tags[-1][first : tokens.starts.searchsorted(offset + end)]
                span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tuple(fit_crf(np.hstack(features), np.hstack(tags), 1 << _FEATURE_BITS))


def _extract_features(
    texts: TextBatch, tokens: Tokens, file_types: np.ndarray
) -> np.ndarray:
    """Return the hashed feature matrix, with one row per feature template and one column per token."""
    fine_shape, coarse_shape, randomness, bigram_stats, separator = _shapes(
        texts, tokens
    )
    words, idx = tokens.spaced(tokens.hashes.view(np.int64), _CONTEXT_TOKENS)
    shapes = tokens.spaced(coarse_shape, _CONTEXT_TOKENS)[0]
    separators = tokens.spaced(separator, _CONTEXT_TOKENS)[0]
    prev_word = words[idx - 1]
    next_separator = separators[idx + 1]
    templates = [
        fine_shape,
        coarse_shape,
        bigram_stats,
        coarse_shape << 16 | bigram_stats,
        randomness,
        randomness << 16 | bigram_stats,
        randomness << 16 | coarse_shape >> 8,
        (texts.points[tokens.starts] == ord("0"))
        & (texts.points[tokens.starts + 1] == ord("x")),
        words[idx],
        prev_word,
        words[idx - 2],
        words[idx + 1],
        prev_word + separator,
        separator,
        next_separator,
        coarse_shape << 16 | separator,
        coarse_shape << 16 | next_separator,
        shapes[idx - 1] << 16 | separator,
        shapes[idx + 1] << 16 | next_separator,
        coarse_shape << 16 | file_types[group_ids(tokens.counts)],
    ]
    features = np.stack(templates).view(np.uint64)
    features += np.arange(len(templates), dtype=np.uint64)[:, None] << 40
    features *= GOLDEN_GAMMA
    return top_bits(features, _FEATURE_BITS)


def _shapes(texts: TextBatch, tokens: Tokens) -> tuple[np.ndarray, ...]:
    """Return each token's fine shape, coarse shape, randomness, character bigram stats and preceding separator flags.

    Random strings switch between lower case, upper case and digits far more often than identifiers do. Unlike words,
    they rarely alternate vowels and consonants. Unlike alphabets and masks, they rarely increment or repeat characters.
    """
    char_flags = texts.describe(_char_flags, np.uint16)
    lengths = tokens.ends - tokens.starts
    boundaries = np.column_stack([tokens.starts, tokens.ends]).ravel()
    token_flags, next_separator = (
        np.bitwise_or.reduceat(char_flags, boundaries).astype(np.int64).reshape(-1, 2).T
    )
    separator = np.roll(next_separator, 1)
    separator[group_offsets(tokens.counts)[:-1][tokens.counts > 0]] = 0

    def count_bigrams(flags: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(flags, dtype=np.int32)
        return prefix_sums[tokens.ends - 1] - prefix_sums[tokens.starts]

    cases = _merge_hex_flags(char_flags)
    is_vowel = texts.describe(lambda char: char in "aeiouyAEIOUY", bool)
    low_bytes = texts.points.astype(np.uint8)
    is_switch = cases != np.roll(cases, 1)
    switches = count_bigrams(is_switch)
    alternations = count_bigrams((is_vowel != np.roll(is_vowel, 1)) & ~is_switch)
    irregular_switches = count_bigrams(
        is_switch & ~((cases == _LOWER) & (np.roll(cases, 1) == _UPPER))
    )
    sequential = count_bigrams(low_bytes - np.roll(low_bytes, 1) < 2)
    length_bin = np.minimum(2 * np.log2(lengths), 12).astype(np.int64)
    fine_shape = token_flags << 8 | length_bin << 3 | 6 * switches // lengths
    coarse_shape = (
        _merge_hex_flags(token_flags) << 8
        | length_bin // 2 << 3
        | np.minimum(switches // 2, 5)
    )
    randomness = np.digitize(lengths, (8, 20)) << 4 | np.minimum(
        8 * irregular_switches // lengths, 3
    )
    bigram_stats = (
        (length_bin >= 8) << 8
        | np.minimum(8 * alternations // lengths, 4) << 4
        | 3 * sequential // lengths
    )
    return fine_shape, coarse_shape, randomness, bigram_stats, separator


def _merge_hex_flags(flags: np.ndarray) -> np.ndarray:
    return flags & (_LOWER | _UPPER | _DIGIT) | (flags & (_LOWER_HEX | _UPPER_HEX)) << 1


def _char_flags(char: str) -> int:
    if not char.isalnum():
        return 1 << 6 + next(
            (bit for bit, group in enumerate(_SEPARATORS) if char in group),
            len(_SEPARATORS),
        )
    if not char.isascii():
        return _FOREIGN | (_UPPER if char.isupper() else _LOWER)
    if char.isdigit():
        return _DIGIT
    if char.isupper():
        return _UPPER_HEX if char <= "F" else _UPPER
    return _LOWER_HEX if char <= "f" else _LOWER


def _classify_files(texts: pa.Array) -> np.ndarray:
    """Classify each text by whether it contains a private key and how much it resembles code or config, not prose."""
    symbol_counts = sum(pc.count_substring(texts, symbol).to_numpy() for symbol in "=:")
    density = symbol_counts / np.maximum(pc.binary_length(texts).to_numpy(), 1)
    return 2 * np.digitize(density, (0.003, 0.02)) + np.asarray(
        pc.match_substring_regex(texts, "PRIVATE KEY")
    )
