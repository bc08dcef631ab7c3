"""The batch form of texts gives the same words as splitting them one by one."""

from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from suntally.llm.text import SLICE_BYTES, TextBatch, iter_slices


@settings(deadline=None)
@given(st.lists(st.text("aAbBéÉ1 .\n🙂", max_size=12), min_size=1, max_size=6))
def test_tokens_match_reference_and_hashes_are_unique_ignoring_case(strings):
    batch = TextBatch(strings)
    tokens = batch.tokens(str.isalnum)
    expected = [
        ["".join(run) for is_alnum, run in groupby(string, str.isalnum) if is_alnum]
        for string in strings
    ]
    actual = [batch.joined[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert actual == [word for words in expected for word in words]
    token_hash_pairs = set(zip(map(str.lower, actual), tokens.hashes))
    assert (
        len(token_hash_pairs)
        == len(set(tokens.hashes))
        == len(set(map(str.lower, actual)))
    )


def test_token_hash_is_independent_of_batch():
    single_tokens = TextBatch(["word"]).tokens(str.isalnum)
    batch_tokens = TextBatch(["some other", "", "last word"]).tokens(str.isalnum)
    assert single_tokens.hashes[0] == batch_tokens.hashes[-1]


def test_slices_cover_all_texts_without_splitting_any():
    strings = ["", "a" * 3 * SLICE_BYTES, *["b" * 1000] * 600]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(strings))]
    assert (
        len(slices) > 3
        and [string for text_slice in slices for string in text_slice] == strings
    )
