"""Fill-in-the-middle (FIM) transformation of training text (Bavarian et al., 2022).

Each text is split at two unit boundaries, and the middle is moved to the end: prefix, suffix, middle (``psm``) or
suffix, prefix, middle (``spm``), each preceded by its sentinel. All random choices derive from a hash of the seed and
the document id, so they are deterministic across retries and partitionings. ``rank_index`` converts the ranks of the
split points to byte offsets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from suntally.llm.rank_index import build_boundary_index, unit_end_offset, unit_count
from suntally.llm.text import sanitise_text

PLAIN, PSM, SPM = "plain", "psm", "spm"


class FimSentinels(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def unambiguous(self) -> bool:
        """Return True if concatenating a sentinel with adjacent text cannot accidentally form another sentinel."""
        has_nested = sum(
            sentinel in other for sentinel in self for other in self
        ) > len(self)
        return not has_nested and not any(
            other.startswith(sentinel[i:])
            for sentinel in self
            for other in self
            for i in range(1, len(sentinel))
        )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    markers: FimSentinels = FimSentinels(),
    index: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for each row.

    About ``percent`` of the texts are transformed, and ``spm_percent`` of those use SPM order. Untransformed texts stay
    ``plain`` with null lengths, as do empty texts, null texts and texts containing a sentinel. Splits fall on line
    boundaries unless ``index`` supplies another ``build_boundary_index`` result, such as a stored index reused with
    each epoch's seed.

    Duplicate rows get the same splits, rows with a null id hash only the seed, and other columns are ignored. No
    shuffle is required, and long texts are indexed in chunks.
    """
    if not markers.unambiguous():
        raise ValueError(
            f"the markers {tuple(markers)} overlap, so texts could not be restored"
        )
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    index = build_boundary_index() if index is None else index
    indexed = documents.select(
        "doc_id",
        sanitise_text().alias("text"),
        index.alias("index"),
        digest.alias("digest"),
    )

    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = col("text")
    num_units = unit_count(col("index"))
    has_sentinel = (
        text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    is_plain = (num_units == 0) | (draws[2] % 100 >= percent) | has_sentinel
    split_ranks = [draw % (num_units + 1) for draw in draws[:2]]
    with_offsets = indexed.select(
        "doc_id",
        "text",
        num_units.alias("n"),
        when(is_plain, PLAIN)
        .when(draws[3] % 100 < spm_percent, SPM)
        .otherwise(PSM)
        .alias("form"),
        unit_end_offset(col("index"), least(*split_ranks)).alias("first"),
        unit_end_offset(col("index"), greatest(*split_ranks)).alias("second"),
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(text.cast("binary"), start + 1, end - start).cast("string")

    form = col("form")
    first = col("first")
    second = col("second")
    prefix = slice_bytes(lit(0), first)
    middle = slice_bytes(first, second)
    suffix = slice_bytes(second, octet_length(text))
    prefix_pair, suffix_pair, middle_pair = zip(
        map(lit, markers), (prefix, suffix, middle), strict=True
    )
    psm_text = concat(*prefix_pair, *suffix_pair, *middle_pair)
    spm_text = concat(*suffix_pair, *prefix_pair, *middle_pair)
    return with_offsets.select(
        "doc_id",
        "n",
        "form",
        when(form != PLAIN, length(prefix)).cast("long").alias("prefix_chars"),
        when(form != PLAIN, length(middle)).cast("long").alias("middle_chars"),
        when(form == PSM, psm_text)
        .when(form == SPM, spm_text)
        .otherwise(text)
        .alias("output"),
    )


def restore_text(
    output: Column, form: Column, markers: FimSentinels = FimSentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` of ``fill_in_middle``."""

    def substring_before(text: Column, sentinel: str) -> Column:
        return substring_index(text, sentinel, 1)

    def substring_after(text: Column, sentinel: str) -> Column:
        return substring_index(text, sentinel, -1)

    def reassemble(prefix_terminator: str, suffix_terminator: str) -> Column:
        prefix = substring_before(output, prefix_terminator)
        suffix = substring_before(output, suffix_terminator)
        return concat(
            substring_after(prefix, markers.prefix),
            substring_after(output, markers.middle),
            substring_after(suffix, markers.suffix),
        )

    from_psm = reassemble(markers.suffix, markers.middle)
    from_spm = reassemble(markers.middle, markers.prefix)
    return when(form == PSM, from_psm).when(form == SPM, from_spm).otherwise(output)
