"""Apply the fill-in-the-middle (FIM) transformation to documents for causal language models.

Each document is split into a prefix, a middle and a suffix. The middle is moved to the end, and
each segment is preceded by a sentinel. See Bavarian et al., "Efficient training of language models
to fill in the middle" (2022). Batches are processed with Arrow kernels, without creating a Python
object per document: texts are split into lists of units, the flattened units are assigned to
segments by position, and each segment's units are regrouped into lists and concatenated.
"""

import functools
import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from flowguard.llm.buffers import to_binary_array, get_data_and_offsets
from flowguard.llm.chunks import Columns, with_computed_columns
from flowguard.llm.corpus import text_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"

_OUTPUT_SCHEMA = (
    "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
)


def _find_token_starts(data: np.ndarray) -> np.ndarray:
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    return is_whitespace[1:] > is_whitespace[:-1]


# Maps each unit type to a function that flags which bytes of data[1:] start a new unit.
_UNIT_START_FINDERS = {
    "token": _find_token_starts,
    "line": lambda data: data[:-1] == ord("\n"),
    "character": lambda data: data[1:] & 0xC0 != 0x80,
}


class Sentinels(NamedTuple):
    """Sentinel strings that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def require_unmistakable(self) -> None:
        """Raise ValueError if a sentinel could be matched by accident at a segment boundary."""
        contained = any(
            left in right for left, right in itertools.permutations(self, 2)
        )
        overlapping = any(
            right.startswith(left[start:])
            for left, right in itertools.product(self, repeat=2)
            for start in range(1, len(left))
        )
        if contained or overlapping:
            raise ValueError("no sentinel may hold another, or end as one begins")


def _split_units(texts: pa.BinaryArray, unit: str) -> pa.ListArray:
    """Split each text into a list of units without copying the text buffer."""
    data, offsets = get_data_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1], is_start[offsets] = _UNIT_START_FINDERS[unit](data), True
    boundaries = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), to_binary_array(data, boundaries)
    )


def _modulo(values: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _split_prefix_middle_suffix(
    units: pa.ListArray, start: pa.Array, end: pa.Array
) -> list[pa.BinaryArray]:
    """Return the text of the ``[:start]``, ``[start:end]`` and ``[end:]`` slices of each list."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units)), units.offsets.take(parent_indices)
    )
    in_prefix = pc.less(positions, start.take(parent_indices))
    in_suffix = pc.greater_equal(positions, end.take(parent_indices))
    masks = in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix
    sizes = (
        start,
        pc.subtract(end, start),
        pc.subtract(pc.list_value_length(units), end),
    )
    segments = []
    for mask, size in zip(masks, sizes):
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(size)])
        segments.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, flat_units.filter(mask)), b""
            )
        )
    return segments


def _transform_chunk(chunk: pa.RecordBatch, unit: str, sentinels: Sentinels) -> Columns:
    texts, forms, *random_values = chunk.columns
    units = _split_units(texts.cast(pa.binary()), unit)
    n_units = pc.list_value_length(units).cast(pa.int64())
    splits = [
        _modulo(value.fill_null(0), pc.add(n_units, 1)) for value in random_values
    ]
    prefix, middle, suffix = _split_prefix_middle_suffix(
        units, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
    )

    sentinel_bytes = (sentinel.encode() for sentinel in sentinels)
    prefix_pair, suffix_pair, middle_pair = zip(
        sentinel_bytes, (prefix, suffix, middle)
    )
    fim_texts = pc.if_else(
        pc.equal(forms, SPM),
        pc.binary_join_element_wise(*suffix_pair, *prefix_pair, *middle_pair, b""),
        pc.binary_join_element_wise(*prefix_pair, *suffix_pair, *middle_pair, b""),
    )
    is_plain = pc.equal(forms, PLAIN)
    lengths = (
        pc.utf8_length(segment.view(pa.string())) for segment in (prefix, middle)
    )
    masked_lengths = (pc.if_else(is_plain, None, length) for length in lengths)
    return n_units, forms, *masked_lengths, pc.if_else(is_plain, texts, fim_texts)


def _seeded_random_columns(seed: int) -> list[Column]:
    """Derive four 32-bit integers from SHA-256 of ``<seed>:<doc_id>``, reproducible in any tool."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]


def transform(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "token",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` of the documents, ``spm_percent`` of those suffix first (SPM).

    ``unit`` is 'character', 'line' (including its newline) or 'token' (a word with its leading
    ASCII whitespace, or a text's trailing whitespace). The split points and the form depend only on
    ``seed`` and ``doc_id``, so reruns and duplicate rows give identical results. Any segment may be
    empty. Adds the following columns, replacing existing columns of the same name:

    - ``n``, the number of units, and ``form``: 'psm', 'spm' or 'plain'.
    - ``prefix_chars`` and ``middle_chars``: lengths in code points, null for plain documents.
    - ``output``: the segments in ``form`` order, each preceded by its sentinel, or the plain text.

    Null text is treated as empty. Documents that are empty, contain a sentinel or have a null ID
    are not transformed.
    """
    if unit not in _UNIT_START_FINDERS:
        raise ValueError(
            f"unknown unit {unit!r}; choose from {', '.join(_UNIT_START_FINDERS)}"
        )
    sentinels.require_unmistakable()
    split_rand_a, split_rand_b, sample_rand, form_rand = _seeded_random_columns(seed)
    text = col("text").cast("string")
    is_selected = (sample_rand % 100 < percent) & (text != "")
    for sentinel in sentinels:
        is_selected &= ~text.contains(sentinel)
    form = when(
        is_selected, when(form_rand % 100 < spm_percent, SPM).otherwise(PSM)
    ).otherwise(PLAIN)
    transform_fn = functools.partial(_transform_chunk, unit=unit, sentinels=sentinels)
    return with_computed_columns(
        docs,
        [text_bytes(), form, split_rand_a, split_rand_b],
        transform_fn,
        _OUTPUT_SCHEMA,
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of ``transform``."""
    before_middle = substring_index("output", sentinels.middle, 1)

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(before_middle, start_sentinel, -1), end_sentinel, 1
        )

    restored = concat(
        extract_segment(sentinels.prefix, sentinels.suffix),
        substring_index("output", sentinels.middle, -1),
        extract_segment(sentinels.suffix, sentinels.prefix),
    )
    return when(col("form") == PLAIN, col("output")).otherwise(restored)
