"""Vectorized tokenization of text batches into 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldcensus.llm.ragged import (
    uint64_windows,
    keep_prefix_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The odd multipliers of the public-domain SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` spans ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) bit mixer to 64-bit values."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values ^ (values >> 30)
        values *= multiplier
    return values ^ (values >> 31)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return mix(prefix_hashes * GOLDEN_GAMMA + word_hashes)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _tokenize(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r"), offsets
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric runs. Each Chinese or Japanese character is a token."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero(data >= 0xC2)
    # The first two bytes of a UTF-8 sequence identify its Unicode block.
    prefix = data[lead_offsets].astype(np.int32) << 8 | data.take(
        lead_offsets + 1, mode="clip"
    )
    latin1_symbols = lead_offsets[prefix >> 8 == 0xC2]
    punctuation = lead_offsets[
        (prefix == 0xE280) | (prefix == 0xE281) | (prefix == 0xE380)
    ]
    ideographs = lead_offsets[(prefix > 0xE380) & (prefix < 0xEA00)]
    word_mask.put(latin1_symbols[:, None] + np.arange(2), False, mode="clip")
    word_mask.put(punctuation[:, None] + np.arange(3), False, mode="clip")
    split_points = np.concatenate(
        [offsets, ideographs, np.minimum(ideographs + 3, len(data))]
    )
    return _tokenize(data, offsets, word_mask, split_points)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _tokenize(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray,
) -> Words:
    """Hash each run of bytes selected by ``word_mask``, also splitting at ``split_points``."""
    before = np.concatenate([[False], word_mask])
    after = np.concatenate([word_mask, [False]])
    is_boundary = before ^ after
    is_boundary[split_points] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return Words(
        _span_hashes(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = uint64_windows(data)
    hashes = mix(
        keep_prefix_bytes(blocks[starts], lengths)
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = keep_prefix_bytes(
        blocks[starts[span_ids] + offsets], lengths[span_ids] - offsets
    )
    tail_blocks = mix(tail_blocks - offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes
