"""Suffix sorting of repetitive text by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short window whose rolling hash is below a threshold. The text is split into
*phrases*, each running from one trigger to the end of the next. The distinct phrases form the
*dictionary*, and their sequence is the *parse*; the more repetitive the text, the smaller both are.
No phrase suffix longer than a trigger is a prefix of another, so text suffixes can be sorted by the
remainder of their current phrase, with ties broken by the following suffix of the parse.
"""

import numpy as np

from foldcensus.llm.ragged import (
    uint64_windows,
    keep_prefix_bytes,
    run_lengths,
    run_starts,
)
from foldcensus.llm.words import GOLDEN_GAMMA

_TRIGGER_BYTES = 4
_MEAN_PHRASE_BYTES = 16


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte window by repeated doubling."""
    byte_hashes = (data + np.uint64(1)) * GOLDEN_GAMMA
    hashes, window_size = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-window_size] * np.uint64(
            pow(int(GOLDEN_GAMMA), window_size, 1 << 64)
        )
        doubled += hashes[window_size:]
        hashes, window_size = doubled, 2 * window_size
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + byte_hashes[window_size:]
            window_size = window_size + 1
    return hashes


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by their first ``depth`` bytes."""
    is_trigger = (
        rolling_hashes(text, _TRIGGER_BYTES)[1:] < (1 << 64) // _MEAN_PHRASE_BYTES
    )
    phrase_starts = np.append(0, np.flatnonzero(is_trigger) + 1)
    phrase_ends = np.append(phrase_starts[1:] + _TRIGGER_BYTES, len(text))
    windows = uint64_windows(text)
    parse = _string_ranks(windows, phrase_starts, phrase_ends - phrase_starts)
    # Map each distinct phrase to one representative occurrence.
    dictionary = np.empty(len(parse), np.int64)
    dictionary[parse] = np.arange(len(parse))

    phrase_indices = np.searchsorted(phrase_starts, starts, "right") - 1
    entries = dictionary[parse[phrase_indices]]
    dict_positions = phrase_starts[entries] + starts - phrase_starts[phrase_indices]
    suffix_lookup = np.zeros(len(text), np.int32)
    suffix_lookup[dict_positions] = np.minimum(
        phrase_ends[entries] - dict_positions, depth
    )
    suffix_starts = np.flatnonzero(suffix_lookup > 0)
    suffix_lookup[suffix_starts] = _string_ranks(
        windows, suffix_starts, suffix_lookup[suffix_starts]
    )

    next_ranks = np.append(_suffix_ranks(parse, depth) + 1, 0)[phrase_indices + 1]
    return np.argsort(suffix_lookup[dict_positions].astype(np.int64) << 32 | next_ranks)


def equals_previous(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the starts whose ``length`` bytes equal those at the previous start."""
    windows = uint64_windows(text)
    candidates = np.arange(1, len(starts))
    # Adjacent sorted suffixes share a prefix, so compare from the end to find mismatches sooner.
    for offset in [*range(length - 8, 0, -8), 0]:
        difference = (
            windows[starts[candidates] + offset]
            ^ windows[starts[candidates - 1] + offset]
        )
        candidates = candidates[keep_prefix_bytes(difference, length) == 0]
    is_equal = np.zeros(len(starts), bool)
    is_equal[candidates] = True
    return is_equal


def _string_ranks(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each string by how many sort before it, refining ties four bytes at a time."""
    ranks = np.zeros(len(starts), np.int64)
    tied, offset = np.arange(len(starts)), 0
    while len(tied):
        remaining = np.minimum(lengths[tied] - offset, 5)
        chunks = (
            keep_prefix_bytes(windows[starts[tied] + offset], remaining).byteswap()
            >> 32
        ).view(np.int64)
        tied = _refine_ranks(ranks, tied, chunks << 3 | remaining)
        offset += 4
        tied = tied[lengths[tied] > offset]
    return ranks


def _suffix_ranks(parse: np.ndarray, depth: int) -> np.ndarray:
    """Rank the parse's suffixes by at least ``depth`` leading phrases, using prefix doubling."""
    ranks = np.append(parse, -1)
    tied = np.arange(len(parse))
    prefix_length = 1
    while len(tied) and prefix_length < depth:
        tied = _refine_ranks(
            ranks, tied, ranks.take(tied + prefix_length, mode="clip") + 1
        )
        prefix_length *= 2
    return ranks[:-1]


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` in place using 35-bit ``keys``. Return the indices still tied."""
    sort_keys = ranks[tied] << 35 | keys
    order = np.argsort(sort_keys)
    tied, sort_keys = tied[order], sort_keys[order]
    old_starts = run_starts(sort_keys >> 35)
    new_starts = run_starts(sort_keys)
    sizes = run_lengths(new_starts, len(tied))
    ranks[tied] += np.repeat(new_starts, sizes) - np.repeat(
        old_starts, run_lengths(old_starts, len(tied))
    )
    return tied[np.repeat(sizes > 1, sizes)]
