"""Utilities for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    return np.diff(starts, append=total_length)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset from 0 through ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def keep_prefix_bytes(windows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Zero all but the first ``n_bytes`` bytes of each value from :func:`uint64_windows`."""
    return windows & _PREFIX_MASKS.take(n_bytes, mode="clip")
