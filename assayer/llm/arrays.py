"""Executor-side helpers for Arrow batches and NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this many bytes to bound memory usage.
CHUNK_BYTES = 1 << 17

_ROWS_PER_BATCH = 64
_WHITE_SPACE = re.compile(rb"\s")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def iter_values(array: pa.Array) -> Iterator:
    """Yield the elements of an Arrow array as Python values, converting one batch at a time."""
    for start in range(0, len(array), _ROWS_PER_BATCH):
        yield from array.slice(start, _ROWS_PER_BATCH).to_pylist()


def to_list_array(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_letters(text: str) -> bytes:
    """Return the text as lowercase UTF-8, with non-letter ASCII characters replaced by spaces."""
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE)


def iter_text_chunks(data: bytes) -> Iterator[bytes]:
    """Yield the full text in chunks, splitting at ASCII whitespace."""
    start = 0
    while start < len(data):
        boundary = _WHITE_SPACE.search(data, start + CHUNK_BYTES)
        end = boundary.end() if boundary else len(data)
        yield data[start:end]
        start = end


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Split the text on ASCII whitespace and yield its words in order, one list per chunk."""
    return filter(None, map(bytes.split, iter_text_chunks(data)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
