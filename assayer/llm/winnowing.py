"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each n-gram of ``gram`` characters, and the minimum of every
``window`` consecutive hashes is selected, taking the rightmost on ties. Two texts with a common
substring of ``gram + window - 1`` characters are guaranteed to share a selected hash within it,
while a common substring shorter than ``gram`` never produces a match. Whitespace and ASCII case
are ignored.

Fingerprints are computed row by row, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import (
    to_code_points,
    to_list_array,
    find_run_starts,
    mix64,
    iter_values,
)
from assayer.llm.columns import sanitize_text

GRAM_SIZE = 25
WINDOW_SIZE = 40

_HASH_BASE = 0x9E3779B97F4A7C15
_CHARS_PER_CHUNK = 1 << 15
_MAX_WHITESPACE_CODE_POINT = 0x3000


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", fingerprint("text", gram, window).alias("fingerprint"))


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return the selected ``(hash, position)`` pairs of a text of any length, ordered by position.

    A position is the n-gram's zero-based offset in code points. A text too short for a full window
    yields its minimum hash, one shorter than an n-gram is hashed whole, and a null or blank text
    yields an empty array.
    """
    if min(gram, window) < 1:
        raise ValueError("gram and window must be positive")

    @F.arrow_udf("array<struct<hash: bigint, position: int>>")
    def winnow(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *map(_Winnower(gram, window).select, iter_values(texts))
        )
        fields = np.concatenate(hashes).view(np.int64), np.concatenate(positions)
        pairs = pa.StructArray.from_arrays(fields, ["hash", "position"])
        return to_list_array(pairs, [len(doc_hashes) for doc_hashes in hashes])

    return winnow(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return the first ``(left, right)`` positions of each hash common to both fingerprints.

    Pairs are ordered by left position. Both fingerprints must already be columns of the DataFrame.
    They are merged with a single sort, so long texts cost no more per hash than short ones.
    """

    def invert_position(entry: Column) -> Column:
        return entry.withField("position", F.bitwise_not(entry["position"]))

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        left_pos = F.bitwise_not(entry["position"])
        right_pos = next_entry["position"]
        is_match = (
            (entry["hash"] == next_entry["hash"]) & (left_pos >= 0) & (right_pos >= 0)
        )
        return F.when(
            is_match, F.struct(left_pos.alias("left"), right_pos.alias("right"))
        )

    # Bitwise NOT makes the left positions negative and reverses their order, so the first left and
    # first right occurrences of a hash are adjacent after sorting.
    merged = F.sort_array(F.concat(F.transform(left, invert_position), right))
    next_entries = F.slice(merged, 2, F.array_size(left) + F.array_size(right))
    return F.sort_array(
        F.array_compact(F.zip_with(merged, next_entries, match_adjacent))
    )


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's rightmost minimum, by width doubling."""
    minima = hashes
    indices = np.arange(len(hashes), dtype=np.int32)
    width = 1
    while width < window:
        step = min(width, window - width)
        take_right = minima[step:] <= minima[:-step]
        indices = np.maximum(indices[:-step], indices[step:] * take_right)
        minima = np.minimum(minima[step:], minima[:-step])
        width += step
    return indices[find_run_starts(indices)]


class _Winnower:
    """Selects fingerprint hashes for one text at a time, processing it in bounded-size chunks."""

    def __init__(self, gram: int, window: int) -> None:
        self._gram, self._window = gram, window
        self._passage = gram + window - 1
        max_buffer_size = _CHARS_PER_CHUNK + self._passage
        self._powers = np.cumprod(np.full(max_buffer_size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_buffer_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        # Offsets added to code points before hashing. Zero marks whitespace, which is skipped.
        chars = np.arange(_MAX_WHITESPACE_CODE_POINT + 2, dtype=np.uint32).view("U1")
        self._shifts = np.where(np.char.isspace(chars), 0, 1).astype(np.uint8)
        self._shifts[ord("A") : ord("Z") + 1] += ord("a") - ord("A")

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        values, char_positions = np.empty(0, np.uint32), np.empty(0, np.int32)
        hashes = [np.empty(0, np.uint64)]
        positions = [char_positions]

        def append_minima(gram: int, window: int) -> None:
            rolling_hashes = self._roll(values, gram)
            min_indices = window_minima(rolling_hashes, window)
            hashes.append(rolling_hashes[min_indices])
            positions.append(char_positions[min_indices])

        for start in range(0, len(text), _CHARS_PER_CHUNK):
            code_points = to_code_points(text[start : start + _CHARS_PER_CHUNK])
            shifts = self._shifts.take(code_points, mode="clip")
            non_space_indices = np.flatnonzero(shifts != 0)
            values = np.concatenate(
                [values[-self._passage :], (code_points + shifts)[non_space_indices]]
            )
            char_positions = np.concatenate(
                [char_positions[-self._passage :], non_space_indices + start],
                dtype=np.int32,
            )
            if len(values) >= self._passage:
                append_minima(self._gram, self._window)
        if 0 < len(values) < self._passage:
            gram = min(self._gram, len(values))
            append_minima(gram, len(values) - gram + 1)

        all_positions = np.concatenate(positions)
        unique_indices = find_run_starts(all_positions)
        return np.concatenate(hashes)[unique_indices], all_positions[unique_indices]

    def _roll(self, values: np.ndarray, gram: int) -> np.ndarray:
        """Compute Karp-Rabin rolling hashes modulo 2^64, in O(1) per n-gram using prefix sums."""
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._inverses[: len(values)], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[gram:] - prefix_sums[:-gram])
            * self._powers[gram - 1 : len(values)]
        )
