"""A read-only map from 64-bit keys to numeric rows, stored in three flat arrays.

Keys are sorted by hash, and a directory stores the start offset of each hash prefix. This costs
about 12 bytes per key, and a lookup typically takes one or two probes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from assayer.llm.arrays import mix64

_MAX_HASH = np.uint64(2**64 - 1)


class LookupTable(NamedTuple):
    """Sorted hashes and their rows. A trailing sentinel stops probing and holds the default row."""

    hashes: np.ndarray
    rows: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray, default: float) -> LookupTable:
        """Build a table from distinct signed 64-bit keys and a matrix with one row per key."""
        hashes = mix64(keys.view(np.uint64))
        order = np.argsort(hashes)
        prefix_bits = max(len(keys) - 1, 1).bit_length()
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << (64 - prefix_bits)
        return cls(
            hashes=np.append(hashes[order], _MAX_HASH),
            rows=np.vstack([rows[order], np.full(rows.shape[1], default, rows.dtype)]),
            directory=np.searchsorted(hashes[order], prefixes).astype(np.int32),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or the default row if the key is missing."""
        query_hashes = mix64(keys.view(np.uint64))
        prefix_bits = (len(self.directory) - 1).bit_length()
        positions = self.directory.take(
            (query_hashes >> (64 - prefix_bits)).view(np.int64)
        ).astype(np.intp)
        pending = np.flatnonzero(self.hashes.take(positions) < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self.hashes.take(positions[pending]) < query_hashes[pending]
            ]
        return self.rows.take(
            np.where(self.hashes.take(positions) == query_hashes, positions, -1), axis=0
        )
