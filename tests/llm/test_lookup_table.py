"""Test the flat lookup table against a Python dict."""

from __future__ import annotations

import numpy as np
import pytest

from assayer.llm.lookup_table import LookupTable


@pytest.mark.parametrize("size", [0, 1, 2, 3, 64, 5000])
def test_lookups_match_dict(size):
    rng = np.random.default_rng(size)
    candidates = np.r_[
        0, -1, -(2**63), 2**63 - 1, rng.integers(-(2**62), 2**62, 2 * size)
    ]
    keys = candidates[:size]
    rows = rng.random((size, 2), np.float32)
    rows_by_key = dict(zip(keys.tolist(), rows.tolist()))
    lookup_keys = rng.permutation(np.tile(candidates, 2))
    table = LookupTable.build(keys, rows, default=7)
    assert table.get(lookup_keys).tolist() == [
        rows_by_key.get(key, [7, 7]) for key in lookup_keys.tolist()
    ]
    assert table.get(lookup_keys[:0]).shape == (0, 2)
