"""Compile a byte-pair encoding (BPE) tokenizer into a deterministic transducer that counts tokens.

A sequence of pieces is a valid encoding if and only if every adjacent pair, encoded on its own,
yields the same two pieces. The encoding of a prefix therefore ends in the unique piece that is a
suffix of it and can follow the last piece of the preceding text. A state stores that last piece and
the partial matches that can still be completed. The number of such states is finite.

Each transition carries the change in the token count of the text read so far. This delta is zero
or negative when a longer piece replaces shorter ones. The count is exact after every character, so
no final output is needed.

Few of the possible states occur in real text, so transitions are compiled lazily on first use, as
in regular expression engines. The table is reset when it grows too large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# The separator symbol between texts, and the initial state.
BOUNDARY = 0
START = 1

# A table entry packs the next state into the high bits and a signed count delta into the low byte.
COUNT_BITS = 8

SPACE = "▁"

# Symbols 1 to 4 represent characters that never merge and emit that many tokens or byte tokens.
_FIRST_MERGING = 5
_FIRST_TABLE_STATES = 1024
_MAX_TABLE_BYTES = 128 << 20


class Vocabulary(NamedTuple):
    """The merge rank of each piece (lowest merges first) and the prefix added to every text."""

    ranks: dict[str, float]
    prefix: str


class _Edge(NamedTuple):
    """A prefix or suffix of a piece, with the ranks of the merges that create and absorb it."""

    piece: str
    made: float
    absorbed: float


def read_sentencepiece(path: str) -> Vocabulary:
    """Load the vocabulary of a SentencePiece BPE model with byte fallback and no normalization."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = range(model.get_piece_size())
    regular_ids = (
        index for index in ids if not any(check(index) for check in special_checks)
    )
    ranks = {model.id_to_piece(index): -model.get_score(index) for index in regular_ids}

    probe = " A  ﬁ\t"
    prefix = model.normalize(probe).removesuffix(probe.replace(" ", SPACE))
    if prefix not in ("", SPACE) or sum(map(model.is_byte, ids)) != 256:
        raise ValueError(f"{path} normalizes its input or has no byte fallback")
    if not all(rank.is_integer() for rank in ranks.values()):
        raise ValueError(f"{path} is not a BPE model")
    return Vocabulary(ranks, prefix)


class MergeRules:
    """Adjacency rules for BPE pieces. Sets of pieces are bitmasks over the sorted vocabulary."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        piece_edges = {
            piece: edges
            for piece in sorted(ranks)
            if (edges := _derive_edges(piece, ranks))
        }
        self.pieces = list(piece_edges)
        self._right_edges = {piece: right for piece, (_, right) in piece_edges.items()}

        # Pieces that share a prefix are contiguous, so map each prefix to (first index, count).
        self.spans: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(self.pieces):
            for end in range(1, len(piece) + 1):
                first, size = self.spans.get(piece[:end], (index, 0))
                self.spans[piece[:end]] = first, size + 1

        # Map each piece to the pieces that have it as a left edge, by the rank that absorbs it.
        self._hosts: dict[str, dict[_Edge, int]] = defaultdict(lambda: defaultdict(int))
        for index, (left, _) in enumerate(piece_edges.values()):
            for edge in left:
                self._hosts[edge.piece][edge] |= 1 << (
                    index - self.spans[edge.piece][0]
                )

        # Map (left piece, next character) to the possible merges, as (right piece, rank).
        self._partners: dict[tuple[str, str], list[tuple[str, float]]] = defaultdict(
            list
        )
        for piece, rank in ranks.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_edges and piece[split:] in piece_edges:
                    self._partners[piece[:split], piece[split]].append(
                        (piece[split:], rank)
                    )
        self._threatened = lru_cache(1 << 16)(self._threatened)

    def followers(self, last_piece: str | None, first_char: str) -> int:
        """Return a mask of the pieces starting with ``first_char`` that can follow ``last_piece``.

        Bit 0 corresponds to the first piece that starts with ``first_char``.
        """
        allowed_mask = (1 << self.spans[first_char][1]) - 1
        for edge in self._right_edges.get(last_piece, ()):
            if (edge.piece, first_char) in self._partners:
                allowed_mask &= ~self._threatened(edge, first_char)
        return allowed_mask

    def _threatened(self, left: _Edge, first_char: str) -> int:
        """Return a mask of the pieces whose left edge would merge with ``left``.

        Two edges merge if both have been created and neither is absorbed by an earlier merge.
        """
        conflict_mask = 0
        for right_piece, rank in self._partners[left.piece, first_char]:
            offset = self.spans[right_piece][0] - self.spans[first_char][0]
            for right, piece_mask in self._hosts[right_piece].items():
                # Merges of equal rank are applied left to right.
                if (
                    max(rank, right.made) < left.absorbed
                    and max(rank, left.made) <= right.absorbed
                ):
                    conflict_mask |= piece_mask << offset
        return conflict_mask


class Transducer:
    """A lazily compiled transition table. A zero entry has not been compiled yet."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._rules = MergeRules(ranks)
        mergeable_chars = {
            char for piece in self._rules.pieces if len(piece) > 1 for char in piece
        }
        self._alphabet = sorted(mergeable_chars)
        self._width = _FIRST_MERGING + len(mergeable_chars)

        utf8_range_sizes = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        self.symbols = np.repeat(
            np.arange(1, _FIRST_MERGING, dtype=np.int32), utf8_range_sizes
        )
        self.symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self.symbols[list(map(ord, self._alphabet))] = np.arange(
            _FIRST_MERGING, self._width
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        self._clear()

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the table entry for each (state, symbol) pair, compiling any that are missing."""
        indices = states * self._width + symbols
        entries = self._table.take(indices)
        if not entries.all():
            missing = np.unique(indices[entries == 0])
            compiled = [
                self._compile(*divmod(index, self._width)) for index in missing.tolist()
            ]
            if len(self._states) * self._width > len(self._table):
                self._table.resize(
                    len(self._states) * 5 // 4 * self._width, refcheck=False
                )
            self._table[missing] = compiled
            entries = self._table.take(indices)
        return entries

    def trimmed(self, state_id: int) -> int:
        """Reset the table if it exceeds the size limit, and return the state's possibly new id."""
        if self._table.nbytes <= _MAX_TABLE_BYTES:
            return state_id
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def _clear(self) -> None:
        self._states: list[tuple] = [(), (None,)]
        self._numbers = {self._states[START]: START}
        self._table = np.zeros(_FIRST_TABLE_STATES * self._width, np.int32)

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, state_id: int, symbol: int) -> int:
        """Compile the table entry for one transition.

        A state is the last piece followed by the partial matches. Each holds the prefix read so
        far, a mask of candidate pieces, and the token count at its start minus the current count.
        """
        if symbol < _FIRST_MERGING:
            return START << COUNT_BITS | symbol
        char = self._alphabet[symbol - _FIRST_MERGING]
        spans = self._rules.spans
        pieces = self._rules.pieces
        last_piece, *partial_matches = self._states[state_id]

        extended = [(char, self._rules.followers(last_piece, char), 0)]
        for prefix, mask, count_offset in partial_matches:
            if span := spans.get(prefix + char):
                next_mask = mask >> (span[0] - spans[prefix][0]) & ((1 << span[1]) - 1)
                extended.append((prefix + char, next_mask, count_offset))
        pending = []
        for prefix, mask, count_offset in extended:
            if mask & 1 and pieces[spans[prefix][0]] == prefix:
                last_piece, delta, mask = prefix, count_offset + 1, mask ^ 1
            if mask:
                pending.append((prefix, mask, count_offset))
        next_state = (
            last_piece,
            *(
                (prefix, mask, count_offset - delta)
                for prefix, mask, count_offset in pending
            ),
        )
        return self._number(next_state) << COUNT_BITS | delta % (1 << COUNT_BITS)


def _derive_edges(
    piece: str, ranks: Mapping[str, float]
) -> tuple[list[_Edge], list[_Edge]] | None:
    """Replay a piece's merges and return its left and right edges, or None if it is unreachable."""
    parts = list(piece)
    if not all(part in ranks for part in parts):
        raise ValueError(f"the vocabulary lacks a character of {piece!r}")
    left = [(parts[0], -inf)]
    right = [(parts[-1], -inf)]
    last_rank = -inf
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(a + b, inf), pos) for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank == inf:
            return None
        if rank < last_rank:
            raise ValueError(f"{piece!r} ranks before one of its own parts")
        parts[pos : pos + 2], last_rank = [parts[pos] + parts[pos + 1]], rank
        if pos == 0:
            left.append((parts[0], rank))
        if pos == len(parts) - 1:
            right.append((parts[-1], rank))
    return tuple(
        [
            _Edge(*current, next_rank)
            for current, (_, next_rank) in pairwise([*side, ("", inf)])
        ]
        for side in (left, right)
    )
