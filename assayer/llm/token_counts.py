"""Exact token counting with a finite-state transducer, vectorized over chunks of text.

The texts in a batch are concatenated and split into fixed-size chunks, regardless of text
boundaries. Each chunk maps a start state to an end state and a token count. These maps are computed
for all chunks at once and composed with a parallel prefix scan (Hillis and Steele, 1986), so one
long text parallelizes as well as many short ones. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.arrays import to_code_points, iter_values
from assayer.llm.columns import sanitize_text
from assayer.llm.transducer import BOUNDARY, COUNT_BITS, START, Transducer, Vocabulary

CHUNK = 128

# Number of preceding symbols used to guess a chunk's start state.
_LOOK_BACK = 16
_SYMBOLS_AT_ONCE = 1 << 19


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column of that name.

    BOS and EOS tokens are not counted, and special token names are treated as plain text. Null or
    empty text has zero tokens. Long texts are never truncated.
    """
    prefix = vocabulary.prefix
    # Workers reuse a broadcast across tasks, so it also caches the transitions compiled so far.
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        {"ranks": vocabulary.ranks}
    )

    @F.arrow_udf("bigint")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        cache = broadcast_cache.value
        if "transducer" not in cache:
            cache["transducer"] = Transducer(cache["ranks"])
        prefixed = (text and prefix + text for text in iter_values(texts))
        return pa.array(
            count_tokens_per_text(cache["transducer"], prefixed, len(texts))
        )

    return docs.withColumn("n_tokens", count_batch_tokens(sanitize_text()))


def count_tokens_per_text(
    transducer: Transducer, texts: Iterable[str], size: int
) -> np.ndarray:
    """Return the token count of each text. ``size`` is the number of texts."""
    totals, state = np.zeros(size, np.int64), START
    for text_indices, segments in _iter_symbol_batches(transducer, texts):
        ends = np.cumsum([len(segment) for segment in segments])
        chunks = np.concatenate(
            [*segments, np.full(-ends[-1] % CHUNK, BOUNDARY, np.int32)]
        )
        entries, prefix_counts = _run_transducer(
            transducer, chunks.reshape(-1, CHUNK), transducer.trimmed(state)
        )
        end_chunks, offsets = np.divmod(ends - 1, CHUNK)
        partial_counts = (
            entries[end_chunks]
            .astype(np.int8)
            .sum(1, where=np.arange(CHUNK) <= offsets[:, None])
        )
        np.add.at(
            totals,
            text_indices,
            np.diff(prefix_counts[end_chunks] + partial_counts, prepend=0),
        )
        state = entries[end_chunks[-1], offsets[-1]] >> COUNT_BITS
    return totals


def _iter_symbol_batches(
    transducer: Transducer, texts: Iterable[str]
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield size-limited batches of symbol segments, with each segment's source text index."""
    boundary = np.array([BOUNDARY], np.int32)
    text_indices, segments, size = [], [], 0
    for index, text in enumerate(texts):
        text_indices.append(index)
        segments.append(boundary)
        for start in range(0, len(text), _SYMBOLS_AT_ONCE):
            code_points = to_code_points(text[start : start + _SYMBOLS_AT_ONCE])
            text_indices.append(index)
            segments.append(transducer.symbols.take(code_points))
            size += len(code_points)
            if size >= _SYMBOLS_AT_ONCE:
                yield text_indices, segments
                text_indices, segments, size = [], [], 0
    if text_indices:
        yield text_indices, segments


def _run_transducer(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run from ``state``; return each symbol's table entry and the token count before each chunk.

    A lane is a speculative run of one chunk from one start state. Each chunk begins with a lane for
    a guessed state, and lanes are added until they cover every end state of the previous chunk.
    """
    symbols = np.ascontiguousarray(chunks.T)
    lookback_entries = _advance_lanes(
        transducer, np.full(len(chunks) - 1, START), symbols[-_LOOK_BACK:, :-1]
    )
    guesses = np.r_[state, lookback_entries[-1] >> COUNT_BITS].astype(np.int64)

    # A lane id packs the chunk index into the upper 32 bits and the start state into the lower 32.
    lanes = np.arange(len(chunks)) << 32 | guesses
    entries = _advance_lanes(transducer, guesses, symbols)
    while True:
        next_chunks = (lanes >> 32) + 1
        next_lanes = next_chunks << 32 | entries[-1] >> COUNT_BITS
        missing = np.setdiff1d(next_lanes[next_chunks < len(chunks)], lanes)
        if not len(missing):
            break
        if len(lanes) > len(chunks):
            missing = np.setdiff1d(_share_states_by_guess(missing, guesses), lanes)
        lanes = np.concatenate([lanes, missing])
        entries = np.hstack(
            [entries, _advance_lanes(transducer, missing, symbols[:, missing >> 32])]
        )

    order = np.argsort(lanes)
    successors = np.r_[order, len(lanes)][np.searchsorted(lanes[order], next_lanes)]
    token_counts = entries.astype(np.int8).sum(axis=0, dtype=np.int32)
    lane_path, prefix_counts = _prefix_scan(successors, token_counts, len(chunks))
    return entries.take(lane_path, axis=1).T, prefix_counts


def _advance_lanes(
    transducer: Transducer, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Step all lanes through the rows of ``symbols`` and return the table entries visited."""
    states = states.astype(np.int32)
    entries = np.empty(symbols.shape, np.int32)
    for position, row in enumerate(symbols):
        entries[position] = transducer.step(states, row)
        states = entries[position] >> COUNT_BITS
    return entries


def _share_states_by_guess(lanes: np.ndarray, guesses: np.ndarray) -> np.ndarray:
    """Propagate each lane's start state to all chunks with the same guessed state.

    Periodic text causes the same misprediction in all of those chunks.
    """
    corrections = set(
        zip(guesses[lanes >> 32].tolist(), lanes.astype(np.int32).tolist())
    )
    return np.concatenate(
        [np.flatnonzero(guesses == g) << 32 | state for g, state in corrections]
    )


def _prefix_scan(
    successors: np.ndarray, token_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the actual lane and preceding token count for each of ``size`` chunks, from lane 0.

    Uses pointer jumping: each step composes every map with the next, doubling both the jump length
    and the number of resolved chunks. An extra sentinel lane marks the end.
    """
    jumps = np.r_[successors, len(successors)]
    jump_counts = np.r_[token_counts, 0].astype(np.int64)
    path = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    while len(path) < size:
        path, prefix_counts = (
            np.r_[path, jumps[path]],
            np.r_[prefix_counts, prefix_counts + jump_counts[path]],
        )
        jumps, jump_counts = jumps[jumps], jump_counts + jump_counts[jumps]
    return path[:size], prefix_counts[:size]
