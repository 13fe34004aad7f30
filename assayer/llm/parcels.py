"""Join texts to a large term table and sum the term values per text, with low disk usage.

Shuffling one row per term would take several times the space of the texts. Instead, both sides are
partitioned by term hash into buckets (the ``parcel`` column) and shuffled as compressed arrays. A
Bloom filter drops most terms missing from the table. False positives find no match and affect no sum.

A text gets a partial sum from every bucket that contains one of its terms, so the bucket count
scales with the table rather than the texts, and partial sums are also shuffled as compressed arrays.
The term table is bucketed on disk, so the join does not shuffle it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.frames import union_all
from assayer.llm.arrays import find_run_starts, mix64, iter_values
from assayer.session import overridden
from assayer.sources.scratch import ScratchDirectory

# Settings for steps that materialize their result. Spark would otherwise keep all of their shuffle
# files until the next garbage collection.
SPARING_DISK = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# By default, Spark uses a bucketed scan only for a join or an aggregate, not for a union.
_BY_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}

_PARCEL_TERMS = 1 << 19
_TERMS_AT_ONCE = 1 << 18

# Terms per 64-bit Bloom filter block, and the block limit that caps the filter at 32 MB.
_TERMS_PER_CELL, _MAX_CELLS = 10, 1 << 22

# Texts are joined to a large table in multiple passes, with only one pass's shuffle on disk at a time.
_TERMS_PER_TURN, _MAX_TURNS = 1 << 20, 3

_SCHEMA = "parcel int, shape array<int>, data binary"

# Payload types of a serialized table (terms, lookups, partial sums), in read order within a bucket.
_TERMS, _ASKS, _SUMS = range(3)

# Takes a batch of texts and yields arrays of the text index, kind and key of each term.
# It may also yield ``PartialSums`` in between.
TermFinder = Callable[[Iterable[str]], Iterator[tuple[np.ndarray, ...]]]


class PartialSums(NamedTuple):
    """Integer sums that need no term lookup, with one row per sum and one column per text index."""

    texts: np.ndarray
    figures: np.ndarray


class TermBuckets(NamedTuple):
    """``size`` terms stored in at most ``parcels`` rows, with their broadcast Bloom filter."""

    rows: DataFrame
    size: int
    parcels: int
    screen: Broadcast


def pack_terms(terms: DataFrame, size: int) -> TermBuckets:
    """Bucket and store ``size`` rows with a unique ``(kind, key)`` and integer ``yes`` and ``no``."""
    spark = terms.sparkSession
    num_buckets = max(spark.sparkContext.defaultParallelism, size // _PARCEL_TERMS + 1)
    num_blocks = max(min(size // _TERMS_PER_CELL, _MAX_CELLS) // num_buckets, 1)

    def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            kinds, keys, yes, no = (column.to_numpy() for column in batch.columns)
            yield np.stack([_hash_terms(kinds, keys), yes, no - yes])

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_rows(batches), itemgetter("parcel")):
            table = np.hstack(list(map(_deserialize_table, rows)))
            table = table[:, np.argsort(table[0])]
            bloom = np.zeros(num_blocks, np.int64)
            np.bitwise_or.at(
                bloom,
                _bucket_index(table[0], num_buckets * num_blocks) % num_blocks,
                _bloom_bits(table[0]),
            )
            yield _serialize_tables([bucket], [table]).append_column(
                "screen", pa.array([bloom.tobytes()])
            )

    serialized_df = terms.select("kind", "key", "yes", "no").mapInArrow(
        lambda batches: _partition_tables(encode_terms(batches), num_buckets), _SCHEMA
    )
    partitioned_df = serialized_df.repartitionById(
        num_buckets, "parcel"
    ).sortWithinPartitions("parcel")
    merged_df = partitioned_df.mapInArrow(merge_buckets, f"{_SCHEMA}, screen binary")
    buckets_df = ScratchDirectory(spark, "terms").keep_bucketed(
        merged_df, num_buckets, "parcel"
    )
    bloom = np.zeros((num_buckets, num_blocks), np.int64)
    for bucket, bits in buckets_df.select("parcel", "screen").collect():
        bloom[bucket] = np.frombuffer(bits, np.int64)
    return TermBuckets(
        buckets_df.drop("screen"),
        size,
        num_buckets,
        spark.sparkContext.broadcast(bloom.ravel()),
    )


def sum_terms(
    texts: DataFrame,
    find_terms: TermFinder,
    terms: TermBuckets,
    scratch: ScratchDirectory,
    extra_columns: Sequence[str] = (),
    at_once: bool = False,
) -> DataFrame:
    """Sum ``yes`` and ``no`` over the stored terms found in each text, grouped by ``text_hash``.

    Any ``PartialSums`` from ``find_terms`` are added to these two sums and populate ``extra_columns``.
    ``at_once`` forces a single pass, for texts that have about as many terms as the table or fewer.
    """
    buckets_df, size, num_buckets, bloom = terms
    column_names = ["text_hash", "yes", "no", *extra_columns]
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = bloom.value
        buffers = {_ASKS: _TableBuffer(), _SUMS: _TableBuffer()}

        def flush(payload_type: int) -> pa.RecordBatch:
            rows = _partition_by_hash(
                buffers[payload_type].take(), int(payload_type == _ASKS), num_buckets
            )
            return rows.append_column(
                "role", pa.array(np.full(len(rows), payload_type, np.int32))
            )

        for batch in batches:
            text_hashes = batch["text_hash"].to_numpy()
            for result in find_terms(iter_values(batch["text"])):
                if isinstance(result, PartialSums):
                    buffers[_SUMS].add(
                        np.vstack([text_hashes[result.texts], result.figures])
                    )
                else:
                    text_indices = result[0]
                    hashes = _hash_terms(*result[1:])
                    may_match = (
                        _bloom_bits(hashes)
                        & ~blocks.take(_bucket_index(hashes, len(blocks)))
                        == 0
                    )
                    buffers[_ASKS].add(
                        np.stack(
                            [text_hashes[text_indices[may_match]], hashes[may_match]]
                        )
                    )
                yield from (
                    flush(payload_type)
                    for payload_type, buffer in buffers.items()
                    if buffer.is_full()
                )
        yield from (
            flush(payload_type)
            for payload_type, buffer in buffers.items()
            if buffer.size
        )

    def look_up_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield partial sums. As in the term table, ``no`` is encoded as a small delta from ``yes``."""
        for row in _rows(batches):
            payload = _deserialize_table(row)
            if row["role"] == _TERMS:
                table = payload
            elif row["role"] == _SUMS:
                payload[2] -= payload[1]
                yield payload
            else:
                # The Bloom filter rejects all lookups for an empty bucket, so ``table`` is set here.
                text_hashes, hashes = payload
                candidates = table.take(
                    np.searchsorted(table[0], hashes), axis=1, mode="clip"
                )
                starts = find_run_starts(text_hashes)
                sums = np.zeros((len(column_names), len(starts)), np.int64)
                sums[0] = text_hashes[starts]
                sums[1:3] = np.add.reduceat(
                    candidates[1:] * (candidates[0] == hashes), starts, axis=1
                )
                yield sums.compress(sums[1:3].any(axis=0), axis=1)

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_tables(look_up_terms(batches), num_partitions)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in _sum_by_key(map(_deserialize_table, _rows(batches))):
            sums[2] += sums[1]
            yield pa.record_batch(list(sums), column_names)

    def join_and_aggregate(split_df: DataFrame) -> DataFrame:
        lookups_df = split_df.mapInArrow(
            build_lookups, f"{_SCHEMA}, role int"
        ).repartition(num_buckets, "parcel")
        return scratch.keep(
            buckets_df.withColumn("role", F.lit(_TERMS))
            .unionByName(lookups_df)
            # Spark skips this shuffle when it detects that both sides are already co-partitioned.
            .repartition(num_buckets, "parcel")
            .sortWithinPartitions("parcel", "role")
            .mapInArrow(emit_partial_sums, _SCHEMA)
            .repartitionById(num_partitions, "parcel")
            .mapInArrow(
                merge_partial_sums, ", ".join(f"{name} bigint" for name in column_names)
            )
            .groupBy("text_hash")
            .agg(*(F.sum(name).alias(name) for name in column_names[1:]))
        )

    num_passes = 1 if at_once else min(size // _TERMS_PER_TURN + 1, _MAX_TURNS)
    splits = (
        texts.filter(f"pmod(text_hash, {num_passes}) = {index}")
        for index in range(num_passes)
    )
    with overridden(texts.sparkSession, _BY_BUCKET):
        return union_all(map(join_and_aggregate, splits))


class _TableBuffer:
    """Buffers tables until they have enough columns to be worth sorting."""

    def __init__(self) -> None:
        self._tables: list[np.ndarray] = []
        self.size = 0

    def add(self, table: np.ndarray) -> None:
        if table.size:
            self._tables.append(table)
            self.size += table.shape[1]

    def is_full(self) -> bool:
        return self.size >= _TERMS_AT_ONCE

    def take(self) -> np.ndarray:
        tables, self._tables, self.size = self._tables, [], 0
        return np.hstack(tables)


def _hash_terms(kinds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64)).view(np.int64) + kinds


def _bucket_index(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges."""
    return (hashes >> 32 & 0xFFFFFFFF) * num_buckets >> 32


def _bloom_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each hash sets in its Bloom filter block."""
    return 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)


def _partition_tables(
    tables: Iterable[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition the tables' columns into serialized buckets by the hashes in row 0."""
    return (
        _partition_by_hash(table, 0, num_buckets) for table in _coalesce_tables(tables)
    )


def _partition_by_hash(table: np.ndarray, by: int, num_buckets: int) -> pa.RecordBatch:
    """Bucket and serialize columns by the hashes in row ``by``, keeping runs in row 0 contiguous."""
    bucket_ids = _bucket_index(table[by], num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = (
        np.argsort(bucket_ids, kind="stable")
        if by
        else np.argsort(table[0].view(np.uint64))
    )
    starts = find_run_starts(bucket_ids[order])
    return _serialize_tables(
        bucket_ids[order[starts]], np.split(table.take(order, 1), starts[1:], axis=1)
    )


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = _TableBuffer()
    for table in tables:
        buffer.add(table)
        if buffer.is_full():
            yield buffer.take()
    if buffer.size:
        yield buffer.take()


def _sum_by_key(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum columns by the key in row 0. Output keys repeat only if distinct keys fill the buffer."""
    buffer = _TableBuffer()
    for table in _coalesce_tables(tables):
        buffer.add(table)
        table = buffer.take()
        table = table.take(np.argsort(table[0]), axis=1)
        starts = find_run_starts(table[0])
        buffer.add(
            np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])
        )
        if buffer.is_full():
            yield buffer.take()
    if buffer.size:
        yield buffer.take()


def _serialize_tables(
    bucket_ids: Iterable[int], tables: list[np.ndarray]
) -> pa.RecordBatch:
    """Serialize each table to one row. Delta encoding row 0 and byte shuffling improve compression."""

    def compress(table: np.ndarray) -> bytes:
        encoded = table.astype("<i8", order="C")
        encoded[0, 1:] -= table[0, :-1]
        return pa.compress(
            encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
        )

    shapes = pa.array([table.shape for table in tables], pa.list_(pa.int32()))
    columns = [
        pa.array(bucket_ids, pa.int32()),
        shapes,
        pa.array(list(map(compress, tables))),
    ]
    return pa.record_batch(columns, ["parcel", "shape", "data"])


def _deserialize_table(row: dict) -> np.ndarray:
    data = pa.decompress(row["data"], 8 * int(np.prod(row["shape"])), "zstd")
    table = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8")
    table = table.reshape(row["shape"])
    table[0] = np.cumsum(table[0])
    return table


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in iter_values(batch))
