"""Bigram counts packed into binary rows, to avoid the overhead of one Spark row per bigram.

A pack is a row with the serialized ``keys`` and ``counts`` of many bigrams and their partition ID,
``part``. A key stores the left unit in its upper 32 bits and the right unit in its lower 32 bits.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.batches import splitmix64

PACK_SCHEMA = "part int, keys binary, counts binary"
BIGRAMS_PER_PARTITION = 1 << 21

_BIGRAMS_PER_CHUNK = 1 << 19
_STORED_BIGRAMS = 4096

BigramCounts = tuple[np.ndarray, np.ndarray]


def encode_bigram_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def decode_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32 & 0xFFFFFFFF, keys & 0xFFFFFFFF


def pack_bigrams(
    keys: np.ndarray, counts: np.ndarray, part_ids: np.ndarray
) -> pa.RecordBatch:
    """Build one pack per distinct partition ID, preserving the input order within each pack."""
    order = np.argsort(
        part_ids.astype(np.min_scalar_type(part_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(part_ids)
    nonempty_parts = np.flatnonzero(sizes)
    groups = np.split(order, np.cumsum(sizes[nonempty_parts]))[:-1]
    packed = {
        name: pa.array([values[indices].tobytes() for indices in groups], pa.binary())
        for name, values in (("keys", keys), ("counts", counts))
    }
    return pa.record_batch({"part": nonempty_parts.astype(np.int32), **packed})


def pack_by_hash(keys: np.ndarray, counts: np.ndarray, n_parts: int) -> pa.RecordBatch:
    """Hash-partition on the full key, co-locating equal bigrams without skew from frequent units."""
    return pack_bigrams(
        keys, counts, (splitmix64(keys.view(np.uint64)) % n_parts).view(np.int64)
    )


def pack_rows(df: DataFrame, n_parts: int) -> DataFrame:
    """Convert rows of ``left``, ``right`` and ``count`` to packs using ``pack_by_hash``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_bigram_chunks(batches):
            yield pack_by_hash(*_sum_by_key(keys, counts), n_parts)

    return df.select("left", "right", "count").mapInArrow(pack_partition, PACK_SCHEMA)


def iter_bigram_chunks(
    batches: Iterable[pa.RecordBatch], size: float = _BIGRAMS_PER_CHUNK
) -> Iterator[BigramCounts]:
    """Yield keys and counts from packs or plain rows, in chunks of about ``size`` bigrams."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for keys, counts in _unpack_batch(batch):
            buffer.append((keys, counts))
            n_buffered += len(keys)
            if n_buffered >= size:
                yield _concat_and_clear(buffer)
                n_buffered = 0
    if n_buffered:
        yield _concat_and_clear(buffer)


def sum_packs(packs: DataFrame, n_parts: int) -> DataFrame:
    """Aggregate the packs from ``pack_by_hash`` into a single count per bigram."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for chunk in iter_bigram_chunks(batches):
            keys, counts = _sum_by_key(*_concat_and_clear([(keys, counts), chunk]))
        yield pack_bigrams(keys, counts, np.arange(len(keys)) // _STORED_BIGRAMS)

    return (
        packs.repartitionById(n_parts, "part")
        .mapInArrow(sum_partition, PACK_SCHEMA)
        .drop("part")
    )


def _unpack_batch(batch: pa.RecordBatch) -> Iterator[BigramCounts]:
    if "keys" in batch.column_names:
        for pack in zip(batch["keys"], batch["counts"]):
            yield tuple(np.frombuffer(values.as_buffer(), np.int64) for values in pack)
    else:
        left, right, counts = (
            batch[name].to_numpy() for name in ("left", "right", "count")
        )
        yield encode_bigram_keys(left, right), counts


def _concat_and_clear(buffer: list[BigramCounts]) -> BigramCounts:
    """Concatenate the buffered arrays and clear the buffer to free their memory."""
    keys, counts = map(np.concatenate, zip(*buffer))
    buffer.clear()
    return keys, counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> BigramCounts:
    """Sum counts per key, in key order. A stable sort takes advantage of presorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)
