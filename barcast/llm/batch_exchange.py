"""Distributed exchange clustering of a bigram table (based on Uszkoreit and Brants, 2008).

Bigrams are stored as per-unit adjacency lists. Executors aggregate them by class and find the best
move for each unit in a batch. Only the class bigram counts and the class assignments (one byte per
unit) are broadcast.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import Entries, sizes_to_segment_ids, aggregate_counts
from barcast.llm.bigram_table import (
    PACK_SCHEMA,
    iter_bigram_chunks,
    encode_bigram_keys,
    pack_bigrams,
    decode_bigram_keys,
)
from barcast.llm.word_classes import (
    BOUNDARY,
    MIN_GAIN,
    count_class_bigrams,
    exchange_clustering,
    log_likelihood_gain,
    compute_move_gains,
)
from barcast.runtime import new_scratch_folder, ship_package
from barcast.worker import tune_worker

_NUM_BATCHES = 3
_SEED_UNITS = 1024
_NEIGHBOURS_PER_TASK = 1 << 21
_UNITS_PER_BLOCK = 2048
_NEIGHBOURS_PER_BLOCK = 1 << 18


class _Block(NamedTuple):
    """Adjacency lists: ``sizes`` splits ``others`` into each unit's successors, then predecessors."""

    units: np.ndarray
    sizes: np.ndarray
    others: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, units: bytes, sizes: bytes, others: bytes, counts: bytes) -> "_Block":
        arrays = [np.frombuffer(buffer, np.int32) for buffer in (units, sizes, others)]
        return cls(*arrays, np.frombuffer(counts, f"u{len(counts) // len(arrays[-1])}"))


def cluster_units(
    bigrams: DataFrame, n_units: int, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    ``bigrams`` is a materialized table with a ``count`` per ``left`` and ``right``, either as plain
    rows or in the packed format of ``bigram_table``.

    Each sweep evaluates every class for every unit, until no unit moves or ``max_sweeps`` is
    reached. Units should be numbered by descending frequency, which gives a better initialization.
    """
    ship_package(bigrams.sparkSession)
    seed_counts, n_bigrams = _count_top_unit_bigrams(
        bigrams, min(_SEED_UNITS + 1, n_units)
    )
    classes, pairs = _init_classes(seed_counts, n_units, n_classes, max_sweeps)
    batches = _build_neighbour_blocks(bigrams, n_bigrams)
    for _ in range(max_sweeps):
        prev_classes = classes
        for batch in batches:
            classes, pairs = _run_exchange_step(batch, classes, pairs)
        if np.array_equal(prev_classes, classes):
            break
    return classes, pairs


def _count_top_unit_bigrams(bigrams: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Return the count matrix of the first ``size`` units and the number of distinct bigrams.

    The last row and column also aggregate all remaining units.
    """

    def iter_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for keys, counts in iter_bigram_chunks([batch]):
            left, right = (
                np.minimum(unit_ids, size - 1) for unit_ids in decode_bigram_keys(keys)
            )
            yield left * size + right, counts
            yield np.array([size * size]), len(keys)

    totals = aggregate_counts(bigrams, iter_entries, size * size + 1)
    return totals[:-1].reshape(size, size), int(totals[-1])


def _init_classes(
    seed_counts: np.ndarray, n_units: int, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return initial classes and their bigram counts, clustering all non-seed units as one."""
    classes = exchange_clustering(seed_counts, n_classes, max_sweeps)
    downcast = classes.astype(np.min_scalar_type(n_classes))
    padded = np.pad(downcast, (0, n_units - len(seed_counts)), "edge")
    return padded, count_class_bigrams(seed_counts, classes, n_classes)


def _build_neighbour_blocks(bigrams: DataFrame, n_bigrams: int) -> list[DataFrame]:
    """Write the adjacency blocks to Parquet and return one DataFrame per batch of units."""
    spark = bigrams.sparkSession
    tasks_per_batch = math.ceil(2 * n_bigrams / (_NUM_BATCHES * _NEIGHBOURS_PER_TASK))
    n_tasks = _NUM_BATCHES * max(tasks_per_batch, 1)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each bigram in both directions, keyed by segment (two per unit) and neighbour."""
        for keys, counts in iter_bigram_chunks(batches):
            left, right = decode_bigram_keys(keys)
            for is_predecessor, (units, neighbours) in enumerate(
                [(left, right), (right, left)]
            ):
                is_movable = units != BOUNDARY
                edge_keys = encode_bigram_keys(2 * units + is_predecessor, neighbours)
                yield pack_bigrams(
                    edge_keys[is_movable],
                    counts[is_movable],
                    units[is_movable] % n_tasks,
                )

    partitioned_df = bigrams.mapInArrow(emit_edges, PACK_SCHEMA).repartitionById(
        n_tasks, "part"
    )
    blocks = partitioned_df.mapInArrow(
        _pack_blocks,
        "units binary, sizes binary, others binary, counts binary, batch long",
    )
    path = new_scratch_folder(spark, "table")
    blocks.write.partitionBy("batch").parquet(path)
    stored_df = spark.read.schema(blocks.schema).parquet(path)
    return [
        stored_df.filter(F.col("batch") == batch).drop("batch")
        for batch in range(_NUM_BATCHES)
    ]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    downcast_chunks = [
        (
            (keys >> 32).astype(np.uint32),
            keys.astype(np.int32),
            _downcast_counts(counts),
        )
        for keys, counts in iter_bigram_chunks(batches, _NEIGHBOURS_PER_BLOCK)
    ]
    if not downcast_chunks:
        return
    segments, neighbours, counts = map(np.concatenate, zip(*downcast_chunks))
    del downcast_chunks
    # Sorting packed (segment ID, row index) keys is several times faster than an argsort.
    sort_keys = np.left_shift(segments, 32, dtype=np.int64)
    del segments
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint32)
    sort_keys.sort()
    for block_keys in _split_at_unit_boundaries(sort_keys):
        segments, rows = decode_bigram_keys(block_keys)
        units = np.unique(
            np.append(segments[:-1][segments[:-1] != segments[1:]], segments[-1]) >> 1
        )
        ends = np.searchsorted(segments, (2 * units[:, None] + [1, 2]).ravel())
        units_and_sizes = (
            array.astype(np.int32) for array in (units, np.diff(ends, prepend=0))
        )
        block = _Block(
            *units_and_sizes, neighbours[rows], _downcast_counts(counts[rows])
        )
        packed = {name: [values.tobytes()] for name, values in block._asdict().items()}
        yield pa.record_batch(packed | {"batch": [int(units[0]) % _NUM_BATCHES]})


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _split_at_unit_boundaries(sorted_keys: np.ndarray) -> Iterator[np.ndarray]:
    """Split sorted keys at unit boundaries once a block reaches the unit or neighbour limit.

    The first units are the most frequent, so a unit limit alone would put most neighbours in a
    single skewed block.
    """
    while len(sorted_keys):
        units = sorted_keys[:_NEIGHBOURS_PER_BLOCK] >> 33
        last_unit = units[np.diff(units, prepend=-1) != 0][:_UNITS_PER_BLOCK][-1]
        block_keys, sorted_keys = np.split(
            sorted_keys, [np.searchsorted(sorted_keys, (last_unit + 1) << 33)]
        )
        yield block_keys


def _run_exchange_step(
    batch: DataFrame, classes: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign the units in ``batch`` and return the updated classes and class bigram counts.

    Moves that individually increase the likelihood can decrease it when combined. In that case the
    step retries with the best half of the moves, repeatedly, and defers the rest to the next sweep.
    """
    moves = _map_and_collect(
        batch, _find_best_moves, "unit int, target long, gain double", classes, pairs
    )
    moves = moves.sort_by([("gain", "descending"), ("unit", "ascending")])
    while len(moves):
        new_classes = classes.copy()
        new_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        cell_deltas = _map_and_collect(
            batch,
            _compute_bigram_deltas,
            "cell long, change double",
            classes,
            new_classes,
            len(pairs),
        )
        delta = np.bincount(
            cell_deltas["cell"].to_numpy(), cell_deltas["change"].to_numpy(), pairs.size
        )
        delta = delta.reshape(pairs.shape)
        if log_likelihood_gain(pairs, delta) > 0:
            return new_classes, pairs + delta
        moves = moves.slice(0, len(moves) // 2)
    return classes, pairs


def _map_and_collect(batch: DataFrame, func: Callable, schema: str, *state) -> pa.Table:
    """Broadcast ``state``, run ``func(blocks, *state)`` on each partition, and collect the rows."""
    broadcast_state = batch.sparkSession.sparkContext.broadcast(state)

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tune_worker()
        blocks = (
            _Block.read(**row)
            for record_batch in record_batches
            for row in record_batch.to_pylist()
        )
        return func(blocks, *broadcast_state.value)

    try:
        return batch.mapInArrow(map_partition, schema).toArrow()
    finally:
        broadcast_state.destroy()


def _find_best_moves(
    blocks: Iterator[_Block], classes: np.ndarray, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_classes = len(pairs)
    for units, sizes, neighbours, counts in blocks:
        segments = sizes_to_segment_ids(sizes)
        is_self_loop = neighbours == np.repeat(np.repeat(units, 2), sizes)
        cells = segments * (n_classes + 1) + np.where(
            is_self_loop, n_classes, classes[neighbours]
        )
        sums = np.bincount(cells, counts, len(sizes) * (n_classes + 1)).reshape(
            len(units), 2, -1
        )
        gains = compute_move_gains(
            pairs, classes[units], sums[:, 0, :-1], sums[:, 1, :-1], sums[:, 0, -1:]
        )
        targets = 1 + gains[:, 1:].argmax(axis=1)
        best_gains = gains[:, 1:].max(axis=1)
        moves = pa.record_batch({"unit": units, "target": targets, "gain": best_gains})
        yield moves.filter(best_gains > MIN_GAIN)


def _compute_bigram_deltas(
    blocks: Iterator[_Block], old: np.ndarray, new: np.ndarray, n_classes: int
) -> Iterator[pa.RecordBatch]:
    """Yield class bigram count deltas. If both units moved, only the left one counts the bigram."""
    has_moved = old != new
    delta = np.zeros(n_classes**2)
    for units, sizes, neighbours, counts in blocks:
        segment_mask = np.repeat(has_moved[units], 2)
        edge_mask = np.repeat(segment_mask, sizes)
        segments = sizes_to_segment_ids(sizes * segment_mask)
        sources = units[segments >> 1]
        is_predecessor = (segments & 1) == 1
        neighbours = neighbours[edge_mask]
        counts = counts[edge_mask] * ~(is_predecessor & has_moved[neighbours])
        left = np.where(is_predecessor, neighbours, sources)
        right = np.where(is_predecessor, sources, neighbours)
        for classes, sign in (new, 1), (old, -1):
            cells = classes[left].astype(np.int64) * n_classes + classes[right]
            delta += sign * np.bincount(cells, counts, len(delta))
    nonzero = np.flatnonzero(delta)
    yield pa.record_batch({"cell": nonzero, "change": delta[nonzero]})
