"""Deterministic global shuffle into shards of equal row count, using a Feistel permutation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import splitmix64
from barcast.llm.rows import nest_doc, row_key, unnest_doc
from barcast.operators.ranking import with_positions
from barcast.runtime import ship_package

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results
    are permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that ``forward`` maps to ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = splitmix64(np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
        return splitmix64(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in 0 ... {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & mask)
            # Swapping the halves back makes the network its own inverse under reversed keys.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing existing columns with those names.

    Rows are numbered from 0 by ``doc_id``, nulls first, with ties broken by content. For permuted
    row number ``p``, the shard is ``p % n_shards`` and the slot is ``p // n_shards``. Slots are
    therefore contiguous, shard sizes differ by at most one row, and the result is independent of
    input partitioning. Each duplicate row gets its own slot; texts, including nulls, pass through
    unchanged. With fewer rows than shards (or no rows), the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def permute(indices: pa.Array, row_counts: pa.Array) -> pa.Array:
        return pa.array(
            Permutation(row_counts[0].as_py(), seed).forward(indices.to_numpy())
        )

    # Duplicate rows are interchangeable, so break ties by input partition to avoid skew.
    keyed = nest_doc(
        docs, F.col("doc_id"), row_key(), F.spark_partition_id().alias("origin")
    )
    numbered = with_positions(keyed, [], ["doc_id", "row_key", "origin"])
    permuted = numbered.withColumn("place", permute("position", "n_rows"))
    return unnest_doc(
        permuted,
        row_number="position",
        shard=F.expr(f"int(place % {n_shards})"),
        slot=F.expr(f"place div {n_shards}"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new folder, with file name order matching slot order.

    Multiple tasks can write to one shard, so a small shard count doesn't limit parallelism.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
