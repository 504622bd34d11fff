"""Convert samples between Spark and NumPy, and tree-aggregate per-task results."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.binary import get_data_buffer
from barcast.runtime import ship_package, get_task_count
from barcast.schema import HISTORY_COLUMNS, SAMPLE_COLUMNS
from barcast.worker import tune_worker

# Maximum number of partial results merged by any one task or by the driver.
FAN_IN = 64

_PARTIAL_SCHEMA = "part bigint, total binary"


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric and fixed-length list columns into a matrix. Null numbers become NaN.

    Binary columns are decoded as packed float32 lists.
    """
    blocks = []
    for column in columns:
        n_rows, width = len(column), 1
        if pa.types.is_list(column.type):
            column, width = pc.list_flatten(column), _common_length(
                pc.list_value_length(column)
            )
        elif column.type in (pa.binary(), pa.large_binary()):
            width = _common_length(pc.binary_length(column)) // 4
            chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
            floats = [np.frombuffer(get_data_buffer(chunk), "<f4") for chunk in chunks]
            column = pa.chunked_array(floats, pa.float32())
        blocks.append(column.to_numpy(zero_copy_only=False).reshape(n_rows, width))
    return np.hstack(blocks)


def _common_length(lengths: pa.Array | pa.ChunkedArray) -> int:
    bounds = pc.min_max(lengths).as_py()
    if lengths.null_count or bounds["min"] != bounds["max"]:
        raise ValueError("histories must be present and equally long")
    return bounds["max"] or 0


def sample_matrix(samples: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a matrix with one row per sample: the six histories, the open, then the label."""
    return to_matrix(samples.select(SAMPLE_COLUMNS).columns)


def float32_sample_columns(packed: bool = False) -> list[Column]:
    """Return the sample columns cast to float32, as used in training, to halve shuffle size."""
    history_type = "binary" if packed else "array<float>"
    return [
        F.col(name)
        .cast(history_type if name in HISTORY_COLUMNS else "float")
        .alias(name)
        for name in SAMPLE_COLUMNS
    ]


def tree_sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    partitions: int | None = None,
) -> np.ndarray | None:
    """Sum the fixed-size vectors from ``batch_fn`` over all batches; None if ``df`` is empty.

    At most ``partitions`` tasks compute partial sums. These are tree-reduced in partition order,
    so reruns give bitwise identical results.
    """
    return tree_sum_partitions(df, lambda batches: map(batch_fn, batches), partitions)


def tree_sum_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    partitions: int | None = None,
) -> np.ndarray | None:
    """Like ``tree_sum_batches``, but ``partition_fn`` takes an iterator over a task's batches."""
    ship_package(df.sparkSession)
    partitions = partitions or get_task_count(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        non_empty = (batch for batch in batches if batch.num_rows)
        total = sum(vector.astype(np.float64) for vector in partition_fn(non_empty))
        if np.ndim(total):
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch({"part": [partition_id], "total": [total.tobytes()]})

    def sum_group(key: tuple, partials: pa.Table) -> pa.Table:
        total = _sum_partials(partials.to_pylist())
        return pa.table({"part": [key[0].as_py()], "total": [total.tobytes()]})

    partials = df.coalesce(partitions).mapInArrow(sum_partition, _PARTIAL_SCHEMA)
    while partitions > FAN_IN:
        groups = partials.withColumn("parent", F.expr(f"part div {FAN_IN}")).groupBy(
            "parent"
        )
        partials = groups.applyInArrow(sum_group, _PARTIAL_SCHEMA)
        partitions = -(-partitions // FAN_IN)
    collected = partials.collect()
    return _sum_partials(collected) if collected else None


def _sum_partials(partials: list) -> np.ndarray:
    sorted_partials = sorted(partials, key=lambda partial: partial["part"])
    return sum(np.frombuffer(partial["total"]) for partial in sorted_partials)
