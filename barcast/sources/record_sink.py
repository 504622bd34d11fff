"""Write DataFrames as TFRecord shards."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.binary import get_data_buffer
from barcast.functions.examples import encode_examples
from barcast.runtime import ship_package
from barcast.sources.record_frames import encode_frame_buffer, encode_frames
from barcast.sources.task_files import (
    TaskFiles,
    write_at_offsets,
    write_files,
    write_partitions,
)

SUFFIX = ".tfrecord"


def shard_name(
    prefix: str, shard: int, n_shards: int | None, suffix: str = SUFFIX
) -> str:
    """For example ``train-00002-of-00004.tfrecord``, or without the total if it is open."""
    total = "" if n_shards is None else f"-of-{n_shards:05d}"
    return f"{prefix}-{shard:05d}{total}{suffix}"


def write_examples(
    df: DataFrame,
    folder: str,
    prefix: str = "part",
    n_shards: int | None = None,
    suffix: str = SUFFIX,
) -> int:
    """Write one Example per row, with a feature per column, and return the number of records.

    By default each partition becomes a file, which preserves row order and avoids a shuffle. With
    ``n_shards``, rows are distributed evenly across exactly that many files, even if some are empty.
    """
    if n_shards is None:
        return write_files(
            df,
            folder,
            by=[],
            name=lambda _, partition_id: shard_name(prefix, partition_id, None, suffix),
            encode=lambda batch: encode_frame_buffer(encode_examples(batch)),
        )

    def encode(records: pa.Array) -> pa.Array:
        return encode_examples(pa.RecordBatch.from_struct_array(records))

    records_df = df.select(F.lit(0).alias("group"), F.struct("*").alias("record"))
    return _write_shards(
        _frame_records(records_df, encode), folder, [prefix], n_shards, suffix
    )


def write_payloads(
    df: DataFrame,
    folder: str,
    prefix_column: str,
    prefixes: Sequence[str],
    n_shards: int,
    at_offsets: bool = False,
) -> int:
    """Write the ``payload`` column unchanged, to ``n_shards`` files for each of ``prefixes``.

    ``prefix_column`` holds each row's prefix. With ``at_offsets``, which requires a mounted file
    system, all tasks write to each file concurrently. Otherwise a single task appends to each file.
    """
    group_index = (
        F.array_position(F.lit(list(prefixes)), F.col(prefix_column)) - 1
    ).cast("int")
    records_df = df.select(group_index.alias("group"), F.col("payload").alias("record"))
    framed_df = _frame_records(records_df, lambda payloads: payloads)
    if at_offsets:
        file_names = [
            shard_name(prefix, shard, n_shards)
            for prefix in prefixes
            for shard in range(n_shards)
        ]
        return write_at_offsets(
            _assign_shards_round_robin(framed_df, n_shards), folder, file_names
        )
    return _write_shards(framed_df, folder, prefixes, n_shards, SUFFIX)


def _frame_records(
    records_df: DataFrame, encode: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Encode and checksum records within their input partitions, without a shuffle."""
    ship_package(records_df.sparkSession)

    def frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["group"]).append_column(
                "data", encode_frames(encode(batch["record"]))
            )

    return records_df.mapInArrow(frame_batches, "group int, data binary")


def _assign_shards_round_robin(framed_df: DataFrame, n_shards: int) -> DataFrame:
    """Assign each group's records to its shards in round-robin order."""
    # Sort first so that the assignment is deterministic across task retries.
    shard_expr = (
        f"pmod(monotonically_increasing_id() + hash(spark_partition_id()), {n_shards})"
    )
    sorted_df = framed_df.sortWithinPartitions("group", "data")
    return sorted_df.selectExpr(
        f"int(group * {n_shards} + {shard_expr}) AS file", "data"
    )


def _write_shards(
    framed_df: DataFrame,
    folder: str,
    prefixes: Sequence[str],
    n_shards: int,
    suffix: str,
) -> int:
    """Write each shard from a single append-only task and return the number of records."""
    # Add an empty placeholder row per file so that Spark doesn't skip the tasks of empty shards.
    n_files = len(prefixes) * n_shards
    file_ids_df = framed_df.sparkSession.range(n_files, numPartitions=1)
    sharded_df = _assign_shards_round_robin(framed_df, n_shards).union(
        file_ids_df.selectExpr("int(id)", "binary('')")
    )

    def write_shard(
        output: TaskFiles, partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> int:
        group_index, shard = divmod(partition_id, n_shards)
        file_name = shard_name(prefixes[group_index], shard, n_shards, suffix)
        n_records = -1
        for batch in batches:
            output.append(file_name, get_data_buffer(batch["data"]))
            n_records += len(batch)
        return n_records

    return write_partitions(
        sharded_df.repartitionById(n_files, "file"), folder, write_shard
    )
