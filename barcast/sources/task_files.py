"""Write files directly from tasks, for formats and file names Spark's writers don't support."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.binary import get_data_buffer
from barcast.runtime import checkpoint, scratch_scope, ship_package
from barcast.sources import files
from barcast.worker import tune_worker

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def escape_name(text: str) -> str:
    """Percent-encode any text so that it is safe in a file name and in a glob."""
    return quote(text, safe="").replace("~", "%7E")


def open_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.S
    ).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem, root = _get_filesystem(
        _ARROW_SCHEMES.get(scheme, scheme), authority or ""
    )
    return filesystem, root.rstrip("/") + path


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")


class TaskFiles:
    """Output files of one task attempt, written to a staging folder and renamed on commit."""

    def __init__(self, folder: str, staging_dir: str):
        self._filesystem, self._folder = open_location(folder)
        self._staging = f"{self._folder}/{staging_dir}"
        self._open: dict[str, tuple[str, pa.NativeFile]] = {}

    def append(self, name: str, content: bytes | pa.Buffer) -> None:
        if name not in self._open:
            path = f"{self._staging}/{uuid4().hex}"
            self._open[name] = path, self._filesystem.open_output_stream(
                path, compression=None
            )
        self._open[name][1].write(content)

    def commit(self) -> None:
        """Move the open files to their final paths, overwriting any from an earlier attempt."""
        while self._open:
            name, (path, stream) = self._open.popitem()
            stream.close()
            target = f"{self._folder}/{name}"
            self._filesystem.create_dir(target.rpartition("/")[0])
            self._filesystem.move(path, target)

    def discard(self) -> None:
        while self._open:
            _, (path, stream) = self._open.popitem()
            stream.close()
            self._filesystem.delete_file(path)


def write_partitions(
    df: DataFrame,
    folder: str,
    write_fn: Callable[[TaskFiles, int, Iterator[pa.RecordBatch]], int],
) -> int:
    """Call ``write_fn`` with each partition's ID and batches; return the sum of its row counts.

    Task retries never produce duplicate or partially written files. Files orphaned by a lost
    executor stay in a staging folder unique to this call, which is deleted at the end.
    """
    spark = df.sparkSession
    ship_package(spark)
    location = files.qualify_path(spark, folder)
    staging_dir = f"_staging-{uuid4().hex}"

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        output = TaskFiles(location, staging_dir)
        try:
            n_rows = write_fn(output, TaskContext.get().partitionId(), batches)
            output.commit()
        finally:
            output.discard()
        yield pa.record_batch({"n_rows": [n_rows]})

    with files.own_folder(spark, f"{location}/{staging_dir}"):
        return sum(
            result.n_rows
            for result in df.mapInArrow(run_task, "n_rows bigint").collect()
        )


def write_files(
    df: DataFrame,
    folder: str,
    by: Sequence[str],
    name: Callable[[dict, int], str],
    encode: Callable[[pa.RecordBatch], pa.Buffer],
    header: Callable[[dict], bytes] | None = None,
) -> int:
    """Write one file per group of consecutive rows with the same ``by`` key; return the row count.

    The caller must partition and sort ``df``. ``name`` receives a group's ``by`` values and the
    partition ID, and ``encode`` receives the remaining columns, one batch at a time.
    """

    def write_groups(
        output: TaskFiles, partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> int:
        n_rows = 0
        for key, chunks in groupby(
            _split_batches_by_key(batches, list(by)), key=itemgetter(0)
        ):
            target = name(key, partition_id)
            output.append(target, header(key) if header else b"")
            for _, chunk in chunks:
                output.append(target, encode(chunk))
                n_rows += chunk.num_rows
            output.commit()
        return n_rows

    return write_partitions(df, folder, write_groups)


def can_write_at_offsets(spark: SparkSession, folder: str) -> bool:
    """Return whether tasks can write to a shared file, which requires a mounted file system."""
    return files.qualify_path(spark, folder).startswith("file:")


def write_at_offsets(df: DataFrame, folder: str, file_names: Sequence[str]) -> int:
    """Write each row's ``data`` to ``file_names[file]`` and return the row count.

    Each partition writes its own byte range of each file, so the data is not shuffled and no task
    handles a whole file. The input is checkpointed first, so a retried task writes the same bytes.
    Files are staged and renamed once all of them are complete.
    """
    spark = df.sparkSession
    ship_package(spark)
    location = files.qualify_path(spark, folder)
    staging_dir = f"_staging-{uuid4().hex}"
    filesystem, path = open_location(location)
    staged_paths = [f"{path}/{staging_dir}/{index}" for index in range(len(file_names))]

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        offsets = start_offsets[TaskContext.get().partitionId()].tolist()
        n_rows = 0
        for key, chunk in _split_batches_by_key(
            (batch.sort_by("file") for batch in batches), ["file"]
        ):
            with open(staged_paths[key["file"]], "r+b") as stream:
                stream.seek(offsets[key["file"]])
                offsets[key["file"]] += stream.write(get_data_buffer(chunk["data"]))
            n_rows += chunk.num_rows
        yield pa.record_batch({"n_rows": [n_rows]})

    with scratch_scope(spark), files.own_folder(spark, f"{location}/{staging_dir}"):
        checkpointed_df = checkpoint(
            df.select(F.spark_partition_id().alias("part"), "file", "data")
        )
        byte_counts = (
            checkpointed_df.groupBy("part", "file")
            .agg(F.sum(F.length("data")))
            .toArrow()
        )
        partition_ids, file_indices, n_bytes = (
            column.to_numpy() for column in byte_counts.columns
        )
        sizes = np.zeros(
            (checkpointed_df.rdd.getNumPartitions(), len(file_names)), np.int64
        )
        sizes[partition_ids, file_indices] = n_bytes
        start_offsets = sizes.cumsum(axis=0) - sizes
        for source in staged_paths:
            filesystem.open_output_stream(source).close()
        results = (
            checkpointed_df.drop("part").mapInArrow(run_task, "n_rows bigint").collect()
        )
        for source, target in zip(
            staged_paths, (f"{path}/{name}" for name in file_names)
        ):
            filesystem.create_dir(target.rpartition("/")[0])
            filesystem.move(source, target)
    return sum(result.n_rows for result in results)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split batches wherever the ``by`` key changes. Key columns must not contain nulls."""
    for batch in filter(len, batches):
        key_changed = np.zeros(batch.num_rows - 1, bool)
        for column in batch.select(by).columns:
            key_changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        values = batch.drop_columns(by)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield {column: batch[column][start].as_py() for column in by}, values[
                start:end
            ]
