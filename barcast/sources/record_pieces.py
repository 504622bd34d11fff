"""Split large TFRecord files at frame boundaries so that tasks can read them in parallel.

A split is a file's row with a ``span``: its ``start`` and ``end`` byte offsets, and the number of
preceding records (``records_before``). A file's last split has a null ``end``. It is read up to
EOF or the first error, and therefore determines the file's status.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.runtime import (
    has_enough_partitions,
    materialize,
    materialize_with_metrics,
    get_task_count,
)
from barcast.sources.record_frames import FRAME_OVERHEAD, FrameReader, find_frame
from barcast.sources.task_files import open_location

MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 256 << 20
MAX_UNSHUFFLED_BYTES = 32 << 20
TASK_BYTES = 256 << 20
ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHOLE_FILE_SPAN = "struct(0L AS start, bigint(NULL) AS end, 0L AS records_before)"
_EXTENT_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_records": pa.int64(),
    }
)


@contextmanager
def open_file(file: dict) -> Iterator[tuple[BinaryIO, int]]:
    """Open a row's ``content`` if present, otherwise its ``uri``, and yield the stream and size."""
    if "content" in file:
        yield io.BytesIO(file["content"]), len(file["content"])
    else:
        filesystem, path = open_location(file["uri"])
        with filesystem.open_input_file(path) as source:
            yield io.BufferedReader(source, 1 << 20), source.size()


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows one by one, so that only one file's content is copied at a time."""
    for index in range(batch.num_rows):
        yield from batch.slice(index, 1).to_pylist()


def as_whole_file_splits(files_df: DataFrame) -> DataFrame:
    """Return a single split per file.

    Spark's Arrow batches are sized for small rows and would send a Python worker the contents of
    thousands of files at once. If the input has a ``content`` column and the session has no batch
    byte limit, this sets the limit to ``ARROW_BATCH_BYTES``.
    """
    conf = files_df.sparkSession.conf
    if (
        "content" in files_df.columns
        and conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None
    ):
        conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return files_df.withColumn("span", F.expr(_WHOLE_FILE_SPAN))


def plan_file_splits(files_df: DataFrame) -> DataFrame:
    """Compute the splits for a DataFrame of files and distribute them across tasks.

    If a scan of file contents already has a partition per core, only files larger than
    ``MAX_UNSHUFFLED_BYTES`` are split and shuffled. Listings have small rows, so they are always
    repartitioned.
    """
    spark, unsplit_df = files_df.sparkSession, as_whole_file_splits(files_df)

    def split_and_repartition(df: DataFrame) -> DataFrame:
        splits_df = df.mapInArrow(
            partial(_split_large_files, size=MIN_SPLIT_BYTES), unsplit_df.schema
        )
        return splits_df.repartition(get_task_count(spark))

    if "content" not in files_df.columns and "length" in files_df.columns:
        unsplit_df, metrics = materialize_with_metrics(
            unsplit_df, total=F.sum("length"), largest=F.max("length")
        )
        total_bytes = metrics["total"] or 0
        max_file_bytes = metrics["largest"] or 0
        n_tasks = max(get_task_count(spark), -(-total_bytes // TASK_BYTES))
        return _split_in_parallel(unsplit_df, total_bytes, max_file_bytes).repartition(
            n_tasks
        )
    if "content" in files_df.columns and has_enough_partitions(files_df):
        is_oversized = F.length("content") > MAX_UNSHUFFLED_BYTES
        return unsplit_df.filter(~is_oversized).unionByName(
            split_and_repartition(unsplit_df.filter(is_oversized))
        )
    return split_and_repartition(unsplit_df)


def _split_large_files(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split each large file in one pass. Verifying frames is much cheaper than decoding records.

    Splits are yielded incrementally to avoid holding a second copy of a large file in memory.
    """
    for batch in batches:
        splits, buffered_bytes = [], 0
        for file in iter_rows(batch):
            for start, end, records_before in _iter_split_ranges(file, size):
                split = dict(file)
                if "content" in file:
                    split["content"] = file["content"][start:end]
                    start, end = 0, end and end - start
                split["span"] = {
                    "start": start,
                    "end": end,
                    "records_before": records_before,
                }
                splits.append(split)
                buffered_bytes += len(split.get("content", b""))
                if buffered_bytes >= size:
                    yield pa.RecordBatch.from_pylist(splits, batch.schema)
                    splits, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(splits, batch.schema)


def _iter_split_ranges(file: dict, size: int) -> Iterator[tuple[int, int | None, int]]:
    start = end = records_before = 0
    with open_file(file) as (stream, length):
        payloads = FrameReader(stream, length) if length > 2 * size else ()
        for n_records, payload in enumerate(payloads, 1):
            end += len(payload) + FRAME_OVERHEAD
            if end - start >= size:
                yield start, end, records_before
                start, records_before = end, n_records
    yield start, None, records_before


def _split_in_parallel(
    unsplit_df: DataFrame, total_bytes: int, max_file_bytes: int
) -> DataFrame:
    """Split files larger than twice the target split size, without any task reading a whole file.

    TFRecord has no sync markers, but each frame header has its own checksum, so a task can find
    the first frame in its byte range and verify the frames from there. A range is accepted only if
    it starts exactly where the previous one ended. Corruption, or a payload that looks like a
    header, therefore makes the last split longer but never changes which records are read.
    """
    n_tasks = get_task_count(unsplit_df.sparkSession)
    split_bytes = min(max(total_bytes // n_tasks, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    if max_file_bytes <= 2 * split_bytes:
        return unsplit_df

    def find_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extents = (
                _scan_extent(**byte_range, size=split_bytes)
                for byte_range in batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                list(filter(None, extents)), _EXTENT_SCHEMA
            )

    file_window = Window.partitionBy("uri").orderBy("start")
    adjoins_previous = F.lag("end", 1, 0).over(file_window) == F.col("start")
    adjoins_next = F.lead("start").over(file_window) == F.col("end")
    span = F.struct(
        "start",
        F.when(adjoins_next, F.col("end")).alias("end"),
        (F.sum("n_records").over(file_window) - F.col("n_records")).alias(
            "records_before"
        ),
    )
    large_files_df = unsplit_df.filter(f"length > {2 * split_bytes}").drop("span")
    spans_df = materialize(
        large_files_df.dropDuplicates(["uri"])
        .selectExpr(
            "uri", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS offset"
        )
        .repartition(n_tasks)
        .mapInArrow(
            find_extents, "uri string, start bigint, end bigint, n_records bigint"
        )
        .withColumns({"follows": adjoins_previous, "span": span})
        .withColumn("linked", F.every("follows").over(file_window))
        .filter("linked")
        .select("uri", "span")
    )
    return unsplit_df.filter(f"length <= {2 * split_bytes}").unionByName(
        large_files_df.join(spans_df, "uri")
    )


def _scan_extent(uri: str, offset: int, size: int) -> dict | None:
    """Return the extent and count of the valid frames that start within a byte range."""
    with open_file({"uri": uri}) as (stream, length):
        start = find_frame(stream, offset, offset + size) if offset else 0
        if start is None:
            return None
        stream.seek(start)
        end, n_records = start, 0
        for payload in FrameReader(stream, length - start):
            end, n_records = end + len(payload) + FRAME_OVERHEAD, n_records + 1
            if end >= offset + size:
                break
    return {"uri": uri, "start": start, "end": end, "n_records": n_records}
