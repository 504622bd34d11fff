"""Restore source files from archive tables so that file-based jobs can be rerun on them."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.binary import get_data_buffer
from barcast.runtime import get_task_count
from barcast.schema import SUBSETS
from barcast.sources import files
from barcast.sources.csv_files import role_folder, symbol_stem
from barcast.sources.record_sink import SUFFIX
from barcast.sources.task_files import escape_name, write_files

LINES_PER_PART = 10_000


def restore_csv_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write data lines, each with its file's ``header``, as CSV files and return the folder.

    A source file that is long or has missing lines is written as multiple part files, in parallel.
    Reading the folder back gives every line its original file ID and line number.
    """
    part_keys = ["file_id", "symbol", "file_role", "part"]
    line_window = Window.partitionBy(*part_keys).orderBy("line_no")
    line_no = F.col("line_no")
    is_segment_start = ~F.lag("line_no").over(line_window).eqNullSafe(line_no - 1)
    segments_df = (
        lines_df.withColumn("part", F.expr(f"line_no div {lines_per_part}"))
        .repartition(get_task_count(lines_df.sparkSession), *part_keys)
        .withColumn(
            "offset", F.max(F.when(is_segment_start, line_no - 2)).over(line_window)
        )
        .sortWithinPartitions(*part_keys, "line_no")
        .selectExpr(
            *part_keys,
            "offset",
            "coalesce(header, '') AS header",
            "line || '\\n' AS data",
        )
    )

    def build_path(key: dict, _: int) -> str:
        stem = f"{role_folder(key['file_role'])}/{symbol_stem(key['symbol'])}"
        return f"{stem}@{key['file_id']}~{key['offset']}.csv"

    def encode_header(key: dict) -> bytes:
        return f"{key['header']}\n".encode()

    write_files(
        segments_df,
        folder,
        [*part_keys, "offset", "header"],
        build_path,
        _concat_batch_data,
        encode_header,
    )
    for role in SUBSETS:
        files.make_folder(lines_df.sparkSession, f"{folder}/{role_folder(role)}")
    return folder


def subset_folder(folder: str, subset: str) -> str:
    """Return the folder that ``restore_record_files`` writes a subset to."""
    return f"{folder}/subset={escape_name(subset)}"


def restore_record_files(archive_df: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to ``subset=<subset>/<file_id>.tfrecord``; return the folder."""

    def build_path(key: dict, _: int) -> str:
        return f"subset={escape_name(key['subset'])}/{key['file_id']}{SUFFIX}"

    contents_df = archive_df.selectExpr("file_id", "subset", "content AS data")
    write_files(
        contents_df, folder, ["file_id", "subset"], build_path, _concat_batch_data
    )
    for subset in SUBSETS:
        files.make_folder(archive_df.sparkSession, subset_folder(folder, subset))
    return folder


def with_archive_ids(df: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``subset`` columns parsed from the ``uri`` of a restored record file."""
    uri_pattern = rf"/subset=([^/]*)/(-?\d+)\{SUFFIX}$"
    return df.withColumns(
        {
            "file_id": F.regexp_extract("uri", uri_pattern, 2).cast("bigint"),
            "subset": F.url_decode(F.regexp_extract("uri", uri_pattern, 1)),
        }
    )


def _concat_batch_data(batch: pa.RecordBatch) -> pa.Buffer:
    return get_data_buffer(batch["data"])
