"""Distributed file listing that includes the empty and hidden files Spark's file sources skip."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.runtime import ship_package
from barcast.sources import files
from barcast.sources.task_files import open_location

_ENTRY_SCHEMA = pa.schema({"uri": pa.string(), "length": pa.int64()})
_HIDDEN_PATTERN = r"/(\.[^/]*|_[^/=]*)$"
_GLOB_TOKEN_PATTERN = re.compile(r"\\(.)|\[([!^]?)([^\]]+)\]|(.)", re.DOTALL)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``uri`` and ``length`` of every file matching a glob or under a matching folder.

    A file is ``hidden`` if its name starts with a dot, or with an underscore and has no ``=``.
    Hidden folders are skipped. The folders under the glob's literal prefix are distributed across
    tasks, so no single process holds the full listing.
    """
    ship_package(spark)
    location = files.qualify_path(spark, pattern)
    literal_prefix, *glob_suffix = re.split(r"[*?\[{\\]", location, maxsplit=1)
    root = literal_prefix.rpartition("/")[0] if glob_suffix else literal_prefix
    if not files.exists(spark, root):
        raise FileNotFoundError(root)

    def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _list_entries(root)

    def list_recursively(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null()
            folders = batch["uri"].filter(batch["length"].is_null())
            yield from list_recursively(map(_list_entries, folders.to_pylist()))

    schema = "uri string, length bigint"
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_root, schema)
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(list_recursively, schema)
        .filter(F.col("uri").rlike(rf"(?s)\A{_glob_to_regex(location)}(/|\z)"))
        .withColumn("hidden", F.col("uri").rlike(_HIDDEN_PATTERN))
    )


def _list_entries(location: str) -> pa.RecordBatch:
    """List a single file, or a folder's files and non-hidden subfolders (with a null length)."""
    filesystem, path = open_location(location)
    file_infos = [filesystem.get_file_info(path)]
    if file_infos[0].type == FileType.Directory:
        file_infos = filesystem.get_file_info(FileSelector(path))
    entries = [
        {"uri": location + entry.path[len(path) :], "length": entry.size}
        for entry in file_infos
        if entry.type != FileType.NotFound
        and (entry.is_file or not re.search(_HIDDEN_PATTERN, entry.path))
    ]
    return pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _glob_to_regex(glob: str) -> str:
    """Convert a Hadoop glob to a regex: ``*``, ``?``, ``[a-c]``, ``[^a]`` and ``{a,b}``."""
    parts, depth = [], 0
    for escaped, negation, char_class, char in _GLOB_TOKEN_PATTERN.findall(glob):
        replacements = {"*": "[^/]*", "?": "[^/]", "{": "(?:"} | (
            {",": "|", "}": ")"} if depth else {}
        )
        depth += (char == "{") - (char == "}" and depth > 0)
        if char_class:
            parts.append(f"[{'^' if negation else ''}{char_class}]")
        else:
            parts.append(replacements.get(char) or re.escape(escaped or char))
    return "".join(parts)
