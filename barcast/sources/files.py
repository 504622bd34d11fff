"""Read and write small control files (markers, logs, checkpoints) on any Hadoop file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves identically on every node."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


@contextmanager
def own_folder(spark: SparkSession, location: str) -> Iterator[None]:
    """Create a temporary folder and delete it on exit. Raise if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    try:
        yield
    finally:
        filesystem.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def read_bytes(spark: SparkSession, location: str) -> bytes:
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    _, temp_path = resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid4().hex}.tmp"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not filesystem.rename(temp_path, path):
        raise OSError(f"could not create {location}")
