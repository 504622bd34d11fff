"""Spark session utilities: scratch storage, parallelism and shipping this package to executors."""

import contextvars
import io
import re
import tempfile
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barcast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_scoped_folders = contextvars.ContextVar("scoped_folders", default=None)
_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return _register_in_scope(
        f"{get_shared_folder(spark)}/barcast-{purpose}-{uuid4().hex}"
    )


def _register_in_scope(folder: str) -> str:
    """Register a folder created by this run for cleanup by the active ``scratch_scope``, if any."""
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and checkpoints created inside the block on exit.

    DataFrames built inside the block must be consumed before it exits. Scratch folders and
    checkpoints created outside a scope are not cleaned up.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, path = files.resolve_hadoop_path(spark, folder)
            filesystem.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, to survive executor loss."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering."""
    folder = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    _register_in_scope(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-bound stage.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into a few
    tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def has_enough_partitions(scan_df: DataFrame) -> bool:
    """Return whether a scan has at least one partition per core."""
    return (
        scan_df.rdd.getNumPartitions()
        >= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it uses at most half; otherwise skip the shuffle."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= n_cores
        else scan_df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, excluding the SQL validation modules."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in sorted(
                    {*package_dir.rglob("*.py")} - {*package_dir.rglob("*_sql.py")}
                ):
                    name = module.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, module.read_bytes())
            zip_path = f"{get_shared_folder(spark)}/barcast-code-{uuid4().hex}.zip"
            files.write_bytes(spark, zip_path, zip_buffer.getvalue())
            sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(sc)


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(spark, pool, func, item) for item in items]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently with ``map_in_parallel``."""
    return map_in_parallel(spark, lambda step: step(), steps)


def prefetch(spark: SparkSession, items: Iterator[Item]) -> Iterator[Item]:
    """Yield ``items`` while the Spark job for the next item runs in the background."""
    with ThreadPoolExecutor(1) as pool:
        next_future = _submit(spark, pool, next, items, None)
        while (item := next_future.result()) is not None:
            next_future = _submit(spark, pool, next, items, None)
            yield item


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, func: Callable, *args
) -> Future:
    """Submit ``func`` to the pool with the caller's job group, tags and scratch scope."""
    thread_target = inheritable_thread_target(spark)(func)
    return pool.submit(contextvars.copy_context().run, thread_target, *args)
