"""Helpers for passing documents with arbitrary schemas and duplicate rows through an operator."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.expressions import index_range
from barcast.runtime import (
    materialize_with_metrics,
    new_scratch_folder,
    scratch_scope,
    get_task_count,
)

COPIES_PER_PORTION = 4096

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string, for use as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Return a hash of all columns, which distinguishes rows even with null or duplicate ids."""
    return digest(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS)).alias("row_key")


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key: ``doc_id`` with nulls last, then ``row_key``, then ``tiebreakers``."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", *tiebreakers
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same name."""
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    df = docs.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def nest_doc(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("doc"), *extra_cols)


def unnest_doc(packed: DataFrame, **extra_cols: Column | str) -> DataFrame:
    """Flatten the ``doc`` struct and append ``extra_cols``, replacing fields with the same name."""
    doc_fields = [
        name
        for name in packed.schema["doc"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(F.col("doc")[name].alias(name) for name in doc_fields),
        *(
            (F.col(c) if isinstance(c, str) else c).alias(name)
            for name, c in extra_cols.items()
        ),
    )


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate into ``row_key``, ``doc`` and ``n_rows``, combining duplicates map-side."""
    grouped = nest_doc(docs, row_key()).groupBy("row_key")
    return grouped.agg(F.first("doc").alias("doc"), F.count("*").alias("n_rows"))


def repeat_rows(df: DataFrame, count: str, highest: int | None) -> DataFrame:
    """Replicate each row by the value of its ``count`` column, adding a zero-based ``copy`` index.

    Copies are generated in chunks. If the maximum count, ``highest``, spans multiple chunks, the
    chunks are repartitioned first so that a heavily replicated row doesn't skew a single task.
    """
    chunk_ids = index_range(F.ceil(F.col(count) / COPIES_PER_PORTION))
    chunked = df.withColumn("copy", F.explode(chunk_ids))
    if (highest or 0) > COPIES_PER_PORTION:
        chunked = chunked.repartition(
            get_task_count(df.sparkSession), "row_key", "copy"
        )
    first_copy = F.col("copy") * COPIES_PER_PORTION
    last_copy = F.least(first_copy + COPIES_PER_PORTION, F.col(count)) - 1
    return chunked.withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))


def select_row_copies(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Emit each distinct row of ``docs`` per its ``row_key``'s total ``copies`` in ``copy_counts``."""
    totals = (
        copy_counts.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    totals, metrics = materialize_with_metrics(totals, highest=F.max("copies"))
    return unnest_doc(
        repeat_rows(distinct_rows(docs).join(totals, "row_key"), "copies", **metrics)
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables and shuffle files."""
    folder = new_scratch_folder(spark, "table")
    with transient_shuffles(spark), scratch_scope(spark):
        df = build()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete a job's shuffle files as soon as the job ends.

    Use this for a chain of jobs that each materialize their result. Only one job's shuffle files
    are then on disk at a time, instead of accumulating until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``max_bytes`` for jobs run in this context."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, max_bytes)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_value)
