"""Corpus table reader and hash-based fold assignment for holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns.
    - ``labels``: ``doc_id`` and binary ``quality`` and ``toxic`` labels for a subset of documents.
    - ``benchmark``: ``item_id`` and ``text`` of test items that must not leak into training data.
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
