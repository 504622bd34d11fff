"""Bounded, deterministic sampling of labelled texts for training classifiers."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.expressions import text_or_empty
from barcast.runtime import materialize

MAX_LABELS = 1000
MAX_ROWS_PER_ID = 100

_HASH_RANGE = 1 << 62


def count_labels(df: DataFrame, count_expr: Column | None = None) -> dict:
    """Return the row count (or ``count_expr``) per ``label``; raise above ``MAX_LABELS`` labels."""
    counts_df = df.groupBy("label").agg(
        F.count("*") if count_expr is None else count_expr
    )
    counts = dict(counts_df.limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    return counts


def sample_texts(
    labelled: DataFrame, max_rows: int, max_bytes: float = math.inf
) -> DataFrame:
    """Sample distinct, untruncated texts, up to ``max_rows`` and ``max_bytes`` per ``label``.

    Texts are selected in hash order (``draw``), skipping any that exceed the remaining budget.
    """
    valid_rows = labelled.where("label IS NOT NULL")
    counts = count_labels(valid_rows, F.approx_count_distinct(text_or_empty()))
    return _enforce_limits(
        _downsample(valid_rows, text_or_empty(), counts, max_rows), max_rows, max_bytes
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: float = math.inf,
) -> tuple[DataFrame, float]:
    """Sample binary-labelled documents like ``sample_texts``; also return the smoothed positive rate.

    Labels other than 0 and 1 are ignored, as are ids that are null or appear on more than
    ``MAX_ROWS_PER_ID`` rows, since they don't identify a text. An id with both labels counts as 1.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_per_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_ids = (
        docs.groupBy("doc_id")
        .count()
        .where(f"count <= {MAX_ROWS_PER_ID}")
        .drop("count")
    )
    matched_labels = materialize(label_per_id.join(valid_ids, "doc_id"))
    counts = count_labels(matched_labels)
    # Sample ids first so this side is small enough to broadcast, which avoids shuffling the texts.
    sampled_ids = _downsample(matched_labels, F.col("doc_id"), counts, max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    positive_rate = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return _enforce_limits(labelled, max_rows, max_bytes), positive_rate


def class_weights(labels: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return sample weights that sum to 1 and restore the pre-sampling ``positive_rate``."""
    return (
        np.where(labels == 1, positive_rate, 1 - positive_rate)
        / np.bincount(labels)[labels]
    )


def _downsample(df: DataFrame, key: Column, counts: dict, max_rows: int) -> DataFrame:
    """Keep about ``max_rows`` keys per label, selecting those with the lowest hashes."""
    cutoffs = [
        min(_HASH_RANGE, _HASH_RANGE * max_rows // count) for count in counts.values()
    ]
    labels = F.lit(list(counts)).cast(
        f"array<{df.schema['label'].dataType.simpleString()}>"
    )
    cutoff = F.map_from_arrays(labels, F.lit(cutoffs).cast("array<long>"))[
        F.col("label")
    ]
    return df.where(_draw(key) < cutoff)


def _draw(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), _HASH_RANGE)


def _enforce_limits(
    downsampled: DataFrame, max_rows: int, max_bytes: float
) -> DataFrame:
    """Deduplicate and apply exact per-label limits to rows already reduced by ``_downsample``."""
    text = text_or_empty()
    hashed = downsampled.withColumns(
        {"text": text, "draw": _draw(text), "size": F.octet_length(text)}
    )
    candidates = materialize(hashed.dropDuplicates(["label", "draw"]))
    sizes = candidates.select("label", "draw", "size").toArrow().sort_by("draw")
    selected = sizes.filter(
        _fits_within_limits(sizes.to_pandas(), max_rows, max_bytes)
    ).drop_columns("size")
    keys = downsampled.sparkSession.createDataFrame(
        selected, candidates.select("label", "draw").schema
    )
    return candidates.join(F.broadcast(keys), ["label", "draw"])


def _fits_within_limits(
    sizes: pd.DataFrame, max_rows: int, max_bytes: float
) -> np.ndarray:
    fits = np.zeros(len(sizes), bool)
    for _, group in sizes.groupby("label"):
        rows_left, bytes_left = max_rows, max_bytes
        for index, size in group["size"].items():
            if rows_left and size <= bytes_left:
                fits[index], rows_left, bytes_left = (
                    True,
                    rows_left - 1,
                    bytes_left - size,
                )
    return fits
