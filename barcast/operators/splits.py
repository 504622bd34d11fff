"""Split series chronologically into training, validation and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.timeline import subset_by_elapsed, subset_by_rank
from barcast.operators.joins import attach
from barcast.operators.ranking import with_positions
from barcast.runtime import materialize
from barcast.schema import SERIES_KEY, SPLIT_BOUNDARIES, SUBSETS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def split_by_rank(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = SERIES_KEY,
    boundaries: Sequence[float] = SPLIT_BOUNDARIES,
    labels: Sequence[str] = SUBSETS,
) -> DataFrame:
    """Add ``position``, ``n_rows`` and ``subset``, splitting each series at exact time quantiles."""
    subset = subset_by_rank(F.col("position"), F.col("n_rows"), boundaries, labels)
    return with_positions(df, keys, order_by).withColumn("subset", subset)


def split_by_elapsed_time(
    df: DataFrame,
    time_column: str,
    keys: Sequence[str] = SERIES_KEY,
    boundaries: Sequence[float] = SPLIT_BOUNDARIES,
    labels: Sequence[str] = SUBSETS,
) -> DataFrame:
    """Add ``scaled_time``, the integer ``time_column`` scaled to [0, 1] per key, and ``subset``.

    Both are null for a key whose rows all have the same time.
    """
    time_ranges = df.groupBy(*keys).agg(
        F.min(time_column).alias("_first"),
        (F.max(time_column) - F.min(time_column)).alias("_span"),
    )
    elapsed = F.col(time_column) - F.col("_first")
    span = F.col("_span")
    labelled = attach(df, time_ranges, keys).withColumns(
        {
            "scaled_time": F.try_divide(elapsed, span),
            "subset": F.when(
                span > 0, subset_by_elapsed(elapsed, span, boundaries, labels)
            ),
        }
    )
    return labelled.drop("_first", "_span")


def compare_split_rules(bars: DataFrame) -> DataFrame:
    """Return the bar count and time range per symbol, rank-based subset and elapsed-time subset."""
    ranked = split_by_rank(bars.select("symbol", "ts"), ["ts"]).filter("n_rows > 1")
    time_ranges = ranked.groupBy("symbol").agg(
        F.expr("min(ts) AS start"), F.expr("max(ts) - min(ts) AS span")
    )
    elapsed_subset = subset_by_elapsed(F.expr("ts - start"), F.col("span"))
    return (
        attach(ranked, time_ranges, SERIES_KEY)
        .groupBy(
            "symbol",
            F.expr("subset AS quantile_subset"),
            elapsed_subset.alias("elapsed_subset"),
        )
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def estimate_split_boundaries(bars: DataFrame) -> DataFrame:
    """Estimate each symbol's last train and val timestamps, and count the bars in each subset.

    The boundaries use approximate quantiles to avoid a sort; the resulting counts are exact.
    """
    timestamps = materialize(bars.select("symbol", "ts"))
    approx_quantiles = F.percentile_approx(
        "ts", list(SPLIT_BOUNDARIES), QUANTILE_ACCURACY
    )
    boundaries = timestamps.groupBy("symbol").agg(approx_quantiles.alias("edges"))
    return (
        attach(timestamps, boundaries, SERIES_KEY)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("max(edges[0]) AS train_end"),
            F.expr("max(edges[1]) AS val_end"),
            F.expr("count_if(ts <= edges[0]) AS n_train"),
            F.expr("count_if(ts > edges[0] AND ts <= edges[1]) AS n_val"),
            F.expr("count_if(ts > edges[1]) AS n_test"),
        )
    )
