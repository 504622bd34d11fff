"""Skew-resistant ranking operators that avoid sending all of a key's rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.joins import attach
from barcast.runtime import materialize

RUNNING_BLOCK_ROWS = 4096


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    Rows with the same key and version must be exact duplicates. This uses an aggregation, so rows
    are deduplicated map-side before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    agg_exprs = [
        F.expr(f"max_by(`{column}`, `{version}`) AS `{column}`")
        for column in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based ``rank``.

    Below the window group limit threshold, Spark applies the limit map-side, so each task shuffles
    at most ``limit`` rows per key. Larger limits fall back to ``with_positions``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit < threshold:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(f"rank <= {limit}")
    top_rows = with_positions(df, keys, order_by).filter(f"position < {limit}")
    return top_rows.select(*df.columns, F.expr("int(position + 1) AS rank"))


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key, and the key's row count ``n_rows``.

    Rows are range-partitioned on the key and sort columns, which splits a long series across
    evenly sized partitions. A cumulative sum of per-partition counts then converts positions within
    a partition to positions within the key. Range boundaries come from sampling, so the partitioned
    data is materialized before it is reused.
    """
    sort_cols = [*keys, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _row",
        )
    )
    key_window = Window.partitionBy(*keys)
    partition_offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.expr("count(*) AS _size"), F.expr("max(_row) + 1 AS _end"))
        .select(
            *keys,
            "_piece",
            (F.sum("_size").over(key_window.orderBy("_piece")) - F.col("_end")).alias(
                "_shift"
            ),
            F.sum("_size").over(key_window).alias("n_rows"),
        )
    )
    joined = attach(partitioned, partition_offsets, [*keys, "_piece"])
    return joined.withColumn("position", F.expr("_row + _shift")).drop(
        "_piece", "_row", "_shift"
    )


def with_running_min(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the running minimum of non-null ``value`` within each key, ordered by ``position``.

    The minimum is computed within fixed-size blocks of positions, then combined with one
    pre-aggregated row for each preceding block.
    """
    block_keys = [*keys, "_block"]
    blocked = df.withColumns(
        {"_block": F.expr(f"position div {RUNNING_BLOCK_ROWS}"), name: value}
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_block_mins = (
        blocked.groupBy(*block_keys)
        .agg(F.min(name).alias(name))
        .select(*block_keys, F.min(name).over(prior_window).alias("_carried"))
    )
    running_min = F.min(name).over(Window.partitionBy(*block_keys).orderBy("position"))
    result = blocked.join(prior_block_mins, block_keys).withColumn(
        name, F.least(running_min, "_carried")
    )
    return result.drop("_block", "_carried")
