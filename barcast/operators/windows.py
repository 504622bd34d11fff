"""Row-based rolling history windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.ranking import top_n_per_key
from barcast.runtime import checkpoint, get_task_count
from barcast.schema import HISTORY_LENGTH, MEASURES, SERIES_KEY

HISTORIES_PER_BLOCK = 32


def with_histories(
    df: DataFrame,
    length: int = HISTORY_LENGTH,
    keys: Sequence[str] = SERIES_KEY,
    measures: Sequence[str] = MEASURES,
    ordered: bool = False,
) -> DataFrame:
    """Add ``past_<measure>``: the ``length`` preceding values, oldest first, including nulls.

    For each key, ``df`` must hold a contiguous range of the positions from ``with_positions``.
    The first ``length`` rows of each range have an incomplete history and are dropped.

    Series are split into fixed-size blocks, and each block also includes the ``length`` rows
    before it. Only these narrow blocks are shuffled; the windows, which are ``length`` times
    larger, are sliced from them afterwards. With ``ordered``, the result is globally sorted by key
    and position, and can be consumed repeatedly without another shuffle.
    """
    block_keys = [*keys, "_block"]
    value_columns = [
        column for column in df.columns if column not in (*keys, "position")
    ]
    block_rows = _assign_overlapping_blocks(df, length)
    repartition = block_rows.repartitionByRange if ordered else block_rows.repartition
    blocks = (
        repartition(get_task_count(df.sparkSession), *block_keys)
        .groupBy(*block_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", *value_columns))).alias(
                "_rows"
            )
        )
    )
    if ordered:
        blocks = checkpoint(blocks.sortWithinPartitions(*block_keys))
    slices = ", ".join(
        f"slice(`_all_{name}`, _index - {length - 1}, {length}) AS `past_{name}`"
        for name in measures
    )
    return (
        blocks.selectExpr(
            "*", *(f"_rows.`{name}` AS `_all_{name}`" for name in measures)
        )
        .selectExpr("*", "posexplode(_rows) AS (_index, _row)")
        .filter(f"_index >= {length}")
        # Slice inside a generator to force evaluation here. The optimizer could merge a projection
        # into a later operator, and every row would then carry a copy of its whole block.
        .select(*keys, "_row.*", F.expr(f"inline(array(struct({slices})))"))
    )


def with_histories_by(
    df: DataFrame,
    group_column: str,
    length: int = HISTORY_LENGTH,
    keys: Sequence[str] = SERIES_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add histories like ``with_histories``, with each partition sorted by ``group_column``.

    Rows are sorted before the wide history arrays are built: each row is replicated to the groups
    of the ``length`` rows after it. Spark knows the output ordering, so a write partitioned by
    ``group_column`` doesn't have to sort the finished windows.
    """
    block_keys = [*keys, "_block"]
    lookahead = (
        Window.partitionBy(*block_keys).orderBy("position").rowsBetween(0, length)
    )
    lookback = (
        Window.partitionBy(group_column, *block_keys)
        .orderBy("position")
        .rowsBetween(-length, -1)
    )
    return (
        _assign_overlapping_blocks(df.withColumnRenamed(group_column, "_own"), length)
        .withColumn("_reached", F.collect_set("_own").over(lookahead))
        .selectExpr("* EXCEPT (_reached)", f"explode(_reached) AS `{group_column}`")
        .withColumn("_past", F.collect_list(F.struct(*measures)).over(lookback))
        .filter(f"_own = `{group_column}` AND size(_past) = {length}")
        .withColumns({f"past_{name}": F.col("_past")[name] for name in measures})
        .drop("_own", "_block", "_past")
    )


def _assign_overlapping_blocks(df: DataFrame, length: int) -> DataFrame:
    """Assign each row a ``_block``, replicating rows that the next block needs as history."""
    if length < 1:
        raise ValueError(f"the history length must be at least 1, got {length}")
    block_size = HISTORIES_PER_BLOCK * length
    return df.selectExpr(
        "*",
        f"explode(sequence(position div {block_size}, (position + {length}) div {block_size})) AS _block",
    )


def collect_last_bars(bars: DataFrame, length: int) -> DataFrame:
    """Collect up to ``length`` of each symbol's latest bars into a ``bars`` array, oldest first."""
    value_columns = [
        column for column in bars.columns if column not in ("symbol", "ts")
    ]
    latest = top_n_per_key(bars, SERIES_KEY, [F.desc("ts")], length)
    sorted_bars = F.sort_array(F.collect_list(F.struct("ts", *value_columns)))
    return latest.groupBy("symbol").agg(sorted_bars.alias("bars"))
