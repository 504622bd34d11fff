"""Training samples: split, scale and window series, then batch and shuffle the result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.timeline import subset_by_rank
from barcast.operators.ranking import with_positions
from barcast.operators.scaling import Scaler
from barcast.operators.splits import split_by_rank
from barcast.operators.windows import with_histories
from barcast.runtime import materialize
from barcast.schema import (
    HISTORY_LENGTH,
    INPUT_COLUMNS,
    MEASURES,
    SAMPLE_COLUMNS,
    SERIES_KEY,
    SUBSETS,
)

BATCH_SIZE = 32
RECORD_KEY = ("file_id", "record_no")

_BATCH_COLUMNS = ("subset", "batch_no", "size(members) AS n_samples")


@dataclass(frozen=True)
class SplitSeries:
    """Bars with their ``position`` and ``subset``, and the scaler fitted on them."""

    bars: DataFrame
    scaler: Scaler

    @classmethod
    def of(
        cls,
        bars: DataFrame,
        order_by: Sequence[str],
        train_only: bool = False,
        keys: Sequence[str] = SERIES_KEY,
        measures: Sequence[str] = MEASURES,
    ) -> "SplitSeries":
        """Split bars by rank and fit a scaler on all of them, or on train bars with ``train_only``.

        Fitting on all bars leaks held-out data into the statistics.
        """
        split_df = split_by_rank(bars, order_by, keys)
        fit_df = split_df.filter("subset = 'train'") if train_only else split_df
        return cls(split_df, Scaler.fit(fit_df, keys, measures).stored())

    def samples(
        self,
        length: int = HISTORY_LENGTH,
        constant_to_nan: bool = False,
        ordered: bool = False,
        precision: str = "double",
    ) -> DataFrame:
        """Return standardised bars with their history windows, which can span subset boundaries."""
        bars = self.bars.drop("n_rows")
        scaled = self.scaler.standardize(bars, constant_to_nan, precision=precision)
        return with_histories(
            scaled, length, self.scaler.keys, self.scaler.measures, ordered
        )

    def held_out_samples(
        self, first_subset: str, length: int = HISTORY_LENGTH
    ) -> DataFrame:
        """Return the samples of ``first_subset`` and all later subsets.

        Samples include ``raw_open``, ``raw_close`` and ``close_stats``. Bars too early to appear in
        any of their history windows are filtered out before the shuffle.
        """
        subsets = list(SUBSETS[SUBSETS.index(first_subset) :])
        is_needed = subset_by_rank(F.col("position") + length, F.col("n_rows")).isin(
            subsets
        )
        bars = self.bars.filter(is_needed).selectExpr(
            "*", "open AS raw_open", "close AS raw_close"
        )
        scaled = self.scaler.standardize(bars.drop("n_rows"), keep=["close"])
        return with_histories(
            scaled, length, self.scaler.keys, [*MEASURES, "raw_close"]
        )


def build_sequential_batches(
    samples: DataFrame,
    batch_size: int = BATCH_SIZE,
    inputs: Sequence[str] = INPUT_COLUMNS,
) -> DataFrame:
    """Batch each subset's samples in stored order, keeping the final partial batch.

    Each batch has an array column for each of the ``inputs`` and one for its ``labels``.
    """
    projected = materialize(samples.select("subset", *RECORD_KEY, *inputs, "close"))
    return _group_into_batches(projected, RECORD_KEY, batch_size).selectExpr(
        *_BATCH_COLUMNS,
        "members[0].file_id AS first_file_id",
        "members[0].record_no AS first_record_no",
        *(f"members.{name} AS {name}" for name in inputs),
        "members.close AS labels",
    )


def build_training_batches(
    samples: DataFrame,
    id_columns: Sequence[str] = RECORD_KEY,
    batch_size: int = BATCH_SIZE,
    shuffle: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Group each subset's stored samples into batches of all model inputs and their ``labels``.

    Samples are ordered by ``id_columns``, which each batch also includes as arrays named
    ``<column>s``. With ``shuffle``, train samples get a random order that depends only on ``seed``
    and their IDs. Batches can span files, and the final partial batch is kept.
    """
    should_shuffle = F.lit(shuffle) & (F.col("subset") == "train")
    with_sort_key = samples.select("subset", *id_columns, *SAMPLE_COLUMNS).withColumn(
        "_draw",
        F.when(should_shuffle, deterministic_random([], id_columns, seed)).otherwise(0),
    )
    return _group_into_batches(
        with_sort_key, ["_draw", *id_columns], batch_size
    ).selectExpr(
        *_BATCH_COLUMNS,
        *(f"members.{name} AS {name}s" for name in id_columns),
        *(f"members.{name} AS {name}" for name in INPUT_COLUMNS),
        "members.close AS labels",
    )


def _group_into_batches(
    samples: DataFrame, order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Return one row per subset and ``batch_no``, with its sorted samples in ``members``."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, got {batch_size}")
    sample_struct = F.struct("position", *samples.drop("subset").columns)
    return (
        with_positions(samples, ["subset"], order_by)
        .groupBy("subset", F.expr(f"position div {batch_size} AS batch_no"))
        .agg(F.sort_array(F.collect_list(sample_struct)).alias("members"))
    )


def deterministic_random(
    keys: Sequence[str], id_columns: Sequence[str], seed: int
) -> Column:
    """Return a pseudorandom number per row that is stable across partitionings and task retries."""
    return F.xxhash64(F.lit(seed), *keys, *id_columns)


def with_random_positions(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str], seed: int
) -> DataFrame:
    """Number the rows within each key, ordered by ``deterministic_random``."""
    with_sort_key = materialize(
        df.withColumn("_draw", deterministic_random(keys, id_columns, seed))
    )
    return with_positions(with_sort_key, keys, ["_draw", *id_columns]).drop("_draw")


def shuffle_epochs(
    samples: DataFrame,
    epochs: int,
    id_columns: Sequence[str] = RECORD_KEY,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return one row per epoch (1-based) and sample, with its shuffled ``position`` and ``batch_no``."""
    repeated = samples.selectExpr(f"explode(sequence(1, {epochs})) AS epoch", "*")
    shuffled = with_random_positions(repeated, ["epoch"], id_columns, seed).drop(
        "n_rows"
    )
    return shuffled.withColumn("batch_no", F.expr(f"position div {batch_size}"))
