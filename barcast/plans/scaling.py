"""Queries that fit, store, apply and analyze scaling statistics for the bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs.scaler_store import ScalerStore
from barcast.operators.bars import clean_bars, current_bars
from barcast.operators.scaling import Scaler
from barcast.operators.splits import split_by_rank
from barcast.plans import inputs
from barcast.reports.series import compute_held_out_drift, compute_scaling_leakage
from barcast.runtime import materialize, new_scratch_folder


def series_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the current bars to per-symbol z-scores.

    Non-finite values are excluded from the statistics and become null. The z-score of a constant
    measure is undefined, so it becomes NaN.
    """
    bars = materialize(current_bars(inputs.feed(spark, sf_dir)))
    return Scaler.fit(bars).standardize(bars, constant_to_nan=True)


def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the current bars per symbol; a constant measure becomes null."""
    bars = materialize(current_bars(inputs.feed(spark, sf_dir)))
    return Scaler.fit(bars).to_unit_range(bars)


def scaler_fit_save(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a scaler on the first 80% of each symbol's clean bars, save it and read it back.

    Returns one row per symbol and measure; ``fitted_until`` is the last timestamp used in the fit.
    """
    train_bars = split_by_rank(clean_bars(inputs.feed(spark, sf_dir)), ["ts"]).filter(
        "subset = 'train'"
    )
    return Scaler.fit(train_bars, fitted_until=F.max("ts")).save(
        new_scratch_folder(spark, "scaler")
    )


def scaler_reload_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a scaler on pre-2020 bars, then reload it and apply it to later bars.

    Rows for symbols not seen during the fit are kept, with null measures.
    """
    bars = current_bars(inputs.feed(spark, sf_dir))
    folder = new_scratch_folder(spark, "scaler")
    Scaler.fit(bars.filter(f"ts < {inputs.FIT_UNTIL}")).save(folder)
    held_out_bars = bars.filter(f"ts >= {inputs.FIT_UNTIL}").selectExpr(
        "*", "close AS raw_close"
    )
    return Scaler.load(spark, folder).standardize(held_out_bars)


def scaler_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the stored statistics before and after an incremental load of the feed.

    The first version covers messages received before October 2020. The update refits only the
    months affected by the remaining messages, but the result matches a full refit.
    """
    initial_load, incremental_load = inputs.split_feed_into_loads(spark, sf_dir)
    store = ScalerStore(spark, new_scratch_folder(spark, "scaler"))
    old_version = store.update(initial_load)
    store.update(incremental_load)
    return store.compare(old_version)


def scaling_leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantify the data leakage from fitting the scaler on full series instead of train bars.

    Reports the mean shift, the ratio of standard deviations and the largest change in any bar's
    z-score, per symbol and non-constant measure.
    """
    return compute_scaling_leakage(clean_bars(inputs.feed(spark, sf_dir)))


def heldout_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of val and test bars from the train bars the scaler was fitted on.

    Reports the mean z-score, the maximum absolute z-score and the number of values outside the
    train range, per symbol, subset and measure.
    """
    return compute_held_out_drift(clean_bars(inputs.feed(spark, sf_dir)))
