"""Generate forecasts in price units directly from unscaled bars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import all_finite, squared_error
from barcast.model.matrices import to_matrix
from barcast.model.registry import Forecaster
from barcast.model.scoring import rebalance_samples, prediction, score_with_all_models
from barcast.operators.bars import is_clean
from barcast.operators.joins import attach
from barcast.operators.samples import SplitSeries
from barcast.operators.scaling import Scaler, standardized, stats_column, unstandardize
from barcast.operators.windows import collect_last_bars
from barcast.runtime import materialize, ship_package
from barcast.schema import HISTORY_COLUMNS, HISTORY_LENGTH, MEASURES, SERIES_KEY


def backtest(bars: DataFrame, time_col: str, model: Forecaster) -> DataFrame:
    """Forecast every test bar, fitting the scaler on each series' training split only.

    Returns ``open``, ``close``, ``previous_close`` and ``predicted_close`` in price units.
    """
    series = SplitSeries.of(bars, [time_col], train_only=True)
    return series.held_out_samples("test", model.history_length).select(
        "symbol",
        time_col,
        F.expr("raw_open AS open"),
        F.expr("raw_close AS close"),
        F.expr("element_at(past_raw_close, -1) AS previous_close"),
        unstandardize(prediction(model), "close").alias("predicted_close"),
    )


def compare_with_naive(forecasts: DataFrame) -> DataFrame:
    """Compute per-symbol MSE for a backtest and for the open and previous-close baselines."""
    predictors = {
        "mse_model": "predicted_close",
        "mse_open": "open",
        "mse_previous": "previous_close",
    }
    mse_cols = [
        F.avg(squared_error(column)).alias(name) for name, column in predictors.items()
    ]
    return forecasts.groupBy("symbol").agg(F.count("*").alias("n_samples"), *mse_cols)


def select_best_models(bars: DataFrame, time_col: str, models: DataFrame) -> DataFrame:
    """Select each symbol's model with the lowest validation loss and report its test loss.

    Ties go to the newest model.
    """
    samples = SplitSeries.of(bars, [time_col], train_only=True).held_out_samples("val")
    return (
        score_with_all_models(samples, models)
        .withColumn("error", squared_error())
        .groupBy("symbol", "model_id")
        .agg(
            F.expr("count_if(subset = 'val') AS n_val"),
            F.expr("avg(error) FILTER (WHERE subset = 'val') AS val_loss"),
            F.expr("count_if(subset = 'test') AS n_test"),
            F.expr("avg(error) FILTER (WHERE subset = 'test') AS test_loss"),
        )
        .filter("n_val > 0")
        .withColumn(
            "result", F.struct("model_id", "n_val", "val_loss", "n_test", "test_loss")
        )
        .groupBy("symbol")
        .agg(F.expr("min_by(result, (val_loss, -model_id)) AS best"))
        .select("symbol", "best.*")
    )


def _with_standardized_inputs(last_bars: DataFrame, length: int) -> DataFrame:
    """Add standardised model inputs from ``raw_open`` and the first ``length`` of ``bars``."""

    def standardize_history(measure: str) -> Column:
        values = F.slice(f"bars.{measure}", 1, length)
        return F.transform(values, lambda value: standardized(value, measure))

    histories = {
        name: standardize_history(measure)
        for name, measure in zip(HISTORY_COLUMNS, MEASURES)
    }
    return last_bars.withColumns(
        {**histories, "open": standardized(F.col("raw_open"), "open")}
    )


def build_latest_inputs(bars: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Build the model inputs for each symbol's latest current bar with a finite open.

    That bar may be incomplete, so the history and scaling statistics use only earlier clean bars.
    """
    materialized = materialize(bars)
    targets = (
        materialized.filter(all_finite("open"))
        .groupBy("symbol")
        .agg(F.expr("max(ts) AS target_ts"), F.expr("max_by(open, ts) AS target_open"))
    )
    prior_bars = attach(materialized.filter(is_clean()), targets, SERIES_KEY).filter(
        "ts < target_ts"
    )
    scaler = Scaler.fit(
        prior_bars, ts=F.max("target_ts"), raw_open=F.max("target_open")
    )
    last_bars = collect_last_bars(prior_bars.select(bars.columns), length).filter(
        f"size(bars) = {length}"
    )
    inputs = _with_standardized_inputs(
        last_bars.join(scaler.statistics, "symbol"), length
    )
    return inputs.select("symbol", "ts", *HISTORY_COLUMNS, "open")


def forecast_last_bars(
    last_bars: DataFrame, scaler: Scaler, model: Forecaster
) -> DataFrame:
    """Forecast the close of each symbol's last bar from its open and the preceding bars.

    ``last_bars`` is the result of ``collect_last_bars``.
    """
    length = model.history_length
    full_windows = last_bars.filter(f"size(bars) = {length + 1}").selectExpr(
        "*", f"bars[{length}].ts AS ts", f"bars[{length}].open AS raw_open"
    )
    return _with_standardized_inputs(
        scaler.attach(full_windows, "inner"), length
    ).select(
        "symbol",
        "ts",
        F.col("raw_open").alias("open"),
        unstandardize(prediction(model), "close").alias("predicted_close"),
    )


def forecast_recursively(
    bars: DataFrame, model: Forecaster, horizons: int = 5
) -> DataFrame:
    """Forecast ``horizons`` bars ahead for each symbol, feeding each forecast back as history.

    Each synthetic bar opens at the previous close, closes at the forecast, takes its high and low
    from those two prices, and carries the previous volume forward.
    """
    ship_package(bars.sparkSession)
    length = model.history_length

    @F.arrow_udf("array<double>")
    def predict_closes(
        means: pa.Array, stds: pa.Array, *histories: pa.Array
    ) -> pa.Array:
        history = to_matrix(histories).reshape(len(means), len(MEASURES), length)
        closes = _forecast_horizons(
            model, history, to_matrix([means]), to_matrix([stds]), horizons
        )
        offsets = np.arange(len(closes) + 1, dtype=np.int32) * (horizons + 1)
        return pa.ListArray.from_arrays(offsets, closes.ravel())

    materialized = materialize(bars)
    last_bars = collect_last_bars(materialized, length).filter(f"size(bars) = {length}")
    means, stds = (
        F.array(*(f"{stats_column(measure)}.{name}" for measure in MEASURES))
        for name in ("mean", "std")
    )
    return (
        rebalance_samples(
            last_bars.join(Scaler.fit(materialized).statistics, "symbol"), SERIES_KEY
        )
        .withColumn(
            "closes",
            predict_closes(means, stds, *(f"bars.{name}" for name in MEASURES)),
        )
        .withColumn("horizon", F.expr(f"explode(sequence(1, {horizons}))"))
        .selectExpr(
            "symbol",
            "horizon",
            f"bars[{length - 1}].ts AS last_ts",
            "closes[horizon - 1] AS assumed_open",
            "closes[horizon] AS predicted_close",
        )
    )


def _forecast_horizons(
    model: Forecaster,
    history: np.ndarray,
    means: np.ndarray,
    stds: np.ndarray,
    horizons: int,
) -> np.ndarray:
    """Return the last known close, then one forecast per horizon, for each series in a batch."""
    means = means[:, :, None]
    scales = np.where(stds == 0, 1, stds)[:, :, None]
    open_idx, close_idx, volume_idx = map(MEASURES.index, ("open", "close", "volume"))
    closes = [history[:, close_idx, -1]]
    for _ in range(horizons):
        open_price = closes[-1]
        scaled_history = ((history - means) / scales).reshape(len(history), -1)
        scaled_open = (open_price[:, None] - means[:, open_idx]) / scales[:, open_idx]
        scaled_close = model.predict(np.hstack([scaled_history, scaled_open]))
        close = scaled_close * scales[:, close_idx, 0] + means[:, close_idx, 0]
        high = np.maximum(open_price, close)
        low = np.minimum(open_price, close)
        bar = np.stack(
            [high, low, open_price, close, history[:, volume_idx, -1], close], axis=1
        )
        history = np.concatenate([history[:, :, 1:], bar[:, :, None]], axis=2)
        closes.append(close)
    return np.stack(closes, axis=1)
