"""Queries that forecast prices from bars, and that score and monitor serving requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs.serving import predict_requests
from barcast.model.registry import get_latest_model
from barcast.operators.bars import clean_bars
from barcast.operators.forecasts import (
    backtest,
    select_best_models,
    compare_with_naive,
    forecast_recursively,
)
from barcast.operators.replay import replay_forecasts
from barcast.plans import inputs
from barcast.reports.serving import compute_input_drift, replay_models
from barcast.runtime import new_scratch_folder
from barcast.sources.tables import load_table
from barcast.sources.versions import publish_table


def price_forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the latest model on each symbol's test bars, with predictions in price units.

    The scaler is fitted on train bars only, and the forecasts are published as a table.
    """
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    forecasts = backtest(clean_bars(inputs.feed(spark, sf_dir)), "ts", model)
    return publish_table(
        forecasts.drop("previous_close"), new_scratch_folder(spark, "forecasts")
    )


def point_in_time_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the look-ahead bias of a backtest for every bar received since 2020.

    Each row has the point-in-time forecast from the bars received by then, the forecast from the
    final history including late-arriving bars and corrections, and the bar's final close.
    """
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return replay_forecasts(inputs.feed(spark, sf_dir), model, F.expr(inputs.FIT_UNTIL))


def forecast_vs_naive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the latest model with naive baselines on each daily series' test bars.

    Reports the squared error, in price units, of the model and of two baselines: predicting the
    same day's open, and predicting the previous day's close.
    """
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return compare_with_naive(
        backtest(inputs.daily_series(spark, sf_dir), "date", model)
    )


def best_model_per_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the best saved model for each symbol on the val set and evaluate it on the test set."""
    bars = clean_bars(inputs.feed(spark, sf_dir))
    return select_best_models(bars, "ts", inputs.saved_models(spark, sf_dir))


def recursive_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast five bars past the end of each series, feeding each prediction into the next step."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return forecast_recursively(clean_bars(inputs.feed(spark, sf_dir)), model)


def serving_batch_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one response per stored request: a prediction from the requested model, or an error.

    Predictions and errors are also published as JSON Lines.
    """
    models = inputs.saved_models(spark, sf_dir)
    output = new_scratch_folder(spark, "answers")
    return predict_requests(inputs.requests(spark, sf_dir), models, output)


def serving_model_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each saved model per month by replaying the requests that have a realised close."""
    realized_closes = load_table(spark, sf_dir, "realized_closes")
    models = inputs.saved_models(spark, sf_dir)
    return replay_models(inputs.requests(spark, sf_dir), realized_closes, models)


def serving_input_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of serving requests from the train samples, per month and model input."""
    return compute_input_drift(
        inputs.requests(spark, sf_dir), inputs.samples(spark, sf_dir, "train")
    )
