"""Test the forecast and serving queries against a reference implementation of the network."""

import datetime

import numpy as np

from barcast.plans import forecasts
from barcast.schema import INPUT_COLUMNS, MEASURES
from tests.support.brute_force import (
    errors,
    group_by,
    fit_scaler,
    mse,
    select_columns,
    predict,
    build_sample,
    assign_subset,
    to_measure_matrix,
)
from tests.support.compare import assert_same_rows

CLOSE = MEASURES.index("close")


def _build_scaled_samples(
    bars: list[dict], subset: str
) -> tuple[list[int], list[dict], float, float]:
    """Return a subset's ranks and scaled samples, plus the mean and divisor used for ``close``.

    The scaler is fitted on the training bars only.
    """
    subsets = [assign_subset(rank, len(bars)) for rank in range(len(bars))]
    mean, divisor = fit_scaler(to_measure_matrix(bars[: subsets.count("train")]))
    scaled = (to_measure_matrix(bars) - mean) / divisor
    ranks = [rank for rank in range(30, len(bars)) if subsets[rank] == subset]
    return (
        ranks,
        [build_sample(scaled, rank) for rank in ranks],
        mean[CLOSE],
        divisor[CLOSE],
    )


def _expected_backtest(model: dict, bars: list[dict]) -> dict[int, float]:
    ranks, samples, mean, divisor = _build_scaled_samples(bars, "test")
    return dict(zip(ranks, (predict(model, samples) * divisor + mean).tolist()))


def _forecast_last_bar(
    model: dict, values: np.ndarray, mean: np.ndarray, divisor: np.ndarray
) -> float:
    sample = build_sample((values - mean) / divisor, len(values) - 1)
    return float(predict(model, [sample])[0] * divisor[CLOSE] + mean[CLOSE])


def _expected_responses(tables) -> list[dict]:
    models_by_id = {model["model_id"]: model for model in tables.models}
    responses = []
    for request in tables.requests:
        model = models_by_id.get(request["model_id"])
        status = (
            "bad_body" if not request["valid"] else "ok" if model else "unknown_model"
        )
        prediction = float(predict(model, [request])[0]) if status == "ok" else None
        responses.append({**request, "status": status, "prediction": prediction})
    return responses


def _group_by_month(requests: list[dict]) -> dict:
    rows_with_month = (
        {**row, "month": row["requested_at"].date().replace(day=1)} for row in requests
    )
    return group_by(rows_with_month, "month")


def test_backtest_returns_forecasts_in_price_units(spark, tables):
    expected = [
        {
            **select_columns(bars[rank], "symbol", "ts", "open", "close"),
            "predicted_close": forecast,
        }
        for bars in tables.clean_bars.values()
        for rank, forecast in _expected_backtest(tables.models[-1], bars).items()
    ]
    assert_same_rows(forecasts.price_forecast_backtest(spark, tables.folder), expected)


def test_compares_model_mse_with_naive_baselines(spark, tables):
    expected = []
    for symbol, bars in tables.daily_series.items():
        residuals = [
            np.array([forecast, bars[rank]["open"], bars[rank - 1]["close"]])
            - bars[rank]["close"]
            for rank, forecast in _expected_backtest(tables.models[-1], bars).items()
        ]
        if residuals:
            losses = zip(
                ("mse_model", "mse_open", "mse_previous"),
                np.square(residuals).mean(axis=0),
            )
            expected.append(
                {"symbol": symbol, "n_samples": len(residuals), **dict(losses)}
            )
    assert_same_rows(forecasts.forecast_vs_naive(spark, tables.folder), expected)


def test_selects_best_model_per_series(spark, tables):
    expected = []
    for symbol, bars in tables.clean_bars.items():
        val_samples, test_samples = (
            _build_scaled_samples(bars, "val")[1],
            _build_scaled_samples(bars, "test")[1],
        )
        if val_samples:
            best_model = min(
                tables.models,
                key=lambda model: (mse(model, val_samples), -model["model_id"]),
            )
            counts = {"n_val": len(val_samples), "n_test": len(test_samples)}
            losses = {
                "val_loss": mse(best_model, val_samples),
                "test_loss": mse(best_model, test_samples),
            }
            expected.append(
                {
                    "symbol": symbol,
                    "model_id": best_model["model_id"],
                    **counts,
                    **losses,
                }
            )
    assert_same_rows(forecasts.best_model_per_series(spark, tables.folder), expected)


def test_recursive_forecast_appends_predictions_to_history(spark, tables):
    expected = []
    for symbol, bars in tables.clean_bars.items():
        values = to_measure_matrix(bars)
        mean, divisor = fit_scaler(values)
        for horizon in range(1, 6 if len(bars) >= 30 else 1):
            assumed_open, volume = values[-1, 3:5].tolist()
            values = np.vstack([values, [0, 0, assumed_open, 0, 0, 0]])
            close = _forecast_last_bar(tables.models[-1], values, mean, divisor)
            values[-1] = [
                max(assumed_open, close),
                min(assumed_open, close),
                assumed_open,
                close,
                volume,
                close,
            ]
            row = {"symbol": symbol, "horizon": horizon, "last_ts": bars[-1]["ts"]}
            expected.append(
                {**row, "assumed_open": assumed_open, "predicted_close": close}
            )
    assert_same_rows(forecasts.recursive_forecast(spark, tables.folder), expected)


def test_batch_predict_returns_expected_responses(spark, tables):
    result = forecasts.serving_batch_predict(spark, tables.folder)
    assert_same_rows(
        result,
        [
            select_columns(response, *result.columns)
            for response in _expected_responses(tables)
        ],
    )


def test_replays_requests_through_every_model(spark, tables):
    labelled_requests = [
        row for row in tables.requests if row["valid"] and row["close"] is not None
    ]
    expected = [
        {
            "model_id": model["model_id"],
            "month": month,
            "n_requests": len(rows),
            "n_asked": sum(row["model_id"] == model["model_id"] for row in rows),
            "mse": mse(model, rows),
            "mae": float(np.abs(errors(model, rows)).mean()),
        }
        for model in tables.models
        for month, rows in _group_by_month(labelled_requests).items()
    ]
    assert_same_rows(forecasts.serving_model_replay(spark, tables.folder), expected)


def test_input_drift_compares_serving_and_training_statistics(spark, tables):
    requests_by_month = _group_by_month(
        [request for request in tables.requests if request["valid"]]
    )
    expected = []
    for name in INPUT_COLUMNS:
        train_values = np.ravel([sample[name] for sample in tables.samples_of("train")])
        for month, rows in requests_by_month.items():
            serving_values = np.ravel([row[name] for row in rows])
            expected.append(
                {
                    "month": month,
                    "input_name": name,
                    "n_values": len(serving_values),
                    "mean": serving_values.mean(),
                    "std": serving_values.std(),
                    "train_mean": train_values.mean(),
                    "train_std": train_values.std(),
                    "n_outside": int(
                        (
                            (serving_values < train_values.min())
                            | (serving_values > train_values.max())
                        ).sum()
                    ),
                }
            )
    assert_same_rows(forecasts.serving_input_drift(spark, tables.folder), expected)
