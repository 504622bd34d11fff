"""Test the scoring queries against a reference neural network implementation."""

import math

import numpy as np
import pytest

from barcast.plans import evaluation
from barcast.schema import INPUT_COLUMNS
from tests.support.brute_force import errors, group_by, mse, select_columns, predict
from tests.support.compare import assert_same_rows, rows_of


def _expected_scores(model: dict, samples: list[dict]) -> list[dict]:
    return [
        {
            **select_columns(s, "file_id", "record_no", "subset"),
            "label": s["close"],
            "prediction": prediction,
        }
        for s, prediction in zip(samples, predict(model, samples).tolist())
    ]


def test_scores_all_samples_with_latest_model(spark, tables):
    latest = tables.models[-1]
    expected = [
        {**row, "model_id": latest["model_id"]}
        for row in _expected_scores(latest, tables.samples)
    ]
    assert_same_rows(evaluation.forecast_score(spark, tables.folder), expected)


def test_computes_mse_per_model_and_subset(spark, tables):
    expected = [
        {
            "model_id": m["model_id"],
            "subset": subset,
            "n_samples": len(rows),
            "mse": mse(m, rows),
        }
        for m in tables.models
        for subset, rows in group_by(tables.samples, "subset").items()
    ]
    assert_same_rows(evaluation.evaluate_mse(spark, tables.folder), expected)


def test_promotes_lowest_val_loss_and_breaks_ties_by_latest_model(spark, tables):
    val_samples = tables.samples_of("val")
    test_samples = tables.samples_of("test")
    best_model = min(
        tables.models, key=lambda model: (mse(model, val_samples), -model["model_id"])
    )
    expected = [
        {
            "model_id": model["model_id"],
            "val_loss": mse(model, val_samples),
            "promoted": model is best_model,
            "test_loss": mse(model, test_samples) if model is best_model else None,
        }
        for model in tables.models
    ]
    assert_same_rows(evaluation.model_promotion(spark, tables.folder), expected)


def test_returns_100_worst_forecasts_per_subset(spark, tables):
    scored = _expected_scores(tables.models[-1], tables.samples)
    for row in scored:
        row["abs_error"] = abs(row["prediction"] - row["label"])
    scored.sort(
        key=lambda row: (-round(row["abs_error"], 12), row["file_id"], row["record_no"])
    )
    expected = [
        row for rows in group_by(scored, "subset").values() for row in rows[:100]
    ]
    assert_same_rows(evaluation.worst_forecasts(spark, tables.folder), expected)


def test_ablation_matches_zeroing_the_input(spark, tables):
    model = tables.models[-1]
    test_samples = tables.samples_of("test")
    expected = [
        {
            "input_name": name,
            "n_samples": len(test_samples),
            "mse_full": mse(model, test_samples),
            "mse_ablated": mse(
                model, [{**s, name: np.zeros_like(s[name])} for s in test_samples]
            ),
        }
        for name in INPUT_COLUMNS
    ]
    assert_same_rows(evaluation.input_ablation(spark, tables.folder), expected)


def test_intervals_use_exact_order_statistic_of_val_errors(spark, tables):
    model = tables.models[-1]
    abs_errors = sorted(np.abs(errors(model, tables.samples_of("val"))).tolist())
    half_width = abs_errors[-(-9 * len(abs_errors) // 10) - 1]
    expected = [
        {
            **select_columns(row, "file_id", "record_no", "label", "prediction"),
            "half_width": half_width,
            "lower_bound": row["prediction"] - half_width,
            "upper_bound": row["prediction"] + half_width,
        }
        for row in _expected_scores(model, tables.samples_of("test"))
    ]
    assert_same_rows(evaluation.forecast_intervals(spark, tables.folder), expected)


def test_sampled_loss_is_within_tolerance_and_exact_for_small_subsets(spark, tables):
    subsets = group_by(tables.samples, "subset")
    result = rows_of(evaluation.sampled_loss_estimate(spark, tables.folder))
    assert sorted(row["subset"] for row in result) == sorted(subsets)
    for row in result:
        squared_errors = errors(tables.models[-1], subsets[row["subset"]]) ** 2
        n_scored = min(
            len(squared_errors), max(100, math.ceil(len(squared_errors) / 10))
        )
        tolerance = (
            1e-9
            if n_scored == len(squared_errors)
            else 6 * squared_errors.std() / math.sqrt(n_scored)
        )
        assert (row["n_samples"], row["n_scored"]) == (len(squared_errors), n_scored)
        assert row["mse_estimate"] == pytest.approx(
            squared_errors.mean(), abs=tolerance
        )
