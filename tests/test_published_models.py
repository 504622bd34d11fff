"""Test the artifacts that training and serving jobs publish for downstream consumers."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from barcast.jobs.model_selection import record_losses
from barcast.jobs.model_tuning import finetune_output_layer
from barcast.jobs.serving import export_latest_instances, predict_requests
from barcast.model import network
from barcast.model.registry import Forecaster
from barcast.operators.bars import aggregate_daily_bars
from barcast.schema import INPUT_COLUMNS
from barcast.sources.tables import load_table
from barcast.sources.versions import get_published_path, read_table
from tests.support.frames import make_bar, table, make_sine_samples


def _make_daily_bars(spark, **days_by_symbol: int):
    bars = [
        make_bar(0, symbol, day, day % 7.0)
        for symbol, n in days_by_symbol.items()
        for day in range(n)
    ]
    return aggregate_daily_bars(table(spark, "price_bars", bars)).drop("n_bars")


def _read_published_json(spark, folder: str) -> list[dict]:
    part_files = Path(get_published_path(spark, folder)).glob("part-*")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_finetuning_saves_new_model_with_only_output_layer_changed(spark, tmp_path):
    model = Forecaster(network.init_weights(0), model_id=7, history_length=4)
    samples = make_sine_samples(spark, 100)
    finetune_output_layer(samples, samples, model, 8, str(tmp_path))
    finetuned = Forecaster.load(spark, str(tmp_path))
    assert replace(finetuned, weights=None) == Forecaster(None, 8, 4)
    assert (model.weights == network.init_weights(0)).all()
    assert (finetuned.weights != model.weights).nonzero()[0].tolist() == [
        *range(8160, 8193)
    ]


def test_record_losses_upserts_metrics_for_evaluated_models_only(
    spark, awkward, tmp_path
):
    models = load_table(spark, awkward.folder, "saved_models")
    samples = make_sine_samples(spark, 20, 30)
    record_losses(samples, models, str(tmp_path))
    metrics = record_losses(
        samples.limit(1), models.filter("model_id = 3"), str(tmp_path)
    )
    train_metrics = metrics.filter("subset = 'train'").select("model_id", "n_samples")
    assert sorted(train_metrics.collect()) == [(3, 1), (5, 16), (8, 16), (13, 16)]


def test_every_request_is_published_as_prediction_or_error(spark, awkward, tmp_path):
    requests = load_table(spark, awkward.folder, "serving_requests")
    predict_requests(
        requests, load_table(spark, awkward.folder, "saved_models"), str(tmp_path)
    )
    predictions = _read_published_json(spark, f"{tmp_path}/predictions")
    errors = _read_published_json(spark, f"{tmp_path}/errors")
    assert sorted(line["request_id"] for line in predictions + errors) == sorted(
        request["request_id"] for request in awkward.requests
    )
    assert all(isinstance(line["prediction"], float) for line in predictions)
    assert {line["status"] for line in errors} == {"bad_body", "unknown_model"}


def test_latest_instances_contain_only_input_columns(spark, awkward, tmp_path):
    feed = load_table(spark, awkward.folder, "price_bars")
    instances = export_latest_instances(feed, str(tmp_path))
    lines = _read_published_json(spark, str(tmp_path))
    assert [tuple(line) for line in lines] == [INPUT_COLUMNS] * instances.count()
