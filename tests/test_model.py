"""Test the network, training and model persistence."""

import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from barcast.model import matrices, network, registry
from barcast.model.full_batch import FullBatch
from barcast.model.registry import Forecaster
from barcast.model.scoring import score_with_all_models
from barcast.operators.requests import answer_requests, filter_valid_requests
from barcast.sources.tables import load_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.frames import get_physical_plan, make_sine_samples


def test_init_weights_uses_standard_initializers():
    tensors = network.get_tensor_views(network.init_weights(3))
    assert network.N_WEIGHTS == 8193
    recurrent = tensors["past_1_recurrent"]
    assert recurrent @ recurrent.T == pytest.approx(np.eye(32), abs=1e-6)
    assert tensors["past_2_bias"].tolist() == [0] * 16 + [1] * 16 + [0] * 32
    assert np.abs(tensors["past_1_kernel"]).max() == pytest.approx(
        np.sqrt(6 / 134), rel=0.02
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, network.N_WEIGHTS)
    batch = rng.normal(size=(130, 6 * 3 + 2))
    loss, gradient = network.loss_and_gradient(weights, batch[:, :-1], batch[:, -1])
    assert loss == pytest.approx(
        network.sum_squared_error(weights, batch[:, :-1], batch[:, -1])
    )
    for index in [*range(0, network.N_WEIGHTS, 61), *range(-65, 0)]:
        delta = np.zeros_like(weights)
        delta[index] = 1e-6
        loss_plus = network.sum_squared_error(
            weights + delta, batch[:, :-1], batch[:, -1]
        )
        loss_minus = network.sum_squared_error(
            weights - delta, batch[:, :-1], batch[:, -1]
        )
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-5, abs=1e-6
        )


def test_work_buffers_are_reused_without_leaking_state_between_batches():
    weights = network.init_weights(0)
    batch, other_batch = (
        np.random.default_rng(0).normal(size=(2, 32, 182)).astype(np.float32)
    )
    _, expected = network.loss_and_gradient(weights, batch[:, :-1], batch[:, -1])
    network.loss_and_gradient(weights, other_batch[:, :-1] * np.nan, other_batch[:, -1])
    tracemalloc.start()
    _, gradient = network.loss_and_gradient(weights, batch[:, :-1], batch[:, -1])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(gradient, expected) and peak_bytes < 10 * weights.nbytes


def test_work_buffers_are_thread_local():
    weights = network.init_weights(0)
    batches = np.random.default_rng(0).normal(size=(24, 32, 182))

    def compute_gradient(batch):
        return network.loss_and_gradient(weights, batch[:, :-1], batch[:, -1])[1]

    with ThreadPoolExecutor(4) as pool:
        parallel_gradients = list(pool.map(compute_gradient, batches))
    assert np.array_equal(parallel_gradients, list(map(compute_gradient, batches)))


def test_predictions_are_bitwise_identical_across_batch_sizes_and_positions():
    rng = np.random.default_rng(0)
    model = Forecaster(rng.normal(0, 0.3, network.N_WEIGHTS))
    row = rng.normal(size=181)
    predictions = [
        model.predict(np.tile(row, (batch_size, 1))) for batch_size in (1, 7, 300)
    ]
    assert len(set(np.concatenate(predictions).tolist())) == 1


def test_truncate_history_keeps_latest_steps_and_rejects_short_input():
    inputs = np.arange(19.0)[None]
    assert network.truncate_history(inputs, 1).tolist() == [[2, 5, 8, 11, 14, 17, 18]]
    with pytest.raises(ValueError, match="reads 4 steps"):
        network.truncate_history(inputs, 4)


def test_tree_sum_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 2)
    df = spark.range(100, numPartitions=7)
    total = matrices.tree_sum_batches(
        df, lambda batch: np.array([len(batch), batch[0].sum().as_py()]), 7
    )
    assert total.tolist() == [100, 4950]


def test_full_batch_gradient_is_independent_of_partitioning(spark):
    samples = make_sine_samples(spark, 200)
    model = Forecaster(network.init_weights(0), history_length=4)
    single_partition, multi_partition = (
        FullBatch.of(samples.repartition(n)).evaluate(model) for n in (1, 7)
    )
    assert single_partition.gradient == pytest.approx(
        multi_partition.gradient, abs=1e-14
    )


def test_saved_model_round_trips_and_invalid_shapes_are_rejected(
    spark, awkward, tmp_path
):
    model = replace(Forecaster.from_row(awkward.models[0]), history_length=7)
    model.save(spark, str(tmp_path))
    loaded = Forecaster.load(spark, str(tmp_path))
    assert (loaded.model_id, loaded.history_length) == (model.model_id, 7)
    assert (loaded.weights == model.weights).all()
    with pytest.raises(ValueError, match="current_bias"):
        Forecaster.from_row({**awkward.models[0], "current_bias": [0.0]})


def test_filter_does_not_duplicate_python_udf_evaluation(spark, awkward):
    models = load_table(spark, awkward.folder, "saved_models")
    requests = load_table(spark, awkward.folder, "serving_requests")
    responses = answer_requests(requests, models).filter("status = 'ok'")
    assert get_physical_plan(responses).count("ArrowEvalPython") == 1


def test_model_pagination_preserves_predictions_and_enforces_limit(
    spark, awkward, monkeypatch
):
    models = load_table(spark, awkward.folder, "saved_models")
    requests = load_table(spark, awkward.folder, "serving_requests")

    def run_scoring():
        inputs = filter_valid_requests(requests).drop("model_id")
        predictions = score_with_all_models(inputs, models).select(
            "request_id", "model_id", "prediction"
        )
        return predictions, answer_requests(requests, models)

    expected = list(map(rows_of, run_scoring()))
    monkeypatch.setattr(registry, "MODELS_PER_PAGE", 2)
    for paged_df, expected_rows in zip(run_scoring(), expected):
        assert_same_rows(paged_df, expected_rows)
    monkeypatch.setattr(registry, "MAX_MODELS", 2)
    with pytest.raises(ValueError, match="more than 2 models"):
        run_scoring()
