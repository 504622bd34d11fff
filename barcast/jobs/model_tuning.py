"""Fine-tune saved models and fit the linear baseline. Saved models are immutable."""

from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.jobs.training import NoSamples, required_counts
from barcast.model import network
from barcast.model.full_batch import FullBatch
from barcast.model.optimizer import TrainingOptions
from barcast.model.registry import Forecaster
from barcast.model.ridge import (
    DEFAULT_L2_PENALTY,
    fit_ridge,
    linear_prediction,
    refit_output_layer,
)
from barcast.model.scoring import rebalance_samples, predictions
from barcast.model.shards import SampleShards
from barcast.model.trainer import fit
from barcast.operators.requests import label_requests
from barcast.operators.samples import RECORD_KEY
from barcast.operators.splits import split_by_rank
from barcast.runtime import materialize
from barcast.schema import HISTORY_COLUMNS
from barcast.sources.versions import publish_table


def compute_weight_gradients(train_df: DataFrame, model: Forecaster) -> DataFrame:
    """Return one row per weight, with the gradient of the loss over all training samples."""
    evaluation = FullBatch.of(train_df).evaluate(model)
    if evaluation is None:
        raise NoSamples("there are no train samples")
    tensors = network.get_tensor_views(model.weights)
    names, positions = zip(
        *((name, i) for name in tensors for i in range(tensors[name].size))
    )
    columns = {
        "tensor": names,
        "position": pa.array(positions, pa.int32()),
        "weight": model.weights.astype("float32"),
        "gradient": evaluation.gradient,
    }
    return train_df.sparkSession.createDataFrame(pa.table(columns))


def finetune_full_batch(
    samples: DataFrame, model: Forecaster, new_id: int, model_dir: str, steps: int = 10
) -> DataFrame:
    """Run full-batch Adam steps, save the new model, and return the losses after each step."""
    spark = samples.sparkSession
    losses, tuned = [], None
    for step, evaluation in enumerate(FullBatch.of(samples).descend(model, steps)):
        losses.append((step, evaluation.loss, evaluation.val_loss))
        tuned = evaluation.model
    if tuned is None:
        raise NoSamples("there are no train samples")
    replace(tuned, model_id=new_id).save(
        spark, model_dir, parent=model.model_id, steps=steps
    )
    return spark.createDataFrame(losses, "step int, loss double, val_loss double")


def fit_linear_baseline(
    train_df: DataFrame,
    holdout_df: DataFrame,
    weights_dir: str,
    penalty: float = DEFAULT_L2_PENALTY,
) -> DataFrame:
    """Fit a ridge regression on the network's inputs, save it, and score the holdout samples."""
    ridge = fit_ridge(train_df, penalty)
    if ridge is None:
        raise NoSamples("there are no train samples")
    history_length = len(ridge.weights) // len(HISTORY_COLUMNS)
    features = [
        (column, step) for column in HISTORY_COLUMNS for step in range(history_length)
    ]
    names, steps = zip(*features, ("open", 0), ("intercept", 0))
    weights = {
        "input_name": names,
        "step": steps,
        "weight": [*ridge.weights, ridge.intercept],
    }
    publish_table(train_df.sparkSession.createDataFrame(pa.table(weights)), weights_dir)
    return holdout_df.select(
        *RECORD_KEY,
        "subset",
        F.col("close").alias("label"),
        linear_prediction(ridge).alias("prediction"),
    )


def finetune_output_layer(
    train_df: DataFrame,
    test_df: DataFrame,
    model: Forecaster,
    new_id: int,
    model_dir: str,
) -> DataFrame:
    """Refit only the output layer, save the new model, and score the test set with both models."""
    tuned = refit_output_layer(model, train_df)
    if tuned is None:
        raise NoSamples("there are no train samples")
    replace(tuned, model_id=new_id).save(
        train_df.sparkSession, model_dir, parent=model.model_id
    )
    return _compare_predictions(test_df, model, tuned, *RECORD_KEY)


def finetune_on_feedback(
    requests: DataFrame,
    reports: DataFrame,
    model: Forecaster,
    new_id: int,
    model_dir: str,
    options: TrainingOptions = TrainingOptions(epochs=10, patience=None),
    train_fraction: float = 0.8,
) -> DataFrame:
    """Fine-tune on requests with a known close, holding out the most recent, and save the model.

    Returns every labelled request with its ``subset`` and its predictions before and after tuning.
    """
    labelled_df = materialize(label_requests(requests, reports).drop("model_id"))
    samples = split_by_rank(
        labelled_df,
        ["requested_at", "request_id"],
        [],
        [train_fraction],
        ["train", "test"],
    )
    shards = SampleShards.deal(
        samples, ["request_id"], required_counts(samples, "train"), options
    )
    options = replace(shards.settle(options), history_length=model.history_length)
    weights = fit(shards, options, start=model.weights).best_weights
    tuned = Forecaster(weights, new_id, model.history_length)
    tuned.save(
        requests.sparkSession, model_dir, parent=model.model_id, options=asdict(options)
    )
    rebalanced_df = rebalance_samples(samples, ["request_id"])
    return _compare_predictions(rebalanced_df, model, tuned, "request_id", "subset")


def _compare_predictions(
    samples: DataFrame, base_model: Forecaster, tuned_model: Forecaster, *columns: str
) -> DataFrame:
    return samples.withColumn(
        "predicted", predictions([base_model, tuned_model])
    ).selectExpr(
        *columns,
        "close AS label",
        "predicted[0] AS prediction_before",
        "predicted[1] AS prediction",
    )
