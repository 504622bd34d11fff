"""Queries that score stored samples with saved models."""

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.model_selection import promote_best_model, record_losses
from barcast.model.registry import get_latest_model
from barcast.operators.samples import RECORD_KEY
from barcast.plans import inputs
from barcast.plans.inputs import return_empty_if_no_samples
from barcast.reports import errors
from barcast.runtime import new_scratch_folder
from barcast.sources.versions import publish_table


def forecast_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stored samples with the latest model and publish the predictions and labels."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    scored = errors.score_samples(inputs.samples(spark, sf_dir), model).selectExpr(
        *RECORD_KEY,
        "subset",
        f"bigint({model.model_id}) AS model_id",
        "label",
        "prediction",
    )
    return publish_table(scored, new_scratch_folder(spark, "predictions"))


def evaluate_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a metrics table with each saved model's MSE per subset, in standardised units."""
    models = inputs.saved_models(spark, sf_dir)
    return record_losses(
        inputs.samples(spark, sf_dir), models, new_scratch_folder(spark, "metrics")
    )


@return_empty_if_no_samples(
    "model_id bigint, val_loss double, promoted boolean, test_loss double"
)
def model_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the model with the lowest val loss, then reload it and evaluate it on the test set."""
    return promote_best_model(
        inputs.samples(spark, sf_dir, "val"),
        inputs.samples(spark, sf_dir, "test"),
        inputs.saved_models(spark, sf_dir),
        new_scratch_folder(spark, "model"),
    )


def worst_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest model's 100 largest errors per subset, traceable to their source records."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return errors.find_largest_errors(inputs.samples(spark, sf_dir), model)


def input_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature importance as the latest model's test loss with each input masked in turn."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return errors.compute_ablation_losses(inputs.samples(spark, sf_dir, "test"), model)


def forecast_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test forecasts with prediction intervals from the 90th-percentile absolute val error."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return errors.compute_prediction_intervals(
        inputs.samples(spark, sf_dir, "val", "test"), model
    )


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate error quantiles per model and subset.

    These show the typical and tail errors that a mean loss would hide.
    """
    return errors.compute_error_quantiles(
        inputs.samples(spark, sf_dir), inputs.saved_models(spark, sf_dir)
    )


def sampled_loss_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the latest model's loss per subset from a seeded 10% sample of at least 100 rows."""
    model = get_latest_model(inputs.saved_models(spark, sf_dir))
    return errors.estimate_loss(inputs.record_files(spark, sf_dir), model)
