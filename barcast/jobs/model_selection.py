"""Model selection and hyperparameter search, based only on validation loss."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.jobs.training import MetricLog, NoSamples, evaluate, required_counts
from barcast.model.optimizer import TrainingOptions
from barcast.model.progress import Progress
from barcast.model.registry import Forecaster, get_latest_model
from barcast.model.shards import SampleShards
from barcast.model.trainer import fit
from barcast.operators.samples import RECORD_KEY
from barcast.reports.errors import compute_losses_by_subset
from barcast.runtime import map_in_parallel, materialize, materialize_with_metrics
from barcast.sources.keyed_table import KeyedTable

SEARCH_SCHEMA = """batch_size int, history_length int, n_train bigint, n_val bigint, best_epoch int,
    val_loss double, chosen boolean, test_loss double"""


def record_losses(
    samples_df: DataFrame, models_df: DataFrame, metrics_path: str
) -> DataFrame:
    """Upsert each model's loss per subset into the metrics table and return the full table."""
    metrics_table = KeyedTable(
        samples_df.sparkSession, metrics_path, ["model_id", "subset"]
    )
    metrics_table.merge(compute_losses_by_subset(samples_df, models_df))
    return metrics_table.read()


def promote_best_model(
    val_df: DataFrame, test_df: DataFrame, models_df: DataFrame, model_path: str
) -> DataFrame:
    """Publish the model with the lowest validation loss, then reload it and compute its test loss.

    Ties go to the latest model. Returns each model's ``val_loss`` and ``promoted`` flag, plus
    ``test_loss`` for the promoted model.
    """
    spark = val_df.sparkSession
    losses_df, metrics = materialize_with_metrics(
        compute_losses_by_subset(val_df.withColumn("subset", F.lit("val")), models_df),
        best=F.expr("min_by(model_id, (mse, -model_id))"),
    )
    if metrics["best"] is None:
        raise NoSamples("there are no val samples")
    is_promoted = F.col("model_id") == metrics["best"]
    get_latest_model(models_df.filter(is_promoted)).save(spark, model_path)
    _, test_loss = evaluate(Forecaster.load(spark, model_path), test_df, RECORD_KEY)
    return losses_df.select(
        "model_id",
        F.col("mse").alias("val_loss"),
        is_promoted.alias("promoted"),
        F.when(is_promoted, F.lit(test_loss).cast("double")).alias("test_loss"),
    )


def run_grid_search(
    samples_df: DataFrame,
    output_path: str,
    batch_sizes: Sequence[int] = (32, 128),
    history_lengths: Sequence[int] = (5, 30),
    base_options: TrainingOptions = TrainingOptions(epochs=10, patience=None),
) -> DataFrame:
    """Train every combination in parallel on the same shards, then save and test the best model.

    Shorter history lengths keep the most recent values. Ties go to the smaller batch size, then the
    shorter history. Each trial logs under ``<output_path>/logs``, and the best model is saved to
    ``<output_path>/model``.
    """
    spark = samples_df.sparkSession
    materialized_df = materialize(samples_df)
    counts = required_counts(materialized_df, "train", "val", "test")
    shards = SampleShards.deal(materialized_df, RECORD_KEY, counts, base_options)
    shards_by_length = {length: shards.shortened(length) for length in history_lengths}
    trials = [
        replace(
            shards.settle(base_options), batch_size=batch_size, history_length=length
        )
        for batch_size, length in product(sorted(batch_sizes), sorted(history_lengths))
    ]

    def run_trial(options: TrainingOptions) -> Progress:
        trial_name = f"batch-{options.batch_size}-history-{options.history_length}"
        metric_log = MetricLog(spark, f"{output_path}/logs/{trial_name}")
        trial_shards = shards_by_length[options.history_length]
        return fit(
            trial_shards,
            options,
            on_epoch=lambda progress: metric_log.log_epoch(progress, counts),
        )

    results = dict(zip(trials, map_in_parallel(spark, run_trial, trials)))
    best_options = min(trials, key=lambda options: results[options].best_val_loss)
    model = Forecaster(
        results[best_options].best_weights, history_length=best_options.history_length
    )
    model.save(spark, f"{output_path}/model", options=asdict(best_options))
    _, test_loss = evaluate(
        model, materialized_df.filter("subset = 'test'"), RECORD_KEY
    )
    rows = [
        {
            "batch_size": options.batch_size,
            "history_length": options.history_length,
            "n_train": counts["train"],
            "n_val": counts["val"],
            "best_epoch": progress.best_epoch,
            "val_loss": progress.best_val_loss,
            "chosen": options == best_options,
            "test_loss": test_loss if options == best_options else None,
        }
        for options, progress in results.items()
    ]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)
