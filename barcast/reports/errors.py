"""Prediction error metrics for saved models on stored samples, keyed by file and record number."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import squared_error
from barcast.model import network
from barcast.model.registry import Forecaster
from barcast.model.scoring import prediction, predictions, score_with_all_models
from barcast.operators.joins import Lookup
from barcast.operators.ranking import top_n_per_key, with_positions
from barcast.operators.samples import RECORD_KEY, deterministic_random
from barcast.operators.splits import QUANTILE_ACCURACY
from barcast.runtime import materialize
from barcast.schema import HISTORY_COLUMNS, INPUT_COLUMNS
from barcast.sources.record_source import read_samples

_ABS_ERROR = "abs(prediction - label) AS abs_error"
_OVERSAMPLING_FACTOR = 1.3
_BUCKET_BITS = 20


def score_samples(samples: DataFrame, model: Forecaster) -> DataFrame:
    """Return each sample's key, ``subset``, ``label`` and ``prediction``."""
    return samples.select(
        *RECORD_KEY,
        "subset",
        F.col("close").alias("label"),
        prediction(model).alias("prediction"),
    )


def compute_losses_by_subset(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean squared error per model and subset in a single pass over the samples."""
    return (
        score_with_all_models(samples, models)
        .groupBy("model_id", "subset")
        .agg(F.count("*").alias("n_samples"), F.avg(squared_error()).alias("mse"))
    )


def compute_error_quantiles(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact max of absolute error per model and subset."""
    abs_error = F.expr("abs(prediction - close)")
    return (
        score_with_all_models(samples, models)
        .groupBy("model_id", "subset")
        .agg(
            F.count("*").alias("n_samples"),
            F.percentile_approx(abs_error, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(abs_error).alias("max_error"),
        )
        .selectExpr(
            "model_id",
            "subset",
            "n_samples",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_error",
        )
    )


def find_largest_errors(
    samples: DataFrame, model: Forecaster, limit: int = 100
) -> DataFrame:
    """Return the ``limit`` samples with the largest absolute error in each subset."""
    errors = score_samples(samples, model).selectExpr("*", _ABS_ERROR)
    return top_n_per_key(
        errors, ["subset"], [F.desc("abs_error"), *RECORD_KEY], limit
    ).drop("rank")


def compute_ablation_losses(samples: DataFrame, model: Forecaster) -> DataFrame:
    """Compute the loss with all inputs, and with each in turn set to 0 (its standardized mean).

    Zeroing an input is equivalent to zeroing its weights, so the samples are read only once.
    """
    variants = [model, *(_ablate_input(model, name) for name in INPUT_COLUMNS)]
    loss_exprs = ", ".join(
        f"avg(pow(predicted[{index}] - close, 2))" for index in range(len(variants))
    )
    return (
        samples.select("close", predictions(variants).alias("predicted"))
        .agg(F.expr("count(*) AS n_samples"), F.expr(f"array({loss_exprs}) AS losses"))
        .filter("n_samples > 0")
        .select(
            "*", F.posexplode(F.lit(list(INPUT_COLUMNS))).alias("index", "input_name")
        )
        .selectExpr(
            "input_name",
            "n_samples",
            "losses[0] AS mse_full",
            "losses[index + 1] AS mse_ablated",
        )
    )


def _ablate_input(model: Forecaster, input_name: str) -> Forecaster:
    weights = model.weights.copy()
    tensors = network.get_tensor_views(weights)
    if input_name == "open":
        tensors["current_kernel"][:] = 0
    else:
        tensors["past_1_kernel"][HISTORY_COLUMNS.index(input_name)] = 0
    return replace(model, weights=weights)


def compute_prediction_intervals(
    samples: DataFrame, model: Forecaster, coverage: float = 0.9
) -> DataFrame:
    """Return test predictions with the narrowest interval reaching ``coverage`` on val errors."""
    coverage_ratio = Fraction(coverage).limit_denominator(10_000)
    scored = materialize(
        score_samples(samples.filter("subset IN ('val', 'test')"), model)
    )
    val_errors = scored.filter("subset = 'val'").selectExpr(_ABS_ERROR, *RECORD_KEY)
    half_width = (
        with_positions(val_errors, [], val_errors.columns)
        .filter(
            f"position = ({coverage_ratio.numerator} * n_rows - 1) div {coverage_ratio.denominator}"
        )
        .select("abs_error")
    )
    return (
        scored.filter("subset = 'test'")
        .select(
            *RECORD_KEY, "label", "prediction", half_width.scalar().alias("half_width")
        )
        .filter("half_width IS NOT NULL")
        .selectExpr(
            "*",
            "prediction - half_width AS lower_bound",
            "prediction + half_width AS upper_bound",
        )
    )


def estimate_loss(
    files: DataFrame,
    model: Forecaster,
    downsample_factor: int = 10,
    min_samples: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Estimate each subset's loss from an exact-size, reproducible random sample of its records.

    Files are decoded once, and a slightly oversampled fraction of the records is scored in the same
    pass. The estimate uses those with the lowest random keys, selected from per-bucket counts to
    avoid a global sort. A subset is read again only if it is too small to yield enough records.
    """
    target_size = f"least(n_samples, greatest({min_samples}, (n_samples + {downsample_factor - 1}) div {downsample_factor}))"
    buckets = _collect_errors_by_bucket(
        files, model, _OVERSAMPLING_FACTOR / downsample_factor, seed
    )
    counts = buckets.groupBy("subset").agg(
        F.sum("n_rows").alias("n_samples"), F.sum("n_drawn").alias("n_drawn")
    )
    undersampled = Lookup.of(
        counts.filter(f"n_drawn < {target_size}").select("subset"), ["subset"]
    )
    if undersampled.n_bytes:
        full_scan_buckets = _collect_errors_by_bucket(
            undersampled.attach(files), model, 1, seed
        )
        buckets = buckets.join(undersampled.table, "subset", "anti").unionByName(
            full_scan_buckets
        )
    subset_window = Window.partitionBy("subset")
    bucket_offsets = buckets.select(
        "subset",
        "band",
        F.sum("n_rows").over(subset_window).alias("n_samples"),
        (F.sum("n_drawn").over(subset_window.orderBy("band")) - F.col("n_drawn")).alias(
            "n_before"
        ),
    ).withColumn("n_scored", F.expr(target_size))
    selected_errors = F.expr(
        "slice(errors, 1, int(least(n_drawn, n_scored - n_before)))"
    )
    return (
        buckets.join(bucket_offsets.filter("n_before < n_scored"), ["subset", "band"])
        .select(
            "subset", "n_samples", "n_scored", F.explode(selected_errors).alias("error")
        )
        .groupBy("subset", "n_samples", "n_scored")
        .agg(F.avg("error").alias("mse_estimate"))
    )


def _collect_errors_by_bucket(
    files: DataFrame, model: Forecaster, fraction: float, seed: int
) -> DataFrame:
    """Collect ``n_drawn`` squared ``errors`` per subset and bucket (``band``), in random key order.

    Records outside the sampled ``fraction`` only count towards ``n_rows`` of a null bucket. Their
    inputs are set to null to avoid the cost of transferring them to the model.
    """
    random_key = deterministic_random(["subset"], RECORD_KEY, seed)
    is_sampled = F.col("draw").isNotNull()
    scored = (
        read_samples(files, model.history_length)
        .withColumn("draw", F.when(random_key / 2.0**64 + 0.5 <= fraction, random_key))
        .withColumns({name: F.when(is_sampled, F.col(name)) for name in INPUT_COLUMNS})
        .withColumn("prediction", prediction(model))
    )
    keyed_error = F.when(is_sampled, F.struct("draw", squared_error().alias("error")))
    return materialize(
        scored.groupBy(
            "subset", F.shiftright("draw", 64 - _BUCKET_BITS).alias("band")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count("draw").alias("n_drawn"),
            F.sort_array(F.collect_list(keyed_error)).error.alias("errors"),
        )
    )
