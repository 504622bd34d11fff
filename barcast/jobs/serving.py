"""Batch inference: build instances from bars and score stored requests."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.instances import instance_fields, parse_instance
from barcast.model.registry import Forecaster
from barcast.model.scoring import prediction
from barcast.operators.bars import current_bars
from barcast.operators.forecasts import build_latest_inputs
from barcast.operators.requests import answer_requests
from barcast.runtime import materialize, run_in_parallel
from barcast.schema import HISTORY_LENGTH
from barcast.sources.versions import publish_json_lines, publish_table


def export_latest_instances(
    feed: DataFrame, output: str, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Publish one JSON instance for the latest bar of each symbol.

    Instances carry no bar key, so ``<output>/table`` also stores them with symbol and timestamp.
    """
    inputs = build_latest_inputs(current_bars(feed), history_length)
    instances = publish_table(
        inputs.select("symbol", "ts", *instance_fields()), f"{output}/table"
    )
    publish_json_lines(instances.drop("symbol", "ts"), output)
    return instances


def predict_instance_files(
    spark: SparkSession, source: str, model: Forecaster, output: str
) -> None:
    """Score JSON Lines files and publish each line with its ``prediction`` (null if invalid)."""
    lines = spark.read.text(source, recursiveFileLookup=True).toDF("instance")
    parsed_df = lines.withColumn(
        "inputs", parse_instance("instance", model.history_length)
    )
    inputs = parsed_df.select("instance", "inputs.*")
    publish_json_lines(
        inputs.select("instance", prediction(model).alias("prediction")), output
    )


def predict_requests(requests: DataFrame, models: DataFrame, output: str) -> DataFrame:
    """Score and deduplicate requests, then publish ``predictions`` and ``errors`` as JSON Lines."""
    scored_df = answer_requests(requests, models).drop("requested_at")
    responses = materialize(scored_df.dropDuplicates(["request_id"]))
    predictions = responses.filter("status = 'ok'").drop("status")
    errors = responses.filter("status != 'ok'").drop("prediction")
    run_in_parallel(
        requests.sparkSession,
        lambda: publish_json_lines(predictions, f"{output}/predictions"),
        lambda: publish_json_lines(errors, f"{output}/errors"),
    )
    return responses
