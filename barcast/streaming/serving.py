"""Streaming jobs for live prediction requests and their reported closing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.functions.numeric import all_finite, squared_error
from barcast.operators.joins import Lookup
from barcast.operators.requests import answer_requests
from barcast.runtime import materialize, run_in_parallel
from barcast.sources.keyed_table import KeyedTable
from barcast.sources.versions import VersionStore
from barcast.streaming.runner import for_each_batch

_LOSS_KEY = ("model_id", "date")
_MATCH_KEY = ("date", "model_id", "request_id")


def score_streaming_requests(
    requests: DataFrame,
    models: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each request once: to ``<output>/predictions``, or with its reason to ``errors``."""
    spark = requests.sparkSession
    predictions_store = VersionStore(spark, f"{output}/predictions")
    errors_store = VersionStore(spark, f"{output}/errors")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = materialize(batch_df)
        is_ok = F.expr("status = 'ok'")
        run_in_parallel(
            spark,
            lambda: predictions_store.append_batch(
                scored_df.filter(is_ok).drop("status"), batch_id
            ),
            lambda: errors_store.append_batch(
                scored_df.filter(~is_ok).drop("prediction"), batch_id
            ),
        )

    deduplicated_df = answer_requests(requests, models).dropDuplicates(["request_id"])
    return for_each_batch(deduplicated_df, process_batch, output, trigger_interval)


def get_daily_losses_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table written by ``track_serving_loss``."""
    return KeyedTable(spark, f"{output}/losses", _LOSS_KEY)


def track_serving_loss(
    requests: DataFrame,
    reports: DataFrame,
    models: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each model's daily MSE against the closing prices reported so far.

    The streams are unioned and aggregated by request ID, so the state holds whichever side arrives
    first and the latest report. A stream-stream join could not retract a match when a correction
    arrives.
    """
    spark = requests.sparkSession
    matches_table = KeyedTable(spark, f"{output}/matches", _MATCH_KEY, by_date=True)
    losses_table = get_daily_losses_table(spark, output)
    predictions_df = (
        answer_requests(requests, models)
        .filter("status = 'ok'")
        .selectExpr(
            "request_id", "model_id", "date(requested_at) AS date", "prediction"
        )
    )
    matched_df = (
        predictions_df.unionByName(
            reports.drop("reported_at"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_LOSS_KEY, "prediction", "report_id")
            ),
            F.expr("max_by(close, report_id) AS close"),
        )
        .filter("model_id IS NOT NULL AND report_id IS NOT NULL")
        .withColumn("error", F.when(all_finite("close"), squared_error()))
        .select(*_LOSS_KEY, "request_id", "error")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df)
        affected_keys, _ = run_in_parallel(
            spark,
            lambda: Lookup.of(updates_df.select(*_LOSS_KEY).distinct(), _LOSS_KEY),
            lambda: matches_table.merge(updates_df),
        )
        daily_losses_df = (
            matches_table.read_matching(affected_keys)
            .groupBy(*_LOSS_KEY)
            .agg(F.count("error").alias("n_requests"), F.avg("error").alias("mse"))
        )
        losses_table.merge(daily_losses_df, delete_where="n_requests = 0")

    return for_each_batch(matched_df, process_batch, output, trigger_interval, "update")
