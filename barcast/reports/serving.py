"""Monthly reports on served requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import summary_stats, squared_error
from barcast.model.scoring import score_with_all_models
from barcast.operators.joins import attach
from barcast.operators.requests import realized_closes, filter_valid_requests
from barcast.schema import HISTORY_COLUMNS

_MONTH = "trunc(date(requested_at), 'month') AS month"


def replay_models(
    requests: DataFrame, close_reports: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each model's monthly error on all valid requests that have a reported close."""
    inputs = filter_valid_requests(requests).selectExpr(
        "request_id", "model_id AS asked_for", _MONTH, *HISTORY_COLUMNS, "open"
    )
    return (
        score_with_all_models(inputs, models)
        .select("request_id", "model_id", "asked_for", "month", "prediction")
        .dropDuplicates(["request_id", "model_id"])
        .join(realized_closes(close_reports), "request_id")
        .groupBy("model_id", "month")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(asked_for = model_id) AS n_asked"),
            F.avg(squared_error()).alias("mse"),
            F.expr("avg(abs(prediction - close)) AS mae"),
        )
    )


def compute_input_drift(requests: DataFrame, train_samples: DataFrame) -> DataFrame:
    """Compare monthly request statistics with the training statistics for each model input."""
    exploded_value = F.explode("values").alias("value")
    train_stats = (
        train_samples.select(_explode_inputs())
        .select("input_name", exploded_value)
        .groupBy("input_name")
        .agg(summary_stats("value").alias("train"))
    )
    served_inputs = (
        filter_valid_requests(requests)
        .dropDuplicates(["request_id"])
        .select(F.expr(_MONTH), _explode_inputs())
    )
    return (
        attach(served_inputs, train_stats, ["input_name"], "left")
        .select("month", "input_name", "train.*", exploded_value)
        .groupBy("month", "input_name")
        .agg(
            summary_stats("value").alias("served"),
            F.expr("max(mean) AS train_mean"),
            F.expr("max(std) AS train_std"),
            F.expr("sum(int(value NOT BETWEEN min_value AND max_value)) AS n_outside"),
        )
        .selectExpr(
            "month",
            "input_name",
            "served.n AS n_values",
            "served.mean",
            "served.std",
            "train_mean",
            "train_std",
            "n_outside",
        )
    )


def _explode_inputs() -> Column:
    """Generate one row per model input, with its ``input_name`` and its ``values`` as doubles."""
    input_arrays = {
        **{column: column for column in HISTORY_COLUMNS},
        "open": "array(open)",
    }
    structs = (
        f"struct('{name}' AS input_name, cast({array_expr} AS array<double>) AS values)"
        for name, array_expr in input_arrays.items()
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
