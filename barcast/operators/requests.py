"""Validate and score serving requests, and join them with the closes reported later."""

from pyspark.sql import DataFrame

from barcast.functions.instances import parse_instance
from barcast.functions.numeric import all_finite
from barcast.model.scoring import score_requests
from barcast.operators.ranking import latest_per_key

REQUEST_COLUMNS = ("request_id", "model_id", "requested_at")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a valid body and flatten their inputs. Retries are not deduplicated."""
    parsed = requests.select(*REQUEST_COLUMNS, parse_instance("body").alias("instance"))
    return parsed.filter("instance IS NOT NULL").select(*REQUEST_COLUMNS, "instance.*")


def answer_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Give each request a ``status`` (bad_body, unknown_model or ok) and, if ok, a ``prediction``.

    Retries are not deduplicated here. Deduplicating after scoring shuffles only the responses
    rather than the request bodies.
    """
    return score_requests(requests.select(*REQUEST_COLUMNS, "body"), models).selectExpr(
        *REQUEST_COLUMNS,
        """CASE WHEN NOT valid THEN 'bad_body'
                WHEN prediction IS NULL THEN 'unknown_model'
                ELSE 'ok' END AS status""",
        "prediction",
    )


def realized_closes(reports: DataFrame) -> DataFrame:
    """Return each request's latest reported ``close``. A non-finite one retracts earlier ones."""
    latest = latest_per_key(reports, ["request_id"], "report_id")
    return latest.filter(all_finite("close")).select("request_id", "close")


def label_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Build training samples by joining deduplicated valid requests with their realized closes."""
    deduplicated = filter_valid_requests(requests).dropDuplicates(["request_id"])
    return deduplicated.join(realized_closes(reports), "request_id")
