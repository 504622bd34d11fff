"""The source tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "price_bars": """bar_id bigint, symbol string, ts timestamp_ntz, high double, low double,
        open double, close double, volume double, adj_close double, received_at timestamp_ntz""",
    "csv_lines": """file_id bigint, line_no bigint, symbol string, file_role string,
        delivered_at timestamp_ntz, line string""",
    "record_files": """file_id bigint, path string, subset string, written_at timestamp_ntz,
        content binary""",
    "saved_models": """model_id bigint,
        past_1_kernel array<float>, past_1_recurrent array<float>, past_1_bias array<float>,
        past_2_kernel array<float>, past_2_recurrent array<float>, past_2_bias array<float>,
        current_kernel array<float>, current_bias array<float>,
        output_kernel array<float>, output_bias array<float>""",
    "serving_requests": """request_id bigint, model_id bigint, requested_at timestamp_ntz,
        body string""",
    "realized_closes": """report_id bigint, request_id bigint, reported_at timestamp_ntz,
        close double""",
    "epoch_logs": """log_id bigint, run_id bigint, epoch int, batch_size int, history_length int,
        loss double, val_loss double, logged_at timestamp_ntz""",
    "events": "event_id bigint, ts timestamp_ntz, value double",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
