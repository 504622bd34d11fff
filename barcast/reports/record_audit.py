"""Inspect, validate and profile TFRecord files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.schema import HISTORY_LENGTH
from barcast.sources.record_source import (
    RECORD_ERRORS,
    get_source_columns,
    parse_records,
    read_features,
    build_sample_features,
)

_N_VALUES = (
    "bigint(size(float_values) + size(int_values) + size(bytes_values)) AS n_values"
)


def inspect_records(files: DataFrame, records_per_file: int | None = None) -> DataFrame:
    """Return one row per record and feature, with bytes as hex, optionally limited per file."""
    return read_features(files, records_per_file).selectExpr(
        *get_source_columns(files),
        "record_no",
        "feature",
        "kind",
        _N_VALUES,
        "float_values",
        "int_values",
        "transform(bytes_values, value -> lower(hex(value))) AS hex_values",
    )


def audit_files(files: DataFrame, history_length: int = HISTORY_LENGTH) -> DataFrame:
    """Report each file's first error, the bytes it left unread, and schema validation counts."""
    parsed = parse_records(files, build_sample_features(history_length), keep=[])
    return parsed.groupBy(get_source_columns(files)).agg(
        F.expr("max(status) FILTER (WHERE record_no IS NULL) AS status"),
        F.expr("count(record_no) AS n_readable"),
        F.expr("max(unread_bytes) AS unread_bytes"),
        *(
            F.expr(f"count_if(status = '{error}') AS n_{error}")
            for error in RECORD_ERRORS
        ),
        F.expr("count_if(status = 'valid') AS n_samples"),
    )


def profile_features(files: DataFrame) -> DataFrame:
    """Compute counts and the range of finite values per subset, feature, kind and length."""
    group_keys = ["subset", "feature", "kind", "n_values"]
    features = read_features(files).selectExpr(
        "*",
        _N_VALUES,
        "filter(float_values, value -> abs(value) < float('Infinity')) AS finite",
    )
    return features.groupBy(group_keys).agg(
        F.expr("count(*) AS n_records"),
        F.count_distinct(*get_source_columns(files)).alias("n_files"),
        F.expr("sum(size(float_values) - size(finite)) AS n_not_finite"),
        F.expr("min(array_min(finite)) AS min_value"),
        F.expr("max(array_max(finite)) AS max_value"),
    )
