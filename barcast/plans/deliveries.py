"""Queries over delivered CSV files of daily prices."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.timeline import epoch_seconds
from barcast.jobs.daily_series import merge_deliveries
from barcast.jobs.dated_export import SLIM_FEATURES, export_dated_bars
from barcast.jobs.fit_transform import SCALED_FEATURES, Route, fit_and_transform
from barcast.jobs.quarantine import quarantine_lines
from barcast.operators.lines import (
    LINE_KEY,
    get_data_lines,
    get_data_lines_with_headers,
    filter_invalid_lines,
    parse_lines,
    filter_valid_lines,
)
from barcast.operators.splits import split_by_elapsed_time
from barcast.plans import inputs
from barcast.reports.csv_audit import audit_date_order, infer_schemas
from barcast.runtime import map_in_parallel, materialize, new_scratch_folder
from barcast.schema import MEASURES
from barcast.sources import files
from barcast.sources.archive import restore_csv_files
from barcast.sources.csv_files import read_csv_lines, role_folder
from barcast.sources.record_source import (
    FixedFeature,
    list_record_files,
    read_records_strict,
)
from barcast.sources.tables import load_table
from barcast.sources.versions import get_published_path


def text_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the delivered files as raw numbered lines, skipping the first line of each."""
    lines = read_csv_lines(spark, inputs.prepare_csv_folder(spark, sf_dir))
    return lines.select(*LINE_KEY, "symbol", "file_role", "line")


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in each delivered file from its values.

    Returns one row per file and column. A price column inferred as string, or an unexpected column
    name, indicates that a supplier changed its format.
    """
    return infer_schemas(inputs.load_line_table(spark, sf_dir))


def csv_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the data lines that don't parse as a date and six numbers.

    Each row includes the raw text, the rejection reason and the invalid field.
    """
    parsed = parse_lines(get_data_lines(inputs.load_line_table(spark, sf_dir)))
    return quarantine_lines(
        filter_invalid_lines(parsed), new_scratch_folder(spark, "quarantine")
    )


def csv_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per file, the violations of strictly increasing date order.

    Tools that rely on file order would build incorrect histories from files with out-of-order or
    duplicate dates.
    """
    return audit_date_order(inputs.load_line_table(spark, sf_dir))


def elapsed_time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split valid lines by elapsed time instead of by row count.

    Dates are converted to epoch seconds and then to a fraction of their symbol's time range. The
    first 80% of that range is train, the next 10% val and the rest test.
    """
    valid = filter_valid_lines(
        parse_lines(get_data_lines(inputs.load_line_table(spark, sf_dir)))
    )
    timestamps = valid.select(
        *LINE_KEY, "symbol", epoch_seconds("date").alias("epoch_seconds")
    )
    return split_by_elapsed_time(materialize(timestamps), "epoch_seconds")


def daily_series_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the deliveries before 2020 into a stored daily series, then upsert the later ones.

    The later deliveries are merged twice to simulate a job retry; the merge is idempotent.
    """
    lines = get_data_lines_with_headers(load_table(spark, sf_dir, "csv_lines"))
    output = new_scratch_folder(spark, "daily-series")

    def restore_deliveries(comparison: str) -> str:
        batch = lines.filter(f"delivered_at {comparison} {inputs.FIT_UNTIL}")
        return restore_csv_files(batch, new_scratch_folder(spark, "csv"))

    initial, incremental = map_in_parallel(spark, restore_deliveries, ["<", ">="])
    for source in (initial, incremental, incremental):
        series = merge_deliveries(
            spark, source, f"{output}/series", f"{output}/quarantine"
        )
    return series


def dated_bars_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every valid line as a typed bar, with its date scaled to a feature between 0 and 1.

    Full bars are published as JSON Lines, and their open, close and ``date_range`` as four
    TFRecord shards. Dates are not deduplicated.
    """
    return _export_dated(spark, sf_dir, new_scratch_folder(spark, "dated-bars"))


def jsonl_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dated bars as JSON Lines and read them back."""
    output = new_scratch_folder(spark, "dated-bars")
    source = inputs.prepare_csv_folder(spark, sf_dir)
    export_dated_bars(spark, source, f"{output}/json", None, f"{output}/quarantine")
    numeric_fields = ", ".join(f"{name} double" for name in (*MEASURES, "date_range"))
    folder = get_published_path(spark, f"{output}/json")
    return spark.read.json(folder, f"date date, {numeric_fields}", mode="FAILFAST")


def tfrecord_sink_sharded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export open, close and ``date_range`` as four TFRecord shards and read them back."""
    output = new_scratch_folder(spark, "dated-bars")
    _export_dated(spark, sf_dir, output)
    return _read_float_records(spark, f"{output}/records", SLIM_FEATURES)


def fit_transform_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale every valid line with statistics fitted on its symbol's train files only.

    Each file role gets its own TFRecord output, and the scaler is saved for downstream jobs. A
    symbol with no train lines gets null measures.
    """
    return _fit_transform(spark, sf_dir, new_scratch_folder(spark, "scaled-bars"))


def tfrecord_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the scaled bars as TFRecords and read back the training set."""
    output = new_scratch_folder(spark, "scaled-bars")
    _fit_transform(spark, sf_dir, output)
    return _read_float_records(
        spark, f"{output}/{role_folder('train')}", SCALED_FEATURES
    )


def _export_dated(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    source = inputs.prepare_csv_folder(spark, sf_dir)
    return export_dated_bars(
        spark, source, f"{output}/json", f"{output}/records", f"{output}/quarantine"
    )


def _fit_transform(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    source = inputs.prepare_csv_folder(spark, sf_dir)
    paths_by_role = {
        role: Route(f"{source}/{role}", f"{output}/{role}")
        for role in files.list_names(spark, source)
    }
    train_paths = paths_by_role.pop(role_folder("train"))
    return fit_and_transform(
        spark,
        train_paths,
        list(paths_by_role.values()),
        f"{output}/transform",
        f"{output}/quarantine",
    )


def _read_float_records(
    spark: SparkSession, output: str, feature_names: tuple[str, ...]
) -> DataFrame:
    shards = list_record_files(spark, get_published_path(spark, output))
    features = dict.fromkeys(feature_names, FixedFeature("float", finite=False))
    return read_records_strict(shards, features).select(*feature_names)
