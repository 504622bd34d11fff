"""Load and prepare the source tables for the predefined queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs.training import NoSamples
from barcast.operators import lines
from barcast.runtime import new_scratch_folder, ensure_parallelism
from barcast.sources.archive import restore_csv_files, restore_record_files
from barcast.sources.record_source import read_samples
from barcast.sources.tables import load_table

Query = Callable[[SparkSession, str], DataFrame]

# Cutoff for queries that fit on historical data and apply the result to later data.
FIT_UNTIL = "timestamp_ntz '2020-01-01'"


def feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "price_bars")


def split_feed_into_loads(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into messages received before October 2020 and those received since."""
    messages = feed(spark, sf_dir)
    before_cutoff = F.expr("received_at < timestamp_ntz '2020-10-01'")
    return messages.filter(before_cutoff), messages.filter(~before_cutoff)


def saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "saved_models")


def requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, sf_dir, "serving_requests"))


def load_line_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, sf_dir, "csv_lines"))


def daily_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one bar per symbol and date, parsing the delivered lines by header name."""
    with_headers = lines.get_data_lines_with_headers(load_line_table(spark, sf_dir))
    return lines.daily_series(
        lines.filter_valid_lines(lines.parse_lines(with_headers, by_header=True))
    )


def prepare_csv_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the delivered CSV files from their lines into a scratch folder and return its path."""
    with_headers = lines.get_data_lines_with_headers(
        load_table(spark, sf_dir, "csv_lines")
    )
    return restore_csv_files(with_headers, new_scratch_folder(spark, "csv"))


def record_files(spark: SparkSession, sf_dir: str, *subsets: str) -> DataFrame:
    """Load the TFRecord files of the given subsets, or of all subsets by default."""
    archive = load_table(spark, sf_dir, "record_files").select(
        "file_id", "subset", "content"
    )
    return archive.filter(F.col("subset").isin(*subsets)) if subsets else archive


def prepare_record_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the delivered TFRecord files into a scratch folder and return its path."""
    archive = ensure_parallelism(record_files(spark, sf_dir))
    return restore_record_files(archive, new_scratch_folder(spark, "records"))


def samples(
    spark: SparkSession, sf_dir: str, *subsets: str, packed: bool = False
) -> DataFrame:
    """Read the stored samples of the given subsets, or of all subsets by default."""
    return read_samples(record_files(spark, sf_dir, *subsets), packed=packed)


def return_empty_if_no_samples(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` if it raises ``NoSamples``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, sf_dir: str) -> DataFrame:
            try:
                return query(spark, sf_dir)
            except NoSamples:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator
