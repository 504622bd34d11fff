"""Streaming jobs for CSV lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.functions.timeline import DATE_SPAN
from barcast.jobs.scaler_store import STATISTICS_KEY
from barcast.operators.lines import (
    get_data_lines,
    dated_bars,
    filter_invalid_lines,
    parse_lines,
    filter_valid_lines,
)
from barcast.operators.scaling import Scaler
from barcast.sources.keyed_table import KeyedTable
from barcast.streaming.runner import for_each_batch, start

_DATED_SCHEMA = """
    file_id bigint, line_no bigint, symbol string, date date, high double, low double,
    open double, close double, volume double, adj_close double, date_range double"""


def append_dated_bars(
    lines: DataFrame,
    output: str,
    date_span: tuple[datetime.date, datetime.date] = DATE_SPAN,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid lines to ``bars`` (JSON Lines) and the rest to ``quarantine``, exactly once."""
    parsed_df = parse_lines(get_data_lines(lines))
    writers = {
        "bars": dated_bars(filter_valid_lines(parsed_df), date_span).writeStream.format(
            "json"
        ),
        "quarantine": filter_invalid_lines(parsed_df).writeStream.format("parquet"),
    }
    return [
        start(
            lines.sparkSession,
            writer.option("path", f"{output}/{name}"),
            f"{output}/checkpoint/{name}",
            trigger_interval,
        )
        for name, writer in writers.items()
    ]


def read_dated_bars(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_DATED_SCHEMA).json(f"{output}/bars", mode="FAILFAST")


def get_running_statistics_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table ``fit_running_scaler`` writes; ``Scaler.from_table`` loads its versions."""
    return KeyedTable(spark, f"{output}/statistics", STATISTICS_KEY)


def fit_running_scaler(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Compute running per-symbol statistics over the training lines and upsert changed rows.

    The streaming state is one row of moments per symbol.
    """
    train_df = filter_valid_lines(
        parse_lines(get_data_lines(lines).filter("file_role = 'train'"))
    )
    table = get_running_statistics_table(lines.sparkSession, output)
    stats_df = Scaler.fit(train_df).to_table()
    return for_each_batch(
        stats_df,
        lambda batch_df, _: table.merge(batch_df),
        output,
        trigger_interval,
        "update",
    )
