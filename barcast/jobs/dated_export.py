"""Export parsed price rows with each date normalized to a date range."""

import datetime
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.timeline import DATE_SPAN
from barcast.jobs.quarantine import checked_lines
from barcast.operators.lines import FIELDS, dated_bars
from barcast.runtime import run_in_parallel
from barcast.sources.record_sink import SUFFIX, write_examples
from barcast.sources.versions import VersionStore

JSON_FIELDS = (*FIELDS, "date_range")
SLIM_FEATURES = ("open", "close", "date_range")


def export_dated_bars(
    spark: SparkSession,
    input_path: str,
    json_path: str,
    record_path: str | None,
    quarantine_path: str,
    span: tuple[datetime.date, datetime.date] = DATE_SPAN,
    shards: int | None = 4,
    prefix: str = "bars",
    suffix: str = SUFFIX,
    strict: bool = False,
) -> DataFrame:
    """Publish valid rows as JSON Lines and as TFRecords of ``SLIM_FEATURES``, and return the bars.

    Fields are read by position, and the first line of each file is skipped. Encoding runs on all
    tasks, but each shard has a single writer, so increase ``shards`` with the data volume or pass
    None for one file per partition. If ``record_path`` is None, only JSON Lines are written.
    """
    valid_df = checked_lines(spark, [input_path], quarantine_path, strict)
    bars_df = dated_bars(valid_df, span)
    features_df = bars_df.select(*SLIM_FEATURES)
    with ExitStack() as stack:
        json_version = stack.enter_context(VersionStore(spark, json_path).draft())
        write_tasks = [
            lambda: bars_df.select(*JSON_FIELDS).write.json(json_version.path)
        ]
        if record_path:
            record_version = stack.enter_context(
                VersionStore(spark, record_path).draft()
            )
            write_tasks.append(
                lambda: write_examples(
                    features_df, record_version.path, prefix, shards, suffix
                )
            )
        run_in_parallel(spark, *write_tasks)
    return bars_df
