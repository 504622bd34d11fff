"""Streaming jobs for the live bar feed.

Corrections can arrive months late, so no job uses a watermark and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.jobs.bar_store import BarStore, DailyBarStore
from barcast.jobs.window_store import WindowStore
from barcast.model.registry import Forecaster
from barcast.operators.bars import BAR_KEY, HAS_KEY, get_latest_messages, is_clean
from barcast.operators.forecasts import forecast_last_bars
from barcast.operators.scaling import Scaler
from barcast.operators.windows import collect_last_bars
from barcast.runtime import materialize, run_in_parallel
from barcast.schema import HISTORY_LENGTH, MEASURES, SERIES_KEY
from barcast.sources.keyed_table import KeyedTable
from barcast.sources.versions import VersionStore
from barcast.streaming.runner import for_each_batch


def upsert_bars(
    feed: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into the ``BarStore`` at ``<output>/bars``; null-key rows go to ``quarantine``."""
    spark = feed.sparkSession
    store = BarStore(spark, f"{output}/bars")
    quarantine = VersionStore(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_key_df = batch_df.filter(f"NOT ({HAS_KEY})")
        run_in_parallel(
            spark,
            lambda: store.update(batch_df),
            lambda: quarantine.append_batch(null_key_df, batch_id),
        )

    return for_each_batch(feed, process_batch, output, trigger_interval)


def maintain_daily_bars(
    feed: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``DailyBarStore`` at ``output``."""
    store = DailyBarStore(feed.sparkSession, output)
    return for_each_batch(
        feed, lambda batch_df, _: store.update(batch_df), output, trigger_interval
    )


def maintain_windows(
    feed: DataFrame,
    output: str,
    history_length: int = HISTORY_LENGTH,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``WindowStore`` at ``output``."""
    store = WindowStore(feed.sparkSession, output, history_length)
    return for_each_batch(
        feed, lambda batch_df, _: store.update(batch_df), output, trigger_interval
    )


def append_scaled_bars(
    feed: DataFrame,
    scaler_folder: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages, standardize with a saved scaler and append to ``<output>/bars``."""
    scaler = Scaler.load(feed.sparkSession, scaler_folder).stored()
    scaled_store = VersionStore(feed.sparkSession, f"{output}/bars")
    messages_df = (
        feed.filter(HAS_KEY)
        .selectExpr("bar_id", *BAR_KEY, *MEASURES, "close AS raw_close")
        .dropDuplicates(["bar_id"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scaled_store.append_batch(scaler.standardize(materialize(batch_df)), batch_id)

    return for_each_batch(messages_df, process_batch, output, trigger_interval)


def get_latest_forecasts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table written by ``maintain_latest_forecasts``."""
    return KeyedTable(spark, f"{output}/forecasts", SERIES_KEY)


def maintain_latest_forecasts(
    feed: DataFrame,
    scaler_folder: str,
    model: Forecaster,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a forecast, in price units, for each symbol's latest complete bar.

    Incomplete messages are ignored and never retract a bar. A bar that has left a symbol's latest
    history window therefore cannot re-enter it, so only the bars in that window are stored.
    """
    spark = feed.sparkSession
    scaler = Scaler.load(spark, scaler_folder).stored()
    history_table = KeyedTable(spark, f"{output}/tails", SERIES_KEY)
    forecasts_table = get_latest_forecasts_table(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates_df = batch_df
        if history_table.exists():
            existing_df = history_table.read().join(
                batch_df.select("symbol").distinct(), "symbol", "left_semi"
            )
            candidates_df = existing_df.select("symbol", F.inline("bars")).unionByName(
                batch_df
            )
        latest_df = materialize(
            collect_last_bars(
                get_latest_messages(candidates_df), model.history_length + 1
            )
        )
        run_in_parallel(
            spark,
            lambda: history_table.merge(latest_df),
            lambda: forecasts_table.merge(forecast_last_bars(latest_df, scaler, model)),
        )

    complete_df = (
        feed.filter(HAS_KEY).filter(is_clean()).select(*BAR_KEY, "bar_id", *MEASURES)
    )
    return for_each_batch(complete_df, process_batch, output, trigger_interval)
