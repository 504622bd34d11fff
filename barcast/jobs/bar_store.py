"""Tables maintained incrementally from a feed of new, late, corrected and retracted bars.

An update reads only the Parquet pages of the affected periods, and a small update also prunes by
symbol. Every step recomputes from stored bars instead of applying deltas, so updates are
idempotent: an interrupted or redelivered update can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.bars import (
    BAR_KEY,
    HAS_KEY,
    get_latest_messages,
    is_clean,
    aggregate_daily_bars,
)
from barcast.operators.joins import Lookup
from barcast.operators.lines import DAY_KEY
from barcast.schema import SERIES_KEY
from barcast.sources.keyed_table import KeyedTable

PERIOD_KEY = ("symbol", "period")


def get_affected_symbols(affected_periods: Lookup) -> Lookup:
    """Return the distinct symbols in the periods affected by an update."""
    return Lookup.of(affected_periods.table.select(*SERIES_KEY).distinct(), SERIES_KEY)


class BarStore:
    """Stores the latest message per symbol and timestamp, grouped by day, week or month."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        self.table = KeyedTable(spark, path, ["period", *BAR_KEY], by_date=True)
        period_start = "date(ts)" if period == "day" else f"trunc(date(ts), '{period}')"
        self._period = f"{period_start} AS period"

    def read(self) -> DataFrame:
        return self.table.read().drop("period")

    def read_periods(self, periods: Lookup) -> DataFrame:
        """Read the stored messages for the given periods, joined with the lookup's columns."""
        return self.table.read_matching(periods)

    def update(self, feed_df: DataFrame) -> Lookup:
        """Upsert messages that are new or have a higher ``bar_id`` than the stored version.

        Returns the affected periods, with the feed's ``first_ts`` and ``last_ts`` in each.
        """
        periods_df = (
            feed_df.filter(HAS_KEY)
            .groupBy("symbol", F.expr(self._period))
            .agg(F.expr("min(ts) AS first_ts"), F.expr("max(ts) AS last_ts"))
        )
        affected_periods = Lookup.of(periods_df, PERIOD_KEY)
        updates_df = get_latest_messages(feed_df).selectExpr("*", self._period)
        if self.table.exists():
            is_stale = "new.symbol = old.symbol AND new.ts = old.ts AND new.bar_id <= old.bar_id"
            existing_df = self.read_periods(affected_periods).alias("old")
            updates_df = updates_df.alias("new").join(
                existing_df, F.expr(is_stale), "left_anti"
            )
        self.table.merge(updates_df)
        return affected_periods


class DailyBarStore:
    """Stores daily aggregates of a feed's valid bars."""

    def __init__(self, spark: SparkSession, path: str):
        self.bars = BarStore(spark, f"{path}/bars")
        self.days = KeyedTable(spark, f"{path}/days", DAY_KEY)

    def read(self) -> DataFrame:
        return self.days.read()

    def update(self, feed_df: DataFrame) -> None:
        """Recompute the aggregates for affected days, deleting days with no valid bars left."""
        affected_periods = self.bars.update(feed_df)
        daily_df = aggregate_daily_bars(
            self.bars.read_periods(affected_periods).filter(is_clean())
        )
        affected_days_df = affected_periods.table.selectExpr("symbol", "period AS date")
        self.days.merge(
            affected_days_df.join(daily_df, list(DAY_KEY), "left"), "n_bars IS NULL"
        )
