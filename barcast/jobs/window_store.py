"""Incrementally maintained history windows for a bar feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.jobs.bar_store import PERIOD_KEY, BarStore, get_affected_symbols
from barcast.operators.bars import BAR_KEY, is_clean
from barcast.operators.joins import Lookup
from barcast.operators.ranking import with_positions
from barcast.operators.windows import with_histories_by
from barcast.runtime import run_in_parallel
from barcast.schema import HISTORY_LENGTH, MEASURES, SAMPLE_COLUMNS, SERIES_KEY
from barcast.sources.keyed_table import FOLDER, KeyedTable

_WINDOW_KEY = ("period", *BAR_KEY)
_WINDOW_COLUMNS = (*_WINDOW_KEY, *SAMPLE_COLUMNS, FOLDER)


class WindowStore:
    """Unscaled samples for all clean bars with a full history. Updates match a full rebuild.

    A changed bar affects its own window and those of the next ``history_length`` bars, regardless
    of the time between them. A small table of weekly clean-bar counts identifies the weeks that
    contain those bars and their histories, so only those weeks are read and recomputed.
    """

    def __init__(
        self, spark: SparkSession, path: str, history_length: int = HISTORY_LENGTH
    ):
        self.length = history_length
        self.bars = BarStore(spark, f"{path}/bars", "week")
        self.weeks = KeyedTable(spark, f"{path}/weeks", PERIOD_KEY)
        self.windows = KeyedTable(
            spark, f"{path}/windows", _WINDOW_KEY, by_date=True, wide=True
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("period")

    def changes_since(self, version: int) -> DataFrame:
        """Return the windows inserted, updated or deleted since ``version``."""
        return self.windows.changes_since(version).drop("period")

    def update(self, feed: DataFrame) -> int:
        """Ingest new feed messages and return the resulting version number."""
        affected_weeks = self.bars.update(feed)
        bars_by_week = self.bars.table.read_near(affected_weeks).groupBy(*PERIOD_KEY)
        weekly_counts = bars_by_week.agg(F.count_if(is_clean()).alias("n_bars"))
        new_counts = weekly_counts.join(affected_weeks.table, list(PERIOD_KEY), "semi")
        if self.windows.exists():
            self.weeks.merge(new_counts)
            self._repair(self._weeks_near(affected_weeks))
        else:
            run_in_parallel(
                feed.sparkSession, lambda: self.weeks.merge(new_counts), self._build
            )
        return self.windows.versions.get().number

    def _build(self) -> None:
        bars = self.bars.table.read().filter(is_clean()).select(*_WINDOW_KEY, *MEASURES)
        windows = self._windowed(with_positions(bars, SERIES_KEY, ["ts"]), *MEASURES)
        self.windows.merge(windows.select(*_WINDOW_COLUMNS))

    def _windowed(self, indexed_df: DataFrame, *measures: str) -> DataFrame:
        """Build windows in output partition order, so they can be written as they are produced."""
        with_folders_df = self.windows.with_folders(indexed_df)
        return with_histories_by(
            with_folders_df, FOLDER, self.length, measures=measures
        )

    def _weeks_near(self, affected_weeks: Lookup) -> Lookup:
        """Return the affected weeks, plus enough weeks on each side to cover a full history."""
        asc_window = Window.partitionBy("symbol").orderBy("period")
        desc_window = Window.partitionBy("symbol").orderBy(F.desc("period"))
        preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
        is_affected = F.isnotnull("last_ts")
        start = F.expr("bars_so_far - n_bars")
        end = F.col("bars_so_far")
        bars_since_change = start - F.max(F.when(is_affected, end)).over(asc_window)
        bars_until_change = F.min(F.when(is_affected, start)).over(desc_window) - end
        nearby_weeks = (
            self.weeks.read_matching(get_affected_symbols(affected_weeks))
            .join(affected_weeks.table, list(PERIOD_KEY), "left")
            .withColumn("bars_so_far", F.sum("n_bars").over(asc_window))
            .withColumn("touched_before", F.max("last_ts").over(preceding_window))
            .withColumn("distance", F.least(bars_since_change, bars_until_change))
            .filter(f"distance < {self.length}")
            .select(*PERIOD_KEY, "first_ts", "last_ts", "touched_before")
        )
        return Lookup.of(nearby_weeks, PERIOD_KEY)

    def _repair(self, nearby_weeks: Lookup) -> None:
        """Upsert the windows that overlap a changed time range, and delete obsolete windows.

        Positions are assigned as if the nearby weeks were contiguous. A window that would span a
        gap between them is at least a full history past the last change, so it is never upserted.
        """
        last_change = (
            "if(ts >= first_ts, least(ts, last_ts), touched_before) AS last_touch"
        )
        bars = self.bars.read_periods(nearby_weeks).selectExpr(
            *_WINDOW_KEY, *MEASURES, last_change
        )
        indexed_df = with_positions(bars.filter(is_clean()), SERIES_KEY, ["ts"])
        windows = self._windowed(indexed_df, *MEASURES, "ts")
        upserts = windows.filter("last_touch >= get(past_ts, 0)").select(
            *_WINDOW_COLUMNS
        )
        invalid_df = nearby_weeks.attach(
            self.bars.table.read_near(nearby_weeks).filter(~is_clean())
        )
        retracted_df = invalid_df.selectExpr(*_WINDOW_KEY, last_change).filter(
            "last_touch = ts"
        )
        short_history_df = indexed_df.filter(
            f"position < {self.length} AND last_touch IS NOT NULL"
        )
        deletes = retracted_df.select(*_WINDOW_KEY).unionByName(
            short_history_df.select(*_WINDOW_KEY)
        )
        self.windows.merge(upserts, deleted=deletes)
