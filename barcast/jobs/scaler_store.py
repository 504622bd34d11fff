"""Incrementally maintained scaling statistics for a bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs.bar_store import PERIOD_KEY, BarStore, get_affected_symbols
from barcast.operators.bars import is_clean
from barcast.operators.scaling import Scaler
from barcast.schema import MEASURES
from barcast.sources.keyed_table import KeyedTable

STATISTICS_KEY = ("symbol", "measure")


class ScalerStore:
    """Versioned statistics of each symbol's clean bars. Earlier versions remain loadable.

    Moments are stored per month. An update recomputes the affected months and merges them with the
    others. Values are never subtracted, so a retracted outlier leaves no rounding error behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.bars = BarStore(spark, f"{path}/bars", "month")
        self.months = KeyedTable(spark, f"{path}/months", PERIOD_KEY)
        self.statistics = KeyedTable(spark, f"{path}/statistics", STATISTICS_KEY)

    def load(self, version: int | None = None) -> Scaler:
        return Scaler.from_table(self.statistics.read(version))

    def update(self, feed: DataFrame) -> int:
        """Ingest new feed messages and return the resulting version number."""
        affected_periods = self.bars.update(feed)
        clean_condition = is_clean()
        bars = self.bars.read_periods(affected_periods).withColumns(
            {measure: F.when(clean_condition, F.col(measure)) for measure in MEASURES}
        )
        self.months.merge(Scaler.fit(bars, PERIOD_KEY).statistics)
        monthly_stats = self.months.read_matching(
            get_affected_symbols(affected_periods)
        )
        self.statistics.merge(
            _merge_monthly_stats(Scaler(monthly_stats, PERIOD_KEY).to_table()),
            delete_where="n = 0",
        )
        return self.statistics.versions.get().number

    def compare(self, version: int) -> DataFrame:
        """Compare the count, mean and standard deviation of ``version`` with the latest values."""
        old_df = self.statistics.read(version).selectExpr(
            *STATISTICS_KEY, "n AS n_old", "mean AS mean_old", "std AS std_old"
        )
        new_df = self.statistics.read().select(*STATISTICS_KEY, "n", "mean", "std")
        return old_df.join(new_df, list(STATISTICS_KEY), "full").fillna(
            0, ["n_old", "n"]
        )


def _merge_monthly_stats(monthly_stats: DataFrame) -> DataFrame:
    """Merge monthly statistics. Total variance is within-month plus between-month variance."""
    over_key = f"OVER (PARTITION BY {', '.join(STATISTICS_KEY)})"
    is_constant = "min(min_value) = max(max_value)"
    variance = "try_divide(sum(n * (std * std + pow(mean - overall, 2))), sum(n))"
    return (
        monthly_stats.selectExpr(
            "*", f"try_divide(sum(n * mean) {over_key}, sum(n) {over_key}) AS overall"
        )
        .groupBy(*STATISTICS_KEY)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"if({is_constant}, min(min_value), max(overall)) AS mean"),
            F.expr(f"if({is_constant}, 0D, sqrt({variance})) AS std"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )
