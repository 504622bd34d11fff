"""Fit, store and apply per-series scaling statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numeric import STATISTICS, summary_stats, finite_or_null
from barcast.operators.joins import Lookup
from barcast.schema import MEASURES, SERIES_KEY
from barcast.sources.versions import VersionStore, publish_table, read_versions


def stats_column(measure: str) -> str:
    """Return the name of the struct column that holds a measure's statistics."""
    return f"{measure}_stats"


def _mean(measure: str) -> Column:
    return F.expr(f"`{stats_column(measure)}`.mean")


def _divisor(measure: str, if_constant: str = "1") -> Column:
    std = f"`{stats_column(measure)}`.std"
    return F.expr(f"if({std} = 0, double('{if_constant}'), {std})")


def standardized(value: Column, measure: str, constant_to_nan: bool = False) -> Column:
    """Return the z-score of a value, using a measure's statistics.

    If the measure was constant, the value is only centred, or NaN with ``constant_to_nan``.
    """
    return (value - _mean(measure)) / _divisor(
        measure, "NaN" if constant_to_nan else "1"
    )


def unstandardize(value: Column, measure: str) -> Column:
    """Convert a z-score back to the measure's original units; the inverse of ``standardized``."""
    return value * _divisor(measure) + _mean(measure)


def explode_measures(fields: str, measures: Sequence[str] = MEASURES) -> Column:
    """Generate one row per measure, with its name and the SQL expressions in ``fields``.

    Each ``{}`` placeholder in ``fields`` is replaced with the measure's name.
    """
    structs = (
        f"struct('{name}' AS measure, {fields.replace('{}', name)})"
        for name in measures
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


@dataclass(frozen=True)
class Scaler:
    """Scales measures using per-key statistics of their finite values.

    ``statistics`` has one row per key and a ``<measure>_stats`` struct for each measure. With no
    keys, the whole table is treated as one series.
    """

    statistics: DataFrame
    keys: Sequence[str] = SERIES_KEY
    measures: Sequence[str] = MEASURES
    lookup: Lookup | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str] = SERIES_KEY,
        measures: Sequence[str] = MEASURES,
        **extra_aggs: Column,
    ) -> "Scaler":
        """Fit all measures in one aggregation, keeping any ``extra_aggs`` as columns per key."""
        finite_df = df.withColumns(
            {measure: finite_or_null(measure) for measure in measures}
        )
        statistics = finite_df.groupBy(*keys).agg(
            *(
                summary_stats(measure).alias(stats_column(measure))
                for measure in measures
            ),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
        return cls(statistics, keys, measures)

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        keys: Sequence[str] = SERIES_KEY,
        measures: Sequence[str] = MEASURES,
    ) -> "Scaler":
        """Build a scaler from long-format statistics; the inverse of ``to_table``."""
        extra_columns = [
            name
            for name in table.columns
            if name not in (*keys, "measure", *STATISTICS)
        ]
        fields = ", ".join(STATISTICS)
        structs = [
            F.expr(
                f"any_value(struct({fields})) FILTER (WHERE measure = '{measure}')"
            ).alias(stats_column(measure))
            for measure in measures
        ]
        extra_aggs = [F.any_value(name).alias(name) for name in extra_columns]
        return cls(table.groupBy(*keys).agg(*structs, *extra_aggs), keys, measures)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Scaler":
        """Load a saved scaler, by default the folder's latest version."""
        saved_version = VersionStore(spark, folder).get(version)
        table = read_versions(spark, saved_version)
        return cls.from_table(
            table, saved_version.details["keys"], saved_version.details["measures"]
        )

    def stored(self) -> "Scaler":
        """Return this scaler with its statistics materialised, so reuse doesn't recompute them."""
        if self.lookup:
            return self
        lookup = Lookup.of(self.statistics, self.keys)
        return replace(self, statistics=lookup.table, lookup=lookup)

    def to_table(self) -> DataFrame:
        """Return the statistics in long format, with one row per key and measure."""
        base_columns = (*self.keys, *map(stats_column, self.measures))
        extra_columns = [
            name for name in self.statistics.columns if name not in base_columns
        ]
        fields = ", ".join(
            f"`{stats_column('{}')}`.{name} AS {name}" for name in STATISTICS
        )
        return self.statistics.select(
            *self.keys, explode_measures(fields, self.measures), *extra_columns
        )

    def save(self, folder: str) -> DataFrame:
        """Publish the statistics as the folder's next version and return the published table."""
        metadata = {"keys": list(self.keys), "measures": list(self.measures)}
        return publish_table(self.to_table(), folder, **metadata)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the ``<measure>_stats`` columns onto ``df``."""
        return self.stored().lookup.attach(df, how)

    def standardize(
        self,
        df: DataFrame,
        constant_to_nan: bool = False,
        keep: Sequence[str] = (),
        precision: str = "double",
    ) -> DataFrame:
        """Replace each measure with its z-score, computed as a double and cast to ``precision``.

        A value that isn't finite, or whose key has no statistics, becomes null. A measure that was
        constant during fitting is only centred, or NaN with ``constant_to_nan``. The statistics
        columns of the measures in ``keep`` are retained, for converting predictions back to prices.
        """
        z_scores = {}
        for measure in self.measures:
            z_score = standardized(finite_or_null(measure), measure, constant_to_nan)
            z_scores[measure] = z_score.cast(precision)
        scaled = self.attach(df).withColumns(z_scores)
        return scaled.select(*df.columns, *map(stats_column, keep))

    def to_unit_range(self, df: DataFrame) -> DataFrame:
        """Min-max scale each measure by its fitted range; null if the min and max are equal."""
        scaled_columns = {}
        for measure in self.measures:
            stats = F.col(stats_column(measure))
            low, high = stats["min_value"], stats["max_value"]
            scaled_columns[measure] = F.try_divide(
                finite_or_null(measure) - low, high - low
            )
        return self.attach(df).withColumns(scaled_columns).select(df.columns)
