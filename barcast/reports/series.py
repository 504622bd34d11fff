"""Per-series profiling: head and tail previews, ranges, quantiles and drift between subsets."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import all_finite, summary_stats, finite_or_null
from barcast.functions.timeline import subset_by_rank
from barcast.operators.ranking import top_n_per_key
from barcast.operators.samples import SplitSeries
from barcast.operators.scaling import explode_measures, standardized, stats_column
from barcast.operators.splits import QUANTILE_ACCURACY, split_by_rank
from barcast.operators.windows import with_histories
from barcast.runtime import materialize
from barcast.schema import (
    HISTORY_LENGTH,
    MEASURES,
    SERIES_KEY,
    SPLIT_BOUNDARIES,
    SUBSETS,
)


def preview_series(bars: DataFrame, size: int = 5) -> DataFrame:
    """Return each symbol's first and last ``size`` bars with positions, avoiding a full sort."""
    materialized = materialize(bars)
    head = top_n_per_key(materialized, SERIES_KEY, ["ts"], size).withColumn(
        "side", F.lit("head")
    )
    tail = top_n_per_key(materialized, SERIES_KEY, [F.desc("ts")], size).withColumn(
        "side", F.lit("tail")
    )
    counts = materialized.groupBy("symbol").agg(F.count("*").alias("n_bars"))
    return (
        head.unionByName(tail)
        .join(counts, "symbol")
        .withColumn("position", F.expr("if(side = 'head', rank - 1, n_bars - rank)"))
        .filter(f"side = 'head' OR position >= {size}")
        .select("symbol", "ts", "position", "n_bars", "side", *MEASURES)
    )


def compute_extent_bands(bars: DataFrame) -> DataFrame:
    """Compute price chart background bands: each subset's time fraction and the close range."""
    band_structs = ", ".join(
        f"struct('{subset}' AS band, {start}D AS band_from, {end}D AS band_to)"
        for subset, (start, end) in zip(SUBSETS, pairwise((0, *SPLIT_BOUNDARIES, 1)))
    )
    return (
        bars.filter(all_finite("close"))
        .groupBy("symbol")
        .agg(F.min("close").alias("min_close"), F.max("close").alias("max_close"))
        .selectExpr(
            "symbol", f"inline(array({band_structs}))", "min_close", "max_close"
        )
    )


def compute_measure_quantiles(bars: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quantiles of finite values per measure."""
    profiles = [
        F.expr(f"""struct(count({name}) AS n, min({name}) AS low, max({name}) AS high,
                       percentile_approx({name}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS at)
                AS {name}""") for name in MEASURES
    ]
    return (
        bars.withColumns({measure: finite_or_null(measure) for measure in MEASURES})
        .groupBy("symbol")
        .agg(*profiles)
        .select("symbol", explode_measures("{} AS profile"))
        .selectExpr(
            "symbol",
            "measure",
            "profile.n",
            "profile.low AS min_value",
            "profile.at[0] AS p01",
            "profile.at[1] AS p50",
            "profile.at[2] AS p99",
            "profile.high AS max_value",
        )
        .filter("n > 0")
    )


def compute_scaling_leakage(bars: DataFrame) -> DataFrame:
    """Compare full-series statistics with train-only statistics, per symbol and measure.

    Both scalings are linear, so their largest difference occurs at the series' min or max.
    """
    train_columns = {
        f"train_{name}": F.expr(f"if(subset = 'train', {name}, NULL)")
        for name in MEASURES
    }
    z_differences = ", ".join(
        f"abs((whole.{bound} - whole.mean) / whole.std - (whole.{bound} - train.mean) / train.std)"
        for bound in ("min_value", "max_value")
    )
    return (
        split_by_rank(bars, ["ts"])
        .withColumns(train_columns)
        .groupBy("symbol")
        .agg(
            *(
                summary_stats(column).alias(column)
                for column in (*MEASURES, *train_columns)
            )
        )
        .select("symbol", explode_measures("{} AS whole, train_{} AS train"))
        .filter("train.std > 0")
        .selectExpr(
            "symbol",
            "measure",
            "(whole.mean - train.mean) / train.std AS mean_shift",
            "whole.std / train.std AS std_ratio",
            f"greatest({z_differences}) AS max_z_difference",
        )
    )


def compute_held_out_drift(bars: DataFrame) -> DataFrame:
    """Compute the drift of val and test bars from the train bars, per symbol and measure."""
    series = SplitSeries.of(bars, ["ts"], train_only=True)

    def aggregate_drift(measure: str) -> Column:
        z_score = standardized(F.col(measure), measure)
        stats = stats_column(measure)
        out_of_range = f"{measure} NOT BETWEEN {stats}.min_value AND {stats}.max_value"
        return F.struct(
            F.expr("count(*) AS n"),
            F.avg(z_score).alias("mean_z"),
            F.max(F.abs(z_score)).alias("max_abs_z"),
            F.expr(f"count_if({out_of_range}) AS n_outside"),
        ).alias(measure)

    return (
        series.scaler.attach(series.bars.filter("subset != 'train'"))
        .groupBy("symbol", "subset")
        .agg(*map(aggregate_drift, MEASURES))
        .select("symbol", "subset", explode_measures("{} AS drift"))
        .select("symbol", "subset", "measure", "drift.*")
    )


def summarize_history_spans(
    daily_bars: DataFrame, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Report sample counts, windows crossing a split boundary and gaps, per symbol and subset."""
    days = split_by_rank(
        daily_bars.selectExpr("symbol", "unix_date(date) AS day"), ["day"]
    )
    window_start_subset = subset_by_rank(F.col("position") - length, F.col("n_rows"))
    next_days = f"array_append(slice(past_day, 2, {length}), day)"
    samples = with_histories(days, length, measures=["day"]).select(
        "symbol",
        "subset",
        (window_start_subset != F.col("subset")).alias("crosses"),
        F.expr("day - past_day[0] AS span"),
        F.expr(
            f"array_max(zip_with(past_day, {next_days}, (one, next) -> next - one)) AS gap"
        ),
    )
    warmup_rows = days.filter(f"position < {length}").select("symbol", "subset")
    return (
        samples.unionByName(warmup_rows, allowMissingColumns=True)
        .groupBy("symbol", "subset")
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("count(span) AS n_samples"),
            F.expr("count_if(crosses) AS n_crossing"),
            F.expr("max(span) AS max_span_days"),
            F.expr("max(gap) AS max_gap_days"),
        )
    )
