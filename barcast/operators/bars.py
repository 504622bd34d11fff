"""Deduplicate and validate a raw bar feed that contains redeliveries and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import all_finite
from barcast.operators.joins import attach
from barcast.operators.ranking import latest_per_key
from barcast.runtime import materialize
from barcast.schema import MEASURES

BAR_KEY = ("symbol", "ts")
HAS_KEY = "symbol IS NOT NULL AND ts IS NOT NULL"


def is_clean() -> Column:
    return all_finite(*MEASURES)


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the full row with the highest ``bar_id`` for each symbol and timestamp."""
    return latest_per_key(feed.filter(HAS_KEY), BAR_KEY, "bar_id")


def current_bars(feed: DataFrame) -> DataFrame:
    """Return the key and measure columns of the latest message for each bar."""
    return get_latest_messages(feed).select(*BAR_KEY, *MEASURES)


def clean_bars(feed: DataFrame) -> DataFrame:
    """Return current bars whose measures are all finite. An invalid correction removes its bar."""
    return current_bars(feed).filter(is_clean())


def get_rejected_messages(feed: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, with the rejection reason and number of copies.

    ``latest_messages`` is the result of ``get_latest_messages`` for the same feed.
    """
    message_counts = feed.groupBy("bar_id", *BAR_KEY).agg(
        F.count("*").alias("n_copies")
    )
    has_null = F.expr(" OR ".join(f"{measure} IS NULL" for measure in MEASURES))
    status = (
        F.when(has_null, "missing_value")
        .when(~is_clean(), "not_finite")
        .otherwise("clean")
    )
    fallback_reason = F.expr(f"if({HAS_KEY}, 'superseded', 'no_key')")
    rejected = (
        message_counts.join(
            latest_messages.select("bar_id", status.alias("flaw")), "bar_id", "left"
        )
        .withColumn("reason", F.coalesce("flaw", fallback_reason))
        .filter("reason != 'clean'")
    )
    rejected = materialize(rejected)
    replacements = latest_messages.join(
        rejected.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    return attach(
        rejected, replacements.selectExpr(*BAR_KEY, "bar_id AS winner"), BAR_KEY, "left"
    ).selectExpr(
        "bar_id",
        *BAR_KEY,
        "reason",
        "nullif(winner, bar_id) AS replaced_by",
        "n_copies",
    )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate clean intraday bars into one bar per symbol and calendar date."""
    return bars.groupBy("symbol", F.expr("date(ts) AS date")).agg(
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("min_by(open, ts) AS open"),
        F.expr("max_by(close, ts) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("max_by(adj_close, ts) AS adj_close"),
        F.expr("count(*) AS n_bars"),
    )
