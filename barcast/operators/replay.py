"""Replay a feed, forecasting each bar from point-in-time data and again from the final data.

Each message gets a validity interval during which it was the clean version of its bar. A bar's
point-in-time history consists of the last preceding versions that were valid at that time. These
are almost always within a short lookback window. The remaining cases use an interval tree, so a
backfill or a long outage costs a few steps per bar rather than a full scan of the series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import all_finite
from barcast.model.registry import Forecaster
from barcast.model.scoring import rebalance_samples, prediction
from barcast.operators.bars import BAR_KEY, HAS_KEY, is_clean
from barcast.operators.joins import Lookup, attach
from barcast.operators.ranking import with_positions
from barcast.operators.scaling import Scaler, unstandardize
from barcast.operators.windows import with_histories
from barcast.runtime import materialize, materialize_with_metrics, run_in_parallel
from barcast.schema import HISTORY_COLUMNS, MEASURES, SERIES_KEY

# Number of preceding versions to search first, as a multiple of the history length.
LOOKBACK_FACTOR = 2
FAN_OUT = 32

_TARGET_COLUMNS = (*BAR_KEY, "received_at", "position", "open", "final_close")
_REQUEST_COLUMNS = (*_TARGET_COLUMNS, "live", "hindsight")


def build_bar_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate messages and add the interval during which each was its bar's clean version.

    The interval runs from ``known_from`` (null if never valid) to ``known_until`` (exclusive, null
    if still current). ``withdrawn_at`` is when a message with a higher ``bar_id`` first invalidated
    the bar. ``is_first`` flags the bar's first arrival and ``is_first_clean`` its first clean
    version. ``final_close`` is the close of the bar's final version, if that version is clean.
    """
    bar_window = Window.partitionBy(*BAR_KEY)
    latest_first = bar_window.orderBy(F.desc("bar_id"))
    newer_versions = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    received_at = F.col("received_at")
    arrival_order = F.struct("received_at", "bar_id")
    took_effect = F.isnull("known_until") | (received_at < F.col("known_until"))
    return (
        feed.filter(HAS_KEY)
        .select("bar_id", *BAR_KEY, "received_at", *MEASURES)
        .distinct()
        .withColumns(
            {
                "known_until": F.min(received_at).over(newer_versions),
                "withdrawn_at": F.min(F.when(~is_clean(), received_at)).over(
                    newer_versions
                ),
                "final_close": F.first(F.when(is_clean(), F.col("close"))).over(
                    latest_first
                ),
                "is_first": arrival_order == F.min(arrival_order).over(bar_window),
            }
        )
        .withColumn("known_from", F.when(is_clean() & took_effect, received_at))
        .withColumn(
            "is_first_clean",
            F.col("known_from") == F.min("known_from").over(bar_window),
        )
    )


def replay_forecasts(feed: DataFrame, model: Forecaster, start: Column) -> DataFrame:
    """Forecast the close of every bar that first arrived after ``start`` with a finite open.

    ``predicted_close`` uses that open and the clean bars known at arrival time; bars without a full
    history are dropped. ``hindsight_close`` uses the same open with the final history, and is null
    if that history is too short. ``close`` is the bar's final close, if clean. Both forecasts use a
    scaler fitted on the bars known at ``start``; symbols with no such bars are dropped.
    """
    length = model.history_length
    lookback = LOOKBACK_FACTOR * length
    is_target = F.col("is_first") & (F.col("received_at") > start) & all_finite("open")
    versions = build_bar_versions(feed).withColumn("is_target", is_target)
    materialized = materialize(versions.filter("is_target OR known_from IS NOT NULL"))
    scaler, numbered = run_in_parallel(
        feed.sparkSession,
        lambda: Scaler.fit(
            materialized.filter(_is_valid_at(F.struct("*"), start))
        ).stored(),
        # A target sorts first among its bar's versions, so all lower positions have an earlier ts.
        lambda: with_positions(
            materialized, SERIES_KEY, ["ts", "received_at", "bar_id"]
        ),
    )
    scaled = scaler.standardize(numbered, keep=["close"]).filter(
        "close_stats IS NOT NULL"
    )

    nearby_forecasts = materialize(
        _forecast_requests(_build_nearby_histories(scaled, length, lookback), model)
    )
    early_requests = scaled.filter(
        f"is_target AND position >= {length} AND position < {lookback}"
    ).select(
        *_TARGET_COLUMNS,
        F.expr("inline(array((true, false), (false, true))) AS (live, hindsight)"),
    )
    unresolved = (
        nearby_forecasts.filter("forecast IS NULL")
        .select(*_REQUEST_COLUMNS)
        .unionByName(early_requests)
    )
    distant_forecasts = _forecast_requests(
        _lookup_distant_histories(scaled, unresolved, length), model
    )
    forecasts = (
        nearby_forecasts.unionByName(distant_forecasts)
        .groupBy(*BAR_KEY, "received_at")
        .agg(
            F.expr("max(forecast) FILTER (WHERE live) AS live"),
            F.expr("max(forecast) FILTER (WHERE hindsight) AS hindsight"),
            F.expr("max(final_close) AS close"),
        )
        .filter("live IS NOT NULL")
    )
    return scaler.attach(forecasts).select(
        *BAR_KEY,
        "received_at",
        unstandardize(F.col("live"), "close").alias("predicted_close"),
        unstandardize(F.col("hindsight"), "close").alias("hindsight_close"),
        "close",
    )


def _is_valid_at(span: Column, as_of: Column) -> Column:
    return (span.known_from <= as_of) & (
        span.known_until.isNull() | (as_of < span.known_until)
    )


def _is_final_version(span: Column) -> Column:
    return span.known_from.isNotNull() & span.known_until.isNull()


def _take_last_bars(bars: Column, length: int) -> Column:
    """Return the last ``length`` bars, or an empty array if there are fewer."""
    return F.slice(bars, -length, length)


def _forecast_requests(requests: DataFrame, model: Forecaster) -> DataFrame:
    """Replace each request's ``bars`` with a standardised ``forecast``, null if they are empty."""
    inputs = requests.select(
        F.struct(*_REQUEST_COLUMNS).alias("request"),
        *(
            F.col(f"bars.{measure}").alias(name)
            for name, measure in zip(HISTORY_COLUMNS, MEASURES)
        ),
        F.expr("if(size(bars) > 0, open, NULL) AS open"),
    )
    return inputs.select("request.*", prediction(model).alias("forecast"))


def _build_nearby_histories(
    versions: DataFrame, length: int, lookback: int
) -> DataFrame:
    """Build each target's ``live`` and ``hindsight`` histories from ``lookback`` prior versions.

    If the two histories are identical, they share one row so that inference runs only once.
    """
    version = F.struct("known_from", "known_until", *MEASURES).alias("version")
    projected = versions.select(*_TARGET_COLUMNS, "is_target", version)
    live_bars = F.filter(
        "past_version", lambda span: _is_valid_at(span, F.col("received_at"))
    )
    final_bars = F.filter("past_version", _is_final_version)
    histories = F.struct(
        _take_last_bars(live_bars, length).alias("early"),
        _take_last_bars(final_bars, length).alias("late"),
    )
    return (
        with_histories(projected, lookback, measures=["version"])
        .filter("is_target")
        .select(*_TARGET_COLUMNS, F.inline(F.array(histories)))
        .withColumn("same", F.expr("size(early) > 0 AND early = late"))
        .selectExpr(
            "*",
            "posexplode(if(same, array(early), array(early, late))) AS (place, bars)",
        )
        .selectExpr(
            *_TARGET_COLUMNS,
            "place = 0 AS live",
            "same OR place = 1 AS hindsight",
            "bars",
        )
    )


def _lookup_distant_histories(
    versions: DataFrame, requests: DataFrame, length: int
) -> DataFrame:
    """Look up each request's ``bars`` in the interval tree, with no lookback limit.

    The search descends into nodes before the target that may contain a version valid at the
    request's as-of time. It takes the nearest nodes first and prunes the rest once the selected
    nodes are guaranteed to contain a full history.
    """
    requests, metrics = materialize_with_metrics(requests, furthest=F.max("position"))
    max_positions = requests.groupBy(*SERIES_KEY).agg(
        F.max("position").alias("furthest")
    )
    candidates = attach(versions, max_positions, SERIES_KEY).filter(
        "known_from IS NOT NULL AND position < furthest"
    )

    def is_visible(span: Column) -> Column:
        valid_at_arrival = _is_valid_at(span, F.col("received_at"))
        return F.when(F.col("live"), valid_at_arrival).otherwise(
            _is_final_version(span)
        )

    request_window = Window.partitionBy(*BAR_KEY, "live").orderBy(F.desc("node"))
    nearer_nodes = request_window.rowsBetween(Window.unboundedPreceding, -1)
    frontier = requests.withColumn("node", F.lit(0).cast("bigint"))
    for width, level in reversed(
        _build_interval_tree(candidates, metrics["furthest"] or 0, length)
    ):
        ends_before_target = (F.col("node") + 1) * width <= F.col("position")
        frontier = (
            level.attach(frontier.select(*_REQUEST_COLUMNS, "node"))
            .select(*_REQUEST_COLUMNS, F.explode("children").alias("child"))
            .withColumn("node", F.col("child.node"))
            .filter(
                (F.col("node") * width < F.col("position")) & is_visible(F.col("child"))
            )
            .withColumn(
                "n_sure",
                F.when(ends_before_target, F.size(F.filter("child.sure", is_visible))),
            )
            .withColumn("n_nearer", F.zeroifnull(F.sum("n_sure").over(nearer_nodes)))
            .filter(f"n_nearer < {length}")
        )
    sorted_bars = F.sort_array(
        F.collect_list(F.struct("node", *(f"child.{m}" for m in MEASURES)))
    )
    return (
        rebalance_samples(frontier, BAR_KEY)
        .groupBy(*_REQUEST_COLUMNS)
        .agg(_take_last_bars(sorted_bars, length).alias("bars"))
    )


def _build_interval_tree(
    versions: DataFrame, n_positions: int, length: int
) -> list[tuple[int, Lookup]]:
    """Build the tree bottom-up, returning (positions per child, ``children`` lookup) per level.

    Each child stores the bounding interval of its versions' validity intervals. For up to
    ``length`` of its bars, its ``sure`` array holds an interval throughout which the bar is
    guaranteed to have a clean version.
    """
    clean_interval_sql = "struct(known_from, withdrawn_at AS known_until)"
    nodes = versions.selectExpr(
        *SERIES_KEY,
        "position AS node",
        "known_from",
        "known_until",
        f"slice(array({clean_interval_sql}), 1, int(is_first_clean)) AS sure",
        *MEASURES,
    )
    levels, width = [], 1
    while not levels or width < n_positions:
        children = F.collect_list(F.struct(*nodes.drop(*SERIES_KEY).columns)).alias(
            "children"
        )
        parents = nodes.groupBy(
            *SERIES_KEY, F.expr(f"node div {FAN_OUT} AS parent")
        ).agg(children)
        level = Lookup.of(
            parents.withColumnRenamed("parent", "node"), [*SERIES_KEY, "node"]
        )
        levels.append((width, level))
        width *= FAN_OUT
        nodes = level.table.selectExpr(
            *SERIES_KEY,
            "node",
            "array_min(children.known_from) AS known_from",
            """if(exists(children, child -> child.known_until IS NULL), NULL,
                  array_max(children.known_until)) AS known_until""",
            f"slice(sort_array(flatten(children.sure)), 1, {length}) AS sure",
        )
    return levels
