"""DuckDB reference SQL for the queries over the bar feed."""

from barcast.plans.inputs_sql import (
    ALL_FINITE,
    CLEAN_BARS,
    MEASURE_COLUMNS,
    CURRENT_BARS,
    format_per_measure,
    ranked_sql,
)

BAR_FEED_VALIDATION = f"""
WITH messages AS (SELECT *, count(*) AS n_copies FROM price_bars GROUP BY ALL),
rivals AS (SELECT *, max(bar_id) OVER (PARTITION BY symbol, ts) AS winner FROM messages)
SELECT bar_id, symbol, ts,
       CASE WHEN symbol IS NULL OR ts IS NULL THEN 'no_key'
            WHEN bar_id < winner THEN 'superseded'
            WHEN {format_per_measure("{m} IS NULL", " OR ")} THEN 'missing_value'
            WHEN NOT ({ALL_FINITE}) THEN 'not_finite' END AS reason,
       CASE WHEN reason = 'superseded' THEN winner END AS replaced_by, n_copies
FROM rivals WHERE reason IS NOT NULL"""

DAILY_CSV_FROM_BARS = f"""
SELECT symbol, ts::DATE AS date, max(high) AS high, min(low) AS low, arg_min(open, ts) AS open,
       arg_max(close, ts) AS close, sum(volume) AS volume, arg_max(adj_close, ts) AS adj_close,
       count(*) AS n_bars
FROM {CLEAN_BARS} GROUP BY symbol, date"""

QUANTILE_SPLIT = f"""
SELECT symbol, ts, r AS position, n AS n_bars, subset FROM {ranked_sql(CURRENT_BARS, "ts")}"""

SPLIT_RULE_COMPARISON = f"""
WITH timed AS (
    SELECT *, epoch_us(ts) - min(epoch_us(ts)) OVER series AS elapsed,
           max(epoch_us(ts)) OVER series - min(epoch_us(ts)) OVER series AS span
    FROM {ranked_sql(CURRENT_BARS, "ts")} WHERE n > 1 WINDOW series AS (PARTITION BY symbol))
SELECT symbol, subset AS quantile_subset,
       CASE WHEN 10 * elapsed < 8 * span THEN 'train' WHEN 10 * elapsed < 9 * span THEN 'val'
            ELSE 'test' END AS elapsed_subset,
       count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM timed GROUP BY ALL"""

SERIES_EXTENT_BANDS = f"""
SELECT symbol, unnest(['train', 'val', 'test']) AS band,
       unnest([0, 0.8, 0.9]::DOUBLE[]) AS band_from, unnest([0.8, 0.9, 1]::DOUBLE[]) AS band_to,
       min(close) AS min_close, max(close) AS max_close
FROM {CURRENT_BARS} WHERE isfinite(close) GROUP BY symbol"""

SERIES_PREVIEW = f"""
SELECT symbol, ts, r AS position, n AS n_bars,
       CASE WHEN r < 5 THEN 'head' ELSE 'tail' END AS side, {MEASURE_COLUMNS}
FROM {ranked_sql(CURRENT_BARS, "ts")} WHERE r < 5 OR r >= n - 5"""
