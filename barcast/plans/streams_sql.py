"""DuckDB reference SQL for the final results of the streaming queries."""

from barcast.plans.deliveries_sql import DATED_BARS_EXPORT
from barcast.plans.feed_sql import DAILY_CSV_FROM_BARS
from barcast.plans.inputs_sql import (
    CLEAN_BARS,
    MEASURE_COLUMNS,
    CURRENT_BARS,
    LINES_BY_POSITION,
    HISTORY_COLUMNS,
    STATISTICS,
    unpivot_measures_sql,
    scaled_sql,
    windowed_sql,
)

STREAM_DATED_BARS = DATED_BARS_EXPORT

STREAM_RUNNING_SCALER = f"""
SELECT symbol, measure, {STATISTICS}
FROM {unpivot_measures_sql(LINES_BY_POSITION)} WHERE file_role = 'train' GROUP BY symbol, measure"""

STREAM_BARS_UPSERT = (
    f"SELECT symbol, ts, bar_id, {MEASURE_COLUMNS}, received_at FROM {CURRENT_BARS}"
)

STREAM_DAILY_BARS = DAILY_CSV_FROM_BARS

STREAM_WINDOW_SAMPLES = f"SELECT symbol, ts, {HISTORY_COLUMNS}, open, close FROM {windowed_sql(CLEAN_BARS, 'ts')}"

STREAM_SCALE_BARS = f"""
WITH earlier AS (SELECT * FROM {CLEAN_BARS} WHERE ts < TIMESTAMP '2020-01-01'),
later AS (
    SELECT DISTINCT *, close AS raw_close FROM price_bars
    WHERE symbol IS NOT NULL AND ts >= TIMESTAMP '2020-01-01')
SELECT bar_id, symbol, ts, {MEASURE_COLUMNS}, raw_close FROM {scaled_sql("later", "earlier")}"""
