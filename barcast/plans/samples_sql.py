"""DuckDB reference SQL for the windowing queries."""

from barcast.plans.inputs_sql import (
    ALL_FINITE,
    CLEAN_BARS,
    CURRENT_BARS,
    DAILY_SERIES,
    NAN,
    INITIAL_CLEAN_BARS,
    HISTORY_COLUMNS,
    SPLIT_CLEAN_BARS,
    TRAIN_BARS,
    format_per_measure,
    ranked_sql,
    scaled_sql,
    windowed_sql,
)

_FLOAT_SAMPLE_COLUMNS = (
    format_per_measure("past_{m}::FLOAT[] AS past_{m}")
    + ", open::FLOAT AS open, close::FLOAT AS close"
)

WINDOW_SAMPLES_EXPORT = f"""
WITH series AS {ranked_sql(DAILY_SERIES, "date")}
SELECT symbol, date, subset, {HISTORY_COLUMNS}, open, close
FROM {windowed_sql(scaled_sql("series", "series", constant=NAN), "date")}"""

TFRECORD_SINK_BY_SUBSET = (
    f"SELECT subset, {_FLOAT_SAMPLE_COLUMNS} FROM ({WINDOW_SAMPLES_EXPORT})"
)

JSONL_SINK_BY_SUBSET = (
    f"SELECT subset, {HISTORY_COLUMNS}, [open] AS open FROM ({WINDOW_SAMPLES_EXPORT})"
)

SAMPLES_EXPORT_RESUME = f"""
SELECT subset, count(close) AS n_records, count(close) AS n_json_lines,
       coalesce(sum(close::DOUBLE ** 2) FILTER (NOT isnan(close)), 0) AS close_square_sum,
       coalesce(sum(list_sum([x::DOUBLE ** 2 FOR x IN past_close IF NOT isnan(x)])), 0)
           AS past_close_square_sum
FROM (VALUES ('train'), ('val'), ('test')) subsets(subset)
LEFT JOIN ({TFRECORD_SINK_BY_SUBSET}) USING (subset) GROUP BY subset"""

TRAIN_SCALED_SAMPLES = f"""
SELECT symbol, ts, subset, {_FLOAT_SAMPLE_COLUMNS}
FROM {windowed_sql(scaled_sql(SPLIT_CLEAN_BARS, TRAIN_BARS), "ts")}"""

ROLLING_HISTORY = f"SELECT symbol, ts, {HISTORY_COLUMNS}, open, close FROM {windowed_sql(CURRENT_BARS, 'ts', 5)}"

SINGLE_SERIES_SAMPLES = f"""
WITH series AS (
    SELECT DISTINCT '' AS symbol, ts, event_id, value FROM events
    WHERE ts IS NOT NULL AND isfinite(value)),
standard AS (
    SELECT r, event_id, subset,
           CASE WHEN min(value) OVER () = max(value) OVER () THEN {NAN}
                ELSE (value - avg(value) OVER ()) / stddev_pop(value) OVER () END AS z
    FROM {ranked_sql("series", "ts, event_id, value")})
SELECT r AS position, event_id, subset,
       list(z) OVER (ORDER BY r ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS past_value, z AS value
FROM standard QUALIFY len(past_value) = 30"""

SAMPLES_INCREMENTAL_REFRESH = f"""
WITH stored AS (SELECT *, [{HISTORY_COLUMNS}, [open, close]] AS sample FROM {windowed_sql(INITIAL_CLEAN_BARS, "ts")}),
rebuilt AS (SELECT *, [{HISTORY_COLUMNS}, [open, close]] AS sample FROM {windowed_sql(CLEAN_BARS, "ts")})
SELECT symbol, ts,
       CASE WHEN stored.sample IS NULL THEN 'insert' WHEN rebuilt.sample IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       rebuilt.past_close, rebuilt.open, rebuilt.close
FROM stored FULL JOIN rebuilt USING (symbol, ts)
WHERE stored.sample IS DISTINCT FROM rebuilt.sample"""

LATEST_SERVING_INSTANCES = f"""
WITH marked AS (
    SELECT *, max(ts) FILTER (isfinite(open)) OVER (PARTITION BY symbol) AS target_ts
    FROM {CURRENT_BARS}),
known AS (SELECT * FROM marked WHERE ts < target_ts AND {ALL_FINITE}),
used AS (SELECT * FROM known UNION ALL SELECT * FROM marked WHERE ts = target_ts)
SELECT symbol, ts, {HISTORY_COLUMNS}, [open] AS open
FROM {windowed_sql(scaled_sql("used", "known"), "ts")} WHERE ts = target_ts"""

HISTORY_SPAN_REPORT = f"""
WITH steps AS (
    SELECT *, date - lag(date) OVER in_time AS step, date - lag(date, 30) OVER in_time AS span,
           lag(subset, 30) OVER in_time AS oldest_subset
    FROM {ranked_sql(DAILY_SERIES, "date")} WINDOW in_time AS (PARTITION BY symbol ORDER BY date)),
gaps AS (
    SELECT *, max(step) OVER (PARTITION BY symbol ORDER BY date ROWS 29 PRECEDING) AS gap
    FROM steps)
SELECT symbol, subset, count(*) AS n_bars, count(*) FILTER (r >= 30) AS n_samples,
       count(*) FILTER (oldest_subset != subset) AS n_crossing,
       max(span)::INT AS max_span_days, (max(gap) FILTER (r >= 30))::INT AS max_gap_days
FROM gaps GROUP BY symbol, subset"""
