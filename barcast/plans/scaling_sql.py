"""DuckDB reference SQL for the scaling queries."""

from barcast.plans.inputs_sql import (
    CLEAN_BARS,
    MEASURE_COLUMNS,
    CURRENT_BARS,
    NAN,
    INITIAL_CLEAN_BARS,
    SPLIT_CLEAN_BARS,
    STATISTICS,
    TRAIN_BARS,
    unpivot_measures_sql,
    format_per_measure,
    scaled_sql,
)

SERIES_ZSCORE = f"SELECT symbol, ts, {MEASURE_COLUMNS} FROM {scaled_sql(CURRENT_BARS, CURRENT_BARS, NAN)}"

_MINMAX_SCALED_COLUMNS = format_per_measure(
    "({m} - min({m}) OVER series) / nullif(max({m}) OVER series - min({m}) OVER series, 0) AS {m}"
)
MINMAX_SCALE = f"""
SELECT symbol, ts, {_MINMAX_SCALED_COLUMNS}
FROM (SELECT symbol, ts, {format_per_measure("CASE WHEN isfinite({m}) THEN {m} END AS {m}")}
      FROM {CURRENT_BARS})
WINDOW series AS (PARTITION BY symbol)"""

SCALER_FIT_SAVE = f"""
SELECT symbol, measure, {STATISTICS}, max(ts) AS fitted_until
FROM {unpivot_measures_sql(TRAIN_BARS)} GROUP BY symbol, measure"""

SCALER_RELOAD_APPLY = f"""
WITH earlier AS (SELECT * FROM {CURRENT_BARS} WHERE ts < TIMESTAMP '2020-01-01'),
later AS (SELECT *, close AS raw_close FROM {CURRENT_BARS} WHERE ts >= TIMESTAMP '2020-01-01')
SELECT symbol, ts, {MEASURE_COLUMNS}, raw_close FROM {scaled_sql("later", "earlier")}"""

SCALER_INCREMENTAL_UPDATE = f"""
WITH stored AS (
    SELECT symbol, measure, {STATISTICS} FROM {unpivot_measures_sql(INITIAL_CLEAN_BARS)} GROUP BY ALL),
refitted AS (SELECT symbol, measure, {STATISTICS} FROM {unpivot_measures_sql(CLEAN_BARS)} GROUP BY ALL)
SELECT symbol, measure, coalesce(stored.n, 0) AS n_old, stored.mean AS mean_old,
       stored.std AS std_old, coalesce(refitted.n, 0) AS n, refitted.mean, refitted.std
FROM stored FULL JOIN refitted USING (symbol, measure)"""

SCALING_LEAK_REPORT = f"""
WITH measured AS {unpivot_measures_sql(CLEAN_BARS)},
whole AS (SELECT symbol, measure, {STATISTICS} FROM measured GROUP BY ALL),
train AS ({SCALER_FIT_SAVE})
SELECT symbol, measure, any_value((whole.mean - train.mean) / train.std) AS mean_shift,
       any_value(whole.std / train.std) AS std_ratio,
       max(abs((value - whole.mean) / whole.std - (value - train.mean) / train.std))
           AS max_z_difference
FROM measured JOIN whole USING (symbol, measure) JOIN train USING (symbol, measure)
WHERE train.std > 0 GROUP BY symbol, measure"""

HELDOUT_DRIFT_REPORT = f"""
WITH scores AS (
    SELECT symbol, subset, measure, (value - mean) / CASE WHEN std = 0 THEN 1 ELSE std END AS z,
           value < min_value OR value > max_value AS outside
    FROM {unpivot_measures_sql(SPLIT_CLEAN_BARS)} JOIN ({SCALER_FIT_SAVE}) USING (symbol, measure)
    WHERE subset != 'train')
SELECT symbol, subset, measure, count(*) AS n, avg(z) AS mean_z, max(abs(z)) AS max_abs_z,
       count(*) FILTER (outside) AS n_outside
FROM scores GROUP BY ALL"""
