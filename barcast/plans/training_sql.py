"""DuckDB reference SQL for the training log queries."""

_LOGGED_EPOCHS = """(
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY log_id DESC) = 1)"""

EARLY_STOPPING_REPLAY = f"""
WITH marked AS (
    SELECT *, coalesce(isfinite(val_loss) AND val_loss < coalesce(
        min(val_loss) FILTER (isfinite(val_loss)) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        'Infinity'), false) AS improves
    FROM {_LOGGED_EPOCHS}),
streaks AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS stale
    FROM marked),
ends AS (
    SELECT *, coalesce(min(epoch) FILTER (stale) OVER run, max(epoch) OVER run) AS last_epoch
    FROM streaks WINDOW run AS (PARTITION BY run_id))
SELECT run_id, bool_or(stale) AS stopped, last_epoch,
       max(epoch) FILTER (improves AND epoch <= last_epoch) AS best_epoch,
       min(val_loss) FILTER (improves AND epoch <= last_epoch) AS best_val_loss,
       count(*) FILTER (epoch > last_epoch) AS n_epochs_saved
FROM ends GROUP BY run_id, last_epoch"""

LEARNING_CURVES = f"""
SELECT batch_size, history_length, epoch, count(*) AS n_runs, count(*) FILTER (finite) AS n_finite,
       avg(loss) FILTER (finite) AS mean_loss, avg(val_loss) FILTER (finite) AS mean_val_loss,
       min(val_loss) FILTER (finite) AS min_val_loss, max(val_loss) FILTER (finite) AS max_val_loss
FROM (SELECT *, isfinite(loss) AND isfinite(val_loss) AS finite FROM {_LOGGED_EPOCHS})
GROUP BY ALL"""
