"""Reports on the loss logs of multiple training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import all_finite
from barcast.model.optimizer import TrainingOptions
from barcast.operators.ranking import latest_per_key, with_positions, with_running_min


def deduplicate_epoch_logs(logs_df: DataFrame) -> DataFrame:
    """Keep the latest entry per run and epoch, since a restarted run can log an epoch again."""
    return latest_per_key(logs_df, ["run_id", "epoch"], "log_id")


def replay_early_stopping(
    logs_df: DataFrame, patience: int = TrainingOptions.patience
) -> DataFrame:
    """Return the epoch at which each run would have stopped and the one it would have restored.

    The running minimum of (val_loss, position) is the last epoch that improved, because ties go to
    the earlier epoch. A run stops at the first epoch that is ``patience`` positions after that.
    """
    losses_df = deduplicate_epoch_logs(logs_df).select("run_id", "epoch", "val_loss")
    candidate = F.when(
        all_finite("val_loss"), F.struct("val_loss", "position", "epoch")
    )
    running_best_df = with_running_min(
        with_positions(losses_df, ["run_id"], ["epoch"]), ["run_id"], candidate, "best"
    )
    state = F.struct("position", "epoch", "best")
    patience_exhausted = F.expr(f"position - coalesce(best.position, -1) >= {patience}")
    return (
        running_best_df.groupBy("run_id")
        .agg(
            F.min(F.when(patience_exhausted, state)).alias("stop"),
            F.max(state).alias("final"),
        )
        .withColumn("ending", F.coalesce("stop", "final"))
        .selectExpr(
            "run_id",
            "stop IS NOT NULL AS stopped",
            "ending.epoch AS last_epoch",
            "ending.best.epoch AS best_epoch",
            "ending.best.val_loss AS best_val_loss",
            "final.position - ending.position AS n_epochs_saved",
        )
    )


def summarize_curves(logs_df: DataFrame) -> DataFrame:
    """Aggregate losses per epoch across runs with the same options, excluding non-finite losses."""
    return (
        deduplicate_epoch_logs(logs_df)
        .withColumn("finite", all_finite("loss", "val_loss"))
        .groupBy("batch_size", "history_length", "epoch")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(finite) AS n_finite"),
            F.expr("avg(loss) FILTER (WHERE finite) AS mean_loss"),
            F.expr("avg(val_loss) FILTER (WHERE finite) AS mean_val_loss"),
            F.expr("min(val_loss) FILTER (WHERE finite) AS min_val_loss"),
            F.expr("max(val_loss) FILTER (WHERE finite) AS max_val_loss"),
        )
    )
