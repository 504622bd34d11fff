"""Command-line entry points: ``python -m barcast <command> --help``."""

import argparse
import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.timeline import DATE_SPAN
from barcast.jobs.csv_to_forecast import CHAIN_OPTIONS, forecast_from_csv
from barcast.jobs.daily_series import export_daily_csv, merge_deliveries
from barcast.jobs.dated_export import export_dated_bars
from barcast.jobs.fit_transform import Route, fit_and_transform
from barcast.jobs.quarantine import InvalidInput, load_ordinary_csv, validate_feed
from barcast.jobs.record_files import reshard
from barcast.jobs.sample_export import (
    export_feed_samples,
    export_window_samples,
    exported_folder,
    verify_export,
)
from barcast.jobs.serving import (
    export_latest_instances,
    predict_instance_files,
    predict_requests,
)
from barcast.jobs.training import (
    NoSamples,
    TrainingFolders,
    batches_from_files,
    subset_files,
    train_from_files,
)
from barcast.model.optimizer import TrainingOptions
from barcast.model.registry import Forecaster
from barcast.operators.replay import replay_forecasts
from barcast.reports.record_audit import audit_files, inspect_records
from barcast.runtime import scratch_scope
from barcast.schema import HISTORY_LENGTH, SERIES_KEY, SUBSETS
from barcast.sources.keyed_table import KeyedTable
from barcast.sources.record_sink import SUFFIX
from barcast.sources.record_source import list_record_files
from barcast.sources.tables import SCHEMAS
from barcast.sources.versions import ChangedRecipe, publish_table, get_published_path

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"barcast {args.command}").getOrCreate()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (ChangedRecipe, InvalidInput, NoSamples) as problem:
        raise SystemExit(f"barcast {args.command}: {problem}") from problem


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barcast", description="Price bars to forecasts on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run, *paths: str, history: bool = False, strict: bool = False):
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        if history:
            sub.add_argument("--history-length", type=int, default=HISTORY_LENGTH)
        if strict:
            sub.add_argument(
                "--strict", action="store_true", help="fail on invalid input"
            )
        return sub

    def trainer_options(
        sub: argparse.ArgumentParser, defaults: TrainingOptions
    ) -> None:
        sub.add_argument(
            "--batch-size", type=int, default=defaults.batch_size, help="per worker"
        )
        sub.add_argument("--epochs", type=int, default=defaults.epochs)
        sub.add_argument("--patience", type=int, default=defaults.patience)
        sub.add_argument("--seed", type=int, default=defaults.seed)
        sub.add_argument(
            "--workers", type=int, help="by default chosen from the number of samples"
        )
        sub.add_argument(
            "--averaging-interval",
            type=int,
            default=defaults.averaging_interval,
            help="samples per worker between two averagings of the weights",
        )

    sub = command(_export_samples, "input", "output", history=True, strict=True)
    sub.add_argument(
        "--train-only", action="store_true", help="fit the scaler on train bars only"
    )
    sub.add_argument(
        "--resume", action="store_true", help="finish an export that was stopped"
    )
    sub.add_argument(
        "--quoted", action="store_true", help="accept quoted fields and more columns"
    )

    sub = command(_fit_transform, "transform-dir", "quarantine", strict=True)
    route = {"nargs": 2, "required": True, "metavar": ("SOURCE", "TARGET")}
    sub.add_argument("--train", **route)
    sub.add_argument(
        "--held-out", action="append", help="may be given several times", **route
    )
    sub.add_argument(
        "--one-series", action="store_true", help="ignore the symbols in file names"
    )

    sub = command(
        _export_dated,
        "input",
        "json-output",
        "record-output",
        "quarantine",
        strict=True,
    )
    sub.add_argument(
        "--first-date", type=datetime.date.fromisoformat, default=DATE_SPAN[0]
    )
    sub.add_argument(
        "--last-date", type=datetime.date.fromisoformat, default=DATE_SPAN[1]
    )
    sub.add_argument(
        "--shards", type=int, default=4, help="0 for one file per partition"
    )
    sub.add_argument("--prefix", default="bars")
    sub.add_argument("--suffix", default=SUFFIX)

    sub = command(_train, "model-dir", "log-dir", history=True, strict=True)
    sub.add_argument(
        "--export", metavar="PATH", help="a sample export that holds all subsets"
    )
    for subset in SUBSETS:
        sub.add_argument(
            f"--{subset}", metavar="PATTERN", help="instead of an export's files"
        )
    sub.add_argument("--checkpoint-dir", metavar="PATH", help="makes the run resumable")
    trainer_options(sub, TrainingOptions())

    trainer_options(
        command(_forecast, "input", "output", history=True, strict=True), CHAIN_OPTIONS
    )

    sub = command(_inspect, "input")
    sub.add_argument(
        "--records", type=int, default=1, help="how many records of each file"
    )
    sub.add_argument("--show", type=int, default=50, help="how many features to print")

    sub = command(_batches, *SUBSETS, "output", history=True, strict=True)
    sub.add_argument("--batch-size", type=int, default=TrainingOptions().batch_size)
    sub.add_argument("--seed", type=int, default=TrainingOptions().seed)
    sub.add_argument(
        "--no-shuffle", action="store_true", help="keep train in stored order too"
    )

    sub = command(_replay, "feed", "model-dir", "output")
    moment = {
        "type": datetime.datetime.fromisoformat,
        "required": True,
        "metavar": "TIME",
    }
    sub.add_argument(
        "--start", help="scale on the bars known then; replay later ones", **moment
    )

    command(_load_csv, "input", "output", strict=True)
    command(_audit, "input", "output", history=True)
    command(_reshard, *SUBSETS, "output").add_argument("--shards", type=int, default=4)
    command(_verify_export, "output", history=True)
    command(_merge_deliveries, "input", "table", "quarantine", strict=True)
    command(_compact, "table")
    command(_validate_feed, "feed", "output")
    command(_daily_csv, "feed", "output")
    command(_feed_samples, "feed", "output", history=True)
    command(_latest_instances, "feed", "output", history=True)
    command(_predict, "input", "model-dir", "output")
    command(_answer_requests, "requests", "models", "output")
    return parser


def _build_training_options(args: Arguments) -> TrainingOptions:
    names = vars(TrainingOptions()).keys() & vars(args).keys()
    return TrainingOptions(**{name: getattr(args, name) for name in names})


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(SCHEMAS["price_bars"]).parquet(args.feed)


def _export_samples(spark: SparkSession, args: Arguments) -> None:
    """Turn daily price CSV files into training samples and serving instances."""
    export_window_samples(
        spark,
        args.input,
        args.output,
        args.history_length,
        train_only=args.train_only,
        strict=args.strict,
        resume=args.resume,
        quoted=args.quoted,
    )
    print(get_published_path(spark, args.output))


def _fit_transform(spark: SparkSession, args: Arguments) -> None:
    """Fit z-scores on training CSV files and write scaled records of every source."""
    fit_and_transform(
        spark,
        Route(*args.train),
        [Route(*pair) for pair in args.held_out],
        args.transform_dir,
        args.quarantine,
        keys=() if args.one_series else SERIES_KEY,
        strict=args.strict,
    )


def _export_dated(spark: SparkSession, args: Arguments) -> None:
    """Write parsed CSV lines, with each date's place in a span, as JSON Lines and TFRecord."""
    export_dated_bars(
        spark,
        args.input,
        args.json_output,
        args.record_output,
        args.quarantine,
        span=(args.first_date, args.last_date),
        shards=args.shards or None,
        prefix=args.prefix,
        suffix=args.suffix,
        strict=args.strict,
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the forecaster on TFRecord samples, save it and report its test loss."""
    if not (args.export or args.train and args.val and args.test):
        raise SystemExit(
            "barcast train: give --export, or all of --train, --val and --test"
        )
    sources = [
        getattr(args, name) or exported_folder(spark, args.export, name)
        for name in SUBSETS
    ]
    folders = TrainingFolders(args.model_dir, args.log_dir, args.checkpoint_dir)
    result = train_from_files(
        spark, *sources, folders, _build_training_options(args), args.strict
    )
    run = result.progress
    print(f"best epoch {run.best_epoch} of {run.epoch}, test loss {result.test_loss}")


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Go from price CSV files to a trained model and its test predictions."""
    forecast_from_csv(
        spark, args.input, args.output, _build_training_options(args), args.strict
    )
    print(get_published_path(spark, f"{args.output}/predictions"))


def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files with quotes, further columns and any column order into a table of bars."""
    load_ordinary_csv(spark, args.input, args.output, args.strict).groupBy(
        "status"
    ).count().show()


def _batches(spark: SparkSession, args: Arguments) -> None:
    """Publish each subset's TFRecord samples as a table of batches, shuffled for training."""
    files = subset_files(spark, {subset: getattr(args, subset) for subset in SUBSETS})
    quarantine = f"{args.output}/quarantine"
    target = f"{args.output}/batches"
    shuffle = not args.no_shuffle
    batches = batches_from_files(
        files, quarantine, _build_training_options(args), shuffle, args.strict
    )
    publish_table(batches, target)
    print(get_published_path(spark, target))


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Forecast a Parquet feed's bars from what had arrived by then, and again with hindsight."""
    model = Forecaster.load(spark, args.model_dir)
    start = F.lit(args.start.isoformat()).cast("timestamp_ntz")
    publish_table(replay_forecasts(_read_feed(spark, args), model, start), args.output)
    print(get_published_path(spark, args.output))


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Print the features of the first records of TFRecord files."""
    features = inspect_records(list_record_files(spark, args.input), args.records)
    features.orderBy("uri", "record_no", "feature").show(
        args.show, truncate=False, vertical=True
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Publish a table of each TFRecord file's damage and fit to the sample schema."""
    audit = audit_files(list_record_files(spark, args.input), args.history_length)
    publish_table(audit, args.output).groupBy("status").count().show()


def _reshard(spark: SparkSession, args: Arguments) -> None:
    """Rewrite each subset's TFRecord files as a fixed number of sound shards."""
    files = subset_files(spark, {subset: getattr(args, subset) for subset in SUBSETS})
    shards = reshard(files, args.output, args.shards)
    shards.select("subset", "subset_records", "subset_bytes").distinct().show()


def _verify_export(spark: SparkSession, args: Arguments) -> None:
    """Read a sample export back, checking every checksum, and print its totals."""
    verify_export(spark, args.output, args.history_length).show()


def _merge_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Merge CSV deliveries into a stored table with one bar per symbol and date."""
    merge_deliveries(spark, args.input, args.table, args.quarantine, args.strict)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Fold a stored table's change sets into a new base. Nothing else may write to it meanwhile."""
    KeyedTable.open(spark, args.table).compact()
    print(get_published_path(spark, args.table))


def _validate_feed(spark: SparkSession, args: Arguments) -> None:
    """Separate a Parquet bar feed into clean bars and a quarantine."""
    validate_feed(_read_feed(spark, args), args.output).groupBy("reason").count().show()


def _daily_csv(spark: SparkSession, args: Arguments) -> None:
    """Roll a Parquet bar feed up to one daily price CSV file per symbol."""
    export_daily_csv(_read_feed(spark, args), args.output)
    print(get_published_path(spark, args.output))


def _feed_samples(spark: SparkSession, args: Arguments) -> None:
    """Turn a Parquet bar feed into training samples, scaled on train bars only."""
    export_feed_samples(_read_feed(spark, args), args.output, args.history_length)
    print(get_published_path(spark, args.output))


def _latest_instances(spark: SparkSession, args: Arguments) -> None:
    """Write the serving instance for the newest bar of every series in a Parquet feed."""
    export_latest_instances(_read_feed(spark, args), args.output, args.history_length)
    print(get_published_path(spark, args.output))


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Predict every instance in JSON Lines files with a saved model."""
    predict_instance_files(
        spark, args.input, Forecaster.load(spark, args.model_dir), args.output
    )
    print(get_published_path(spark, args.output))


def _answer_requests(spark: SparkSession, args: Arguments) -> None:
    """Answer a Parquet table of requests, each with the model it names in a Parquet model table."""
    requests = spark.read.schema(SCHEMAS["serving_requests"]).parquet(args.requests)
    answers = predict_requests(requests, spark.read.parquet(args.models), args.output)
    answers.groupBy("status").count().show()
