"""Queries that read, validate, reshard and batch TFRecord files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.instances import stacked_histories
from barcast.jobs.quarantine import checked_records
from barcast.jobs.record_files import export_instances, reshard
from barcast.jobs.training import batches_from_files, subset_files
from barcast.operators.samples import (
    RECORD_KEY,
    build_sequential_batches,
    shuffle_epochs,
)
from barcast.plans import inputs
from barcast.reports.record_audit import audit_files, profile_features, inspect_records
from barcast.runtime import new_scratch_folder
from barcast.schema import SAMPLE_COLUMNS, SUBSETS
from barcast.sources.archive import subset_folder, with_archive_ids
from barcast.sources.record_sink import SUFFIX
from barcast.sources.record_source import (
    list_record_files,
    read_samples,
    build_sample_features,
)
from barcast.sources.tables import load_table

_FEATURE_COLUMNS = (
    "feature",
    "kind",
    "n_values",
    "float_values",
    "int_values",
    "hex_values",
)


def record_files_inspect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the features of each file's first record, without assuming a schema."""
    first_records = inspect_records(
        _list_restored_files(spark, sf_dir), records_per_file=1
    )
    paths = load_table(spark, sf_dir, "record_files").select("file_id", "path")
    return first_records.join(paths, "file_id").select(
        "file_id", "path", *_FEATURE_COLUMNS
    )


def tfrecord_inspect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every record of every file without a schema, into one row per feature."""
    features = inspect_records(inputs.record_files(spark, sf_dir))
    return features.select(*RECORD_KEY, *_FEATURE_COLUMNS)


def sample_records_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all valid training samples from the files as typed columns.

    Records that don't match the schema and corrupt files are logged to a quarantine folder. Records
    that precede the corruption in a file are kept.
    """
    quarantine_dir = new_scratch_folder(spark, "quarantine")
    samples = checked_records(
        _list_restored_files(spark, sf_dir), build_sample_features(), quarantine_dir
    )
    return samples.select(*RECORD_KEY, "subset", *SAMPLE_COLUMNS)


def record_files_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's first error, unread bytes and record counts by validation status."""
    return audit_files(inputs.record_files(spark, sf_dir))


def record_feature_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the features of all records by subset, name, kind and length.

    Multiple rows for the same name indicate a mix of files with different schemas.
    """
    return profile_features(inputs.record_files(spark, sf_dir))


def record_files_reshard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite all readable records into four balanced shards per subset and summarize them."""
    return reshard(
        _list_restored_files(spark, sf_dir), new_scratch_folder(spark, "shards")
    )


def records_to_serving_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export stored samples as prediction requests in JSON Lines format, per subset.

    The label is not part of the instance. Two inputs are parsed back from the JSON to show that
    they round-trip without loss of precision.
    """
    instances = export_instances(
        inputs.samples(spark, sf_dir), new_scratch_folder(spark, "instances")
    )
    parsed = F.from_json("instance", "past_close array<float>, open array<float>")
    return instances.select(
        *RECORD_KEY, "subset", "instance", F.inline(F.array(parsed)), "label"
    )


def model_inputs_stack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sample's model inputs (a 30 x 6 matrix and the open) and a separate label."""
    return inputs.samples(spark, sf_dir).select(
        *RECORD_KEY,
        "subset",
        stacked_histories().alias("past"),
        "open",
        F.expr("close AS label"),
    )


def batch_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each subset's samples into batches of 32 in file order, without shuffling."""
    files = inputs.record_files(spark, sf_dir)
    batches = build_sequential_batches(
        read_samples(files, keep=["open", "close"]), inputs=["open"]
    )
    return batches.withColumnRenamed("open", "opens")


def trainer_input_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the trainer's input: batches of 32 with all seven inputs and the labels.

    Train samples are shuffled deterministically, while val and test keep their stored order.
    """
    folder = inputs.prepare_record_folder(spark, sf_dir)
    patterns = {
        subset: f"{subset_folder(folder, subset)}/*{SUFFIX}" for subset in SUBSETS
    }
    files = with_archive_ids(subset_files(spark, patterns)).drop("name")
    return batches_from_files(
        files, new_scratch_folder(spark, "quarantine"), file_key="file_id"
    )


def epoch_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each train sample's position in two shuffled epochs, determined only by the seed."""
    train_samples = read_samples(
        inputs.record_files(spark, sf_dir, "train"), keep=["close"]
    )
    shuffled = shuffle_epochs(train_samples.drop("subset"), epochs=2)
    return shuffled.selectExpr(
        "epoch", *RECORD_KEY, "position", "batch_no", "close AS label"
    )


def _list_restored_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_archive_ids(
        list_record_files(spark, inputs.prepare_record_folder(spark, sf_dir))
    )
