"""Fit a z-score scaler on training files and apply it to held-out files without refitting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.jobs.quarantine import checked_lines
from barcast.operators.lines import LINE_KEY
from barcast.operators.scaling import Scaler
from barcast.runtime import map_in_parallel
from barcast.schema import MEASURES, SERIES_KEY
from barcast.sources.record_sink import write_examples
from barcast.sources.versions import VersionStore

SCALED_FEATURES = (*MEASURES, "raw_close")


class Route(NamedTuple):
    """A dataset's input CSV path and the output directory for its scaled records."""

    source: str
    target: str


def fit_and_transform(
    spark: SparkSession,
    train: Route,
    held_out: Sequence[Route],
    transform_path: str,
    quarantine_path: str,
    keys: Sequence[str] = SERIES_KEY,
    strict: bool = False,
) -> DataFrame:
    """Fit and save a scaler on ``train``, then scale and publish all datasets and return the rows.

    Fields are read by position and cast to float32. Statistics are computed per symbol, or globally
    if ``keys`` is empty. Rows whose symbol has no statistics get null measures; they are returned
    but not written.
    """
    datasets = [train, *held_out]
    if not held_out:
        raise ValueError("at least one held-out source and target is needed")
    if len({dataset.target for dataset in datasets}) < len(datasets):
        raise ValueError("every source needs a target of its own")

    valid_df = checked_lines(
        spark, [dataset.source for dataset in datasets], quarantine_path, strict
    )
    float_casts = {measure: F.col(measure).cast("float") for measure in MEASURES}
    bars_df = valid_df.withColumns(float_casts).withColumn("raw_close", F.col("close"))
    scaler = Scaler.fit(bars_df.filter("source = 0"), keys).stored()
    scaler.save(transform_path)
    scaled_df = scaler.standardize(bars_df, precision="float")

    def publish_dataset(index: int) -> None:
        output_df = scaled_df.filter(f"source = {index} AND close IS NOT NULL").select(
            *SCALED_FEATURES
        )
        with VersionStore(spark, datasets[index].target).draft() as version:
            write_examples(output_df, version.path)

    map_in_parallel(spark, publish_dataset, range(len(datasets)))
    return scaled_df.select(*LINE_KEY, "symbol", "file_role", *SCALED_FEATURES)
