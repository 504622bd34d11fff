"""Versioned output folders.

Jobs never overwrite output. Each run writes a new subfolder (``v000001``, ``v000002``, ...) and
publishes it with a commit marker once all files are complete. Readers use the latest published
version, so reruns replace output atomically, interrupted runs are invisible, and earlier versions
remain readable.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barcast.sources import files

COMMIT_MARKER = "_PUBLISHED"
RUN_CONFIG_FILE = "_RECIPE"


class ChangedRecipe(ValueError):
    """Raised when an interrupted run can't be resumed because its input or settings differ."""


@dataclass(frozen=True)
class Version:
    """A version's number and path, with the metadata recorded by its writer."""

    number: int
    path: str
    details: dict


class VersionStore:
    """Manages the versions of one output. Supports concurrent readers but only a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._highest_seen = 0

    def path(self, number: int) -> str:
        return f"{self.folder}/v{number:06d}"

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the published versions in descending order."""
        return filter(None, map(self._published, range(self._highest(), 0, -1)))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def get(self, number: int | None = None) -> Version:
        """Return the given published version, or the latest by default."""
        version = self.latest() if number is None else self._published(number)
        if version is None:
            raise FileNotFoundError(f"no such published version in {self.folder}")
        return version

    @contextmanager
    def draft(
        self, run_config: dict | None = None, resume: bool = False, **metadata
    ) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an error.

        ``run_config`` holds everything the output depends on and is saved before any data.
        With ``resume``, the unpublished version of an interrupted run is reused instead, and
        ``ChangedRecipe`` is raised unless it was started with the same config.
        """
        number = self._highest()
        if resume and number and self._published(number) is None:
            saved_config = self._note(number, RUN_CONFIG_FILE)
            if saved_config is None or saved_config != json.loads(
                json.dumps(run_config)
            ):
                raise ChangedRecipe(
                    f"{self.path(number)} was begun with {saved_config}, not {run_config}"
                )
        else:
            number += 1
            if run_config is not None:
                config_path = f"{self.path(number)}/{RUN_CONFIG_FILE}"
                files.write_bytes(
                    self.spark, config_path, json.dumps(run_config).encode()
                )
        version = Version(number, self.path(number), metadata)
        yield version
        marker = json.dumps(version.details).encode()
        files.write_bytes(self.spark, f"{version.path}/{COMMIT_MARKER}", marker)

    def publish_table(self, df: DataFrame, **metadata) -> Version:
        """Publish ``df`` as Parquet in the next version."""
        with self.draft(schema=df.schema.jsonValue(), **metadata) as version:
            df.write.parquet(version.path)
        return version

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch as a new version. Idempotent: replayed batches are skipped."""
        latest = self.latest()
        if latest is None or latest.details["batch_id"] < batch_id:
            self.publish_table(df, batch_id=batch_id)

    def _highest(self) -> int:
        """Return the highest version number, published or not.

        The folder is listed only once, because a long-running stream accumulates many versions.
        """
        number = self._highest_seen
        if not number:
            names = files.list_names(self.spark, self.folder)
            version_dirs = [name for name in names if re.fullmatch(r"v\d+", name)]
            number = max((int(name[1:]) for name in version_dirs), default=0)
        while files.exists(self.spark, self.path(number + 1)):
            number += 1
        self._highest_seen = number
        return number

    def _published(self, number: int) -> Version | None:
        metadata = self._note(number, COMMIT_MARKER)
        return (
            None if metadata is None else Version(number, self.path(number), metadata)
        )

    def _note(self, number: int, file_name: str) -> dict | None:
        metadata_path = f"{self.path(number)}/{file_name}"
        if not files.exists(self.spark, metadata_path):
            return None
        return json.loads(files.read_bytes(self.spark, metadata_path))


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the path of an output's latest published version."""
    return VersionStore(spark, folder).get().path


def publish_table(df: DataFrame, folder: str, **metadata) -> DataFrame:
    """Publish ``df`` as the folder's next Parquet version and read it back."""
    spark = df.sparkSession
    return read_versions(
        spark, VersionStore(spark, folder).publish_table(df, **metadata)
    )


def publish_json_lines(df: DataFrame, folder: str) -> None:
    """Publish ``df`` as the folder's next version in JSON Lines, including null fields."""
    with VersionStore(df.sparkSession, folder).draft() as version:
        df.write.json(version.path, ignoreNullFields=False)


def read_table(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read a table written by ``publish_table``, defaulting to its latest version."""
    return read_versions(spark, VersionStore(spark, folder).get(version))


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows written by ``VersionStore.append_batch``."""
    batches = list(VersionStore(spark, folder).newest_first())
    if not batches:
        raise FileNotFoundError(f"no batch has been published in {folder}")
    return read_versions(spark, *batches)


def read_versions(spark: SparkSession, *versions: Version) -> DataFrame:
    """Read the given Parquet versions using the schema recorded for the first one."""
    schema = StructType.fromJson(versions[0].details["schema"])
    return spark.read.schema(schema).parquet(*(version.path for version in versions))
