"""Model registry that stores each forecaster as a row: a ``model_id`` and float32 tensor arrays."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.model import network
from barcast.schema import HISTORY_LENGTH
from barcast.sources.versions import VersionStore, publish_table, read_versions

# At 64 KiB of weights per model, each page sent to the executors stays within 16 MiB.
MODELS_PER_PAGE = 256
# A query plan references all of its pages, so this bounds their memory use on the driver.
MAX_MODELS = 4096

TENSOR_COLUMNS = ", ".join(f"{name} array<float>" for name in network.SHAPES)

_SHAPES = {name: list(shape) for name, shape in network.SHAPES.items()}


@dataclass(frozen=True)
class Forecaster:
    """A network's weights and the number of most recent history steps it uses."""

    weights: np.ndarray
    model_id: int = 1
    history_length: int = HISTORY_LENGTH

    @classmethod
    def from_row(cls, row: Mapping) -> "Forecaster":
        """Build a model from a table row, validating tensor sizes and that weights are finite."""
        for name, shape in network.SHAPES.items():
            if row.get(name) is None or len(row[name]) != prod(shape):
                raise ValueError(f"tensor {name} doesn't have the shape {shape}")
        weights = np.concatenate(
            [np.array(row[name], np.float64) for name in network.SHAPES]
        )
        if not np.isfinite(weights).all():
            raise ValueError("the model has weights that aren't finite")
        return cls(
            weights, row.get("model_id", 1), row.get("history_length") or HISTORY_LENGTH
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Forecaster":
        """Load a saved model from ``folder``, defaulting to the latest version."""
        saved = VersionStore(spark, folder).get(version)
        if saved.details.get("shapes") != _SHAPES:
            raise ValueError(f"{saved.path} holds a network with other shapes")
        return cls.from_row(read_versions(spark, saved).first().asDict())

    def save(self, spark: SparkSession, folder: str, **details) -> None:
        """Publish the model as a new version, with its shapes and ``details`` as metadata."""
        row = {
            "model_id": pa.array([self.model_id], pa.int64()),
            "history_length": pa.array([self.history_length], pa.int32()),
            **to_tensor_columns(self.weights),
        }
        publish_table(
            spark.createDataFrame(pa.table(row)), folder, shapes=_SHAPES, **details
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a double-precision prediction for each input row."""
        truncated = network.truncate_history(inputs, self.history_length)
        return network.predict(self.weights.astype(np.float64), truncated)


def to_tensor_columns(weights: np.ndarray) -> dict[str, pa.Array]:
    """Convert a weight vector to single-row Arrow arrays matching ``TENSOR_COLUMNS``."""
    return {
        name: pa.array([tensor.ravel()], pa.list_(pa.float32()))
        for name, tensor in network.get_tensor_views(weights.astype(np.float32)).items()
    }


def get_latest_model(models: DataFrame) -> Forecaster:
    return _get_first_model(models.orderBy(F.desc("model_id")))


def get_oldest_model(models: DataFrame) -> Forecaster:
    return _get_first_model(models.orderBy("model_id"))


def _get_first_model(models: DataFrame) -> Forecaster:
    row = models.first()
    if row is None:
        raise ValueError("there is no saved model")
    return Forecaster.from_row(row.asDict())


def iter_model_pages(models: DataFrame) -> Iterator[list[Forecaster]]:
    """Yield all models in ascending id order, in pages of at most ``MODELS_PER_PAGE``."""
    for offset in count(0, MODELS_PER_PAGE):
        rows = (
            models.orderBy("model_id").offset(offset).limit(MODELS_PER_PAGE).collect()
        )
        if offset + len(rows) > MAX_MODELS:
            raise ValueError(
                f"more than {MAX_MODELS} models; pass only those that are needed"
            )
        if rows:
            yield [Forecaster.from_row(row.asDict()) for row in rows]
        elif offset == 0:
            raise ValueError("there is no saved model")
        if len(rows) < MODELS_PER_PAGE:
            return
