"""Predictions as columns."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.instances import decode_instances
from barcast.model.matrices import to_matrix
from barcast.model.registry import Forecaster, iter_model_pages
from barcast.runtime import ship_package, get_task_count
from barcast.schema import INPUT_COLUMNS
from barcast.worker import tune_worker


def rebalance_samples(samples: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Spread stored samples evenly before the network runs; moving costs less than scoring."""
    return samples.repartition(get_task_count(samples.sparkSession), *identity)


def prediction(model: Forecaster) -> Column:
    """The model's standardised close from ``past_*`` and ``open``; null where the open is null."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def predict(*inputs: pa.Array) -> pa.Array:
        tune_worker()
        present = inputs[-1].is_valid().to_numpy(zero_copy_only=False)
        values = np.zeros(len(present))
        if present.any():
            values[present] = model.predict(
                to_matrix([rows.filter(present) for rows in inputs])
            )
        return pa.array(values, mask=~present)

    return predict(*INPUT_COLUMNS)


def predictions(models: Sequence[Forecaster]) -> Column:
    """A list with each model's prediction; the inputs cross to Python once for all of them."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<double>")
    def predict(*inputs: pa.Array) -> pa.Array:
        tune_worker()
        matrix = to_matrix(inputs)
        values = np.column_stack([model.predict(matrix) for model in models])
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return predict(*INPUT_COLUMNS)


def score_with_all_models(samples: DataFrame, models: DataFrame) -> DataFrame:
    """One row per sample and row of ``models``, with ``model_id`` and ``prediction`` added."""

    def score(page: list[Forecaster]) -> DataFrame:
        ids = F.lit([model.model_id for model in page]).cast("array<bigint>")
        scored = samples.select(
            "*", F.posexplode(predictions(page)).alias("_model", "prediction")
        )
        return scored.withColumn("model_id", F.get(ids, "_model")).drop("_model")

    return reduce(DataFrame.unionByName, map(score, iter_model_pages(models)))


def score_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Add whether each ``body`` is a ``valid`` instance, and its ``model_id``'s ``prediction``.

    That is null if the body is invalid or the model unknown. Works on streams too.
    """
    pages = list(iter_model_pages(models))
    later_pages = " + ".join(
        f"int(model_id >= {page[0].model_id})" for page in pages[1:]
    )
    page_no = F.expr(f"coalesce({later_pages or 0}, 0)")
    scored = (
        requests.filter(page_no == number).withColumn("_answer", _answer(page))
        for number, page in enumerate(pages)
    )
    return (
        reduce(DataFrame.unionByName, scored).select("*", "_answer.*").drop("_answer")
    )


def _answer(models: Sequence[Forecaster]) -> Column:
    """Parse and score in one step, so that the parsed inputs never leave the Python worker."""
    ship_package(SparkSession.active())

    @F.arrow_udf("struct<valid: boolean, prediction: double>")
    def answer(model_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        tune_worker()
        instances = decode_instances(bodies)
        valid = instances.is_valid()
        values = np.zeros(len(instances))
        answered = np.zeros(len(instances), bool)
        for model in models:
            asks = pc.and_(pc.equal(model_ids, model.model_id), valid)
            rows = pc.indices_nonzero(asks).to_numpy()
            if len(rows):
                values[rows] = model.predict(to_matrix(instances.take(rows).flatten()))
                answered[rows] = True
        fields = [valid, pa.array(values, mask=~answered)]
        return pa.StructArray.from_arrays(fields, ["valid", "prediction"])

    # Marked so that a filter on the result isn't pushed below it, which would score twice.
    return answer.asNondeterministic()("model_id", "body")
