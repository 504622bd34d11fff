"""Test building training batches of all model inputs from sample files."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from barcast.cli import main
from barcast.operators.samples import RECORD_KEY, build_training_batches
from barcast.plans import inputs
from barcast.plans.records import trainer_input_batches
from barcast.schema import INPUT_COLUMNS, SUBSETS
from barcast.sources.archive import subset_folder
from barcast.sources.versions import read_table
from tests.support.brute_force import group_by
from tests.support.compare import rows_of
from tests.support.frames import make_sine_samples

LIST_COLUMNS = {"file_id": "file_ids", "record_no": "record_nos", "close": "labels"}


def _group_by_subset(batches_df) -> dict[str, list[dict]]:
    return group_by(
        sorted(rows_of(batches_df), key=lambda batch: batch["batch_no"]), "subset"
    )


def _record_order_by_subset(batches_df) -> dict[str, list[int]]:
    return {
        subset: [record_no for batch in batches for record_no in batch["record_nos"]]
        for subset, batches in _group_by_subset(batches_df).items()
    }


def test_trainer_input_batches(spark, tables):
    batches_by_subset = _group_by_subset(trainer_input_batches(spark, tables.folder))
    assert batches_by_subset.keys() <= set(SUBSETS)
    columns = (*RECORD_KEY, *INPUT_COLUMNS, "close")
    for subset in SUBSETS:
        batches, expected = batches_by_subset.get(subset, []), tables.samples_of(subset)
        sizes = [
            min(32, len(expected) - start) for start in range(0, len(expected), 32)
        ]
        assert [(batch["batch_no"], batch["n_samples"]) for batch in batches] == list(
            enumerate(sizes)
        )
        samples = [
            {"subset": subset, **dict(zip(columns, values))}
            for batch in batches
            for values in zip(
                *(batch[LIST_COLUMNS.get(name, name)] for name in columns), strict=True
            )
        ]
        if subset == "train":
            assert samples != expected
            samples.sort(key=lambda sample: (sample["file_id"], sample["record_no"]))
        assert samples == expected


def test_train_shuffle_order_depends_only_on_seed(spark):
    samples = make_sine_samples(spark, 1500)
    unshuffled = _record_order_by_subset(build_training_batches(samples, shuffle=False))
    shuffled = _record_order_by_subset(build_training_batches(samples))
    assert all(order == sorted(order) for order in unshuffled.values())
    assert shuffled == _record_order_by_subset(
        build_training_batches(samples.repartition(7), batch_size=5)
    )
    assert (
        shuffled["train"]
        != _record_order_by_subset(build_training_batches(samples, seed=1))["train"]
    )
    pairs_before, pairs_after = (
        {*map(frozenset, pairwise(order["train"]))} for order in (unshuffled, shuffled)
    )
    assert len(pairs_before & pairs_after) < 0.01 * len(pairs_before)


def test_batching_preserves_negative_zero(spark):
    samples = make_sine_samples(spark, 2).withColumn(
        "close", F.expr("0F * float(record_no - 1)")
    )
    labels = build_training_batches(samples, shuffle=False).first().labels
    assert [math.copysign(1, label) for label in labels] == [-1, 1]


def test_batches_command_quarantines_corrupt_records_unless_strict(
    spark, awkward, tmp_path
):
    folder = inputs.prepare_record_folder(spark, awkward.folder)
    input_args = [f"--{subset}={subset_folder(folder, subset)}" for subset in SUBSETS]
    command = ["batches", *input_args, "--output", str(tmp_path), "--batch-size", "7"]
    with pytest.raises(SystemExit, match="unusable record or file"):
        main([*command, "--strict"])
    main(command)
    sizes = [
        batch.n_samples for batch in read_table(spark, f"{tmp_path}/batches").collect()
    ]
    assert (max(sizes), sum(sizes)) == (7, len(awkward.samples_of(*SUBSETS)))
    assert not read_table(spark, f"{tmp_path}/quarantine").isEmpty()
