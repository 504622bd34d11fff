"""Test the TFRecord queries against a byte-level reference decoder."""

import json
import math
from collections import Counter

from barcast.plans import records
from barcast.schema import HISTORY_COLUMNS, INPUT_COLUMNS, SUBSETS
from tests.support import wire
from tests.support.brute_force import group_by, select_columns, record_status
from tests.support.compare import assert_same_rows, rows_of


def _expected_feature_rows(tables) -> list[dict]:
    return [
        {
            **select_columns(file, "file_id", "path", "subset"),
            "record_no": record_no,
            "feature": name,
            "kind": kind,
            "n_values": len(values),
            "float_values": values if kind == "float" else [],
            "int_values": values if kind == "int64" else [],
            "hex_values": [value.hex() for value in values] if kind == "bytes" else [],
        }
        for file in tables.files
        for record_no, features in enumerate(file["records"], 1)
        for name, (kind, values) in (features or {}).items()
    ]


def test_decodes_first_record_per_file_without_schema(spark, tables):
    result = records.record_files_inspect(spark, tables.folder)
    expected = [
        select_columns(row, *result.columns)
        for row in _expected_feature_rows(tables)
        if row["record_no"] == 1
    ]
    assert_same_rows(result, expected)


def test_decodes_all_records_without_schema(spark, tables):
    result = records.tfrecord_inspect(spark, tables.folder)
    assert_same_rows(
        result,
        [
            select_columns(row, *result.columns)
            for row in _expected_feature_rows(tables)
        ],
    )


def test_scan_returns_exact_sample_values(spark, tables):
    result = rows_of(records.sample_records_scan(spark, tables.folder))
    assert (
        sorted(result, key=lambda row: (row["file_id"], row["record_no"]))
        == tables.samples
    )


def test_audit_reports_first_error_per_file(spark, tables):
    statuses = (
        "not_example",
        "missing_feature",
        "wrong_shape",
        "not_finite",
        "samples",
    )
    expected = []
    for file in tables.files:
        counts = Counter(map(record_status, file["records"]))
        expected.append(
            {
                **select_columns(file, "file_id", "subset", "status", "unread_bytes"),
                "n_readable": len(file["records"]),
                **{f"n_{status}": counts[status] for status in statuses},
            }
        )
    assert_same_rows(records.record_files_audit(spark, tables.folder), expected)


def test_aggregates_feature_statistics_by_type_and_length(spark, tables):
    group_keys = ("subset", "feature", "kind", "n_values")
    expected = []
    for rows in group_by(_expected_feature_rows(tables), *group_keys).values():
        values = [value for row in rows for value in row["float_values"]]
        finite_values = list(filter(math.isfinite, values))
        expected.append(
            {
                **select_columns(rows[0], *group_keys),
                "n_records": len(rows),
                "n_files": len({row["file_id"] for row in rows}),
                "n_not_finite": len(values) - len(finite_values),
                "min_value": min(finite_values, default=None),
                "max_value": max(finite_values, default=None),
            }
        )
    assert_same_rows(records.record_feature_census(spark, tables.folder), expected)


def test_resharding_preserves_all_readable_records(spark, tables):
    shards_by_subset = group_by(
        rows_of(records.record_files_reshard(spark, tables.folder)), "subset"
    )
    assert shards_by_subset.keys() == set(SUBSETS)
    for subset, rows in shards_by_subset.items():
        files = [file for file in tables.files if file["subset"] == subset]
        payloads = [payload for file in files for payload in file["payloads"]]
        assert {row["shard"]: row["file_name"] for row in rows} == {
            shard: f"{subset}-0000{shard}-of-00004.tfrecord" for shard in range(4)
        }
        assert sum(row["n_records"] for row in rows) == len(payloads)
        assert (
            len(payloads) < 100
            or max(row["n_records"] for row in rows) <= len(payloads) / 2
        )
        assert {(row["subset_records"], row["subset_bytes"]) for row in rows} == {
            (len(payloads), sum(len(payload) + 16 for payload in payloads))
        }


def test_serving_json_includes_inputs_and_excludes_label(spark, tables):
    result = rows_of(records.records_to_serving_json(spark, tables.folder))
    result.sort(key=lambda row: (row["file_id"], row["record_no"]))
    for row, sample in zip(result, tables.samples, strict=True):
        expected_inputs = {
            **select_columns(sample, *INPUT_COLUMNS),
            "open": [sample["open"]],
        }
        instance = json.loads(row.pop("instance"))
        assert {
            name: wire.encode_float_list(*values) for name, values in instance.items()
        } == {
            name: wire.encode_float_list(*values)
            for name, values in expected_inputs.items()
        }
        assert row == {
            **select_columns(sample, "file_id", "record_no", "subset"),
            **select_columns(expected_inputs, "past_close", "open"),
            "label": sample["close"],
        }


def test_stacks_history_columns_by_timestep(spark, tables):
    expected = [
        {
            **select_columns(sample, "file_id", "record_no", "subset", "open"),
            "past": [
                list(step) for step in zip(*(sample[name] for name in HISTORY_COLUMNS))
            ],
            "label": sample["close"],
        }
        for sample in tables.samples
    ]
    assert_same_rows(records.model_inputs_stack(spark, tables.folder), expected)


def test_batches_span_files_and_preserve_record_order(spark, tables):
    expected = [
        {
            "subset": subset,
            "batch_no": start // 32,
            "n_samples": len(batch := samples[start : start + 32]),
            "first_file_id": batch[0]["file_id"],
            "first_record_no": batch[0]["record_no"],
            "opens": [sample["open"] for sample in batch],
            "labels": [sample["close"] for sample in batch],
        }
        for subset, samples in group_by(tables.samples, "subset").items()
        for start in range(0, len(samples), 32)
    ]
    assert_same_rows(records.batch_assign(spark, tables.folder), expected)


def test_each_epoch_is_a_different_permutation(spark, tables):
    train_samples = [
        (s["file_id"], s["record_no"], s["close"]) for s in tables.samples_of("train")
    ]
    rows_by_epoch = group_by(
        rows_of(records.epoch_shuffle(spark, tables.folder)), "epoch"
    )
    assert rows_by_epoch.keys() == {1, 2}
    permutations = []
    for rows in rows_by_epoch.values():
        rows.sort(key=lambda row: row["position"])
        assert [(row["position"], row["batch_no"]) for row in rows] == [
            (position, position // 32) for position in range(len(train_samples))
        ]
        permutations.append(
            [(row["file_id"], row["record_no"], row["label"]) for row in rows]
        )
        assert sorted(permutations[-1]) == train_samples != permutations[-1]
    assert permutations[0] != permutations[1]
