"""Read TFRecord files into DataFrames.

The readers take a DataFrame of files. It either has a ``content`` column with each file's bytes, or
comes from ``list_record_files``, in which case tasks stream the files regardless of size. Its other
columns are copied to every row read from the file. Both checksums of every record are verified,
and each file is read up to its first error. Large files are split across tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barcast.functions.binary import split_buffer
from barcast.functions.examples import (
    decode_example,
    decode_float_examples,
    get_float_bytes,
)
from barcast.runtime import ship_package, get_task_count
from barcast.schema import HISTORY_COLUMNS, HISTORY_LENGTH
from barcast.sources.listing import list_files
from barcast.sources.record_frames import FrameReader
from barcast.sources.record_pieces import (
    iter_rows,
    plan_file_splits,
    open_file,
    as_whole_file_splits,
)
from barcast.worker import tune_worker

RECORD_ERRORS = ("not_example", "missing_feature", "wrong_shape", "not_finite")

_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 10_000
_SQL_TYPES = {"float": "float", "int64": "bigint", "bytes": "binary"}
_ARROW_TYPES = {"int64": pa.int64(), "bytes": pa.binary()}


class FixedFeature(NamedTuple):
    """A required feature's kind (float, int64 or bytes) and list length (None for a scalar).

    Unless ``finite`` is False, a NaN or infinite value makes the record invalid. A ``packed`` float
    list is returned as raw float32 bytes, which Spark stores and shuffles as a single value.
    """

    kind: str
    length: int | None = None
    finite: bool = True
    packed: bool = False

    @property
    def size(self) -> int:
        return 1 if self.length is None else self.length

    @property
    def sql_type(self) -> str:
        element_type = _SQL_TYPES[self.kind]
        if self.length is None:
            return element_type
        return (
            "binary"
            if self.packed and self.kind == "float"
            else f"array<{element_type}>"
        )


class _RecordEntry(NamedTuple):
    """A readable record, or an end-of-file marker with a status but no record number or payload."""

    piece: int
    record_no: int | None
    payload: bytes | None
    status: str | None = None
    unread_bytes: int | None = None


def build_sample_features(
    history_length: int = HISTORY_LENGTH, packed: bool = False
) -> dict[str, FixedFeature]:
    """Return the training schema: six history features, the bar's open, and its close as label."""
    histories = dict.fromkeys(
        HISTORY_COLUMNS, FixedFeature("float", history_length, packed=packed)
    )
    return {**histories, "open": FixedFeature("float"), "close": FixedFeature("float")}


def list_record_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``uri`` and ``length`` of non-hidden files, empty or not, for a glob or folder."""
    return list_files(spark, pattern).filter("NOT hidden").drop("hidden")


def get_source_columns(files_df: DataFrame) -> list[str]:
    """Return the columns of ``files_df`` that the readers pass through to their output rows."""
    return [name for name in files_df.columns if name not in ("content", "length")]


def read_payloads(files_df: DataFrame) -> DataFrame:
    """Return one row per readable record, with its 1-based ``record_no`` and raw ``payload``.

    An extra row per file, with a null ``record_no``, holds the file's ``status``.
    """

    def build_columns(entries: list[_RecordEntry]) -> tuple[list[_RecordEntry], dict]:
        return entries, {
            "status": pa.array([entry.status for entry in entries], pa.string()),
            "payload": pa.array([entry.payload for entry in entries], pa.binary()),
        }

    return _map_entries(files_df, build_columns, "status string, payload binary")


def parse_records(
    files_df: DataFrame,
    features: Mapping[str, FixedFeature],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Validate every readable record against a fixed schema, ignoring any other features.

    A record's ``status`` is ``valid`` or one of ``RECORD_ERRORS``. Valid records have a column for
    each feature in ``keep`` (all by default). An extra row per file, with a null ``record_no``,
    holds the file's ``status`` (``ok`` or its first error) and its ``unread_bytes``.
    """
    selected_features = list(features if keep is None else keep)

    def build_columns(entries: list[_RecordEntry]) -> tuple[list[_RecordEntry], dict]:
        statuses, parsed_indices, values = _validate_entries(entries, features)
        arrays = {}
        for name, feature in features.items():
            arrays[name], is_finite = _build_feature_array(
                values[name], len(parsed_indices), feature
            )
            statuses[parsed_indices[~is_finite]] = "not_finite"
        value_indices = np.zeros(len(entries), np.int64)
        value_indices[parsed_indices] = np.arange(len(parsed_indices))
        take_indices = pa.array(value_indices, mask=statuses != "valid")
        return entries, {
            "status": pa.array(statuses, pa.string()),
            "unread_bytes": pa.array(
                [entry.unread_bytes for entry in entries], pa.int64()
            ),
            **{name: arrays[name].take(take_indices) for name in selected_features},
        }

    feature_ddl = "".join(
        f", `{name}` {features[name].sql_type}" for name in selected_features
    )
    return _map_entries(
        files_df, build_columns, f"status string, unread_bytes bigint{feature_ddl}"
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from ``parse_records`` that match the schema."""
    return parsed_df.filter("status = 'valid'").drop("status", "unread_bytes")


def read_records_strict(
    files_df: DataFrame,
    features: Mapping[str, FixedFeature],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Read all records, failing the query on any corrupt file or invalid record."""
    source_columns = ", ".join(get_source_columns(files_df))
    error_expr = f"status || ' in ' || to_json(struct({source_columns}, record_no))"
    valid_or_raise = (
        f"if(status IN ('valid', 'ok'), status = 'valid', raise_error({error_expr}))"
    )
    return (
        parse_records(files_df, features, keep)
        .filter(valid_or_raise)
        .drop("status", "unread_bytes")
    )


def read_samples(
    files_df: DataFrame,
    history_length: int = HISTORY_LENGTH,
    keep: Sequence[str] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the valid training samples from the files, skipping all other records.

    ``packed`` histories are faster when only training and scoring need their values.
    """
    return filter_valid_records(
        parse_records(files_df, build_sample_features(history_length, packed), keep)
    )


def read_features(
    files_df: DataFrame, records_per_file: int | None = None
) -> DataFrame:
    """Decode Examples without a schema, into one row per record and feature.

    ``kind`` is float, int64, bytes or none. The value lists for the other kinds are empty.
    """

    def build_columns(entries: list[_RecordEntry]) -> tuple[list[_RecordEntry], dict]:
        feature_rows = [
            (entry, name, feature.WhichOneof("kind") or "none", feature)
            for entry in entries
            if entry.payload
            for name, feature in (decode_example(entry.payload) or {}).items()
        ]
        row_entries, names, kinds, features = (
            zip(*feature_rows) if feature_rows else ((), (), (), ())
        )
        float_bytes = [get_float_bytes(feature) for feature in features]
        offsets = pa.array(np.cumsum([0, *map(len, float_bytes)]) // 4, pa.int32())

        def build_list_array(target_kind: str) -> pa.Array:
            values = [
                list(getattr(feature, kind).values) if kind == target_kind else []
                for kind, feature in zip(kinds, features)
            ]
            return pa.array(values, pa.list_(_ARROW_TYPES[target_kind]))

        return row_entries, {
            "feature": pa.array(names, pa.string()),
            "kind": pa.array(kinds, pa.string()),
            "float_values": pa.ListArray.from_arrays(
                offsets, _unpack_floats(float_bytes)
            ),
            "int_values": build_list_array("int64"),
            "bytes_values": build_list_array("bytes"),
        }

    added_ddl = """feature string, kind string, float_values array<float>, int_values array<bigint>,
        bytes_values array<binary>"""
    return _map_entries(files_df, build_columns, added_ddl, records_per_file)


def _validate_entries(
    entries: list[_RecordEntry], features: Mapping[str, FixedFeature]
) -> tuple[np.ndarray, np.ndarray, dict[str, list]]:
    """Return all statuses, the indices of correctly shaped entries, and their values in that order."""
    parsed_indices = []
    values = {name: [] for name in features}
    if all(feature.kind == "float" for feature in features.values()):
        sizes = {name: feature.size for name, feature in features.items()}
        decoded_indices, floats = decode_float_examples(
            [entry.payload or b"" for entry in entries], sizes
        )
        parsed_indices = decoded_indices.tolist()
        values = {name: [floats[name]] for name in features}
    statuses = np.full(len(entries), "valid", object)
    for index in np.delete(np.arange(len(entries)), parsed_indices).tolist():
        statuses[index], entry_values = _validate_entry(entries[index], features)
        if entry_values is not None:
            parsed_indices.append(index)
            for chunks, value in zip(values.values(), entry_values):
                chunks.append(value)
    return statuses, np.array(parsed_indices, np.int64), values


def _validate_entry(
    entry: _RecordEntry, features: Mapping[str, FixedFeature]
) -> tuple[str, list | None]:
    """Return an entry's status and, if it has the expected shape, the values of each feature."""
    if entry.payload is None:
        return entry.status, None
    example = decode_example(entry.payload)
    if example is None:
        return "not_example", None
    if not features.keys() <= example.keys():
        return "missing_feature", None
    values = []
    for name, feature in features.items():
        if feature.kind == "float":
            value = get_float_bytes(example[name])
            expected_length = 4 * feature.size
        else:
            value = list(getattr(example[name], feature.kind).values)
            expected_length = feature.size
        if len(value) != expected_length:
            return "wrong_shape", None
        values.append(value)
    return "valid", values


def _unpack_floats(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f4")


def _build_feature_array(
    chunks: list, n_rows: int, feature: FixedFeature
) -> tuple[pa.Array, np.ndarray]:
    """Return one feature as an Arrow array, and a mask of the rows that pass the finite check."""
    is_finite = np.ones(n_rows, bool)
    if feature.kind == "float":
        floats = _unpack_floats(chunks)
        values = pa.array(floats)
        if feature.finite:
            is_finite = np.isfinite(floats).reshape(n_rows, feature.size).all(axis=1)
        if feature.sql_type == "binary":
            return split_buffer(floats, np.full(n_rows, 4 * feature.size)), is_finite
    else:
        values = pa.array(
            [value for chunk in chunks for value in chunk], _ARROW_TYPES[feature.kind]
        )
    if feature.length is None:
        return values, is_finite
    offsets = np.arange(n_rows + 1, dtype=np.int32) * feature.length
    return pa.ListArray.from_arrays(offsets, values), is_finite


def _map_entries(
    files_df: DataFrame,
    build_columns: Callable[[list[_RecordEntry]], tuple[Sequence[_RecordEntry], dict]],
    added_ddl: str,
    records_per_file: int | None = None,
) -> DataFrame:
    """Apply ``build_columns`` to batches of entries from all files.

    ``build_columns`` returns the source entry of each output row and the columns to add.
    """
    ship_package(files_df.sparkSession)
    source_dtypes = files_df.select(get_source_columns(files_df)).dtypes

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tune_worker()
        for batch in batches:
            for entries in _batch_entries(_iter_entries(batch, records_per_file)):
                row_entries, added_columns = build_columns(entries)
                split_indices = pa.array(
                    [entry.piece for entry in row_entries], pa.int32()
                )
                record_numbers = pa.array(
                    [entry.record_no for entry in row_entries], pa.int64()
                )
                source_columns = {
                    name: batch[name].take(split_indices) for name, _ in source_dtypes
                }
                yield pa.record_batch(
                    {**source_columns, "record_no": record_numbers, **added_columns}
                )

    source_ddl = "".join(f"`{name}` {sql_type}, " for name, sql_type in source_dtypes)
    if records_per_file is None:
        splits_df = plan_file_splits(files_df)
    else:
        splits_df = as_whole_file_splits(files_df).coalesce(
            get_task_count(files_df.sparkSession)
        )
    return splits_df.mapInArrow(
        read_partition, f"{source_ddl}record_no bigint, {added_ddl}"
    )


def _iter_entries(
    splits: pa.RecordBatch, records_per_file: int | None
) -> Iterator[_RecordEntry]:
    for index, split in enumerate(iter_rows(splits)):
        start, end, records_before = split["span"].values()
        with open_file(split) as (stream, length):
            stream.seek(start)
            reader = FrameReader(stream, (end or length) - start)
            payloads = islice(reader, records_per_file)
            for record_no, payload in enumerate(payloads, records_before + 1):
                yield _RecordEntry(index, record_no, payload)
            if end is None:
                yield _RecordEntry(
                    index, None, None, reader.status, reader.unread_bytes
                )


def _batch_entries(entries: Iterator[_RecordEntry]) -> Iterator[list[_RecordEntry]]:
    """Group entries, across files, into batches bounded by byte size and record count."""
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += len(entry.payload or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_RECORDS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
