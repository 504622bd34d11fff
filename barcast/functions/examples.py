"""Encode and decode ``tf.train.Example`` messages.

An Example maps feature names to lists of bytes, float32 or int64 values.
"""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barcast.functions.binary import (
    concat_binary,
    split_buffer,
    get_data_buffer,
    byte_lengths,
    encode_varints,
)
from barcast.runtime import ship_package

try:
    from google.protobuf import descriptor_pb2, message, message_factory, text_format
except ImportError:
    descriptor_pb2 = None

# The Example schema as a text-format protobuf descriptor.
_EXAMPLE_DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "Example" field { name: "features" number: 1 type_name: "Features" } }
message_type { name: "Features"
  field { name: "entries" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
message_type { name: "Entry"
  field { name: "name" number: 1 type: TYPE_STRING }
  field { name: "feature" number: 2 type_name: "Feature" } }
message_type { name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes" number: 1 oneof_index: 0 type_name: "BytesList" }
  field { name: "float" number: 2 oneof_index: 0 type_name: "FloatList" }
  field { name: "int64" number: 3 oneof_index: 0 type_name: "Int64List" } }
message_type { name: "BytesList"
  field { name: "values" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList"
  field { name: "values" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List"
  field { name: "values" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
"""
_BYTES_LIST, _FLOAT_LIST, _INT64_LIST = 1, 2, 3


def to_example(*columns: Column | str) -> Column:
    """Serialize each row as an Example with one feature per column; see ``encode_examples``.

    Empty strings are rejected because readers treat them as missing values.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("binary")
    def encode(rows: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(rows)
        for name, column in zip(batch.schema.names, batch.columns):
            if (
                pa.types.is_string(column.type)
                and not byte_lengths(column.drop_null()).all()
            ):
                raise ValueError(f"feature {name} holds an empty string")
        return encode_examples(batch)

    return encode(F.struct(*columns))


def encode_examples(batch: pa.RecordBatch) -> pa.BinaryArray:
    """Serialize a batch as Examples, one column at a time. The encoding is deterministic.

    Features are written in column order. Floating-point columns become float32 lists, integer and
    boolean columns become int64 lists, and string and binary columns become bytes lists. Scalars
    are encoded as single-element lists.
    """
    entries = [
        _encode_field(
            1,
            concat_binary(
                _encode_key(name), _encode_field(2, _encode_feature(name, column))
            ),
        )
        for name, column in zip(batch.schema.names, batch.columns)
    ]
    return _encode_field(1, concat_binary(*entries))


def _encode_field(field_number: int, content: pa.Array) -> pa.BinaryArray:
    """Encode each value as a length-delimited protobuf field."""
    return concat_binary(
        bytes([field_number << 3 | 2]), encode_varints(byte_lengths(content)), content
    )


def _encode_key(name: str) -> bytes:
    return _encode_field(1, pa.array([name.encode()]))[0].as_py()


def _encode_feature(name: str, column: pa.Array) -> pa.BinaryArray:
    is_list = pa.types.is_list(column.type)
    values = column.flatten() if is_list else column
    if column.null_count or values.null_count:
        raise ValueError(f"feature {name} holds a null, which an Example can't store")
    counts = (
        column.value_lengths().to_numpy() if is_list else np.ones(len(column), np.int32)
    )
    if pa.types.is_floating(values.type):
        with np.errstate(over="ignore"):
            float32_values = values.to_numpy().astype("<f4")
        return _encode_field(
            _FLOAT_LIST, _encode_field(1, split_buffer(float32_values, 4 * counts))
        )
    if pa.types.is_integer(values.type) or pa.types.is_boolean(values.type):
        packed = _concat_groups(
            encode_varints(values.to_numpy(zero_copy_only=False)), counts
        )
        return _encode_field(_INT64_LIST, _encode_field(1, packed))
    return _encode_field(
        _BYTES_LIST, _concat_groups(_encode_field(1, values.cast(pa.binary())), counts)
    )


def _concat_groups(items: pa.BinaryArray, group_sizes: np.ndarray) -> pa.BinaryArray:
    """Concatenate consecutive items into groups of the given sizes."""
    end_offsets = np.concatenate([[0], np.cumsum(byte_lengths(items))])[
        np.cumsum(group_sizes)
    ]
    return split_buffer(get_data_buffer(items), np.diff(end_offsets, prepend=0))


def decode_example(payload: bytes) -> dict | None:
    """Parse a payload into features keyed by name, or return None if it is not a valid Example.

    If a feature name is duplicated, the last occurrence is kept.
    """
    example = _get_example_class()()
    try:
        example.ParseFromString(payload)
    except message.DecodeError:
        return None
    example.DiscardUnknownFields()
    return {entry.name: entry.feature for entry in example.features.entries}


def get_float_bytes(feature) -> bytes:
    """Return a feature's float32 values as raw bytes, avoiding a Python object per value."""
    float_list = feature.float
    return float_list.SerializeToString()[-4 * len(float_list.values) :]


def decode_float_examples(
    payloads: Sequence[bytes], sizes: Mapping[str, int]
) -> tuple[np.ndarray, dict[str, bytes]]:
    """Batch-decode the Examples that contain only float features of the given sizes, in any order.

    Returns the indexes of the decoded payloads and each feature's float32 values, concatenated in
    record order. This fast path requires the standard, minimal encoding of every byte around the
    values. Other payloads, valid or not, are skipped and must go through ``decode_example``.
    """
    headers = {
        name: _encode_float_entry_header(name, size) for name, size in sizes.items()
    }
    n_bytes = sum(map(len, headers.values())) + 4 * sum(sizes.values())
    prefix = _encode_field_header(1, n_bytes)
    record_length = len(prefix) + n_bytes
    indexes = np.flatnonzero(
        [len(p) == record_length and p.startswith(prefix) for p in payloads]
    )
    if not len(indexes) or not all(sizes.values()):
        return indexes[:0], dict.fromkeys(sizes, b"")
    data = b"".join([payloads[index] for index in indexes])

    def read_at(offsets: np.ndarray, size: int) -> np.ndarray:
        return np.ndarray(len(data) - size + 1, f"S{size}", data, strides=(1,))[offsets]

    # A cursor advances past each feature at most once, so it stays within its record's bounds.
    cursors = np.arange(len(indexes)) * record_length + len(prefix)
    value_starts = np.zeros((len(sizes), len(indexes)), np.int64)
    for _ in sizes:
        for start, (name, header) in zip(value_starts, headers.items()):
            unmatched = np.flatnonzero(start == 0)
            matched = unmatched[read_at(cursors[unmatched], len(header)) == header]
            start[matched] = cursors[matched] + len(header)
            cursors[matched] = start[matched] + 4 * sizes[name]
    is_complete = value_starts.all(axis=0)
    values = (
        read_at(start[is_complete], 4 * size).tobytes()
        for start, size in zip(value_starts, sizes.values())
    )
    return indexes[is_complete], dict(zip(sizes, values))


@cache
def _encode_float_entry_header(name: str, size: int) -> bytes:
    """Encode the bytes that precede the values in a float feature's map entry."""
    key, header = name.encode(), b""
    for field_number in (1, _FLOAT_LIST, 2):
        header = _encode_field_header(field_number, len(header) + 4 * size) + header
    header = _encode_field_header(1, len(key)) + key + header
    return _encode_field_header(1, len(header) + 4 * size) + header


def _encode_field_header(field_number: int, n_bytes: int) -> bytes:
    """Encode the tag and length prefix of a length-delimited field of ``n_bytes`` bytes."""
    return b"".join(
        encode_varints(np.array([field_number << 3 | 2, n_bytes])).to_pylist()
    )


@cache
def _get_example_class() -> type:
    if descriptor_pb2 is None:
        raise ImportError("reading Example messages needs the protobuf package")
    file_descriptor = text_format.Parse(
        _EXAMPLE_DESCRIPTOR, descriptor_pb2.FileDescriptorProto()
    )
    return message_factory.GetMessages([file_descriptor])["Example"]
