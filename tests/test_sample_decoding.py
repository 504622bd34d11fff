"""Test batch decoding of samples and conversion of packed binary histories for training."""

from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from barcast.functions.examples import encode_examples
from barcast.model.matrices import to_matrix
from barcast.sources import record_source
from barcast.sources.record_source import FixedFeature

FEATURES = {
    "past": FixedFeature("float", 40),
    "höhe": FixedFeature("float", 2),
    "a": FixedFeature("float"),
    "c": FixedFeature("float"),
}


def _make_example(feature_names, seed: int = 0) -> bytes:
    rng = np.random.default_rng(seed)
    sizes = [FEATURES[name].size if name in FEATURES else 1 for name in feature_names]
    columns = [pa.array([rng.normal(size=size).astype(np.float32)]) for size in sizes]
    return encode_examples(pa.record_batch(columns, names=list(feature_names)))[
        0
    ].as_py()


def _verify_and_count_single_decodes(monkeypatch, payloads) -> tuple[int, set[str]]:
    """Assert batch and per-record decoding agree; return the fallback count and distinct statuses."""
    entries = [record_source._RecordEntry(0, 1, payload) for payload in payloads]
    expected = [record_source._validate_entry(entry, FEATURES) for entry in entries]
    monkeypatch.setattr(
        record_source, "decode_example", Mock(wraps=record_source.decode_example)
    )
    statuses, valid_indices, values = record_source._validate_entries(entries, FEATURES)
    assert statuses.tolist() == [status for status, _ in expected]
    assert sorted(valid_indices) == np.flatnonzero(statuses == "valid").tolist()
    for feature_index, name in enumerate(FEATURES):
        assert b"".join(values[name]) == b"".join(
            expected[i][1][feature_index] for i in valid_indices
        )
    return record_source.decode_example.call_count, set(statuses)


def test_only_irregular_records_use_fallback_decoder_regardless_of_feature_order(
    monkeypatch,
):
    regular_payloads = [
        _make_example(names, seed) for seed, names in enumerate(permutations(FEATURES))
    ]
    payloads = [
        _make_example([*FEATURES, "extra"]),
        *regular_payloads,
        _make_example([*FEATURES, "a"]),
    ]
    assert _verify_and_count_single_decodes(monkeypatch, payloads) == (2, {"valid"})


def test_batch_decoder_matches_per_record_decoder_for_every_bit_flip(monkeypatch):
    # The corruption is synthetic. One bit flip turns "a" into a duplicate "c".
    valid_payload = _make_example(FEATURES)
    corrupted_payloads = [
        (int.from_bytes(valid_payload) ^ 1 << bit).to_bytes(len(valid_payload))
        for bit in range(8 * len(valid_payload))
    ]
    _, statuses = _verify_and_count_single_decodes(
        monkeypatch, [b"", valid_payload[:-1], *corrupted_payloads]
    )
    assert statuses == {"valid", "not_example", "missing_feature", "wrong_shape"}


def test_batch_decoder_handles_batch_with_no_regular_records(monkeypatch):
    duplicate_feature_payload = _make_example(["past", "höhe", "a", "a"])
    assert _verify_and_count_single_decodes(
        monkeypatch, [duplicate_feature_payload]
    ) == (1, {"missing_feature"})


def test_packed_histories_must_be_non_null_and_equal_length():
    values = np.arange(6, dtype="<f4").reshape(3, 2)
    column = pa.array([row.tobytes() for row in values])
    assert np.array_equal(
        to_matrix([pa.chunked_array([column[:1], column[1:]])]), values
    )
    for invalid_history in (None, bytes(4)):
        with pytest.raises(ValueError, match="equally long"):
            to_matrix([pa.array([bytes(8), invalid_history])])
