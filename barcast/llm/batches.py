"""Array helpers for operators that process Arrow batches of text with NumPy."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.binary import get_data_buffer, byte_lengths
from barcast.llm.expressions import text_or_empty
from barcast.runtime import ship_package

Entries = tuple[np.ndarray, np.ndarray | int]

CHUNK_BYTES = 1 << 20

_ROW_BYTES = 64


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls and invalid UTF-8 replaced, for use in Python UDFs."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about ``max_bytes`` each, to bound temporary array sizes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def per_text(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF, returning a ``return_type`` column.

    ``func`` is serialized to every executor, so any model it captures must be of bounded size.
    """
    ship_package(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, max_bytes)])

    return text_udf(sanitized_text())


def aggregate_counts(
    df: DataFrame, get_entries: Callable[[pa.RecordBatch], Iterable[Entries]], size: int
) -> np.ndarray:
    """Sum integer counts into ``size`` bins; ``get_entries`` yields indices and counts per batch.

    Each task pre-aggregates locally, and a shuffle merges the partial counts before collection.
    """
    ship_package(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for indices, increments in get_entries(batch):
                np.add.at(counts, indices, increments)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "count": counts[nonzero]})

    partial_counts = df.mapInArrow(count_partition, "cell long, count long")
    table = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size)
    totals[table["cell"].to_numpy()] = table["count"].to_numpy()
    return totals


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists. They must already be sorted by ``parent_indices``."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than ``np.unique`` on mostly distinct integers."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Flattened, dictionary-encoded words, split on ASCII whitespace and ASCII-lowercased."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        codes = encoded.indices.to_numpy()[is_word]
        return cls(
            encoded.dictionary, codes, np.bincount(text_indices, minlength=len(texts))
        )


class WordIndex:
    """A hash index over a large vocabulary of distinct words, built once and reused for lookups."""

    def __init__(self, vocabulary: pa.Array):
        hashes = pd.Index(_hash_word_ends(vocabulary))
        is_collision = hashes.duplicated()
        self._listed = vocabulary
        self._hashes = hashes[~is_collision]
        self._first = np.flatnonzero(~is_collision)
        self._later = np.flatnonzero(is_collision)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1. Hash matches are verified by comparison."""
        words = words.cast(self._listed.type)
        indices = self._first[self._hashes.get_indexer(_hash_word_ends(words))]
        indices[np.asarray(pc.not_equal(self._listed.take(indices), words))] = -1
        collisions = pc.index_in(words, self._listed.take(self._later))
        indices[np.asarray(collisions.is_valid())] = self._later[
            collisions.drop_null().to_numpy()
        ]
        return indices


def _hash_word_ends(words: pa.Array) -> np.ndarray:
    """Hash each word's byte length and its first and last eight bytes."""
    sizes = byte_lengths(words)
    data = get_data_buffer(words).to_pybytes()
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    starts = sizes_to_offsets(sizes)[:-1]
    pad_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    prefix = uint64_view[starts] << pad_bits
    suffix = uint64_view[starts + np.maximum(sizes - 8, 0)] << pad_bits
    return splitmix64(prefix + sizes.astype(np.uint64)) ^ suffix


def casefold_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the padded length of each text.

    Letters and combining marks are lowercased, and all other characters map to 0. Each text is
    padded with a 0 at both ends.
    """
    concatenated = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    return _build_casefold_table()[code_points], pc.utf8_length(texts).to_numpy() + 2


@cache
def _build_casefold_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    # Unicode has letters only in its first four planes.
    for code_point in range(4 << 16):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
