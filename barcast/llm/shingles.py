"""Hashed word shingles, and exact Jaccard comparison of two bounded blocks of shingle sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barcast.llm.batches import (
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    splitmix64,
    sorted_distinct,
)

# Bounds tile memory and keeps the sums within a tile exact in float32.
_MAX_TILE_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``n_words`` words as sorted 64-bit hashes.

    A text shorter than ``n_words`` produces one shingle, and a text with no words produces none.
    """
    vocabulary, codes, word_counts = Words.of(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a short one still produces a full shingle.
    padding = n_words - 1
    padded = np.insert(
        word_hashes[codes], np.repeat(np.cumsum(word_counts), padding), 0
    )
    shingles = padded[: len(padded) - padding]
    for offset in range(1, n_words):
        shingles = splitmix64(shingles) + padded[offset : len(shingles) + offset]
    shingles = shingles.view(np.int64)
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    starts = sizes_to_offsets(word_counts + padding)
    return [
        sorted_distinct(shingles[start : start + n])
        for start, n in zip(starts, shingle_counts)
    ]


def find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return ``left`` and ``right`` row indices of pairs with Jaccard similarity >= ``threshold``.

    Each row holds its set's ``size``, the ``tokens`` that also occur in other sets (in global
    order), the ``prefix`` length within those tokens, and the required number of prefix
    ``matches``. Only sets in a pair that passes this prefix filter are verified. A self-join
    returns each pair once.
    """
    left_size = left["size"].to_numpy()[:, None]
    right_size = right["size"].to_numpy()
    min_matches = np.minimum(
        left["matches"].to_numpy()[:, None], right["matches"].to_numpy()
    )
    candidates = (
        _count_shared_tokens(
            *_flatten_prefixes(left), *_flatten_prefixes(right), left is right
        )
        >= min_matches
    )
    candidates &= _meets_threshold(
        np.minimum(left_size, right_size), np.maximum(left_size, right_size), threshold
    )
    if left is right:
        np.fill_diagonal(candidates, False)
    left_rows = np.flatnonzero(candidates.any(axis=1))
    right_rows = np.flatnonzero(candidates.any(axis=0))
    overlap = np.zeros(candidates.shape, np.int64)
    overlap[np.ix_(left_rows, right_rows)] = _count_shared_tokens(
        *_flatten_tokens(left.take(left_rows)),
        *_flatten_tokens(right.take(right_rows)),
        left is right
    )
    is_similar = candidates & _meets_threshold(
        overlap, left_size + right_size - overlap, threshold
    )
    return np.nonzero(np.triu(is_similar) if left is right else is_similar)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges ``src``-``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _flatten_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens as a flat array, along with the token count of each row."""
    token_lists = block["tokens"].combine_chunks()
    return (
        token_lists.flatten().to_numpy(),
        pc.list_value_length(token_lists).to_numpy(),
    )


def _flatten_prefixes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens, counts = _flatten_tokens(block)
    prefix_lengths = block["prefix"].to_numpy()
    prefix_ends = np.repeat(sizes_to_offsets(counts)[:-1] + prefix_lengths, counts)
    return tokens[np.arange(len(tokens)) < prefix_ends], prefix_lengths


def _count_shared_tokens(
    left_tokens: np.ndarray,
    left_counts: np.ndarray,
    right_tokens: np.ndarray,
    right_counts: np.ndarray,
    is_self_join: bool,
) -> np.ndarray:
    """Count the tokens shared by each left and right set by multiplying indicator matrices.

    Only tokens that can match get a column, and columns are processed in tiles of bounded size.
    In a self-join, the diagonal isn't meaningful.
    """
    encoded = pa.array(np.concatenate([left_tokens, right_tokens])).dictionary_encode()
    codes_by_side = np.split(encoded.indices.to_numpy(), [len(left_tokens)])
    frequencies = [
        np.bincount(codes, minlength=len(encoded.dictionary)) for codes in codes_by_side
    ]
    can_match = frequencies[0] * frequencies[1] > is_self_join
    code_to_column = np.where(can_match, np.cumsum(can_match) - 1, -1)
    left_columns, right_columns = (code_to_column[codes] for codes in codes_by_side)
    overlap = np.zeros((len(left_counts), len(right_counts)), np.int64)
    n_columns = can_match.sum()
    max_width = _MAX_TILE_CELLS // max(*overlap.shape, 1)
    for start in range(0, n_columns, max_width):
        width = min(max_width, n_columns - start)
        right_tile = _build_indicator_tile(right_counts, right_columns - start, width)
        overlap += (
            _build_indicator_tile(left_counts, left_columns - start, width)
            @ right_tile.T
        ).astype(np.int64)
    return overlap


def _build_indicator_tile(
    counts: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    in_tile = (columns >= 0) & (columns < width)
    tile = np.zeros((len(counts), width), np.float32)
    tile[sizes_to_segment_ids(counts)[in_tile], columns[in_tile]] = 1
    return tile
