"""Identify languages with a nearest-centroid classifier on TF-IDF vectors of character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    Entries,
    chunks,
    casefold_letters,
    sizes_to_segment_ids,
    per_text,
    struct_array,
    aggregate_counts,
    sanitized_text,
)
from barcast.llm.rows import with_struct_fields
from barcast.llm.sampling import count_labels, sample_texts
from barcast.runtime import scratch_scope

UNDETERMINED = "und"

_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 4
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
_KMEANS_ITERATIONS = 8
_LANGUAGE_WEIGHT = 1 << 48


class Vectors(NamedTuple):
    """Sparse L2-normalized vectors, one per text, with entries sorted by text index (``owners``)."""

    owners: np.ndarray
    grams: np.ndarray
    values: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> "Vectors":
        parts, offset = [], 0
        for chunk in chunks(texts, _CHUNK_BYTES):
            text_ids, ngrams, counts = _count_ngrams(chunk)
            values = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
            norms = np.sqrt(np.bincount(text_ids, values**2), dtype=np.float32)
            parts.append((text_ids + offset, ngrams, values / norms[text_ids]))
            offset += len(chunk)
        return cls(*map(np.concatenate, zip(*parts)), len(texts))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each text (rows) to each column of ``centroids``."""
        offsets = np.searchsorted(self.owners, np.arange(self.n_texts + 1))
        text_slices = map(slice, offsets, offsets[1:])
        return np.array(
            [self.values[s] @ centroids.take(self.grams[s], 0) for s in text_slices]
        )

    def mean_direction(self, mask: np.ndarray) -> np.ndarray:
        total = np.bincount(
            self.grams, self.values * mask[self.owners], 1 << _HASH_BITS
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


@dataclass(frozen=True)
class CentroidIdentifier:
    """A nearest-centroid language classifier.

    Column ``i`` of ``centroids`` belongs to ``languages[i]`` and accepts texts up to a cosine
    distance of ``radii[i]``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_centroids: int = 4,
        max_rows: int = 1000,
        max_bytes: int = 3 << 20,
        slack: float = 0.3,
    ) -> "CentroidIdentifier":
        """Fit the classifier on the rows with a non-null ``lang``.

        Document frequencies are computed over all labelled rows. Each language is then clustered in
        its own task, on a sample of distinct texts that contain a letter, capped at ``max_rows`` and
        ``max_bytes``. A centroid accepts texts whose cosine similarity is at least ``1 - slack``
        times the 1st percentile of its members' similarities.
        """
        labelled = docs.select(
            F.col("lang").cast("string").alias("label"), sanitized_text()
        )
        labelled = labelled.filter("label IS NOT NULL")
        idf = _balanced_idf(labelled)

        def fit_centroids(samples: pa.Table) -> pa.Table:
            vectors = Vectors.of(samples.sort_by("draw")["text"].combine_chunks(), idf)
            centroids, thresholds = zip(*_spherical_kmeans(vectors, n_centroids))
            return pa.table(
                {
                    "label": samples["label"][: len(centroids)],
                    "number": range(len(centroids)),
                    "centroid": pa.array(centroids, pa.list_(pa.float32())),
                    "radius": 1 - (1 - slack) * np.array(thresholds, float),
                }
            )

        with scratch_scope(docs.sparkSession):
            with_letters = labelled.filter(F.col("text").rlike(r"\p{L}"))
            by_language = sample_texts(with_letters, max_rows, max_bytes).groupBy(
                "label"
            )
            schema = "label string, number long, centroid array<float>, radius double"
            table = by_language.applyInArrow(fit_centroids, schema).toArrow()
        table = table.sort_by([("label", "ascending"), ("number", "ascending")])
        centroids = (
            pc.list_flatten(table["centroid"])
            .to_numpy()
            .reshape(-1, 1 << _HASH_BITS)
            .T.copy()
        )
        return cls(
            idf, table["label"].to_pylist(), centroids, table["radius"].to_numpy()
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace these prediction columns, which depend only on the row's full text.

        - ``nearest``: the language of the closest centroid, with ties broken alphabetically;
        - ``similarity``: the cosine similarity to that centroid, from 0 to 1;
        - ``language``: ``nearest``, or ``und`` if the text is outside the centroid's radius.

        If the text is null or has no letters, or the model has no centroids, the values are ``und``,
        0 and ``und``. Duplicate rows get the same result, and empty input produces empty output.
        """
        schema = "nearest string, similarity double, language string"
        return with_struct_fields(
            docs, per_text(docs.sparkSession, self._classify, schema, _CHUNK_BYTES)
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        # Append a zero column for the undetermined language, which is only selected as a fallback.
        cosines = Vectors.of(texts, self.idf).cosines(self.centroids).astype(float)
        cosines = np.column_stack([cosines, np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(has_letter, cosines.argmax(axis=1), len(self.languages))
        similarity = np.minimum(cosines[np.arange(len(texts)), nearest], 1)
        within_radius = 1 - similarity <= np.append(self.radii, 0)[nearest]
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            nearest=labels.take(nearest),
            similarity=similarity,
            language=labels.take(np.where(within_radius, nearest, len(self.languages))),
        )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, n-gram hash and count.

    N-grams never span words, but may include a word's leading and trailing boundaries.
    """
    letters, sizes = casefold_letters(texts)
    key_prefixes = sizes_to_segment_ids(sizes).astype(np.uint32) << _HASH_BITS
    is_letter = letters > 0
    hashes = (letters + 1) * _HASH_MULTIPLIER
    is_valid = is_letter
    keys = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        keys.append(
            (key_prefixes[: len(hashes)] | (hashes >> (32 - _HASH_BITS)))[is_valid]
        )
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + letters[length:]
        ) * _HASH_MULTIPLIER
        inner_is_letter = is_letter[length - 1 : -1]
        is_valid = (
            inner_is_letter | is_letter[1:]
            if length == 1
            else is_valid[:-1] & inner_is_letter
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(
        np.concatenate([sorted_keys[:1] >= 0, sorted_keys[1:] != sorted_keys[:-1]])
    )
    text_ids, ngrams = np.divmod(
        sorted_keys[run_starts].astype(np.int32), 1 << _HASH_BITS
    )
    return text_ids, ngrams, np.diff(run_starts, append=len(sorted_keys))


def _balanced_idf(labelled: DataFrame) -> np.ndarray:
    """Compute inverse document frequencies, giving every language the same total weight.

    Otherwise the n-grams of a majority language would be down-weighted, biasing predictions for
    mixed-language texts against it.
    """
    counts = count_labels(labelled)
    labels = list(counts)
    weights = _LANGUAGE_WEIGHT // np.array(list(counts.values()), np.int64)

    def iter_weighted_ngrams(batch: pa.RecordBatch) -> Iterator[Entries]:
        label_ids = pc.index_in(batch["label"], pa.array(labels, batch["label"].type))
        remaining_weights = weights[label_ids.to_numpy()]
        for texts in chunks(batch["text"], _CHUNK_BYTES):
            text_ids, ngrams, _ = _count_ngrams(texts)
            yield ngrams, remaining_weights[text_ids]
            remaining_weights = remaining_weights[len(texts) :]

    doc_freqs = (
        aggregate_counts(labelled, iter_weighted_ngrams, 1 << _HASH_BITS)
        / _LANGUAGE_WEIGHT
        / max(len(counts), 1)
    )
    smoothing = 1 / (1 + sum(counts.values()))
    return (1 + np.log((1 + smoothing) / (doc_freqs + smoothing))).astype(np.float32)


def _spherical_kmeans(
    vectors: Vectors, n_clusters: int
) -> list[tuple[np.ndarray, float]]:
    """Return each non-empty cluster's centroid and 1st-percentile member cosine similarity."""
    # Text length is the main source of variation, so initialize the clusters from length quantiles.
    length_order = np.argsort(
        np.bincount(vectors.owners, minlength=vectors.n_texts), kind="stable"
    )
    assignments = np.argsort(length_order) * n_clusters // vectors.n_texts
    for _ in range(_KMEANS_ITERATIONS):
        centroids = [
            vectors.mean_direction(assignments == k) for k in np.unique(assignments)
        ]
        cosines = vectors.cosines(np.column_stack(centroids))
        assignments, prev_assignments = cosines.argmax(axis=1), assignments
        if (assignments == prev_assignments).all():
            break
    non_empty_clusters = np.unique(assignments)
    return [
        (centroids[k], np.quantile(cosines[assignments == k, k], 0.01))
        for k in non_empty_clusters
    ]
