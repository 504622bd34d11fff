"""Detect toxic spans with a conditional random field (CRF) and score documents from those spans.

Tokens are runs of letters. A token's features are its lowercased form and its prefixes, so
variants of a toxic word are detected too.
"""

from collections import Counter
from dataclasses import dataclass, replace
from statistics import median
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    chunks,
    casefold_letters,
    list_array,
    sizes_to_offsets,
    per_text,
    splitmix64,
    sorted_distinct,
    struct_array,
    sanitized_text,
)
from barcast.llm.chain_crf import CrfWeights, fit_weights
from barcast.llm.logistic import fit_logistic, logit, sigmoid
from barcast.llm.rows import with_struct_fields
from barcast.llm.sampling import class_weights, sample_labelled_docs, sample_texts
from barcast.runtime import scratch_scope

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
PASSAGE_TOKENS = 200

# Thresholds for a feature to count as a toxicity cue: the minimum toxic-to-clean frequency ratio,
# and the minimum word and text support after down-weighting near-duplicates.
_CUE_RATIO = 20
_CUE_WORDS = 6
_CUE_TEXTS = 1.9
_SKETCH_SIZE = 31


class Tokens(NamedTuple):
    """Flattened tokens of a batch of texts. ``features[codes[i]]`` holds token ``i``'s hashes."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        letters, sizes = casefold_letters(texts)
        boundaries = 1 + np.flatnonzero(np.diff(letters > 0))
        starts, ends = boundaries[::2], boundaries[1::2]
        # Weight letters by their position in the token, so cumulative sums give every prefix hash.
        lengths = ends - starts
        offsets = sizes_to_offsets(lengths)[:-1]
        letters = letters[letters > 0]
        positions = np.arange(len(letters)) - np.repeat(offsets, lengths)
        factors = (
            splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64)) | 1
        )
        sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(letters * factors[positions])]
        )
        word_hashes = pa.array(
            sums[offsets + lengths] - sums[offsets]
        ).dictionary_encode()
        codes = word_hashes.indices.to_numpy()
        representatives = np.zeros(len(word_hashes.dictionary), np.int64)
        representatives[codes] = np.arange(len(codes))
        offset = offsets[representatives]
        length = lengths[representatives]
        hashes = [splitmix64(word_hashes.dictionary.to_numpy())]
        hashes += [
            sums[offset + n * (length >= n)] - sums[offset] for n in PREFIX_LENGTHS
        ]
        text_starts = sizes_to_offsets(sizes)
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        shift = text_starts[text_ids] + 1
        positions = (
            values.astype(np.int32)
            for values in (text_ids, starts - shift, ends - shift)
        )
        return cls(*positions, codes, np.column_stack(hashes))

    @classmethod
    def of_sample(cls, texts: pa.Array) -> "Tokens":
        """Like ``of``, but tokenize in chunks to limit peak memory on large samples."""
        parts = [cls.of(texts[:0])]
        n_texts = 0
        n_codes = 0
        for chunk in chunks(texts):
            part = cls.of(chunk)
            parts.append(
                part._replace(owners=part.owners + n_texts, codes=part.codes + n_codes)
            )
            n_texts = n_texts + len(chunk)
            n_codes = n_codes + len(part.features)
        merged = cls(*map(np.concatenate, zip(*parts)))
        _, first, inverse = np.unique(
            merged.features[:, 0], return_index=True, return_inverse=True
        )
        codes = inverse.astype(np.int32)[merged.codes]
        return merged._replace(codes=codes, features=merged.features[first])

    @property
    def joined(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) == 0

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and ``vocabulary`` index of every matching token feature."""
        indices = (
            pc.index_in(self.features.ravel(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        indices = indices.reshape(self.features.shape)
        matched_tokens = np.flatnonzero((indices >= 0).any(axis=1)[self.codes])
        feature_ids = indices[self.codes[matched_tokens]]
        return (
            matched_tokens[np.nonzero(feature_ids >= 0)[0]],
            feature_ids[feature_ids >= 0],
        )


@dataclass(frozen=True)
class ToxicSpanTagger:
    """CRF ``weights`` for the ``known`` features, plus a logistic model for document scores."""

    known: np.ndarray
    weights: CrfWeights
    intercept: float
    slopes: np.ndarray

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 6 << 20,
        l2: float = 0.1,
        max_steps: int = 40,
    ) -> "ToxicSpanTagger":
        """Train on ``text`` and its toxic ``spans``, given in the format that ``score`` returns.

        Tokens that overlap a span are toxic; a text with null or empty spans is clean. Each class
        (toxic and clean) is sampled down to at most ``max_rows`` and ``max_bytes``.
        """
        labelled = annotated.selectExpr(
            "text", "spans", "if(size(spans) > 0, 1, 0) AS label"
        )
        n_toxic, n_rows = labelled.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        with scratch_scope(annotated.sparkSession):
            table = _collect_sample(sample_texts(labelled, max_rows, max_bytes))
        tokens = Tokens.of_sample(table["text"].combine_chunks())
        tags = _tags_from_spans(tokens, table["spans"].to_pylist())
        prior = (n_toxic + 0.5) / (n_rows + 1)
        return cls._train(tokens, tags, table["label"].to_numpy(), prior, l2, max_steps)

    @classmethod
    def fit_to_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 4000,
        max_bytes: int = 6 << 20,
        l2: float = 0.1,
        max_steps: int = 40,
    ) -> "ToxicSpanTagger":
        """Like ``fit``, but train on document-level 0/1 labels from ``label_col`` in ``labels``.

        Token labels are inferred first: a token in a toxic text is toxic if it has a feature that
        occurs in several toxic texts and rarely elsewhere. Duplicate texts count once, and null
        ids and labels are ignored. Unless both classes are present, no spans are detected and
        every text scores the smoothed positive rate, which is 0.5 when there are no labels.
        """
        with scratch_scope(docs.sparkSession):
            sample, prior = sample_labelled_docs(
                docs, labels, label_col, max_rows, max_bytes
            )
            table = _collect_sample(sample)
        tokens = Tokens.of_sample(table["text"].combine_chunks())
        y = table["label"].to_numpy()
        return cls._train(
            tokens, _tags_from_doc_labels(tokens, y), y, prior, l2, max_steps
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add the columns ``score`` (toxicity probability), ``spans`` and ``predicted``.

        A span is a run of tokens with marginal probability above 0.5. It has a ``start`` and an
        exclusive ``end`` in code points, and its maximum marginal as ``probability``. The score
        increases with those tokens' marginals, summed over the whole text and over its most toxic
        window of ``PASSAGE_TOKENS``. ``predicted`` is 1 if the score is at least ``threshold``.
        All outputs depend only on the text, so duplicate rows get identical results. Null text is
        treated as empty and has no spans. Existing columns with these names are overwritten, and
        empty input gives empty output.
        """
        schema = "score double, spans array<struct<start: int, end: int, probability: double>>"
        scored = with_struct_fields(
            docs, per_text(docs.sparkSession, self._tag, schema)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    @classmethod
    def _train(
        cls,
        tokens: Tokens,
        tags: np.ndarray,
        labels: np.ndarray,
        prior: float,
        l2: float,
        max_steps: int,
    ) -> "ToxicSpanTagger":
        vocabulary = np.setdiff1d(
            tokens.features[tokens.codes[tags]], np.zeros(1, np.uint64)
        )
        baseline = cls(
            vocabulary, CrfWeights(-np.inf, 0.0, np.zeros(0)), logit(prior), np.zeros(3)
        )
        if not tags.any():
            return baseline
        weights = fit_weights(
            *tokens.matches(vocabulary), tokens.joined, tags, l2, max_steps
        )
        tagger = replace(baseline, weights=weights)
        pooled = _pool_marginals(tokens, tagger._marginals(tokens), len(labels))
        intercept, slopes = fit_logistic(
            pooled, labels, class_weights(labels, prior), l2=1e-4
        )
        return replace(tagger, intercept=intercept, slopes=slopes)

    def _marginals(self, tokens: Tokens) -> np.ndarray:
        return self.weights.posterior(
            *tokens.matches(self.known), tokens.joined
        ).marginals

    def _tag(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        marginals = self._marginals(tokens)
        is_toxic = marginals > 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & tokens.joined
        first_tokens = np.flatnonzero(is_toxic & ~continues_span)
        last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        spans = struct_array(
            start=tokens.starts[first_tokens],
            end=tokens.ends[last_tokens],
            probability=np.maximum.reduceat(marginals, first_tokens),
        )
        return struct_array(
            score=sigmoid(
                self.intercept
                + _pool_marginals(tokens, marginals, len(texts)) @ self.slopes
            ),
            spans=list_array(spans, tokens.owners[first_tokens], len(texts)),
        )


def _collect_sample(sample: DataFrame) -> pa.Table:
    table = sample.withColumn("text", sanitized_text()).toArrow()
    return table.sort_by([("draw", "ascending"), ("label", "ascending")])


def _pool_marginals(tokens: Tokens, marginals: np.ndarray, n_texts: int) -> np.ndarray:
    """Pool the marginals of toxic tokens into three log-scaled features per text.

    The features are the total, the maximum sum over a sliding window, and the window length.
    Windowing keeps surrounding clean text from diluting a toxic passage.
    """
    toxic_ids = np.flatnonzero(marginals > 0.5)
    text_ids = tokens.owners[toxic_ids]
    lengths = np.bincount(tokens.owners, minlength=n_texts)
    window_ends = np.minimum(toxic_ids + PASSAGE_TOKENS, np.cumsum(lengths)[text_ids])
    sums = np.concatenate([[0], np.cumsum(marginals[toxic_ids])])
    window_max = np.zeros(n_texts)
    np.maximum.at(
        window_max, text_ids, sums[np.searchsorted(toxic_ids, window_ends)] - sums[:-1]
    )
    total = np.bincount(text_ids, marginals[toxic_ids], n_texts)
    return np.log1p(
        np.column_stack([total, window_max, np.minimum(lengths, PASSAGE_TOKENS)])
    )


def _tags_from_spans(tokens: Tokens, spans: list[list[dict] | None]) -> np.ndarray:
    tags = np.zeros(len(tokens.codes), bool)
    bounds = np.searchsorted(tokens.owners, np.arange(len(spans) + 1))
    for text_spans, start, stop in zip(spans, bounds, bounds[1:]):
        for span in text_spans or ():
            if span and span["start"] is not None and span["end"] is not None:
                low = start + np.searchsorted(
                    tokens.ends[start:stop], span["start"], "right"
                )
                tags[
                    low : start
                    + np.searchsorted(tokens.starts[start:stop], span["end"])
                ] = True
    return tags


def _tags_from_doc_labels(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Tag the tokens in toxic texts that have a cue feature. Each word is counted once per text."""
    if len(set(labels[sorted_distinct(tokens.owners)])) < 2:
        return np.zeros(len(tokens.codes), bool)
    n_words = len(tokens.features)
    text_word_pairs = sorted_distinct(
        tokens.owners.astype(np.int64) * n_words + tokens.codes
    )
    text_ids, codes = np.divmod(text_word_pairs, n_words)
    is_toxic = labels[text_ids] == 1
    weights = _near_duplicate_weights(tokens, len(labels))
    toxic_freq = np.bincount(codes[is_toxic], weights[text_ids[is_toxic]], n_words)
    clean_freq = np.bincount(codes[~is_toxic], weights[text_ids[~is_toxic]], n_words)
    text_ids = text_ids[is_toxic]
    codes = codes[is_toxic]
    has_cue = np.zeros(n_words, bool)
    for feature_column in tokens.features.T:
        hashes, features = np.unique(feature_column, return_inverse=True)
        expected = (
            (np.bincount(features, clean_freq) + 1)
            * toxic_freq.sum()
            / clean_freq.sum()
        )
        min_freq = np.maximum(_CUE_WORDS, _CUE_RATIO * expected)
        eligible = ((hashes != 0) & (np.bincount(features, toxic_freq) >= min_freq))[
            features
        ][codes]
        pairs = sorted_distinct(
            text_ids[eligible] * len(hashes) + features[codes[eligible]]
        )
        cue_texts, cue_ids = np.divmod(pairs, len(hashes))
        has_cue |= (
            np.bincount(cue_ids, weights[cue_texts], len(hashes)) >= _CUE_TEXTS
        )[features]
    return has_cue[tokens.codes] & (labels == 1)[tokens.owners]


def _near_duplicate_weights(tokens: Tokens, n_texts: int) -> np.ndarray:
    """Return a weight per text, roughly 1 / n for each of n near-duplicates.

    Without this, every word of a heavily duplicated toxic text would look toxic. n is the median
    number of texts sharing each hash in the text's bottom-k MinHash sketch of word trigrams.
    """
    sketches = []
    for codes in np.split(
        tokens.codes, np.searchsorted(tokens.owners, np.arange(1, n_texts))
    ):
        words = tokens.features[codes, 0]
        trigrams = splitmix64(splitmix64(words) + np.roll(words, 1)) + np.roll(words, 2)
        sketches.append(sorted_distinct(trigrams)[:_SKETCH_SIZE])
    counts = Counter(np.concatenate(sketches).tolist())
    return np.array(
        [1 / median([counts[h] for h in sketch.tolist()] or [1]) for sketch in sketches]
    )
