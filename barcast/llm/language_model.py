"""A class-based bigram language model (Brown et al., 1992) for scoring texts by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Each text is tokenized into lower-cased words followed by one end token. Classes are assigned by
exchange clustering. Every word that meets a minimum count is clustered individually by its own
contexts, with no cap on the number of such "single" words. Rarer words are clustered in groups of
similar spelling, which also gives unseen words a class. Single words and spelling groups are the
*units* of the bigram table, which counts every bigram in Spark.

Emission probabilities use each word's own count. A bounded lexicon of frequent words is sent to the
executors; the counts, units and classes of the remaining words stay in DataFrames and are joined.
Both paths give the same result.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from barcast.llm.batch_exchange import cluster_units
from barcast.llm.batches import (
    WordIndex,
    Words,
    chunks,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    per_text,
    struct_array,
    sanitized_text,
)
from barcast.llm.bigram_table import (
    PACK_SCHEMA,
    BIGRAMS_PER_PARTITION,
    encode_bigram_keys,
    pack_by_hash,
    pack_rows,
    decode_bigram_keys,
    sum_packs,
)
from barcast.llm.rows import (
    materialize_with_cleanup,
    small_batches,
    transient_shuffles,
    with_struct_fields,
)
from barcast.llm.word_classes import BOUNDARY
from barcast.runtime import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    ship_package,
)
from barcast.worker import tune_worker

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

# Words and bigrams are deduplicated per chunk before lookup and output, so large chunks are cheaper.
_CHUNK_BYTES = 4 << 20
# Just under two chunks, so that a batch doesn't end in a tiny third one.
_BATCH_BYTES = 15 << 19


@dataclass(frozen=True)
class Lexicon:
    """``END`` followed by the most frequent words; the first ``n_single`` each have their own unit.

    If ``n_single`` exceeds the lexicon size, the overflow single words are stored in a DataFrame.
    """

    words: pa.Array
    counts: np.ndarray
    n_single: int
    n_groups: int

    @property
    def n_units(self) -> int:
        return self.n_single + self.n_groups

    @property
    def has_all_singles(self) -> bool:
        return self.n_single <= len(self.words)

    def singles(self) -> "Lexicon":
        """Return the lexicon restricted to single words, which is all that unit lookup needs."""
        indices = np.arange(min(self.n_single, len(self.words)))
        return replace(
            self, words=self.words.take(indices), counts=self.counts[indices]
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index and unit; missing words get -1 and their spelling group."""
        indices = self._index.places(words)
        is_grouped = (indices < 0) | (indices >= self.n_single)
        units = indices.copy()
        words = words.filter(is_grouped)
        affixes = pc.utf8_slice_codeunits(words, 0, 2), pc.utf8_slice_codeunits(
            words, -1
        )
        shapes = pc.binary_join_element_wise(
            *affixes, pa.scalar("", words.type)
        ).dictionary_encode()
        groups = [
            xxh3_64_intdigest(s.encode()) % self.n_groups
            for s in shapes.dictionary.tolist()
        ]
        units[is_grouped] = (
            self.n_single + np.array(groups, np.int32)[shapes.indices.to_numpy()]
        )
        return indices, units

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex(self.words)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` has columns ``word``, ``count`` and ``word_class``; ``classes`` is indexed by unit.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 48,
        min_count: int = 5,
        spelling_groups: int = 512,
        broadcast_words: int = 1 << 19,
        max_sweeps: int = 8,
    ) -> "ClassModel":
        """Fit the model by counting all tokens and bigrams and clustering the units.

        Each word that occurs at least ``min_count`` times gets its own unit. ``broadcast_words``
        only controls which words are looked up in memory rather than joined.

        A null or empty text counts as one end token, and duplicate rows are each counted. Empty
        input gives a model with an empty vocabulary and uniform class probabilities.
        """
        if n_classes < 2 or spelling_groups < 1:
            raise ValueError("at least two classes and one spelling group are needed")
        ship_package(docs.sparkSession)
        texts = docs.select(sanitized_text())
        is_single = (F.col("count") >= min_count) & (F.col("word") != END)
        with transient_shuffles(docs.sparkSession), small_batches(
            docs.sparkSession, _BATCH_BYTES
        ):
            partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
            vocabulary, metrics = materialize_with_metrics(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
                n_tokens=F.coalesce(F.sum("count"), F.lit(0)),
                n_distinct=F.count("*"),
                n_single=F.count_if(is_single),
            )
            words, counts = _select_top_words(vocabulary, broadcast_words)
            lexicon = Lexicon(words, counts, 1 + metrics["n_single"], spelling_groups)
            singles = lexicon.singles()
            in_lexicon = (
                F.col("count") >= int(counts[-1]) if len(words) > 1 else F.lit(False)
            )
            is_overflow = is_single & ~in_lexicon
            overflow_words = _assign_unit_ids(
                vocabulary.filter(is_overflow), first=len(words)
            )
            n_partitions = 1 + metrics["n_tokens"] // BIGRAMS_PER_PARTITION
            with scratch_scope(docs.sparkSession):
                bigrams = materialize_with_cleanup(
                    docs.sparkSession,
                    lambda: _count_bigrams(
                        texts, singles, overflow_words, n_partitions
                    ),
                )
                classes, class_bigrams = cluster_units(
                    bigrams, lexicon.n_units, n_classes, max_sweeps
                )
            other_words = vocabulary.filter(~is_overflow).withColumn("unit", F.lit(-1))
            vocabulary = materialize(
                _assign_word_classes(
                    other_words.union(overflow_words), singles, classes
                )
            )
            words_per_class = dict(vocabulary.groupBy("word_class").count().collect())
        # Emissions use add-one smoothing, with one extra entry per class for unseen words.
        class_sizes = class_bigrams.sum(axis=0) + [
            words_per_class.get(c, 0) for c in range(n_classes)
        ]
        class_sizes += (np.arange(n_classes) != BOUNDARY) | (class_sizes == 0)
        return cls(
            vocabulary,
            metrics["n_tokens"],
            metrics["n_distinct"],
            lexicon,
            classes,
            np.log10(_smoothed_transitions(class_bigrams)),
            np.log10(class_sizes),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, including rows with a null or duplicate id.

        Returns ``doc_id`` and the following columns; other input columns are dropped.

        - ``n_tokens``: the token count. A null text has only the end token.
        - ``n_known``: the number of tokens seen in training.
        - ``score``: the text's log10 probability.
        - ``perplexity``: the per-token perplexity.
        - ``unigram_score``: the log10 probability under an add-one unigram model, as a baseline.

        Texts are never truncated, and empty input gives empty output.
        """
        scorer = _Scorer(
            self.lexicon, self.classes, self.log_transitions - self.log_class_sizes
        )
        partial_scores = per_text(
            docs.sparkSession, scorer, scorer.RETURNS, _CHUNK_BYTES
        )
        rows = with_struct_fields(docs.select("doc_id", "text"), partial_scores).drop(
            "text"
        )
        with small_batches(docs.sparkSession, _BATCH_BYTES):
            rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
        rare_terms = self._rare_terms(rows, scorer.class_terms)
        joined = (
            rows.drop("rare_words")
            .join(rare_terms, "row", "left")
            .fillna(0, rare_terms.columns)
        )
        numerators = F.col("frequent") + F.col("rare")
        score = numerators + F.col("by_class") + F.col("rare_by_class")
        log_unigram_total = float(np.log10(self.n_tokens + self.n_distinct + 1))
        return joined.select(
            "doc_id",
            "n_tokens",
            F.expr("n_frequent + n_rare AS n_known"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            (numerators - F.col("n_tokens") * log_unigram_total).alias("unigram_score"),
        )

    def _rare_terms(self, rows: DataFrame, class_terms: np.ndarray) -> DataFrame:
        """Sum the score terms of out-of-lexicon words and their bigrams for each ``row``."""
        terms = F.from_json(
            F.lit(json.dumps(class_terms.tolist())), "array<array<double>>"
        )
        word_class = F.coalesce("word_class", "group_class")
        prev_class = F.coalesce(
            "before", F.lag(word_class).over(Window.partitionBy("row").orderBy("pos"))
        )
        by_class = terms[prev_class][word_class] + F.coalesce(
            terms[word_class][F.col("after")], F.lit(0.0)
        )
        return (
            rows.select("row", F.posexplode("rare_words"))
            .select("row", "pos", "col.*")
            .join(self.vocabulary, "word", "left")
            .select("row", "count", by_class.alias("by_class"))
            .groupBy("row")
            .agg(
                F.count("count").alias("n_rare"),
                _fixed_point_sum(F.expr("log10(count + 1)")).alias("rare"),
                _fixed_point_sum(F.col("by_class")).alias("rare_by_class"),
            )
        )


@dataclass(frozen=True)
class _Scorer:
    """Sums the score terms available in memory and lists the rare words that need a join.

    Each rare word carries the classes of its neighbours in ``before`` and ``after``, which are null
    when that neighbour is also rare.
    """

    lexicon: Lexicon
    classes: np.ndarray
    class_terms: np.ndarray

    RETURNS = """n_tokens long, n_frequent long, frequent double, by_class double,
        rare_words array<struct<word: string, group_class: int, before: int, after: int>>"""

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        indices, units = self.lexicon.look_up(tokens.distinct)
        counts = np.where(indices >= 0, self.lexicon.counts[indices], 0)
        classes = self.classes[units].astype(np.int32)[tokens.codes]
        is_rare = (indices < 0)[tokens.codes]
        prev_classes = np.roll(classes, 1)
        follows_rare = np.roll(is_rare, 1)
        by_class = np.where(
            is_rare | follows_rare, 0, self.class_terms[prev_classes, classes]
        )
        rare_words = struct_array(
            word=tokens.distinct.take(tokens.codes[is_rare]),
            group_class=classes[is_rare],
            before=pa.array(prev_classes[is_rare], mask=follows_rare[is_rare]),
            after=pa.array(
                np.roll(classes, -1)[is_rare], mask=np.roll(is_rare, -1)[is_rare]
            ),
        )
        starts = sizes_to_offsets(tokens.per_text)[:-1]
        return struct_array(
            n_tokens=tokens.per_text,
            n_frequent=np.add.reduceat(
                (counts > 0)[tokens.codes], starts, dtype=np.int64
            ),
            frequent=np.add.reduceat(np.log10(counts + 1)[tokens.codes], starts),
            by_class=np.add.reduceat(by_class, starts),
            rare_words=list_array(
                rare_words, sizes_to_segment_ids(tokens.per_text)[is_rare], len(texts)
            ),
        )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append ``END``.

    Rolling the tokens by one position therefore puts an ``END`` before every text.
    """
    tune_worker()
    distinct, codes, words_per_text = Words.of(texts)
    # Arrow's pool would otherwise hold the memory used for splitting, unavailable to NumPy and later tasks.
    pa.default_memory_pool().release_unused()
    codes_with_end = np.insert(codes, np.cumsum(words_per_text), len(distinct))
    return Words(
        pa.concat_arrays([distinct, pa.array([END], distinct.type)]),
        codes_with_end,
        words_per_text + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch["text"], 2 * _CHUNK_BYTES):
            distinct, codes, _ = _tokenize(texts)
            counts = np.bincount(codes, minlength=len(distinct))
            yield pa.record_batch({"word": distinct, "count": counts}).filter(
                counts > 0
            )


def _select_top_words(vocabulary: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return ``END`` and up to ``limit`` words in descending count order, with their counts.

    Words with equal counts are either all included or all excluded.
    """
    # Counts that sum to n have at most sqrt(2 n) distinct values, so the histogram is small.
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("n_words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n_words"].to_numpy()) <= limit
    ]
    is_frequent = (
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    table = vocabulary.filter(is_frequent | (F.col("word") == END)).toArrow()
    is_end = pc.equal(table["word"], END)
    n_ends = pc.sum(table["count"].filter(is_end), min_count=0).as_py()
    table = table.filter(pc.invert(is_end))
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    words = pa.concat_arrays(
        [pa.array([END], table["word"].type), *table["word"].chunks]
    )
    return words, np.concatenate([[n_ends], table["count"].to_numpy()])


def _assign_unit_ids(words: DataFrame, first: int) -> DataFrame:
    """Assign consecutive ``unit`` ids, starting at ``first``, in descending count order."""
    ordered = words.orderBy(F.desc("count"), "word").withColumn(
        "part", F.spark_partition_id()
    )
    indexed = materialize(ordered.withColumn("id", F.monotonically_increasing_id()))
    partition_stats = indexed.groupBy("part").agg(F.count("*"), F.min("id")).collect()
    offsets = {}
    for partition, size, min_id in sorted(partition_stats):
        offsets[partition], first = first - min_id, first + size
    offset_array = F.lit(
        [offsets.get(partition, 0) for partition in range(1 + max(offsets, default=0))]
    )
    unit = F.col("id") + offset_array[F.col("part")]
    return indexed.select("word", "count", unit.cast("int").alias("unit"))


def _count_bigrams(
    texts: DataFrame, lexicon: Lexicon, overflow_words: DataFrame, n_partitions: int
) -> DataFrame:
    """Return packed unit bigram counts; ``overflow_words`` holds the singles not in ``lexicon``."""
    chunk_counts = _count_chunk_bigrams(texts, lexicon, n_partitions)
    pack_columns = "part", "keys", "counts"
    if lexicon.has_all_singles:
        return sum_packs(chunk_counts.select(*pack_columns), n_partitions)
    chunk_counts = materialize(
        chunk_counts.withColumn("chunk", F.monotonically_increasing_id())
    )
    resolved = chunk_counts.filter("part IS NOT NULL").select(*pack_columns)
    return sum_packs(
        resolved.union(
            _resolve_pending_bigrams(
                chunk_counts, overflow_words, lexicon.n_units, n_partitions
            )
        ),
        n_partitions,
    )


def _count_chunk_bigrams(
    texts: DataFrame, lexicon: Lexicon, n_partitions: int
) -> DataFrame:
    """Count bigrams per chunk, emitting packs for those the lexicon resolves and one row for the rest.

    That pending row lists the unresolved ``words`` and their spelling ``groups``, the fallback for
    words that aren't single. Its keys use temporary ids for these words, starting at ``n_units``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (distinct, codes, _), units, is_unresolved in _lookup_units(
            batches, lexicon
        ):
            token_units = np.where(
                is_unresolved, lexicon.n_units + np.cumsum(is_unresolved) - 1, units
            )[codes]
            keys, counts = np.unique(
                encode_bigram_keys(np.roll(token_units, 1), token_units),
                return_counts=True,
            )
            is_pending = np.maximum(*decode_bigram_keys(keys)) >= lexicon.n_units
            packs = pack_by_hash(keys[~is_pending], counts[~is_pending], n_partitions)
            pending = {
                "open_keys": [keys[is_pending].tobytes()],
                "open_counts": [counts[is_pending].tobytes()],
                "groups": [units[is_unresolved].astype(np.int32).tobytes()],
                "words": pa.ListArray.from_arrays(
                    [0, is_unresolved.sum()], distinct.filter(is_unresolved)
                ),
            }
            tables = pa.table(packs), pa.table(pending).slice(0, int(is_pending.any()))
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    pending_schema = (
        "open_keys binary, open_counts binary, groups binary, words array<string>"
    )
    return texts.mapInArrow(count_partition, f"{PACK_SCHEMA}, {pending_schema}")


def _resolve_pending_bigrams(
    chunk_counts: DataFrame, overflow_words: DataFrame, n_units: int, n_partitions: int
) -> DataFrame:
    """Resolve and pack the pending bigrams, joining each word once per chunk, not once per bigram."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts, groups, singles in zip(*batch.columns):
                units = np.frombuffer(groups.as_buffer(), np.int32).copy()
                if singles.is_valid:
                    indices, single_units = singles.values.flatten()
                    units[indices.to_numpy()] = single_units.to_numpy()
                keys, counts = (
                    np.frombuffer(v.as_buffer(), np.int64) for v in (keys, counts)
                )
                unit_pairs = np.stack(decode_bigram_keys(keys))
                is_unresolved = unit_pairs >= n_units
                unit_pairs[is_unresolved] = units[unit_pairs[is_unresolved] - n_units]
                yield pack_by_hash(
                    encode_bigram_keys(*unit_pairs), counts, n_partitions
                )

    singles_by_chunk = (
        chunk_counts.select("chunk", F.posexplode("words").alias("place", "word"))
        .join(overflow_words, "word")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("place", "unit")).alias("singles"))
    )
    return (
        chunk_counts.filter("groups IS NOT NULL")
        .join(singles_by_chunk, "chunk", "left")
        .select("open_keys", "open_counts", "groups", "singles")
        .mapInArrow(resolve_partition, PACK_SCHEMA)
    )


def _lookup_units(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Yield each chunk's tokens, the unit of each distinct word, and a mask of unresolved words."""
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            tokens = _tokenize(chunk)
            indices, units = lexicon.look_up(tokens.distinct)
            yield tokens, units, (indices < 0) & (not lexicon.has_all_singles)


def _assign_word_classes(
    words: DataFrame, lexicon: Lexicon, classes: np.ndarray
) -> DataFrame:
    """Replace ``unit`` with ``word_class``, using the lexicon to look up units that are -1."""

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["unit"].to_numpy()
            word_classes = classes[
                np.where(units < 0, lexicon.look_up(batch["word"])[1], units)
            ]
            yield batch.drop_columns("unit").append_column(
                "word_class", pa.array(word_classes, pa.int32())
            )

    return words.mapInArrow(
        classify_partition, "word string, count long, word_class int"
    )


def _smoothed_transitions(class_bigrams: np.ndarray) -> np.ndarray:
    """Return class transition probabilities, Witten-Bell interpolated with add-one class unigrams."""
    unigram_probs = (class_bigrams.sum(axis=0) + 1) / (
        class_bigrams.sum() + len(class_bigrams)
    )
    n_successors = np.maximum(np.count_nonzero(class_bigrams, axis=1, keepdims=True), 1)
    return (class_bigrams + n_successors * unigram_probs) / (
        class_bigrams.sum(axis=1, keepdims=True) + n_successors
    )


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that the result doesn't depend on row order."""
    return F.sum(F.rint(value * 2**32).cast("long")) / 2**32
