"""Find benchmark passages in training texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its k-grams. Adjacent windows usually
share that hash, so a text has far fewer fingerprints than windows, yet two texts with a common
window always have a common fingerprint. Matching fingerprints are then expanded to full windows
and compared exactly. Only built-in functions run on the executors.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.expressions import (
    count_matches,
    index_range,
    let,
    sliding_reduce,
    split_on_spaces,
    text_or_empty,
)
from barcast.llm.rows import digest, nest_doc, unnest_doc
from barcast.operators.joins import attach
from barcast.runtime import materialize, materialize_with_metrics

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
_SEPARATORS = "".join(
    chr(codepoint) for codepoint in range(128) if not chr(codepoint).isalnum()
)


class Winnowing(NamedTuple):
    """A fingerprinting scheme that detects every shared run of at least ``span`` words."""

    span: int

    @property
    def k(self) -> int:
        """The k-gram length: half the span, but at least three words if the span allows.

        Shorter k-grams produce too many false positives.
        """
        return max((self.span + 1) // 2, min(self.span, 3))

    def least_hashes(self, tokens: Column) -> Column:
        """Return the minimum k-gram hash of each window of ``span`` words."""
        word_hashes = F.transform(tokens, lambda word: F.xxhash64(word))
        kgram_hashes = (
            sliding_reduce(tokens, self.k, F.xxhash64) if self.k > 1 else word_hashes
        )
        return sliding_reduce(kgram_hashes, self.span - self.k + 1, F.least)

    def fingerprints(self, tokens: Column) -> Column:
        """Return each ``fingerprint`` with the ``first`` and ``last`` window that selects it."""

        def build_structs(min_hashes: Column, run_starts: Column) -> Column:
            return F.transform(
                run_starts,
                lambda start, i: F.struct(
                    min_hashes[start].alias("fingerprint"),
                    F.lit(self.span).alias("span"),
                    start.alias("first"),
                    (
                        F.coalesce(F.get(run_starts, i + 1), F.size(min_hashes)) - 1
                    ).alias("last"),
                ),
            )

        def encode_runs(min_hashes: Column) -> Column:
            boundaries = F.transform(
                min_hashes,
                lambda x, i: F.when(~x.eqNullSafe(F.get(min_hashes, i - 1)), i),
            )
            return let(
                F.array_compact(boundaries),
                lambda starts: build_structs(min_hashes, starts),
            )

        return let(self.least_hashes(tokens), encode_runs)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a ``benchmark`` item.

    An item (``item_id``, ``text``) with fewer words must match in full. Matching is ASCII
    case-insensitive, and ASCII punctuation and whitespace act only as word separators. Adds or
    replaces these columns:

    - ``n_words``: the word count; ``n_hit``: the number of words covered by a match;
    - ``spans``: the runs of matched words, as word indexes from ``start`` to ``end`` (exclusive);
    - ``item_ids``: the sorted, distinct ids of the matched items; ``contaminated``: ``n_hit > 0``.

    Null and empty texts have no words, in either input. An item with a null id still matches but
    isn't listed. A row's result depends only on its full text, so duplicate rows get the same
    result, and duplicate items count once. An empty benchmark flags nothing, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    text_key = digest(text_or_empty()).alias("text_key")
    overlaps = _find_overlaps(docs.select(text_key, "text"), benchmark, window)
    rows = nest_doc(
        docs, text_key, count_matches(text_or_empty(), _WORD_PATTERN).alias("n_words")
    )
    return unnest_doc(
        attach(rows, overlaps, ["text_key"], "left"),
        n_words="n_words",
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_contamination`` doesn't flag, unchanged."""
    marked = mark_contamination(nest_doc(docs, F.col("text")), benchmark, window)
    return unnest_doc(marked.filter("NOT contaminated"))


def _find_overlaps(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``text_key``, ``n_hit``, ``spans`` and ``item_ids`` for each contaminated text."""
    # Short items need denser fingerprints. Halving the span limits the number of schemes, and texts
    # are fingerprinted only with the schemes that at least one item uses.
    schemes = [Winnowing(window >> shift) for shift in range(window.bit_length())]
    windows, metrics = materialize_with_metrics(
        _fingerprint_benchmark(benchmark, schemes), spans=F.collect_set("span")
    )
    used_schemes = [
        scheme for scheme in schemes if scheme.span in metrics["spans"]
    ] or schemes[:1]
    fingerprints = let(
        _tokenize(),
        lambda tokens: F.concat(*(s.fingerprints(tokens) for s in used_schemes)),
    )
    benchmark_index = windows.groupBy("span", "fingerprint").agg(
        F.collect_set("length").alias("lengths")
    )
    text_fingerprints = texts.select("text_key", F.inline(fingerprints))
    seeds = attach(text_fingerprints, benchmark_index, ["span", "fingerprint"])
    phrases = windows.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    hits = attach(materialize(_expand_seed_matches(seeds, texts)), phrases, ["phrase"])
    hit_positions = F.sequence("start", F.expr("start + length - 1"))
    hits_by_text = hits.groupBy("text_key").agg(
        _sorted_union(hit_positions).alias("hit"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    spans = _consecutive_ranges(F.col("hit")).alias("spans")
    return hits_by_text.select(
        "text_key", F.size("hit").alias("n_hit"), spans, "item_ids"
    )


def _fingerprint_benchmark(benchmark: DataFrame, schemes: list[Winnowing]) -> DataFrame:
    """Return one row per item window, fingerprinted with the widest scheme that fits the window."""
    window = schemes[0].span

    def fingerprint_window(tokens: Column) -> Column:
        cases = [
            F.when(
                F.size(tokens) >= scheme.span,
                F.struct(
                    F.concat_ws(" ", tokens).alias("phrase"),
                    F.size(tokens).alias("length"),
                    F.lit(scheme.span).alias("span"),
                    scheme.least_hashes(tokens)[0].alias("fingerprint"),
                ),
            )
            for scheme in schemes
        ]
        return F.coalesce(*cases)

    def build_windows(tokens: Column) -> Column:
        count = F.greatest(
            F.size(tokens) - (window - 1), F.least(F.size(tokens), F.lit(1))
        )
        return F.transform(
            index_range(count),
            lambda i: let(_slice_window(tokens, i, window), fingerprint_window),
        )

    return benchmark.select("item_id", F.inline(let(_tokenize(), build_windows)))


def _expand_seed_matches(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Expand matched fingerprints to each candidate ``start``, ``length`` and ``phrase``."""
    positions = materialize(
        seeds.withColumn("length", F.explode("lengths"))
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("places"))
    )
    candidates = attach(
        texts, positions.select("text_key"), ["text_key"]
    ).dropDuplicates(["text_key"])

    def extract_phrases(tokens: Column) -> Column:
        def with_phrase(pos: Column) -> Column:
            window = _slice_window(tokens, pos.start, pos["length"])
            return pos.withField("phrase", F.concat_ws(" ", window))

        in_bounds = F.filter(
            "places", lambda pos: pos.start + pos["length"] <= F.size(tokens)
        )
        return F.transform(in_bounds, with_phrase)

    return candidates.join(positions, "text_key").select(
        "text_key", F.inline(let(_tokenize(), extract_phrases))
    )


def _tokenize() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    return split_on_spaces(
        F.translate(text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements)
    )


def _slice_window(tokens: Column, start: Column, length: int | Column) -> Column:
    """Return up to ``length`` tokens from ``start``.

    Avoids ``slice``, which would copy the entire array when used inside a lambda.
    """
    count = F.least(F.lit(length), F.size(tokens) - start)
    return F.transform(index_range(count), lambda offset: tokens[start + offset])


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_ranges(sorted_values: Column) -> Column:
    """Collapse runs of consecutive integers into ranges with ``start`` and exclusive ``end``."""
    run_starts = F.filter(
        sorted_values, lambda n, i: ~F.get(sorted_values, i - 1).eqNullSafe(n - 1)
    )
    run_ends = F.filter(
        sorted_values, lambda n, i: ~F.get(sorted_values, i + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
