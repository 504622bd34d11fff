"""Remove near-duplicate lines using a deletion-neighbourhood join.

Two lines within k edits of each other become equal when at most k characters are deleted from each
(Mor and Fraenkel, 1982). Each line emits the hashes of all its deletion variants, the hashes are
self-joined, and candidate pairs are verified by edit distance. The same approach applies to words
in place of characters. Only built-in functions run on the executors.

Two lossless optimisations keep the cost down. First, exact duplicates are reduced to their earliest
occurrence. Second, k edits leave at least one of a line's k + 1 segments intact, so a line that
shares no segment with another line has no match and is pruned before variants are generated. A
single character edit leaves all but one segment intact, for any number of segments, which prunes
most of the remaining lines.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.expressions import WORD_PATTERN, index_range, let, text_or_empty, words
from barcast.llm.rows import (
    corpus_sort_key,
    digest,
    distinct_rows,
    materialize_with_cleanup,
    repeat_rows,
    row_key,
    unnest_doc,
)
from barcast.operators.joins import attach
from barcast.runtime import materialize, get_task_count

_CHUNK = 128
_NUM_FINE_SEGMENTS = 6


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, max_word_edits: int = 0
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` character edits of an earlier line.

    Edits are insertions, deletions and substitutions of code points. Lines are ordered by
    ``doc_id`` (nulls last, ties broken by row content) and then by line number. An earlier line
    counts as a match even if it is itself removed. Text is split on line feeds, and lines with no
    words are always kept. A line of n characters has about n^k / k! variants, so thresholds
    above 1 are only practical for short lines.

    If ``max_word_edits`` is positive, a line is also removed when it is within that many
    insertions, deletions and substitutions of whole words, ignoring whitespace differences. This
    applies to lines of any length, so any two single-word lines are one edit apart.

    Adds or replaces ``n_lines`` and ``n_removed``. Every row is returned. A null text stays null
    and, like an empty text, has no lines. Among duplicate rows, only one keeps its lines. Long
    lines are compared in full, and empty input gives empty output.
    """
    if max_edits < 0 or max_word_edits < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    lines_to_keep = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_keep(docs, max_edits, max_word_edits)
    )
    (max_rows_per_id,) = docs.groupBy("doc_id").count().agg(F.max("count")).first()
    rows = repeat_rows(
        distinct_rows(docs).join(lines_to_keep, "row_key", "left"),
        "n_rows",
        max_rows_per_id,
    )
    text = F.col("doc.text")

    def filter_lines(lines: Column) -> Column:
        blank_indices = F.filter(
            index_range(F.size(lines)), lambda i: ~lines[i].rlike(WORD_PATTERN)
        )
        kept_indices = F.coalesce(
            F.when(F.col("copy") == 0, F.col("numbers")), F.array()
        )
        remaining = F.transform(
            F.sort_array(F.concat(blank_indices, kept_indices)), lambda i: lines[i]
        )
        return F.struct(
            remaining.alias("lines"), F.size(lines).cast("long").alias("n_lines")
        )

    filtered = rows.select("doc", let(_split_lines(text), filter_lines).alias("new"))
    new_text = F.when(text.isNotNull(), F.concat_ws("\n", "new.lines"))
    return unnest_doc(
        filtered.withColumn("doc", F.col("doc").withField("text", new_text)),
        n_lines="new.n_lines",
        n_removed=F.col("new.n_lines") - F.size("new.lines"),
    )


def _find_lines_to_keep(
    docs: DataFrame, max_edits: int, max_word_edits: int
) -> DataFrame:
    """Return, per ``row_key``, the ``numbers`` of the lines with no earlier near-duplicate."""
    rows = docs.select("doc_id", row_key(), "text")
    line = F.col("line")
    segment_hashes = _segment_hashes(line, max_edits, F.length, F.substring)
    if max_word_edits:
        word_hashes = let(
            words(line),
            lambda tokens: _segment_hashes(tokens, max_word_edits, F.size, _safe_slice),
        )
        segment_hashes = F.concat(segment_hashes, word_hashes)
    unique_lines = materialize(
        rows.select(
            "doc_id",
            "row_key",
            F.posexplode(_split_lines(text_or_empty())).alias("number", "line"),
        )
        .filter(line.rlike(WORD_PATTERN))
        .select(
            digest(line).alias("line_key"),
            corpus_sort_key("number").alias("place"),
            segment_hashes.alias("pieces"),
        )
        .groupBy("line_key")
        .agg(F.min("place").alias("place"), F.first("pieces").alias("pieces"))
        .select(F.monotonically_increasing_id().alias("line_id"), "place", "pieces")
    )
    if max_edits or max_word_edits:
        candidates = _join_line_text(_filter_by_shared_segment(unique_lines), rows)
        searches = (_find_char_duplicates, max_edits), (
            _find_word_duplicates,
            max_word_edits,
        )
        for find_duplicates, threshold in searches:
            if threshold:
                unique_lines = unique_lines.join(
                    materialize(find_duplicates(candidates, threshold)),
                    "line_id",
                    "anti",
                )
    return unique_lines.groupBy("place.row_key").agg(
        F.collect_list("place.number").alias("numbers")
    )


def _segment_hashes(
    line: Column, max_edits: int, size: Callable, slice_fn: Callable
) -> Column:
    """Hash the line's segments and every slice that could match a segment of a shorter line.

    At least one intact segment has no more edits before it than segments before it, and likewise
    after it, which bounds its shift (Li, Deng, Wang and Feng, 2011). ``size`` and ``slice_fn``
    measure and slice the line, which may be a string or an array of words.
    """
    n_segments = max_edits + 1

    def hash_segments(line_length: Column) -> Column:
        hashes = []
        for length_diff in range(n_segments):
            length = line_length - length_diff
            boundaries = [
                (length.cast("long") * n / n_segments).cast("int")
                for n in range(n_segments + 1)
            ]
            for segment, (start, end) in enumerate(pairwise(boundaries)):
                n_after = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - n_after),
                    min(segment, length_diff + n_after) + 1,
                ):
                    content = slice_fn(line, start + shift + 1, end - start)
                    hashes.append(F.xxhash64(length, F.lit(segment), content))
        return F.array_distinct(F.array(*hashes))

    return let(size(line), hash_segments)


def _filter_by_shared_segment(unique_lines: DataFrame) -> DataFrame:
    segments = unique_lines.select("line_id", F.explode("pieces").alias("piece"))
    shared = materialize(
        segments.groupBy("piece").count().filter("count > 1").select("piece")
    )
    return unique_lines.join(
        segments.join(shared, "piece", "semi").select("line_id"), "line_id", "semi"
    )


def _join_line_text(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each candidate's ``line_id``, ``line`` and a ``rank`` that increases in corpus order."""
    line_refs = F.collect_list(F.struct("line_id", "place")).alias("wanted")
    refs_by_row = materialize(candidates.groupBy("place.row_key").agg(line_refs))
    matched_rows = attach(
        rows.drop("doc_id"), refs_by_row.select("row_key"), ["row_key"]
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref.place.number])
        )

    joined = matched_rows.dropDuplicates(["row_key"]).join(refs_by_row, "row_key")
    ordered = joined.select(
        F.inline(let(_split_lines(F.col("text")), extract_lines))
    ).orderBy("place")
    return materialize(
        ordered.drop("place").withColumn("rank", F.monotonically_increasing_id())
    )


def _filter_by_prefix_and_suffix(lines: DataFrame) -> DataFrame:
    """Keep lines that match another line before and after one of ``_NUM_FINE_SEGMENTS`` segments.

    Segment boundaries use the shorter line's length, which is this line's length or one less.
    """
    hashes = []
    for length in F.col("length"), F.col("length") - 1:
        boundaries = [
            (length * n / _NUM_FINE_SEGMENTS).cast("int")
            for n in range(_NUM_FINE_SEGMENTS + 1)
        ]
        for segment, (start, end) in enumerate(pairwise(boundaries)):
            affixes = F.left("line", start), F.right("line", boundaries[-1] - end)
            hashes.append(F.xxhash64(length, F.lit(segment), *affixes))
    with_length = lines.withColumn("length", F.length("line").cast("long"))
    hashed = materialize(
        with_length.select("line_id", F.array(*hashes).alias("pieces"))
    )
    return materialize(lines.join(_filter_by_shared_segment(hashed), "line_id", "semi"))


def _find_char_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    if max_edits == 1:
        lines = _filter_by_prefix_and_suffix(lines)
    variants = _variants(
        lines.repartition(get_task_count(lines.sparkSession), "rank"), max_edits
    )
    # Lines are distinct, so line length and alphabet size bound the size of each window partition.
    key_window = Window.partitionBy("key")
    is_shared = F.min("rank").over(key_window) < F.max("rank").over(key_window)
    shared = variants.withColumn("is_shared", is_shared).filter("is_shared")
    return _find_near_duplicates(lines, shared, max_edits, _within_edit_distance)


def _find_word_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    repartitioned = lines.repartition(get_task_count(lines.sparkSession), "rank")
    variants = materialize(_word_deletion_variants(repartitioned, max_edits))
    # Any number of lines can differ in one word, so avoid a window over these potentially skewed keys.
    shared_keys = materialize(
        variants.groupBy("key").count().filter("count > 1").select("key")
    )

    def within_distance(one: Column, other: Column, threshold: int) -> Column:
        word_arrays = F.array(words(one), words(other))
        return let(
            word_arrays,
            lambda pair: _within_word_edit_distance(pair[0], pair[1], threshold),
        )

    return _find_near_duplicates(
        lines, variants.join(shared_keys, "key", "semi"), max_edits, within_distance
    )


def _find_near_duplicates(
    lines: DataFrame, variants: DataFrame, max_edits: int, within_distance: Callable
) -> DataFrame:
    """Return the ``line_id`` of each line within ``max_edits`` of an earlier line.

    Two lines that share a variant need one edit for each gap in the union of their gaps. Lines with
    the same ``common`` gaps and the same gap count can therefore be represented by the earliest
    one, so each variant joins to a few rows rather than to every line that shares it.
    """
    common_gaps = F.explode(_subsets(F.col("gaps"), max_edits)).alias("common")
    gap_subsets = materialize(
        variants.select("key", common_gaps, "rank", F.size("gaps").alias("n_gaps"))
    )
    grouped = gap_subsets.groupBy(
        "key", "common", F.col("n_gaps").alias("n_earlier_gaps")
    )
    candidate_pairs = (
        gap_subsets.join(grouped.agg(F.min("rank").alias("earlier")), ["key", "common"])
        .filter(
            f"earlier < rank AND n_gaps + n_earlier_gaps - size(common) <= {max_edits}"
        )
        .select("rank", "earlier")
        .distinct()
    )
    earlier_lines = lines.selectExpr("rank AS earlier", "line AS earlier_line")
    line_pairs = candidate_pairs.join(earlier_lines, "earlier").join(lines, "rank")
    is_near_duplicate = within_distance(F.col("line"), F.col("earlier_line"), max_edits)
    return line_pairs.filter(is_near_duplicate).select("line_id").distinct()


def _next_deletion(max_edits: int) -> tuple[Column, Callable[[Column], Column]]:
    """Return the first position available for deletion and a function that appends one to ``gaps``.

    Deletions are applied left to right. A gap is encoded as the deletion's position in the variant
    times ``max_edits``, plus the number of earlier deletions at that position.
    """
    gaps = F.col("gaps")
    last_gap = F.coalesce(F.try_element_at(gaps, F.lit(-1)), F.lit(-1))
    min_position = F.greatest(F.floor(last_gap / max_edits), F.lit(0)).cast("int")

    def append_gap(position: Column) -> Column:
        return F.array_append(gaps, F.greatest(position * max_edits, last_gap + 1))

    return min_position, append_gap


def _word_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``rank``, ``key`` and ``gaps`` for each variant with up to ``max_edits`` words deleted.

    The key is the XOR of the hashes of all (position, word) pairs.
    """
    line, position = F.col("line"), F.col("place")
    min_position, append_gap = _next_deletion(max_edits)

    def variant_key(shift: int) -> Column:
        return _xor_hashes(
            F.transform(line, lambda word, i: F.xxhash64(i - shift, word))
        )

    no_gaps = F.array().cast("array<int>").alias("gaps")
    variants = lines.select("rank", words(line).alias("line"), no_gaps)
    keyed_dfs = []
    for n_deleted in range(max_edits):
        if n_deleted:
            variants = variants.withColumn(
                "place", F.explode(index_range(F.size(line)))
            )
            updates = {
                "line": F.filter(line, lambda _, i: i != position),
                "gaps": append_gap(position),
            }
            variants = variants.filter(position >= min_position).withColumns(updates)
        keyed_dfs.append(variants.select("rank", variant_key(0).alias("key"), "gaps"))
    # For the last deletion, hash all words shifted left by one, then unshift the prefix with a running XOR.
    unshifted = F.xxhash64(position, "word")
    shifted = F.xxhash64(position - 1, "word")
    line_window = Window.partitionBy("rank", "gaps").orderBy("place")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_xor = F.bit_xor(unshifted.bitwiseXOR(shifted)).over(running_window)
    final_variants = (
        variants.withColumn("moved", variant_key(1))
        .select("rank", "gaps", "moved", F.posexplode(line).alias("place", "word"))
        .withColumn("key", F.col("moved").bitwiseXOR(prefix_xor).bitwiseXOR(unshifted))
        .filter(position >= min_position)
        .select("rank", "key", append_gap(position).alias("gaps"))
    )
    return reduce(DataFrame.union, keyed_dfs, final_variants)


def _variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``rank``, ``key`` and ``gaps`` for each variant with up to ``max_edits`` characters deleted."""
    line = F.col("line")
    min_position, append_gap = _next_deletion(max_edits)
    variants = lines.select("rank", "line", F.array().cast("array<int>").alias("gaps"))
    keyed_dfs = []
    for n_deleted in range(max_edits):
        if n_deleted:
            positions = F.filter(
                index_range(F.length(line)), lambda i: i >= min_position
            )
            updates = {
                "line": _delete_char(line, F.col("place")),
                "gaps": append_gap(F.col("place")),
            }
            variants = variants.withColumn("place", F.explode(positions)).withColumns(
                updates
            )
        keyed_dfs.append(
            variants.select(
                "rank", _xor_hashes(_chunk_hashes(line)).alias("key"), "gaps"
            )
        )
    # The last deletion rehashes only one chunk, so the full variant strings are never built.
    window_text = F.col("stretch")
    offset = F.col("offset")
    position = F.col("chunk") * _CHUNK + offset
    key = F.col("rest").bitwiseXOR(
        _chunk_hash(_delete_char(window_text, offset), F.col("chunk"))
    )
    final_variants = (
        variants.select("rank", "gaps", F.inline(_chunk_windows(line)))
        .withColumn(
            "offset",
            F.explode(index_range(F.least(F.length(window_text), F.lit(_CHUNK)))),
        )
        .filter(position >= min_position)
        .select("rank", key.alias("key"), append_gap(position).alias("gaps"))
    )
    return reduce(DataFrame.union, keyed_dfs, final_variants)


def _chunk_windows(line: Column) -> Column:
    """Return each ``chunk`` index with its ``stretch`` and the hash of the other chunks (``rest``).

    ``stretch`` is the chunk's text plus the next character. After a deletion in a chunk, earlier
    chunks are unchanged, and later chunks equal those of the line without its first character.
    """

    def build_windows(chunked: Column) -> Column:
        def build_window(text: Column, chunk: Column) -> Column:
            next_char = F.substring(F.get(chunked.chunks, chunk + 1), 1, 1)
            prefix_hashes = F.slice(chunked.unshifted, 1, chunk)
            suffix_hashes = F.slice(chunked.shifted, chunk + 2, F.size(chunked.shifted))
            return F.struct(
                chunk.alias("chunk"),
                F.concat_ws("", text, next_char).alias("stretch"),
                _xor_hashes(prefix_hashes)
                .bitwiseXOR(_xor_hashes(suffix_hashes))
                .alias("rest"),
            )

        return F.transform(chunked.chunks, build_window)

    chunked = F.struct(
        _split_chunks(line).alias("chunks"),
        _chunk_hashes(line).alias("unshifted"),
        _chunk_hashes(F.substr(line, F.lit(2))).alias("shifted"),
    )
    return let(chunked, build_windows)


def _within_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two strings is at most ``max_edits``.

    Spark's ``levenshtein`` is quadratic even with a threshold, so the common prefix and suffix are
    stripped first.
    """

    def common_affix_length(
        affix_fn: Callable[[Column, Column], Column], limit: Column
    ) -> Column:
        """Binary search for the longest length, up to ``limit``, at which both affixes match."""
        steps = F.filter(
            F.lit([1 << bit for bit in range(30, -1, -1)]), lambda step: step <= limit
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                (n + step <= limit)
                & (affix_fn(one, n + step) == affix_fn(other, n + step)),
                n + step,
            ).otherwise(n),
        )

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (one, other)
        )
        return F.levenshtein(*trimmed, max_edits)

    def compute_distance(min_len: Column) -> Column:
        return let(
            common_affix_length(F.left, min_len),
            lambda prefix_len: let(
                common_affix_length(F.right, min_len - prefix_len),
                lambda suffix_len: trimmed_distance(prefix_len, suffix_len),
            ),
        )

    return let(F.least(F.length(one), F.length(other)), compute_distance) >= 0


def _within_word_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Check whether two arrays are within ``max_edits`` by trying each edit at the first mismatch."""
    if not max_edits:
        return one == other

    def try_edits(first_mismatch: Column) -> Column:
        def suffix(line: Column, n_skipped: int) -> Column:
            return F.slice(line, first_mismatch + n_skipped, F.size(line))

        suffix_pairs = (
            (suffix(one, a), suffix(other, b)) for a, b in ((1, 1), (1, 0), (0, 1))
        )
        return reduce(
            or_,
            (_within_word_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs),
        )

    matches = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    return let(
        F.greatest(F.array_position(matches, False), F.lit(1)).cast("int"), try_edits
    )


def _safe_slice(values: Column, start: Column, length: Column) -> Column:
    """Slice with clamped arguments; plain ``slice`` fails on lines shorter than the edit threshold."""
    return F.slice(values, F.greatest(start, F.lit(1)), F.greatest(length, F.lit(0)))


def _subsets(values: Column, max_size: int) -> Column:
    def select_by_mask(mask: Column) -> Column:
        return F.filter(values, lambda _, i: F.getbit(mask, i) == 1)

    return F.array_distinct(
        F.transform(F.lit(list(range(1 << max_size))), select_by_mask)
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _delete_char(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position + 1, F.lit(1))


def _split_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}"), 0)


def _chunk_hashes(text: Column) -> Column:
    return F.transform(_split_chunks(text), _chunk_hash)


def _chunk_hash(text: Column, chunk: Column) -> Column:
    """Hash a chunk with its index. Keys are the XOR of these hashes, so an empty chunk must give 0."""
    return F.when(text != "", F.xxhash64(chunk, text)).otherwise(0)


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))
