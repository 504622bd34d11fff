"""Pure Python reference implementations of the operators, over (id, text) rows."""

from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

from tests.llm.corpus import tokenize_lowercase, split_words

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_mix_targets(rows: list[tuple], weight_cycle: tuple = (5, 2, 1)) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    sources = sorted(word_counts, key=lambda source: (source is None, source or ""))
    weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sources)
    }
    targets = {}
    while True:
        scale = (sum(word_counts.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * word_counts[source]
            del weights[source]


def compute_jaccard_components(
    rows: list[tuple], n_words: int, threshold: float
) -> tuple[list, list]:
    """Return the expected output rows and each row's connected component."""
    shingle_sets = []
    for _, text in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    components, degrees = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    expected = []
    for (doc_id, _), shingles, degree, component in zip(
        rows, shingle_sets, degrees, components
    ):
        ids = [
            row[0]
            for row, c in zip(rows, components)
            if c == component and row[0] is not None
        ]
        expected.append((doc_id, len(shingles), degree, min(ids, default=None)))
    return expected, components


def _within_edit_distance(left: str | list, right: str | list, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return True
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        _within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def expected_deduplicated_lines(
    rows: list[tuple], max_edits: int, max_word_edits: int = 0
) -> list[tuple]:
    cached_split = cache(split_words)

    def is_near_duplicate(left: str, right: str) -> bool:
        if max_word_edits and _within_edit_distance(
            cached_split(left), cached_split(right), max_word_edits
        ):
            return True
        return _within_edit_distance(left, right, max_edits)

    seen_lines, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            if not split_words(line) or not any(
                is_near_duplicate(line, seen) for seen in seen_lines
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_lines.append(line)
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def find_benchmark_hits(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_lowercase(text, _ALPHANUMERIC)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    expected = []
    for doc_id, text in rows:
        words = tokenize_lowercase(text, _ALPHANUMERIC)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return expected
