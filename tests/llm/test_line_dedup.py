import random

import pytest

from barcast.llm import line_dedup, queries
from barcast.llm.line_dedup import dedup_lines
from barcast.operators import joins
from tests.llm.brute_force import expected_deduplicated_lines
from tests.llm.corpus import (
    assert_only_adds_columns,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    """Return the line with up to `n_edits` random character edits."""
    for _ in range(n_edits):
        position = rng.choice([0, len(line), rng.randint(0, len(line))])
        replacement = rng.choice(["", "a", "é", "😀", " "])
        line = line[:position] + replacement + line[position + rng.randint(0, 1) :]
    return line


def corpus(lengths: list[int]) -> list[tuple]:
    rng = random.Random(3)
    base_lines = ["".join(rng.choices("abé 😀", k=length)) for length in lengths * 4]
    lines = [
        add_typos(rng, base, rng.randint(0, 3)) for base in base_lines for _ in range(8)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    return rng.sample(list(enumerate(texts)), len(texts))


@pytest.mark.parametrize("max_edits", [0, 1])
def test_character_edits_match_brute_force(spark, max_edits):
    rows = corpus([1, 2, 5, 30, 127, 128, 129, 256, 400]) + make_edge_case_rows()
    result = dedup_lines(documents(spark, rows), max_edits)
    assert to_multiset(result) == to_multiset(
        expected_deduplicated_lines(rows, max_edits)
    )


def test_skips_character_variants_for_lines_sharing_only_one_half(spark, monkeypatch):
    expanded_lines = []
    original_variants = line_dedup._variants

    def variants_spy(lines, max_edits):
        expanded_lines.extend(row.line for row in lines.collect())
        return original_variants(lines, max_edits)

    monkeypatch.setattr(line_dedup, "_variants", variants_spy)
    lines = ["x" * 40 + suffix for suffix in ("a" * 20, "a" * 19, "b" * 20, "c" * 20)]
    result = dedup_lines(documents(spark, list(enumerate(lines))))
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 1,
        2: 0,
        3: 0,
    }
    assert sorted(expanded_lines) == sorted(lines[:2])


def test_detects_two_edits_across_chunks_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CHUNK", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = corpus([1, 2, 3, 4, 8, 9, 17])
    assert to_multiset(dedup_lines(documents(spark, rows), 2)) == to_multiset(
        expected_deduplicated_lines(rows, 2)
    )


@pytest.mark.parametrize("bounds", [(1, 1), (0, 2)])
def test_word_edits_match_brute_force(spark, bounds):
    rng, lines = random.Random(5), []
    for length in [1, 2, 3, 4, 5, 8, 9, 40] * 3:
        base = rng.choices(["ka", "lomi", "éé😀", "rentus"], k=length)
        for _ in range(8):
            words = list(base)
            # Randomly insert, delete or replace words.
            for _ in range(rng.randint(0, 3)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 1)] = generate_text(
                    rng, rng.randint(0, 1)
                ).split()
            lines.append(rng.choice([" ", " ", "\t "]).join(words))
    rng.shuffle(lines)
    rows = [
        (n, "\n".join(lines[n : n + 4])) for n in range(0, len(lines), 4)
    ] + make_edge_case_rows(9000, 50)
    result = dedup_lines(documents(spark, rows), *bounds)
    assert to_multiset(result) == to_multiset(
        expected_deduplicated_lines(rows, *bounds)
    )


def test_query_removes_lines_within_one_word_edit_of_earlier_line(spark, tmp_path):
    long_text = generate_text(random.Random(4), 10_000)
    lines = [
        "rain and wind came",
        "rain he wind came",
        "rain and came",
        "and rain came wind",
    ]
    lines += [
        f"{long_text} {long_text}",
        f"{long_text} between {long_text}",
        f"before {long_text} {long_text} after",
    ]
    documents(spark, enumerate(lines)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.line_dedup(spark, str(tmp_path))
    assert to_multiset(result, "doc_id", "n_removed") == to_multiset(
        enumerate([0, 1, 1, 0, 0, 1, 0])
    )


def test_verifies_candidates_and_matches_against_removed_lines(spark):
    rows = [(1, "abcdef\nfirst"), (2, "bacdef\nfirsts"), (3, "\nfirsts!\n")]
    expected = [(1, "abcdef\nfirst"), (2, "bacdef"), (3, "\n")]
    assert to_multiset(
        dedup_lines(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(expected)


def test_detects_single_edit_in_very_long_line(spark):
    line = generate_text(random.Random(4), 30_000)
    edited_line = line[:150_000] + "#" + line[150_000:]
    rows = [(1, line), (2, edited_line), (3, f"#{line}#")]
    result = dedup_lines(documents(spark, rows))
    assert to_multiset(result, "doc_id", "n_removed") == to_multiset(
        [(1, 0), (2, 1), (3, 0)]
    )


def test_handles_duplicate_variants_from_long_character_runs(spark):
    rows = [
        (1, "=" * 100_000),
        (2, "=" * 100_001),
        (3, "=" * 100_003),
        (4, "=" * 99_999 + "!"),
    ]
    result = dedup_lines(documents(spark, rows))
    assert to_multiset(result, "doc_id", "n_removed") == to_multiset(
        [(1, 0), (2, 1), (3, 0), (4, 1)]
    )


def test_handles_extra_columns_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows(long_words=100))
    assert_only_adds_columns(
        dedup_lines, docs, "doc_id", "text", "n_lines", "n_removed"
    )
