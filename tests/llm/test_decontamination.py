import random

import pytest
from pyspark.sql import functions as F

from barcast.llm.decontamination import Winnowing, drop_contaminated, mark_contamination
from barcast.operators import joins
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    assert_only_adds_columns,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Build documents and benchmark items of varying length.

    The documents quote the items in full, in part or with different punctuation.
    """
    rng = random.Random(5)
    texts = [generate_text(rng, length) for length in [*range(2, 14), 25, 40, 40, 60]]
    items = [
        *enumerate(texts),
        (30, "la " * 12),
        (31, "Solitary"),
        (32, "naïve 😀😀 é"),
    ]
    items += [
        (33, None),
        (34, "?!"),
        (None, generate_text(rng, 15)),
        (12, texts[13]),
        (100, texts[13]),
    ]
    rows = [
        (-1, "la " * 50),
        (-2, "la " * 9),
        (-3, "a\x00SOLITARY_word"),
        (-4, "NAÏVE 😀😀 é"),
    ]
    for doc_id in range(150):
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randint(0, len(words))])
        quote = rng.choice([" ", ", ", "-\n"]).join(
            words[start : start + rng.randint(5, 30)]
        )
        padding = [generate_text(rng, rng.choice([0, 3, 30])) for _ in range(2)]
        rows.append((doc_id, f" {rng.choice([quote, quote.upper()])} ".join(padding)))
    edge_cases = make_edge_case_rows()
    return [
        *rows,
        *rows[:9],
        *edge_cases,
        (None, f"{edge_cases[7][1]} {texts[-1]}"),
    ], items


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "window, broadcast_bytes", [(10, 1 << 20), (13, 0), (1, 1 << 20)]
)
def test_matches_brute_force(spark, monkeypatch, window, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows, items = corpus()
    marked_df = mark_contamination(
        documents(spark, rows), benchmark(spark, items), window
    )
    assert to_multiset(marked_df, *COLUMNS) == to_multiset(
        find_benchmark_hits(rows, items, window)
    )


def test_spans_cover_consecutive_matched_words(spark):
    docs = documents(spark, [(1, "x a b c d x x b c d"), (2, "a b x c d")])
    marked_df = mark_contamination(
        docs, benchmark(spark, [(7, "A, b, c, d.")]), window=3
    )
    spans = {
        row.doc_id: [tuple(span) for span in row.spans] for row in marked_df.collect()
    }
    assert spans == {1: [(1, 5), (7, 10)], 2: []}


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    docs = documents(spark, [(1, generate_text(random.Random(6), 3000))])
    fingerprints = docs.select(F.split("text", " ").alias("words"))
    fingerprints = fingerprints.select(
        F.inline(Winnowing(10).fingerprints(F.col("words")))
    ).collect()
    assert [
        start for row in fingerprints for start in range(row.first, row.last + 1)
    ] == [*range(2991)]
    assert len(fingerprints) / 2991 == pytest.approx(2 / 7, abs=0.03)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_clean_rows_are_kept_unchanged(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows, items = corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    expected = [
        row
        for row, marked in zip(rows, find_benchmark_hits(rows, items, 10))
        if not marked[-1]
    ]
    assert clean_df.dtypes == docs.dtypes and to_multiset(
        clean_df, "doc_id", "text"
    ) == to_multiset(expected)


@pytest.mark.parametrize("items", [[], [(1, "same line")]])
def test_handles_extra_columns_and_empty_tables(spark, items):
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    docs = documents(spark, make_edge_case_rows(long_words=100))
    assert_only_adds_columns(
        lambda df: mark_contamination(df, benchmark_df), docs, *COLUMNS, "spans"
    )
