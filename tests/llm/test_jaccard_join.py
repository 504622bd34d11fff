import random

import pytest
from pyspark.sql import functions as F

from barcast.llm import jaccard_join
from barcast.llm.components import connected_components
from barcast.llm.jaccard_join import drop_near_duplicates, cluster_by_similarity
from barcast.operators import joins
from tests.llm.brute_force import compute_jaccard_components
from tests.llm.corpus import (
    WORDS,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id", "n_shingles", "n_links", "component_id"


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def corpus() -> list[tuple]:
    """Build rows with borderline clusters, edit chains, a large near-duplicate cluster and a shared passage."""
    rng = random.Random(1)
    passage = generate_text(rng, 40)
    cluster_base = generate_text(rng, 120)
    texts = []
    for _ in range(25):
        base = generate_text(rng, rng.choice([2, 4, 9, 30, 90, 300]))
        texts += [
            base,
            base.upper(),
            *(apply_word_edits(rng, base, rng.randint(0, 5)) for _ in range(4)),
        ]
    for _ in range(2):
        texts.append(generate_text(rng, 100))
        for _ in range(20):
            texts.append(apply_word_edits(rng, texts[-1], 1))
    texts += [apply_word_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 12))}" for _ in range(40)]
    rng.shuffle(texts)
    edge_cases = make_edge_case_rows(long_words=20_000)
    return [
        *enumerate(texts),
        *edge_cases,
        (-5, apply_word_edits(rng, edge_cases[7][1], 200)),
    ]


@pytest.mark.parametrize("n_words, threshold", [(4, 0.85), (1, 0.5)])
def test_components_and_link_counts_match_brute_force(spark, n_words, threshold):
    rows = corpus()
    result = cluster_by_similarity(documents(spark, rows), n_words, threshold)
    assert to_multiset(result, *COLUMNS) == to_multiset(
        compute_jaccard_components(rows, n_words, threshold)[0]
    )


def test_splits_oversized_blocks_without_dropping_or_duplicating_links(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = corpus()
    result = cluster_by_similarity(documents(spark, rows))
    assert to_multiset(result, *COLUMNS) == to_multiset(
        compute_jaccard_components(rows, 5, 0.8)[0]
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of shingle sets that each verification batch sends to its tasks."""
    counts = []

    def verify_spy(pairs, *args, verify=jaccard_join._verify):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_shared_boilerplate_alone_does_not_produce_candidates(
    spark, monkeypatch, shipped
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 30)
    rng = random.Random(9)
    boilerplate = generate_text(rng, 80)
    pages = [f"{boilerplate} {generate_text(rng, 50)}" for _ in range(400)]
    rows = [(doc_id, f"{pages[doc_id // 2]} {doc_id}") for doc_id in range(800)]
    result = cluster_by_similarity(documents(spark, rows))
    assert to_multiset(result, "doc_id", "component_id") == to_multiset(
        (n, n - n % 2) for n in range(800)
    )
    assert sum(shipped) <= 2 * len(rows)


def test_large_cluster_scales_linearly_without_link_counts(spark, monkeypatch, shipped):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rows = corpus()
    page = generate_text(random.Random(8), 60)
    near_duplicates = [(doc_id, f"{page} {doc_id}") for doc_id in range(20_000, 21_200)]
    result = cluster_by_similarity(
        documents(spark, rows + near_duplicates), count_links=False
    )
    expected = [
        (*row[:2], row[3]) for row in compute_jaccard_components(rows, 5, 0.8)[0]
    ]
    expected += [(doc_id, 57, 20_000) for doc_id, _ in near_duplicates]
    assert to_multiset(result, "doc_id", "n_shingles", "component_id") == to_multiset(
        expected
    )
    assert sum(shipped) < 5 * len(expected)


def test_deduplicates_texts_exceeding_block_token_limit(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 100)
    rng = random.Random(5)
    text = generate_text(rng, 30_000)
    rows = list(
        enumerate(
            [text, apply_word_edits(rng, text, 100), apply_word_edits(rng, text, 3000)]
        )
    )
    assert to_multiset(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == to_multiset([(0,), (2,)])


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(60)]
    texts = words[:20], words[:17], words[30:50], words[30:46]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = cluster_by_similarity(docs, n_words=1, threshold=0.85)
    assert to_multiset(result, "doc_id", "component_id") == to_multiset(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_prefix_extends_only_over_rare_tokens(spark):
    sets = spark.createDataFrame(
        [([1] * 40,), ([1] * 6 + [5000] * 34,), ([1] * 8 + [5000] * 32,)],
        "n_others array<long>",
    )
    match_count = jaccard_join._choose_match_count(sets.n_others, F.lit(5))
    assert [row[0] for row in sets.select(match_count).collect()] == [6, 1, 3]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    expected, groups = compute_jaccard_components(rows, 5, 0.8)
    canonical_ids = {group: row[3] for row, group in zip(expected, groups)}
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id") == to_multiset(
        (doc_id,) for doc_id in canonical_ids.values()
    )
    assert not to_multiset(deduplicated, "doc_id", "text") - to_multiset(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "a b"), (2, "c d")]])
def test_handles_input_without_similar_pairs(spark, rows):
    result = cluster_by_similarity(documents(spark, rows))
    assert to_multiset(result, *COLUMNS) == to_multiset(
        compute_jaccard_components(rows, 5, 0.8)[0]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 500]
    ]
    assert to_multiset(result) == to_multiset(expected)
