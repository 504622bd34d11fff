import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import batch_exchange, bigram_table
from barcast.llm.language_model import END, ClassModel, Lexicon
from barcast.llm.word_classes import BOUNDARY, count_class_bigrams, exchange_clustering
from barcast.runtime import ship_package
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    vocabulary,
    with_conflicting_columns,
)

PARTS_OF_SPEECH = [
    sorted(set(vocabulary(syllables, 12))) for syllables in ("ta te", "mo mu", "ri ra")
]


def generate_sentences(seed: int, count: int) -> list[tuple]:
    """Generate texts that cycle through three parts of speech in a fixed order."""
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choice(part) for part in PARTS_OF_SPEECH * 8))
        for n in range(count)
    ]


def get_token_classes(model: ClassModel, tokens: list[str]) -> list[int]:
    class_by_word = dict(model.vocabulary.select("word", "word_class").collect())
    spelling_classes = model.classes[
        model.lexicon.look_up(pa.array(tokens))[1]
    ].tolist()
    return [
        class_by_word.get(token, fallback)
        for token, fallback in zip(tokens, spelling_classes)
    ]


def compute_log_likelihood(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> float:
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    count_tables = class_bigrams, class_bigrams.sum(0), class_bigrams.sum(1)
    joint, right_marginal, left_marginal = (
        np.sum(counts * np.log(np.maximum(counts, 1))) for counts in count_tables
    )
    return joint - right_marginal - left_marginal


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(1).poisson(
        np.random.default_rng(2).gamma(0.4, 9, (25, 25))
    )
    classes = exchange_clustering(bigrams.astype(float), 5, max_sweeps=50)
    final_likelihood = compute_log_likelihood(bigrams, classes, 5)
    assert final_likelihood > compute_log_likelihood(
        bigrams, exchange_clustering(bigrams, 5, max_sweeps=0), 5
    )
    assert np.flatnonzero(classes == BOUNDARY).tolist() == [BOUNDARY]
    for unit in range(1, 25):
        for target in range(1, 5):
            reassigned = np.where(np.arange(25) == unit, target, classes)
            assert (
                compute_log_likelihood(bigrams, reassigned, 5)
                <= final_likelihood + 1e-5
            )


def test_batch_exchange_converges_to_local_optimum(spark, monkeypatch):
    monkeypatch.setattr(batch_exchange, "_SEED_UNITS", 2)
    bigrams = np.random.default_rng(1).poisson(
        np.random.default_rng(2).gamma(0.4, 9, (25, 25))
    )
    rows = [(*cell, int(count)) for cell, count in np.ndenumerate(bigrams) if count]
    bigrams_df = spark.createDataFrame(rows, "left int, right int, count long")
    classes, class_bigrams = batch_exchange.cluster_units(
        bigrams_df, 25, 5, max_sweeps=50
    )
    assert np.array_equal(class_bigrams, count_class_bigrams(bigrams, classes, 5))
    assert np.flatnonzero(classes == BOUNDARY).tolist() == [BOUNDARY]
    for unit in range(1, 25):
        for target in range(1, 5):
            reassigned = np.where(np.arange(25) == unit, target, classes)
            assert (
                compute_log_likelihood(bigrams, reassigned, 5)
                <= compute_log_likelihood(bigrams, classes, 5) + 1e-5
            )


def test_packed_bigram_aggregation_is_exact_with_bounded_pack_count(spark):
    bigrams_df = spark.range(60_000, numPartitions=4).selectExpr(
        "int(id % 101) AS left",
        "int(2147483647 - id % 199) AS right",
        "id * id AS count",
    )
    ship_package(spark)
    packs = bigram_table.pack_rows(bigrams_df, n_parts=3)
    assert packs.count() == 4 * 3
    aggregated = bigram_table.sum_packs(packs, 3).toArrow()
    ((keys, counts),) = bigram_table.iter_bigram_chunks(aggregated.to_batches())
    expected = bigrams_df.groupBy("left", "right").sum("count").collect()
    assert sorted(zip(*bigram_table.decode_bigram_keys(keys), counts)) == sorted(
        map(tuple, expected)
    )


def test_packing_frequent_units_bounds_block_size_and_peak_memory():
    run_ids, neighbours = np.divmod(
        np.random.default_rng(0).permutation(2_000_000), 5000
    )
    keys = bigram_table.encode_bigram_keys(2 + run_ids, neighbours)
    counts = 1 + neighbours % 300
    packs = bigram_table.pack_bigrams(keys, counts, np.arange(len(keys)) // 30_000)
    tracemalloc.start()
    batches = list(batch_exchange._pack_blocks([packs]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rows = pa.Table.from_batches(batches).drop_columns("batch").to_pylist()
    blocks = [batch_exchange._Block.read(**row) for row in rows]
    merged = batch_exchange._Block(*map(np.concatenate, zip(*blocks)))
    assert (
        merged.units.tolist() == list(range(1, 201))
        and merged.sizes.tolist() == [5000] * 400
    )
    assert np.array_equal(merged.others, neighbours[np.argsort(run_ids, kind="stable")])
    assert np.array_equal(merged.counts, 1 + merged.others % 300)
    assert max(len(block.others) for block in blocks) <= 300_000
    assert peak_bytes < 1.5 * packs.nbytes


def test_lexicon_distinguishes_words_with_same_prefix_and_suffix():
    similar_words = [f"beginning{n}and-the-end" for n in range(4)]
    known_words = [END, "a", "a\0", *similar_words[:3], "école"]
    lexicon = Lexicon(
        pa.array(known_words), np.ones(len(known_words), int), len(known_words), 8
    )
    lookup_words = [*known_words[::-1], *similar_words, "\0", "a\0\0", "ecole"]
    indices, _ = lexicon.look_up(pa.array(["skipped", *lookup_words])[1:])
    assert indices.tolist() == [
        known_words.index(word) if word in known_words else -1 for word in lookup_words
    ]


def test_joined_and_broadcast_vocabularies_produce_same_model(spark):
    docs = documents(
        spark, generate_sentences(3, 40) + make_edge_case_rows()
    ).repartition(3)
    join_model, broadcast_model = (
        ClassModel.fit(docs, 6, broadcast_words=n, max_sweeps=1) for n in (9, 10_000)
    )
    assert (
        not join_model.lexicon.has_all_singles
        and broadcast_model.lexicon.has_all_singles
    )
    assert np.array_equal(join_model.classes, broadcast_model.classes)
    assert np.array_equal(join_model.log_transitions, broadcast_model.log_transitions)


def test_fit_scans_input_twice_and_restores_spark_conf(spark):
    rows_read = spark.sparkContext.accumulator(0)
    original_conf = spark.conf.getAll

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, generate_sentences(1, 50))
    ClassModel.fit(
        docs.mapInArrow(count_rows, docs.schema), 4, broadcast_words=5, max_sweeps=1
    )
    assert rows_read.value == 2 * 50
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    assert spark.conf.get(conf_key, None) == original_conf.get(conf_key)


@pytest.mark.parametrize("broadcast_words", [1100, 10_000])
def test_clusters_many_similarly_spelled_words_by_context(spark, broadcast_words):
    nouns, verbs = ([f"ka{n}o" for n in range(start, 3000, 2)] for start in (0, 1))
    texts = [f"the {noun}" for noun in nouns] + [f"{verb} it now" for verb in verbs]
    docs = documents(spark, enumerate(texts * 5))
    model = ClassModel.fit(docs, n_classes=7, broadcast_words=broadcast_words)
    noun_classes = set(get_token_classes(model, nouns))
    verb_classes = set(get_token_classes(model, verbs))
    assert not noun_classes & verb_classes


def test_learns_parts_of_speech_and_word_order(spark):
    model = ClassModel.fit(documents(spark, generate_sentences(1, 200)), n_classes=4)
    assert sorted(
        tuple(set(get_token_classes(model, part))) for part in PARTS_OF_SPEECH
    ) == [(1,), (2,), (3,)]
    unseen_rows = generate_sentences(2, 20)
    reversed_rows = [(-1, " ".join(text.split()[::-1])) for _, text in unseen_rows]
    for row in model.score(documents(spark, unseen_rows + reversed_rows)).collect():
        assert (row.score > row.unigram_score + 5) == (row.doc_id >= 0)


@pytest.mark.parametrize("broadcast_words", [20, 10_000])
def test_scores_match_brute_force_with_joined_or_broadcast_counts(
    spark, broadcast_words
):
    train_rows = generate_sentences(3, 40) + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, train_rows))
    model = ClassModel.fit(
        docs, 6, 20, spelling_groups=16, broadcast_words=broadcast_words
    )
    train_tokens = [
        token for _, text in train_rows for token in [*tokenize_lowercase(text), END]
    ]
    token_counts = Counter(train_tokens)
    classes = get_token_classes(model, train_tokens)
    class_counts = Counter(classes)
    class_vocab_sizes = Counter(get_token_classes(model, list(token_counts)))
    class_bigrams = Counter(zip([BOUNDARY, *classes], classes))
    successor_counts = Counter(left for left, _ in class_bigrams)

    def compute_expected_scores(text: str | None) -> tuple:
        tokens = [*tokenize_lowercase(text), END]
        token_classes = get_token_classes(model, tokens)
        score = 0.0
        unigram_score = 0.0
        for token, prev, curr in zip(tokens, [BOUNDARY, *token_classes], token_classes):
            smoothing = max(successor_counts[prev], 1)
            prior = (class_counts[curr] + 1) / (len(train_tokens) + 6)
            transition = (class_bigrams[prev, curr] + smoothing * prior) / (
                class_counts[prev] + smoothing
            )
            emission = (token_counts[token] + 1) / (
                class_counts[curr] + class_vocab_sizes[curr] + (curr != BOUNDARY)
            )
            score += math.log10(transition * emission)
            unigram_score += math.log10(
                (token_counts[token] + 1) / (len(train_tokens) + len(token_counts) + 1)
            )
        n_known = sum(token in token_counts for token in tokens)
        return len(tokens), n_known, score, 10 ** (-score / len(tokens)), unigram_score

    rows = [*train_rows, (500, "Never SEEN words, and the OF école")]
    scored = model.score(with_conflicting_columns(documents(spark, rows))).collect()
    assert (model.n_tokens, model.n_distinct) == (len(train_tokens), len(token_counts))
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    expected = sorted(
        (doc_id or -1, *compute_expected_scores(text)) for doc_id, text in rows
    )
    actual = sorted((row.doc_id or -1, *row[1:]) for row in scored)
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-8)
    assert (10**model.log_transitions).sum(axis=1) == pytest.approx(1)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = ClassModel.fit(empty_df, n_classes=10)
    assert model.score(empty_df).count() == 0
    scored = model.score(documents(spark, [(1, "two words")])).first()
    assert tuple(scored) == pytest.approx((1, 3, 0, -3.0, 10.0, 0.0))
