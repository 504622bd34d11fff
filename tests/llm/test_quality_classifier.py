import random

import numpy as np
import pytest

from barcast.llm.logistic import fit_logistic, sigmoid
from barcast.llm.quality_classifier import RuleEnsemble, holds
from barcast.llm.quality_rules import apply_thresholds
from barcast.llm.sampling import sample_labelled_docs, sample_texts
from tests.llm.corpus import (
    WORDS,
    assert_only_adds_columns,
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def generate_labelled_docs(seed: int, count: int) -> list[tuple]:
    """Generate synthetic prose (label 1) and three kinds of low-quality text (label 0)."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        text = generate_text(rng, rng.randint(20, 200))
        kind = rng.randrange(9)
        low_quality_texts = [
            text.replace(" ", " | "),
            " ".join(f"{word} " * 8 for word in rng.choices(WORDS, k=10)),
            " ".join(str(rng.randrange(10**6)) for _ in range(80)),
        ]
        rows.append(
            (doc_id, low_quality_texts[kind], 0) if kind < 3 else (doc_id, text, 1)
        )
    return rows


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_labelled_docs(10, 500)
    noisy_rows = [
        (doc_id, text, label ^ (doc_id % 40 == 0)) for doc_id, text, label in rows
    ]
    edge_cases = [
        (*row, [1, None, 7][n % 3])
        for n, row in enumerate(make_edge_case_rows(long_words=2000))
    ]
    return documents(spark, noisy_rows + edge_cases, "quality int")


@pytest.fixture(scope="module")
def model(training):
    return RuleEnsemble.fit(training, training)


def test_sparse_ensemble_classifies_unseen_texts(spark, model):
    scored = model.score(
        documents(spark, generate_labelled_docs(11, 400), "quality int")
    )
    assert scored.where("predicted = quality").count() >= 385
    assert 0 < len(model.rules) < 60 and " if " in str(model)


def test_compiled_expression_matches_ensemble_scores(spark, model):
    docs = documents(
        spark,
        [row[:2] for row in generate_labelled_docs(12, 50)] + make_edge_case_rows(),
    )
    scored = apply_thresholds(model.score(docs)).toPandas()
    margin = model.intercept + sum(
        w * holds(rule, scored) for rule, w in model.rules.items()
    )
    assert scored.score.to_numpy() == pytest.approx(sigmoid(margin.to_numpy()))
    assert (scored.predicted == (scored.score >= 0.5)).all()
    plan = get_physical_plan(model.score(docs))
    assert "Exchange" not in plan and "Python" not in plan


def test_fit_is_independent_of_partitioning_and_extra_columns(training, model):
    wide_df = with_conflicting_columns(training.repartition(7))
    assert RuleEnsemble.fit(wide_df, wide_df) == model


def test_lasso_converges_to_sparse_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((600, 12)) < 0.4
    labels = rng.random(600) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    intercept, coefficients = fit_logistic(
        features, labels, np.full(600, 1 / 600), l1=0.02
    )
    residuals = sigmoid(intercept + features @ coefficients) - labels
    gradient = features.T @ residuals / 600
    assert np.flatnonzero(coefficients).tolist() == [
        0,
        1,
    ] and residuals.mean() == pytest.approx(0, abs=1e-5)
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-5)
        and abs(gradient[2:]).max() < 0.02
    )


def test_samples_respect_limits_without_truncation_or_duplicates(spark):
    rows = [(n, f"{n:04} " * 20, n % 2) for n in range(600)] + [(1, "flood", 1)] * 300
    docs = documents(spark, [*rows, (700, "long " * 9000, 0)], "label int")
    for max_rows, max_bytes in [(40, 10**4), (1000, 3000)]:
        labelled_sample = sample_labelled_docs(
            docs, docs, "label", max_rows, max_bytes
        )[0]
        for sample in (labelled_sample, sample_texts(docs, max_rows, max_bytes)):
            for _, group in sample.toPandas().groupby("label"):
                assert (
                    15 <= len(group) <= max_rows
                    and group.text.str.len().sum() <= max_bytes
                )
                assert group.text.is_unique and set(group.text) <= {
                    row[1] for row in rows
                }


def test_samples_label_with_many_rows_but_few_distinct_texts(spark):
    docs = documents(spark, [(n, f"text {n % 3}", 0) for n in range(3000)], "label int")
    assert sample_texts(docs, max_rows=5).count() == 3


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([1, 1, 1], 0.875), ([0, None], 0.25)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, marks, score):
    docs = documents(
        spark, [(n, f"text {n}", label) for n, label in enumerate(marks)], "quality int"
    )
    scored = RuleEnsemble.fit(docs, docs).score(
        documents(spark, [(1, "any"), (2, None)])
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score, score])


def test_handles_extra_columns_and_empty_input(spark, model):
    docs = documents(
        spark,
        [row[:2] for row in generate_labelled_docs(13, 20)]
        + make_edge_case_rows(long_words=100),
    )
    assert_only_adds_columns(model.score, docs, "doc_id", "score", "predicted")
    wide_df = with_conflicting_columns(docs)
    filtered = model.keep_good(wide_df)
    assert filtered.dtypes == wide_df.dtypes
    expected = model.score(docs).where("predicted = 1")
    assert to_multiset(filtered, "doc_id", "text") == to_multiset(
        expected, "doc_id", "text"
    )
