import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm.language_id import CentroidIdentifier, Vectors
from tests.llm.corpus import (
    assert_only_adds_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    vocabulary,
    with_conflicting_columns,
)

# Synthetic languages; "cc" is written in two scripts.
LANGUAGE_VOCABULARIES = [
    ("aa", vocabulary("ka lo mi ren tus va ber no shi ul")),
    ("bb", vocabulary("sch ung keit ver ä lo mi ber")),
    ("cc", vocabulary("eau é ment qu oi ka va")),
    ("cc", vocabulary("жи ко ст ва ну")),
]


def generate_labelled_texts(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    sampled_languages = enumerate(rng.choices(LANGUAGE_VOCABULARIES, k=count))
    return [
        (n, generate_text(rng, rng.randint(6, 150), words), lang)
        for n, (lang, words) in sampled_languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (*row, ["aa", None][n % 2])
        for n, row in enumerate(make_edge_case_rows(long_words=2000))
    ]
    return documents(spark, generate_labelled_texts(1, 400) + edge_cases, "lang string")


@pytest.fixture(scope="module")
def model(training):
    return CentroidIdentifier.fit(training)


def test_vectors_are_normalised_within_word_ngram_counts():
    ngram_counts = Counter(
        padded[start : start + length]
        for padded in (" éa ", " éa ", " b ", " abcde ")
        for length in range(1, 5)
        for start in range(len(padded) - length + 1)
    )
    del ngram_counts[" "]
    weights = 1 + np.log(sorted(ngram_counts.values()))
    vectors = Vectors.of(
        pa.array(["", "Éa,  éa 7b-abcde", "?"]), np.ones(1 << 16, np.float32)
    )
    assert set(vectors.owners) == {1}
    assert np.sort(vectors.values) == pytest.approx(
        weights / np.linalg.norm(weights), rel=1e-5
    )


def test_identifies_language_of_unseen_texts(spark, model):
    result = model.identify(
        documents(spark, generate_labelled_texts(2, 300), "lang string")
    )
    assert result.filter("nearest = lang").count() == 300
    assert (
        result.filter("language = lang AND similarity BETWEEN 0 AND 1").count() >= 295
    )
    assert min(Counter(model.languages).values()) > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_unknown_language_is_undetermined_but_reports_nearest(spark, model):
    unknown_text = generate_text(random.Random(3), 80, vocabulary("πα λο γι θε ξυ"))
    row = model.identify(documents(spark, [(1, unknown_text)])).first()
    assert row.language == "und" and row.nearest in {"aa", "bb", "cc"}


def test_identification_uses_full_text(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 30, LANGUAGE_VOCABULARIES[0][1])} {generate_text(rng, 80_000, LANGUAGE_VOCABULARIES[1][1])}"
    assert model.identify(documents(spark, [(1, text)])).first().language == "bb"


def test_idf_does_not_penalise_majority_language(spark):
    rows = [(n, "aaa", "common") for n in range(50)] + [(50, "bbb", "rare")]
    model = CentroidIdentifier.fit(documents(spark, rows, "lang string"))
    common_ngrams, rare_ngrams = (
        Vectors.of(pa.array([text]), model.idf).grams for text in ("aaa", "bbb")
    )
    assert model.idf[common_ngrams] == pytest.approx(model.idf[rare_ngrams])


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    rows = [*make_edge_case_rows(), (1, "\u0301")]
    result = model.identify(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.nearest != "und"
        else:
            assert (row.nearest, row.similarity, row.language) == ("und", 0, "und")


def test_fit_is_independent_of_partitioning_and_extra_columns(training, model):
    refitted = CentroidIdentifier.fit(with_conflicting_columns(training.repartition(7)))
    assert refitted.languages == model.languages and np.array_equal(
        refitted.centroids, model.centroids
    )


@pytest.mark.parametrize(
    "rows, nearest", [([], "und"), ([(1, "a", "aa"), (2, "1", "bb")], "aa")]
)
def test_fit_handles_empty_or_minimal_training_data(spark, rows, nearest):
    model = CentroidIdentifier.fit(documents(spark, rows, "lang string"))
    assert model.identify(documents(spark, [(1, "word")])).first().nearest == nearest


def test_handles_extra_columns_and_empty_input(spark, model):
    docs = documents(spark, make_edge_case_rows(long_words=100))
    assert_only_adds_columns(model.identify, docs, "doc_id", "nearest", "language")
