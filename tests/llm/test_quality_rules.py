import random

import pytest

from barcast.llm.quality_rules import Threshold, apply_thresholds
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import (
    assert_only_adds_columns,
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    vocabulary,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_counts_match_brute_force(spark):
    rng = random.Random(7)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    texts += [
        generate_text(rng, rng.randint(0, 30), ["a", "b", "ab"]) for _ in range(100)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = [(doc_id, *compute_text_counts(text)) for doc_id, text in rows]
    assert to_multiset(
        apply_thresholds(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
    ) == to_multiset(expected)


def test_each_low_quality_text_fails_corresponding_rule(spark):
    rng = random.Random(8)
    lines = [generate_text(rng, 15) for _ in range(10)]
    # Synthetic low-quality texts, keyed by the metric whose threshold they violate.
    low_quality_texts = {
        "n_words": generate_text(rng, 49),
        "mean_word_length": " ".join(
            word * 3 + " of" for word in vocabulary("kalomi rentus", 60)
        ),
        "symbol_ratio": generate_text(rng, 100).replace(" ", " # ", 20),
        "letter_ratio": generate_text(rng, 100).replace(" ", " 20481024 "),
        "stop_word_ratio": generate_text(rng, 100, vocabulary("ka lo mi ren tus")),
        "repeat_ratio": " ".join(lines[:2] * 4),
        "dup_line_ratio": "\n".join(lines + ["the end"] * 14),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    result = apply_thresholds(
        documents(spark, enumerate([*low_quality_texts.values(), "\n".join(lines)]))
    )
    *low_quality_rows, clean_row = result.orderBy("doc_id").collect()
    assert clean_row.kept and clean_row.failed == []
    for metric, row in zip(low_quality_texts, low_quality_rows):
        assert metric in row.failed and not row.kept


def test_bounds_are_inclusive_and_thresholds_are_validated(spark):
    docs = documents(spark, [(n, "a " * n) for n in range(5)])
    result = apply_thresholds(docs, [Threshold("n_words", at_least=2, at_most=3)])
    assert to_multiset(result.filter("kept"), "doc_id") == to_multiset([(2,), (3,)])
    assert apply_thresholds(docs, []).filter("kept").count() == 5
    with pytest.raises(ValueError, match="unknown measures"):
        apply_thresholds(docs, [Threshold("charm", at_least=1)])


def test_plan_has_no_shuffle_udf_or_explode(spark):
    plan = get_physical_plan(apply_thresholds(documents(spark, [(1, "a")])))
    assert "Exchange" not in plan and "Python" not in plan and "Generate" not in plan


def test_handles_extra_columns_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows(long_words=100))
    assert_only_adds_columns(
        apply_thresholds, docs, "doc_id", *COUNT_COLUMNS, "kept", "failed"
    )
