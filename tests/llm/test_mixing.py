import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import rows as row_helpers
from barcast.llm.mixing import assign_cyclic_weights, allocate_budget, mix, plan_mix
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    split_words,
    with_conflicting_columns,
)


def corpus() -> list[tuple]:
    rng = random.Random(9)
    counts = {"a": 3, "B": 400, "é": 60, "z": 30, "😀": 90, "ｚ": 8, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(1, 90), source) for n, source in enumerate(sources)]
    rows += [(*row, "B") for row in make_edge_case_rows(long_words=5000)]
    return rows + [(7, "one two three", "flood")] * 2500 + [(8, None, "empty")]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_knapsack_allocation_minimises_budget_error(histogram, fraction):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    budget = int(fraction * (lengths @ counts))
    allocation = allocate_budget(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= allocation) & (allocation <= counts)).all()
    assert abs(lengths @ allocation - budget) == min(
        abs(lengths @ c - budget) for c in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(7, 3000, 3)
    counts = 10**11 // lengths**2 + 1
    budget = int(lengths @ counts) * 3 // 7
    allocation = allocate_budget(lengths, counts, budget)
    assert lengths @ allocation == budget
    assert allocation / counts == pytest.approx(3 / 7, abs=0.01)


def test_every_source_meets_its_target(spark):
    rows = corpus()
    docs = documents(spark, rows, "source string")
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset(expected_sizes)
    for source, target in compute_mix_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        copy_counts = {row.copies for row in source_rows}
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        tolerance = 1.5 if source == "flood" else 0.5
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=tolerance
        )
        assert max(copy_counts) <= 3 and max(copy_counts) - min(copy_counts) <= 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, corpus(), "source string")
    weight_rows = [("B", 1), ("B", 1), (None, 1), ("z", -1)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    plans = [
        plan_mix(df, weights, share=0.2, seed=seed)
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    ]
    assert to_multiset(plans[0]) == to_multiset(plans[1]) != to_multiset(plans[2])
    targets = dict(
        plans[0].filter("copies > 0").select("source", "target").distinct().collect()
    )
    assert targets.keys() == {"B", None} and targets["B"] == pytest.approx(
        2 * targets[None]
    )


def test_mix_replicates_unmodified_rows_according_to_plan(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "COPIES_PER_PORTION", 100)
    docs = with_conflicting_columns(documents(spark, corpus(), "source string"))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed = mix(docs, weights)
    plan = plan_mix(docs, weights).collect()
    assert mixed.dtypes == docs.dtypes
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert to_multiset(mixed, "doc_id", "source") == to_multiset(expected)
    assert to_multiset(mixed).keys() <= to_multiset(docs).keys()
    source_partitions = mixed.selectExpr("source", "spark_partition_id()").distinct()
    assert source_partitions.filter("source = 'flood'").count() > 1


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_input_without_words(spark, rows):
    docs = documents(spark, rows, "source string")
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert to_multiset(plan, "doc_id", "target", "copies") == to_multiset(
        (row[0], 0.0, 0) for row in rows
    )
