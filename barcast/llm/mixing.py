"""Mix sources to target weights, meeting each source's word budget with whole documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.expressions import count_matches, text_or_empty
from barcast.llm.rows import row_key, select_row_copies
from barcast.operators.joins import attach
from barcast.operators.ranking import with_positions
from barcast.runtime import materialize, ship_package

KNAPSACK_WORDS = 1 << 16


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_positions(sources, [], [F.col("source").asc_nulls_last()])
    weight = F.lit([float(w) for w in cycle])[
        (F.col("position") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row for a mix of ``share`` times the corpus word count.

    The word budget is split across sources by ``weights`` (``source``, ``weight``). Each source is
    capped at ``max_copies`` times its size, and the excess is redistributed to the others by
    weight. A source is repeated in full as many times as fit its target, and ``allocate_budget``
    decides how many documents of each length fill the remainder. Those documents are sampled by a
    seeded hash, so the result is deterministic.

    Returns ``doc_id``, ``row_key``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``copies`` for each row. Null is treated as a regular source. Sources without a positive weight
    are excluded from the mix, and duplicate weight entries are summed. Duplicate rows count as
    separate documents. A null or empty text has size 0 and is only included in full passes over
    its source. Documents are never truncated, so a very long one may make its source miss the
    target; ties between equally close totals go to the lower. Other columns are dropped, and empty
    input gives empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    ship_package(docs.sparkSession)
    size = count_matches(text_or_empty()).alias("size")
    doc_sizes = materialize(docs.select("doc_id", row_key(), "source", size))
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n_docs"))
    )
    length_buckets = attach(
        histogram,
        _compute_source_targets(histogram, weights, share, max_copies),
        ["source"],
    )

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        source_size = group["source_size"][0].as_py()
        target = group["target"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        n_extra = allocate_budget(
            group["size"].to_numpy(), group["n_docs"].to_numpy(), remainder, seed
        )
        group = group.append_column("passes", pa.array(np.full(len(group), passes)))
        return group.append_column("n_extra", pa.array(n_extra))

    # A source of n words has at most sqrt(2 n) + 1 distinct lengths, which bounds the group size.
    schema = f"{length_buckets.schema.toDDL()}, passes long, n_extra long"
    quotas = length_buckets.groupBy("source").applyInArrow(compute_quotas, schema)
    # Duplicate rows are interchangeable, so break ties by input partition to avoid skewed tasks.
    with_sort_keys = doc_sizes.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "doc_id"), "origin": F.spark_partition_id()}
    )
    ranked = with_positions(
        with_sort_keys, ["source", "size"], ["draw", "row_key", "origin"]
    )
    copies = F.expr("passes + int(position < n_extra)").alias("copies")
    return attach(ranked, quotas, ["source", "size"]).select(
        "doc_id", "row_key", "source", "size", "source_size", "target", copies
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated as many times as ``plan_mix`` specifies."""
    return select_row_copies(docs, plan_mix(docs, weights, share, max_copies, seed))


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length give a total closest to ``budget``.

    Documents are allocated proportionally until about ``KNAPSACK_WORDS`` words of budget remain,
    which preserves the length distribution. A bounded knapsack over the remaining documents fills
    the rest, so the DP table grows with the longest document but not with the budget.
    """
    selected = np.zeros(len(lengths), np.int64)
    proportional_budget = max(0, budget - KNAPSACK_WORDS)
    total_words = int(lengths @ counts)
    cumulative_words = allocated_words = 0
    # Process the longest documents first so that shorter ones can absorb the rounding error.
    for i in np.argsort(-lengths)[: np.count_nonzero(lengths)]:
        length, count = int(lengths[i]), int(counts[i])
        cumulative_words += length * count
        selected[i] = min(
            count,
            (proportional_budget * cumulative_words // total_words - allocated_words)
            // length,
        )
        allocated_words += length * int(selected[i])
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - allocated_words, seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-length counts whose total is closest to ``budget``; ties go to the lower total."""
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count. A total of twice the
    # budget or more is never closer than selecting nothing.
    bundles = []
    for i in np.flatnonzero(lengths):
        remaining = min(counts[i], 2 * budget // lengths[i])
        size = 1
        while remaining:
            bundles.append((i, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, size = bundles[bundle]
        n_words = size * lengths[i]
        new_totals = n_words + np.flatnonzero(
            reachable[:-n_words] & ~reachable[n_words:]
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle
    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        i, size = bundles[last_bundle[total]]
        selected[i] += size
        total -= size * lengths[i]
    return selected


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return the ``source_size`` and ``target`` word count of each ``source``.

    Uses water-filling: the words per unit of weight increase until the excess from capped sources
    has been redistributed. Each iteration is an aggregation, so this scales to as many sources as
    there are documents.
    """
    sizes = histogram.groupBy("source").agg(F.expr("sum(size * n_docs) AS source_size"))
    source_weights = weights.groupBy("source").agg(
        F.expr("double(sum(weight)) AS weight")
    )
    weighted = attach(
        sizes, source_weights.filter("weight > 0"), ["source"], "left"
    ).fillna({"weight": 0.0})
    sources = materialize(weighted)
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight > cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero(F.col("source_size")),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    return sources.select(
        "source", "source_size", F.least(words_per_weight * weight, cap).alias("target")
    )
