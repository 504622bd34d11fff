"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered by ascending frequency. At threshold t, a set of size n must share ceil(t n)
shingles with a similar set, which leaves a slack of n - ceil(t n) unmatched shingles. The prefixes
of length n - ceil(t n) + m of two similar sets therefore overlap in at least m shingles. A longer
prefix needs more index entries but yields fewer false positives, so each set uses the m with the
lowest estimated cost.

1. Identical sets are deduplicated, and sets with more corpus-unique shingles than their slack are
   pruned. Probing a fixed fraction of the hash space is enough to prune most of a corpus.
2. The shingles of the remaining sets are sorted by exact frequency, and prefix lengths are chosen.
3. Similar sets are grouped into blocks of bounded size, most of which are tiny. Prefixes are joined
   at block level, so a large cluster of near-duplicates never explodes into one row per pair.
4. For each pair of blocks, a task counts prefix matches and verifies the candidates. It emits the
   link count per set and a spanning forest, from which the connected components are computed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from barcast.llm.batches import list_array, sizes_to_segment_ids, per_text, struct_array
from barcast.llm.components import connected_components
from barcast.llm.expressions import index_range
from barcast.llm.rows import (
    corpus_sort_key,
    materialize_with_cleanup,
    row_key,
    select_row_copies,
    with_struct_fields,
)
from barcast.llm.shingles import find_similar_pairs, find_component_roots, shingle_sets
from barcast.operators.joins import attach
from barcast.runtime import materialize, get_task_count

MAX_MATCHES = 8
BLOCK_SETS = 512
BLOCK_TOKENS = 1 << 18

# The fraction of the hash space probed in step 1, as a multiple of the slack (1 - threshold).
_PROBE_MARGIN = Fraction(3, 2)
_TREE_FAN_OUT = 16


def cluster_by_similarity(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Cluster texts whose ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace with ASCII letters lowercased, and a text shorter than
    ``n_words`` is a single shingle. Shingles are compared as 64-bit hashes, and similar rows are
    linked. Returns one row for each row of ``docs``:

    - ``doc_id``, ``row_key``, ``n_shingles``, and ``n_links``: the number of other rows it links to;
    - ``component_id``: the minimum ``doc_id`` in its component, null only if all of them are null;
    - ``is_first``: true for exactly one row of each component, the first in corpus order.

    Duplicate rows are linked like any other identical texts. A text that is null or has no words
    has no links. Long texts are not truncated. Other columns are dropped, and empty input produces
    empty output.

    Counting the links in a large cluster of near-duplicates requires comparing all of its blocks.
    With ``count_links=False`` the clusters are the same, but ``n_links`` is omitted and sets already
    known to be connected aren't compared.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if n_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "n_words must be at least 1, and threshold above 0 and at most 1"
        )

    def build_clusters() -> DataFrame:
        rows = _compute_signatures(docs, n_words, min_similarity)
        sets = materialize(_deduplicate_sets(rows, min_similarity))
        prefixed = _with_prefixes(
            _tokenize_candidates(docs, sets, n_words), min_similarity
        )
        clusters = _join_results_to_rows(
            rows, sets, materialize(_find_links(prefixed, min_similarity, count_links))
        )
        return clusters if count_links else clusters.drop("n_links")

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the first row of each cluster found by ``cluster_by_similarity``, unchanged."""
    clusters = cluster_by_similarity(docs, n_words, threshold, count_links=False)
    return select_row_copies(
        docs, clusters.selectExpr("row_key", "int(is_first) AS copies")
    )


def _compute_signatures(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Assign row ids and materialize the digest, size and lowest hashes of each shingle set."""
    max_probe_hash = (
        int(min(1, _PROBE_MARGIN * (1 - threshold) + Fraction(1, 64)) * 2**64)
        - 2**63
        - 1
    )

    def compute_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, n_words)
        return struct_array(
            set_key=pa.array([xxh3_128_digest(hashes) for hashes in sets], pa.binary()),
            size=pa.array(map(len, sets), pa.int64()),
            probe=_to_list_array(
                [
                    hashes[: np.searchsorted(hashes, max_probe_hash, "right")]
                    for hashes in sets
                ]
            ),
        )

    schema = "set_key binary, size long, probe array<long>"
    signature = per_text(docs.sparkSession, compute_batch, schema)
    rows = with_struct_fields(docs.select("doc_id", "text", row_key()), signature).drop(
        "text"
    )
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def _deduplicate_sets(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct non-empty set's ``first`` row, its id as ``node``, and ``may_link``."""
    unique_token_counts = (
        rows.select("row", F.explode("probe").alias("token"))
        .groupBy("token")
        .agg(F.min("row").alias("row"), F.expr("count(*) = 1 AS alone"))
        .filter("alone")
        .groupBy("row")
        .agg(F.count("*").alias("n_own"))
    )
    return (
        rows.filter("size > 0")
        .join(unique_token_counts, "row", "left")
        .groupBy("set_key", "size")
        .agg(
            F.min(corpus_sort_key("row")).alias("first"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.max("n_own") <= _spare(threshold), F.lit(True)).alias(
                "may_link"
            ),
        )
        .withColumn("node", F.col("first.row"))
    )


def _tokenize_candidates(docs: DataFrame, sets: DataFrame, n_words: int) -> DataFrame:
    """Recompute and materialize ``tokens`` for the ``may_link`` sets, from one text per set."""
    candidates = sets.filter("may_link").select(
        "first.row_key", "node", "size", "n_rows"
    )
    texts = attach(docs.select(row_key(), "text"), candidates, ["row_key"]).drop(
        "row_key"
    )
    tokens = per_text(
        docs.sparkSession,
        lambda t: _to_list_array(shingle_sets(t, n_words)),
        "array<long>",
    )
    return materialize(
        texts.dropDuplicates(["node"]).withColumn("tokens", tokens).drop("text")
    )


def _with_prefixes(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's shared ``tokens`` (rarest first), ``prefix`` length and required ``matches``.

    Tokens unique to a set sort first but can never match, so they only reduce its slack.
    """
    postings = candidates.select("node", F.explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").agg(F.expr("count(*) - 1 AS n_others"))
    sorted_sets = (
        postings.join(materialize(frequencies.filter("n_others > 0")), "token")
        .repartition(get_task_count(candidates.sparkSession), "node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_others", "token"))).alias("shared")
        )
        .join(candidates.drop("tokens"), "node")
    )
    shared = F.col("shared")
    slack = (_spare(threshold) - (F.col("size") - F.size(shared))).cast("int")
    matches = _choose_match_count(shared.n_others, slack)
    columns = {
        "tokens": shared.token,
        "matches": matches,
        "home": _median_frequency_token(shared),
    }
    sets = sorted_sets.filter(slack >= 0).withColumns(columns)
    return materialize(
        sets.withColumn("prefix", slack + F.col("matches")).drop("shared")
    )


def _choose_match_count(frequencies: Column, slack: Column) -> Column:
    """Return the required number of prefix matches that minimizes the estimated cost.

    A prefix scans one index entry for each occurrence of its tokens in another set. Each candidate
    accounts for ``matches`` of those entries and takes one pass over the set to verify.
    """

    def estimate_cost(i: Column) -> Column:
        matches = i + 1
        n_entries = F.aggregate(
            F.slice(frequencies, 1, slack + matches), F.lit(0.0), F.try_add
        )
        cost = n_entries + F.size(frequencies) * F.floor(n_entries / matches)
        return F.struct(cost.alias("cost"), matches.alias("matches"))

    n_options = F.least(F.size(frequencies) - slack, F.lit(MAX_MATCHES))
    return F.array_min(F.transform(index_range(n_options), estimate_cost)).matches


def _median_frequency_token(shared: Column) -> Column:
    """Return the minimum token of near-median frequency, for use as a blocking key.

    Near-duplicates usually agree on this token. Rarer tokens come from edits, and more frequent
    ones from boilerplate shared with unrelated texts.
    """
    median = shared[F.shiftright(F.size(shared), 1)].n_others
    return F.array_min(
        F.filter(shared, lambda t: t.n_others.between(median / 2, median * 2)).token
    )


def _find_links(sets: DataFrame, threshold: Fraction, exhaustive: bool) -> DataFrame:
    """Return ``_verify`` rows for all links if ``exhaustive``, else enough to find the components.

    In the latter case, blocks that share a blocking key are first compared along a tree, which takes
    linear work, and the sets are then regrouped by the components found so far.
    """
    members = _assign_blocks(sets.withColumn("root", F.lit(None).cast("long")))
    child_members = members.filter("part > 0")
    if exhaustive or child_members.isEmpty():
        return _verify(_find_candidate_block_pairs(members), members, threshold)
    parent_block = F.xxhash64("home", F.expr(f"(part - 1) div {_TREE_FAN_OUT}"))
    tree_edges = child_members.select(
        parent_block.alias("one"), F.col("block").alias("other")
    ).distinct()
    endpoints = tree_edges.withColumn("block", F.explode(F.array("one", "other")))
    pairs = endpoints.join(members, "block").select("one", "other", "node")
    tree_links = materialize(_verify(pairs, members, threshold))
    roots = connected_components(tree_links.select("node", "root"))
    roots = roots.union(roots.selectExpr("root AS node", "root").distinct())
    members = _assign_blocks(sets.join(roots, "node", "left"))
    return tree_links.union(
        _verify(_find_candidate_block_pairs(members), members, threshold)
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign a ``block`` per blocking key (``home``), salting oversized keys with ``part``.

    If the ``root`` of a set's component is known, it is used as the blocking key.
    """
    keyed = sets.withColumn("home", F.coalesce("root", "home"))
    load = F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS))
    hot_keys = (
        keyed.groupBy("home")
        .agg(F.ceil(F.sum(load)).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    salted = (
        attach(keyed, hot_keys, ["home"], "left").withColumn("part", salt).drop("parts")
    )
    return materialize(salted.withColumn("block", F.xxhash64("home", "part")))


def _find_candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Return block pairs (``one``, ``other``) with enough prefix overlap, per candidate ``node``.

    Blocks with the same ``root`` form one group, and the join only pairs different groups. A block
    with several sets and no known root is also paired with itself.
    """
    index = materialize(
        members.select(
            "*", F.explode(F.slice("tokens", 1, F.col("prefix"))).alias("token")
        )
        .groupBy("token", F.coalesce("root", "block").alias("group"), "block")
        .agg(
            F.min("matches").alias("matches"),
            F.sort_array(F.collect_list("node")).alias("nodes"),
        )
    )
    other_index = index.toDF(
        "token", "other_group", "other", "other_needed", "other_nodes"
    )
    cross_group_pairs = (
        index.toDF("token", "group", "one", "needed", "nodes")
        .join(other_index.select("token", "other_group").distinct(), "token")
        .filter("group < other_group")
        .join(other_index, ["token", "other_group"])
        .groupBy("one", "other")
        .agg(
            F.expr("count(*) >= min(least(needed, other_needed)) AS enough"),
            F.expr("flatten(collect_set(nodes) || collect_set(other_nodes)) AS nodes"),
        )
        .filter("enough")
        .selectExpr("one", "other", "explode(array_distinct(nodes)) AS node")
    )
    self_join_blocks = (
        members.filter("root IS NULL").groupBy("block").count().filter("count > 1")
    )
    return cross_group_pairs.union(
        members.join(self_join_blocks, "block").select("block", "block", "node")
    )


def _verify(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify the candidates of each block pair and return one row per linked ``node``.

    ``n_links`` (the number of linked rows) and ``root`` are local to the block pair.
    """

    def compare_blocks(table: pa.Table) -> pa.Table:
        is_left = pc.equal(table["block"], table["one"])
        left = table.filter(is_left)
        right = table.filter(pc.invert(is_left))
        left_idx, right_idx = find_similar_pairs(
            left, right if len(right) else left, threshold
        )
        right_idx = right_idx + (len(left) if len(right) else 0)
        table = pa.concat_tables([left, right])
        nodes = table["node"].to_numpy()
        n_rows = table["n_rows"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        np.add.at(n_links, left_idx, n_rows[right_idx])
        np.add.at(n_links, right_idx, n_rows[left_idx])
        roots = nodes[find_component_roots(len(table), left_idx, right_idx)]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    candidates = pairs.join(members.drop("home", "part", "root"), "node")
    partitioned = candidates.repartition(
        get_task_count(members.sparkSession), "one", "other"
    )
    return partitioned.groupBy("one", "other").applyInArrow(
        compare_blocks, "node long, root long, n_links long"
    )


def _join_results_to_rows(
    rows: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Join the per-set results back to their rows.

    Join inputs are materialized so that Spark can split skewed joins on hot keys.
    """
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("node", "root"))
    with_roots = materialize(
        sets.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "set_key",
            "first",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        )
    )
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    set_results = with_roots.join(representatives, "root").selectExpr(
        "set_key", "n_links", "leader.doc_id AS leader_id", "leader.row AS leader_row"
    )
    return rows.join(set_results, "set_key", "left").selectExpr(
        "doc_id",
        "row_key",
        "size AS n_shingles",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader_id, doc_id) AS component_id",
        "coalesce(leader_row = row, true) AS is_first",
    )


def _spare(threshold: Fraction) -> Column:
    """Return a set's slack: how many of its ``size`` shingles may be missing from a similar set."""
    max_distance = 1 - threshold
    return F.expr(f"size * {max_distance.numerator} div {max_distance.denominator}")


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    segment_ids = sizes_to_segment_ids(np.array([len(array) for array in arrays]))
    return list_array(pa.array(np.concatenate(arrays)), segment_ids, len(arrays))
