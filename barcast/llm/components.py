"""Connected components of a graph that is stored as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.runtime import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``edges`` has two node columns. A node's parent is the minimum of its smaller neighbours. Each
    iteration links nodes to their grandparents and rewires all other edges to the parents of their
    endpoints, which halves long paths (Liu and Tarjan, 2019), until every component is a star.
    Parents are aggregated and materialized so that Spark can split joins that are skewed by a node
    of very high degree.
    """
    graph = _canonicalize_edges(edges.toDF("one", "other")).distinct()
    while True:
        parents = materialize(
            graph.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        with_high_parent = materialize(graph.join(parents, "high"))
        with_parents = with_high_parent.join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        rewired = with_parents.selectExpr(
            "if(low = high_parent, high, high_parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low != high_parent OR low_parent IS NOT NULL AS changed",
        )
        rewired, metrics = materialize_with_metrics(
            rewired, n_changed=F.count_if("changed")
        )
        if not metrics["n_changed"]:
            return rewired.selectExpr("one AS node", "other AS root")
        graph = _canonicalize_edges(rewired).distinct()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = "greatest(one, other) AS high", "least(one, other) AS low"
    return edges.filter("one != other").selectExpr(*endpoints)
