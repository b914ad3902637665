"""Connected components by randomized contraction.

Each iteration relabels every node with the lowest-hash node among itself and its neighbors, then
drops self-loops. This is expected to eliminate a constant fraction of the nodes, so even a long
chain converges in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.operators.skew import join_lookup
from stewardry.sources.scratch import materialize_counting, materialize_with_metrics


def _build_node_sort_key(node_col: str, iteration: int) -> Column:
    """Build a node's sort key for this iteration.

    The first iteration sorts by name, so stars centered on their smallest node contract immediately.
    """
    rank = F.xxhash64(node_col, F.lit(str(iteration))) if iteration else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("name"))


def _assign_component_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each `node` with its `degree` and its `component` label for this iteration."""
    min_sort_key = F.least(
        _build_node_sort_key("a", iteration), _build_node_sort_key("b", iteration)
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_sort_key.alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"), F.count("*").alias("degree"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, max_degree: int) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabeled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup = labels.toDF(endpoint, f"new_{endpoint}")
        relabeled = join_lookup(
            relabeled,
            lookup,
            [endpoint],
            [other_endpoint],
            "left",
            max_degree,
            probe=edges,
        )
    endpoints = ("new_a", "new_b")
    return (
        relabeled.filter(~F.equal_null(*endpoints))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its `component`, identified by a member node."""
    iterations: list[tuple[DataFrame, int]] = []
    edges, edge_count = materialize_counting(edges)
    while edge_count:
        assignments, max_degree = materialize_with_metrics(
            _assign_component_labels(edges, len(iterations)), F.max("degree")
        )
        labels = assignments.drop("degree")
        iterations.append((labels, max_degree))
        edges, edge_count = materialize_counting(
            _contract_edges(edges, labels, max_degree)
        )

    # Resolve labels in reverse order so each join only involves the nodes of its own iteration.
    components = iterations.pop()[0] if iterations else edges.toDF("node", "component")
    for labels, max_degree in reversed(iterations):
        final_labels = components.toDF("component", "final")
        resolved = join_lookup(
            labels, final_labels, ["component"], ["node"], most_per_key=max_degree + 1
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
