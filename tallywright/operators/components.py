"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame

from tallywright.operators.frames import project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``node``, ``neighbor``) to ``component``, its smallest reachable node.

    The smallest node of each component is omitted from the output, since it is its own component id.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves the length of a chain, the edge count never grows, and a
    node's neighbours are only aggregated or joined, never collected into a list.
    """
    oriented_edges = project(
        edges, high="greatest(node, neighbor)", low="least(node, neighbor)"
    )
    current_edges = materialize(
        oriented_edges.filter("high <> low").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return project(current_edges, node="high", component="low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        summarize(endpoints, ["node"], unsettled="bool_or(is_high) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["high AS node"], lowest="min(low)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = look_up(edges, _find_min_neighbors(edges), {"node": "low"})
    return project(joined, "high", low="coalesce(lowest, low)").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = _find_min_neighbors(edges)
    neighbor_edges = project(
        look_up(edges, min_neighbors, {"node": "high"}), high="low", low="lowest"
    )
    return (
        stack([neighbor_edges, project(min_neighbors, high="node", low="lowest")])
        .filter("high <> low")
        .distinct()
    )
