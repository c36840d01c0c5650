"""Iterative graph algorithms on edge tables.

Each iteration is staged to truncate the query plan and tolerate task failures.
"""

from functools import reduce

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.operators import skew
from shelfledger.storage.scratch import Stage

# Hops traversed before each staging write. Higher values need fewer jobs on deep graphs, at the
# cost of revisiting some nodes.
STEPS_PER_PASS = 4

# Lower bound on edges per task. A node is a hub if its degree exceeds twice the edges per task.
MIN_HUB_EDGES = 100


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Return every (origin, node) reachable from `start_nodes` along `edges` (node, target).

    `depth` is the shortest distance, with start nodes at depth 1. The breadth-first search expands
    only newly visited nodes, so it terminates on cycles. Joins on high-degree nodes are salted.
    """
    hubs = stage(skew.find_hot_keys(edges, ["node"]))
    has_hubs = not hubs.isEmpty()

    def join_edges(nodes: DataFrame) -> DataFrame:
        if has_hubs:
            return skew.salted_join(edges, nodes, ["node"], ["target"], hot=hubs)
        return edges.join(nodes, "node")

    frontier = stage(start_nodes.distinct().selectExpr("origin", "node", "1 AS depth"))
    visited, depth = frontier, 1
    while not frontier.isEmpty():
        frontiers = []
        for _ in range(STEPS_PER_PASS):
            neighbours = join_edges(frontier).selectExpr("origin", "target AS node")
            depth += 1
            frontier = neighbours.distinct().selectExpr(
                "origin", "node", f"{depth} AS depth"
            )
            frontiers.append(frontier)
        new_nodes = stage(
            reduce(DataFrame.union, frontiers)
            .groupBy("origin", "node")
            .agg(*named(depth="min(depth)"))
            .join(visited, ["origin", "node"], "left_anti")
        )
        visited = visited.union(new_nodes)
        frontier = new_nodes.filter(f"depth = {depth}")
    return visited


def _run_star_iteration(edges: DataFrame, edges_per_salt: int | None) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from `high` to `low`.

    If `edges_per_salt` is set, nodes with more edges are salted into buckets of that size.
    """

    def with_min_neighbour(df: DataFrame, key: str) -> DataFrame:
        minima = (
            df.groupBy("high")
            .agg(*named(least="min(low)"))
            .withColumnRenamed("high", key)
        )
        if edges_per_salt:
            fan_out = max(skew.ROWS_PER_SALT // edges_per_salt, 1)
            return skew.salted_join(df, minima, [key], ["high", "low"], "left", fan_out)
        return df.join(minima, key, "left")

    relinked = with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return (
        with_min_neighbour(relinked, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def find_connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root node in `pairs` (a, b) to `root`, the smallest node in its component.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and long paths converge in O(log n) iterations.
    """
    directed = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(directed.distinct())
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        # Converged once the graph is a star forest: a node with an outgoing edge has no other edge.
        num_unconverged, max_degree, num_edges = (
            edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
            .groupBy("node")
            .agg(*named(degree="count(*)", down="sum(points_down)"))
            .selectExpr("count_if(down > 0 AND degree > 1)", "max(degree)", "sum(down)")
            .first()
        )
        if not num_unconverged:
            return edges.selectExpr("high AS node", "low AS root")
        edges_per_task = min(
            max(num_edges // num_partitions, MIN_HUB_EDGES), skew.ROWS_PER_SALT
        )
        edges = stage(
            _run_star_iteration(
                edges, edges_per_task if max_degree > 2 * edges_per_task else None
            )
        )
