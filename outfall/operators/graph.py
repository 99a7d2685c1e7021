"""Multi-source breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from outfall.workspace import materialize

# Number of steps between deduplicating visited paths and compressing the remaining edges in a deep search.
_STEPS_PER_MERGE = 12
_DOUBLINGS_PER_MERGE = 6


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(F.min(F.struct("hops", "origin")).alias("path"))
        .select("node", "path.*")
    )


def _compress_paths(
    edges: DataFrame, visited: DataFrame, settled_hops: int, max_path_length: int
) -> DataFrame:
    """Drop edges into settled nodes and compress chains by pointer jumping.

    Every path to an unvisited node with in-degree 1 uses its only incoming edge, so the node's outgoing edges can
    start at its predecessor instead. Each pass doubles the edge length along a chain.
    """
    settled = visited.filter(F.col("hops") <= settled_hops).select(
        F.col("node").alias("neighbour")
    )
    edges = materialize(edges.join(settled, "neighbour", "left_anti"))
    for _ in range(_DOUBLINGS_PER_MERGE):
        in_degrees = edges.groupBy("neighbour").agg(
            F.count("*").alias("ways"), F.first(F.struct("node", "length")).alias("way")
        )
        single_parent_nodes = in_degrees.filter("ways = 1").select(
            F.col("neighbour").alias("node"), "way"
        )
        compressed_edges = lookup_join(
            edges, single_parent_nodes.join(visited, "node", "left_anti"), ["node"]
        ).selectExpr(
            "ifnull(way.node, node) AS node",
            "neighbour",
            "length + zeroifnull(way.length) AS length",
            "way IS NOT NULL AS grew",
        )
        edges = materialize(compressed_edges.filter(F.col("length") <= max_path_length))
        if edges.filter("grew").isEmpty():
            break
    return edges


def find_nearest_origins(
    origins: DataFrame, edges: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the nearest ``origin`` and its ``hops`` for each reachable ``node``, breaking ties by smallest origin.

    ``origins`` has the column ``node``; ``edges`` are directed from ``node`` to ``neighbour``. There is no depth
    limit. Each step expands only the nodes whose path improved in the previous one, and nodes with high in-degree
    are pre-aggregated before the shuffle. A frontier of up to ``max_broadcast_nodes`` uses a broadcast join;
    a larger one uses a shuffle join. Long chains take a number of steps logarithmic in their length.
    """
    edges = materialize(
        edges.select("node", "neighbour")
        .distinct()
        .withColumn("length", F.lit(1).cast("long"))
    )
    frontier = origins.select(
        "node", F.lit(0).cast("long").alias("hops"), F.col("node").alias("origin")
    ).distinct()
    visited = frontier = materialize(frontier)
    steps = visited_count = max_path_length = 0
    while frontier_count := frontier.count():
        if steps and steps % _STEPS_PER_MERGE == 0:
            visited = materialize(_select_shortest_paths(visited))
            max_path_length = max_path_length or edges.count()
            edges = _compress_paths(
                edges, visited, frontier.agg(F.min("hops")).first()[0], max_path_length
            )
        steps += 1
        visited_count += frontier_count
        hinted_frontier = (
            F.broadcast(frontier) if frontier_count <= max_broadcast_nodes else frontier
        )
        known_paths = visited.toDF("known", "known_hops", "known_origin")
        known_paths = (
            F.broadcast(known_paths)
            if visited_count <= max_broadcast_nodes
            else known_paths
        )
        candidate_paths = _select_shortest_paths(
            edges.join(hinted_frontier, "node").selectExpr(
                "neighbour AS node", "hops + length AS hops", "origin"
            )
        )
        not_improved = "node = known AND (hops > known_hops OR hops = known_hops AND origin >= known_origin)"
        frontier = materialize(
            candidate_paths.join(known_paths, F.expr(not_improved), "left_anti")
        )
        visited = visited.unionByName(frontier)
    return (
        _select_shortest_paths(visited) if steps > _STEPS_PER_MERGE else visited
    ).withColumn("hops", F.col("hops").cast("int"))
