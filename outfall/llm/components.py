"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.operators.joins import lookup_join
from outfall.workspace import materialize


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    return materialize(oriented_df.filter("node != root").distinct())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node is a leaf (a single edge, to a smaller node) or a root (no edge to a smaller node)."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.sum("is_upper") + 1 - F.min("is_upper")).alias("roles")
    )
    return not role_counts_df.filter("roles > 1").count()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Root nodes get no row of their own.

    ``pairs_df`` is an edge list with two numeric columns. The iteration count grows with the logarithm of component
    size. Each iteration uses only min aggregations and joins, so no task collects a node's adjacency list.
    """

    def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))

    edges_df = _orient_edges(pairs_df)
    while not _is_star_forest(edges_df):
        two_hop_df = lookup_join(
            edges_df,
            get_min_neighbours(edges_df).withColumnRenamed("node", "root"),
            ["root"],
        )
        edges_df = two_hop_df.select("node", F.coalesce("lowest", "root").alias("root"))
        edges_df = _orient_edges(
            lookup_join(
                edges_df, get_min_neighbours(edges_df), ["node"], "inner"
            ).select(F.explode(F.array("node", "root")), "lowest")
        )
    return edges_df
