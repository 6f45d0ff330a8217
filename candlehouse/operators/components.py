"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic rather than linear in path length. Adjacency lists are never
collected in a single task: the edges of a high-degree node are spread across all partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.joins import join_skewed
from candlehouse.storage import RunFolder, stage


def smallest_connected(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with RunFolder(input_edges.sparkSession, "components") as run:
        edges = run.stage(
            directed_edges.filter(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(edges):
            large_star_edges = run.stage(_large_star(edges))
            run.release(edges)
            edges = run.stage(_small_star(large_star_edges))
            run.release(large_star_edges)
        return stage(edges)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, ["root"], F.col("node"), "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_skewed(edges, _find_min_neighbours(edges), ["node"], F.col("root"))
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 0).alias("pointing"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("pointing") > 0) & (F.col("edges") > 1)).isEmpty()
