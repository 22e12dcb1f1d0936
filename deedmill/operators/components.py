"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, *In-database connected component analysis* (2020): every
node merges into its first neighbour in a pseudo-random order. Each iteration removes a constant
fraction of the nodes regardless of graph topology, so even a long chain needs only O(log n)
iterations, each on less data than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.operators.skew import lookup
from deedmill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_count,
)


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the representative node of each row's connected component.

    ``edges`` has two columns, the endpoints of each undirected edge. An isolated node is its own
    representative.
    """
    components = _connected_components(edges).withColumnRenamed("node", node_column)
    labelled = lookup(df, components, [node_column], "left")
    return labelled.withColumn("component", F.coalesce("component", node_column))


def _connected_components(edges: DataFrame) -> DataFrame:
    checkpoints = IterationCheckpoints(edges.sparkSession)
    with checkpoints.next():
        edges, edge_count = materialize_with_count(
            _simplify_edges(edges.toDF("a", "b"))
        )
    contractions = []
    while edge_count:
        representatives = materialize(
            _min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        with checkpoints.next():
            edges, edge_count = materialize_with_count(_simplify_edges(edges))

    components = edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        parent_components = components.withColumnRenamed("node", "leader")
        components = representatives.join(parent_components, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.least(*ranked_endpoints).alias("best"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("best")["leader"].alias("leader"))
