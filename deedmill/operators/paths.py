"""Path searches in directed graphs, with no limit on path length.

Edges have the columns ``node``, ``target`` and ``steps``, a non-negative integer weight. Each
iteration is checkpointed to shared storage, so executor loss recomputes only part of one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from deedmill.operators.frames import empty_dataframe, union_all
from deedmill.operators.skew import lookup
from deedmill.sources.scratch import materialize, materialize_with_count, scratch_path


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's terminal node (``end``) and the ``distance`` to it.

    Each ``node`` must have exactly one outgoing edge. Both columns are null if the path enters a
    cycle. Pointer jumping doubles the path length covered in each iteration. The search stops once
    an iteration resolves no more paths, since all remaining paths then lead into cycles.
    """
    edges = materialize(edges.select("node", "target", "steps"))
    non_terminals = edges.selectExpr("node AS target", "false AS ended")
    paths = edges.join(non_terminals, "target", "left").fillna({"ended": True})
    is_resolved = F.col("ended")
    resolved_paths, prev_unresolved_count = [], None
    while True:
        paths, unresolved_count = materialize_with_count(paths, ~is_resolved)
        all_paths = union_all([*resolved_paths, paths])
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        resolved_paths.append(paths.filter(is_resolved))
        next_segments = all_paths.selectExpr(
            "node AS via", "target", "steps AS further", "ended"
        )
        paths = (
            paths.filter(~is_resolved)
            .selectExpr("node", "target AS via", "steps")
            .join(next_segments, "via")
            .selectExpr("node", "target", "steps + further AS steps", "ended")
        )
    return all_paths.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("steps")).alias("distance"),
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from any source to each reachable ``node``.

    ``sources`` has a single column of nodes. The ``source`` output column holds the nearest one,
    with ties going to the smallest. Each iteration writes only the candidate distances propagated
    from nodes that just improved, so ``edges`` should be cheap to rescan.
    """
    frontiers = _FrontierStore(sources)
    candidates = sources.toDF("node").selectExpr(
        "node", "0L AS distance", "node AS source"
    )
    path_key = F.struct("distance", "source")

    def select_best(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min(path_key).alias("best"))

    while (
        candidates := frontiers.add(select_best(candidates).select("node", "best.*"))
    ) is not None:
        previous_best = select_best(
            frontiers.read(stop=-1).join(candidates.select("node"), "node", "left_semi")
        )
        is_better = F.col("best").isNull() | (path_key < F.col("best"))
        improved = candidates.join(previous_best, "node", "left").filter(is_better)
        candidates = improved.join(edges, "node").selectExpr(
            "target AS node", "distance + steps AS distance", "source"
        )
    distance = F.col("best.distance").cast(edges.schema["steps"].dataType)
    return select_best(frontiers.read()).select(
        "node", distance.alias("distance"), "best.source"
    )


def count_group_hops(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from any source to each reachable ``node``.

    ``sources`` has a single column of nodes and ``memberships`` holds (node, group) pairs. Nodes
    that share a group are one hop apart. Each breadth-first iteration advances one hop and writes
    only unvisited nodes. The graph is undirected, so any visited neighbour is in one of the last
    two frontiers and older ones need not be read.
    """
    memberships = materialize(memberships.toDF("node", "group"))
    frontiers = _FrontierStore(sources)
    new_nodes = sources.toDF("node").distinct().withColumn("hops", F.lit(0))
    while (frontier := frontiers.add(new_nodes)) is not None:
        groups = memberships.join(frontier, "node").select("group", "hops").distinct()
        neighbours = lookup(memberships, groups, ["group"]).selectExpr(
            "node", "hops + 1 AS hops"
        )
        new_nodes = neighbours.distinct().join(
            frontiers.read(start=-2), "node", "left_anti"
        )
    return frontiers.read()


class _FrontierStore:
    """Parquet storage for search frontiers, each written once and readable as a single table."""

    def __init__(self, sources: DataFrame) -> None:
        self._spark = sources.sparkSession
        self._paths = []
        self._schema = None

    def add(self, frontier: DataFrame) -> DataFrame | None:
        """Write a frontier and return the stored copy, or None if it is empty."""
        self._paths.append(scratch_path(self._spark))
        self._schema, observation = frontier.schema, Observation()
        frontier.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._paths[-1]
        )
        return self.read(start=-1) if observation.get["rows"] else None

    def read(self, start: int | None = None, stop: int | None = None) -> DataFrame:
        if paths := self._paths[start:stop]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_dataframe(self._spark, self._schema)


def find_nearest_terminals(edges: DataFrame) -> DataFrame:
    """Return the nearest terminal node (``end``) and its ``distance`` for each non-terminal node.

    A terminal node has no outgoing edges. Ties go to the smallest terminal, and both columns are
    null if none is reachable. Non-branching chains are contracted by pointer jumping, so only
    branching nodes are searched one hop at a time.
    """
    edges = materialize(edges)
    successors = materialize(
        edges.groupBy("node").agg(
            (F.min("target") != F.max("target")).alias("forks"),
            F.min("target").alias("target"),
            F.min("steps").alias("steps"),
        )
    )
    chains = find_terminal_nodes(successors.filter(~F.col("forks"))).toDF(
        "start", "stop", "length"
    )

    branch_edges = edges.join(successors.filter("forks"), "node", "left_semi")
    reversed_edges = materialize(
        branch_edges.join(chains, F.col("target") == F.col("start"), "left").select(
            F.coalesce("stop", "target").alias("node"),
            F.col("node").alias("target"),
            (F.col("steps") + F.coalesce("length", F.lit(0))).alias("steps"),
        )
    )
    terminals = (
        edges.select(F.col("target").alias("node"))
        .distinct()
        .join(successors, "node", "left_anti")
    )
    terminal_distances = shortest_paths(reversed_edges, terminals).toDF(
        "stop", "rest", "end"
    )

    path_prefixes = successors.join(
        chains, F.col("node") == F.col("start"), "left"
    ).selectExpr("node", "coalesce(stop, node) AS stop", "coalesce(length, 0) AS head")
    return path_prefixes.join(terminal_distances, "stop", "left").selectExpr(
        "node", "end", "head + rest AS distance"
    )
