"""Graph algorithms for resolving chains of linked accounts of any length.

Both algorithms converge in a number of iterations logarithmic in the longest chain. Each
iteration is materialised in shared scratch space, which truncates lineage and limits the cost
of a lost executor to one iteration. Joins use ``join_lookup`` to handle skew from high-degree
nodes.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.operators.joins import KEY, join_lookup, join_lookup_by_key
from billfold.operators.kernels import EDGES_PER_CHUNK, local_components
from billfold.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``.

    The label is an arbitrary node of the component. In each iteration, every task contracts the
    components in its partition into local roots. Roots that share a node are connected to form
    the next, smaller graph. Nodes are ranked by a new hash in each iteration, so that the order
    of node IDs cannot slow convergence. Once the remaining edges fit in one chunk, they are
    resolved in a single task.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    contractions = []
    for iteration in itertools.count():
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(iteration))
            for endpoint in "ab"
        }
        # Range partitioning keeps a small hub's edges in one task and splits a very large hub's.
        ranked_edges = (
            edges.select("a", "b").repartitionByRange("b", "a").withColumns(ranks)
        )
        roots = materialize(ranked_edges.mapInArrow(local_components, schema), "roots")
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        contractions.append(min_roots)
        root_edges = join_lookup(roots, min_roots, ["node"]).filter(
            col("root") != col("component")
        )
        edges = materialize(
            root_edges.select("root", "component").distinct().toDF("a", "b"), "edges"
        )
        if (edge_count := edges.count()) <= EDGES_PER_CHUNK:
            break

    if edge_count:
        final_roots = (
            edges.coalesce(1).withColumns(ranks).mapInArrow(local_components, schema)
        )
        contractions.append(final_roots.toDF("node", "component"))
    labels = contractions.pop()
    for min_roots in reversed(contractions):
        joined_df = join_lookup_by_key(
            min_roots, col("component"), labels.toDF(KEY, "final")
        )
        labels = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def resolve_hierarchy(parents: DataFrame) -> DataFrame:
    """Compute the root (``top``) and ``depth`` of each ``node``, given one ``parent`` per node.

    Every parent must also be a node, so each path ends in a cycle, usually a self-loop. ``top``
    is the minimum node of that cycle, and ``depth`` is the number of hops needed to reach the
    cycle.
    """
    paths = _traverse_to_cycles(parents)
    # Depths include hops around multi-node cycles. Break those cycles and recompute their depths.
    cycle_nodes = (
        paths.filter(col("circling")).select(col("ahead").alias("node")).distinct()
    )
    if cycle_nodes.isEmpty():
        return paths.select("node", "top", "depth")
    cyclic_paths = paths.filter(col("circling")).select("node", "top")
    rooted_parents = (
        parents.join(cyclic_paths, "node", "left_semi")
        .join(cycle_nodes.withColumn("itself", col("node")), "node", "left")
        .select("node", F.coalesce("itself", "parent").alias("parent"))
    )
    corrected_paths = cyclic_paths.join(
        _traverse_to_cycles(rooted_parents).select("node", "depth"), "node"
    )
    return (
        paths.filter(~col("circling"))
        .select("node", "top", "depth")
        .unionByName(corrected_paths)
    )


def _traverse_to_cycles(parents: DataFrame) -> DataFrame:
    """Triple each node's path length by pointer jumping until every path covers its cycle.

    Each path tracks its end node (``ahead``), the minimum node visited (``least``) and its hop
    count excluding self-loops (``depth``). A path has converged when the minimum of its second
    segment is no less than that of the first and equal to that of the third.
    """
    paths = parents.select(
        "node",
        col("parent").alias("ahead"),
        col("parent").alias("least"),
        (col("parent") != col("node")).cast("bigint").alias("depth"),
    )
    while True:
        segment = paths.select("node", "ahead", "least", "depth")
        two_segments = join_lookup_by_key(
            segment, col("ahead"), segment.toDF(KEY, "ahead2", "least2", "depth2")
        )
        three_segments = join_lookup_by_key(
            two_segments, col("ahead2"), segment.toDF(KEY, "ahead3", "least3", "depth3")
        )
        extended_paths = three_segments.selectExpr(
            "node",
            "ahead3 AS ahead",
            "least(least, least2, least3) AS least",
            "depth + depth2 + depth3 AS depth",
            "least3 AS top",
            "depth3 > 0 AS circling",
            "least <= least2 AND least2 = least3 AS finished",
        )
        paths = materialize(extended_paths, "walks")
        if paths.filter(~col("finished")).isEmpty():
            return paths
