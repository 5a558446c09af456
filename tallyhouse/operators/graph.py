"""Graph algorithms over a DataFrame of edges with the columns ``src``, ``dst`` and ``weight``.

Every iteration is materialized to scratch storage. This truncates the lineage, and a lost executor costs at most
the iteration in progress.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.sets import union_all
from tallyhouse.operators.skew import (
    explode_salts,
    salt,
    salted_join,
    salted_lookups,
    salt_count,
)
from tallyhouse.storage.scratch import (
    cached,
    materialize,
    materialize_counted,
    materialize_with,
)

EDGES_PER_PARTITION = 500_000
LEVELS_PER_ORDER = 6

# Takes the edges, an upper bound on the edge count and the contraction level; returns the ``leader`` of each ``node``.
LeaderSelector = Callable[[DataFrame, int, int], DataFrame]


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node`` after ``iterations``, starting from uniform ranks.

    The rank of dangling nodes (those with no outgoing edges) is redistributed to all nodes, so the ranks sum to 1.
    """
    edges, edge_count = materialize_counted(edges, "edges")
    endpoints = union_all(
        [
            edges.select(col("src").alias("node"), "weight"),
            edges.select(col("dst").alias("node")),
        ]
    )
    nodes, node_count = materialize_counted(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            salt_count(count("weight")).alias("salts"),
        ),
        "nodes",
    )
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("rank"))

    # Salt and partition the edges once, so each iteration shuffles only the ranks and their partial sums.
    # At least two partitions are required: a join does not treat a single partition as partitioned by the join keys.
    salted_edges = (
        salted_join(
            edges.withColumnRenamed("src", "node"), nodes, "node", row_count=edge_count
        )
        .select(
            "node",
            salt("salts", "dst").alias("salt"),
            "dst",
            expr("weight / out_weight").alias("share"),
        )
        .repartition(edge_count // EDGES_PER_PARTITION + 2, "node", "salt")
        .sortWithinPartitions("node", "salt")
    )
    ranks = nodes.withColumn("rank", lit(1 / node_count))
    with cached(salted_edges):
        for _ in range(iterations):
            # Force a sort-merge join; otherwise ranks with small files would be broadcast in every iteration.
            salted_ranks = ranks.select(
                "node", explode_salts("salts").alias("salt"), "rank"
            ).hint("merge")
            edges_with_ranks = salted_edges.join(salted_ranks, ["node", "salt"])
            contributions = edges_with_ranks.select(
                "dst", lit(0), col("rank") * col("share") * damping
            )
            inflows, total_inflow = materialize_with(
                nodes.select("node", "salts", lit(0.0).alias("inflow"))
                .union(contributions)
                .groupBy("node")
                .agg(F.max("salts").alias("salts"), F.sum("inflow").alias("inflow")),
                "ranks",
                F.sum("inflow"),
            )
            # Redistribute the remaining rank mass, from teleportation and dangling nodes, uniformly.
            ranks = inflows.withColumn(
                "rank", col("inflow") + (1 - total_inflow) / node_count
            )
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its connected component (``group``) and the ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each level shrinks the graph by a constant factor
    on average, so even a long chain needs only a logarithmic number of levels.
    """
    return _contract_graph(edges, _choose_leaders_by_random_order)


def communities(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its community (``group``) and the ``group_size``.

    Groups are merged level by level while some merge has a positive modularity gain. Edges are treated as
    undirected, and the result is deterministic for integer weights.
    """
    return _contract_graph(edges, _choose_leaders_by_modularity_gain)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("src").alias("node"), col("dst").alias("neighbour"))
    backward = struct(col("dst").alias("node"), col("src").alias("neighbour"))
    return edges.select(inline(array(forward, backward)), "weight")


def _choose_leaders_by_random_order(
    edges: DataFrame, max_edges: int, level: int
) -> DataFrame:
    """Point each node to the node with the lowest hash among itself and its neighbours, then apply one step of
    pointer jumping to get its leader.

    The hash order is reused for ``LEVELS_PER_ORDER`` levels, so a group that sorts first goes on to absorb all its
    neighbours. With a new order it would absorb only half of them.
    """
    parents = (
        _symmetrize_edges(edges.filter("src != dst"))
        .select("node", explode(array("node", "neighbour")).alias("candidate"))
        .groupBy("node")
        .agg(
            min_by(
                "candidate", xxhash64("candidate", lit(level // LEVELS_PER_ORDER))
            ).alias("choice")
        )
    )
    return salted_join(
        parents, parents.toDF("choice", "leader"), "choice", row_count=max_edges + 1
    ).drop("choice")


def _choose_leaders_by_modularity_gain(
    edges: DataFrame, max_edges: int, level: int
) -> DataFrame:
    """Assign each node to the neighbour with the highest positive modularity gain, if its volume is larger.

    Without the volume condition, two nodes that select each other would swap labels instead of merging.
    """
    adjacency = _symmetrize_edges(edges)
    volumes = adjacency.groupBy("node").agg(F.sum("weight").alias("volume"))
    total_volume = edges.select(F.sum("weight") * 2).scalar()
    with_volumes = salted_lookups(
        adjacency,
        {"node": volumes, "neighbour": volumes.toDF("neighbour", "size")},
        max_edges,
    )

    gain = col("weight") - col("volume") / total_volume * col("size")
    candidate = when(
        (col("node") != col("neighbour")) & (col("gain") > 0),
        struct("gain", "size", "neighbour"),
    )
    best = (
        with_volumes.withColumn("gain", gain)
        .groupBy("node", "volume")
        .agg(F.max(candidate).alias("best"))
    )
    is_larger = expr(
        "best.size > volume OR (best.size = volume AND best.neighbour < node)"
    )
    return best.select(
        "node",
        when(is_larger, col("best.neighbour")).otherwise(col("node")).alias("leader"),
    )


def _contract_graph(edges: DataFrame, choose_leaders: LeaderSelector) -> DataFrame:
    """Iteratively merge nodes that share a leader until every node is its own leader."""
    edges, max_edges = materialize_counted(
        _to_undirected(edges.filter("src != dst")), "edges"
    )
    levels, edge_count = [], max_edges
    while True:
        assignments = choose_leaders(edges, edge_count, len(levels))
        leaders, reassigned_count = materialize_with(
            assignments, "leaders", expr("count_if(node != leader)")
        )
        if reassigned_count == 0:
            return _label_groups(
                _resolve_final_leaders(levels or [leaders], max_edges + 1),
                max_edges + 1,
            )
        levels.append(leaders)
        leader_lookups = {
            "src": leaders.toDF("src", "src_leader"),
            "dst": leaders.toDF("dst", "dst_leader"),
        }
        contracted = salted_lookups(edges, leader_lookups, edge_count).select(
            "src_leader", "dst_leader", "weight"
        )
        edges, edge_count = materialize_counted(
            _to_undirected(contracted.toDF("src", "dst", "weight")), "edges"
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _resolve_final_leaders(levels: list[DataFrame], max_group_size: int) -> DataFrame:
    """Resolve each node's final leader. Starting from the last (smallest) level keeps most of the joins small."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        joined = salted_join(
            level, resolved.toDF("leader", "final"), "leader", "left", max_group_size
        )
        resolved = joined.select("node", coalesce("final", "leader").alias("leader"))
    return materialize(resolved, "groups")


def _label_groups(members: DataFrame, max_group_size: int) -> DataFrame:
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "leader", row_count=max_group_size).drop(
        "leader"
    )
