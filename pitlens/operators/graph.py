"""Algorithms on an undirected player graph, implemented as iterative joins and aggregations.

A graph is a DataFrame with one row per edge, where ``player_id_1 < player_id_2``. No step collects a
node's neighbours into one row, and lineage is truncated using scratch tables on shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from pitlens.operators.relational import union_all
from pitlens.operators.skew import SkewedFacts, skew_join
from pitlens.storage import materialize

_STEPS_PER_LINEAGE_CUT = 5


def symmetrise_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge in both directions, as ``player_id`` and ``neighbour``."""
    endpoints = [col("player_id_1"), col("player_id_2")]
    directions = [
        struct(src.alias("player_id"), dst.alias("neighbour"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    return edges.select(inline(array(*directions)), *extra_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``player_id`` in the graph with its ``component``, the smallest reachable id.

    Alternating large-star and small-star steps (Kiveris et al.) rewire the edges until every
    component is a star centred on its smallest id. A path of n nodes takes about log n iterations.
    """
    edges = edges.select("player_id_1", "player_id_2")
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        assignments = union_all(
            edges.toDF("component", "player_id"),
            edges.select("player_id_1", "player_id_1").toDF("component", "player_id"),
        ).distinct()
        if assignments.groupBy("player_id").count().where(col("count") > 1).isEmpty():
            return assignments.select("player_id", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("player_id_2").agg(F.min("player_id_1").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in that node's neighbourhood."""
    min_neighbours = _min_neighbours(edges).toDF("player_id_1", "smallest")
    return skew_join(edges, min_neighbours, "player_id_1").select(
        coalesce("smallest", "player_id_1").alias("player_id_1"), "player_id_2"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    is_smallest = col("player_id_1") == col("smallest")
    endpoint = when(is_smallest, col("player_id_2")).otherwise(col("player_id_1"))
    rewired = skew_join(edges, _min_neighbours(edges), "player_id_2").select(
        "smallest", endpoint
    )
    return rewired.toDF("player_id_1", "player_id_2").distinct()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` until the frontier is empty.

    Returns each reachable ``player_id`` with ``hops`` and its nearest ``source`` (smallest id on
    ties). A node's neighbours are in the previous, same or next level, so each iteration checks
    only the last two levels instead of the full visited set.
    """
    adjacency = SkewedFacts(materialize(symmetrise_edges(edges)), "player_id")
    initial_frontier = sources.select(
        "player_id", lit(0).alias("hops"), col("player_id").alias("source")
    )
    levels = [materialize(initial_frontier)]
    for hops in count(1):
        candidates = adjacency.join(levels[-1]).select(
            col("neighbour").alias("player_id"), lit(hops).alias("hops"), "source"
        )
        distances = (
            union_all(candidates, *levels[-2:])
            .groupBy("player_id")
            .agg(F.min("hops").alias("hops"), F.min("source").alias("source"))
        )
        frontier = materialize(distances.where(col("hops") == hops))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return union_all(*levels)


def personalised_pagerank(
    edges: DataFrame,
    weight_col: str,
    seeds: DataFrame,
    num_iterations: int,
    damping: float,
) -> DataFrame:
    """Run personalised PageRank, returning each node's ``player_id``, ``is_seed`` and ``rank``.

    Seeds start with a rank of 1. In each iteration, a node distributes ``damping`` times its rank to
    its neighbours in proportion to edge weight, and each seed gets a restart term of ``1 - damping``.
    """
    directed_edges = symmetrise_edges(materialize(edges), weight_col)
    nodes = materialize(
        directed_edges.groupBy("player_id")
        .agg(F.sum(weight_col).alias("strength"))
        .join(
            seeds.select("player_id", lit(True).alias("is_seed")), "player_id", "left"
        )
        .fillna({"is_seed": False})
    )
    transition_weight = col(weight_col) / col("strength") * damping
    weighted_edges = skew_join(directed_edges, nodes, "player_id").select(
        "player_id", "neighbour", transition_weight.alias("share")
    )
    transitions = SkewedFacts(materialize(weighted_edges), "player_id")

    def build_seed_ranks(seed_rank: float) -> DataFrame:
        rank = when(col("is_seed"), seed_rank).otherwise(0.0)
        return nodes.select("player_id", rank.alias("rank"))

    ranks = build_seed_ranks(1.0)
    restart = build_seed_ranks(1 - damping)
    for iteration in range(1, num_iterations + 1):
        contributions = transitions.join(ranks).select(
            col("neighbour").alias("player_id"),
            (col("rank") * col("share")).alias("rank"),
        )
        ranks = (
            contributions.unionByName(restart)
            .groupBy("player_id")
            .agg(F.sum("rank").alias("rank"))
        )
        if iteration % _STEPS_PER_LINEAGE_CUT == 0:
            ranks = materialize(ranks)
    return nodes.join(ranks, "player_id").select("player_id", "is_seed", "rank")


def propagate_labels(edges: DataFrame, weight_col: str) -> DataFrame:
    """Run weighted label propagation, returning each node's ``player_id`` and ``community`` label.

    Each node proposes the label with the highest total edge weight; ``weight_col`` must hold positive
    integers. Its current label gets an extra vote equal to its maximum edge weight, and ties go to the
    label that originated on the heavier edge. Iteration stops when no node proposes a change.

    Convergence is guaranteed: if a node proposes the label that a neighbour is leaving, one of the two
    updates is deferred. Every iteration thus increases the bounded total intra-community weight.
    """
    directed_edges = materialize(symmetrise_edges(edges, weight_col))
    adjacency = SkewedFacts(directed_edges, "player_id")
    initial_label = struct(
        (-col("own_vote")).alias("precedence"), col("player_id").alias("id")
    )
    max_weights = directed_edges.groupBy("player_id").agg(
        F.max(weight_col).alias("own_vote")
    )
    labels = materialize(max_weights.withColumn("label", initial_label))
    while True:
        proposals = materialize(_propose_labels(adjacency, labels, weight_col))
        changes = proposals.where(col("wanted") != col("label"))
        if changes.isEmpty():
            return labels.select("player_id", col("label.id").alias("community"))
        with_deferrals = proposals.join(
            _find_deferred_nodes(adjacency, changes), "player_id", "left"
        )
        next_label = when(col("waits"), col("label")).otherwise(col("wanted"))
        labels = materialize(
            with_deferrals.select("player_id", "own_vote", next_label.alias("label"))
        )


def _propose_labels(
    adjacency: SkewedFacts, labels: DataFrame, weight_col: str
) -> DataFrame:
    neighbour_votes = adjacency.join(labels).select(
        col("neighbour").alias("player_id"), "label", col(weight_col).alias("votes")
    )
    return (
        union_all(neighbour_votes, labels.withColumn("votes", col("own_vote")))
        .groupBy("player_id", "label")
        .agg(F.sum("votes").alias("votes"), F.max("own_vote").alias("own_vote"))
        .groupBy("player_id")
        .agg(
            min_by("label", struct(-col("votes"), "label")).alias("wanted"),
            max_by("label", "own_vote").alias("label"),
            F.max("own_vote").alias("own_vote"),
        )
    )


def _find_deferred_nodes(adjacency: SkewedFacts, changes: DataFrame) -> DataFrame:
    """Flag with ``waits`` each ``player_id`` that follows a conflicting neighbour in hash order."""
    old_labels = changes.select(
        col("player_id").alias("neighbour"), col("label").alias("wanted")
    )
    conflicts = skew_join(
        adjacency.join(changes), old_labels, ["neighbour", "wanted"], "left_semi"
    )
    deferred_node = greatest(
        *(
            struct(xxhash64(endpoint), col(endpoint).alias("id"))
            for endpoint in ("player_id", "neighbour")
        )
    )
    return conflicts.select(
        deferred_node["id"].alias("player_id"), lit(True).alias("waits")
    ).distinct()
