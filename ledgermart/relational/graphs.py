"""Iterative graph algorithms built from joins and aggregations.

Each iteration materializes its result and releases the state it replaces. This keeps query plans
short and limits recomputation after an executor failure to part of one iteration. Neighbours are
never collected into adjacency lists; they are only reduced with map-side partial aggregation.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermart.relational.frames import explode_variants, union_all
from ledgermart.relational.joins import skew_join
from ledgermart.sinks.scratch import ScratchSlot, materialize, materialize_measuring

# `page_rank` shards a node's outgoing edges across tasks when its out-degree exceeds this.
EDGES_PER_SHARD = 10_000

# The n-th search in `strongly_connected_components` stops after n times this many iterations so
# that the graph can be contracted.
MAX_ITERATIONS_PER_SEARCH = 12

# Keep bypassing low-degree nodes while each iteration leaves at most this fraction of the edges.
_SHRINK_RATIO_THRESHOLD = 0.9

# Maps the (node, component) assignments of a contracted graph back to the previous graph.
_UndoStep = Callable[[DataFrame], DataFrame]


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, depth) for a forest of (node, parent) rows; roots have a null parent.

    Uses pointer jumping, so depth d takes about log2(d) iterations. Nodes whose ancestor chain
    leads into a cycle get a null root and depth.
    """
    is_root = col("parent").isNull()
    initial = parents.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )
    pending_count_expr = count_if(~col("settled"))
    current, pending_count = materialize_measuring(initial, pending_count_expr)
    resolved_dfs, previous_pending_count = [], None
    # Each iteration resolves at least one node as long as any pending node can reach a root.
    while pending_count and pending_count != previous_pending_count:
        ancestors = union_all([*resolved_dfs, current]).toDF(
            "ancestor", "further", "steps", "settled"
        )
        resolved_dfs.append(current.filter("settled"))
        updated = (
            current.filter(~col("settled"))
            .drop("settled")
            .join(ancestors, "ancestor")
            .select("node", "further", col("depth") + col("steps"), "settled")
            .toDF(*initial.columns)
        )
        previous_pending_count = pending_count
        current, pending_count = materialize_measuring(updated, pending_count_expr)
    return union_all([*resolved_dfs, current]).select(
        "node",
        when(col("settled"), col("ancestor")).alias("root"),
        when(col("settled"), col("depth")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (src, dst) edges; a component's ID is a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis"): each node merges into the neighbour with the smallest hash, which shrinks any graph
    by a constant factor per iteration. The merges are then replayed in reverse order.
    """
    merges, slot = [], ScratchSlot(edges.sparkSession)
    with slot.refilling():
        edges = materialize(_to_simple_undirected(edges))
    for seed in count():
        neighbours = edges.select(
            explode_variants(
                {"node": "src", "other": "dst"}, {"node": "dst", "other": "src"}
            )
        )
        neighbour_priority, own_priority = (
            struct(_random_priority(name, seed).alias("draw"), col(name).alias("node"))
            for name in ("other", "node")
        )
        representative = least(F.min(neighbour_priority), own_priority)["node"]
        merges.append(
            materialize(
                neighbours.groupBy("node").agg(representative.alias("component"))
            )
        )
        contracted = _to_simple_undirected(_contract_edges(edges, merges[-1]))
        with slot.refilling():
            edges, edge_count = materialize_measuring(contracted, F.count("*"))
        if not edge_count:
            break
    return _apply_undo_steps(
        [partial(_undo_contraction, merge) for merge in merges[:-1]], merges[-1]
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for nodes that lie on a cycle of the directed (src, dst) edges.

    Nodes get random priorities, and label propagation finds each node's minimum-priority ancestor
    and descendant. If the two labels match, the node merges into that label's node. After
    convergence, an edge whose endpoints differ in either label cannot be on a cycle and is dropped.
    The remaining graph is searched again with new priorities. Slow convergence indicates long paths
    or chains of cycles; bypassing their nodes shortens them by a third per iteration.
    """
    edges = materialize(edges.distinct())
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    merge = materialize(nodes.withColumn("component", monotonically_increasing_id()))
    undo_steps = []
    slot = ScratchSlot(edges.sparkSession)
    converged = True
    for search_number in count(1):
        undo_steps.append(partial(_undo_contraction, merge))
        with slot.refilling():
            edges, edge_count = _prune_dead_ends(_contract_edges(edges, merge))
        previous_edge_count = math.inf
        while (
            not converged
            and 0 < edge_count <= _SHRINK_RATIO_THRESHOLD * previous_edge_count
        ):
            bypassed = _find_bypassable_node_edges(edges, seed=len(undo_steps))
            previous_edge_count = edge_count
            undo_steps.append(partial(_restore_bypassed_nodes, bypassed))
            with slot.refilling():
                edges, edge_count = materialize_measuring(
                    _bypass_nodes(edges, bypassed), F.count("*")
                )
        if not edge_count:
            break
        labels, converged = _propagate_min_labels(
            edges, search_number, max_passes=search_number * MAX_ITERATIONS_PER_SEARCH
        )
        if converged:
            edges = edges.join(labels.withColumnRenamed("node", "src"), "src").join(
                labels.withColumnRenamed("node", "dst"),
                ["dst", "upstream", "downstream"],
            )
        representative = when(col("upstream") == col("downstream"), col("upstream"))
        merge = labels.select(
            "node", coalesce(representative, "node").alias("component")
        )
    members = _apply_undo_steps(undo_steps, edges.limit(0).toDF("node", "component"))
    nontrivial_components = (
        members.groupBy("component").count().filter(col("count") > 1)
    )
    return materialize(
        skew_join(members, nontrivial_components, ["component"], "left_semi")
    )


def page_rank(edges: DataFrame, passes: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over (src, dst, weight) edges and return (node, score).

    Dangling nodes distribute their score uniformly. Edges are partitioned once, with high-degree
    nodes split across shards, so only scores are shuffled in each iteration.
    """
    edges, edge_count = materialize_measuring(edges, F.count("*"))
    endpoints = edges.select(
        explode_variants(
            {"node": "src", "sent": "weight"}, {"node": "dst", "sent": lit(None)}
        )
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("sent").alias("sent"),
        ceil(F.count("sent") / EDGES_PER_SHARD).alias("shards"),
    )
    indexed_nodes = node_stats.withColumn("id", monotonically_increasing_id())
    nodes, node_count = materialize_measuring(indexed_nodes, F.count("*"))
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    links = _shard_edges(edges, nodes, edge_count).persist()
    # A node's score is its inflow plus a uniform base score that makes all scores sum to 1.
    zero_inflows = nodes.select("id", "shards", lit(0.0).alias("inflow"))
    inflows = zero_inflows
    base_score = 1 / node_count
    slot = ScratchSlot(edges.sparkSession)
    try:
        for _ in range(passes):
            contribution = damping * (col("inflow") + base_score) * col("share")
            contributions = (
                inflows.filter(col("shards") > 0)
                .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
                .join(links, ["id", "shard"])
                .select(col("receiver").alias("id"), contribution.alias("inflow"))
            )
            next_inflows = (
                union_all([zero_inflows, contributions])
                .groupBy("id")
                .agg(F.max("shards").alias("shards"), F.sum("inflow").alias("inflow"))
            )
            with slot.refilling():
                inflows, total_inflow = materialize_measuring(
                    next_inflows, F.sum("inflow")
                )
            base_score = (1 - total_inflow) / node_count
    finally:
        links.unpersist()
    return nodes.join(inflows, "id").select(
        "node", (col("inflow") + base_score).alias("score")
    )


def _shard_edges(edges: DataFrame, nodes: DataFrame, edge_count: int) -> DataFrame:
    """Return edges as (id, shard, receiver, share), partitioned and sorted for a merge join."""
    # AQE does not coalesce the partitions of a cached plan, so set the partition count explicitly.
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, math.ceil(edge_count / EDGES_PER_SHARD))
    return (
        edges.join(nodes.withColumnRenamed("node", "src"), "src")
        .join(
            nodes.select(col("node").alias("dst"), col("id").alias("receiver")), "dst"
        )
        .select(
            "id",
            pmod(xxhash64("receiver"), "shards").alias("shard"),
            "receiver",
            (col("weight") / col("sent")).alias("share"),
        )
        .repartition(num_partitions, "id", "shard")
        .sortWithinPartitions("id", "shard")
    )


def _random_priority(node: str, seed: int) -> Column:
    """Return a seeded pseudorandom priority for a node. Collision-free for bigint node IDs."""
    return xxhash64(lit(seed), node)


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using the (node, component) mapping in `merge`."""
    edges = edges.select("src", "dst")
    for endpoint in ("src", "dst"):
        joined = skew_join(edges, merge.toDF(endpoint, "merged"), [endpoint])
        edges = joined.drop(endpoint).withColumnRenamed("merged", endpoint)
    return edges


def _apply_undo_steps(
    undo_steps: Sequence[_UndoStep], components: DataFrame
) -> DataFrame:
    """Apply the undo steps in reverse to recover the components of the original graph."""
    for undo in reversed(undo_steps):
        components = undo(components)
    return materialize(components)


def _undo_contraction(merge: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each `component` in `merge` through `components`, keeping unmatched values as is."""
    joined = merge.join(components.toDF("component", "later"), "component", "left")
    return joined.withColumn("component", coalesce("later", "component")).select(
        *merge.columns
    )


def _find_bypassable_node_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, other, inbound) edges of nodes whose bypass would not raise the edge count.

    Only nodes with a lower random priority than all their neighbours are selected, so they form an
    independent set.
    """
    incident_edges = edges.select(
        explode_variants(
            {"node": "dst", "other": "src", "inbound": lit(True)},
            {"node": "src", "other": "dst", "inbound": lit(False)},
        )
    )
    is_bypassable = count_if("inbound") * count_if(~col("inbound")) <= F.count("*")
    is_local_minimum = _random_priority("node", seed) < F.min(
        _random_priority("other", seed)
    )
    selected_nodes = (
        incident_edges.groupBy("node")
        .agg((is_bypassable & is_local_minimum).alias("chosen"))
        .filter("chosen")
    )
    return materialize(skew_join(incident_edges, selected_nodes, ["node"], "left_semi"))


def _bypass_nodes(edges: DataFrame, bypassed: DataFrame) -> DataFrame:
    """Remove each bypassed node and connect its predecessors directly to its successors."""
    predecessors = bypassed.filter("inbound").select("node", col("other").alias("src"))
    successors = bypassed.filter(~col("inbound")).select(
        "node", col("other").alias("dst")
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            bypassed.select(col("node").alias(endpoint)), endpoint, "left_anti"
        )
    shortcuts = predecessors.join(successors, "node").filter(col("src") != col("dst"))
    return shortcuts.select("src", "dst").unionByName(edges).distinct()


def _restore_bypassed_nodes(bypassed: DataFrame, components: DataFrame) -> DataFrame:
    """Add each bypassed node to the component, if any, where it has a predecessor and successor."""
    neighbours = _undo_contraction(
        bypassed.withColumnRenamed("other", "component"), components
    )
    has_both_directions = F.min("inbound") != F.max("inbound")
    restored = (
        neighbours.groupBy("node", "component")
        .agg(has_both_directions.alias("inside"))
        .filter("inside")
    )
    return materialize(components.unionByName(restored.drop("inside")))


def _to_simple_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _prune_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, duplicates and edges of source or sink nodes; return (edges, count)."""
    edges = materialize(edges.filter(col("src") != col("dst")).distinct())
    nodes_with_in_edges = edges.select(col("dst").alias("src")).distinct()
    nodes_with_out_edges = edges.select(col("src").alias("dst")).distinct()
    remaining_edges = skew_join(
        skew_join(edges, nodes_with_in_edges, ["src"], "left_semi"),
        nodes_with_out_edges,
        ["dst"],
        "left_semi",
    )
    return materialize_measuring(remaining_edges, F.count("*"))


def _propagate_min_labels(
    edges: DataFrame, seed: int, max_passes: int
) -> tuple[DataFrame, bool]:
    """Return (node, upstream, downstream) labels and whether they converged within `max_passes`.

    Each node receives labels from its neighbours and from the nodes its current labels point to.
    This pointer jumping traverses a directed path in far fewer iterations than it has edges.
    """
    directions = ("upstream", "downstream")

    def select_min_labels(candidates: DataFrame) -> DataFrame:
        def min_label(direction: str) -> Column:
            return min_by(
                direction, when(isnotnull(direction), _random_priority(direction, seed))
            )

        changed_flags = [
            min_label(direction) != F.max(when(col("is_own"), col(direction)))
            for direction in directions
        ]
        return candidates.groupBy("node").agg(
            *(min_label(direction).alias(direction) for direction in directions),
            greatest(*changed_flags).alias("improved"),
        )

    def build_message_columns(*columns: str) -> list[Column]:
        label_sources = zip(directions, columns, strict=True)
        return [
            when(col("side") == direction, col(name)).alias(direction)
            for direction, name in label_sources
        ]

    message_routes = edges.select(
        explode_variants(
            {"node": "dst", "side": lit("upstream"), "sender": "src"},
            {"node": "src", "side": lit("downstream"), "sender": "dst"},
        )
    )
    labels = message_routes.select(
        "node", *(col("node").alias(direction) for direction in directions)
    )
    messages = message_routes.select("node", *build_message_columns("sender", "sender"))
    shortcuts = explode_variants(
        *({"side": lit(direction), "sender": direction} for direction in directions)
    )
    slot = ScratchSlot(edges.sparkSession)
    for _ in range(max_passes):
        candidates = union_all([messages, labels.withColumn("is_own", lit(True))])
        with slot.refilling():
            state, changed_count = materialize_measuring(
                select_min_labels(candidates), count_if("improved")
            )
        labels = state.drop("improved")
        senders = state.withColumnRenamed("node", "sender")
        if not changed_count:
            return labels, True
        neighbour_messages = message_routes.join(senders.filter("improved"), "sender")
        shortcut_messages = labels.select("node", shortcuts).join(senders, "sender")
        messages = neighbour_messages.unionByName(shortcut_messages).select(
            "node", *build_message_columns(*directions)
        )
    return labels, False
