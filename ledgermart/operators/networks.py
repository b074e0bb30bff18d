"""Graph analytics on chain data: message traces, owner networks and NFT trading rings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ledgermart.functions.amounts import total
from ledgermart.relational import graphs
from ledgermart.relational.joins import skew_join, with_membership

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def message_traces(messages: DataFrame) -> DataFrame:
    """Return each message's trace root and its depth in the trace.

    `from_outside` is false when the trace is truncated by a missing message.
    """
    parents = (
        messages.filter(col("in_tx_id").isNotNull())
        .groupBy(col("in_tx_id").alias("out_tx_id"))
        .agg(F.min("msg_id").alias("parent"))
    )
    nodes = messages.select(col("msg_id").alias("node"), "out_tx_id")
    external_nodes = nodes.filter(col("out_tx_id").isNull()).select("node")
    emitted_nodes = skew_join(nodes.dropna(), parents, ["out_tx_id"], "left").select(
        "node", "parent"
    )
    traces = graphs.find_forest_roots(
        emitted_nodes.unionByName(external_nodes, allowMissingColumns=True)
    )
    return with_membership(traces, "root", external_nodes, "from_outside").select(
        col("node").alias("msg_id"),
        col("root").alias("root_msg_id"),
        "depth",
        when(col("root").isNotNull(), col("from_outside")).alias("from_outside"),
    )


def filter_peer_transfers(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep transfers between two distinct owners, neither of which is in the registry."""
    peer_transfers = transfers.filter(col("source_owner") != col("destination_owner"))
    for key in ("source_owner", "destination_owner"):
        peer_transfers = peer_transfers.join(
            registry.select(col("address").alias(key)), key, "left_anti"
        )
    return peer_transfers


def find_owner_clusters(transfers: DataFrame) -> DataFrame:
    """Cluster each token's owners by the connected components of its transfer graph."""

    def make_node(owner_col: str) -> Column:
        return struct(
            col("jetton_master").alias("token"), col(owner_col).alias("owner")
        )

    edges = transfers.select(
        make_node("source_owner").alias("src"),
        make_node("destination_owner").alias("dst"),
    )
    members = graphs.connected_components(edges).select(
        "node.*", col("component.owner").alias("anchor")
    )
    clusters = members.groupBy("token", "anchor").agg(
        F.min("owner").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["token", "anchor"]).drop("anchor")


def owner_influence(
    transfers: DataFrame,
    iterations: int = PAGE_RANK_ITERATIONS,
    damping: float = PAGE_RANK_DAMPING,
) -> DataFrame:
    """Return (owner, score) from PageRank across all tokens, weighting edges by transfer count."""
    edges = (
        transfers.groupBy("source_owner", "destination_owner")
        .count()
        .toDF("src", "dst", "weight")
    )
    return graphs.page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "owner"
    )


def find_trading_rings(deals: DataFrame) -> DataFrame:
    """Find accounts in trading rings, with each ring's internal deal count and volume.

    A ring is a strongly connected component of the seller-to-buyer graph.
    """
    members = graphs.strongly_connected_components(
        deals.select("seller", "buyer").toDF("src", "dst")
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    ring_deal_stats = (
        deals.join(members.withColumnRenamed("node", "seller"), "seller")
        .join(members.withColumnRenamed("node", "buyer"), ["buyer", "component"])
        .groupBy("component")
        .agg(count("*").alias("ring_deals"), total("price").alias("ring_volume_nano"))
    )
    enriched_members = skew_join(
        members, rings.join(ring_deal_stats, "component"), ["component"]
    )
    return enriched_members.drop("component").withColumnRenamed("node", "account")
