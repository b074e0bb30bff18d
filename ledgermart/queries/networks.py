"""Graph queries over messages and owner-to-owner transfers."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators import networks, sketches
from ledgermart.plans.marts import Marts
from ledgermart.sources.inputs import Inputs, Source


def message_traces(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each message's trace and depth, with no depth limit."""
    return networks.message_traces(Inputs.of(spark, source)["chain_messages"])


def approx_busiest_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the accounts with the most inbound messages to discover unregistered pools and bots."""
    inputs = Inputs.of(spark, source)
    return sketches.find_heavy_hitter_accounts(
        inputs["chain_messages"], inputs["market_registry"]
    )


def token_owner_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster each token's owners by transfers between them to show how many are independent."""
    marts = Marts(spark, source)
    return networks.find_owner_clusters(
        networks.filter_peer_transfers(marts.transfers, marts.registry)
    )


def owner_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute owner PageRank on the transfer graph to identify hubs such as exchanges."""
    marts = Marts(spark, source)
    return networks.owner_influence(
        networks.filter_peer_transfers(marts.transfers, marts.registry)
    )
