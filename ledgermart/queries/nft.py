"""Queries for NFT ownership, collections and trading rings."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators import networks, nft
from ledgermart.plans.marts import Marts
from ledgermart.sources.inputs import Inputs, Source


def nft_ownership_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each NFT's ownership periods, attributing items in sale contracts to the seller."""
    inputs = Inputs.of(spark, source)
    return nft.build_ownership_periods(inputs["nft_contracts"], inputs["nft_transfers"])


def nft_collection_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each collection's size, owners, floor price and sales."""
    marts = Marts(spark, source)
    return nft.compute_collection_stats(marts.nft_owners, marts.nft_deals)


def nft_trading_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of accounts whose NFT sales form cycles, with each group's internal volume."""
    return networks.find_trading_rings(Marts(spark, source).nft_deals)
