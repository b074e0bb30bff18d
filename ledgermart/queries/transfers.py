"""Queries for token transfers and swap detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import resolve_as_of
from ledgermart.operators import routing, swaps, transfers
from ledgermart.plans.marts import Marts
from ledgermart.sources.inputs import Source


def token_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return successful transfers with their token. Swaps and balances are derived from these."""
    return Marts(spark, source).transfers


def token_active_owners_24h(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the exact number of owners who sent or received each token in the last 24 hours."""
    marts = Marts(spark, source)
    return transfers.count_active_owners(
        marts.operations, marts.wallet_tokens, resolve_as_of(as_of)
    )


def token_supply_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each token's daily mints, burns and cumulative supply."""
    marts = Marts(spark, source)
    return transfers.compute_daily_supply(marts.operations, marts.wallet_tokens)


def swap_leg_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find all candidate swap leg pairs: a transfer into a pool and a later transfer out."""
    return routing.find_leg_pairs(Marts(spark, source).pool_legs)


def ranked_swap_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the paired legs within each trace to show why a pair is or is not a swap."""
    return routing.rank_paired_legs(Marts(spark, source).pool_legs)


def routed_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Detect token-to-token swaps from adjacent legs. Multi-hop traces yield one swap per hop."""
    return swaps.routed_swaps(Marts(spark, source).pool_legs)


def direct_sell_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Detect token-to-TON swaps by traversing messages forward to the payout."""
    marts = Marts(spark, source)
    return swaps.detect_direct_sells(
        marts.pool_legs, *marts.chain, marts.registry
    ).distinct()


def direct_buy_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Detect TON-to-token swaps by traversing messages backward to the buyer's payment."""
    marts = Marts(spark, source)
    fee = marts.rules.purchase_fee
    return swaps.detect_direct_buys(
        marts.pool_legs, *marts.chain, marts.registry, fee
    ).distinct()
