"""Queries for liquidity pool assets, reserves, prices and TVL."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY, last_full_date
from ledgermart.operators import (
    pools,
    readings,
    reserves,
    routing,
    swaps,
    transfers,
    valuation,
)
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.inputs import Source


def pool_state_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pool contracts whose reserves must be read, with their latest code and storage."""
    return Marts(spark, source).state_requests


def pool_reserves_daily(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Resample each pool's irregular reserve readings into a gap-filled daily series."""
    marts = Marts(spark, source, as_of)
    return readings.compute_daily_reserves(
        marts.pool_readings, last_full_date(marts.as_of)
    )


def pool_token_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all tokens sent to each listed pool to show spam ranking close to its real assets."""
    return reserves.with_activity_rank(Marts(spark, source).received_tokens)


def pool_token_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each listed pool's asset pair from its inbound transfers."""
    return Marts(spark, source).pool_pairs


def pool_ton_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the TON balance of each TON pool, rolled forward from its latest state."""
    return Marts(spark, source).pool_coins


def pair_swap_counts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count swap traces per token pair over the last 30 days to identify liquid pairs."""
    return Marts(spark, source, as_of).pair_swap_counts


def pool_token_prices(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Derive token prices from the reserves of liquid pools, at most two hops from TON."""
    return Marts(spark, source, as_of).pool_prices


def token_price_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Derive token prices from pool reserves, with no limit on the number of hops from TON."""
    marts = Marts(spark, source)
    min_liquidity = marts.rules.min_pricing_worth
    return valuation.propagate_prices(
        marts.dex_pool_balances, marts.registry, min_liquidity
    )


def pool_tvl_by_symbol(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each pool's TVL, with token symbols in place of token addresses."""
    marts = Marts(spark, source, as_of)
    tvl_with_symbols = valuation.with_symbols(
        marts.pool_values, marts.inputs["jetton_master"]
    )
    return tvl_with_symbols.select(
        "address", "platform", "symbol_a", "symbol_b", "tvl_ton"
    )


def pool_volume_24h(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute 24-hour volume, traders and turnover per pool, including pools behind a router."""
    marts = Marts(spark, source, as_of, kept=("wallet_tokens", "last_day_swaps"))
    recent_operations = transfers.filter_operations_after(
        marts.operations, marts.as_of - DAY
    )

    def detect_recent_swaps() -> DataFrame | None:
        """Run swap detection once for 24-hour trades, liquid pairs and router traversal."""
        if any(map(marts.has, ("dex_swaps", "checked_swaps", "last_day_swaps"))):
            return None
        start = marts.as_of - max(DAY, marts.rules.liquidity_days * DAY)
        result = marts.detect_since(
            start,
            followed=pools.find_router_transfer_ids(recent_operations, marts.registry),
        )
        # This query never reads swaps before `start`, so this subset can replace the full mart.
        marts.dex_swaps = result.swaps.rows
        return result.onward

    downstream_hops, _ = run_in_parallel(
        spark, [detect_recent_swaps, partial(marts.prepare, "dex_pool_balances")]
    )
    marts.prepare("last_day_trades", "pool_values")
    masters = marts.inputs["jetton_master"]
    swap_pools = pools.resolve_swap_pools(
        marts.last_day_swaps,
        recent_operations,
        *marts.chain,
        masters,
        marts.registry,
        downstream_hops
    )
    return pools.compute_pool_volumes(
        marts.last_day_trades, swap_pools, marts.pool_values
    )


def pool_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate token-to-token pools and the swaps missed for unregistered ones."""
    marts = Marts(spark, source)
    token_transfers = materialize(marts.transfers)
    paired_leg_ids = routing.find_paired_in_leg_ids(
        materialize(swaps.pool_legs(token_transfers, marts.registry))
    )
    reciprocated_transfers = pools.find_reciprocated_transfers(
        token_transfers, marts.registry
    )
    return pools.find_pool_candidates(
        reciprocated_transfers, paired_leg_ids, marts.registry
    )
