"""Queries for trader behavior."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators import traders
from ledgermart.plans.marts import Marts
from ledgermart.sources.inputs import Source


def swap_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return multi-hop swap routes within a trace, with the profit of cyclic routes."""
    marts = Marts(spark, source)
    return traders.build_routes(marts.dex_swaps, marts.operations)


def round_trip_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each token's volume from matching buys and sells by one owner within minutes."""
    return traders.compute_round_trip_volumes(Marts(spark, source).direct_trades)


def trader_realized_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cost basis and proceeds per trader and token using FIFO matching."""
    return traders.compute_realized_gains(Marts(spark, source).direct_trades)


def trader_retention_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly trader retention per platform, with cohorts based on first trading week."""
    return traders.compute_weekly_retention(Marts(spark, source).dex_swaps)
