"""Queries for wallet balances and token holders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import last_full_date, resolve_as_of
from ledgermart.operators import balances, holders, sketches
from ledgermart.plans.marts import Marts
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.inputs import Source


def wallet_latest_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest known on-chain state of each token wallet."""
    return balances.latest_states(Marts(spark, source).wallet_states).drop(
        "all_states_balance"
    )


def balance_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the signed ledger entries for each balance: stored states and subsequent postings."""
    marts = Marts(spark, source)
    return balances.build_ledger(
        marts.wallet_states, marts.latest_states, marts.postings
    )


def token_holder_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact number of current holders of each token."""
    return holders.count_holders(Marts(spark, source).jetton_balances)


def holder_backfill_daily(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Compute end-of-day holder counts per token to backfill missing build history."""
    marts = Marts(spark, source)
    postings = marts.postings = materialize(marts.postings.drop("type", "ref_id"))
    last_date = last_full_date(resolve_as_of(as_of))
    return holders.compute_holder_history(
        marts.jetton_balances, postings, last_date, days
    )


def holder_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each token's top-holder share and the fewest holders needed for a majority."""
    return holders.compute_concentration(
        holders.compute_holdings(Marts(spark, source).jetton_balances)
    )


def owner_portfolio_values(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Value each owner's token holdings in TON at pool prices."""
    marts = Marts(spark, source, as_of)
    marts.jetton_balances = materialize(marts.jetton_balances)
    holdings = holders.compute_holdings(marts.jetton_balances)
    return holders.compute_portfolio_values(holdings, marts.pool_prices, marts.registry)


def approx_holder_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find token pairs with a high estimated holder overlap."""
    return sketches.estimate_holder_overlaps(
        holders.compute_holdings(Marts(spark, source).jetton_balances)
    )
