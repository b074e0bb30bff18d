"""Queries for trades, prices, volumes and exchange quotes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import resolve_as_of
from ledgermart.operators import market, prices, reports, sketches
from ledgermart.plans.marts import Marts
from ledgermart.sources.inputs import Inputs, Source


def direct_trades(spark: SparkSession, source: Source) -> DataFrame:
    """Return all swaps against native or wrapped TON as token buys and sells."""
    return Marts(spark, source).direct_trades


def last_trade_prices(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Price tokens from their latest trades and flag those with enough volume to price others."""
    return Marts(spark, source, as_of).last_prices


def trades_in_ton_24h(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Value the last 24 hours of swaps in TON, using the counter asset for token-to-token swaps."""
    return Marts(spark, source, as_of).last_day_trades


def cex_latest_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quotes from the latest poll of each exchange in one table."""
    return Marts(spark, source).latest_quotes


def token_volume_ranks(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all traded tokens by combined DEX and CEX 24-hour volume."""
    return Marts(spark, source, as_of).volume_ranks


def token_creation_times(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each token's creation time from its first inbound message."""
    marts = Marts(spark, source)
    return market.get_creation_times(marts.inputs["jetton_master"], *marts.chain)


def token_launch_report(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each token's age, early trading activity and published rank to highlight launches."""
    marts = Marts(spark, source, as_of)
    creation_times = token_creation_times(spark, marts.inputs)
    top_tokens = reports.top_list(marts.inputs["earlier_builds"], marts.as_of)
    return market.summarize_launches(
        creation_times, top_tokens, marts.dex_swaps, marts.as_of
    )


def token_candles_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute hourly OHLCV candles for each token across all platforms."""
    return prices.compute_hourly_candles(Marts(spark, source).direct_trades)


def cex_dex_price_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each CEX quote with the last on-chain trade to find price spreads and bad quotes."""
    marts = Marts(spark, source)
    marts.prepare("exchange_quotes", "direct_trades")
    masters = marts.inputs["jetton_master"]
    return prices.compute_quote_spreads(
        marts.exchange_quotes, marts.direct_trades, masters
    )


def approx_trade_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate trade size quantiles per platform and token."""
    return sketches.compute_trade_size_quantiles(Marts(spark, source).direct_trades)


def dex_platform_overview(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize volume, TVL and traders for each DEX platform."""
    marts = Marts(spark, source, as_of)
    marts.prepare("last_day_trades", "pool_values")
    return market.summarize_platforms(marts.last_day_trades, marts.pool_values)


def latest_platform_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest published 24-hour volume per platform, with the market total."""
    return reports.latest_platform_volumes(Inputs.of(spark, source)["earlier_builds"])


def price_history_hourly(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    address: str | None = None,
) -> DataFrame:
    """Return up to a week of hourly price and volume history for one token or all tokens.

    `end_time` defaults to `as_of`, and `start_time` defaults to one week before `end_time`.
    """
    builds = Inputs.of(spark, source)["earlier_builds"]
    return reports.get_price_history(
        builds, end_time or resolve_as_of(as_of), start_time, address
    )
