"""Market volumes by token and platform, and the ranked token list."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    timestamp_seconds,
)

from ledgermart.functions.amounts import (
    coalesce_zero,
    price_per_token,
    safe_divide,
    total,
    nano_to_whole_ton,
)
from ledgermart.functions.times import (
    DAY,
    age_seconds,
    timestamp_lit,
    to_seconds,
    seconds_between,
)
from ledgermart.relational.joins import skew_join
from ledgermart.relational.keys import get_latest_parsed
from ledgermart.relational.running import with_descending_rank
from ledgermart.rules import Rules
from ledgermart.sinks.scratch import materialize


def volume_ranks(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rank tokens with on-chain trades by their combined DEX and CEX volume."""
    dex_volumes = trades.groupBy("token").agg(
        nano_to_whole_ton(total("amount_ton")).alias("dex_volume_ton")
    )
    cex_volumes = quotes.groupBy(col("address").alias("token")).agg(
        F.sum("market_volume_ton_24").alias("cex_volume_ton")
    )
    volumes = (
        dex_volumes.join(cex_volumes, "token", "left")
        .withColumn("cex_volume_ton", coalesce_zero("cex_volume_ton"))
        .withColumn("market_volume_ton", col("dex_volume_ton") + col("cex_volume_ton"))
    )
    return with_descending_rank(
        materialize(volumes), "market_volume_ton", "market_volume_rank"
    )


def platform_volumes(
    trades: DataFrame, quotes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return (build_time, venue, platform, market_volume_ton) for each DEX and CEX."""
    dex_volumes = trades.groupBy(lit("dex").alias("venue"), "platform").agg(
        nano_to_whole_ton(total("amount_ton")).alias("market_volume_ton")
    )
    cex_volumes = quotes.groupBy(lit("cex").alias("venue"), "platform").agg(
        F.sum("market_volume_ton_24").alias("market_volume_ton")
    )
    return dex_volumes.unionByName(cex_volumes).select(
        timestamp_lit(as_of).alias("build_time"), "*"
    )


def get_creation_times(
    tokens: DataFrame, messages: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return (token, creation_time), using the send time of the first message to each token `address`."""
    sent_messages = messages.select(
        col("destination").alias("address"), col("out_tx_id").alias("tx_id")
    )
    return (
        sent_messages.join(tokens.select("address"), "address", "left_semi")
        .join(transactions, "tx_id")
        .groupBy(col("address").alias("token"))
        .agg(timestamp_seconds(F.min("utime")).alias("creation_time"))
    )


def summarize_launches(
    creation_times: DataFrame, listed: DataFrame, swaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize age, first-day trading and rank for each token in `creation_times` or `listed`."""
    token = explode(array_distinct(array("swap_src_token", "swap_dst_token"))).alias(
        "token"
    )
    token_swaps = swaps.select(token, "swap_time", "swap_src_owner")
    first_swaps = token_swaps.groupBy("token").agg(
        F.min("swap_time").alias("first_swap_time")
    )
    first_day_stats = (
        skew_join(token_swaps, first_swaps, ["token"])
        .filter(seconds_between("first_swap_time", "swap_time") < to_seconds(DAY))
        .groupBy("token", "first_swap_time")
        .agg(
            count("*").alias("first_day_swaps"),
            count_distinct("swap_src_owner").alias("first_day_traders"),
        )
    )
    ranks = listed.select(col("address").alias("token"), "market_volume_rank")
    seconds_to_first_swap = seconds_between("creation_time", "first_swap_time").cast(
        "bigint"
    )
    return (
        creation_times.join(ranks, "token", "full")
        .join(first_day_stats, "token", "left")
        .select(
            "token",
            "market_volume_rank",
            "creation_time",
            age_seconds("creation_time", as_of).alias("since_creation"),
            "first_swap_time",
            seconds_to_first_swap.alias("seconds_to_first_swap"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("first_day_swaps", "first_day_traders")
            ),
        )
    )


def build_top_tokens(
    ranks: DataFrame,
    prices: DataFrame,
    masters: DataFrame,
    creation_times: DataFrame,
    holders: DataFrame,
    active_owners: DataFrame,
    as_of: datetime,
    volume_threshold: int = Rules.listed_above_volume,
    rank_threshold: int = Rules.listed_above_rank,
) -> DataFrame:
    """Build a snapshot of the top-token list, dropping tokens missing from any input."""
    metadata = get_latest_parsed(masters, "symbol", "decimals").withColumnRenamed(
        "address", "token"
    )
    top_tokens = ranks.filter(
        (col("market_volume_ton") > volume_threshold)
        | (col("market_volume_rank") > rank_threshold)
    )
    for lookup in (metadata, prices, creation_times, holders, active_owners):
        top_tokens = top_tokens.join(lookup, "token")
    return top_tokens.select(
        timestamp_lit(as_of).alias("build_time"),
        col("token").alias("address"),
        "creation_time",
        "symbol",
        price_per_token("price_raw", "decimals").alias("price"),
        "market_volume_ton",
        "market_volume_rank",
        "active_owners_24",
        "total_holders",
    )


def summarize_platforms(trades: DataFrame, pool_values: DataFrame) -> DataFrame:
    """Compute volume, trader count, pool count, TVL and turnover for each DEX platform."""
    trade_stats = (
        trades.dropna(subset=["platform"])
        .groupBy("platform")
        .agg(
            nano_to_whole_ton(F.sum("amount_ton")).alias("market_volume_ton"),
            count_distinct("swap_owner").alias("traders"),
        )
    )
    pool_stats = (
        pool_values.dropna(subset=["platform"])
        .groupBy("platform")
        .agg(count("*").alias("pools"), F.sum("tvl_ton").alias("tvl_ton"))
    )
    platform_stats = trade_stats.join(pool_stats, "platform", "full").fillna(0)
    return platform_stats.withColumn(
        "turnover", safe_divide("market_volume_ton", "tvl_ton")
    )
