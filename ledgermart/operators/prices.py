"""Token prices derived from trades."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ledgermart.functions.amounts import price_per_token, safe_divide, nano_to_whole_ton
from ledgermart.functions.times import (
    DAY,
    HOUR,
    timestamp_lit,
    period_start,
    to_seconds,
    seconds_between,
    timestamp_sequence,
)
from ledgermart.operators.trades import filter_priced_trades
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.relational.keys import get_latest_parsed
from ledgermart.relational.running import as_of_join
from ledgermart.rules import Rules


def last_trade_prices(
    trades: DataFrame,
    lookback_trades: int = Rules.recent_trades,
    significant_volume: int = Rules.significant_volume,
) -> DataFrame:
    """Compute each token's total volume and the volume-weighted price of its latest buys and sells.

    Prices are in nanoTON per raw token unit.
    """
    ticks = _aggregate_ticks(trades)
    prices = _compute_prices(
        _get_latest_ticks(ticks, ["token"], lookback_trades), ticks, ["token"]
    )
    return prices.withColumn(
        "significant", col("direct_volume_ton") > significant_volume
    )


def compute_hourly_last_trade_prices(
    trades: DataFrame, end_time: datetime, lookback_trades: int = Rules.recent_trades
) -> DataFrame:
    """Compute `last_trade_prices` over 24-hour windows ending on each hour (`as_of`) up to `end_time`.

    Each hour is pre-aggregated to its volume and latest ticks, so only those rows, rather than the
    raw trades, are replicated across the 24 sliding windows that contain the hour.
    """
    hour_end = ceil(unix_seconds("swap_time") / to_seconds(HOUR)) * to_seconds(HOUR)
    ticks = _aggregate_ticks(trades).withColumn("hour_end", timestamp_seconds(hour_end))
    closing_ticks = _get_latest_ticks(ticks, ["hour_end", "token"], lookback_trades)
    volumes = ticks.groupBy("hour_end", "token").agg(
        F.sum("amount_ton").alias("amount_ton")
    )

    def explode_windows(hourly: DataFrame) -> DataFrame:
        windowed = hourly.withColumn(
            "as_of", explode(timestamp_sequence("hour_end", HOUR, DAY // HOUR))
        )
        return windowed.filter(col("as_of") <= timestamp_lit(end_time))

    keys = ["as_of", "token"]
    latest_ticks = _get_latest_ticks(
        explode_windows(closing_ticks), keys, lookback_trades
    )
    return _compute_prices(latest_ticks, explode_windows(volumes), keys)


def compute_hourly_candles(trades: DataFrame) -> DataFrame:
    """Compute OHLCV candles and the volume-weighted mean price for each token and hour with trades."""
    price = safe_divide("amount_ton", "amount_token")
    sort_key = struct("swap_time", "msg_id")
    return (
        filter_priced_trades(trades)
        .groupBy("token", period_start("swap_time", HOUR).alias("hour_start"))
        .agg(
            min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, sort_key).alias("close_price"),
            safe_divide(F.sum("amount_ton"), F.sum("amount_token")).alias("mean_price"),
            F.sum("amount_ton").alias("volume_nano"),
            count("*").alias("trades"),
        )
    )


def compute_quote_spreads(
    quotes: DataFrame, trades: DataFrame, masters: DataFrame
) -> DataFrame:
    """Compare each CEX quote with the token's latest DEX trade in the preceding 24 hours."""
    trade_prices = filter_priced_trades(trades).select(
        col("token").alias("address"),
        "swap_time",
        "msg_id",
        safe_divide("amount_ton", "amount_token").alias("price_raw"),
    )
    quoted_trades = skew_join(
        trade_prices, quotes.select("address").distinct(), ["address"], "left_semi"
    )
    matched = as_of_join(
        quotes,
        quoted_trades,
        ["address"],
        at="check_time",
        since="swap_time",
        tiebreak="msg_id",
    )
    is_fresh = seconds_between("swap_time", "check_time") < to_seconds(DAY)
    dex_price = when(is_fresh, price_per_token("price_raw", "decimals"))
    return skew_join(
        matched, get_latest_parsed(masters, "decimals"), ["address"], "left"
    ).select(
        "platform",
        "pair_name",
        "check_time",
        "address",
        col("price").alias("cex_price"),
        when(is_fresh, col("swap_time")).alias("swap_time"),
        dex_price.alias("dex_price"),
        safe_divide("price", dex_price).alias("price_ratio"),
    )


def _aggregate_ticks(trades: DataFrame) -> DataFrame:
    """Aggregate trades by token, direction and second to bound the row count of heavily traded tokens."""
    return trades.groupBy("token", "direction", "swap_time").agg(
        count("*").alias("trades"),
        F.sum("amount_ton").alias("amount_ton"),
        F.sum("amount_token").alias("amount_token"),
    )


def _get_latest_ticks(
    ticks: DataFrame, keys: Sequence[str], lookback_trades: int
) -> DataFrame:
    """Return the ticks that contain the latest `lookback_trades` trades per key and direction.

    The row number filter is logically redundant, but lets Spark prune older ticks before the shuffle.
    """
    window = Window.partitionBy(*keys, "direction").orderBy(desc("swap_time"))
    return (
        ticks.withColumn("place", row_number().over(window))
        .filter(col("place") <= lookback_trades)
        .withColumn("later_trades", F.sum("trades").over(window) - col("trades"))
        .filter(col("later_trades") < lookback_trades)
        .select(*ticks.columns)
    )


def _compute_prices(
    latest_ticks: DataFrame, volumes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined = union_all(
        [latest_ticks, volumes.select(*keys, col("amount_ton").alias("volume"))]
    )
    return combined.groupBy(*keys).agg(
        safe_divide(F.sum("amount_ton"), F.sum("amount_token")).alias("price_raw"),
        F.sum("trades").alias("trades_used"),
        nano_to_whole_ton(F.sum("volume")).alias("direct_volume_ton"),
    )
