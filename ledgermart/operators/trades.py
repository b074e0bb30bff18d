"""Convert swaps into single-token buy and sell trades valued in TON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgermart.relational.frames import explode_variants
from ledgermart.sources.registry import with_coin_flags

_TRADE_COLUMNS = [
    "msg_id",
    "direction",
    "platform",
    "swap_time",
    "swap_owner",
    "token",
    "amount_token",
]


def explode_trade_sides(swaps: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode each swap into a sell of its source token and a buy of its destination token.

    The `counter_` columns describe the opposite side, which is used to value the trade.
    """

    def build_side(
        direction: str, side: str, counter_side: str
    ) -> dict[str, Column | str]:
        return {
            "direction": lit(direction),
            "token": f"swap_{side}_token",
            "amount_token": f"swap_{side}_amount",
            "is_coin": f"{side}_is_coin",
            "counter_token": f"swap_{counter_side}_token",
            "counter_amount": f"swap_{counter_side}_amount",
            "counter_is_coin": f"{counter_side}_is_coin",
        }

    flagged_swaps = with_coin_flags(
        swaps, registry, src_is_coin="swap_src_token", dst_is_coin="swap_dst_token"
    )
    return flagged_swaps.select(
        "msg_id",
        "platform",
        "swap_time",
        col("swap_src_owner").alias("swap_owner"),
        explode_variants(
            build_side("sell", "src", "dst"), build_side("buy", "dst", "src")
        ),
    )


def direct_trades(trade_sides: DataFrame) -> DataFrame:
    """Return trades against native or wrapped TON, with `amount_ton` in nanoTON."""
    amount_ton = col("counter_amount").alias("amount_ton")
    return trade_sides.filter("counter_is_coin").select(*_TRADE_COLUMNS, amount_ton)


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep direct trades where both amounts are positive, so a price can be derived."""
    return trades.filter((col("amount_token") > 0) & (col("amount_ton") > 0))


def compute_trade_values(trade_sides: DataFrame, prices: DataFrame) -> DataFrame:
    """Return direct trades plus token-to-token trades valued at the counter token's latest price.

    Only prices flagged as `significant` are used to value token-to-token trades.
    """
    counter_prices = prices.filter("significant").select(
        col("token").alias("counter_token"), "price_raw", "significant"
    )
    is_direct = col("counter_is_coin")
    amount = col("counter_amount").cast("double")
    amount_ton = when(is_direct, amount).otherwise(F.round(amount * col("price_raw")))
    return (
        trade_sides.join(counter_prices, "counter_token", "left")
        .filter(is_direct | (col("significant") & ~col("is_coin")))
        .select(
            *_TRADE_COLUMNS,
            amount_ton.alias("amount_ton"),
            (~is_direct).alias("indirect"),
        )
    )
