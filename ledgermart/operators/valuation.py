"""Token prices from pool reserves, and the total value locked (TVL) in each pool."""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    when,
)

from ledgermart.constants import COIN
from ledgermart.functions.amounts import safe_divide, nano_to_whole_ton
from ledgermart.functions.times import timestamp_lit
from ledgermart.relational.frames import explode_variants, union_all
from ledgermart.relational.joins import skew_join
from ledgermart.relational.keys import get_latest_parsed
from ledgermart.rules import Rules
from ledgermart.sinks.scratch import materialize, materialize_measuring
from ledgermart.sources.registry import coin_tokens, with_coin_flags


def pair_swap_counts(swaps: DataFrame) -> DataFrame:
    """Count distinct traces per unordered token pair, emitting a row for each ordering."""
    token_columns = ["swap_src_token", "swap_dst_token"]
    counter_token = when(col("jetton_a") == col("low"), col("high")).otherwise(
        col("low")
    )
    return (
        swaps.groupBy(
            least(*token_columns).alias("low"), greatest(*token_columns).alias("high")
        )
        .agg(count_distinct("originated_msg_id").alias("swaps_cnt"))
        .withColumn("jetton_a", explode(array_distinct(array("low", "high"))))
        .select("jetton_a", counter_token.alias("jetton_b"), "swaps_cnt")
    )


def compute_reserve_prices(
    reserves: DataFrame,
    swap_counts: DataFrame,
    registry: DataFrame,
    swap_count_threshold: int = Rules.liquid_swaps,
    min_reserve_value: int = Rules.min_pricing_worth,
) -> DataFrame:
    """Price `jetton_a` of liquid pools against TON, or indirectly via a directly priced token."""
    liquid_pairs = swap_counts.filter(col("swaps_cnt") > swap_count_threshold)
    flagged_pools = with_coin_flags(reserves, registry, against_coin="jetton_b")
    liquid_pools = materialize(
        flagged_pools.join(liquid_pairs, ["jetton_a", "jetton_b"], "left_semi")
    )
    direct_prices = (
        liquid_pools.filter("against_coin")
        .groupBy("jetton_a")
        .agg(F.sum("balance_b").alias("coins"), F.sum("balance_a").alias("units"))
        .filter(col("coins") > min_reserve_value)
        .select("jetton_a", safe_divide("coins", "units").alias("direct"))
    )
    indirect_prices = skew_join(
        liquid_pools, direct_prices.toDF("jetton_b", "price_b"), ["jetton_b"]
    ).select(
        "jetton_a",
        (safe_divide("balance_b", "balance_a") * col("price_b")).alias("indirect"),
    )
    return (
        union_all([direct_prices, indirect_prices])
        .groupBy(col("jetton_a").alias("token"))
        .agg(
            coalesce(F.max("direct"), avg("indirect")).alias("price_raw"),
            when(F.count("direct") > 0, "direct")
            .otherwise("indirect")
            .alias("price_source"),
        )
    )


def pool_values(
    reserves: DataFrame, prices: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute a snapshot of pool TVL in whole TON, excluding pools that cannot be priced.

    Both sides of a pool have equal value, so if only one is priced, its value is doubled. A TON
    reserve takes precedence over token prices and is valued exactly.
    """
    pools = with_coin_flags(
        reserves, registry, a_is_coin="jetton_a", b_is_coin="jetton_b"
    )
    for side in "ab":
        side_prices = prices.select("token", "price_raw").toDF(
            f"jetton_{side}", f"price_{side}"
        )
        pools = pools.join(side_prices, f"jetton_{side}", "left")
    coin_reserve = when(col("b_is_coin"), col("balance_b")).when(
        col("a_is_coin"), col("balance_a")
    )
    value_a, value_b = (col(f"balance_{side}") * col(f"price_{side}") for side in "ab")
    estimated_tvl = coalesce(value_a + value_b, 2 * value_a, 2 * value_b)
    return pools.select(
        timestamp_lit(as_of).alias("build_time"),
        "platform",
        "address",
        "jetton_a",
        "jetton_b",
        coalesce(
            nano_to_whole_ton(2 * coin_reserve), nano_to_whole_ton(estimated_tvl)
        ).alias("tvl_ton"),
    ).dropna(subset=["tvl_ton"])


def with_symbols(pools: DataFrame, masters: DataFrame) -> DataFrame:
    """Add `symbol_a` and `symbol_b`, the current symbols of a pool's tokens."""
    symbols = get_latest_parsed(masters, "symbol")
    for side in "ab":
        token_col = f"jetton_{side}"
        symbol_col = f"symbol_{side}"
        pools = skew_join(
            pools, symbols.toDF(token_col, symbol_col), [token_col], "left"
        ).withColumn(
            symbol_col, when(col(token_col) == COIN, COIN).otherwise(col(symbol_col))
        )
    return pools


def propagate_prices(
    reserves: DataFrame,
    registry: DataFrame,
    min_reserve_value: int = Rules.min_pricing_worth,
) -> DataFrame:
    """Propagate prices from TON through the pool graph breadth-first, with no hop limit."""

    def build_edge(src_side: str, dst_side: str) -> dict[str, str]:
        return {
            "via": f"jetton_{src_side}",
            "via_units": f"balance_{src_side}",
            "token": f"jetton_{dst_side}",
            "units": f"balance_{dst_side}",
        }

    edges = reserves.select(
        explode_variants(build_edge("a", "b"), build_edge("b", "a"))
    )
    levels = [coin_tokens(registry).withColumn("price_raw", lit(1.0))]
    for hops in count(1):
        priced_tokens = union_all(level.select("token") for level in levels)
        frontier = levels[-1].select(col("token").alias("via"), "price_raw")
        new_prices = (
            edges.join(frontier, "via")
            .withColumn("worth", col("via_units") * col("price_raw"))
            .filter(col("worth") > min_reserve_value)
            .groupBy("token")
            .agg(
                lit(hops).cast("bigint").alias("hops"),
                safe_divide(F.sum("worth"), F.sum("units")).alias("price_raw"),
                F.count("*").alias("pools_used"),
            )
            .join(priced_tokens, "token", "left_anti")
        )
        level, row_count = materialize_measuring(new_prices, F.count("*"))
        levels.append(level)
        if not row_count:
            break
    return union_all(levels[1:])
