"""Trader analytics: swap routes, round trips, realized gains and cohort retention."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from ledgermart.functions.amounts import clamp, coalesce_zero, safe_divide, total
from ledgermart.functions.times import to_seconds, week_start
from ledgermart.operators.trades import filter_priced_trades
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join
from ledgermart.relational.running import (
    BLOCK_COLUMN,
    Scan,
    assign_range_blocks,
    scan_groups,
)
from ledgermart.sinks.scratch import materialize

# A buy and a sell form a round trip if they fall within this time window and their amounts
# differ by at most this percentage of the larger one.
ROUND_TRIP_WINDOW = timedelta(seconds=600)
ROUND_TRIP_TOLERANCE_PERCENT = 5

_POSITION_KEY = ["swap_owner", "token"]


def build_routes(swaps: DataFrame, operations: DataFrame) -> DataFrame:
    """Combine each owner's swaps in a trace into a route and compute the gain of circular routes.

    Hops are pre-aggregated within blocks, so only the platform list is collected for a whole route.
    """
    route_key = ["originated_msg_id", "owner"]
    order_by = ["created_lt", "msg_id"]
    owner_swaps = swaps.withColumnRenamed("swap_src_owner", "owner")
    multi_hop_routes = owner_swaps.groupBy(*route_key).count().filter(col("count") > 1)
    hops = (
        skew_join(owner_swaps, multi_hop_routes, route_key, "left_semi")
        .join(operations.select(*order_by).distinct(), "msg_id")
        .select(
            *route_key,
            *order_by,
            array("platform").alias("platforms"),
            col("swap_src_token").alias("first_token"),
            col("swap_src_amount").alias("given"),
            col("swap_dst_token").alias("last_token"),
            col("swap_dst_amount").alias("got"),
            lit(True).alias("chained"),
        )
    )
    segments = _merge_route_segments(
        assign_range_blocks(hops, route_key, order_by), [*route_key, BLOCK_COLUMN]
    )
    is_circular = col("chained") & (col("first_token") == col("last_token"))
    return _merge_route_segments(segments.drop(BLOCK_COLUMN), route_key).select(
        *route_key,
        size("platforms").cast("bigint").alias("hops"),
        "platforms",
        "first_token",
        "last_token",
        "chained",
        is_circular.alias("circular"),
        when(is_circular, col("got") - col("given")).alias("gain"),
    )


def compute_round_trip_volumes(
    trades: DataFrame,
    max_gap: timedelta = ROUND_TRIP_WINDOW,
    percent: int = ROUND_TRIP_TOLERANCE_PERCENT,
) -> DataFrame:
    """Compute total and round-trip trade counts and volumes per token."""
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    # Amounts in the same log-scale band are always within tolerance; those three bands apart
    # never are.
    band_width = 0.75 * math.log(100 / (100 - percent))
    amount = col("amount_token")
    banded_trades = trades.withColumns(
        {"band": floor(log(amount) / band_width), "second": unix_seconds("swap_time")}
    )
    tick_key = [*_POSITION_KEY, "direction", "band", "second"]
    ticks = (
        banded_trades.filter((amount > 0) & col("swap_owner").isNotNull())
        .groupBy(*tick_key)
        .agg(F.min(amount).alias("least"), F.max(amount).alias("greatest"))
    )
    nearest_amounts = _find_nearest_opposite_amounts(
        materialize(ticks), to_seconds(max_gap)
    )
    is_round_trip = (col("from_below") * 100 >= amount * (100 - percent)) | (
        col("from_above") * (100 - percent) <= amount * 100
    )
    return (
        skew_join(banded_trades, nearest_amounts, tick_key, "left")
        .groupBy("token")
        .agg(
            count("*").alias("trades"),
            F.sum("amount_ton").alias("volume_nano"),
            count_if(is_round_trip).alias("round_trip_trades"),
            total("amount_ton", is_round_trip).alias("round_trip_nano"),
            count_distinct(when(is_round_trip, col("swap_owner"))).alias(
                "round_trip_owners"
            ),
        )
    )


def compute_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute the FIFO cost basis and sale proceeds per owner and token.

    No lot queue is needed: cumulative unmatched units equal the running maximum of sales in excess
    of purchases, and the matched units are the earliest ones bought. Both derive from running
    totals, which can be distributed across tasks.
    """
    order_by = ["swap_time", "msg_id"]
    units = col("amount_token")
    is_buy = col("direction") == "buy"

    def with_unmatched_units(positions: DataFrame, scan: Scan) -> DataFrame:
        bought = when(is_buy, units)
        sold = when(~is_buy, units)
        running_totals = scan(
            positions,
            _POSITION_KEY,
            order_by,
            bought=(F.sum, bought),
            sold=(F.sum, sold),
        )
        shortfall = greatest(
            coalesce_zero("sold") + sold - coalesce_zero("bought"), lit(0)
        )
        max_shortfalls = scan(
            running_totals, _POSITION_KEY, order_by, worst_shortfall=(F.max, shortfall)
        )
        return max_shortfalls.select(
            *_POSITION_KEY,
            "direction",
            "amount_token",
            "amount_ton",
            coalesce_zero("bought").alias("bought_before"),
            greatest(shortfall - coalesce_zero("worst_shortfall"), lit(0)).alias(
                "uncovered"
            ),
        )

    fifo_trades = materialize(
        scan_groups(filter_priced_trades(trades), _POSITION_KEY, with_unmatched_units)
    )
    matched_units = total(units - col("uncovered"), ~is_buy)
    position_totals = fifo_trades.groupBy(*_POSITION_KEY).agg(
        matched_units.alias("matched_units"),
        F.sum("uncovered").alias("unmatched_units"),
        (total(units, is_buy) - matched_units).alias("open_units"),
    )

    def prorate_value(quantity: Column) -> Column:
        return safe_divide(quantity, units) * col("amount_ton")

    matched_buy_units = clamp(
        col("matched_units") - col("bought_before"), lit(0), units
    )
    return (
        skew_join(fifo_trades, position_totals, _POSITION_KEY)
        .groupBy(*position_totals.columns)
        .agg(
            total(prorate_value(matched_buy_units), is_buy).alias("cost_nano"),
            total(prorate_value(units - col("uncovered")), ~is_buy).alias(
                "proceeds_nano"
            ),
        )
    )


def compute_weekly_retention(swaps: DataFrame) -> DataFrame:
    """Compute weekly retention per platform, with cohorts defined by a trader's first swap week.

    Partitions of both windows contain at most one row per week.
    """
    active_weeks = (
        swaps.dropna(subset=["platform"])
        .select("platform", "swap_src_owner", week_start("swap_time").alias("week"))
        .distinct()
    )
    trader_window = Window.partitionBy("platform", "swap_src_owner")
    cohort_window = Window.partitionBy("platform", "cohort_week")
    weeks_since = (datediff("week", "cohort_week") / 7).cast("bigint")
    return (
        active_weeks.withColumn("cohort_week", F.min("week").over(trader_window))
        .groupBy("platform", "cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_traders"))
        .withColumn("cohort_size", F.max("active_traders").over(cohort_window))
        .withColumn("retention", safe_divide("active_traders", "cohort_size"))
    )


def _merge_route_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive route segments into one segment per key, keeping the same columns."""
    fields = [name for name in segments.columns if name not in keys]
    sorted_segments = sort_array(collect_list(struct(*fields)))
    first = element_at("all", 1)
    last = element_at("all", -1)
    num_links = size("all") - 1
    is_connected = F.slice("all.last_token", 1, num_links) == F.slice(
        "all.first_token", 2, num_links
    )
    merged_columns = {
        **{
            name: first[name]
            for name in ("created_lt", "msg_id", "first_token", "given")
        },
        **{name: last[name] for name in ("last_token", "got")},
        "platforms": flatten("all.platforms"),
        "chained": array_min("all.chained") & is_connected,
    }
    grouped = segments.groupBy(*keys).agg(sorted_segments.alias("all"))
    return grouped.select(*keys, *(merged_columns[name].alias(name) for name in fields))


def _find_nearest_opposite_amounts(ticks: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find the nearest opposite-side trade amounts within `max_gap_seconds` of each tick.

    `from_below` is the maximum such amount in the tick's band or the two below it, and `from_above`
    is the minimum in its band or the two above it. Time is split into buckets the size of the
    search interval, so each interval spans a suffix of one bucket and a prefix of the next. A
    running min/max in each direction then covers the interval without pairwise tick comparisons.
    """
    band_key = [*_POSITION_KEY, "direction", "band"]
    band_offset = col("shift")
    candidates = ticks.withColumn("shift", explode(lit([-2, -1, 0, 1, 2]))).select(
        *_POSITION_KEY,
        when(col("direction") == "buy", "sell").otherwise("buy").alias("direction"),
        (col("band") + band_offset).alias("band"),
        col("second").alias("at"),
        when(band_offset >= 0, col("greatest")).alias("from_below"),
        when(band_offset <= 0, col("least")).alias("from_above"),
    )
    interval_bounds = array(
        col("second") - max_gap_seconds, col("second") + max_gap_seconds
    )
    probes = ticks.select(
        *band_key, "second", posexplode(interval_bounds).alias("edge", "at")
    )

    def aggregate_over_interval(agg_expr: Column) -> Column:
        bucket_window = Window.partitionBy(*band_key, "stretch")
        suffix = bucket_window.orderBy(desc("at"))
        prefix = bucket_window.orderBy("at")
        return when(col("edge") == 0, agg_expr.over(suffix)).otherwise(
            agg_expr.over(prefix)
        )

    agg_exprs = {"from_below": F.max("from_below"), "from_above": F.min("from_above")}
    return (
        union_all([candidates, probes])
        .withColumn("stretch", floor(col("at") / (2 * max_gap_seconds + 1)))
        .withColumns(
            {
                name: aggregate_over_interval(agg_expr)
                for name, agg_expr in agg_exprs.items()
            }
        )
        .dropna(subset=["second"])
        .dropna(how="all", subset=list(agg_exprs))
        .groupBy(*band_key, "second")
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
    )
