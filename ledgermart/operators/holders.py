"""Token holder metrics: counts, history, concentration and portfolio values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    when,
)

from ledgermart.constants import NANO
from ledgermart.functions.amounts import clamp, coalesce_zero, safe_divide
from ledgermart.functions.times import utc_date
from ledgermart.operators.balances import ACCOUNT_KEY, key_by_account
from ledgermart.relational.frames import explode_variants, union_all
from ledgermart.relational.joins import skew_join
from ledgermart.relational.running import assign_range_blocks, with_preceding_aggregates
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.registry import with_coin_flags

TOP_HOLDER_COUNT = 10


def count_holders(balances: DataFrame) -> DataFrame:
    """Return (token, total_holders), counting distinct owners of wallets with a positive `balance`."""
    return (
        balances.filter((col("balance") > 0) & col("jetton_master").isNotNull())
        .groupBy(col("jetton_master").alias("token"))
        .agg(count_distinct("owner").alias("total_holders"))
    )


def compute_holdings(balances: DataFrame) -> DataFrame:
    """Return (token, owner, holding), summing each owner's positive `balance_newest` values."""
    return (
        balances.filter(col("balance_newest") > 0)
        .dropna(subset=["owner", "jetton_master"])
        .groupBy(col("jetton_master").alias("token"), "owner")
        .agg(F.sum("balance_newest").alias("holding"))
    )


def compute_holder_history(
    balances: DataFrame, postings: DataFrame, end_date: date, days: int
) -> DataFrame:
    """Compute end-of-day holder counts per token by working backward from the latest balances.

    Each wallet has one row per active day rather than per calendar day. Positive-balance intervals
    are combined by owner and then by token, and only the result is exploded into dates.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    start_date = lit(end_date - timedelta(days=days - 1))

    # Day 0 is the start date. All postings after the period are bucketed into the day after it ends.
    day = least(datediff(utc_date(timestamp_seconds("utime")), start_date), lit(days))
    daily_deltas = (
        postings.filter(day > 0)
        .groupBy(*ACCOUNT_KEY, day.alias("day"))
        .agg(F.sum("delta").alias("delta"))
    )
    wallets = materialize(
        balances.dropna(subset=["owner", "jetton_master"]).drop("balance")
    )
    wallet_deltas = (
        key_by_account(wallets).join(daily_deltas, ACCOUNT_KEY).drop(*ACCOUNT_KEY)
    )

    wallet_window = Window.partitionBy("wallet_address").orderBy(desc("day"))
    subsequent_delta = F.sum("delta").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = union_all([wallet_deltas, wallets.withColumn("day", lit(0))]).select(
        col("jetton_master").alias("token"),
        "owner",
        "day",
        lag("day", 1, days).over(wallet_window).alias("until"),
        (col("balance_newest") > coalesce_zero(subsequent_delta)).alias("holds"),
    )
    owner_intervals = _count_overlapping_intervals(
        intervals.filter("holds"), "token", "owner"
    )
    return (
        _count_overlapping_intervals(owner_intervals, "token")
        .withColumn("day", explode(sequence("day", col("until") - 1)))
        .select("token", date_add(start_date, "day"), "spans")
        .toDF("token", "balance_date", "holders")
    )


def compute_concentration(holdings: DataFrame) -> DataFrame:
    """Compute ownership concentration metrics per token from the output of `compute_holdings`."""
    order_by = [desc("holding")]
    holding_groups = holdings.groupBy("token", "holding").agg(
        count("*").alias("owners"),
        F.sum("holding").alias("held"),
        F.min("owner").alias("first_owner"),
    )
    holding_groups = assign_range_blocks(holding_groups, ["token"], order_by)
    totals = holding_groups.groupBy("token").agg(F.sum("held").alias("total_held"))
    ranked = with_preceding_aggregates(
        holding_groups,
        ["token"],
        order_by,
        owners_above=(F.sum, "owners"),
        held_above=(F.sum, "held"),
    ).fillna(0, ["owners_above", "held_above"])

    share = safe_divide("holding", "total_held")
    top_holders_in_group = clamp(
        TOP_HOLDER_COUNT - col("owners_above"), lit(0), col("owners")
    )
    # Double the gap to 50% so that it remains an integer when the total is odd.
    doubled_gap_to_half = col("total_held") - 2 * col("held_above")
    reaches_majority = (doubled_gap_to_half >= 0) & (
        doubled_gap_to_half < 2 * col("held")
    )
    owners_needed = call_function("div", doubled_gap_to_half, 2 * col("holding")) + 1
    majority_holders = when(reaches_majority, col("owners_above") + owners_needed)
    return (
        skew_join(ranked, totals, ["token"])
        .groupBy("token")
        .agg(
            F.sum("owners").alias("holders"),
            F.sum("held").alias("total_held"),
            max_by("first_owner", "holding").alias("top_owner"),
            safe_divide(
                F.sum(top_holders_in_group * col("holding")), F.sum("held")
            ).alias("top_ten_share"),
            F.max(majority_holders).alias("majority_holders"),
            F.sum(col("owners") * share * share).alias("squared_shares"),
        )
    )


def compute_portfolio_values(
    holdings: DataFrame, prices: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute each owner's portfolio value in TON. Unpriced tokens are excluded from the value."""
    priced = with_coin_flags(holdings, registry, is_coin="token").join(
        prices, "token", "left"
    )
    price = when(col("is_coin"), 1.0).otherwise(col("price_raw"))
    return priced.groupBy("owner").agg(
        count("*").alias("tokens_held"),
        count(price).alias("tokens_priced"),
        (F.sum(col("holding") * price) / NANO).alias("value_ton"),
    )


def _count_overlapping_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Split each key's [day, until) intervals into disjoint segments with the overlap count in `spans`.

    Uses a sweep line (+1 at each start, -1 at each end), so a key has at most one row per day.
    """
    endpoints = explode_variants(
        {"day": "day", "step": lit(1)}, {"day": "until", "step": lit(-1)}
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.select(*keys, endpoints)
        .groupBy(*keys, "day")
        .agg(F.sum(F.sum("step")).over(window).alias("spans"))
        .withColumn("until", lead("day").over(window))
        .filter(col("spans") > 0)
    )
