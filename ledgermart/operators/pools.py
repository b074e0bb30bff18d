"""Trade-to-pool attribution and detection of candidate pool accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ledgermart.constants import COIN, NANO
from ledgermart.functions.amounts import coalesce_zero, safe_divide
from ledgermart.operators.routing import TRACE_KEY
from ledgermart.operators.walks import join_outgoing_messages, walk_messages
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import bloom_filter, skew_join
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.registry import get_registry_entries, get_swap_pools


def find_router_transfer_ids(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the `msg_id` of transfers to or from a router, plus any Bloom filter false positives."""
    party = explode(array("source_owner", "destination_owner")).alias("party")
    return bloom_filter(
        transfers.select("msg_id", party), _get_routers(registry), ["party"]
    ).drop("party")


def resolve_swap_pools(
    swaps: DataFrame,
    transfers: DataFrame,
    messages: DataFrame,
    transactions: DataFrame,
    masters: DataFrame,
    registry: DataFrame,
    outgoing_messages: DataFrame | None = None,
) -> DataFrame:
    """Return (msg_id, address), mapping each swap to its pool: the counterparty of its transfer.

    A router forwards swaps to the pools it administers, so the downstream pool is used instead when
    the message chain reaches one. The chain is traversed here unless `outgoing_messages` is supplied
    from a `SwapDetectionResult` that already traversed the transfers from `find_router_transfer_ids`.
    """
    is_purchase = col("swap_src_token") == COIN
    counterparty = when(is_purchase, col("source_owner")).otherwise(
        col("destination_owner")
    )
    counterparties = swaps.select("msg_id", "swap_src_token").join(transfers, "msg_id")
    counterparties = materialize(
        counterparties.select("msg_id", counterparty.alias("party")).distinct()
    )

    routed_swaps = counterparties.join(_get_routers(registry), "party", "left_semi")
    if outgoing_messages is None:
        traversal = walk_messages(
            routed_swaps.withColumn("forward", lit(True)), messages, transactions
        )
        router_messages = join_outgoing_messages(traversal.ends, messages)
    else:
        router_messages = routed_swaps.join(outgoing_messages, "msg_id")
    pool_admins = masters.select("address", "admin_address").toDF(
        "destination", "party"
    )
    routed_pools = (
        router_messages.join(pool_admins, ["destination", "party"], "left_semi")
        .groupBy("msg_id")
        .agg(min_by("destination", "onward_id").alias("pool"))
    )
    return counterparties.join(routed_pools, "msg_id", "left").select(
        "msg_id", coalesce("pool", "party").alias("address")
    )


def compute_pool_volumes(
    trades: DataFrame, swap_pools: DataFrame, pool_values: DataFrame
) -> DataFrame:
    """Compute swap and trader counts, volume, TVL and turnover for each pool with trades or a TVL."""
    pool_trades = trades.join(swap_pools, "msg_id")
    return (
        union_all([pool_trades, pool_values.select("platform", "address", "tvl_ton")])
        .groupBy("platform", "address")
        .agg(
            count_distinct("msg_id").alias("swaps"),
            count_distinct("swap_owner").alias("traders"),
            (coalesce_zero(F.sum("amount_ton")) / NANO).alias("volume_ton"),
            F.max("tvl_ton").alias("tvl_ton"),
        )
        .withColumn("turnover", safe_divide("volume_ton", "tvl_ton"))
    )


def find_reciprocated_transfers(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Find transfers whose recipient later sent back a different token in the same trace and query.

    Only the latest reverse transfer and the latest one of a different token affect the result, which
    avoids a pairwise self-join.
    """
    join_keys = [TRACE_KEY, "query_id", "source_owner", "destination_owner"]
    token = col("jetton_master")
    logical_time = col("created_lt")
    non_self_transfers = transfers.dropna(subset=join_keys).filter(
        "source_owner <> destination_owner"
    )
    replies = non_self_transfers.withColumns(
        {
            "source_owner": col("destination_owner"),
            "destination_owner": col("source_owner"),
        }
    )
    latest_reply = replies.groupBy(*join_keys).agg(
        F.max(struct(logical_time, token)).alias("last")
    )
    reply_times = (
        skew_join(replies, latest_reply, join_keys)
        .groupBy(*join_keys, "last")
        .agg(
            F.max(when(token != col("last.jetton_master"), logical_time)).alias(
                "runner_up"
            )
        )
    )
    replied_at = when(token == col("last.jetton_master"), col("runner_up")).otherwise(
        col("last.created_lt")
    )
    known_pools = get_swap_pools(registry).select(col("address").alias("source_owner"))
    requests = non_self_transfers.join(known_pools, "source_owner", "left_anti")
    return (
        skew_join(requests, reply_times, join_keys)
        .filter(replied_at > logical_time)
        .select(*transfers.columns)
    )


def find_pool_candidates(
    reciprocated: DataFrame, paired_legs: DataFrame, registry: DataFrame
) -> DataFrame:
    """Summarize reciprocated transfers by recipient, including how many are not paired swap legs."""
    flagged = reciprocated.join(
        paired_legs.withColumn("paired", lit(True)), "msg_id", "left"
    )
    flagged = materialize(flagged.withColumnRenamed("destination_owner", "address"))
    candidate_stats = flagged.groupBy("address").agg(
        count("*").alias("answered"),
        count_distinct("source_owner").alias("traders"),
        count_if(isnull("paired")).alias("unpaired"),
        F.min("transfer_time").alias("first_seen"),
        F.max("transfer_time").alias("last_seen"),
    )
    most_common_sub_ops = (
        flagged.dropna(subset=["sub_op"])
        .groupBy("address", "sub_op")
        .count()
        .groupBy("address")
        .agg(min_by("sub_op", struct(-col("count"), "sub_op")).alias("usual_sub_op"))
    )
    is_bidirectional = bool_or(col("type") == "in") & bool_or(col("type") == "out")
    registry_status = (
        get_swap_pools(registry)
        .groupBy("address")
        .agg(is_bidirectional.alias("registered"))
    )
    return (
        candidate_stats.join(most_common_sub_ops, "address", "left")
        .join(registry_status, "address", "left")
        .fillna(False, ["registered"])
    )


def _get_routers(registry: DataFrame) -> DataFrame:
    return get_registry_entries(registry, "lp_admin").select(
        col("address").alias("party")
    )
