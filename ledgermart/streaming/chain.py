"""Streaming jobs that maintain swaps, balances and NFT holders from out-of-order operations."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, timestamp_seconds

from ledgermart.functions.amounts import total
from ledgermart.functions.times import DAY, period_start
from ledgermart.operators import balances, nft, swaps, transfers
from ledgermart.operators.routing import TRACE_KEY, filter_routing_legs
from ledgermart.plans.marts import Marts
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import skew_join, with_membership
from ledgermart.sinks.layouts import NFT_DEALS, SWAP_SCHEMA
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    CachedLookup,
    StreamOptions,
    ValidatedTableStream,
    append_batch,
    merge_batch,
    make_deduplicating_handler,
)

LIVE_LEGS = TableSpec(
    "live_legs",
    """msg_id bigint, originated_msg_id bigint, query_id bigint, created_lt bigint,
    transfer_time timestamp, token string, amount decimal(38,0), sub_op bigint, trader string,
    platform string, role string, pool_op bigint""",
    key=(TRACE_KEY,),
    dated_by="transfer_time",
)
LIVE_TRACE_DAYS = TableSpec(
    "live_trace_days",
    "originated_msg_id bigint, transfer_time timestamp",
    key=(TRACE_KEY,),
)
LIVE_SWAPS = TableSpec(
    "live_routed_swaps", f"{SWAP_SCHEMA}, out_msg_id bigint", key=(TRACE_KEY,)
)
LIVE_WALLET_STATES = TableSpec(
    "live_wallet_states",
    """wallet_address string, owner string, jetton_master string, last_tx_lt bigint,
    balance decimal(38,0)""",
    key=("wallet_address",),
)
LIVE_BALANCES = TableSpec(
    "live_balances",
    "wallet_address string, balance_newest decimal(38,0), movements bigint, last_lt bigint",
    key=("wallet_address",),
)
LIVE_NFT_HOLDERS = TableSpec(
    "live_nft_holders",
    """address string, holder string, last_lt bigint, on_sale boolean, deal_count bigint,
    last_msg_id bigint""",
    key=("address",),
)
LIVE_NFT_DEALS = replace(NFT_DEALS, name="live_nft_deals")


def stream_routed_swaps(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Detect token-to-token swaps from legs that may arrive out of order or days apart.

    Legs are persisted. When a trace gets a new leg, all its swaps are recomputed, retracting any
    that the leg invalidates. A trace-to-date index is used to prune partitions of the legs table.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    legs_table = warehouse[LIVE_LEGS]
    trace_index = warehouse[LIVE_TRACE_DAYS]
    token_lookup = CachedLookup(inputs, "jetton_wallets", transfers.wallet_tokens)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pool_legs = swaps.extract_legs(
            batch_df, token_lookup.current(), inputs["market_registry"]
        )
        new_legs = materialize(filter_routing_legs(pool_legs))
        trace_keys = new_legs.select(TRACE_KEY).distinct()
        legs = new_legs
        trace_days = legs_table.days_of(
            trace_index.read().join(trace_keys, TRACE_KEY, "left_semi")
        )
        if trace_days:
            prior_legs = skew_join(
                legs_table.read(trace_days), trace_keys, [TRACE_KEY], "left_semi"
            )
            legs = materialize(new_legs.unionByName(prior_legs).distinct())
        warehouse[LIVE_SWAPS].merge(swaps.routed_swaps(legs), cleared=trace_keys)

        append_batch(legs_table, new_legs, batch_id)
        day = period_start("transfer_time", DAY).alias("transfer_time")
        append_batch(trace_index, new_legs.select(TRACE_KEY, day).distinct(), batch_id)

    ValidatedTableStream(inputs, "jetton_operations", options).run(
        process_batch, warehouse, LIVE_SWAPS.name
    )
    return warehouse[LIVE_SWAPS].read()


def stream_wallet_balances(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each wallet's balance by applying incoming operations to its latest state.

    Wallet states are snapshotted on the first run; using newer states requires a new output.
    """
    marts = Marts(spark, source)
    warehouse = Warehouse.of(spark, output)
    table = warehouse[LIVE_BALANCES]
    state_snapshot = warehouse[LIVE_WALLET_STATES]
    stream = ValidatedTableStream(
        marts.inputs, "jetton_operations", options, _filter_successful
    )
    token_lookup = CachedLookup(marts.inputs, "jetton_wallets", transfers.wallet_tokens)
    if not state_snapshot.exists():
        state_snapshot.replace(balances.latest_states(marts.wallet_states))
    states = state_snapshot.read()
    if not table.exists():
        initial_balances = states.withColumnRenamed("balance", "balance_newest")
        table.replace(
            initial_balances.withColumns({"movements": lit(0), "last_lt": lit(None)})
        )
    agg_exprs = [
        F.sum("balance_newest").alias("balance_newest"),
        F.sum("movements").alias("movements"),
        F.max("last_lt").alias("last_lt"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        postings = materialize(balances.postings(batch_df, token_lookup.current()))
        affected_states = states.join(
            balances.find_wallets_with_postings(states, postings), "wallet_address"
        )
        deltas = balances.compute_balance_deltas(materialize(affected_states), postings)
        merge_batch(
            table,
            deltas.withColumnRenamed("delta", "balance_newest"),
            agg_exprs,
            batch_id,
        )

    dedup_handler = make_deduplicating_handler(
        process_batch, warehouse, LIVE_BALANCES.name, _event_time()
    )
    stream.run(dedup_handler, warehouse, LIVE_BALANCES.name)
    return table.read()


def stream_nft_holders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update each NFT's latest holder and append completed deals as transfers arrive."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    holders = warehouse[LIVE_NFT_HOLDERS]
    sales_lookup = CachedLookup(inputs, "nft_contracts", nft.sales)
    holder_cols = ["last_lt", "last_msg_id", "holder", "on_sale"]
    latest_holder = F.max(struct(*holder_cols))
    agg_exprs = [latest_holder[name].alias(name) for name in holder_cols]
    agg_exprs.append(total("deal_count").alias("deal_count"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = sales_lookup.current()
        deals = nft.find_completed_deals(sales, batch_df)
        append_batch(warehouse[LIVE_NFT_DEALS], deals, batch_id)
        holder_updates = batch_df.select(
            "nft_item", "created_lt", "msg_id", "new_owner"
        ).toDF("address", "last_lt", "last_msg_id", "holder")
        partial_updates = [
            with_membership(
                holder_updates, "holder", sales.select("sale_address"), "on_sale"
            ),
            deals.select("address", lit(1).alias("deal_count")),
        ]
        merge_batch(holders, union_all(partial_updates), agg_exprs, batch_id)

    stream = ValidatedTableStream(inputs, "nft_transfers", options, _filter_successful)
    dedup_handler = make_deduplicating_handler(
        process_batch, warehouse, LIVE_NFT_HOLDERS.name, _event_time()
    )
    stream.run(dedup_handler, warehouse, LIVE_NFT_HOLDERS.name)
    return holders.read().drop("last_msg_id")


def _filter_successful(rows: DataFrame) -> DataFrame:
    return rows.filter("successful")


def _event_time() -> Column:
    return timestamp_seconds("utime")
