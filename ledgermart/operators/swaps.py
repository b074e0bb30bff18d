"""Detect swaps from transfers and the message graph.

The chain does not record swaps explicitly. A *routed* swap is a transfer into a pool followed by a
transfer of another token back to the same owner. A *direct* swap has the native coin on one side;
that side is a plain message, found by traversing the message graph from the token transfer.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from ledgermart.constants import COIN
from ledgermart.functions.amounts import AMOUNT, to_column
from ledgermart.functions.times import timestamp_lit
from ledgermart.operators.routing import TRACE_KEY, find_adjacent_pairs
from ledgermart.operators.transfers import (
    filter_operations_after,
    get_successful_transfers,
    with_token,
)
from ledgermart.operators.walks import (
    Walks,
    message_links,
    prefilter_next_messages,
    join_outgoing_messages,
    walk_messages,
)
from ledgermart.parallel import run_in_parallel
from ledgermart.relational.frames import explode_variants, union_all
from ledgermart.relational.joins import bloom_filter, bloom_join
from ledgermart.relational.keys import KeyCheckResult, check_unique_key
from ledgermart.rules import Rules
from ledgermart.sinks.scratch import materialize
from ledgermart.sources.registry import get_swap_pools

_SALE, _PURCHASE = "token2ton", "ton2token"


@dataclass(frozen=True)
class SwapDetectionResult:
    """Detected swaps, plus the `trace` IDs whose results could change as more chain data arrives.

    A trace stays open if a direct leg did not yield exactly one swap or its walk was incomplete. A
    transaction is assumed to be indexed together with the messages it emits.

    If `followed` was passed, `onward` includes its `join_outgoing_messages` rows, keyed by `msg_id`.
    """

    swaps: KeyCheckResult
    open_traces: DataFrame
    onward: DataFrame | None = None


def detect_swaps(
    legs: DataFrame,
    links: DataFrame,
    messages: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    purchase_fee: int = Rules.purchase_fee,
    followed: DataFrame | None = None,
    materialize_candidates: bool = False,
) -> SwapDetectionResult:
    """Detect one swap per message from `pool_legs`, and report messages with conflicting swaps.

    `followed` holds the `msg_id` of transfers to follow to their receivers if they could be swaps.
    They reuse the table scans needed for direct swaps. Set `materialize_candidates` to materialize
    the rows that the key check's `rivals` are derived from.
    """
    routed, walks = run_in_parallel(
        legs.sparkSession,
        [
            lambda: materialize(routed_swaps(legs).drop("out_msg_id")),
            lambda: _walk_to_pool_transactions(legs, links, transactions, followed),
        ],
    )
    walk_ends, outgoing_messages = walks.ends, None
    if followed is not None:
        all_walk_ends = materialize(walk_ends)
        messages = materialize(prefilter_next_messages(all_walk_ends, messages))
        outgoing_messages = join_outgoing_messages(
            all_walk_ends.filter("followed").select("msg_id", "tx_id"), messages
        )
        walk_ends = all_walk_ends.filter("NOT followed")
    direct = _match_swap_payments(walk_ends, messages, registry, purchase_fee)
    if materialize_candidates:
        direct = materialize(direct)
    key_check = check_unique_key(routed.unionByName(direct), "msg_id")
    resolved_swaps = key_check.rows.join(walks.stuck, "msg_id", "left_anti")
    conflicts = key_check.conflicts.select(col("key").cast("bigint").alias("msg_id"))
    unresolved_legs = _filter_direct_legs(legs).join(
        resolved_swaps, "msg_id", "left_anti"
    )
    unresolved_legs = unresolved_legs.unionByName(
        legs.join(conflicts, "msg_id", "left_semi")
    )
    return SwapDetectionResult(key_check, traces_of(unresolved_legs), outgoing_messages)


def traces_of(rows: DataFrame) -> DataFrame:
    """Return the distinct `trace` IDs of operations, legs or swaps, falling back to `msg_id`."""
    return rows.select(_trace_id().alias("trace")).distinct()


def filter_by_traces(rows: DataFrame, traces: DataFrame) -> DataFrame:
    """Filter operations, legs or swaps to `traces`, a materialized `traces_of` result."""
    return rows.join(traces, _trace_id() == col("trace"), "left_semi")


def extract_legs(
    operations: DataFrame, tokens: DataFrame, registry: DataFrame
) -> DataFrame:
    """Extract `pool_legs` from operations, then deduplicate and join only those to wallet tokens."""
    legs = pool_legs(get_successful_transfers(operations), registry).distinct()
    return (
        with_token(legs, tokens)
        .withColumnRenamed("jetton_master", "token")
        .drop("wallet")
    )


def extract_legs_since(
    operations: DataFrame, tokens: DataFrame, registry: DataFrame, start: datetime
) -> DataFrame:
    """Extract the legs needed to detect swaps after `start`.

    A routing leg of any age can affect the ranking within its trace, so traces with a leg after
    `start` keep all their routing legs.
    """
    recent_legs = pool_legs(
        get_successful_transfers(filter_operations_after(operations, start)), registry
    )
    legs = extract_legs(
        filter_by_traces(operations, materialize(traces_of(recent_legs))),
        tokens,
        registry,
    )
    is_recent = col("transfer_time") > timestamp_lit(start)
    return legs.filter(is_recent | ~col("role").isin(_SALE, _PURCHASE))


def pool_legs(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Return transfers into or out of a registered pool, one row per matching registry entry.

    `trader` is the pool's counterparty; `role`, `platform` and `pool_op` come from the registry.
    """
    transfer_endpoints = transfers.select(
        "*",
        explode_variants(
            {
                "inbound": lit(True),
                "pool": "destination_owner",
                "trader": "source_owner",
            },
            {
                "inbound": lit(False),
                "pool": "source_owner",
                "trader": "destination_owner",
            },
        ),
    )
    accepts_any_opcode = (col("role") == "in") & col("pool_op").isNull()
    matches_entry = (
        ~col("inbound") | accepts_any_opcode | (col("pool_op") == col("sub_op"))
    )
    return (
        bloom_join(transfer_endpoints, _get_pool_roles(registry), ["pool", "inbound"])
        .filter(matches_entry & col("trader").isNotNull())
        .withColumnRenamed("jetton_master", "token")
        .drop("pool", "inbound", "source_owner", "destination_owner")
    )


def routed_swaps(legs: DataFrame) -> DataFrame:
    """Return token-for-token swaps keyed by the in-leg's `msg_id`, with the out-leg's as `out_msg_id`."""
    swap_columns = _swap_columns(
        gave=("token", "amount"), got=("out_token", "out_amount")
    )
    return find_adjacent_pairs(legs).select(*swap_columns, "out_msg_id")


def detect_direct_sells(
    legs: DataFrame, messages: DataFrame, transactions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Detect token-to-coin swaps, one row per path from the transfer to a payout to the seller."""
    walks = _walk_to_pool_transactions(
        legs.filter(col("role") == _SALE), message_links(messages), transactions
    )
    return _match_swap_payments(walks.ends, messages, registry, purchase_fee=0)


def detect_direct_buys(
    legs: DataFrame,
    messages: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    purchase_fee: int = Rules.purchase_fee,
) -> DataFrame:
    """Detect coin-to-token swaps, one row per payment that triggered a pool transfer to the buyer."""
    walks = _walk_to_pool_transactions(
        legs.filter(col("role") == _PURCHASE), message_links(messages), transactions
    )
    return _match_swap_payments(walks.ends, messages, registry, purchase_fee)


def _trace_id() -> Column:
    return coalesce(TRACE_KEY, "msg_id")


def _filter_direct_legs(legs: DataFrame) -> DataFrame:
    return legs.filter(col("role").isin(_SALE, _PURCHASE))


def _walk_to_pool_transactions(
    legs: DataFrame,
    links: DataFrame,
    transactions: DataFrame,
    followed: DataFrame | None = None,
) -> Walks:
    """Walk from each direct leg to its pool transaction: forward for sales, backward for purchases."""
    leg_columns = [
        "msg_id",
        TRACE_KEY,
        "platform",
        "transfer_time",
        "trader",
        "token",
        "amount",
    ]
    walk_starts = _filter_direct_legs(legs).select(
        *leg_columns, (col("role") == _SALE).alias("forward")
    )
    if followed is not None:
        followed_starts = bloom_filter(
            legs.filter(col("role") != "out").select("msg_id"), followed, ["msg_id"]
        )
        followed_starts = followed_starts.distinct().withColumns(
            {"forward": lit(True), "followed": lit(True)}
        )
        walk_starts = materialize(
            union_all([walk_starts.withColumn("followed", lit(False)), followed_starts])
        )
    return walk_messages(walk_starts, links, transactions)


def _match_swap_payments(
    walk_ends: DataFrame, messages: DataFrame, registry: DataFrame, purchase_fee: int
) -> DataFrame:
    """Build swaps by joining each leg's pool transaction to the seller's payout or buyer's payment."""
    walk_ends = materialize(walk_ends)
    is_sale = col("forward")
    payee_pools = get_swap_pools(registry).select(
        col("address").alias("destination"),
        col("sub_op").alias("op"),
        struct("platform").alias("payee"),
    )
    payout_keys = {"forward": lit(True), "tx_id": "out_tx_id", "trader": "destination"}
    payment_keys = {"forward": lit(False), "tx_id": "in_tx_id", "trader": "source"}
    message_endpoints = messages.select(
        "destination", "op", "value", explode_variants(payout_keys, payment_keys)
    )
    coin_transfers = (
        bloom_filter(message_endpoints, walk_ends, list(payout_keys))
        .join(payee_pools.distinct(), ["destination", "op"], "left")
        .select("payee", col("value").cast(AMOUNT), *payout_keys)
        .filter(is_sale | col("payee").isNotNull())
    )
    coin_amount = when(is_sale, col("value")).otherwise(col("value") - purchase_fee)

    def get_token_and_amount(is_coin: Column) -> tuple[Column, Column]:
        token = when(is_coin, COIN).otherwise(col("token"))
        return token, when(is_coin, coin_amount).otherwise(col("amount"))

    platform = when(is_sale, col("platform")).otherwise(col("payee.platform"))
    return (
        walk_ends.join(coin_transfers, list(payout_keys))
        .withColumn("platform", platform)
        .select(
            *_swap_columns(
                gave=get_token_and_amount(~is_sale), got=get_token_and_amount(is_sale)
            )
        )
    )


def _get_pool_roles(registry: DataFrame) -> DataFrame:
    """Return the registry's pool entries, excluding routing entries made redundant by a wildcard."""
    roles = (
        get_swap_pools(registry).toDF("platform", "pool", "role", "pool_op").distinct()
    )
    is_wildcard = col("pool_op").isNull()
    has_wildcard = bool_or(is_wildcard).over(
        Window.partitionBy("platform", "pool", "role")
    )
    is_required_route = col("role").isin("in", "out") & (is_wildcard | ~has_wildcard)
    return (
        roles.withColumn(
            "needed", is_required_route | col("role").isin(_SALE, _PURCHASE)
        )
        .filter("needed")
        .select(*roles.columns, col("role").isin("in", _SALE).alias("inbound"))
    )


def _swap_columns(
    gave: tuple[Column | str, ...], got: tuple[Column | str, ...]
) -> list[Column | str]:
    """Build a swap's output columns from a leg and the (token, amount) its trader sent and received."""
    columns = ["msg_id", TRACE_KEY, "platform", col("transfer_time").alias("swap_time")]
    for side, (token, amount) in {"src": gave, "dst": got}.items():
        columns += [
            col("trader").alias(f"swap_{side}_owner"),
            to_column(token).alias(f"swap_{side}_token"),
            to_column(amount).cast(AMOUNT).alias(f"swap_{side}_amount"),
        ]
    return columns
