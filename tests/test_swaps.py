"""Tests for the swap detection rules, using one small trace per case."""

import pytest
from pyspark.sql.functions import col, lit, when

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.operators import swaps
from ledgermart.sinks.scratch import materialize
from tests.support import make_df, to_sorted_tuples

POOLS = [
    ("open", "any", "in", None),
    ("open", "any", "in", 7),
    ("open", "any", "out", None),
    ("coded", "strict", "in", 7),
    ("coded", "strict", "out", 7),
    ("coin", "till", "token2ton", 7),
    ("coin", "till", "ton2token", 9),
]

# Each case lists its legs as (sender, receiver, token, logical time, sub_op), followed by the
# expected swaps as (in-leg, out-leg) indices into that list.
ROUTED_CASES = {
    "plain": ([("ann", "any", "A", 1, 7), ("any", "ann", "B", 2, None)], [(0, 1)]),
    "refund": ([("ann", "any", "A", 1, None), ("any", "ann", "A", 2, None)], []),
    "paid to another": (
        [("ann", "any", "A", 1, None), ("any", "bob", "B", 2, None)],
        [],
    ),
    "paid at the same time": (
        [("ann", "any", "A", 1, None), ("any", "ann", "B", 1, None)],
        [],
    ),
    "across platforms": ([("ann", "any", "A", 1, 7), ("strict", "ann", "B", 2, 7)], []),
    "out-leg's code": (
        [("ann", "strict", "A", 1, 7), ("strict", "ann", "B", 2, 8)],
        [(0, 1)],
    ),
    "wrong code": ([("ann", "strict", "A", 1, 8), ("strict", "ann", "B", 2, 7)], []),
    "fee in between": (
        [
            ("ann", "any", "A", 1, 7),
            ("any", "bob", "B", 2, 7),
            ("any", "ann", "B", 3, 7),
        ],
        [(0, 2)],
    ),
    "change in between": (
        [
            ("ann", "any", "A", 1, 7),
            ("any", "ann", "A", 2, 7),
            ("any", "ann", "B", 3, 7),
        ],
        [(0, 2)],
    ),
    "tied in-legs": (
        [
            ("ann", "any", "A", 1, 7),
            ("ann", "any", "A", 1, 7),
            ("any", "ann", "B", 2, 7),
        ],
        [],
    ),
    "tied out-legs": (
        [
            ("ann", "any", "A", 1, 7),
            ("any", "ann", "B", 2, 7),
            ("any", "ann", "C", 2, 7),
        ],
        [(0, 1), (0, 2)],
    ),
    "two hops, blocks apart": (
        [
            ("ann", "any", "A", 1, 7),
            ("any", "ann", "B", 10**7, 7),
            ("ann", "any", "B", 10**8, 7),
            ("any", "ann", "A", 10**9, 7),
        ],
        [(0, 1), (2, 3)],
    ),
}


@pytest.fixture(scope="module")
def registry(spark):
    pools_df = make_df(
        spark, "platform string, address string, type string, sub_op bigint", POOLS
    )
    return pools_df.withColumn("kind", lit("dex_pool"))


def build_pool_legs(transfers_df, registry):
    constant_cols = {
        "query_id": lit(0),
        "transfer_time": lit(DEFAULT_AS_OF),
        "amount": lit(5),
    }
    return materialize(
        swaps.pool_legs(transfers_df.withColumns(constant_cols), registry)
    )


def create_transfers_df(spark, traces):
    schema = """originated_msg_id bigint, msg_id bigint, source_owner string,
        destination_owner string, jetton_master string, created_lt bigint, sub_op bigint"""
    rows = [
        (trace_id, 10 * trace_id + i, *leg)
        for trace_id, legs in enumerate(traces)
        for i, leg in enumerate(legs)
    ]
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def routed(spark, registry):
    transfers_df = create_transfers_df(
        spark, [legs for legs, _ in ROUTED_CASES.values()]
    )
    return to_sorted_tuples(
        swaps.routed_swaps(build_pool_legs(transfers_df, registry)),
        "msg_id",
        "out_msg_id",
    )


@pytest.mark.parametrize("case", ROUTED_CASES)
def test_routed_swaps(routed, case):
    trace_id = list(ROUTED_CASES).index(case)
    actual_pairs = [
        (in_id % 10, out_id % 10) for in_id, out_id in routed if in_id // 10 == trace_id
    ]
    assert actual_pairs == ROUTED_CASES[case][1]


def test_trace_with_billions_of_candidate_leg_pairs_scales_linearly(spread_out):
    is_in_leg = col("id") % 2 == 0
    transfers_df = spread_out.range(200_000).select(
        lit(1).alias("originated_msg_id"),
        col("id").alias("msg_id"),
        when(is_in_leg, "ann").otherwise("any").alias("source_owner"),
        when(is_in_leg, "any").otherwise("ann").alias("destination_owner"),
        when(is_in_leg, "A").otherwise("B").alias("jetton_master"),
        (col("id") * 1000).alias("created_lt"),
        lit(7).alias("sub_op"),
    )
    pools_df = make_df(
        spread_out, "platform string, address string, type string, sub_op int", POOLS
    )
    swaps_df = swaps.routed_swaps(
        build_pool_legs(transfers_df, pools_df.withColumn("kind", lit("dex_pool")))
    )
    assert to_sorted_tuples(
        swaps_df.groupBy(col("out_msg_id") - col("msg_id")).count()
    ) == [(1, 100_000)]


def create_message_chain_dfs(spark, messages, tx_ids):
    schema = """msg_id bigint, out_tx_id bigint, in_tx_id bigint, source string,
        destination string, op bigint, value bigint"""
    return make_df(spark, schema, messages), make_df(spark, "tx_id bigint", zip(tx_ids))


def test_direct_sell_payout_is_third_hop_message_to_seller(spark, registry):
    legs_df = build_pool_legs(
        create_transfers_df(spark, [[("ann", "till", "A", 1, 7)]]), registry
    )
    messages = [
        (0, None, 1, "ann", "ann's wallet", None, 0),
        (1, 1, 2, None, "pool's wallet", None, 0),
        (2, 2, 3, None, "till", None, 0),
        (3, 2, 9, None, "ann", None, 11),
        (4, 3, None, "till", "ann", None, 500),
        (5, 3, None, "till", "bob", None, 12),
    ]
    sells_df = swaps.detect_direct_sells(
        legs_df, *create_message_chain_dfs(spark, messages, [1, 2, 3]), registry
    )
    actual = to_sorted_tuples(
        sells_df, "swap_src_token", "swap_dst_token", "swap_dst_amount"
    )
    assert actual == [("A", "TON", 500)]
    assert swaps.detect_direct_sells(
        legs_df, *create_message_chain_dfs(spark, messages, [1, 3]), registry
    ).isEmpty()


def test_direct_buy_amount_is_payment_minus_fee_even_if_negative(spark, registry):
    legs_df = build_pool_legs(
        create_transfers_df(spark, [[("till", "ann", "A", 1, None)]] * 2), registry
    )
    messages = [
        (1, None, 1, "ann", "till", 9, 100),
        (0, 1, None, "till", "pool's wallet", None, 0),
        (11, None, 2, "bob", "till", 9, 10**9),
        (10, 2, None, "till", "pool's wallet", None, 0),
    ]
    buys_df = swaps.detect_direct_buys(
        legs_df, *create_message_chain_dfs(spark, messages, [1, 2]), registry
    )
    assert to_sorted_tuples(buys_df, "msg_id", "swap_src_token", "swap_src_amount") == [
        (0, "TON", -139_999_900)
    ]
