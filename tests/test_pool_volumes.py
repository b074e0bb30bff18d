"""Tests for routed pool volumes on inputs with nulls, duplicates and broken message chains."""

from itertools import count

import pytest

from ledgermart import queries
from ledgermart.plans.marts import Marts
from ledgermart.rules import Rules
from ledgermart.sources.inputs import Inputs
from tests.support import SqlReference, assert_matches_reference, write_input_tables
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="module")
def with_routers(spark, tmp_path_factory) -> str:
    """Write edge-case inputs in which a token pool and a coin pool route swaps to other pools."""
    tables = generate_edge_case_tables(seed=2)
    ids = count(10**9)
    messages = tables["chain_messages"]
    transactions = tables["chain_transactions"]
    in_tx_ids = {message["msg_id"]: message["in_tx_id"] for message in messages}

    def add_hop(msg_id: int, out_tx_id: int | None, is_indexed: bool = True) -> int:
        tx_id = next(ids)
        messages.append({"msg_id": msg_id, "out_tx_id": out_tx_id, "in_tx_id": tx_id})
        if is_indexed:
            transactions.append({"tx_id": tx_id})
        return tx_id

    for router in ("router", "router", "coin2", None):
        entry = {"entry_id": next(ids), "kind": "lp_admin", "address": router}
        tables["market_registry"].append(entry)
        tables["jetton_master"] += [
            {"state_id": next(ids), "address": f"{router}/{n}", "admin_address": router}
            for n in range(2)
        ]
    for n, msg_id in enumerate(
        sorted({row["msg_id"] for row in tables["jetton_operations"]})
    ):
        first_tx_id = (
            in_tx_ids[msg_id] if msg_id in in_tx_ids else add_hop(msg_id, None)
        )
        last_tx_id = add_hop(
            next(ids), add_hop(next(ids), first_tx_id, is_indexed=n % 7 > 0)
        )
        for pool in (None, "None/0", f"router/{n % 3}", f"coin2/{n % 3}", "router/0"):
            messages.append(
                {"msg_id": next(ids), "out_tx_id": last_tx_id, "destination": pool}
            )
    return write_input_tables(tmp_path_factory.mktemp("routers"), **tables)


@pytest.mark.parametrize("swaps_are_supplied", [False, True])
def test_routed_swaps_are_attributed_to_destination_pool(
    spark, with_routers, swaps_are_supplied
):
    inputs = Inputs(spark, with_routers)
    if swaps_are_supplied:
        inputs = inputs.supplying(dex_swaps=Marts(spark, inputs).dex_swaps)
    expected = SqlReference(with_routers).table("pool_volume_24h")
    assert {"router", "router/0", "router/1", "coin2/0"} <= set(
        expected["address"].to_pylist()
    )
    assert_matches_reference(queries.pool_volume_24h(spark, inputs), expected)


def test_short_liquidity_window_does_not_truncate_24h_volume(spark, with_routers):
    inputs = Inputs(spark, with_routers, rules=Rules(liquidity_days=0))
    columns = ["platform", "address", "swaps", "traders", "volume_ton"]
    expected = SqlReference(with_routers).table("pool_volume_24h").select(columns)
    assert_matches_reference(
        queries.pool_volume_24h(spark, inputs).filter("swaps > 0").select(*columns),
        expected.filter(
            [swap_count > 0 for swap_count in expected["swaps"].to_pylist()]
        ),
    )
