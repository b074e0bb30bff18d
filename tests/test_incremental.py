"""Tests that incremental updates match a full rebuild, even with late-arriving data."""

from pyspark.sql.functions import col, lit

from ledgermart import jobs
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY, HOUR
from ledgermart.jobs import incremental
from ledgermart.sinks.layouts import DEX_SWAPS, JETTON_BALANCES
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from tests.support import (
    SqlReference,
    assert_matches_reference,
    read_input_rows,
    write_input_tables,
    get_sample_folder,
    to_sorted_tuples,
)


def test_incremental_swaps_match_full_rebuild(spark, tangled):
    inputs = Inputs(spark, tangled)
    warehouse = Warehouse(spark)
    table = warehouse[DEX_SWAPS]
    partial_wallets_df = inputs["jetton_wallets"].filter("state_id % 9 > 0")
    partial_inputs = inputs.supplying(jetton_wallets=partial_wallets_df)
    for run_inputs, offset_days in (
        (partial_inputs, -2),
        (partial_inputs, 9),
        (inputs, 9),
    ):
        incremental.update_swaps(
            run_inputs, warehouse, DEFAULT_AS_OF + offset_days * DAY
        )
    folders_before = table.folders()
    incremental.update_swaps(inputs, warehouse, DEFAULT_AS_OF)
    assert table.folders() == folders_before
    assert table.marks()["parsed_before"] == (DEFAULT_AS_OF + 9 * DAY).isoformat()
    assert_matches_reference(table.read(), SqlReference(tangled).table("dex_swaps"))
    assert not warehouse.conflicts(DEX_SWAPS).read().isEmpty()


def test_scheduled_cycle_processes_late_blocks_and_clears_resolved_conflicts(spark):
    inputs = Inputs(spark, get_sample_folder("sf0.001"))
    warehouse = Warehouse(spark)
    expected = SqlReference(inputs.folder)
    messages_df = inputs["chain_messages"]
    payouts = [swap["swap_dst_amount"] for swap in expected["direct_sell_swaps"]]
    conflicting_df = messages_df.filter(col("value").isin(payouts)).withColumn(
        "value", lit(1)
    )
    partial_inputs = inputs.supplying(
        chain_messages=messages_df.union(conflicting_df).filter("msg_id % 11 > 0"),
        chain_transactions=inputs["chain_transactions"].filter("tx_id % 7 > 0"),
    )
    jobs.top_jettons_job(
        spark, partial_inputs, warehouse, DEFAULT_AS_OF - HOUR, incremental=True
    )
    assert not warehouse.conflicts(DEX_SWAPS).read().isEmpty()

    report_df = jobs.scheduled_cycle(spark, inputs, warehouse, incremental=True)
    assert_matches_reference(report_df, expected.table("scheduled_cycle"))
    for layout in (DEX_SWAPS, JETTON_BALANCES):
        assert_matches_reference(warehouse[layout].read(), expected.table(layout.name))
    assert warehouse.conflicts(DEX_SWAPS).read().isEmpty()
    assert (
        warehouse[incremental.OPEN_TRACES].read().count()
        < len(expected["dex_swaps"]) / 5
    )


def test_incremental_balances_handle_late_arriving_states_and_wallets(
    spark, tangled, tmp_path
):
    states = sorted(
        read_input_rows(tangled, "account_state"), key=lambda row: row["check_time"]
    )
    wallets = read_input_rows(tangled, "jetton_wallets")
    mid = len(states) // 2
    assert states[mid - 1]["check_time"] == states[mid]["check_time"]
    write_input_tables(
        tmp_path, jetton_operations=read_input_rows(tangled, "jetton_operations")
    )

    warehouse = Warehouse(spark)
    for state_batch, wallet_batch in (
        (states[:mid], wallets[20:]),
        (states[mid:], []),
        ([], wallets[:20]),
    ):
        input_dir = write_input_tables(
            tmp_path, account_state=state_batch, jetton_wallets=wallet_batch
        )
        incremental.update_balances(Inputs(spark, input_dir), warehouse)
    folders_before = warehouse[JETTON_BALANCES].folders()
    changes_df = jobs.jetton_balances_incremental(spark, input_dir, warehouse)
    assert to_sorted_tuples(changes_df.select("change_type").distinct()) == [("same",)]
    assert warehouse[JETTON_BALANCES].folders() == folders_before
    stored_df = warehouse[JETTON_BALANCES].read()
    assert_matches_reference(stored_df, SqlReference(tangled).table("jetton_balances"))
