"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgermart import jobs, queries
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY
from ledgermart.operators import swaps
from ledgermart.plans.marts import Marts
from tests.support import read_input_rows, get_sample_folder, to_sorted_tuples


def get_formatted_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@pytest.fixture
def plan_of(spark, tangled, monkeypatch):
    """Return a function that collects the plans of a query's Parquet writes and final result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(query) -> str:
        result_plan = get_formatted_plan(query(spark, tangled))
        return "\n".join([*plans, result_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return collect_plans


def count_table_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", plan))


def test_active_owners_push_down_24h_filter(plan_of):
    plan = plan_of(queries.token_active_owners_24h)
    assert re.search(r"PushedFilters: .*GreaterThan\(utime,\d+\)", plan)


def test_price_history_pushes_down_time_filter_and_prunes_columns(plan_of):
    plan = plan_of(queries.price_history_hourly)
    assert re.search(r"PushedFilters: .*GreaterThan\(build_time,", plan)
    assert "symbol" not in plan


def test_creation_times_prune_columns_and_push_down_token_filter(spark, tangled):
    plan = get_formatted_plan(
        queries.token_creation_times(spark, tangled).filter("token = 'zz'")
    )
    assert "ReadSchema: struct<destination:string,out_tx_id:bigint>" in plan
    assert "EqualTo(destination,zz)" in plan


def test_latest_quotes_push_down_fetch_time_filter(plan_of):
    assert "GreaterThanOrEqual(fetch_time," in plan_of(queries.cex_latest_quotes)


def test_ton_balances_push_down_logical_time_filter(plan_of):
    assert re.search(r"GreaterThan\(lt,\d+\)", plan_of(queries.pool_ton_balances))


def test_swap_build_scans_messages_twice_and_other_tables_once(plan_of):
    plan = plan_of(jobs.dex_swaps)
    tables = (
        "chain_messages",
        "chain_transactions",
        "jetton_operations",
        "jetton_wallets",
    )
    assert [count_table_scans(plan, table) for table in tables] == [2, 1, 1, 1]


def test_cycle_tasks_share_scans_and_price_computation(plan_of):
    plan = plan_of(jobs.scheduled_cycle)
    assert [
        count_table_scans(plan, table) for table in ("chain_messages", "jetton_wallets")
    ] == [3, 4]
    assert len(re.findall("AS significant#", plan)) == 1


def test_pool_volumes_traverse_message_chain_once(plan_of):
    plan = plan_of(queries.pool_volume_24h)
    assert [
        count_table_scans(plan, table)
        for table in ("chain_messages", "chain_transactions")
    ] == [5, 2]


def test_conflict_report_builds_candidates_once(plan_of):
    plan = plan_of(jobs.key_conflict_report)
    tables = ("chain_messages", "chain_transactions", "nft_contracts")
    assert [count_table_scans(plan, table) for table in tables] == [4, 2, 2]


def test_legs_are_filtered_to_recent_traces_and_balances_to_pool_wallets(spark):
    folder = get_sample_folder("sf0.001")
    start = DEFAULT_AS_OF - DAY
    marts = Marts(spark, folder)
    legs = swaps.extract_legs_since(
        marts.operations, marts.wallet_tokens, marts.registry, start
    )
    operations = read_input_rows(folder, "jetton_operations")
    recent_trace_ids = {
        (row["originated_msg_id"],)
        for row in operations
        if row["utime"] > start.timestamp()
    }
    assert set() < set(to_sorted_tuples(legs, "originated_msg_id")) <= recent_trace_ids
    assert 0 < marts.pool_wallet_balances.count() < marts.latest_states.count() / 4


@pytest.mark.parametrize("query", [queries.routed_swaps, queries.direct_sell_swaps])
def test_swap_matching_uses_equi_joins_and_no_python_udfs(plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython", plan_of(query)
    )
