"""Hourly jobs that build pool readings, reserves and total value locked (TVL)."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from ledgermart.constants import DEFAULT_AS_OF, EXECUTOR
from ledgermart.functions.times import timestamp_lit
from ledgermart.jobs.answer_log import ResponseCheckpoint
from ledgermart.operators import readings
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import BALANCE_INPUTS, SWAP_INPUTS, Marts
from ledgermart.relational.frames import union_all
from ledgermart.relational.joins import bloom_filter
from ledgermart.sinks.layouts import (
    CHAIN_ACCOUNTS,
    DEX_POOL_BALANCES,
    DEX_SWAPS,
    EXECUTOR_RESPONSES,
    POOL_READINGS,
    TVL_HISTORY,
    INVALID_RESPONSES,
)
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.answers import report_invalid_responses
from ledgermart.sources.http import Sender, send_requests, make_json_sender
from ledgermart.sources.inputs import Source

_REQUEST_INPUTS = ("account_state", "jetton_master", "market_registry")
_READING_INPUTS = ("account_state", "http_responses")
_RESERVE_INPUTS = (*SWAP_INPUTS, *BALANCE_INPUTS, *_READING_INPUTS)


def tvl_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each pool's TVL and add it to the history, also writing readings and reserves.

    Returns the new snapshot, even if conflicting reserves prevent it from being written.
    """
    marts = Marts(spark, source, as_of)
    warehouse = Warehouse.of(spark, output)
    marts.inputs.check(*_RESERVE_INPUTS, *_REQUEST_INPUTS, "chain_accounts")
    warehouse.create(POOL_READINGS, DEX_POOL_BALANCES, TVL_HISTORY)

    def prepare_reserves() -> None:
        marts.pool_readings = take_in_readings(marts, warehouse)
        marts.prepare("checked_reserves")

    prepare_chain_data = partial(
        marts.prepare, "pair_swap_counts", "pool_wallet_balances", "pool_coins"
    )
    run_in_parallel(spark, [prepare_reserves, prepare_chain_data])
    marts.dex_pool_balances = marts.checked_reserves.rows
    publish = partial(publish_reserves, marts, warehouse)
    run_in_parallel(spark, [publish, partial(marts.prepare, "pool_prices")])
    return add_pool_values(marts, warehouse)


def pool_contract_calls(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    *,
    executor: str | Sender,
    tasks: int = 8,
) -> DataFrame:
    """Call the contract executor on each pool's latest state and store the raw responses.

    `executor` is the service URL, or a function mapping a request body to a response body; `tasks`
    limits the load on it. A rerun with the same `as_of` retries only calls that got no response.
    Returns the responses for `as_of`, as rows of `http_responses`.
    """
    marts = Marts(spark, source, as_of)
    table = Warehouse.of(spark, output)[EXECUTOR_RESPONSES]
    marts.inputs.check(*_REQUEST_INPUTS)

    def read_responses() -> DataFrame:
        return table.read([marts.as_of.date()]).filter(
            col("fetch_time") == timestamp_lit(as_of)
        )

    completed_calls = read_responses().filter(col("body").isNotNull())
    calls = readings.build_contract_calls(marts.state_requests)
    pending_calls = calls.join(completed_calls, ["state_id", "request"], "left_anti")
    send = make_json_sender(executor) if isinstance(executor, str) else executor
    responses = materialize(send_requests(pending_calls, send, tasks)).withColumns(
        {"source": lit(EXECUTOR), "fetch_time": timestamp_lit(as_of)}
    )
    table.insert_new(responses.withColumn("response_id", xxhash64(*responses.columns)))
    return read_responses()


def pool_readings_append(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Decode contract executor responses into pool reserves and insert the new readings."""
    marts = Marts(spark, source)
    marts.inputs.check(*_READING_INPUTS)
    return store_readings(marts, Warehouse.of(spark, output))


def accounts_recheck_update(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write a version of the accounts table that makes the indexer recheck every pool."""
    marts = Marts(spark, source)
    marts.inputs.check(*_REQUEST_INPUTS, "chain_accounts")
    return request_recheck(marts, Warehouse.of(spark, output))


def dex_pool_balances(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild and publish the reserves of all pools from readings and on-chain data."""
    marts = Marts(spark, source)
    marts.inputs.check(*_RESERVE_INPUTS)
    return publish_reserves(marts, Warehouse.of(spark, output))


def take_in_readings(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Run `store_readings`, then request fresh states from the indexer for the next readings."""
    pool_readings = store_readings(marts, warehouse)
    request_recheck(marts, warehouse)
    return pool_readings


def store_readings(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Store new readings and invalid responses, and return all stored readings.

    A response is reprocessed only while its account state is missing or its reading is incomplete.
    """
    table = warehouse[POOL_READINGS]
    checkpoint = ResponseCheckpoint(warehouse, EXECUTOR)
    raw_responses = marts.inputs["http_responses"].filter(col("source") == EXECUTOR)
    responses = materialize(
        readings.read_executor_answers(checkpoint.unread(raw_responses))
    )
    states = bloom_filter(marts.inputs["account_state"], responses, ["state_id"])
    partial_readings = materialize(readings.get_partial_readings(responses, states))
    report_errors = partial(
        warehouse[INVALID_RESPONSES[EXECUTOR]].insert_new,
        report_invalid_responses(responses),
    )
    insert_readings = partial(
        table.insert_new, readings.pool_readings(partial_readings)
    )
    run_in_parallel(warehouse.spark, [report_errors, insert_readings])
    processed = partial_readings.join(table.read(), readings.READING_KEY, "left_semi")
    checkpoint.record(union_all([report_invalid_responses(responses), processed]))
    return table.read()


def request_recheck(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Publish the accounts with the pools' check times cleared."""
    pools = materialize(marts.state_requests.select("address"))
    accounts = readings.reset_pool_check_times(marts.inputs["chain_accounts"], pools)
    warehouse[CHAIN_ACCOUNTS].replace(accounts)
    return accounts


def publish_reserves(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Publish reserves if no pool has a key conflict. Always return the non-conflicting rows."""
    warehouse.publish(DEX_POOL_BALANCES, marts.checked_reserves)
    return marts.checked_reserves.rows


def add_pool_values(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Add pool TVL to its history table, unless an upstream table failed to publish."""
    snapshot = materialize(marts.pool_values)
    if warehouse.may_write(TVL_HISTORY, after=[DEX_SWAPS, DEX_POOL_BALANCES]):
        warehouse[TVL_HISTORY].add_build(snapshot, marts.as_of)
    return snapshot
