"""Tests for the jobs' partition sizes and shuffle volumes."""

from collections.abc import Callable
from hashlib import sha256
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, pmod, xxhash64

from ledgermart import jobs
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import DAY
from ledgermart.jobs import incremental
from ledgermart.operators import audits, balances
from ledgermart.relational import joins, running
from ledgermart.sinks.layouts import JETTON_BALANCES
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from tests.support import (
    SqlReference,
    assert_matches_reference,
    make_df,
    write_input_tables,
    to_sorted_tuples,
)
from tests.tangled import generate_edge_case_tables

IDLE_ROWS = 60_000


def make_address(kind: str, index: int) -> str:
    """Return a synthetic address of the same length as a real one."""
    return sha256(f"{kind}{index}".encode()).hexdigest()[:48]


@pytest.fixture(scope="module")
def padded(spark, tmp_path_factory) -> str:
    """Write small inputs padded with messages and old transfers that affect no swap or balance."""
    folder = tmp_path_factory.mktemp("padded")
    write_input_tables(folder, **generate_edge_case_tables(seed=2))
    messages, operations = [], []
    for n in range(10**9, 10**9 + IDLE_ROWS):
        ids = {"msg_id": n, "in_tx_id": n, "out_tx_id": n, "created_lt": 1}
        messages.append(
            {**ids, "source": make_address("s", n), "destination": make_address("d", n)}
        )
        addresses = {
            "wallet": make_address("w", n),
            "destination_owner": make_address("o", n),
        }
        transfer_fields = {
            "kind": "transfer",
            "successful": True,
            "amount": 1,
            "utime": 0,
        }
        operations.append(
            {
                **ids,
                **addresses,
                **transfer_fields,
                "parsed_at": DEFAULT_AS_OF - 9 * DAY,
            }
        )
    return write_input_tables(
        folder, chain_messages=messages, jetton_operations=operations
    )


def measure_shuffle_bytes_per_idle_row(
    spark: SparkSession, job: Callable[..., DataFrame], folder: str
) -> float:
    """Return a job's shuffle write bytes per padding row, with auto broadcast joins disabled."""
    session = spark.newSession()
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        to_sorted_tuples(job(session, folder))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return (
        sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in stage_ids
        )
        / IDLE_ROWS
    )


def test_audit_scales_task_count_with_rows_without_changing_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    for row_count, expected_tasks in ((1000, 3), (4000, 9)):
        messages = [{"msg_id": n, "in_tx_id": n} for n in range(row_count)]
        transactions = [{"tx_id": 2 * n} for n in range(row_count)]
        tables = {"chain_messages": messages, "chain_transactions": transactions}
        inputs = Inputs(spark, write_input_tables(tmp_path / str(row_count), **tables))
        fk_checks_df = audits.check_foreign_keys(inputs, rows_per_task=1000)
        assert (
            fk_checks_df.select(input_file_name()).distinct().count() == expected_tasks
        )
        assert to_sorted_tuples(
            audits.summarize_foreign_key_checks(fk_checks_df).filter("total_rows > 0")
        ) == [
            ("chain_messages.in_tx_id", row_count, 0, row_count // 2, row_count // 2),
            ("chain_messages.out_tx_id", row_count, row_count, 0, 0),
        ]
    assert spark.conf.getAll == original_conf


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    df = make_df(spark, "id bigint", [(None,), (0,), *((n,) for n in range(20_000))])
    keys_df = make_df(spark, "id int", [(None,), *((n,) for n in range(0, 20_000, 20))])
    for num_words, max_rows in ((joins.SIEVE_WORDS, 1010), (256, 1500), (1, 20_002)):
        monkeypatch.setattr(joins, "SIEVE_WORDS", num_words)
        filtered_df = joins.bloom_filter(df, keys_df, ["id"])
        assert filtered_df.filter("id IS NULL OR id % 20 = 0").count() == 1002
        assert filtered_df.count() <= max_rows


def test_balances_are_exact_despite_address_hash_collisions(
    spark, tangled, monkeypatch
):
    def colliding_hash(*cols: str):
        return pmod(xxhash64(*cols), lit(3))

    monkeypatch.setattr(running, "key_hash", lambda _, keys: colliding_hash(*keys))
    monkeypatch.setattr(
        balances, "_hashed", lambda *cols: [colliding_hash(c).alias(c) for c in cols]
    )
    expected = SqlReference(tangled).table("jetton_balances")
    assert_matches_reference(jobs.jetton_balances(spark, tangled), expected)


def test_swap_build_does_not_shuffle_messages_from_unrelated_traces(spark, padded):
    assert 0 < measure_shuffle_bytes_per_idle_row(spark, jobs.dex_swaps, padded) < 30


def test_balance_build_does_not_shuffle_addresses_of_unrelated_operations(
    spark, padded
):
    assert (
        0 < measure_shuffle_bytes_per_idle_row(spark, jobs.jetton_balances, padded) < 96
    )


def test_unrelated_rows_add_little_shuffle_to_conflict_report(spark, tangled, padded):
    baseline = measure_shuffle_bytes_per_idle_row(
        spark, jobs.key_conflict_report, tangled
    )
    assert (
        0
        < measure_shuffle_bytes_per_idle_row(spark, jobs.key_conflict_report, padded)
        < baseline + 30
    )


def test_incremental_balance_update_does_not_shuffle_unaffected_wallets(
    spark, tmp_path
):
    def make_wallet_row(n: int) -> dict:
        addresses = {
            "address": make_address("w", n),
            "owner": make_address("o", n),
            "jetton_master": "T",
        }
        return {
            "state_id": n,
            "check_time": n,
            "last_tx_lt": 0,
            "balance": 5,
            **addresses,
        }

    def run_update(session: SparkSession, folder: str) -> DataFrame:
        warehouse = Warehouse(session, str(tmp_path / "marts"))
        incremental.update_balances(Inputs(session, folder), warehouse)
        return warehouse[JETTON_BALANCES].read().filter("balance <> 5")

    wallets = list(map(make_wallet_row, range(IDLE_ROWS)))
    run_update(
        spark,
        write_input_tables(tmp_path, jetton_wallets=wallets, account_state=wallets),
    )
    message_fields = {
        "msg_id": 1,
        "created_lt": 1,
        "utime": 0,
        "parsed_at": DEFAULT_AS_OF,
    }
    mint = {
        "kind": "mint",
        "successful": True,
        "wallet": make_address("w", 7),
        "amount": 2,
    } | message_fields
    assert (
        0
        < measure_shuffle_bytes_per_idle_row(
            spark, run_update, write_input_tables(tmp_path, jetton_operations=[mint])
        )
        < 30
    )
    balances_df = Warehouse(spark, str(tmp_path / "marts"))[JETTON_BALANCES].read()
    assert to_sorted_tuples(balances_df.groupBy("balance").count()) == [
        (5, IDLE_ROWS - 1),
        (7, 1),
    ]
