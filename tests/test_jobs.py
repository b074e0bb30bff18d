"""Tests for job outputs, idempotency, locking and failure recovery."""

import json
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgermart import jobs, queries
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import HOUR
from ledgermart.jobs import cycle, top_list
from ledgermart.jobs.exports import TOP_LIST_EXPORT
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.plans.published import with_own_history, with_published_marts
from ledgermart.sinks import layouts
from ledgermart.sinks.lease import RunInProgressError, exclusive_run
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from ledgermart.sources.schemas import INPUT_SCHEMAS, SchemaMismatchError
from tests import brute_force
from tests.support import (
    SqlReference,
    assert_matches_reference,
    assert_same_rows,
    read_input_rows,
    write_input_tables,
    to_records,
    get_sample_folder,
    to_sorted_tuples,
)

TASKS = [task for wave in cycle.WAVES for task in wave]


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="module")
def resumed_cycle(spark, sample, tmp_path_factory):
    """Run the cycle three times, failing the jetton_balances task on the first run.

    Return the warehouse, the names of the tasks started in each run, and the final report.
    """
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("cycle"))
    tasks_per_run = []

    def run_instrumented_task(task, marts, output):
        tasks_per_run[-1].add(task.name)
        if task.name == "jetton_balances" and len(tasks_per_run) == 1:
            raise OSError("executor lost")
        return task.run(marts, output)

    waves = [
        [replace(task, run=partial(run_instrumented_task, task)) for task in wave]
        for wave in cycle.WAVES
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cycle, "WAVES", waves)
        tasks_per_run.append(set())
        with pytest.raises(ExceptionGroup):
            jobs.scheduled_cycle(spark, sample, warehouse)
        for _ in range(2):
            tasks_per_run.append(set())
            report = jobs.scheduled_cycle(spark, sample, warehouse)
    return warehouse, tasks_per_run, report


def test_failure_skips_only_downstream_tasks_and_restart_runs_only_incomplete_tasks(
    resumed_cycle,
):
    _, (first_run, second_run, third_run), _ = resumed_cycle
    downstream_tasks = {"top_jettons_job", "dex_pool_balances", "tvl_job"}
    assert first_run == {task.name for task in TASKS} - downstream_tasks
    assert second_run == {"jetton_balances"} | downstream_tasks
    assert third_run == set()


def test_resumed_cycle_output_matches_reference(resumed_cycle, sample):
    (warehouse, _, report), expected = resumed_cycle, SqlReference(sample)
    assert_matches_reference(report, expected.table("scheduled_cycle"))
    for task in TASKS:
        stored_df = warehouse[task.writes].read().drop("details", "is_repeat")
        assert_matches_reference(stored_df, expected.table(task.name))


def test_tasks_read_only_tables_written_by_earlier_waves():
    written_tables = set()
    for wave in cycle.WAVES:
        assert all(written_tables.issuperset(task.reads) for task in wave)
        written_tables.update(task.writes for task in wave)


def test_history_append_is_idempotent_and_visible_to_queries(
    spark, resumed_cycle, sample
):
    inputs = with_published_marts(Inputs(spark, sample), resumed_cycle[0])
    warehouse = Warehouse(spark)
    next_hour = DEFAULT_AS_OF + HOUR
    for as_of in (DEFAULT_AS_OF, next_hour, next_hour):
        build_df = top_list.add_platform_volumes(Marts(spark, inputs, as_of), warehouse)
    history_df = warehouse[layouts.PLATFORM_VOLUME_HISTORY].read()
    assert to_sorted_tuples(history_df.select("build_time").distinct()) == [
        (DEFAULT_AS_OF,),
        (next_hour,),
    ]

    latest_df = queries.latest_platform_volumes(
        spark, with_own_history(inputs, warehouse)
    )
    columns = ["build_time", "platform", "market_volume_ton"]
    assert to_sorted_tuples(latest_df, *columns) == to_sorted_tuples(build_df, *columns)


def test_marts_can_be_queried_in_sql(spark, sample):
    session = spark.newSession()
    Marts(session, sample).create_views("nft_deals", "nft_owners")
    deals = session.sql("SELECT * FROM nft_deals")
    assert_matches_reference(deals, SqlReference(sample).table("nft_deals"))


def test_concurrent_cycle_is_rejected(spark, sample):
    warehouse = Warehouse(spark)
    with exclusive_run(warehouse.location / cycle.LEASE_DIR), pytest.raises(
        RunInProgressError
    ):
        jobs.scheduled_cycle(spark, sample, warehouse)


def test_schemas_are_validated_before_any_write(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    invalid_df = (
        inputs["nft_transfers"].drop("new_owner").withColumn("utime", lit("noon"))
    )
    with pytest.raises(
        SchemaMismatchError, match="new_owner is missing.*utime is string, not bigint"
    ):
        jobs.scheduled_cycle(
            spark, inputs.supplying(nft_transfers=invalid_df), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_build_jobs_write_tables_unless_keys_conflict(spark, sample, tangled):
    layouts_by_task = {
        task.name: task.writes for task in TASKS if "ticker" not in task.name
    }
    del layouts_by_task["watchdog_job"]
    warehouse = Warehouse(spark)
    expected = SqlReference(sample)
    build_jobs = (jobs.top_jettons_job, jobs.tvl_job)

    for folder, as_of in ((sample, DEFAULT_AS_OF), (tangled, DEFAULT_AS_OF + HOUR)):
        steps = [partial(job, spark, folder, warehouse, as_of) for job in build_jobs]
        run_in_parallel(
            spark, [*steps, partial(jobs.nft_marts_job, spark, folder, warehouse)]
        )
        for name, layout in layouts_by_task.items():
            assert_matches_reference(warehouse[layout].read(), expected.table(name))
        layouts_by_task.pop("pool_readings_append", None)
    for layout in (layouts.DEX_SWAPS, layouts.DEX_POOL_BALANCES, layouts.NFT_OWNERS):
        assert not warehouse.conflicts(layout).read().isEmpty()


def test_conflict_report_keeps_nulls_and_ignores_duplicate_rows(
    spark, tangled, tmp_path
):
    tables = {name: read_input_rows(tangled, name) for name in INPUT_SCHEMAS}
    tables_to_duplicate = (
        "jetton_operations",
        "nft_transfers",
        "staged_nft_transfers",
        "http_responses",
    )
    write_input_tables(tmp_path, **tables)
    folder = write_input_tables(
        tmp_path, **{name: tables[name][::-1] for name in tables_to_duplicate}
    )
    expected = brute_force.key_conflict_report(SqlReference(tangled))
    assert len({row["mart"] for row in expected}) == 3
    assert any(None in row["differing_values"] for row in expected)
    assert_same_rows(to_records(jobs.key_conflict_report(spark, folder)), expected)


def test_pair_quotes_are_scaled_inverted_and_rounded_half_to_even(spark, tmp_path):
    def make_entry(name: str, price) -> dict:
        volumes = {"quoteVolume24h": 2.5, "mainVolume24h": 3.5}
        return {"name": name, "buyPrice": price, "sellPrice": 3, **volumes}

    entries = [
        make_entry("A-TON", "1"),
        make_entry("A-TON", 1),
        make_entry("TON-B", -3),
        make_entry("TON-B", 5),
    ]
    body = json.dumps({"success": True, "data": [*entries, make_entry("C-TON", None)]})
    metadata = {
        "response_id": 1,
        "source": "cex_pairs",
        "fetch_time": DEFAULT_AS_OF,
        "request": "1",
    }
    listing = {"kind": "cex_pair", "platform": "cex_pairs", "price_multiplier": 10.0}
    registry = [
        {"entry_id": position, "pair_name": name, "token_position": position, **listing}
        for position, name in enumerate(["A-TON", "TON-B"])
    ]
    folder = write_input_tables(
        tmp_path, http_responses=[{**metadata, "body": body}], market_registry=registry
    )

    warehouse = Warehouse(spark)
    quotes = jobs.pairs_ticker_job(spark, folder, warehouse)
    actual = to_sorted_tuples(quotes, "pair_name", "price", "market_volume_ton_24")
    assert actual == [("A-TON", 20.0, 2), ("TON-B", 1 / 40, 4)]
    report = warehouse[layouts.INVALID_RESPONSES["cex_pairs"]].read()
    assert to_sorted_tuples(report, "problem") == [
        ("no_figures: A-TON",),
        ("no_figures: TON-B",),
    ]


def test_cached_image_is_not_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark)
    for state_id, image_data in enumerate(["R0lGOA==", "PHN2Zw=="]):
        token = {"state_id": state_id, "address": "A", "image_data": image_data}
        latest_df = jobs.jetton_image_cache(
            spark, write_input_tables(tmp_path, jetton_master=[token]), warehouse
        )
    assert to_sorted_tuples(latest_df, "content") == [(b"<svg",)]
    cached_df = warehouse[layouts.IMAGE_CACHE].read()
    assert to_sorted_tuples(cached_df, "media_type", "content") == [
        ("image/gif", b"GIF8")
    ]


def test_top_list_is_exported_in_rank_order(spark, sample, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    tokens = jobs.top_list_with_trends(spark, sample, warehouse, min_volume=7)

    def read_export(section: str) -> list[dict]:
        files = sorted(
            Path(warehouse.current_edition(TOP_LIST_EXPORT), section).glob("*.json")
        )
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    ranked_rows = to_sorted_tuples(
        tokens, "market_volume_rank", "address", "market_volume_ton", "volume_percent"
    )
    assert [
        (token["address"], token["marketVolume"]) for token in read_export("jettons")
    ] == [
        (address, {"value": volume, "percent": percent})
        for _, address, volume, percent in ranked_rows
    ]
    platforms = SqlReference(sample)["latest_platform_volumes"]
    (summary,) = read_export("summary")
    assert len(read_export("platforms")) == len(platforms)
    assert (summary["total"], summary["minMarketVolume"]) == (
        platforms[0]["total_volume_ton"],
        7,
    )


def test_batches_merge_in_any_order_and_rewrite_only_affected_partitions(
    spark, tangled
):
    warehouse = Warehouse(spark)
    cutoff_date = date(2024, 1, 20)
    table = warehouse[layouts.JETTON_OPERATIONS]
    early_dates = [date(2024, 1, 1)]
    jobs.jetton_operations_merge(spark, tangled, warehouse, last_date=cutoff_date)
    original_folders = table.folders(early_dates)
    jobs.jetton_operations_merge(spark, tangled, warehouse, first_date=date(2024, 2, 1))
    summary = jobs.jetton_operations_merge(spark, tangled, warehouse)
    assert_matches_reference(
        summary, SqlReference(tangled).table("jetton_operations_merge")
    )
    assert original_folders
    assert table.folders(early_dates) == original_folders


def test_merge_rejects_input_file_with_missing_column(spark, tangled, tmp_path):
    folder = write_input_tables(
        tmp_path, jetton_operations=read_input_rows(tangled, "jetton_operations")[:5]
    )
    operations_path = tmp_path / "jetton_operations.parquet"
    pq.write_table(
        pq.read_table(operations_path).drop("amount"),
        operations_path / "part-999.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="amount"):
        jobs.jetton_operations_merge(spark, folder)


def test_backfill_rewrites_only_requested_partitions(spark, resumed_cycle, sample):
    inputs = with_published_marts(Inputs(spark, sample), resumed_cycle[0])
    warehouse = Warehouse(spark)
    backfill_date = date(2024, 1, 29)
    table = warehouse[layouts.MARKET_HISTORY]
    jobs.market_backfill_hourly(spark, inputs, warehouse)
    original_folders = set(table.folders())
    jobs.market_backfill_hourly(
        spark, inputs, warehouse, first_date=backfill_date, last_date=backfill_date
    )
    assert [*(set(table.folders()) - original_folders)] == table.folders(
        [backfill_date]
    )
    assert_matches_reference(
        table.read(), SqlReference(sample).table("market_backfill_hourly")
    )
