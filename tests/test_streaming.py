"""Tests that streams converge to the batch result regardless of order, batching or restarts."""

import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from ledgermart import jobs, queries, streaming
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import EPOCH
from ledgermart.plans import definitions
from ledgermart.sinks.layouts import SWAP_SCHEMA
from ledgermart.sinks.swap_feed import SwapFeed
from ledgermart.sinks.table import TableSpec, Table
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from ledgermart.sources.schemas import INPUT_SCHEMAS, SchemaMismatchError
from ledgermart.streaming.markets import LIVE_VOLUMES
from ledgermart.streaming.monitoring import feed_status
from ledgermart.streaming.runner import StreamOptions
from tests import tolerances
from tests.support import (
    SqlReference,
    make_arrow_table,
    assert_matches_reference,
    read_input_rows,
    write_input_tables,
    to_records,
    get_sample_folder,
    to_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_tickers": ["http_responses"],
    "stream_routed_swaps": ["jetton_operations"],
    "stream_tvl_alerts": ["earlier_builds"],
    "stream_wallet_balances": ["jetton_operations"],
    "stream_nft_holders": ["nft_transfers"],
    "stream_volume_24h": [],
    "stream_active_owners_24h": ["jetton_operations"],
    "stream_hourly_prices": ["earlier_builds"],
    "stream_freshness": ["chain_transactions", "jetton_operations", "earlier_builds"],
}


class StopAfterCommitWarehouse(Warehouse):
    """Fails the stream after a table commit but before the micro-batch is marked complete."""

    def __getitem__(self, spec: TableSpec) -> Table:
        table = super().__getitem__(spec)
        original_commit = table._commit

        def commit_and_fail(*arguments) -> None:
            original_commit(*arguments)
            raise OSError("stopped after a commit")

        table._commit = commit_and_fail
        return table


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three out-of-order batches.

    Rows exactly one day old, such as one entire build, arrive late in the last batch.
    """
    late_rows = [
        row for row in rows if DEFAULT_AS_OF - timedelta(days=1) in row.values()
    ]
    other_rows = [
        row for row in rows if DEFAULT_AS_OF - timedelta(days=1) not in row.values()
    ]
    return [other_rows[::3], other_rows[1::3], other_rows[2::3] + late_rows]


def run_with_stops(spark, name: str, tangled: str, folder: Path):
    """Run a stream over three input batches, failing on the second and recovering on the third."""
    stream = getattr(streaming, name)
    output_path = str(folder / "output")
    full_inputs = Inputs(spark, tangled)
    batches_by_table = {
        table: split_into_three_batches(read_input_rows(tangled, table))
        for table in STREAMED_TABLES[name]
    }
    static_tables = {
        table: full_inputs[table]
        for table in INPUT_SCHEMAS
        if table not in batches_by_table
    }
    swaps_df = spark.createDataFrame(
        make_arrow_table(SWAP_SCHEMA, SqlReference(tangled)["dex_swaps"])
    )

    def stage_batch(index: int) -> Inputs:
        input_path = write_input_tables(
            folder,
            **{table: batches[index] for table, batches in batches_by_table.items()},
        )
        available_swaps_df = swaps_df.filter(f"msg_id % 3 <= {index}")
        return Inputs(
            spark, input_path, {**static_tables, "dex_swaps": available_swaps_df}
        )

    stream(spark, stage_batch(0), output_path)
    with pytest.raises(StreamingQueryException, match="stopped after a commit"):
        stream(spark, stage_batch(1), StopAfterCommitWarehouse(spark, output_path))
    return stream(
        spark, stage_batch(2), output_path, options=StreamOptions(files_per_batch=1)
    ).toArrow()


@pytest.fixture(scope="module")
def results(spark, tangled, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with ThreadPoolExecutor(max_workers=5) as executor:
        yield {
            name: executor.submit(
                run_with_stops,
                spark.newSession(),
                name,
                tangled,
                tmp_path_factory.mktemp(name),
            )
            for name in streaming.__all__
        }


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_converges_to_batch_result(results, tangled, name):
    result = results[name].result()
    reference = SqlReference(tangled)
    if name in definitions.names():
        assert_matches_reference(result, reference.table(name))
    else:
        getattr(tolerances, name)(to_records(result), reference)


@contextmanager
def kept_running(stream, session, *arguments) -> Iterator[StreamingQuery]:
    with ThreadPoolExecutor(max_workers=1) as executor:
        options = StreamOptions(interval="200 milliseconds")
        future = executor.submit(stream, session, *arguments, options=options)
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active or future.result()
        try:
            yield query
        finally:
            query.stop()
    future.result()


def test_running_stream_ingests_new_files_and_stale_feed_is_reported(spark, tmp_path):
    session = spark.newSession()
    folder = write_input_tables(tmp_path)
    output_path = str(tmp_path / "output")
    with kept_running(
        streaming.stream_freshness, session, folder, output_path
    ) as query:
        for utime in (50, 20):
            transactions = make_arrow_table(
                INPUT_SCHEMAS["chain_transactions"], [{"utime": utime}]
            )
            writer = session.createDataFrame(transactions).write.mode("append")
            writer.parquet(f"{folder}/chain_transactions.parquet")
            query.processAllAvailable()
        for now, breached in {110: False, 111: True}.items():
            status_df = feed_status(spark, output_path, EPOCH + timedelta(seconds=now))
            assert to_sorted_tuples(status_df.drop("newest_time")) == [
                ("chain_transactions", 2, now - 50, 60, breached),
                ("jetton_operations", 0, None, 1800, None),
                ("top_jettons", 0, None, 1800, None),
            ]


def test_volume_stream_consumes_published_swaps_and_rerun_adds_no_duplicates(
    spark, tmp_path
):
    session = spark.newSession()
    sample_path = get_sample_folder("sf0.001")
    warehouse = Warehouse(session, tmp_path)
    reference = SqlReference(sample_path)
    swaps_df = session.createDataFrame(
        make_arrow_table(SWAP_SCHEMA, reference["dex_swaps"][:9])
    )
    initial_inputs = Inputs(session, sample_path, {"dex_swaps": swaps_df})
    with kept_running(
        streaming.stream_volume_24h, session, initial_inputs, warehouse
    ) as query:
        jobs.dex_swaps(session, sample_path, warehouse)
        query.processAllAvailable()
    assert_matches_reference(
        warehouse[LIVE_VOLUMES].read(), reference.table("stream_volume_24h")
    )
    streaming.stream_volume_24h(session, sample_path, warehouse)
    assert SwapFeed(warehouse).read().count() == len(reference["dex_swaps"])


def test_deduplicates_rows_arriving_a_month_late_without_state_store(spark, tmp_path):
    def make_sale_row(msg_id: int, day: int) -> dict:
        time_fields = {
            "created_lt": day,
            "utime": day * 86400,
            "parsed_at": DEFAULT_AS_OF,
        }
        transfer_fields = {
            "current_owner": "sale",
            "new_owner": "bob",
            "successful": True,
        }
        return {
            "msg_id": msg_id,
            "nft_item": f"item{msg_id}",
            **transfer_fields,
            **time_fields,
        }

    def make_build_row(row_id: int, day: int) -> dict:
        build_time = DEFAULT_AS_OF + timedelta(days=day)
        return {
            "row_id": row_id,
            "mart": "top_jettons",
            "address": "A",
            "build_time": build_time,
        }

    listing = {"state_id": 1, "kind": "sale", "address": "sale", "owner": "ann"}
    write_input_tables(tmp_path, nft_contracts=[listing])
    for batch in ([(1, 40)], [(2, 10), (2, 10)], [(1, 40), (2, 10)]):
        transfers = [make_sale_row(*row) for row in batch]
        builds = [make_build_row(*row) for row in batch]
        folder = write_input_tables(
            tmp_path, nft_transfers=transfers, earlier_builds=builds
        )
        holders_df = streaming.stream_nft_holders(spark, folder, tmp_path / "output")
        prices_df = streaming.stream_hourly_prices(spark, folder, tmp_path / "output")
    assert to_sorted_tuples(holders_df, "address", "deal_count") == [
        ("item1", 1),
        ("item2", 1),
    ]
    assert [
        points for _, points in to_sorted_tuples(prices_df, "hour_start", "points")
    ] == [3, 2]
    assert not list(tmp_path.glob("output/_streams/*/state"))


@pytest.mark.parametrize(
    "command", [streaming.stream_nft_holders, queries.nft_ownership_periods]
)
def test_missing_column_fails_schema_validation_at_startup(
    spark, tangled, tmp_path, command
):
    for name in ("nft_transfers", "nft_contracts"):
        Inputs(spark, tangled)[name].drop("successful").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with pytest.raises(
        SchemaMismatchError, match="nft_transfers.successful is missing"
    ):
        command(spark, tmp_path)


def test_later_file_with_missing_column_fails_stream_until_fixed(spark, tmp_path):
    transfer = {"msg_id": 1, "nft_item": "item", "new_owner": "bob", "successful": True}
    transfer |= {"created_lt": 1, "utime": 1, "parsed_at": DEFAULT_AS_OF}
    transfers = make_arrow_table(INPUT_SCHEMAS["nft_transfers"], [transfer])
    folder = write_input_tables(tmp_path / "with space")
    output_path = tmp_path / "output"
    file_path = f"{folder}/nft_transfers.parquet/part-001.parquet"
    pq.write_table(transfers.drop_columns("successful"), file_path)
    with pytest.raises(
        StreamingQueryException, match="successful is missing in .*part-001"
    ):
        streaming.stream_nft_holders(spark, folder, output_path)
    pq.write_table(transfers, file_path)
    holders_df = streaming.stream_nft_holders(spark, folder, output_path)
    assert to_sorted_tuples(holders_df, "address", "holder") == [("item", "bob")]


def test_source_override_must_be_a_streaming_dataframe(spark, tangled, tmp_path):
    inputs = Inputs(spark, tangled)
    empty_inputs = Inputs(spark, write_input_tables(tmp_path))
    streaming_inputs = inputs.supplying(
        earlier_builds=empty_inputs.stream("earlier_builds", {})
    )
    assert streaming.stream_hourly_prices(spark, streaming_inputs).isEmpty()
    static_inputs = inputs.supplying(earlier_builds=empty_inputs["earlier_builds"])
    with pytest.raises(ValueError, match="fixed table"):
        streaming.stream_freshness(spark, static_inputs)
