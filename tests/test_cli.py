"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from ledgermart import cli
from ledgermart.rules import Rules
from tests.support import SqlReference, get_sample_folder, to_sorted_tuples


def run(spark, *args) -> int:
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_accepts_parameters_as_options_and_saves_result(spark, tangled, tmp_path):
    options = [
        "--as-of",
        "2024-01-30T02:00+02:00",
        "--start-time",
        "2024-01-29T23:59:59",
    ]
    save_options = ["--save", tmp_path / "chart", "--format", "json"]
    assert (
        run(spark, "price_history_hourly", "--input", tangled, *options, *save_options)
        == 0
    )
    hours_df = spark.read.json(str(tmp_path / "chart")).select("ts").distinct()
    assert to_sorted_tuples(hours_df) == [
        (datetime(2024, 1, 30, tzinfo=UTC).timestamp(),)
    ]


def test_threshold_override_is_applied_to_marts(spark, tangled, tmp_path):
    options = ["--purchase-fee", 0, "--save", tmp_path / "buys"]
    assert run(spark, "direct_buy_swaps", "--input", tangled, *options) == 0
    src_amounts = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "buys")), "swap_src_amount"
    )
    default_swaps = SqlReference(tangled)["direct_buy_swaps"]
    assert src_amounts == sorted(
        (swap["swap_src_amount"] + Rules.purchase_fee,) for swap in default_swaps
    )


def test_exit_code_reports_blocked_table(spark, tangled, tmp_path):
    for input_dir, exit_code in {
        tangled: cli.EXIT_BLOCKED,
        get_sample_folder("sf0.001"): 0,
    }.items():
        assert (
            run(spark, "nft_marts_job", "--input", input_dir, "--output", tmp_path)
            == exit_code
        )


def test_feed_status_requires_only_output_dir(spark, tangled, tmp_path):
    run(spark, "stream_freshness", "--input", tangled, "--output", tmp_path)
    assert (
        run(spark, "feed_status", "--output", tmp_path, "--save", tmp_path / "status")
        == 0
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "status")), "breached")
        == [(True,)] * 3
    )


def test_boolean_parameter_becomes_flag():
    parse = cli.build_parser().parse_args
    args = ["scheduled_cycle", "--input=a", "--output=b"]
    assert (parse(args).incremental, parse([*args, "--incremental"]).incremental) == (
        False,
        True,
    )


@pytest.mark.parametrize("command", ["tvl_job", "stream_tickers", "trader_segments"])
def test_write_commands_require_output_dir(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--input", "tables"])
    assert "--output" in capsys.readouterr().err
