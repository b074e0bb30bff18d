"""Edge-case tests for business rules, using small inputs with hand-computed results."""

import json
from datetime import date

from ledgermart import jobs, queries
from ledgermart.operators import monitoring, readings, tickers
from ledgermart.sinks.warehouse import Warehouse
from tests.support import make_df, write_input_tables, to_sorted_tuples
from tests.tangled import DAY, NOW, seconds_ago


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def spy_on_parser(monkeypatch, module, parser_name: str) -> list[list[int]]:
    """Patch a parser and return a list that records the response IDs passed to each call."""
    calls = []
    original_parser = getattr(module, parser_name)

    def spy(responses_df, *args):
        calls.append(
            [
                response_id
                for (response_id,) in to_sorted_tuples(responses_df, "response_id")
            ]
        )
        return original_parser(responses_df, *args)

    monkeypatch.setattr(module, parser_name, spy)
    return calls


def test_nft_owners_deals_periods_and_collections(spark, tmp_path):
    contracts = rows(
        "state_id kind address owner collection price",
        (1, "item", "sold", "ann", "cats", None),
        (2, "item", "listed", "shop2", "cats", None),
        (3, "item", "tied", "ann", "cats", None),
        (4, "sale", "shop1", "ann", None, 70),
        (5, "sale", "shop2", "bob", None, 90),
    )
    transfers = rows(
        "msg_id nft_item current_owner new_owner created_lt utime successful",
        (1, "sold", "minter", "ann", 5, NOW - 30, True),
        (2, "sold", "ann", "shop1", 11, NOW - 20, True),
        (3, "sold", "shop1", "bob", 12, NOW - 10, True),
        (4, "sold", "thief", "thief", 13, NOW, False),
        (5, "tied", "shop1", "ann", 11, NOW, True),
        (6, "tied", "thief", "thief", 11, NOW, False),
    )
    states = rows("state_id", (1,), (2,), (3,), last_tx_lt=10)
    input_dir = write_input_tables(
        tmp_path,
        nft_contracts=contracts,
        nft_transfers=transfers * 2,
        account_state=states,
    )
    warehouse = Warehouse(spark)

    owners_df = jobs.nft_marts_job(spark, input_dir, warehouse)
    assert to_sorted_tuples(owners_df) == [
        ("listed", "cats", "bob", 90),
        ("sold", "cats", "bob", None),
    ]
    assert "nft_owners" in warehouse.blocked
    deals_df = jobs.nft_deals(spark, input_dir)
    assert to_sorted_tuples(deals_df) == [
        (3, "shop1", "sold", seconds_ago(10), "ann", "bob", 70)
    ]
    assert to_sorted_tuples(queries.nft_ownership_periods(spark, input_dir)) == [
        ("sold", 1, "ann", seconds_ago(30), seconds_ago(10), 2),
        ("sold", 2, "bob", seconds_ago(10), None, 1),
        ("tied", 1, "ann", seconds_ago(0), None, 1),
    ]
    assert to_sorted_tuples(queries.nft_collection_stats(spark, input_dir)) == [
        ("cats", 2, 1, 1, 90, 1, 1, 70, 70)
    ]


def test_pool_token_pairs_and_ton_balances_with_per_message_fees(spark, tmp_path):
    transfers = [
        ("till", "a"),
        ("till", "b"),
        *(("duo", wallet) for wallet in "aabcc"),
        ("solo", "a"),
    ]
    input_dir = write_input_tables(
        tmp_path,
        market_registry=rows(
            "entry_id address type",
            (1, "till", "ton2token"),
            (2, "duo", "token2token"),
            (3, "solo", "token2token"),
            kind="lp",
        ),
        jetton_wallets=rows(
            "state_id address jetton_master", *zip(range(3), "abc", "ABC")
        ),
        jetton_operations=rows(
            "msg_id destination_owner wallet",
            *((msg_id, *row) for msg_id, row in enumerate(transfers)),
            kind="transfer",
        ),
        account_state=rows(
            "state_id last_tx_lt balance", (1, 10, 1000), (2, 9, 5), address="till"
        ),
        chain_transactions=rows(
            "tx_id lt compute_exit_code",
            (1, 10, 0),
            (2, 11, 0),
            (3, 12, 9),
            fee=3,
            action_result_code=0,
        ),
        chain_messages=rows(
            "source destination value in_tx_id out_tx_id",
            *(("ann", "till", 100, in_tx_id, None) for in_tx_id in (1, 2, 3)),
            ("till", "ann", 20, None, 2),
            ("till", "bob", 30, None, 2),
        ),
    )
    pairs = to_sorted_tuples(
        queries.pool_token_pairs(spark, input_dir), "address", "jetton_a", "jetton_b"
    )
    assert pairs == [("duo", "C", "A"), ("solo", None, None), ("till", "B", "TON")]
    assert to_sorted_tuples(queries.pool_ton_balances(spark, input_dir)) == [
        ("till", 1000, 97, 56, 1041)
    ]


def test_usd_tickers_convert_to_ton_and_late_rate_reprocesses_only_its_poll(
    spark, tmp_path, monkeypatch
):
    # The malformed response body is synthetic.
    columns = "response_id source fetch_time request body"
    responses = rows(
        columns,
        (1, "cex_cross", seconds_ago(600), "TONUSDT", '{"lastPrice": "2"}'),
        (
            2,
            "cex_cross",
            seconds_ago(600),
            "A",
            '{"lastPrice":"9","quoteVolume":"9"},0] <html>',
        ),
        (
            3,
            "cex_cross",
            seconds_ago(600),
            "A",
            '{"note":1,"note":2,"lastPrice":"3","quoteVolume":"5"}',
        ),
        (
            4,
            "cex_cross",
            seconds_ago(300),
            "A",
            '{"lastPrice": 1, "quoteVolume": "1.4e+01"}',
        ),
        (5, "cex_spot", seconds_ago(300), "A", '[{"last": "3", "quote_volume": "5"}]'),
    )
    listings = [(1, "cex_cross"), (2, "cex_spot")]
    registry = rows("entry_id platform", *listings, kind="cex_pair", pair_name="A")
    registry += rows("entry_id kind address", (3, "usd_token", "USD"))
    prices = [(1, seconds_ago(300), 0.5), (2, seconds_ago(299), 9.0)]
    usd_builds = rows(
        "row_id build_time price", *prices, mart="top_jettons", address="USD"
    )
    input_dir = write_input_tables(
        tmp_path,
        http_responses=responses,
        market_registry=registry,
        earlier_builds=usd_builds,
    )
    session = spark.newSession()
    result_cols = ("check_time", "price", "market_volume_ton_24")
    assert to_sorted_tuples(jobs.spot_ticker_job(session, input_dir), *result_cols) == [
        (seconds_ago(300), 1.5, 2)
    ]

    parsed_ids = spy_on_parser(monkeypatch, tickers, "read_answers")
    warehouse = Warehouse(session)
    for late_rows in (
        [],
        rows(
            columns, (6, "cex_cross", seconds_ago(300), "TONUSDT", '{"lastPrice": 4}')
        ),
        [],
    ):
        quotes_df = jobs.cross_ticker_job(
            session, write_input_tables(tmp_path, http_responses=late_rows), warehouse
        )
    assert to_sorted_tuples(quotes_df, *result_cols) == [
        (seconds_ago(600), 1.5, 2),
        (seconds_ago(300), 0.25, 4),
    ]
    assert parsed_ids == [[1, 2, 3, 4], [4, 6], []]


def test_executor_response_is_reparsed_only_until_reading_is_complete(
    spark, tmp_path, monkeypatch
):
    def make_response(response_id: int, request: str, result: list) -> dict:
        metadata = {
            "response_id": response_id,
            "source": "executor",
            "request": request,
            "state_id": 1,
        }
        return {**metadata, "body": json.dumps({"result": result})}

    parsed_ids = spy_on_parser(monkeypatch, readings, "read_executor_answers")
    warehouse = Warehouse(spark)
    write_input_tables(
        tmp_path, account_state=rows("state_id address check_time", (1, "vault", NOW))
    )
    first_batch = [
        make_response(1, "get_balances", []),
        make_response(2, "get_balances", [0, 7, 10**25]),
    ]
    for batch in (
        first_batch,
        [make_response(3, "get_token_roots", ["A", "B", ""])],
        [],
    ):
        stored_df = jobs.pool_readings_append(
            spark, write_input_tables(tmp_path, http_responses=batch), warehouse
        )
    assert to_sorted_tuples(stored_df) == [
        ("dex_birch", "vault", seconds_ago(0), "A", "B", 7, 10**25)
    ]
    assert parsed_ids == [[1, 2], [2, 3], []]


def test_low_count_alerts_only_cover_last_full_hour(spark):
    baseline = [
        (platform, seconds_ago(3601)) for platform in ("thin", None) for _ in range(96)
    ]
    last_hour = [
        ("thin", seconds_ago(1)),
        (None, seconds_ago(1)),
        (None, seconds_ago(3600)),
        ("thin", seconds_ago(0)),
    ]
    events = [("swaps", *event) for event in baseline + last_hour]
    schema = "feed string, platform string, time timestamp"
    as_of = seconds_ago(-600)
    checks_df = monitoring.check_hourly_counts(make_df(spark, schema, events), as_of)
    assert to_sorted_tuples(monitoring.build_low_count_alerts(checks_df, as_of)) == [
        (
            seconds_ago(0),
            "floor",
            "swaps thin",
            "📉 swaps thin: 1 events in the last hour (floor: 2)",
        )
    ]


def test_holder_backfill_counts_distinct_owners(spark, tmp_path):
    wallets = rows(
        "state_id address owner balance",
        (1, "a1", "ann", 0),
        (2, "a2", "ann", 0),
        (3, "b1", "bob", 5),
        jetton_master="T",
        last_tx_lt=99,
    )
    operations = rows(
        "msg_id kind wallet destination_owner amount utime",
        (1, "mint", "a1", None, 5, NOW - 5 * DAY),
        (2, "mint", "a2", None, 1, NOW - 4 * DAY),
        (3, "transfer", "a1", "bob", 5, NOW - 2 * DAY - 1),
        (4, "burn", "a2", None, 1, NOW - DAY),
        created_lt=1,
        successful=True,
    )
    input_dir = write_input_tables(
        tmp_path,
        jetton_wallets=wallets,
        account_state=wallets,
        jetton_operations=operations,
    )
    assert to_sorted_tuples(queries.holder_backfill_daily(spark, input_dir)) == [
        ("T", date(2024, 1, day), holders)
        for day, holders in zip(range(26, 31), (1, 1, 2, 2, 1))
    ]


def test_swap_matching_includes_legs_before_time_window(spark, tmp_path):
    legs = rows(
        "msg_id originated_msg_id source_owner destination_owner wallet created_lt utime",
        (1, 1, "ann", "pool", "a", 1, NOW),
        (2, 1, "pool", "ann", "b", 2, NOW - 90 * DAY),
        (3, 2, "ann", "pool", "a", 1, NOW),
        (4, 2, "ann", "pool", "a", 1, NOW - 90 * DAY),
        (5, 2, "pool", "ann", "b", 2, NOW),
        kind="transfer",
        successful=True,
        query_id=0,
        amount=5,
    )
    pool = {"kind": "dex_pool", "platform": "dex", "address": "pool"}
    input_dir = write_input_tables(
        tmp_path,
        jetton_operations=legs,
        jetton_wallets=rows(
            "state_id address jetton_master", (1, "a", "A"), (2, "b", "TON")
        ),
        market_registry=rows("entry_id type", (1, "in"), (2, "out"), **pool),
    )
    assert to_sorted_tuples(
        queries.trades_in_ton_24h(spark, input_dir), "msg_id", "direction"
    ) == [(1, "sell")]
