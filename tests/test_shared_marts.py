"""Tests that shared marts match what each job would build independently."""

import pytest

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.operators import transfers
from ledgermart.plans.shared import SharedMarts
from ledgermart.sources.inputs import Inputs
from tests.support import SqlReference, write_input_tables, to_sorted_tuples


def test_watched_messages_preserve_duplicates_without_join_fan_out(spark, tmp_path):
    watched_rows = [
        ("pool", None, None),
        ("pool", "pool", True),
        (None, "token", False),
        (None, "token", False),
        (None, None, True),
    ]
    unwatched_rows = [("token", "ann", False), (None, None, None)]
    columns = ("source", "destination", "parse_pending")
    folder = write_input_tables(
        tmp_path,
        chain_messages=[
            dict(zip(columns, row)) for row in watched_rows + unwatched_rows
        ],
        market_registry=[{"kind": "lp", "address": "pool"}] * 2,
        jetton_master=[{"address": "token"}, {"address": "token"}, {"address": "pool"}],
    )
    actual = to_sorted_tuples(
        SharedMarts(Inputs(spark, folder), DEFAULT_AS_OF).watched_messages, *columns
    )
    assert sorted(actual, key=str) == sorted(watched_rows, key=str)


def test_failed_shared_mart_is_rebuilt_on_next_access(spark, tangled, monkeypatch):
    def raise_executor_lost(_):
        raise OSError("executor lost")

    marts = SharedMarts(Inputs(spark, tangled), DEFAULT_AS_OF)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(transfers, "wallet_tokens", raise_executor_lost)
        marts.prepare("wallet_tokens")
    assert marts.wallet_tokens.count() == len(SqlReference(tangled)["wallet_tokens"])
