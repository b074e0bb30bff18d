"""Tests for contract executor calls. All executor responses are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest

from ledgermart import jobs
from ledgermart.plans.published import with_own_history
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.http import send_requests, make_json_sender
from ledgermart.sources.inputs import Inputs
from tests.support import make_df, write_input_tables, to_sorted_tuples


def test_stored_responses_produce_readings_and_only_failed_calls_are_retried(
    spark, tmp_path
):
    state = {
        "check_time": 5,
        "last_tx_lt": 1,
        "balance": 0,
        "code": "Y29kZQ==",
        "data": "ZGF0YQ==",
    }
    vault_pool = {
        "kind": "dex_pool",
        "platform": "dex_birch",
        "type": "in",
        "address": "vault",
    }
    router_pool = {"address": "lp", "name": "LP Token for A", "admin_address": "admin"}
    input_dir = write_input_tables(
        tmp_path,
        account_state=[
            {"state_id": 0, "address": "lp", **state},
            {"state_id": 1, "address": "vault", **state},
        ],
        jetton_master=[{"state_id": 0, **router_pool}],
        market_registry=[
            {"entry_id": 0, **vault_pool},
            {"entry_id": 1, "kind": "lp_admin", "address": "admin"},
        ],
    )

    def make_executor(reserve: int, failing_method: str | None = None):
        def execute(payload: str) -> str:
            request = json.loads(payload)
            assert (request["code"], request["data"]) == ("Y29kZQ==", "ZGF0YQ==")
            if request["method"] == failing_method:
                raise TimeoutError
            result = [
                reserve if kind == "int" else request["address"]
                for kind in request["expected"]
            ]
            return json.dumps({"exit_code": 0, "result": result})

        return execute

    warehouse = Warehouse(spark)
    first_run_df = jobs.pool_contract_calls(
        spark, input_dir, warehouse, executor=make_executor(7, "get_balances")
    )
    assert to_sorted_tuples(
        first_run_df.filter("body IS NULL"), "state_id", "request"
    ) == [(1, "get_balances")]
    second_run_df = jobs.pool_contract_calls(
        spark, input_dir, warehouse, executor=make_executor(10**25)
    )
    assert second_run_df.count() == 4

    inputs = with_own_history(Inputs(spark, input_dir), warehouse)
    readings_df = jobs.pool_readings_append(spark, inputs)
    assert to_sorted_tuples(readings_df, "platform", "jetton_a", "balance_b") == [
        ("dex_alder", "lp", 7),
        ("dex_birch", "vault", 10**25),
    ]


def test_send_requests_retries_up_to_max_attempts(spark):
    attempt_counts = {}

    def flaky_send(payload: str) -> str:
        attempt_counts[payload] = attempt_counts.get(payload, 0) + 1
        if attempt_counts[payload] < int(payload):
            raise ConnectionError
        return f"at try {payload}"

    requests_df = make_df(
        spark, "id int, payload string", [(1, "1"), (3, "3"), (4, "4")]
    )
    responses_df = send_requests(
        requests_df, flaky_send, tasks=2, attempts=3, backoff_seconds=0
    )
    assert to_sorted_tuples(responses_df) == [
        (1, "at try 1"),
        (3, "at try 3"),
        (4, None),
    ]


def test_json_sender_returns_client_error_body_and_raises_retryable_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), timeout) == ("POST", 3)
        status = int(request.data)
        if status == 200:
            return io.BytesIO(b"fine")
        raise urllib.error.HTTPError(
            request.full_url, status, "", {}, io.BytesIO(b"refused")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = make_json_sender("http://executor.invalid/run", timeout_seconds=3)
    assert (post("200"), post("400")) == ("fine", "refused")
    for status in ("429", "503"):
        with pytest.raises(OSError):
            post(status)
