"""Accuracy checks that compare approximate results and model outputs with exact values.

Each check takes the result rows and a `SqlReference` over the same inputs.
"""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from ledgermart.constants import DEFAULT_AS_OF
from tests.brute_force import group_rows, read_table_rows
from tests.support import SqlReference, Record


def assert_counts_close(estimates: dict, exact: dict) -> None:
    """Assert that estimated counts are within tolerance of the exact counts.

    At least 99% must be within max(2, 5%), and all must be within max(5, 20%).
    """
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert sum(error > max(2, 0.05 * count) for error, count in errors) <= 0.01 * len(
        errors
    )
    assert all(error <= max(5, 0.2 * count) for error, count in errors)


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def approx_rolling_owners(rows: list[Record], reference: SqlReference) -> None:
    active_owners = defaultdict(set)
    for transfer in reference["token_transfers"]:
        for owner in {transfer["source_owner"], transfer["destination_owner"]} - {None}:
            active_owners[
                transfer["jetton_master"], transfer["transfer_time"].date()
            ].add(owner)
    assert len(rows) == len(active_owners)
    for days in (1, 7, 30):
        exact = {}
        for token, day in active_owners:
            daily_owners = (
                active_owners.get((token, day - timedelta(offset)), ())
                for offset in range(days)
            )
            exact[token, day] = len(set().union(*daily_owners))
        estimates = {
            (row["token"], row["activity_date"]): row[f"owners_{days}d"] for row in rows
        }
        assert_counts_close(estimates, exact)


def stream_active_owners_24h(rows: list[Record], reference: SqlReference) -> None:
    active_owners = defaultdict(set)
    for transfer in reference["token_transfers"]:
        slide_index = transfer["transfer_time"].timestamp() // 1200
        for owner in {transfer["source_owner"], transfer["destination_owner"]} - {None}:
            for offset in range(1, 73):
                active_owners[
                    (slide_index + offset) * 1200, transfer["jetton_master"]
                ].add(owner)
    estimates = {
        (r["window_end"].timestamp(), r["token"]): r["active_owners"] for r in rows
    }
    assert len(rows) == len(active_owners)
    assert_counts_close(
        estimates, {key: len(owners) for key, owners in active_owners.items()}
    )


def approx_trade_size_quantiles(rows: list[Record], reference: SqlReference) -> None:
    groups = group_rows(reference["direct_trades"], "platform", "token")
    assert len(rows) == len(groups)
    for row in rows:
        sizes = sorted(
            trade["amount_ton"] for trade in groups[row["platform"], row["token"]]
        )
        assert row["trades"] == len(sizes)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(sizes)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sizes))
            assert row[f"p{percentile}_nano"] in sizes[min_rank - 1 : max_rank]


def approx_busiest_accounts(rows: list[Record], reference: SqlReference) -> None:
    message_counts = Counter(
        row["destination"] for row in read_table_rows(reference, "chain_messages")
    )
    del message_counts[None]
    registered = {
        row["address"] for row in read_table_rows(reference, "market_registry")
    }
    error_bound = 0.0005 * message_counts.total()
    heavy_hitters = {
        address for address, count in message_counts.items() if count >= 2 * error_bound
    }
    assert heavy_hitters <= {row["address"] for row in rows}
    for row in rows:
        assert message_counts[row["address"]] >= error_bound
        assert abs(row["message_count"] - message_counts[row["address"]]) <= error_bound
        assert row["registered"] == (row["address"] in registered)


def approx_holder_overlap(rows: list[Record], reference: SqlReference) -> None:
    holders = defaultdict(set)
    for wallet in reference["jetton_balances"]:
        if wallet["balance_newest"] > 0 and wallet["owner"] and wallet["jetton_master"]:
            holders[wallet["jetton_master"]].add(wallet["owner"])
    assert_overlaps_close(rows, holders)


def assert_overlaps_close(rows: list[Record], holders: dict[str, set]) -> None:
    tokens = sorted(token for token, owners in holders.items() if len(owners) >= 5)
    exact = {
        (a, b): len(holders[a] & holders[b]) / len(holders[a] | holders[b])
        for a, b in combinations(tokens, 2)
    }
    estimates = {(row["token_a"], row["token_b"]): row["overlap"] for row in rows}
    assert len(estimates) == len(rows)
    assert {
        pair for pair, overlap in exact.items() if overlap >= 0.3
    } <= estimates.keys()
    for pair, overlap in estimates.items():
        assert exact[pair] >= 0.15
        assert overlap == pytest.approx(exact[pair], abs=0.1)


def trader_segments(rows: list[Record], reference: SqlReference) -> None:
    trades_by_owner = group_rows(reference["direct_trades"], "swap_owner")
    features = ("trades", "tokens_traded", "active_days", "volume_ton")
    assert len(rows) == len(trades_by_owner)
    for row in rows:
        trades = trades_by_owner[(row["swap_owner"],)]
        expected = [
            len(trades),
            len({trade["token"] for trade in trades}),
            len({trade["swap_time"].date() for trade in trades}),
            max(sum(trade["amount_ton"] for trade in trades) / 1e9, 0),
        ]
        assert [row[name] for name in features] == pytest.approx(expected)
        assert row["segment"] in range(5)

    points = np.log1p([[row[name] for name in features] for row in rows])
    if len(np.unique(points, axis=0)) >= 50:
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row["segment"] for row in rows])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def transfer_failure_model(rows: list[Record], reference: SqlReference) -> None:
    cutoff = (DEFAULT_AS_OF - timedelta(days=7)).timestamp()
    train_labels, test_labels = {}, {}
    for row in read_table_rows(reference, "jetton_operations"):
        if row["kind"] == "transfer" and row["successful"] is not None:
            (train_labels if row["utime"] < cutoff else test_labels)[row["msg_id"]] = (
                not row["successful"]
            )
    assert sorted((row["msg_id"], row["failed"]) for row in rows) == sorted(
        test_labels.items()
    )
    assert all(0 <= row["failure_probability"] <= 1 for row in rows)


def nft_price_model(rows: list[Record], reference: SqlReference) -> None:
    cutoff = DEFAULT_AS_OF - timedelta(days=14)
    priced_deals = [deal for deal in reference["nft_deals"] if (deal["price"] or 0) > 0]
    test_deals = [deal for deal in priced_deals if deal["deal_time"] >= cutoff]
    assert sorted(row["msg_id"] for row in rows) == sorted(
        deal["msg_id"] for deal in test_deals
    )
    assert all(0 < row["predicted_price"] < math.inf for row in rows)

    if min(len(test_deals), len(priced_deals) - len(test_deals)) >= 30:
        items = [
            row for row in reference["current_nft_contracts"] if row["kind"] == "item"
        ]
        collection_by_item = {item["address"]: item["collection"] for item in items}
        log_prices = defaultdict(list)
        for deal in priced_deals:
            if deal["deal_time"] < cutoff:
                for group in {None, collection_by_item.get(deal["address"])}:
                    log_prices[group].append(math.log(deal["price"]))
        baseline = [
            fmean(
                log_prices[collection_by_item.get(row["address"])] or log_prices[None]
            )
            for row in rows
        ]
        actual = np.log([float(row["price"]) for row in rows])
        log_mae = np.abs(
            np.log([row["predicted_price"] for row in rows]) - actual
        ).mean()
        assert log_mae <= 1.25 * np.abs(baseline - actual).mean()


def market_anomaly_scores(rows: list[Record], _reference: SqlReference) -> None:
    assert len(group_rows(rows, "metric", "address", "build_time")) == len(rows)
    for row in rows:
        assert row["build_time"] >= DEFAULT_AS_OF - timedelta(days=1)
        assert 0 <= row["score"] < math.inf
        assert row["unusual"] == (row["score"] > 6)


def unknown_pair_outbox_job(rows: list[Record], reference: SqlReference) -> None:
    def normalize_messages(messages: list[Record]) -> list[Record]:
        sorted_messages = sorted(
            messages, key=lambda row: (row["alert_time"], row["subject"])
        )
        return [
            {**row, "details": json.loads(row["details"])} for row in sorted_messages
        ]

    assert normalize_messages(rows) == normalize_messages(
        reference["unknown_pair_messages"]
    )
