"""Tests for model quality on held-out data and for data leakage."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgermart import models
from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.models import anomalies, failures, nft_prices, segments
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from tests.support import (
    make_df,
    read_input_rows,
    write_input_tables,
    to_records,
    get_sample_folder,
    to_sorted_tuples,
)
from tests.tolerances import area_under_roc


def test_failure_model_meets_auc_threshold_without_label_leakage(spark):
    inputs = Inputs(spark, get_sample_folder("sf0.01"))
    warehouse = Warehouse(spark)
    predictions = to_sorted_tuples(
        models.transfer_failure_model(spark, inputs, warehouse)
    )
    msg_ids, labels, probabilities = zip(*predictions)
    values = {
        row["msg_id"]: row["value"]
        for row in read_input_rows(inputs.folder, "chain_messages")
    }
    baseline_auc = area_under_roc(
        [-values.get(msg_id, 0) for msg_id in msg_ids], labels
    )
    auc = area_under_roc(probabilities, labels)
    assert auc >= max(0.75, baseline_auc - 0.05)
    (metrics,) = to_records(warehouse[failures.FAILURE_QUALITY].read())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    is_holdout = col("utime") >= (DEFAULT_AS_OF - timedelta(days=7)).timestamp()
    flipped_df = inputs["jetton_operations"].withColumn(
        "successful", col("successful") != is_holdout
    )
    rescored_df = models.transfer_failure_model(
        spark, inputs.supplying(jetton_operations=flipped_df)
    )
    assert [row[-1] for row in to_sorted_tuples(rescored_df)] == pytest.approx(
        probabilities, rel=1e-9
    )


def test_price_model_falls_back_from_item_to_collection_to_market(spark):
    rng = Random(2)
    base_prices = {("cheap", f"c{n}"): 10**9 for n in range(20)}
    base_prices |= {("dear", f"d{n}"): 10**12 * (4 if n % 2 else 1) for n in range(20)}
    deals = [
        (*item, int(price * rng.uniform(0.9, 1.1)))
        for item, price in [*base_prices.items()] * 4
    ]
    schema = "collection string, address string, price decimal(38,0)"
    model = nft_prices.fit_price_model(make_df(spark, schema, deals))
    cases = [
        ("dear", "d1", 4e12),
        ("dear", "new", 2e12),
        (None, "stray", (2e21) ** 0.5),
    ]
    items = make_df(spark, "collection string, address string, expected double", cases)
    for item in to_records(nft_prices.predict_prices(items, model)):
        assert item["predicted_price"] == pytest.approx(item["expected"], rel=0.1)


def test_saved_segment_model_assigns_new_traders(spark):
    schema = "swap_owner string, trades int, tokens_traded int, active_days int, volume_ton double"
    training_rows = [
        (f"t{n}", count, 1, 1, 2.0 * count)
        for n, count in enumerate([1, 2, 1, 900, 1000])
    ]
    model_table = Warehouse(spark)[segments.SEGMENT_MODEL]
    model_table.replace(
        segments.fit_segments(make_df(spark, schema, training_rows), segments=2)
    )
    new_traders = make_df(
        spark, schema, [("casual", 3, 7, 1, 1.0), ("heavy", 5000, 1, 1, 9000.0)]
    )
    assignments = segments.assign_segments(new_traders, model_table.read())
    assert to_sorted_tuples(assignments, "swap_owner", "segment") == [
        ("casual", 0),
        ("heavy", 1),
    ]


def test_same_tvl_jump_is_anomalous_for_stable_pool_but_not_volatile_pool(
    spark, tmp_path
):
    rng, builds = Random(4), []
    for pool, volatility in {"steady": 0.005, "restless": 0.3}.items():
        for hours_ago in range(1, 120):
            tvl = (
                10_000
                * rng.uniform(1 - volatility, 1 + volatility)
                * (1.25 if hours_ago <= 5 else 1)
            )
            build = {
                "mart": "tvl",
                "build_time": DEFAULT_AS_OF - timedelta(hours=hours_ago),
            }
            builds.append(
                {"row_id": len(builds), "address": pool, "tvl_ton": int(tvl), **build}
            )
    scores = models.market_anomaly_scores(
        spark, write_input_tables(tmp_path, earlier_builds=builds)
    )
    assert scores.count() == 48
    flagged_rows = to_sorted_tuples(scores.filter("unusual"), "address", "build_time")
    assert flagged_rows == [("steady", DEFAULT_AS_OF - timedelta(hours=5))]


def test_per_series_spread_gains_weight_with_more_observations(spark):
    schema = anomalies.ANOMALY_MODEL.schema
    series_baselines = [
        ("price", str(move_count), 0.0, 0.5, move_count) for move_count in (10, 30)
    ]
    model = make_df(spark, schema, [("price", None, 0.0, 0.1, 999), *series_baselines])
    moves_schema = (
        "metric string, address string, value int, previous_value int, change double"
    )
    moves = make_df(
        spark,
        moves_schema,
        [("price", address, 2, 1, 1.2) for address in ("0", "10", "30")],
    )
    scores = dict(
        to_sorted_tuples(anomalies.score_moves(moves, model, 6), "address", "score")
    )
    assert scores == pytest.approx({"0": 1.2 / 0.1, "10": 1.2 / 0.3, "30": 1.2 / 0.4})
