"""Tests for prices, valuations and trader metrics on small inputs with known results."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import lit

from ledgermart import queries
from ledgermart.constants import DEFAULT_AS_OF, NANO
from ledgermart.operators import holders, market, prices, sketches, traders, valuation
from ledgermart.relational import running
from ledgermart.sources import registry as registry_lists
from tests import brute_force, tolerances
from tests.support import assert_same_rows, make_df, to_records, to_sorted_tuples

TRADES_SCHEMA = """msg_id bigint, direction string, swap_time timestamp, swap_owner string, token string,
    amount_token decimal(38,0), amount_ton decimal(38,0)"""
RESERVES_SCHEMA = """address string, jetton_a string, jetton_b string, balance_a decimal(38,0),
    balance_b decimal(38,0)"""


def timestamp_at_second(offset_seconds: int):
    return DEFAULT_AS_OF + timedelta(seconds=offset_seconds)


@pytest.fixture(scope="module")
def registry(spark):
    return make_df(
        spark, "kind string, address string", [("ton_alias", "W"), ("ton_alias", None)]
    )


@pytest.fixture(scope="module")
def busy_trades(spread_out):
    """Return trades skewed towards one bot, with amounts and times near the round-trip thresholds."""
    rng = Random(3)
    rows = [
        (
            msg_id,
            rng.choice(["buy", "sell"]),
            timestamp_at_second(rng.randrange(60) * 300 + rng.randrange(2)),
            rng.choices(["bot", "ann"], weights=[9, 1])[0],
            rng.choice("AB"),
            rng.choice([0, 94, 95, 100, *range(101, 900, 7)]) * rng.choice([1, 10**22]),
            rng.randrange(-5, 10**6),
        )
        for msg_id in range(1500)
    ]
    return make_df(spread_out, TRADES_SCHEMA, rows)


@pytest.mark.parametrize("inlined", [0, 1000])
def test_coin_flags_match_for_inlined_and_joined_lookups(
    spark, registry, monkeypatch, inlined
):
    monkeypatch.setattr(registry_lists, "MAX_INLINED_WRAPPERS", inlined)
    tokens = make_df(spark, "token string", zip([None, "TON", "W", "w"]))
    flagged_df = registry_lists.with_coin_flags(
        tokens, registry.select("*"), is_coin="token"
    )
    assert to_sorted_tuples(flagged_df) == [
        (None, False),
        ("TON", True),
        ("W", True),
        ("w", False),
    ]


def test_last_price_uses_latest_three_trades_per_direction_including_ties(spark):
    sells = [("sell", 9), ("sell", 8), ("sell", 7), ("sell", 7), ("sell", 6)]
    rows = [
        (msg_id, direction, timestamp_at_second(second), "ann", "A", 2, second * NANO)
        for msg_id, (direction, second) in enumerate([*sells, ("buy", 1)])
    ]
    actual = prices.last_trade_prices(
        make_df(spark, TRADES_SCHEMA, rows), significant_volume=38
    )
    assert to_sorted_tuples(actual) == [("A", 3.2 * NANO, 5, 38, False)]


def test_top_list_keeps_tokens_above_min_volume_or_beyond_rank_limit(spark):
    ranked_rows = [
        ("busy", 11, 1),
        ("quiet", 10, 100),
        ("tail", 5, 101),
        ("unheld", 11, 1),
    ]
    ranks = make_df(
        spark,
        "token string, market_volume_ton int, market_volume_rank int",
        ranked_rows,
    )

    def make_metric_df(column: str):
        return ranks.select("token", lit(1).alias(column))

    tokens = [(token, 1, "S", 9) for token, _, _ in ranked_rows]
    masters = make_df(
        spark, "address string, state_id int, symbol string, decimals int", tokens
    )
    top_tokens = market.build_top_tokens(
        ranks,
        make_metric_df("price_raw"),
        masters,
        make_metric_df("creation_time"),
        make_metric_df("total_holders").filter("token != 'unheld'"),
        make_metric_df("active_owners_24"),
        DEFAULT_AS_OF,
    )
    assert to_sorted_tuples(top_tokens, "address", "market_volume_rank") == [
        ("busy", 1),
        ("tail", 101),
    ]


def test_reserve_prices_require_liquid_pair_and_stop_after_two_hops(spark, registry):
    pools = [
        ("1", "A", "TON", 100 * NANO, 150 * NANO),
        ("2", "A", "W", 100 * NANO, 250 * NANO),
        ("3", "B", "A", 1, 3),
        ("4", "B", "A", 1, 5),
        ("5", "third", "B", 1, 1),
        ("6", "shallow", "TON", 1, 100 * NANO),
        ("7", "rare", "TON", 1, 900 * NANO),
        ("8", "W", "reversed", 900 * NANO, 1),
    ]
    reserves = make_df(spark, RESERVES_SCHEMA, pools)
    swap_counts = reserves.selectExpr(
        "jetton_a", "jetton_b", "if(address = '7', 100, 101) AS swaps_cnt"
    )
    actual = valuation.compute_reserve_prices(
        reserves, swap_counts.distinct(), registry
    )
    assert to_sorted_tuples(actual) == [("A", 2.0, "direct"), ("B", 8.0, "indirect")]


def test_pool_valuation_uses_first_matching_rule(spark, registry):
    pairs = ["W TON", "A W", "W A", "A B", "A x", "x B", "x y"]
    pools = [(pair, *pair.split(), 3 * NANO, 5 * NANO + NANO // 4) for pair in pairs]
    reserves = make_df(spark, RESERVES_SCHEMA, pools).withColumn("platform", lit("dex"))
    token_prices = make_df(
        spark, "token string, price_raw double", [("A", 10.0), ("B", 100.0)]
    )
    valuations = valuation.pool_values(reserves, token_prices, registry, DEFAULT_AS_OF)
    expected = {"W TON": 11, "A W": 11, "W A": 6, "A B": 555, "A x": 60, "x B": 1050}
    assert dict(to_sorted_tuples(valuations, "address", "tvl_ton")) == expected


@pytest.mark.parametrize("max_whole_group", [200, 2000])
def test_realized_gains_match_brute_force_fifo(
    busy_trades, monkeypatch, max_whole_group
):
    monkeypatch.setattr(running, "MAX_WHOLE_GROUP", max_whole_group)
    expected = brute_force.compute_fifo_gains(to_records(busy_trades))
    assert any(row["unmatched_units"] for row in expected)
    assert_same_rows(to_records(traders.compute_realized_gains(busy_trades)), expected)


def test_round_trips_match_pairwise_comparison(busy_trades):
    def is_round_trip(trade, other) -> bool:
        smaller, larger = sorted([trade["amount_token"], other["amount_token"]])
        return (
            trade["direction"] != other["direction"]
            and abs(trade["swap_time"] - other["swap_time"]) <= timedelta(seconds=600)
            and 0 < 19 * larger <= 20 * smaller
        )

    expected = {"A": [], "B": []}
    for (_, token), trades in brute_force.group_rows(
        to_records(busy_trades), "swap_owner", "token"
    ).items():
        expected[token] += [
            t["amount_ton"]
            for t in trades
            if any(is_round_trip(t, other) for other in trades)
        ]
    actual = traders.compute_round_trip_volumes(busy_trades)
    assert to_sorted_tuples(
        actual, "token", "round_trip_trades", "round_trip_nano"
    ) == [(token, len(amounts), sum(amounts)) for token, amounts in expected.items()]


def test_concentration_handles_ties_at_top_ten_and_majority_boundaries(spread_out):
    balances = {
        "even": [5] * 20,
        "steep": [10**25, 10**25 - 1],
        "long": list(range(1, 41)),
    }
    rows = [
        (token, f"o{n:02}", balance)
        for token in balances
        for n, balance in enumerate(balances[token])
    ]
    holdings = make_df(
        spread_out, "token string, owner string, holding decimal(38,0)", rows
    )
    actual = holders.compute_concentration(holdings)
    assert to_sorted_tuples(
        actual, "token", "top_owner", "top_ten_share", "majority_holders"
    ) == [
        ("even", "o00", 0.5, 11),
        ("long", "o39", 355 / 820, 12),
        ("steep", "o00", 1.0, 1),
    ]


def test_holder_overlaps_for_large_sets_and_small_sets_with_shared_owners(spark):
    id_ranges = [
        (0, 9000),
        (0, 2750),
        (4800, 13800),
        (8000, 17000),
        (0, 8000),
        (20000, 20400),
    ]
    owners = {f"large{n}": set(range(*bounds)) for n, bounds in enumerate(id_ranges)}
    owners |= {
        f"small{n}": {-1, *range(10**6 + 4 * n, 10**6 + 4 * n + 4)} for n in range(200)
    }
    owners |= {
        "twin": owners["small0"] | {-2},
        "too few": {-1, 10**6, 10**6 + 1, 10**6 + 2},
    }
    rows = [
        (token, str(owner))
        for token, owner_ids in owners.items()
        for owner in owner_ids
    ]
    actual = to_records(
        sketches.estimate_holder_overlaps(
            make_df(spark, "token string, owner string", rows)
        )
    )
    tolerances.assert_overlaps_close(actual, owners)
    assert len(actual) >= 5


def test_two_bots_holding_every_token_add_no_spurious_overlap_candidates(spark):
    owners = {
        f"token{n}": ["bot1", "bot2", *(f"{n}.{k}" for k in range(3))]
        for n in range(600)
    }
    owners["twin"] = [*owners["token0"][:3], *"abcde"]
    rows = [
        (token, owner) for token, owner_ids in owners.items() for owner in owner_ids
    ]
    holdings = make_df(spark, "token string, owner string", rows)
    sketch_members = sketches._build_bottom_k_sketches(holdings, 5, 1000)
    assert to_sorted_tuples(
        sketches._find_overlap_candidates(sketch_members, 0.3, 1000)
    ) == [("token0", "twin")]
    assert to_sorted_tuples(sketches.estimate_holder_overlaps(holdings)) == [
        ("token0", "twin", 0.3)
    ]


def test_trade_size_quantiles_return_observed_values_beyond_double_precision(spark):
    rows = [(None, "A", 10**20 + n) for n in range(1, 101)] + [
        ("p", "A", n) for n in (-4, 0, 9)
    ]
    trades = make_df(
        spark, "platform string, token string, amount_ton decimal(38,0)", rows
    )
    assert to_sorted_tuples(sketches.compute_trade_size_quantiles(trades)) == [
        (None, "A", 100, 10**20 + 50, 10**20 + 90, 10**20 + 99),
        ("p", "A", 3, 0, 9, 9),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, registry):
    destination_expr = """CASE WHEN id % 3 = 0 THEN 'W' WHEN id % 999 = 1 THEN 'just in'
        WHEN id % 2001 = 2 THEN 'just out' ELSE string(id) END AS destination"""
    messages = spark.range(0, 600_000, 1, 2).selectExpr(destination_expr)
    actual = to_sorted_tuples(sketches.find_heavy_hitter_accounts(messages, registry))
    assert actual == [
        ("W", pytest.approx(200_000, abs=150), True),
        ("just in", pytest.approx(601, abs=150), False),
    ]


def test_price_history_excludes_start_time_and_sorts_newest_first(spark, tangled):
    start = timestamp_at_second(-86400)
    end = timestamp_at_second(-3600)
    history = queries.price_history_hourly(
        spark, tangled, start_time=start, end_time=end
    )
    assert {row["ts"] for row in to_records(history)} == {
        end.timestamp(),
        end.timestamp() - 3600,
    }
    token_history = queries.price_history_hourly(spark, tangled, address="zz")
    timestamps = [row["ts"] for row in to_records(token_history)]
    assert len(timestamps) > 2
    assert timestamps == sorted(set(timestamps), reverse=True)


@pytest.mark.parametrize(
    "start", [timestamp_at_second(1), timestamp_at_second(-7 * 86400 - 1)]
)
def test_price_history_rejects_reversed_or_too_long_range(spark, tangled, start):
    with pytest.raises(ValueError, match="chart"):
        queries.price_history_hourly(spark, tangled, start_time=start)
