"""Tests for balance calculation and reconciliation against known results."""

from pyspark.sql.functions import col

from ledgermart import queries
from ledgermart.operators import balances
from ledgermart.plans import definitions
from tests.support import (
    SqlReference,
    assert_matches_reference,
    make_df,
    to_sorted_tuples,
)


def test_balance_deltas_avoid_join_explosion_on_skewed_owner(spread_out):
    num_rows = 100_000
    latest_wallets_df = spread_out.range(num_rows).selectExpr(
        "string(id) AS wallet_address",
        "'router' AS owner",
        "'T' AS jetton_master",
        "id * 100 AS last_tx_lt",
    )
    operations_df = spread_out.range(num_rows).selectExpr(
        "id AS msg_id",
        "'transfer' AS kind",
        "id * 100 AS created_lt",
        "0 AS utime",
        "true AS successful",
        "'sender' AS wallet",
        "'router' AS destination_owner",
        "2 AS amount",
    )
    tokens_df = make_df(
        spread_out, "wallet string, jetton_master string", [("sender", "T")]
    )
    postings_df = balances.postings(operations_df, tokens_df)
    deltas_df = balances.compute_balance_deltas(latest_wallets_df, postings_df)
    later_transfer_count = num_rows - 1 - col("last_tx_lt") / 100
    assert to_sorted_tuples(
        deltas_df.groupBy(col("delta") / later_transfer_count).count()
    ) == [(2, num_rows - 1)]


def test_holder_backfill_supports_custom_lookback(spark, tangled):
    sql_30d = definitions.build_standalone_sql("holder_backfill_daily")
    sql_90d = sql_30d.replace("2024-01-01", "2023-11-02").replace(
        "range(30)", "range(90)"
    )
    expected = SqlReference(tangled).connection.sql(sql_90d).to_arrow_table()
    assert_matches_reference(
        queries.holder_backfill_daily(spark, tangled, days=90), expected
    )
