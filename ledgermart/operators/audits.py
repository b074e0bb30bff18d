"""Data quality checks for records that the marts silently drop or could misreport."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from ledgermart.functions.amounts import coalesce_zero, total
from ledgermart.functions.text import normalize_symbol
from ledgermart.functions.times import utc_date
from ledgermart.operators.transfers import get_transfer_attempts
from ledgermart.parallel import run_in_parallel
from ledgermart.relational.frames import literal_rows, union_all
from ledgermart.relational.joins import skew_join, with_membership
from ledgermart.relational.keys import get_latest_parsed
from ledgermart.sinks.scratch import materialize, materialize_with_shuffle_partitions
from ledgermart.sources.inputs import Inputs
from ledgermart.sources.registry import get_swap_pools

# Combined number of source and target rows per task in a foreign key check.
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values should exist in a target table, filtered by `target_kind` if set."""

    table: str
    column: str
    target_table: str
    target_column: str
    target_kind: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("chain_messages", "in_tx_id", "chain_transactions", "tx_id"),
    ForeignKey("chain_messages", "out_tx_id", "chain_transactions", "tx_id"),
    ForeignKey("jetton_operations", "msg_id", "chain_messages", "msg_id"),
    ForeignKey("jetton_operations", "wallet", "jetton_wallets", "address"),
    ForeignKey("jetton_wallets", "state_id", "account_state", "state_id"),
    ForeignKey("jetton_wallets", "jetton_master", "jetton_master", "address"),
    ForeignKey("nft_contracts", "state_id", "account_state", "state_id"),
    ForeignKey(
        "nft_transfers", "nft_item", "nft_contracts", "address", target_kind="item"
    ),
)


def check_foreign_keys(inputs: Inputs, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Check referential integrity, returning link, is_null, broken_value and rows.

    Each orphaned value gets its own row; valid and null values are rolled up per foreign key.
    Source and target values are matched in one aggregation, which combines hot keys and nulls
    map-side. The task count scales with the row count to bound memory per task. The result is
    materialized.
    """

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        targets = inputs[fk.target_table]
        if fk.target_kind:
            targets = targets.filter(col("kind") == fk.target_kind)
        source_values = inputs[fk.table].select(fk.column, lit(False))
        all_values = source_values.union(targets.select(fk.target_column, lit(True)))
        value = col("value")
        is_target = col("is_target")
        return (
            all_values.toDF("value", "is_target")
            .groupBy(value)
            .agg(count_if(~is_target).alias("count"), bool_or(is_target).alias("known"))
            .filter(col("count") > 0)
            .select(
                lit(fk.name).alias("link"),
                value.isNull().alias("is_null"),
                when(~col("known"), value.cast("string")).alias("broken_value"),
                "count",
            )
        )

    tables = sorted(
        {name for fk in FOREIGN_KEYS for name in (fk.table, fk.target_table)}
    )
    counts = run_in_parallel(inputs.spark, (inputs[name].count for name in tables))
    row_counts = dict(zip(tables, counts, strict=True))
    max_rows = max(
        row_counts[fk.table] + row_counts[fk.target_table] for fk in FOREIGN_KEYS
    )
    results = (
        union_all(map(check_foreign_key, FOREIGN_KEYS))
        .groupBy("link", "is_null", "broken_value")
        .agg(F.sum("count").alias("rows"))
    )
    return materialize_with_shuffle_partitions(results, max_rows // rows_per_task + 1)


def summarize_foreign_key_checks(results: DataFrame) -> DataFrame:
    """Count total, null and orphaned rows and distinct orphaned values per foreign key.

    Foreign keys of empty tables are included.
    """
    fk_names = literal_rows(
        results.sparkSession, "link string", [(fk.name,) for fk in FOREIGN_KEYS]
    )
    return (
        union_all([results, fk_names])
        .groupBy("link")
        .agg(
            total("rows").alias("total_rows"),
            total("rows", col("is_null")).alias("null_rows"),
            total("rows", col("broken_value").isNotNull()).alias("broken_rows"),
            count("broken_value").alias("broken_values"),
        )
    )


def find_lookalike_symbols(masters: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find tokens sharing a normalized symbol. `leader` is the group's most transferred token."""
    transfer_counts = transfers.groupBy(col("jetton_master").alias("address")).count()
    tokens = materialize(
        get_latest_parsed(masters, "symbol")
        .join(transfer_counts, "address", "left")
        .select(
            "address",
            "symbol",
            normalize_symbol("symbol").alias("folded"),
            coalesce_zero("count").alias("transfers"),
        )
    ).filter(col("folded") != "")
    symbol_groups = tokens.groupBy("folded").agg(
        min_by("address", struct(-col("transfers"), "address")).alias("leader"),
        count("*").alias("members"),
    )
    duplicate_symbols = symbol_groups.filter(col("members") > 1)
    return skew_join(tokens, duplicate_symbols, ["folded"]).select(
        *tokens.columns, "leader"
    )


def summarize_swap_outcomes(
    operations: DataFrame, transfers: DataFrame, swaps: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count transfers into swap pools by outcome, per platform and day."""
    inbound_pools = (
        get_swap_pools(registry)
        .filter(col("type").isin("in", "token2ton") & col("platform").isNotNull())
        .select(col("address").alias("destination_owner"), "platform")
        .distinct()
    )
    attempts = get_transfer_attempts(
        skew_join(operations, inbound_pools, ["destination_owner"]),
        "platform",
        "utime",
        "successful",
    )
    attempts = with_membership(attempts, "msg_id", swaps.select("msg_id"), "is_swap")
    attempts = with_membership(
        attempts, "msg_id", _find_refunded_transfers(transfers), "came_back"
    )
    outcome = (
        when(~col("successful").eqNullSafe(True), "failed")
        .when(col("is_swap"), "swapped")
        .when(col("came_back"), "refunded")
        .otherwise("unexplained")
    )
    outcomes = ("failed", "swapped", "refunded", "unexplained")
    attempt_date = utc_date(timestamp_seconds("utime")).alias("attempt_date")
    return attempts.groupBy("platform", attempt_date).agg(
        count("*").alias("attempts"),
        *(count_if(outcome == name).alias(name) for name in outcomes),
    )


def _find_refunded_transfers(transfers: DataFrame) -> DataFrame:
    """Return the `msg_id` of transfers followed by a reverse transfer of the same token and trace."""
    trace_token_keys = ["originated_msg_id", "jetton_master"]
    join_keys = [*trace_token_keys, "source_owner", "destination_owner"]
    latest_reverse_transfers = (
        transfers.groupBy(*trace_token_keys, "destination_owner", "source_owner")
        .agg(F.max("created_lt"))
        .toDF(*join_keys, "returned_lt")
    )
    return (
        skew_join(transfers, latest_reverse_transfers, join_keys)
        .filter(col("returned_lt") > col("created_lt"))
        .select("msg_id")
    )
