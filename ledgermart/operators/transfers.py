"""Enrich token operations with their token and derive transfer and supply metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    timestamp_seconds,
    unix_seconds,
)

from ledgermart.functions.amounts import total
from ledgermart.functions.times import DAY, timestamp_lit, utc_date
from ledgermart.relational.joins import bloom_filter, skew_join
from ledgermart.relational.keys import get_latest_parsed

_ORIGIN_COLUMNS = ["msg_id", "originated_msg_id", "query_id", "created_lt"]
_TRANSFER_DETAIL_COLUMNS = ["source_owner", "destination_owner", "amount", "sub_op"]


def wallet_tokens(wallets: DataFrame) -> DataFrame:
    """Map each `wallet` to the `jetton_master` in its latest parsed state, dropping nulls."""
    tokens = get_latest_parsed(wallets, "jetton_master").withColumnRenamed(
        "address", "wallet"
    )
    return tokens.filter(col("jetton_master").isNotNull())


def lookup_wallet_tokens(wallets: DataFrame, operations: DataFrame) -> DataFrame:
    """Return `wallet_tokens` for the wallets referenced by `operations`.

    A Bloom filter limits the shuffle to those wallets plus a few false positives.
    """
    addresses = operations.select(col("wallet").alias("address"))
    return wallet_tokens(bloom_filter(wallets, addresses, ["address"]))


def with_token(
    operations: DataFrame, tokens: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `jetton_master` to each operation by joining a `wallet_tokens` lookup on `wallet`."""
    return skew_join(operations, tokens, ["wallet"], how)


def get_transfer_attempts(operations: DataFrame, *columns: str) -> DataFrame:
    """Return `msg_id` and the given columns for deduplicated transfers, including failed ones.

    Rows that share a `msg_id` are exact duplicates, so a hash-based `distinct` over only the
    required columns is enough to remove them.
    """
    return (
        operations.filter(col("kind") == "transfer")
        .select("msg_id", *columns)
        .distinct()
    )


def get_successful_transfers(operations: DataFrame) -> DataFrame:
    """Return successful transfers with `transfer_time` and `wallet`, without deduplicating."""
    transfer_time = timestamp_seconds("utime").alias("transfer_time")
    transfers = operations.filter(col("successful") & (col("kind") == "transfer"))
    return transfers.select(
        *_ORIGIN_COLUMNS, transfer_time, "wallet", *_TRANSFER_DETAIL_COLUMNS
    )


def token_transfers(operations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per successful transfer from a wallet in the `wallet_tokens` lookup."""
    transfers = with_token(get_successful_transfers(operations).distinct(), tokens)
    return transfers.select(
        *_ORIGIN_COLUMNS, "transfer_time", "jetton_master", *_TRANSFER_DETAIL_COLUMNS
    )


def filter_operations_after(operations: DataFrame, start: datetime) -> DataFrame:
    """Keep operations after `start`, using a predicate that is pushed down to the scan."""
    return operations.filter(col("utime") > unix_seconds(timestamp_lit(start)))


def explode_participants(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into sender and receiver rows of (token, transfer_time, owner)."""
    return transfers.select(
        col("jetton_master").alias("token"),
        "transfer_time",
        explode(array("source_owner", "destination_owner")).alias("owner"),
    )


def count_active_owners(
    operations: DataFrame, tokens: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the distinct owners who sent or received each token since 24 hours before `as_of`."""
    return (
        explode_participants(
            token_transfers(filter_operations_after(operations, as_of - DAY), tokens)
        )
        .groupBy("token")
        .agg(count_distinct("owner").alias("active_owners_24"))
    )


def compute_daily_supply(operations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute daily minted and burned amounts and the cumulative net supply per token."""
    supply_changes = (
        operations.filter(col("successful") & col("kind").isin("mint", "burn"))
        .select("msg_id", "kind", "utime", "wallet", "amount")
        .distinct()
    )
    daily_totals = (
        with_token(supply_changes, tokens)
        .groupBy(
            col("jetton_master").alias("token"),
            utc_date(timestamp_seconds("utime")).alias("event_date"),
        )
        .agg(
            total("amount", col("kind") == "mint").alias("minted"),
            total("amount", col("kind") == "burn").alias("burnt"),
        )
    )
    cumulative_window = Window.partitionBy("token").orderBy("event_date")
    return daily_totals.withColumn(
        "net_supply", F.sum(col("minted") - col("burnt")).over(cumulative_window)
    )
