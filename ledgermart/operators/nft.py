"""NFT owners, deals and collections.

A listed item is held by a sale contract, whose owner is the seller.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    max_by,
    struct,
    timestamp_seconds,
    when,
)

from ledgermart.functions.amounts import coalesce_zero
from ledgermart.relational.joins import skew_join
from ledgermart.relational.keys import (
    KeyCheckResult,
    check_unique_key,
    get_latest_parsed,
    last_per_key,
)
from ledgermart.relational.running import Scan, exact_quantiles, scan_groups
from ledgermart.sinks.scratch import materialize


def items(contracts: DataFrame) -> DataFrame:
    """Return each item's latest parsed state as (address, state_id, owner, collection)."""
    states = contracts.filter(col("kind") == "item")
    return last_per_key(
        states.select("address", "state_id", "owner", "collection"),
        ["address"],
        ["state_id"],
    )


def sales(contracts: DataFrame) -> DataFrame:
    """Return each sale contract's latest parsed state as (sale_address, seller, price)."""
    states = contracts.filter(col("kind") == "sale")
    return get_latest_parsed(states, "owner", "price").toDF(
        "sale_address", "seller", "price"
    )


def get_current_owners(
    contracts: DataFrame,
    transfers: DataFrame,
    account_states: DataFrame,
    materialize_candidates: bool = False,
) -> KeyCheckResult:
    """Resolve each item's owner and asking price from its state, or its latest transfer if newer.

    All attempts at the logical time of the latest successful transfer tie for latest, so the item is
    reported as a conflict if they disagree. `materialize_candidates` materializes the candidate rows
    that the result's `rivals` are derived from.
    """
    join_keys = ["address", "created_lt"]
    item_transfers = transfers.withColumnRenamed("nft_item", "address")
    last_success = (
        item_transfers.filter("successful").groupBy("address").agg(F.max("created_lt"))
    )
    last_transfers = skew_join(
        item_transfers.select(*join_keys, "new_owner"),
        last_success.toDF(*join_keys),
        join_keys,
    )
    updated_holder = when(col("created_lt") > col("last_tx_lt"), col("new_owner"))
    holders = (
        items(contracts)
        .join(account_states.select("state_id", "last_tx_lt"), "state_id")
        .join(last_transfers.distinct(), "address", "left")
        .select(
            "address", "collection", coalesce(updated_holder, "owner").alias("holder")
        )
    )
    owners = _with_owner(holders, contracts).select(
        "address", "collection", "owner", "price"
    )
    return check_unique_key(
        materialize(owners) if materialize_candidates else owners, "address"
    )


def find_completed_deals(listings: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find successful transfers from a sale contract in `listings` to anyone other than the seller."""
    successful_transfers = transfers.filter("successful").select(
        "msg_id",
        col("current_owner").alias("sale_address"),
        col("nft_item").alias("address"),
        timestamp_seconds("utime").alias("deal_time"),
        col("new_owner").alias("buyer"),
    )
    return (
        skew_join(successful_transfers, listings, ["sale_address"])
        .filter(col("seller") != col("buyer"))
        .select(
            "msg_id", "sale_address", "address", "deal_time", "seller", "buyer", "price"
        )
        .distinct()
    )


def build_ownership_periods(contracts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build each item's ownership history as numbered validity periods (SCD Type 2).

    Listing an item or cancelling the listing does not start a new period.
    """
    valid_transfers = (
        transfers.filter(col("successful") & col("new_owner").isNotNull())
        .select("nft_item", "created_lt", "msg_id", "utime", "new_owner")
        .distinct()
        .withColumnsRenamed({"nft_item": "address", "new_owner": "holder"})
    )
    item_key = ["address"]
    order_by = ["created_lt", "msg_id"]

    def group_into_periods(df: DataFrame, scan: Scan) -> DataFrame:
        with_previous = scan(
            df, item_key, order_by, previous=(F.max, struct(*order_by, "owner"))
        )
        is_period_start = (~col("owner").eqNullSafe(col("previous.owner"))).cast(
            "bigint"
        )
        return (
            scan(with_previous, item_key, order_by, opened=(F.sum, is_period_start))
            .groupBy(
                *item_key,
                (coalesce_zero("opened") + is_period_start).alias("period_no"),
                "owner"
            )
            .agg(
                timestamp_seconds(max_by("utime", is_period_start)).alias("valid_from"),
                count("*").alias("transfers"),
            )
        )

    history = materialize(
        _with_owner(valid_transfers, contracts).select(
            *item_key, *order_by, "utime", "owner"
        )
    )
    periods = materialize(scan_groups(history, item_key, group_into_periods))
    period_key = [*item_key, "period_no"]
    end_times = periods.select(*item_key, col("period_no") - 1, "valid_from").toDF(
        *period_key, "valid_to"
    )
    return periods.join(end_times, period_key, "left").select(
        *period_key, "owner", "valid_from", "valid_to", "transfers"
    )


def compute_collection_stats(owners: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute item, owner, listing and paid-deal statistics for each collection."""
    collection_items = owners.dropna(subset=["collection"])
    asking_price = when(col("price") > 0, col("price"))
    item_stats = collection_items.groupBy("collection").agg(
        count("*").alias("item_count"),
        count_distinct("owner").alias("owner_count"),
        count(asking_price).alias("listed_count"),
        F.min(asking_price).alias("floor_price"),
    )
    paid_deals = materialize(
        deals.filter(col("price") > 0)
        .join(collection_items.select("address", "collection"), "address")
        .select("collection", "buyer", "price")
    )
    deal_stats = paid_deals.groupBy("collection").agg(
        count("*").alias("deal_count"),
        count_distinct("buyer").alias("buyer_count"),
        F.sum("price").alias("volume_nano"),
    )
    medians = exact_quantiles(
        paid_deals, ["collection"], "price", {"median_price": Fraction(1, 2)}
    )
    return (
        item_stats.join(deal_stats, "collection", "left")
        .fillna(0, ["deal_count", "buyer_count", "volume_nano"])
        .join(medians.drop("size"), "collection", "left")
    )


def _with_owner(df: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add `owner` and `price`, resolving a `holder` that is a sale contract to its seller."""
    listings = sales(contracts).withColumnRenamed("sale_address", "holder")
    return skew_join(df, listings, ["holder"], "left").withColumn(
        "owner", coalesce("seller", "holder")
    )
