"""Jobs that build swaps, balances, the token list and platform volumes every 20 minutes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.jobs.incremental import update_balances, update_swaps
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import BALANCE_INPUTS, QUOTE_INPUTS, SWAP_INPUTS, Marts
from ledgermart.sinks.layouts import (
    DEX_SWAPS,
    JETTON_BALANCES,
    PLATFORM_VOLUME_HISTORY,
    TOP_JETTONS_HISTORY,
)
from ledgermart.sinks.scratch import materialize
from ledgermart.sinks.swap_feed import SwapFeed
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source


def top_jettons_job(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    incremental: bool = False,
) -> DataFrame:
    """Build the ranked token list, and also write swaps, balances and platform volumes.

    Returns the new list. A failed key check blocks downstream writes, but the build still runs.
    With `incremental`, the stored swaps and balances are updated rather than rebuilt, and
    conflicting swaps are excluded and reported without blocking any writes.
    """
    inputs = Inputs.of(spark, source).without(DEX_SWAPS.name)
    marts = Marts(spark, inputs, as_of)
    warehouse = Warehouse.of(spark, output)
    inputs.check(*SWAP_INPUTS, *BALANCE_INPUTS, *QUOTE_INPUTS, "jetton_master")
    warehouse.create(
        DEX_SWAPS, JETTON_BALANCES, TOP_JETTONS_HISTORY, PLATFORM_VOLUME_HISTORY
    )

    def publish() -> None:
        publish_swaps(marts, warehouse)
        if warehouse.may_write(JETTON_BALANCES, after=[DEX_SWAPS]):
            publish_balances(marts, warehouse)

    if incremental:
        merges = (
            partial(merge, marts, warehouse) for merge in (merge_swaps, merge_balances)
        )
        marts.dex_swaps, marts.jetton_balances = run_in_parallel(spark, merges)
    else:
        marts.prepare("dex_swaps", "checked_balances", "latest_quotes")
        marts.jetton_balances = marts.checked_balances.rows
        run_in_parallel(spark, [publish, partial(marts.prepare, "volume_ranks")])
    steps = (
        partial(step, marts, warehouse) for step in (add_top_list, add_platform_volumes)
    )
    top_jettons, _ = run_in_parallel(spark, steps)
    return top_jettons


def dex_swaps(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Rebuild and publish all DEX swaps, one per message."""
    marts = Marts(spark, source)
    marts.inputs.check(*SWAP_INPUTS)
    return publish_swaps(marts, Warehouse.of(spark, output))


def jetton_balances(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Rebuild and publish the current balance of every token wallet."""
    marts = Marts(spark, source)
    marts.inputs.check(*BALANCE_INPUTS)
    return publish_balances(marts, Warehouse.of(spark, output))


def platform_volume_24h(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the 24-hour volume per platform and exchange and add it to the history table."""
    marts = Marts(spark, source, as_of)
    marts.inputs.check(*SWAP_INPUTS, *QUOTE_INPUTS)
    return add_platform_volumes(marts, Warehouse.of(spark, output))


def publish_swaps(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Publish swaps if no message has a key conflict. Always return the non-conflicting rows."""
    if warehouse.publish(DEX_SWAPS, marts.checked_swaps):
        SwapFeed(warehouse).deliver(marts.checked_swaps.rows)
    return marts.checked_swaps.rows


def publish_balances(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Publish the balances after checking that they are unique per wallet."""
    warehouse.publish(JETTON_BALANCES, marts.checked_balances)
    return marts.checked_balances.rows


def merge_swaps(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Incrementally update the swaps table and return its contents."""
    update_swaps(marts.inputs, warehouse)
    return warehouse[DEX_SWAPS].read()


def merge_balances(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Incrementally update the balances table and return its contents."""
    update_balances(marts.inputs, warehouse)
    return warehouse[JETTON_BALANCES].read()


def add_top_list(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Add the token list to its history table, unless an upstream table failed to publish."""
    snapshot = materialize(marts.top_jettons)
    if warehouse.may_write(TOP_JETTONS_HISTORY, after=[DEX_SWAPS, JETTON_BALANCES]):
        warehouse[TOP_JETTONS_HISTORY].add_build(snapshot, marts.as_of)
    return snapshot


def add_platform_volumes(marts: Marts, warehouse: Warehouse) -> DataFrame:
    """Add the platform volumes to their history table, unless the swaps failed to publish."""
    snapshot = materialize(marts.platform_volumes)
    if warehouse.may_write(PLATFORM_VOLUME_HISTORY, after=[DEX_SWAPS]):
        warehouse[PLATFORM_VOLUME_HISTORY].add_build(snapshot, marts.as_of)
    return snapshot
