"""Incremental updates of stored tables from newly arrived rows, without a full rebuild.

Each table is committed atomically with one watermark per feed: all rows that arrived before the
watermark have been processed. A run that fails midway therefore changes neither, and reruns are
idempotent. A feed must write its rows in arrival-time order.

Wallet rows, messages and transactions have no arrival time, so each table also tracks the IDs of
its processed wallet rows, and the swaps table tracks the open traces still missing chain data.
Incremental and full builds write the same tables, and readers need not know which one ran.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from ledgermart.constants import DEFAULT_AS_OF
from ledgermart.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    DateRange,
    to_utc,
    timestamp_lit,
    resolve_as_of,
    seconds_between,
    utc_date,
)
from ledgermart.operators import balances, swaps
from ledgermart.operators.monitoring import OPERATION_MAX_AGE_SECONDS
from ledgermart.operators.transfers import lookup_wallet_tokens, wallet_tokens
from ledgermart.plans.marts import BALANCE_INPUTS, SWAP_INPUTS, Marts
from ledgermart.relational.frames import checksum, union_all
from ledgermart.relational.joins import null_safe_join, bloom_filter, bloom_join
from ledgermart.sinks.layouts import DEX_SWAPS, JETTON_BALANCES, JETTON_OPERATIONS
from ledgermart.sinks.scratch import materialize, scratch_scope
from ledgermart.sinks.swap_feed import SwapFeed
from ledgermart.sinks.table import TableSpec, Table
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.sources.registry import get_swap_pools
from ledgermart.sources.schemas import SchemaMismatchError

OPEN_TRACES = TableSpec("dex_swaps_open_traces", "trace bigint", key=("trace",))

_REQUIRED_BATCH_COLUMNS = (
    "msg_id",
    "kind",
    "created_lt",
    "utime",
    "wallet",
    "amount",
    "parsed_at",
)


def jetton_operations_merge(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Merge parser batches, optionally for a date range, into a table partitioned by event date.

    Duplicate and late-arriving rows are expected: each `msg_id` is stored once, under its event
    date. Returns the stored table's counts per date and kind.
    """
    inputs = Inputs.of(spark, source)
    table = Warehouse.of(spark, output)[JETTON_OPERATIONS]
    inputs.check("jetton_operations")
    batch_df = inputs["jetton_operations"].filter(
        DateRange(first_date, last_date).holds(col("parsed_at"))
    )
    _require_non_null(batch_df, _REQUIRED_BATCH_COLUMNS)
    table.insert_new(batch_df.distinct())

    event_time = timestamp_seconds("utime")
    is_late = seconds_between(event_time, "parsed_at") > OPERATION_MAX_AGE_SECONDS
    return (
        table.read()
        .groupBy(utc_date(event_time).alias("event_date"), "kind")
        .agg(
            count("*").alias("operations"),
            count_if("successful").alias("successful_operations"),
            count_if(is_late).alias("late_operations"),
            F.max("parsed_at").alias("last_parsed_at"),
        )
    )


def dex_swaps_incremental(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge newly parsed operations into the swaps table and return each swap's change type.

    If the table does not exist, it is first bootstrapped to one day before `as_of`.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    table = warehouse[DEX_SWAPS]
    inputs.check(*SWAP_INPUTS)
    if not table.exists():
        update_swaps(inputs, warehouse, resolve_as_of(as_of) - DAY)
    before = table.read()
    update_swaps(inputs, warehouse)
    changes = _diff_tables(before, table.read(), "msg_id")
    return changes.withColumn("row", coalesce("new", "old")).select(
        "msg_id", "row.*", "change_type"
    )


def jetton_balances_incremental(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert balances from new operations and states, and return the diff for every wallet.

    If the table does not exist, it is first bootstrapped to one day before `as_of`.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    table = warehouse[JETTON_BALANCES]
    inputs.check(*BALANCE_INPUTS)
    if not table.exists():
        update_balances(inputs, warehouse, resolve_as_of(as_of) - DAY)
    columns = ["wallet_address", "balance", "balance_newest"]
    before = table.read().select(*columns)
    update_balances(inputs, warehouse)
    return _diff_tables(before, table.read().select(*columns), "wallet_address").select(
        "wallet_address",
        "new.*",
        col("old.balance").alias("old_balance"),
        col("old.balance_newest").alias("old_balance_newest"),
        "change_type",
    )


def update_swaps(
    inputs: Inputs, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Update the swaps table with the operations parsed before `until` (all by default).

    A late row can complete, change or invalidate swaps only within its own trace. A trace is thus
    reprocessed only if it has new operations, is still open, or uses a wallet whose token has
    changed, and only differences are written. Changing the registered pools forces a full rebuild.
    Messages with conflicting swaps are excluded, and reported until the conflict is resolved.
    """
    marts = Marts(inputs.spark, inputs)
    table = warehouse[DEX_SWAPS]
    open_traces_table = warehouse[OPEN_TRACES]
    progress = _Progress.of(
        table, "parsed_before", marts.operations, col("parsed_at"), until
    )
    fingerprint = (
        f"{checksum(get_swap_pools(marts.registry))} {marts.rules.purchase_fee}"
    )
    operations, existing = progress.included, None
    with scratch_scope(inputs.spark):
        wallet_rows = _PendingWalletRows(marts.wallets, warehouse, DEX_SWAPS)
        if table.marks().get("basis") == fingerprint:
            changes = (progress.arrivals, wallet_rows.with_changed_token(operations))
            traces = materialize(
                union_all([*map(swaps.traces_of, changes), open_traces_table.read()])
            )
            operations = materialize(swaps.filter_by_traces(operations, traces))
            partition_dates = table.days_of(
                operations.withColumnRenamed("utime", "swap_time")
            )
            existing = materialize(
                swaps.filter_by_traces(table.read(partition_dates), traces)
            )
        legs = swaps.extract_legs(operations, marts.wallet_tokens, marts.registry)
        detection = marts.detect_swaps(materialize(legs))
        detected_swaps = detection.swaps.rows
        open_traces = materialize(detection.open_traces)

        # Until the swaps are committed, a restart must find both the old and the new open traces.
        open_traces_table.append(open_traces)
        SwapFeed(warehouse).deliver(detected_swaps)
        if existing is None:
            table.replace(detected_swaps, basis=fingerprint, **progress.mark)
        else:
            stale_swaps = existing.join(detected_swaps, "msg_id", "left_anti")
            table.merge(
                detected_swaps.subtract(existing), cleared=stale_swaps, **progress.mark
            )
        warehouse.conflicts(DEX_SWAPS).replace(detection.swaps.conflicts)
        open_traces_table.replace(open_traces)
        wallet_rows.record()


def update_balances(
    inputs: Inputs, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Update balances with the operations parsed and states read before `until` (all by default).

    Affected wallets are recomputed rather than adjusted by a delta, because a new state may
    include operations that were already applied.
    """
    marts = Marts(inputs.spark, inputs)
    table = warehouse[JETTON_BALANCES]
    op_progress = _Progress.of(
        table, "parsed_before", marts.operations, col("parsed_at"), until
    )
    read_at = timestamp_seconds("check_time")
    state_progress = _Progress.of(
        table, "read_before", inputs["account_state"], read_at, until
    )
    with scratch_scope(inputs.spark):
        wallet_rows = _PendingWalletRows(marts.wallets, warehouse, JETTON_BALANCES)
        if op_progress.name in table.marks():
            affected = materialize(
                _find_affected_wallets(marts, wallet_rows, op_progress, state_progress)
            )
            wallet_operations = balances.filter_wallet_operations(
                affected, op_progress.included
            )
            tokens = materialize(lookup_wallet_tokens(marts.wallets, wallet_operations))
            updated = materialize(
                balances.compute_balances_for_wallets(
                    affected, state_progress.included, op_progress.included, tokens
                )
            )
            existing = bloom_filter(table.read(), updated, updated.columns)
            table.merge(
                updated.subtract(existing), **op_progress.mark, **state_progress.mark
            )
        else:
            snapshot = inputs.supplying(
                jetton_operations=op_progress.included,
                account_state=state_progress.included,
            )
            table.replace(
                Marts(inputs.spark, snapshot).rebuilt_balances,
                **op_progress.mark,
                **state_progress.mark,
            )
        wallet_rows.record()


@dataclass(frozen=True)
class _Progress:
    """A feed's watermarks: the one committed with the table, and the target for this run."""

    name: str
    feed: DataFrame
    arrival_time: Column
    stored: datetime
    target: datetime

    @classmethod
    def of(
        cls,
        table: Table,
        name: str,
        feed: DataFrame,
        arrival_time: Column,
        until: datetime | None,
    ) -> "_Progress":
        stored = datetime.fromisoformat(table.marks().get(name, EPOCH.isoformat()))
        requested = to_utc(until) if until else _get_feed_cutoff(feed, arrival_time)
        return cls(name, feed, arrival_time, stored, max(stored, requested))

    @property
    def mark(self) -> dict[str, str]:
        return {self.name: self.target.isoformat()}

    @property
    def included(self) -> DataFrame:
        return self.feed.filter(self.arrival_time < timestamp_lit(self.target))

    @property
    def arrivals(self) -> DataFrame:
        """New rows, plus those at the last processed timestamp, which may have been incomplete."""
        return self.included.filter(
            self.arrival_time >= timestamp_lit(self.stored - MICROSECOND)
        )


class _PendingWalletRows:
    """Tracks the `jetton_wallets` rows not yet processed into a target table."""

    def __init__(self, wallets: DataFrame, warehouse: Warehouse, spec: TableSpec):
        seen_spec = TableSpec(
            f"{spec.name}_wallet_rows", "state_id bigint", key=("state_id",)
        )
        self._wallets = wallets
        self._seen = warehouse[seen_spec]
        unseen = wallets.join(self._seen.read(), "state_id", "left_anti")
        self._new_ids = materialize(unseen.select("state_id"))

    @cached_property
    def new(self) -> DataFrame:
        """The `address` column of the pending rows."""
        candidates = bloom_filter(self._wallets, self._new_ids, ["state_id"])
        pending = null_safe_join(candidates, self._new_ids, ["state_id"], "left_semi")
        return materialize(pending.select("address"))

    def with_changed_token(self, operations: DataFrame) -> DataFrame:
        """Filter to operations on wallets whose token the pending rows set, change or unset."""
        after = bloom_join(self._wallets, self.new, ["address"], "left_semi")
        before = after.join(self._new_ids, "state_id", "left_anti")
        combined = wallet_tokens(before).union(wallet_tokens(after))
        changed = combined.groupBy(*combined.columns).count().filter(col("count") == 1)
        return bloom_join(operations, materialize(changed), ["wallet"], "left_semi")

    def record(self) -> None:
        """Mark the pending rows as processed."""
        self._seen.append(self._new_ids)


def _find_affected_wallets(
    marts: Marts,
    wallet_rows: _PendingWalletRows,
    op_progress: _Progress,
    state_progress: _Progress,
) -> DataFrame:
    """Return all rows of wallets that new operations, states or wallet rows may have changed."""
    wallets = marts.wallets.withColumnRenamed("address", "wallet_address")
    remapped_ops = wallet_rows.with_changed_token(op_progress.included)
    receivers = materialize(
        remapped_ops.select(col("destination_owner").alias("owner")).distinct()
    )
    postings = balances.postings(
        op_progress.arrivals, lookup_wallet_tokens(marts.wallets, op_progress.arrivals)
    )
    affected_dfs = [
        balances.find_wallets_with_postings(wallets, postings),
        bloom_join(wallets, state_progress.arrivals, ["state_id"], "left_semi"),
        bloom_join(wallets, receivers, ["owner"], "left_semi"),
        wallet_rows.new.withColumnRenamed("address", "wallet_address"),
    ]
    affected = union_all(df.select("wallet_address") for df in affected_dfs).distinct()
    addresses = materialize(affected.toDF("address"))
    return bloom_join(marts.wallets, addresses, ["address"], "left_semi")


def _diff_tables(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return (key, old, new, change_type) for every key in either version of a table."""
    values = struct(*(name for name in before.columns if name != key))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old == new, "same")
        .otherwise("update")
    )
    return (
        before.select(key, values.alias("old"))
        .join(after.select(key, values.alias("new")), key, "full")
        .withColumn("change_type", change_type)
    )


def _get_feed_cutoff(feed: DataFrame, arrival_time: Column) -> datetime:
    """Return the earliest exclusive cutoff that covers every row in the feed."""
    (max_micros,) = feed.agg(unix_micros(F.max(arrival_time))).first()
    return EPOCH + ((max_micros or 0) + 1) * MICROSECOND


def _require_non_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise on nulls in `columns`. A column missing from one file of a batch is read as null."""
    if not df.filter(" OR ".join(f"{name} IS NULL" for name in columns)).isEmpty():
        raise SchemaMismatchError(
            f"a delivery has rows without one of: {', '.join(columns)}"
        )
