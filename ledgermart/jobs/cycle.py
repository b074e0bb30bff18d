"""Orchestrate the collectors, the three mart builds and the watchdog from one entry point."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.constants import (
    CROSS_EXCHANGE,
    DEFAULT_AS_OF,
    PAIRS_EXCHANGE,
    SPOT_EXCHANGE,
)
from ledgermart.functions.times import to_utc, timestamp_lit
from ledgermart.jobs import nft, quality, tickers, top_list, tvl
from ledgermart.parallel import run_in_parallel
from ledgermart.plans.marts import Marts
from ledgermart.plans.published import QUOTE_TABLES
from ledgermart.plans.shared import SharedMarts
from ledgermart.relational.frames import literal_rows
from ledgermart.sinks.files import VersionLog
from ledgermart.sinks.layouts import (
    ALERT_OUTBOX,
    DEX_POOL_BALANCES,
    DEX_SWAPS,
    EXCHANGE_QUOTES,
    JETTON_BALANCES,
    NFT_DEALS,
    NFT_OWNERS,
    PLATFORM_VOLUME_HISTORY,
    POOL_READINGS,
    TOP_JETTONS_HISTORY,
    TVL_HISTORY,
)
from ledgermart.sinks.lease import exclusive_run
from ledgermart.sinks.table import TableSpec
from ledgermart.sinks.warehouse import Output, Warehouse
from ledgermart.sources.inputs import Inputs, Source
from ledgermart.sources.schemas import REQUIRED_TABLES

log = logging.getLogger(__name__)

LEASE_DIR = "_cycles/lease"


@dataclass(frozen=True)
class Task:
    """A step in the cycle, with its output table and upstream table dependencies."""

    name: str
    run: Callable[[Marts, Warehouse], DataFrame]
    writes: TableSpec
    reads: tuple[TableSpec, ...] = ()


def _build_collector_task(name: str, exchange: str) -> Task:
    return Task(
        name,
        partial(tickers.collect_quotes, exchange=exchange),
        EXCHANGE_QUOTES[exchange],
    )


# Tasks within a wave run in parallel and depend only on tables written by earlier waves.
WAVES = (
    (
        _build_collector_task("pairs_ticker_job", PAIRS_EXCHANGE),
        _build_collector_task("cross_ticker_job", CROSS_EXCHANGE),
        _build_collector_task("spot_ticker_job", SPOT_EXCHANGE),
        Task("dex_swaps", top_list.publish_swaps, DEX_SWAPS),
        Task("jetton_balances", top_list.publish_balances, JETTON_BALANCES),
        Task("pool_readings_append", tvl.take_in_readings, POOL_READINGS),
        Task("nft_marts_job", nft.publish_owners, NFT_OWNERS),
        Task("nft_deals", nft.publish_deals, NFT_DEALS),
    ),
    (
        Task(
            "top_jettons_job",
            top_list.add_top_list,
            TOP_JETTONS_HISTORY,
            reads=(DEX_SWAPS, JETTON_BALANCES, *QUOTE_TABLES),
        ),
        Task(
            "platform_volume_24h",
            top_list.add_platform_volumes,
            PLATFORM_VOLUME_HISTORY,
            reads=(DEX_SWAPS, *QUOTE_TABLES),
        ),
        Task(
            "dex_pool_balances",
            tvl.publish_reserves,
            DEX_POOL_BALANCES,
            reads=(POOL_READINGS, JETTON_BALANCES),
        ),
        Task(
            "watchdog_job",
            quality.post_alerts,
            ALERT_OUTBOX,
            reads=(DEX_SWAPS, *QUOTE_TABLES),
        ),
    ),
    (
        Task(
            "tvl_job",
            tvl.add_pool_values,
            TVL_HISTORY,
            reads=(DEX_POOL_BALANCES, DEX_SWAPS),
        ),
    ),
)

# Merge functions that replace the two full rebuilds in incremental mode.
MERGES = {"dex_swaps": top_list.merge_swaps, "jetton_balances": top_list.merge_balances}


def scheduled_cycle(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: datetime = DEFAULT_AS_OF,
    incremental: bool = False,
) -> DataFrame:
    """Run all scheduled jobs for one as-of time and return each job's output row count.

    Completed tasks are checkpointed, so a restart resumes where the last run stopped. A failure
    skips only downstream tasks, and all errors are raised together at the end. A task whose write
    is blocked by a key conflict reports a row count but is not checkpointed, so a rerun retries it.
    With `incremental`, the stored swaps and balances are updated by merge instead of rebuilt.
    """
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.of(spark, output)
    inputs.check(*REQUIRED_TABLES)
    cycle = _CycleState(SharedMarts(inputs, to_utc(as_of)), warehouse, to_utc(as_of))
    with exclusive_run(warehouse.location / LEASE_DIR) as confirm_lease:
        for wave in WAVES:
            confirm_lease()
            if incremental:
                wave = [
                    replace(task, run=MERGES.get(task.name, task.run)) for task in wave
                ]
            run_in_parallel(spark, (partial(cycle.attempt, task) for task in wave))
    if cycle.errors:
        raise ExceptionGroup("tasks of the cycle failed", cycle.errors)
    row_counts = [
        (task.name, cycle.row_counts[task.name]) for wave in WAVES for task in wave
    ]
    report = literal_rows(spark, "output_name string, row_count bigint", row_counts)
    return report.select(
        "output_name", timestamp_lit(as_of).alias("as_of"), "row_count"
    )


@dataclass
class _CycleState:
    """Task results and errors for a single run."""

    marts: SharedMarts
    warehouse: Warehouse
    as_of: datetime
    row_counts: dict[str, int] = field(default_factory=dict)
    unpublished: dict[str, DataFrame] = field(default_factory=dict)
    not_built: set[TableSpec] = field(default_factory=set)
    errors: list[Exception] = field(default_factory=list)

    def attempt(self, task: Task) -> None:
        if self.not_built.intersection(task.reads):
            log.error(
                "%s is skipped, because a table that it reads was not built", task.name
            )
            self.not_built.add(task.writes)
            return
        try:
            self.row_counts[task.name] = self._finish(task)
        except Exception as error:
            error.add_note(f"in the task {task.name}")
            self.errors.append(error)
            self.not_built.add(task.writes)

    def _finish(self, task: Task) -> int:
        """Run the task unless it is already checkpointed, and return its row count."""
        task_dir = (
            self.warehouse.location
            / f"_cycles/{self.as_of:%Y%m%dT%H%M%S.%f}/{task.name}"
        )
        checkpoint_log = VersionLog(task_dir)
        checkpoint = checkpoint_log.current()
        if checkpoint.content:
            log.info("%s was finished by an earlier run", task.name)
            return checkpoint.content["row_count"]
        self.marts.supply(self.warehouse, task.reads, self.unpublished)
        result_df = task.run(self.marts, self.warehouse)
        row_count = result_df.count()
        log.info("%s built %d rows", task.name, row_count)
        if task.writes.name in self.warehouse.blocked:
            self.unpublished[task.writes.name] = result_df
        else:
            checkpoint_log.commit(checkpoint, {"row_count": row_count})
        return row_count
