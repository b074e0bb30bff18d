"""Batch jobs. Each takes a session, its inputs and an output folder, and returns what it built."""

from ledgermart.jobs.backfills import approx_rolling_owners, market_backfill_hourly
from ledgermart.jobs.cycle import scheduled_cycle
from ledgermart.jobs.exports import jetton_image_cache, top_list_with_trends
from ledgermart.jobs.incremental import (
    dex_swaps_incremental,
    jetton_balances_incremental,
    jetton_operations_merge,
)
from ledgermart.jobs.nft import nft_deals, nft_marts_job
from ledgermart.jobs.quality import (
    broken_reference_audit,
    feed_floor_checks,
    key_conflict_report,
    watchdog_job,
)
from ledgermart.jobs.tickers import (
    cross_ticker_job,
    pairs_ticker_job,
    spot_ticker_job,
    unknown_pair_outbox_job,
)
from ledgermart.jobs.top_list import (
    dex_swaps,
    jetton_balances,
    platform_volume_24h,
    top_jettons_job,
)
from ledgermart.jobs.tvl import (
    accounts_recheck_update,
    dex_pool_balances,
    pool_contract_calls,
    pool_readings_append,
    tvl_job,
)

__all__ = [
    "accounts_recheck_update",
    "approx_rolling_owners",
    "broken_reference_audit",
    "cross_ticker_job",
    "dex_pool_balances",
    "dex_swaps",
    "dex_swaps_incremental",
    "feed_floor_checks",
    "jetton_balances",
    "jetton_balances_incremental",
    "jetton_image_cache",
    "jetton_operations_merge",
    "key_conflict_report",
    "market_backfill_hourly",
    "nft_deals",
    "nft_marts_job",
    "pairs_ticker_job",
    "platform_volume_24h",
    "pool_contract_calls",
    "pool_readings_append",
    "scheduled_cycle",
    "spot_ticker_job",
    "top_jettons_job",
    "top_list_with_trends",
    "tvl_job",
    "unknown_pair_outbox_job",
    "watchdog_job",
]
