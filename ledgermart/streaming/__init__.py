"""Structured Streaming jobs. Each incrementally updates a table and returns it when it stops."""

from ledgermart.streaming.chain import (
    stream_nft_holders,
    stream_routed_swaps,
    stream_wallet_balances,
)
from ledgermart.streaming.markets import (
    stream_active_owners_24h,
    stream_hourly_prices,
    stream_tickers,
    stream_volume_24h,
)
from ledgermart.streaming.monitoring import stream_freshness, stream_tvl_alerts

__all__ = [
    "stream_active_owners_24h",
    "stream_freshness",
    "stream_hourly_prices",
    "stream_nft_holders",
    "stream_routed_swaps",
    "stream_tickers",
    "stream_tvl_alerts",
    "stream_volume_24h",
    "stream_wallet_balances",
]
