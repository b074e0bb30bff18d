"""Named results that write nothing. Each takes a session and an input folder or `Inputs`."""

from ledgermart.queries.holdings import (
    approx_holder_overlap,
    balance_changes,
    holder_backfill_daily,
    holder_concentration,
    owner_portfolio_values,
    token_holder_counts,
    wallet_latest_states,
)
from ledgermart.queries.markets import (
    approx_trade_size_quantiles,
    cex_dex_price_spread,
    cex_latest_quotes,
    dex_platform_overview,
    direct_trades,
    last_trade_prices,
    latest_platform_volumes,
    price_history_hourly,
    token_candles_hourly,
    token_creation_times,
    token_launch_report,
    token_volume_ranks,
    trades_in_ton_24h,
)
from ledgermart.queries.networks import (
    approx_busiest_accounts,
    message_traces,
    owner_influence,
    token_owner_clusters,
)
from ledgermart.queries.nft import (
    nft_collection_stats,
    nft_ownership_periods,
    nft_trading_rings,
)
from ledgermart.queries.pools import (
    pair_swap_counts,
    pool_discovery,
    pool_reserves_daily,
    pool_state_requests,
    pool_token_activity,
    pool_token_pairs,
    pool_token_prices,
    pool_ton_balances,
    pool_tvl_by_symbol,
    pool_volume_24h,
    token_price_propagation,
)
from ledgermart.queries.traders import (
    round_trip_volume,
    swap_routes,
    trader_realized_gains,
    trader_retention_weekly,
)
from ledgermart.queries.transfers import (
    direct_buy_swaps,
    direct_sell_swaps,
    ranked_swap_legs,
    routed_swaps,
    swap_leg_pairs,
    token_active_owners_24h,
    token_supply_daily,
    token_transfers,
)

__all__ = [
    "approx_busiest_accounts",
    "approx_holder_overlap",
    "approx_trade_size_quantiles",
    "balance_changes",
    "cex_dex_price_spread",
    "cex_latest_quotes",
    "dex_platform_overview",
    "direct_buy_swaps",
    "direct_sell_swaps",
    "direct_trades",
    "holder_backfill_daily",
    "holder_concentration",
    "last_trade_prices",
    "latest_platform_volumes",
    "message_traces",
    "nft_collection_stats",
    "nft_ownership_periods",
    "nft_trading_rings",
    "owner_influence",
    "owner_portfolio_values",
    "pair_swap_counts",
    "pool_discovery",
    "pool_reserves_daily",
    "pool_state_requests",
    "pool_token_activity",
    "pool_token_pairs",
    "pool_token_prices",
    "pool_ton_balances",
    "pool_tvl_by_symbol",
    "pool_volume_24h",
    "price_history_hourly",
    "ranked_swap_legs",
    "round_trip_volume",
    "routed_swaps",
    "swap_leg_pairs",
    "swap_routes",
    "token_active_owners_24h",
    "token_candles_hourly",
    "token_creation_times",
    "token_holder_counts",
    "token_launch_report",
    "token_owner_clusters",
    "token_price_propagation",
    "token_supply_daily",
    "token_transfers",
    "token_volume_ranks",
    "trader_realized_gains",
    "trader_retention_weekly",
    "trades_in_ton_24h",
    "wallet_latest_states",
]
