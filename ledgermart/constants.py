"""Identifiers and units shared across the library."""

from datetime import UTC, datetime

# The native coin has no address, so outputs use this symbol as its token identifier.
COIN = "TON"
COIN_DECIMALS = 9
NANO = 10**COIN_DECIMALS

# Exchanges, named after their ticker response format.
PAIRS_EXCHANGE = "cex_pairs"
CROSS_EXCHANGE = "cex_cross"
SPOT_EXCHANGE = "cex_spot"
EXCHANGES = (PAIRS_EXCHANGE, CROSS_EXCHANGE, SPOT_EXCHANGE)

# Platforms whose reserves are read through pool contract calls, and the service that executes them.
ROUTER_PLATFORM = "dex_alder"
VAULT_PLATFORM = "dex_birch"
EXECUTOR = "executor"

# Marts whose history is stored in `earlier_builds`.
TOP_MART = "top_jettons"
PLATFORM_MART = "platform_volume"
TVL_MART = "tvl"

# Computations never read the clock, so runs are reproducible. Scheduled runs pass their own `as_of`.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
