"""Business rule thresholds used to build the marts."""

from dataclasses import dataclass

from ledgermart.constants import NANO


@dataclass(frozen=True)
class Rules:
    """Thresholds for a single run. Override the defaults with `Inputs(..., rules=Rules(...))`."""

    # Processing fee, in nano, that is included in a buyer's payment but not swapped.
    purchase_fee: int = 140_000_000

    # Number of most recent trades per side (buy and sell) used to compute a trade price.
    recent_trades: int = 3

    # Direct volume, in TON, a token must exceed for its trade price to value other tokens' trades.
    significant_volume: int = 100

    # A token is listed if either its volume, in TON, or its rank number exceeds the threshold.
    listed_above_volume: int = 10
    listed_above_rank: int = 100

    # A pair is liquid if more than `liquid_swaps` traces swapped it within `liquidity_days` days.
    liquid_swaps: int = 100
    liquidity_days: int = 30

    # Pools are used for pricing only if the value of their priced side, in nano, exceeds this.
    min_pricing_worth: int = 100 * NANO
