"""ML models. Each entry point trains and persists a model, then scores with the persisted copy."""

from ledgermart.models.anomalies import market_anomaly_scores
from ledgermart.models.failures import transfer_failure_model
from ledgermart.models.nft_prices import nft_price_model
from ledgermart.models.segments import trader_segments

__all__ = [
    "market_anomaly_scores",
    "nft_price_model",
    "trader_segments",
    "transfer_failure_model",
]
