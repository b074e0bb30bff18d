"""Data sources: the indexer's tables, the market registry and external services."""
