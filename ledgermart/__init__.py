"""Token market data marts, built from a blockchain index with PySpark."""

__version__ = "0.1.0"
