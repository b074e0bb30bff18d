"""General-purpose DataFrame operations that handle data skew."""
