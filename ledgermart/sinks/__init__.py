"""Output sinks: published tables and scratch storage for intermediate results."""
