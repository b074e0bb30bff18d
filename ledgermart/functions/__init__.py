"""Column functions for exact arithmetic, UTC timestamps, JSON fields and text."""
