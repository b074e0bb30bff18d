"""Market computations, implemented as DataFrame transformations."""
