"""Plans that compose operators to build the marts from the input tables."""
