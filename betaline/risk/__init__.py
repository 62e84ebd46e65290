"""Per-fund risk metrics beyond the standard beta."""
