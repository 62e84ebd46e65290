"""Trade-level intraday analytics."""
