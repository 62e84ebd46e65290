"""Structured Streaming jobs that update warehouse tables as bars and trades arrive.

Results do not depend on arrival order, batch sizes or restarts. Corrections and duplicates can
arrive arbitrarily late, so no watermark could safely evict state from a state store. State is kept
in time-partitioned Parquet tables instead, and each micro-batch reads only the affected partitions.
"""
