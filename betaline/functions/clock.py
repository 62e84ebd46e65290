"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

# An epoch in year 1 keeps all offsets non-negative, so integer division rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds(count: Column | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def slot_number(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-length, hour-aligned time slot containing `timestamp`."""
    elapsed = (timestamp - expr(_EPOCH)).cast("interval second").cast("bigint")
    return call_function("div", elapsed, lit(slot_seconds))


def slot_start(slot_index: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a time slot."""
    return expr(_EPOCH) + seconds(slot_index * slot_seconds)
