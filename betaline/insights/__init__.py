"""Dashboard queries built on the marts.

Several queries scan their input twice, once for daily totals and once for detail rows, to avoid
shuffling all funds for a date into one partition. Pass a materialized mart rather than a lazy plan
to avoid recomputing it.
"""
