"""Fund co-movement analytics by calendar quarter.

A quarter has at most 92 sessions, regardless of the number of funds. Each fund is represented as a
short unit vector, so correlations are dot products and the full correlation matrix is never
materialized.
"""
