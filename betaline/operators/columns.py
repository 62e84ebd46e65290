"""Avoid repeated evaluation of expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, evaluating each once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter. That doubles the work, and a
    long expression can then exceed the JVM's method size limit for compilation. Spark does not
    inline through a generator, so the values are exploded from a single-element array.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    computed = df.withColumn("_values", explode(array(values)))
    return computed.withColumns({name: col("_values")[name] for name in columns}).drop(
        "_values"
    )
