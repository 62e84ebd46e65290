"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from betaline.session import get_shuffle_partitions

_SALT_COL = "_salt"


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `lookup`, which has one row per key, spreading hot keys across tasks.

    Rows are salted by a hash of the `spread_by` column. Each lookup row is replicated only for the
    salts its key occurs with, so rare keys need just one copy. `df` is read twice, so materialize
    it first.
    """
    salt_count = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(_SALT_COL, pmod(xxhash64(spread_by), lit(salt_count)))
    salted_lookup = salted.select(key, _SALT_COL).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, _SALT_COL], "left").drop(_SALT_COL)
