"""Diff two versions of a keyed table and apply the resulting upserts and deletes.

Keys must be unique and non-null on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

DELETED_COL = "_deleted"


def compare_rows(
    new: DataFrame, old: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Label each row of `new` with an `action`: 'inserted', 'updated' or 'unchanged'.

    The comparison is null-safe. Keys only in `old` are returned as 'deleted', unless `how` is "left".
    """
    values = struct(*(column for column in new.columns if column not in keys))
    joined = new.select(*keys, values.alias("new")).join(
        old.select(*keys, values.alias("old")), list(keys), how
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("new") == col("old"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*keys, "new.*", action.alias("action"))


def extract_changes(diff: DataFrame) -> DataFrame:
    """Return the changed rows of a diff, with deletes flagged in `DELETED_COL`."""
    action = col("action")
    return diff.filter(action != "unchanged").withColumn(
        DELETED_COL, action == "deleted"
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` with `changes` upserted and keys flagged in `DELETED_COL` removed."""
    unchanged = target.join(changes, list(keys), "left_anti").select(*target.columns)
    return unchanged.union(changes.filter(~col(DELETED_COL)).select(*target.columns))
