"""Dense linear algebra on groups of vectors that are too large for one task."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnArrays = dict[str, np.ndarray | pa.Array | pa.ChunkedArray]

# Columns holding a row's block ID and the IDs of the blocks to compare it with, including its own.
BLOCK, MEETS = "_block", "_meets"


def assign_hash_blocks(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Hash each group into blocks of about `block_size` rows for all-pairs comparison.

    Single-row groups are dropped. `df` is scanned twice and should be materialized.
    """
    sizes_df = (
        df.groupBy(*group_cols).agg(count("*").alias("_size")).where(col("_size") > 1)
    )
    num_blocks = ceil(col("_size") / block_size)
    block_cols = {
        BLOCK: pmod(xxhash64(id_col), num_blocks),
        MEETS: sequence(lit(0), num_blocks - 1),
    }
    return df.join(sizes_df, list(group_cols)).withColumns(block_cols).drop("_size")


def map_tiles(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    compare_fn: Callable[[pa.Table, pa.Table], Iterable[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn(left, right)` to each tile, a pair of blocks from the same group.

    Rows that list each other's blocks in `MEETS` are compared in exactly one tile. Both blocks are
    sorted by `id_col`, and `left is right` on diagonal tiles. Memory per task is independent of
    group size. `compare_fn` should multiply the blocks and yield only the relevant results, so
    that the full set of pairs is never materialized as rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(id_col)
        left = right = tile
        if tile["_low"][0] != tile["_high"][0]:
            is_low_block = pc.equal(tile[BLOCK], tile["_low"])
            left = tile.filter(is_low_block)
            right = tile.filter(pc.invert(is_low_block))
        results = compare_fn(left, right) if len(left) and len(right) else ()
        return pa.concat_tables(
            [arrow_schema.empty_table(), *(pa.table(r, arrow_schema) for r in results)]
        )

    return (
        blocked_df.withColumn("_other", explode(MEETS))
        .withColumns(
            {"_low": least(BLOCK, "_other"), "_high": greatest(BLOCK, "_other")}
        )
        .drop(MEETS, "_other")
        .groupBy(*group_cols, "_low", "_high")
        .applyInArrow(process_tile, schema)
    )


def map_group_batches(
    df: DataFrame,
    group_col: str,
    map_fn: Callable[[Hashable, pa.RecordBatch], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Split Arrow batches by group and apply `map_fn(key, batch)` to each, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, batch in _split_batches_by_group(batches, group_col):
            yield pa.record_batch(map_fn(key, batch), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def sum_group_batches(
    df: DataFrame,
    group_col: str,
    agg_fn: Callable[[Hashable, pa.RecordBatch], np.ndarray],
) -> dict[Hashable, np.ndarray]:
    """Sum the fixed-length arrays that `agg_fn` returns for each batch, element-wise per group.

    Aggregation starts map-side, so only one array per partition and group is shuffled. The totals
    are collected to the driver, so the number of groups must be bounded.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for key, batch in _split_batches_by_group(batches, group_col):
            totals[key] += agg_fn(key, batch)
        if totals:
            yield pa.record_batch(
                {"key": list(totals), "values": list(totals.values())}
            )

    key_type = df.schema[group_col].dataType.simpleString()
    element_sums = (
        df.mapInArrow(aggregate_partition, f"key {key_type}, values array<double>")
        .select("key", posexplode("values").alias("at", "value"))
        .groupBy("key", "at")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("at")
    )
    return {
        key: batch["value"].to_numpy()
        for key, batch in _split_batches_by_group([element_sums], "key")
    }


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch | pa.Table], group_col: str
) -> Iterator[tuple[Hashable, pa.RecordBatch | pa.Table]]:
    for batch in batches:
        for key in pc.unique(batch[group_col]):
            yield key.as_py(), batch.filter(pc.equal(batch[group_col], key))
