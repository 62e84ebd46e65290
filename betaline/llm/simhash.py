"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, which
`pigeonhole` plans from their global statistics. Every candidate pair is verified, oversized buckets
are split into tiles, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from betaline.llm.batches import slice_by_weight, text_slices
from betaline.llm.pigeonhole import (
    BITS,
    SearchPlan,
    best_partition_count,
    bit_matrix,
    split_into_cells,
    count_by_distance,
    group_correlated_bits,
    build_bitmask,
)
from betaline.llm.shingles import shingle_hashes
from betaline.llm.skew import salted_left_join
from betaline.operators.components import connected_components, union_roots
from betaline.session import materialize

_MAX_BATCH_PAIRS = 1 << 19
_BUCKET_ENTRY_SCHEMA = "fingerprint bigint, node bigint, part tinyint, key bigint, stored boolean, probes boolean"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the minimum `doc_id` in its group.

    Groups are the connected components of documents whose fingerprints differ in at most
    `max_distance` bits; the search is exact. Returns one row per input row. Texts with no words get
    fingerprint 0 and are matched as usual. Each fingerprint uses its minimum `doc_id` as its node
    ID, so with duplicate IDs, two fingerprints sharing that minimum are treated as connected. A row
    with a null ID adds no edges and gets a component only if another row shares its fingerprint.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("node"))
        .dropna()
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance), [], "a", "b"
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labelled = salted_left_join(fingerprints, groups, "fingerprint", spread_by="doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def fingerprint(text: Column | str, shingle_size: int) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half the `shingle_hashes`."""

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            bits = np.zeros((len(texts), BITS), bool)
            for row, text_bytes in enumerate(texts.cast(pa.binary()).to_pylist()):
                bits[row] = _compute_fingerprint_bits(
                    shingle_hashes(text_bytes, shingle_size)
                )
            yield pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return simhash(text)


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    partition_count: int | None = None,
    probe_cost: float = 50.0,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`.

    `nodes` holds distinct `fingerprint` values, each with its `node` ID. `probe_cost` is the cost
    of one shuffled probe, measured in comparisons. `probe_cost`, `partition_count` (by default the
    cheapest for the node count) and `tile_size` affect performance but never connectivity.
    """
    nodes = nodes.select("fingerprint", "node")
    plan = plan_search(nodes, max_distance, partition_count, probe_cost)
    bucket_entries = nodes.mapInArrow(
        partial(_assign_buckets, plan), _BUCKET_ENTRY_SCHEMA
    )
    tiles = _build_bucket_tiles(materialize(bucket_entries), tile_size)
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a bigint, b bigint"
    )


def plan_search(
    nodes: DataFrame, distance: int, partition_count: int | None, probe_cost: float
) -> SearchPlan:
    """Build a search plan from bit correlations and value histograms over all fingerprints.

    Only fixed-size summaries are collected to the driver: a 64x64 co-occurrence matrix and 65,536
    counts per cell.
    """
    node_count = nodes.count()
    sums = nodes.select("fingerprint").mapInArrow(
        _count_bit_cooccurrences, "pair int, count bigint"
    )
    sums = sums.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    cooccurrences = np.bincount(
        sums["pair"].to_numpy(), sums["count"].to_numpy(), BITS * BITS
    )
    group_count = partition_count or best_partition_count(
        node_count, distance, probe_cost
    )
    partitions = group_correlated_bits(
        cooccurrences.reshape(BITS, BITS), node_count, group_count
    )

    cells = [cell for partition in partitions for cell in split_into_cells(partition)]
    values = array(
        *(col("fingerprint").bitwiseAND(build_bitmask(cell)) for cell in cells)
    )
    histograms = (
        nodes.select(posexplode(values)).groupBy("pos", "col").count().toArrow()
    )
    cell_ids, values, counts = (column.to_numpy() for column in histograms.columns)
    distance_counts = {
        cell: count_by_distance(
            cell, values[cell_ids == i], counts[cell_ids == i], distance
        )
        for i, cell in enumerate(cells)
    }
    return SearchPlan(partitions, distance_counts, distance, probe_cost)


def _compute_fingerprint_bits(hash_batches: Iterator[np.ndarray]) -> np.ndarray:
    bit_counts = np.zeros(BITS, np.int64)
    hash_count = 0
    for hashes in hash_batches:
        bit_counts += bit_matrix(hashes).sum(axis=0, dtype=np.uint32)
        hash_count += len(hashes)
    return bit_counts > hash_count // 2


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cooccurrences = np.zeros((BITS, BITS))
    for batch in batches:
        bits = bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
        cooccurrences += bits.T @ bits
    pairs = np.arange(cooccurrences.size, dtype=np.int32)
    yield pa.record_batch(
        {"pair": pairs, "count": cooccurrences.ravel().astype(np.int64)}
    )


def _assign_buckets(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries in plan.visits(batch["fingerprint"].to_numpy()):
            rows = batch.take(entries.pop("row"))
            yield pa.record_batch(
                {name: rows[name] for name in batch.schema.names} | entries
            )


def _build_bucket_tiles(bucket_entries: DataFrame, tile_size: int) -> DataFrame:
    """Collect each bucket's `stored` and `probes` nodes into one row per tile.

    Both sides are hashed into slices of about `tile_size` nodes and each pair of slices forms a
    tile, so a small bucket is a single tile and an oversized one becomes a grid.
    """
    sides = ("stored", "probes")
    oversized_buckets = (
        bucket_entries.groupBy("part", "key")
        .agg(
            *(
                ceil(count_if(side) / tile_size).alias(f"{side}_slices")
                for side in sides
            )
        )
        .filter(greatest("stored_slices", "probes_slices") > 1)
    )
    height, width = (greatest(f"{side}_slices", lit(1)) for side in sides)
    row, column = (pmod(xxhash64("fingerprint"), size) for size in (height, width))
    row_tiles = when(col("stored"), sequence(row * width, row * width + width - 1))
    column_tiles = when(col("probes"), sequence(column, height * width - 1, width))
    tile_ids = coalesce(array_union(row_tiles, column_tiles), row_tiles, column_tiles)

    tile = col("tile")
    node = struct("fingerprint", "node")
    stored = when(col("stored") & (floor(tile / width) == row), node)
    probes = when(col("probes") & (tile % width == column), node)
    return (
        bucket_entries.join(materialize(oversized_buckets), ["part", "key"], "left")
        .withColumn("tile", explode(tile_ids))
        .groupBy("part", "key", "tile")
        .agg(collect_list(stored).alias("stored"), collect_list(probes).alias("probes"))
        # Each fingerprint probes all its neighbours, so only the larger of a pair needs to find it.
        .filter(array_max("probes.fingerprint") > array_min("stored.fingerprint"))
        .select(*sides)
    )


def _verify_candidate_pairs(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_stored, n_probes = (side.value_lengths().to_numpy() for side in batch.columns)
        for chunk in slice_by_weight(
            n_stored.astype(np.int64) * n_probes, _MAX_BATCH_PAIRS
        ):
            (stored, stored_nodes), (probes, probe_nodes) = (
                [field.to_numpy() for field in side[chunk].flatten().flatten()]
                for side in batch.columns
            )
            pair_counts = np.repeat(n_stored[chunk], n_probes[chunk])
            ends = np.repeat(np.cumsum(n_stored[chunk]), n_probes[chunk])
            probe_idx = np.repeat(np.arange(len(probes)), pair_counts)
            stored_idx = (
                np.arange(len(probe_idx)) + (ends - np.cumsum(pair_counts))[probe_idx]
            )
            is_match = (
                np.bitwise_count(
                    (probes[probe_idx] ^ stored[stored_idx]).view(np.uint64)
                )
                <= distance
            )
            forest = _build_spanning_forest(
                probe_nodes[probe_idx[is_match]], stored_nodes[stored_idx[is_match]]
            )
            yield pa.record_batch(forest, ["a", "b"])


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = union_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
