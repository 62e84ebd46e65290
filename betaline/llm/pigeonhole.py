"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds
sum to d - m + 1. Two fingerprints within distance d then differ in at least one partition by no
more than its threshold. Any such allocation finds every matching pair, so each fingerprint uses the
one with the lowest estimated cost. Correlated bits are grouped together: if they produce a skewed
bucket, that one partition can be skipped with a threshold of -1.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64

# Candidate counts are estimated from exact histograms over cells of at most this many bits.
CELL_BITS = 16

Bits = tuple[int, ...]


def build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    raw_bytes = values.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def split_into_cells(partition: Bits) -> list[Bits]:
    """Split a partition into cells of nearly equal size, each small enough for a histogram."""
    cells = np.array_split(partition, math.ceil(len(partition) / CELL_BITS))
    return [tuple(cell.tolist()) for cell in cells]


def best_partition_count(n_fingerprints: int, distance: int, probe_cost: float) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints.

    The result decreases as the number of fingerprints grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        cost_per_probe = probe_cost + n_fingerprints / 2**width
        costs = np.tile(
            cost_per_probe * _hamming_ball_sizes(width, distance)[:, None],
            (n_partitions, 1, 1),
        )
        return n_partitions * probe_cost + allocate_thresholds(costs)[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[Bits]:
    """Group the bits into partitions, given how many fingerprints have each pair of bits set.

    Each partition is seeded with the lowest-variance remaining bit, then greedily filled with the
    bits most correlated with its members.
    """
    joint = cooccurrence / max(n_fingerprints, 1)
    mean = np.diag(joint)
    std = np.sqrt(mean * (1 - mean))
    covariance = np.abs(joint - np.outer(mean, mean))
    scale = np.outer(std, std)
    correlation = np.divide(covariance, scale, out=np.ones_like(scale), where=scale > 0)
    remaining = np.argsort(std, kind="stable").tolist()
    partitions = []
    for partitions_left in range(n_partitions, 0, -1):
        size = len(remaining) // partitions_left
        group = [remaining.pop(0)]
        while len(group) < size:
            group.append(
                remaining.pop(
                    correlation[np.ix_(remaining, group)].sum(axis=1).argmax()
                )
            )
        partitions.append(tuple(group))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal thresholds [partition, query] and their cost, using dynamic programming.

    `costs[partition, threshold, query]` covers thresholds 0 to d; a threshold of -1 has zero cost.
    A threshold t uses t + 1 units, and exactly d + 1 units must be allocated.
    """
    n_partitions, n_units, n_queries = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((n_partitions, 1, n_queries)), costs], axis=1
    )
    min_costs, choices = costs_by_units[0], []
    for part_costs in costs_by_units[1:]:
        options = [
            part_costs[: total + 1] + min_costs[total::-1]
            for total in range(n_units + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_queries, n_units)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1, min_costs[n_units]


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and per-cell counts of fingerprints at each distance from each value."""

    partitions: list[Bits]
    shells: dict[Bits, np.ndarray]
    distance: int
    probe_cost: float

    def candidate_counts(self, partition: Bits, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts [threshold, query], assuming the cells are independent."""
        first_cell, *other_cells = split_into_cells(partition)
        counts = self.shells[first_cell][
            :, _pack_bits(fingerprints, first_cell)
        ].astype(float)
        for cell in other_cells:
            distance_counts = self.shells[cell]
            probs = (
                distance_counts[:, _pack_bits(fingerprints, cell)]
                / distance_counts[0].sum()
            )
            counts = np.array(
                [
                    (counts[: dist + 1] * probs[dist::-1]).sum(axis=0)
                    for dist in range(len(counts))
                ]
            )
        return counts.cumsum(axis=0)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds [partition, query] with the lowest probe and candidate cost."""
        costs = [
            self.candidate_counts(partition, fingerprints)
            + self.probe_cost
            * _hamming_ball_sizes(len(partition), self.distance)[:, None]
            for partition in self.partitions
        ]
        return allocate_thresholds(np.array(costs))[0]

    def visits(self, fingerprints: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield the buckets (`part`, `key`) that each fingerprint (`row`) is stored in or probes."""
        for part, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self.partitions[part]
            keys = fingerprints & build_bitmask(bits)
            for n_flips in range(thresholds.max(initial=0) + 1):
                rows = np.flatnonzero((thresholds >= n_flips) | (n_flips == 0))
                for flipped_bits in combinations(bits, n_flips):
                    yield {
                        "row": rows,
                        "part": np.full(len(rows), part, np.int8),
                        "key": keys[rows] ^ build_bitmask(flipped_bits),
                        "stored": np.full(len(rows), n_flips == 0),
                        "probes": thresholds[rows] >= 0,
                    }


def count_by_distance(
    cell: Bits, values: np.ndarray, counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand a cell's histogram into counts [distance, value] at each exact Hamming distance."""
    distance_counts = np.zeros((max_distance + 1, 1 << len(cell)), np.float32)
    distance_counts[0, _pack_bits(values, cell)] = counts
    all_values = np.arange(distance_counts.shape[1])
    for pos in range(len(cell)):
        distance_counts[1:] += distance_counts[:-1, all_values ^ 1 << pos]
    return distance_counts


def _pack_bits(values: np.ndarray, cell: Bits) -> np.ndarray:
    return sum((values >> bit & 1) << pos for pos, bit in enumerate(cell))


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, n_flips)) for n_flips in range(distance + 1)]
    )
