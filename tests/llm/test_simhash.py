import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from betaline.llm.pigeonhole import (
    allocate_thresholds,
    best_partition_count,
    bit_matrix,
    group_correlated_bits,
    build_bitmask,
)
from betaline.llm.queries import near_duplicates
from betaline.llm.simhash import (
    find_hamming_edges,
    find_near_duplicate_groups,
    plan_search,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def brute_force_components(fingerprints, max_distance):
    values = np.asarray(fingerprints).astype(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return reference_connected_components(len(values), np.argwhere(adjacency).tolist())


def expected_groups(texts):
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    components = brute_force_components(fingerprints, 3)
    return list(zip(range(len(texts)), fingerprints.tolist(), components, strict=True))


@pytest.fixture(scope="module")
def fingerprints():
    """Generate random chains with steps near the Hamming threshold and a cluster sharing 40 bits."""
    rng, values = random.Random(0), {0, -1}
    for _ in range(150):
        value = rng.getrandbits(64) - 2**63
        for _ in range(5):
            values.add(
                value := value ^ build_bitmask(rng.sample(range(64), rng.randint(1, 6)))
            )
    values |= {value ^ rng.getrandbits(24) << 20 for _ in range(700)}
    return np.array(rng.sample(sorted(values), len(values)))


@pytest.fixture(scope="module")
def nodes(fingerprints):
    return make_df("node bigint, fingerprint bigint", enumerate(fingerprints.tolist()))


@pytest.mark.parametrize(
    ("distance", "partitions", "probe_cost", "tile_size"),
    [(3, None, 50.0, 64), (3, 4, 0.1, 512), (3, 2, 1.0, 4), (5, 3, 1.0, 512)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    nodes, fingerprints, distance, partitions, probe_cost, tile_size
):
    edges = collect_sorted_rows(
        find_hamming_edges(nodes, distance, partitions, probe_cost, tile_size)
    )
    expected = brute_force_components(fingerprints, distance)
    assert reference_connected_components(len(fingerprints), edges) == expected


def test_clustered_fingerprints_skip_skewed_partitions(nodes, fingerprints):
    plan = plan_search(nodes, 3, 4, probe_cost=1.0)
    for bits in plan.partitions:
        keys = (fingerprints & build_bitmask(bits)).view(np.uint64)
        distances = np.bitwise_count(keys[:, None] ^ keys)
        expected_counts = [
            (distances <= threshold).sum(axis=1) for threshold in range(4)
        ]
        np.testing.assert_array_equal(
            plan.candidate_counts(bits, fingerprints), expected_counts
        )
    thresholds = plan.thresholds(fingerprints)
    assert (thresholds.sum(axis=0) == 0).all()
    assert 650 < (thresholds.min(axis=0) < 0).sum() < 750


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    feasible = [
        t for t in itertools.product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1
    ]
    for query_idx, allocation in enumerate(allocate_thresholds(costs)[0].T):
        total_costs = {
            t: sum(costs[p, n, query_idx] for p, n in enumerate(t) if n >= 0)
            for t in feasible
        }
        assert tuple(allocation) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = bit_matrix(rng.integers(-(2**63), 2**63, 2000)).astype(float)
    bits[:, ::4] = rng.random((2000, 1)) < 0.3
    assert set(group_correlated_bits(bits.T @ bits, 2000, 4)[0]) == set(range(0, 64, 4))


def test_partition_count_decreases_with_corpus_size():
    assert [best_partition_count(10**power, 3, 50.0) for power in (5, 8, 10)] == [
        4,
        3,
        2,
    ]


def test_handles_edge_case_texts_long_texts_and_many_duplicates():
    long_text = generate_text(30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        long_text.upper(),
        *["same old text again"] * 300,
    ]
    groups_df = find_near_duplicate_groups(
        documents(texts, "fingerprint", "node", "component_id")
    )
    unsigned_rows = [
        (n, bits % 2**64, component_id)
        for n, bits, component_id in collect_sorted_rows(groups_df)
    ]
    assert unsigned_rows == expected_groups(texts)


def test_handles_duplicate_ids_null_ids_and_empty_input():
    groups_df = find_near_duplicate_groups(make_duplicate_and_null_id_docs("a b"))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (None, 1),
        (1, 1),
        (1, 1),
    ]
    assert find_near_duplicate_groups(documents([])).isEmpty()


def test_duplicate_id_connects_fingerprints_only_when_it_is_their_min_id():
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c")]
    groups_df = find_near_duplicate_groups(make_df("doc_id bigint, text string", rows))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
    ]


def test_query_matches_brute_force(spark, sample_market):
    texts = pq.read_table(f"{sample_market}/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    expected = [
        (n, f"{bits:016x}", component_id)
        for n, bits, component_id in expected_groups(texts.to_pylist())
    ]
    assert collect_sorted_rows(near_duplicates(spark, sample_market)) == expected
