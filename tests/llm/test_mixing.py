import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import length

from betaline.llm.mixing import mix_sources, source_weights
from betaline.llm.queries import source_mixture
from tests.llm.support import run_duckdb_query, with_extra_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    make_df,
    collect_sorted_rows,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
MAX_LENGTH = 20


def collect_source_weights(token_counts, **kwargs):
    sources_df = make_df("source int, tokens bigint", enumerate(token_counts))
    return source_weights(sources_df, **kwargs).orderBy("source").toPandas()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["web"] * 2000 + ["books"] * 400 + [None] * 200
    return make_df(
        DOCS_SCHEMA,
        [(n, s, "w " * rng.randint(1, MAX_LENGTH)) for n, s in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def draws(corpus):
    return mix_sources(corpus, entropy=0.95, budget=30_000)


def test_exponent_achieves_target_entropy():
    token_counts = np.array([9000, 700, 300])
    weights_pdf = collect_source_weights(
        token_counts.tolist(), entropy=0.8, max_epochs=100
    )
    raw_weights = token_counts ** weights_pdf.exponent[0]
    np.testing.assert_allclose(weights_pdf.weight, raw_weights / raw_weights.sum())
    assert -(weights_pdf.weight @ np.log(weights_pdf.weight)) == pytest.approx(
        0.8 * math.log(3)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    weights_pdf = collect_source_weights(
        [900_000, 99_000, 1000], entropy=1.0, max_epochs=3, budget=2_000_000
    )
    assert (weights_pdf.quota / weights_pdf.tokens).max() == 3 and abs(
        weights_pdf.quota.sum() - 2_000_000
    ) <= 1
    with pytest.raises(ValueError, match="cannot fill"):
        collect_source_weights([10], entropy=1.0, max_epochs=3, budget=31)


def test_each_source_fills_quota_and_repeats_documents_evenly(draws):
    source_sizes = {"web": 2000, "books": 400, "none": 200}
    for source, source_pdf in draws.fillna("none").toPandas().groupby("source"):
        assert (
            abs(source_pdf.n_tokens.sum() - 30_000 * source_pdf.weight.iloc[0])
            <= (MAX_LENGTH + 1) / 2
        )
        sample_counts = source_pdf.doc_id.value_counts()
        min_count = (
            sample_counts.min() if len(sample_counts) == source_sizes.pop(source) else 0
        )
        assert sample_counts.max() - min_count == 1 and (min_count > 0) == (
            source != "web"
        )
    assert not source_sizes


def test_interleaves_sources_by_weight_and_reshuffles_each_epoch(draws):
    ordered_pdf = draws.fillna("none").orderBy("progress").toPandas()
    for _, chunk in ordered_pdf.groupby(ordered_pdf.index * 5 // len(ordered_pdf)):
        token_shares = chunk.groupby("source").n_tokens.sum() / chunk.n_tokens.sum()
        np.testing.assert_allclose(
            token_shares, chunk.groupby("source").weight.first(), atol=0.01
        )
    first_epoch, second_epoch = (
        ordered_pdf.query(f"source == 'none' and epoch == {n}").block for n in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and list(first_epoch) != list(
        second_epoch
    )


def test_sampling_is_independent_of_partitioning(corpus, draws):
    with configured(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            mix_sources(corpus.repartition(5), entropy=0.95, budget=30_000), draws
        )


def test_handles_edge_case_rows_and_empty_input():
    rows = [(0, "a", None), (1, "a", " "), (2, "a", "w " * 500_000), (None, "a", "x y")]
    docs_df = with_extra_columns(
        make_df(DOCS_SCHEMA, [*rows, (3, "a", "z"), (3, "a", "z")]),
        "n_tokens",
        "key",
        "block",
    )
    assert collect_sorted_rows(mix_sources(docs_df), "doc_id", "n_tokens") == [
        (None, 2),
        (2, 500_000),
        (3, 2),
    ]
    assert mix_sources(
        make_df(DOCS_SCHEMA), budget=100, tokens=length("text")
    ).isEmpty()


def test_balanced_corpus_is_not_resampled(spark, sample_market):
    expected = run_duckdb_query("SELECT doc_id, source FROM documents", sample_market)
    assert_same_rows(
        source_mixture(spark, sample_market).select("doc_id", "source"), expected
    )
