import pytest

import corpus_pipeline
from betaline.llm.inputs import SCHEMAS, read_corpus
from betaline.session import materialize
from tests.llm.support import generate_text, with_extra_columns
from tests.support import make_df, collect_sorted_rows

CLEAN, TOXIC = range(200), range(200, 240)
EXACT_COPY, LONG, NEAR_COPY, NULL, EMPTY = range(240, 245)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a synthetic corpus with known edge cases. Two invented words stand in for insults."""
    texts = {
        n: generate_text(60, n) + " snarkle grumwort" * (n in TOXIC)
        for n in (*CLEAN, *TOXIC)
    }
    texts |= {
        EXACT_COPY: texts[0].replace("b", "B"),
        LONG: generate_text(50_000),
        NULL: None,
        EMPTY: "",
    }
    texts[NEAR_COPY] = texts[LONG] + " tail"
    rows = [
        (n, text, None, "web" if n % 2 else None, None) for n, text in texts.items()
    ]
    labels = [(n, None, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(SCHEMAS["documents"], rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_df(SCHEMAS["labels"], labels).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, corpus):
    docs_df = read_corpus(spark, corpus, "documents")
    expected_dtypes, ids_by_stage = docs_df.dtypes, {}
    edge_case_df = docs_df.filter("doc_id = 5").union(
        make_df(SCHEMAS["documents"], [(None, "x", None, None, 1)])
    )
    docs_df = docs_df.union(edge_case_df)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(
            stage(
                spark,
                with_extra_columns(docs_df, "key", "scan", "kept", "place"),
                corpus,
            )
        )
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert set(ids_by_stage["toxicity"]) == {
        None,
        *CLEAN,
        EXACT_COPY,
        LONG,
        NEAR_COPY,
        NULL,
        EMPTY,
    }
    assert ids_by_stage["exact_dedup"] == [
        *CLEAN[1:],
        EXACT_COPY,
        LONG,
        NEAR_COPY,
        EMPTY,
    ]
    assert ids_by_stage["simhash_near_dedup"] == [*CLEAN[1:], EXACT_COPY, LONG, EMPTY]
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["simhash_near_dedup"])
    assert (
        ids_by_stage["source_mixing"].count(2)
        > 1
        >= ids_by_stage["source_mixing"].count(3)
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["source_mixing"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    for name in ("documents", "labels"):
        make_df(SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_bytes" in result.columns and result.isEmpty()
