import hashlib

import pytest

from betaline.llm.definitions import EXACT_DUPLICATES_SQL
from betaline.llm.exact_dedup import chunk_texts, exact_duplicate_groups
from betaline.llm.queries import exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_duckdb_query,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    collect_sorted_rows,
)


def expected_groups(texts):
    normalized = [(text or "").encode().lower() for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(normalized)}
    return [
        (
            n,
            max_id_by_text[text],
            normalized.count(text),
            n == max_id_by_text[text],
            hashlib.sha256(text).hexdigest(),
        )
        for n, text in enumerate(normalized)
    ]


def test_chunking_is_lossless_and_stable_after_insertion():
    text = generate_text(5000)
    actual = collect_by_id(
        chunk_texts(
            documents([text, f"New start {text}", "x" * 3000, *EDGE_CASE_TEXTS]), 16
        )
    )
    assert all("".join(row["chunks"]) == row["text"] for row in actual.values())
    assert (
        len(actual[0]["chunks"]) > 10
        and actual[0]["chunks"][-10:] == actual[1]["chunks"][-10:]
    )


def test_ignores_only_ascii_case_and_respects_chunk_order_and_repetition():
    long_text = generate_text(1000) * 300
    cases = ["École", "école", "ÉCOLE", "K", "\N{KELVIN SIGN}"]
    cases += ["a. b.", " b.a.", "a.a.", "a.", "a. "]
    texts = [
        *EDGE_CASE_TEXTS,
        *cases,
        long_text,
        long_text + "x",
        "B" + long_text,
        "b" + long_text,
        *["copy"] * 200,
    ]
    with configured(LARGE_DATA_CONF):
        docs = documents(texts, "recipe", "chunks", "kept", "_salt", "_values")
        assert collect_sorted_rows(
            exact_duplicate_groups(docs, clauses_per_chunk=1)
        ) == expected_groups(texts)


def test_detects_hash_collisions_and_retries_with_wider_identifiers():
    texts = [f"text {n % 300}" for n in range(400)]
    groups = exact_duplicate_groups(documents(texts), identifier_bytes=(1, 8))
    assert collect_sorted_rows(groups) == expected_groups(texts)
    with pytest.raises(ValueError, match="share an identifier"):
        exact_duplicate_groups(documents(texts), identifier_bytes=(1,))


def test_handles_duplicate_ids_null_ids_and_empty_input():
    groups = exact_duplicate_groups(make_duplicate_and_null_id_docs("a")).drop(
        "text_sha256"
    )
    assert collect_sorted_rows(groups) == [
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
    assert exact_duplicate_groups(documents([])).isEmpty()


def test_query_matches_reference_sql(spark, sample_market):
    expected = run_duckdb_query(EXACT_DUPLICATES_SQL, sample_market)
    assert_same_rows(exact_duplicates(spark, sample_market), expected)
