import random

import pytest

from betaline.llm.definitions import LICENSE_MENTIONS_SQL
from betaline.llm.license_texts import TEMPLATES, Template
from betaline.llm.licenses import chain_matches, scan_licenses
from betaline.llm.queries import license_scan
from betaline.llm.suffix_automaton import Match, SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_duckdb_query,
    get_physical_plan,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import assert_same_rows, collect_sorted_rows

LONGEST_TEMPLATE_BY_LABEL = {
    t.label: t.text for t in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def brute_force_maximal_matches(templates, text, min_length):
    for template_idx, template in enumerate(templates):
        for i in range(len(template)):
            for j in range(len(text)):
                if i and j and template[i - 1] == text[j - 1]:
                    continue
                equal = [a == b for a, b in zip(template[i:], text[j:], strict=False)]
                length = [*equal, False].index(False)
                if length >= min_length:
                    yield Match(template_idx, i + length, j + length, length)


@pytest.mark.parametrize("min_length", [1, 3])
def test_suffix_automaton_finds_all_maximal_matches(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        templates = [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(4)]
        text = rng.choices("abcd", k=30)
        matches = SuffixAutomaton(templates, min_length).maximal_matches(text)
        assert sorted(matches) == sorted(
            brute_force_maximal_matches(templates, text, min_length)
        )


def test_chaining_counts_overlaps_once_and_splits_on_out_of_order_or_distant_matches():
    overlapping = Match(0, 8, 9, 4)
    out_of_order = Match(0, 3, 13, 3)
    distant = Match(0, 12, 50, 4)
    chains = chain_matches(
        [Match(0, 5, 5, 5), overlapping, out_of_order, distant], max_gap=20
    )
    assert [(chain.start, chain.covered) for chain in chains] == [
        (0, 5),
        (0, 8),
        (10, 3),
        (46, 4),
    ]


def test_each_template_matches_only_its_own_label():
    texts = [
        f"{generate_text(7)} {template.text} {generate_text(5)}"
        for template in TEMPLATES
    ]
    rows_by_id = collect_by_id(scan_licenses(documents(texts)))
    for doc_id, template in enumerate(TEMPLATES):
        (span,) = rows_by_id[doc_id]["spans"]
        assert (span["label"], span["start"], span["coverage"]) == (
            template.label,
            7,
            1.0,
        )
        assert span["end"] == rows_by_id[doc_id]["n_words"] - 5


def test_detects_edited_license_but_not_fragments_or_other_versions():
    words = LONGEST_TEMPLATE_BY_LABEL["mit"].split()
    edited = " * ".join(
        [*words[:20], "by Acme Widgets Inc", *words[20:50], *words[53:]]
    ).upper()
    texts = [
        edited,
        " ".join(words[:30]),
        "GNU General Public License, version 1",
        generate_text(300),
    ]
    rows_by_id = collect_by_id(scan_licenses(documents(texts)))
    labels = [[span["label"] for span in rows_by_id[n]["spans"]] for n in range(4)]
    assert labels == [["mit"], [], [], []]
    assert (
        1
        > rows_by_id[0]["score"]
        > 0.9
        > rows_by_id[1]["score"]
        > 0.3
        > rows_by_id[3]["score"]
        == 0
    )


def test_finds_all_mentions_without_crossing_document_boundaries():
    texts = [
        "cc by nc, CC_BY_NC; cc by cc by nc",
        "ends under the",
        "mit license",
        "cc by ncé",
    ]
    rows_by_id = collect_by_id(scan_licenses(documents(texts).coalesce(1)))
    assert [[m["word"] for m in rows_by_id[n]["mentions"]] for n in range(4)] == [
        [0, 3, 8],
        [],
        [],
        [],
    ]


def test_handles_edge_case_and_long_texts():
    long_text = f"{generate_text(1000)} " * 700 + "released under the MIT license"
    result = scan_licenses(
        documents([*EDGE_CASE_TEXTS, long_text], "found", "score", "spans")
    )
    rows_by_id = collect_by_id(result)
    assert [rows_by_id[n]["n_words"] for n in sorted(rows_by_id)] == [
        0,
        0,
        0,
        1,
        2,
        5,
        5,
        4,
        0,
        700_005,
    ]
    assert rows_by_id[len(EDGE_CASE_TEXTS)]["mentions"] == [
        {"label": "mit", "word": 700_001}
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_duplicate_ids_null_ids_and_empty_input():
    scanned_df = scan_licenses(make_duplicate_and_null_id_docs("CC BY-NC"))
    assert collect_sorted_rows(scanned_df, "doc_id", "score") == [
        (None, 1.0),
        (1, 1.0),
        (1, 1.0),
    ]
    assert scan_licenses(documents([])).isEmpty()


def test_rejects_template_below_min_length():
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents([]), [Template("mit", "MIT")])


def test_query_matches_reference_sql(spark, sample_market):
    expected = run_duckdb_query(LICENSE_MENTIONS_SQL, sample_market)
    result = license_scan(spark, sample_market)
    assert_same_rows(result.select(expected.column_names), expected)
    assert ("", "gpl-3") in collect_sorted_rows(result, "base_labels", "labels")
