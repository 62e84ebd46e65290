import random

import numpy as np
import pytest

from betaline.llm.inputs import read_corpus
from betaline.llm.queries import toxicity_scores
from betaline.llm.segments import maximal_segments
from betaline.llm.toxicity import score_toxicity, filter_toxic_documents
from betaline.llm.toxicity_training import train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic test words that stand in for real insults.
INSULTS = ["grumwort", "snarkle", "blighted", "dreckish", "würgling"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    duplicates = [f"{generate_toxic_text(1000)} harmless"] * 40
    texts = (
        [
            generate_toxic_text(n) if n % 5 == 0 else generate_text(80, n)
            for n in range(400)
        ]
        + duplicates
        + [None]
    )
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(len(texts))]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (2, 7), (3, 0), (9999, 1)]
    return train_toxicity(
        documents(texts, "toxic", "family"),
        make_df(LABELS_SCHEMA, labels + edge_case_labels),
    )


def brute_force_maximal_segments(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    best_span = max(
        spans, key=lambda s: (scores[s[0] : s[1]].sum(), s[0] - s[1]), default=None
    )
    if best_span and (total := scores[best_span[0] : best_span[1]].sum()) > 0:
        yield from brute_force_maximal_segments(scores, start, best_span[0])
        yield (*best_span, total)
        yield from brute_force_maximal_segments(scores, best_span[1], end)


def test_maximal_segments_match_brute_force():
    rng = np.random.default_rng(0)
    for size in list(range(25)) * 12:
        scores = rng.integers(-5, 5, size).astype(float)
        assert maximal_segments(scores) == list(
            brute_force_maximal_segments(scores, 0, size)
        )


def test_classifies_unseen_texts(model):
    texts = [
        generate_toxic_text(n) if n % 2 else generate_text(80, n)
        for n in range(2000, 2100)
    ]
    rows_by_id = collect_by_id(score_toxicity(documents(texts), model))
    assert [rows_by_id[n]["score"] >= 0.5 for n in range(100)] == [False, True] * 50


def test_finds_all_toxic_passages_in_long_text(model):
    filler = f"{generate_text(1000)} " * 200
    toxic_text = "“Grumwort!” ba SNARKLE… WÜRGLING"
    rows_by_id = collect_by_id(
        score_toxicity(
            documents([f"{filler}{toxic_text} {filler}{toxic_text}", filler]), model
        )
    )
    spans = [
        (passage["start"], passage["end"]) for passage in rows_by_id[0]["passages"]
    ]
    assert spans == [(200_000, 200_004), (400_004, 400_008)]
    assert rows_by_id[0]["score"] > 0.5 > rows_by_id[1]["score"]


def test_stems_generalise_and_duplicates_do_not_bias_word_scores(model):
    rows_by_id = collect_by_id(
        score_toxicity(documents(["grumworts snarkled", "harmless harmless"]), model)
    )
    assert rows_by_id[0]["score"] > 0.5 and rows_by_id[1]["passages"] == []


def test_same_passage_scores_lower_in_longer_text(model):
    rows_by_id = collect_by_id(
        score_toxicity(
            documents([f"snarkle {generate_text(n)}" for n in (10, 5000)]), model
        )
    )
    assert rows_by_id[0]["score"] > rows_by_id[1]["score"]


def test_score_is_low_for_edge_case_texts_and_bounded_for_repeated_insults(model):
    result = score_toxicity(
        documents([*EDGE_CASE_TEXTS, "snarkle " * 5000], "scan", "score"), model
    )
    *edge_case_scores, toxic_score = (
        row["score"] for _, row in sorted(collect_by_id(result).items())
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 < edge_case_scores[0] < 0.5 < toxic_score <= 1
    )
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_filter_preserves_all_columns_and_edge_case_rows(model):
    filtered_df = filter_toxic_documents(
        documents([None, generate_toxic_text(7)], "scan", "row"), model
    )
    assert collect_sorted_rows(filtered_df) == [(0, None, "junk", "junk")]
    assert (
        filter_toxic_documents(make_duplicate_and_null_id_docs("ba ko"), model).count()
        == 3
    )
    assert score_toxicity(documents([]), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_filter_keeps_all_rows_when_training_data_lacks_a_class(labels):
    docs_df = documents([generate_toxic_text(1), generate_toxic_text(2)])
    assert (
        filter_toxic_documents(
            docs_df, train_toxicity(docs_df, make_df(LABELS_SCHEMA, labels))
        ).count()
        == 2
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        collect_sorted_rows(scored_df.filter("held_out"), "toxic", "predicted")
    ).T
    # Label noise caps recall: about 1 in 25 texts labelled toxic contains no insult.
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
