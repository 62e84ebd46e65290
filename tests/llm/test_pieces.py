import dataclasses
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.errors import PythonException

from betaline.llm import pieces
from betaline.llm.piece_model import PieceModel
from betaline.llm.pieces import decode, encode, merge_by_score
from betaline.llm.queries import PIECE_MODEL_FILE, piece_round_trip, tokenize_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.file)


def assert_encoding_matches_library(texts, model, processor):
    rows_by_id = collect_by_id(
        documents(texts).select("doc_id", encode("text", model).alias("ids"))
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["ids"] == processor.encode(
            text or "", add_bos=True, add_eos=True
        )


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert merge_by_score("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_by_score("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_by_score("abcd", {"ab": 1, "cd": 3, "abc": 2}) == ["abc", "d"]


def test_encode_matches_sentencepiece_on_edge_case_texts(model, library):
    rng = random.Random(0)
    fragments = [
        *"  ▁\n\r\t;)}=-aeiéß漢😀\x00",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        *list(model.ids)[::900],
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    concatenated_pieces = [
        "".join(rng.choices(list(model.ids), k=20)) for _ in range(300)
    ]
    repeated_chars = [char * count for char in " =a▁" for count in range(1, 40)]
    assert_encoding_matches_library(
        [*EDGE_CASE_TEXTS, *fuzz_texts, *concatenated_pieces, *repeated_chars],
        model,
        library,
    )


def test_encode_handles_long_texts_and_full_cache(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 1000)
    assert_encoding_matches_library(
        [generate_text(1000) * 400, "ab" * 50_000, generate_text(50)], model, library
    )


def test_decode_matches_sentencepiece_on_random_token_ids(model, library):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        229,
        153,
        132,
        198,
        172,
        243,
        162,
        155,
        131,
        31999,
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(3000)] + [
        None,
        [None, 264],
    ]
    ids_df = make_df("doc_id bigint, ids array<int>", enumerate(sequences))
    rows_by_id = collect_by_id(
        ids_df.select("doc_id", decode("ids", model).alias("text"))
    )
    for doc_id, ids in enumerate(sequences):
        assert rows_by_id[doc_id]["text"] == library.decode(
            [n for n in ids or [] if n is not None]
        ), ids


def test_long_texts_round_trip_without_bos_and_eos(model):
    docs_df = documents(
        [generate_text(1000, seed) * 150 for seed in range(4)] + [""]
    ).coalesce(1)
    decoded_df = docs_df.withColumn(
        "again", decode(encode("text", model, begin_and_end=False), model)
    )
    assert collect_sorted_rows(decoded_df.selectExpr("text = again")) == [(True,)] * 5


def test_mismatch_with_sentencepiece_fails_job(model):
    negated_cost_model = dataclasses.replace(
        model, costs={p: -cost for p, cost in model.costs.items()}
    )
    with pytest.raises(PythonException, match="otherwise"):
        documents([generate_text(100)]).select(
            encode("text", negated_cost_model)
        ).collect()


def test_rejects_non_bpe_model(model, tmp_path):
    unigram_override = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    (tmp_path / "other.model").write_bytes(model.file + unigram_override)
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel.load(tmp_path / "other.model")


def test_handles_duplicate_ids_null_ids_column_collisions_and_empty_input():
    tokenized_df = tokenize_documents(make_duplicate_and_null_id_docs("a"))
    assert collect_sorted_rows(tokenized_df, "doc_id", "n_tokens") == [
        (None, 3),
        (1, 3),
        (1, 3),
    ]
    collision_df = tokenize_documents(documents([None], "trip", "n_tokens"))
    assert collect_sorted_rows(collision_df, "token_bytes") == [
        (struct.pack("<2I", 1, 2),)
    ]
    assert tokenize_documents(documents([])).isEmpty()


def test_query_matches_sentencepiece_and_encodes_once(spark, sample_market, library):
    result = piece_round_trip(spark, sample_market)
    assert get_physical_plan(result).count(
        "there_and_back("
    ) == 1 and "Exchange" not in get_physical_plan(result)
    rows_by_id = collect_by_id(result)
    for doc in pq.read_table(f"{sample_market}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        assert rows_by_id.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }
    assert not rows_by_id
