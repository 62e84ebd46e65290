import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from betaline.llm.queries import secret_scan
from betaline.llm.secrets import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_duplicate_and_null_id_docs,
)
from tests.support import make_df, collect_sorted_rows

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made/Up+Key0" * 3 + "Made"

HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_summary(text):
    spans = sorted(
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [
        sum(span[1] == rule_idx for span in spans)
        for rule_idx in range(len(HIGH_CONFIDENCE_RULES))
    ]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def reported(texts):
    findings = [[] for _ in texts]
    rows = collect_sorted_rows(
        find_secrets(documents(texts)), "doc_id", "start", "end", "kind"
    )
    for doc_id, start, end, kind in rows:
        findings[doc_id].append((kind, texts[doc_id][start:end]))
    return findings


def test_low_confidence_candidates_require_nearby_complementary_match():
    cases = {
        "user=ann": [],
        "pwd=x!9": [],
        f"see {FAKE_SECRET_KEY}": [],
        "user=ann host=db.example": [],
        "😀 user=ann\npwd=x!9": [("user", "ann"), ("password", "x!9")],
        "host: db.example:5432, pwd: x!9": [
            ("host", "db.example:5432"),
            ("password", "x!9"),
        ],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("bare_key", FAKE_SECRET_KEY),
        ],
        "login: ann, password: hunter22": [("user", "ann"), ("assign", "hunter22")],
        "postgres://ann:x!9@db.example/main": [
            ("url_user", "ann"),
            ("url_password", "x!9"),
            ("service", "db.example"),
        ],
    }
    assert reported(list(cases)) == list(cases.values())


def test_candidates_pair_only_within_scope_and_max_distance():
    max_gap = " " * (256 - len("pwd="))
    gaps = ["\n\n", "\r\n \r\n", "\n[other]\n", max_gap + " ", max_gap, "\n"]
    texts = [
        f"{'.' * offset} user=ann{gap}pwd=x!9"
        for gap in gaps
        for offset in (0, 100, 247)
    ]
    assert [len(findings) for findings in reported(texts)] == [0] * 12 + [2] * 6


def test_high_confidence_findings_match_reference_regexes(
    spark, sample_market, tmp_path
):
    rng = random.Random(0)
    fragments = ["token", "PassWord", "api_key", "ſecret", *"=: \"'\né😀"]
    fragments += ["abc", "0f" * 6, "AKIA", "Z9" * 4]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    many_secrets_text = f"{generate_text(30)} token = {'ab' * 12} é " * 5000
    sample_texts = pq.read_table(f"{sample_market}/documents.parquet")[
        "text"
    ].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefgh",
        many_secrets_text,
        *fuzz_texts,
        *sample_texts,
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_scan(spark, str(tmp_path)).drop("spans")
    assert collect_sorted_rows(result) == [
        (n, *reference_summary(text)) for n, text in enumerate(texts)
    ]


def test_handles_duplicate_ids_null_ids_column_collisions_and_empty_input():
    findings_df = find_secrets(
        make_duplicate_and_null_id_docs(f"é {FAKE_ACCESS_KEY_ID}")
    )
    assert collect_sorted_rows(findings_df, "doc_id", "start", "end") == [
        (None, 2, 22),
        (1, 2, 22),
    ]
    collision_df = documents(
        [f"{FAKE_ACCESS_KEY_ID} token=abcdef"], "found", "start", "document", "kind"
    )
    assert collect_sorted_rows(find_secrets(collision_df), "partners") == [
        (["access"],),
        (["assign"],),
    ]
    assert find_secrets(documents([])).isEmpty()


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f'😀 Token = "{"0f" * 12}"': "assign:2:35,hex:11:35",
        f"apikey:{FAKE_ACCESS_KEY_ID}": "assign:0:27,access:7:27",
        "secret=short passwd=longer": "assign:13:26",
        "login: ann, password: hunter22": "user:7:10,assign:12:30",
    }
    documents(cases).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_scan(spark, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "spans") == list(
        enumerate(cases.values())
    )


def test_documents_with_duplicate_ids_keep_separate_findings(spark, tmp_path):
    texts = ["token=abcdef", "token=abcdef", FAKE_ACCESS_KEY_ID, "0f" * 12, None]
    rows = [(doc_id, text) for doc_id in (1, None) for text in texts]
    make_df("doc_id bigint, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(secret_scan(spark, str(tmp_path)).drop("spans"))
    assert Counter(actual) == Counter(
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    )
