import json
import random

import pytest
from pyspark.sql.functions import lit, regexp_count

from betaline.llm.chat import format_chats, parse_chat, extract_loss_text
from betaline.llm.chat_layouts import (
    LAYOUTS,
    TURN_BYTES,
    Layout,
    Turn,
    canonical_turns,
    collect_turns,
)
from betaline.llm.inputs import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)
from tests.support import LARGE_DATA_CONF, configured, make_df, collect_sorted_rows

# All conversations in this file are synthetic test data.
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORDS_SCHEMA = "conv_id bigint, record string"


def make_records_df(records):
    return make_df(RECORDS_SCHEMA, enumerate(map(json.dumps, records)))


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def pairs(turns):
    return [(turn["role"], turn["text"]) for turn in turns]


def test_every_layout_maps_to_the_same_turns():
    content_parts = [
        {"type": "text", "text": "Hel"},
        {"type": "image"},
        {"type": "text", "text": "lo"},
    ]
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Hello"},
    ]
    cases = {
        "prompt": {
            "completion": "Hello",
            "prompt": "Hi",
            "meta": {"prompt": "no", "tags": [1]},
        },
        "question": {"question": "Hi", "answer": "Hello", "system": None},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "messages": messages(SAMPLE_TURNS),
        "message_parts": messages([SAMPLE_TURNS[0], ("assistant", content_parts)]),
        "speakers": {"conversations": speaker_turns},
    }
    actual = collect_by_id(canonical_turns(make_records_df(cases.values())), "conv_id")
    assert [actual[n]["layout"] for n in range(len(cases))] == list(cases)
    assert all(pairs(row["turns"]) == SAMPLE_TURNS for row in actual.values())
    assert len({row["fingerprint"] for row in actual.values()}) == len(cases)
    assert actual[0]["paths"] == ["completion", "meta.prompt", "meta.tags", "prompt"]


def test_applies_chat_template_and_loss_mask():
    record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 <| 2",
        "output": 3,
    }
    chat = format_chats(make_records_df([record])).first()
    assert chat.formatted == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user\nAdd\n\n1 <\\| 2<|im_end|>\n"
        "<|im_start|>assistant\n3<|im_end|>\n"
    )
    assert "".join(segment.text for segment in chat.segments) == chat.formatted
    assert [segment.text for segment in chat.segments if segment.loss] == ["3"]


def test_unknown_ambiguous_and_malformed_records_are_not_mapped():
    ambiguous = json.dumps({"prompt": "a", "completion": "b"} | messages(SAMPLE_TURNS))
    records = [
        None,
        "",
        "{",
        "[1]",
        "7",
        '{"messages": []}',
        '{"messages": "a"}',
        '{"q": 1}',
        ambiguous,
    ]
    chats = format_chats(make_df(RECORDS_SCHEMA, enumerate(records)))
    assert collect_sorted_rows(chats, "layout", "turns", "formatted") == [
        (None, None, None)
    ] * len(records)


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    ticket_layout = Layout(
        "ticket", (Turn("user", ("ticket.body",)), Turn("assistant", ("reply",)))
    )
    df = spark.sql(
        "SELECT 1 conv_id, struct(struct('Hi' body) ticket, 'Hello' reply) record"
    )
    assert (
        pairs(canonical_turns(df, [*LAYOUTS, ticket_layout]).first().turns)
        == SAMPLE_TURNS
    )
    with pytest.raises(ValueError, match="same set of field paths"):
        canonical_turns(df, [ticket_layout, ticket_layout])


def test_adversarial_edge_case_and_long_conversations_round_trip():
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<|\\\n>%+ $é"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def generate_turn():
        return (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    adversarial_chats = [[generate_turn() for _ in range(4)] for _ in range(300)]
    edge_case_turns = [
        (role, text) for role in ("assistant", None) for text in EDGE_CASE_TEXTS
    ]
    chats = [
        *adversarial_chats,
        edge_case_turns,
        SAMPLE_TURNS * 10_000,
        [("assistant", generate_text(1000) * 300)],
    ]
    result = format_chats(
        with_extra_columns(
            make_records_df(map(messages, chats)), "turns", "layout", "segments"
        )
    )
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)
    parsed_columns = parse_chat("formatted").alias("turns"), extract_loss_text(
        "segments"
    ).alias("loss")
    special_token_count = regexp_count("formatted", lit(r"<\|")).alias("marks")
    actual = collect_by_id(
        result.select("conv_id", special_token_count, *parsed_columns), "conv_id"
    )
    for conv_id, turns in enumerate(chats):
        assert pairs(actual[conv_id]["turns"]) == [
            (role or "", text or "") for role, text in turns
        ]
        expected_loss_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        assert actual[conv_id]["loss"] == expected_loss_text
        assert actual[conv_id]["marks"] == 2 * len(turns)


def test_collect_turns_orders_rows_with_ties_nulls_and_duplicates():
    rows = [(1, None, "user", "z"), (1, 2, "user", "b"), (1, 2, "assistant", "c")]
    rows += [(1, 0, None, None), (1, 2, "user", "b"), (None, 0, "user", "a")]
    df = with_extra_columns(make_df(SCHEMAS["conversations"], rows), "turns")
    actual = collect_by_id(collect_turns(df), "conv_id")
    assert [text for _, text in pairs(actual[1]["turns"])] == ["", "c", "b", "b", "z"]
    assert pairs(actual[None]["turns"]) == [("user", "a")]


def test_splits_long_conversations_into_bounded_parts_without_data_loss():
    numbered_turns = [
        (None, n // 2, ("assistant", "user")[n % 2], generate_text(n % 9, n))
        for n in range(600)
    ]
    duplicate_turns = [(1, None, "user", "")] * 600
    rows = [
        *numbered_turns,
        *duplicate_turns,
        (2, 0, "user", "é" * 3000),
        (3, 0, "user", "Hi"),
    ]
    df = with_extra_columns(
        make_df(SCHEMAS["conversations"], rows), "key", "size", "part"
    )
    with configured(LARGE_DATA_CONF):
        parts = collect_turns(df.repartition(8), part_bytes=1000).collect()
    parts.sort(key=lambda part: part.part)
    for conv_id in (None, 1, 2, 3):
        actual_turns = [
            turn
            for part in parts
            if part.conv_id == conv_id
            for turn in pairs(part.turns)
        ]
        assert actual_turns == [row[2:] for row in rows if row[0] == conv_id]
    for part in parts:
        assert (
            sum(TURN_BYTES + len("".join(turn).encode()) for turn in part.turns[:-1])
            < 1000
        )
        assert part.whole == (part.conv_id == 3)


def test_concatenated_parts_match_formatted_conversation():
    chats = make_records_df(
        map(messages, [SAMPLE_TURNS[:1], SAMPLE_TURNS[1:], SAMPLE_TURNS])
    ).toDF("part", "record")
    first, second, full_chat = collect_sorted_rows(
        format_chats(chats, keys=["part"]), "part", "formatted"
    )
    assert first[1] + second[1] == full_chat[1]


def test_handles_duplicate_ids_null_ids_and_empty_input():
    record = json.dumps(messages(SAMPLE_TURNS))
    chats = format_chats(
        make_df(RECORDS_SCHEMA, [(1, record), (1, record), (None, record)])
    )
    assert collect_sorted_rows(chats, "layout") == [("messages",)] * 3
    assert format_chats(make_df(RECORDS_SCHEMA)).isEmpty()
    assert collect_turns(make_df(SCHEMAS["conversations"])).isEmpty()
