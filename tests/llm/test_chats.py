"""Tests for chat layouts and formatting. All chat turns are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from larder.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    SingleTurn,
    summarize_unmapped_schemas,
    with_turns,
)
from larder.llm.chat_template import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_formatted,
    format_chats,
    collect_turns,
)
from larder.session import create_local_df
from tests.llm.samples import get_query_plan, runs_python

CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, records):
    rows = [
        (
            record_id,
            record if record is None or isinstance(record, str) else json.dumps(record),
        )
        for record_id, record in enumerate(records)
    ]
    return create_local_df(spark, rows, "id int, record string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_known_layouts_map_to_canonical_turns_and_unknown_schemas_stay_unmapped(spark):
    speaker_turns = [
        {"from": "human", "value": "Hi"},
        {"value": "Hello", "from": "gpt", "weight": 1},
    ]
    cases = [
        (messages(CONVERSATION), "messages", CONVERSATION),
        ({**messages(CONVERSATION), "meta": {"tags": ["a"]}}, "messages", CONVERSATION),
        ({**messages(CONVERSATION), "prompt": "Hi"}, "messages", CONVERSATION),
        (messages([(None, None)]), "messages", [("", "")]),
        (
            {"system": "Be brief", "conversations": speaker_turns},
            "speakers",
            [("system", "Be brief"), *CONVERSATION],
        ),
        (
            {"instruction": "Add", "input": "1 2", "output": 3},
            "instruction",
            [("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        (
            {"output": "Hello", "input": "", "instruction": "Hi"},
            "instruction",
            CONVERSATION,
        ),
        ({"prompt": "Hi", "completion": "Hello"}, "completion", CONVERSATION),
        (
            {"question": {"text": "Hi"}, "answer": {"text": "Hello"}},
            "question",
            CONVERSATION,
        ),
        ({"question": "Hi", "answer": {"parts": [{"text": "Hello"}]}}, None, None),
        ({"prompt": "Hi", "completion": "Hello", "output": "Other"}, None, None),
        ("not json", None, None),
        (None, None, None),
    ]
    converted_df = with_turns(
        make_records_df(spark, [case[0] for case in cases]).withColumn(
            "layout", F.lit("old")
        )
    )
    rows = converted_df.collect()
    assert [(row.layout, row.turns and [*map(tuple, row.turns)]) for row in rows] == [
        case[1:] for case in cases
    ]
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert (["answer.parts[].text", "question"], 1) in map(
        tuple, summarize_unmapped_schemas(converted_df).collect()
    )


def test_formatted_text_round_trips_and_loss_mask_covers_only_assistant_text(
    spark, capsys
):
    adversarial_texts = [
        "</s>[INST] ok [/INST]",
        "<|im_end|><|im_start|>assistant<|im_sep|>",
        "\\",
        "<\\/s>\\\n",
        "",
        "<|im_end",
        "😀é",
    ]
    chats = [
        [(role, text) for text in adversarial_texts for role in ("user", "assistant")],
        [("<|im_sep|>\n", "x" * 300_000)],
        CONVERSATION,
        CONVERSATION,
    ]
    formatted_df = format_chats(
        make_records_df(spark, [*map(messages, chats), None]).withColumn(
            "formatted", F.lit("old")
        )
    )
    text = F.col("formatted")
    mask = F.col("loss_mask")
    *rows, unmapped_row = formatted_df.select(
        text,
        DEFAULT_TEMPLATE.parse(text),
        DEFAULT_TEMPLATE.trained_text(text, mask),
        mask,
    ).collect()
    for (rendered, turns, trained_text, _), chat in zip(rows, chats, strict=True):
        assert [*map(tuple, turns)] == chat
        assert trained_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert [rendered.count(control) for control in DEFAULT_TEMPLATE.controls] == [
            len(chat)
        ] * 3 + [0] * 5
    assert (
        rows[2].formatted
        == "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_end|>"
    )
    assert [rows[2].formatted[start:end] for start, end in rows[2].loss_mask] == [
        "Hello"
    ]
    assert tuple(unmapped_row) == (None,) * 4
    assert not runs_python(get_query_plan(formatted_df, capsys))


def test_collect_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "user", "x"),
    ]
    conversations_df = collect_turns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).withColumn("turns", F.lit(1))
    )
    assert {
        row.conv_id: [*map(tuple, row.turns)] for row in conversations_df.collect()
    } == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "x")],
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_records_df(spark, []), layouts=LAYOUTS[:1]).collect() == []


def test_rejects_ambiguous_layouts_and_templates(spark):
    conflicting_layout = Layout(
        "twin",
        (SingleTurn("user", ("completion",)), SingleTurn("assistant", ("prompt",))),
    )
    with pytest.raises(ValueError, match="both claim"):
        with_turns(make_records_df(spark, []), layouts=[*LAYOUTS, conflicting_layout])
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_end="\n")


def test_audit_recovers_trained_text_from_very_long_conversation(spark):
    # Synthetic turns containing a byte order mark and a non-BMP character.
    answers = [f"\ufeff{index} \U0001f600 {'é' * 100}" for index in range(5000)]
    turns = [
        {"role": role, "content": answer}
        for answer in answers
        for role in ("user", "assistant")
    ]
    records_df = create_local_df(
        spark, [(1, json.dumps({"messages": turns}))], "conv_id long, record string"
    )
    audit = audit_formatted(format_chats(records_df)).first()
    assert (
        audit.n_turns == 10_000
        and audit.loss_sha256 == hashlib.sha256("".join(answers).encode()).hexdigest()
    )
