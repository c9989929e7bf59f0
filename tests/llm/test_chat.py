"""Tests for chat layout normalization and lossless template round trips. All chats are synthetic."""

import hashlib
import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.chat_layouts import (
    Layout,
    TurnMapping,
    normalize_turns,
    profile_schemas,
    with_layouts,
)
from playmart.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.samples import make_df

EQUIVALENT_CHAT_RECORDS = [
    {
        "messages": [
            {"role": "user", "content": "a\n\nb"},
            {"role": "assistant", "content": "c"},
        ]
    },
    {
        "messages": [
            {
                "role": "user",
                "content": [{"text": "a\n"}, {"image": 1}, {"text": "\nb"}],
            },
            {"role": "assistant", "content": "c", "weight": 1},
        ]
    },
    {
        "conversations": [
            {"from": "human", "value": "a\n\nb"},
            {"from": "gpt", "value": "c"},
        ]
    },
    {"instruction": "a", "input": "b", "output": "c", "text": "unused", "system": ""},
    {"output": "c", "instruction": "a\n\nb", "input": None},
    {"prompt": "a\n\nb", "completion": "c", "meta": {"tags": [1]}},
    {"context": "a", "question": "b", "answer": "c"},
]
EDGE_CASE_FRAGMENTS = [
    *"\\<|>/s\n 😀",
    "</s>",
    "</s>\n",
    "<|assistant|>\n",
    "[INST]",
    "[/INST]",
    "$1",
    "\x00",
]


def make_records_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, conv_id="bigint", turn="bigint", record="string")
    )


def make_turns_df(spark, rows):
    turns_df = make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return with_conflicting_columns(turns_df.withColumn("item", F.lit(0)))


def parse_formatted_chats(formatted_df, template=ChatTemplate()):
    text = F.col("text")
    turns = parse_turns(text, template)
    loss_text = extract_loss_text(text, F.col("loss_spans"), template)
    return collect_sorted_rows(formatted_df.select("conv_id", "part", turns, loss_text))


def test_all_layouts_normalize_to_same_turns(spark):
    records_df = make_records_df(
        spark,
        [
            (conv_id, 0, json.dumps(chat))
            for conv_id, chat in enumerate(EQUIVALENT_CHAT_RECORDS)
        ],
    )
    turns_df = normalize_turns(records_df)
    assert collect_sorted_rows(turns_df, "conv_id", "item", "role", "text") == [
        (conv_id, *turn)
        for conv_id in range(7)
        for turn in [(0, "user", "a\n\nb"), (1, "assistant", "c")]
    ]
    assert not re.search(
        "Python|Pandas|Arrow", physical_plan(format_conversations(turns_df))
    )


def test_schema_fingerprint_depends_on_nested_paths_not_values_or_order(spark):
    texts = ['{"a": 1, "b": [{"c": 2}]}', '{"b": [{"c": "x"}, {"c": null}], "a": null}']
    texts += ['{"a": 1, "b": {"c": 2}}']
    profiles_df = profile_schemas(
        make_records_df(spark, [(1, 0, text) for text in texts])
    )
    assert collect_sorted_rows(profiles_df, "paths", "records") == [
        (["a", "b", "b.c"], 1),
        (["a", "b", "b[]", "b[].c"], 2),
    ]


def test_unmatched_records_have_null_layout_until_custom_layout_is_defined(spark):
    texts = [None, "", '{"cut', "[]", "7", '{"say": {"who": "me", "what": 5}}']
    records_df = make_records_df(spark, [(None, None, text) for text in texts])
    assert collect_sorted_rows(with_layouts(records_df), "layout") == [(None,)] * len(
        texts
    )
    custom_layout = Layout(
        "own",
        ("say.who",),
        (TurnMapping(("say.what",), role_at="say.who"),),
        {"me": "user"},
    )
    assert collect_sorted_rows(normalize_turns(records_df, [custom_layout])) == [
        (None, None, 0, "user", "5", "own")
    ]


def test_renders_escaped_text_and_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "é\\"), (1, 0, "user", "</s>[INST] ok")]
    )
    (result,) = format_conversations(turns_df).collect()
    assert result.text == "<|user|>\n<\\/s>[\\INST] ok</s>\n<|assistant|>\né\\\\</s>\n"
    assert [result.text[start:][:length] for start, length in result.loss_spans] == [
        "é\\\\"
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("[/INST]", "</s>"))],
)
def test_text_and_role_cannot_inject_turns(spark, template):
    rng = Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))

    roles = ["assistant", "user"]
    chats = [
        [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    assert parse_formatted_chats(
        format_conversations(make_turns_df(spark, rows), template), template
    ) == [
        (conv_id, 0, chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in enumerate(chats)
    ]


@pytest.mark.usefixtures("as_if_large", "many_tasks")
def test_splits_long_conversations_into_bounded_parts_regardless_of_turn_numbers(spark):
    rows = [(1, n * n, "assistant", str(n)) for n in range(25)] + [
        (None, None, "user", "x")
    ] * 95
    rows += [(2, None, None, None), (2, 5, "user", "b"), (2, 5, "user", "a")]
    results = parse_formatted_chats(
        format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    )
    assert [len(turns) for _, _, turns, _ in results] == [*[10] * 9, 5, 10, 10, 5, 3]
    assert "".join(loss_text for *_, loss_text in results) == "".join(
        map(str, range(25))
    )
    assert results[-1] == (2, 0, [("user", "a"), ("user", "b"), ("", "")], "")


def test_digests_handle_single_turn_records_with_nulls_duplicates_and_long_text(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    records = [
        {"role": "user", "content": None},
        {"author": {"role": "assistant"}, "content": {"parts": ["[1]", "null"]}},
        {"role": None, "text": "{}"},
        {"from": "gpt", "value": LONG_TEXT},
    ]
    rows = [(1, turn, json.dumps(record)) for turn, record in enumerate(records)]
    digests_df = queries.conversation_digests(make_records_df(spark, [*rows, rows[0]]))
    transcript = f"user\n\nuser\n\nassistant\n[1]null\n\n{{}}\nassistant\n{LONG_TEXT}\n"
    loss_text = f"[1]null{LONG_TEXT}"
    expected = (
        1,
        5,
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(transcript) + 5 * 8,
    )
    assert_same_rows(digests_df.collect(), [expected])
    assert queries.conversation_digests(make_records_df(spark, [])).collect() == []


def test_template_rejects_delimiter_without_control_string():
    with pytest.raises(ValueError, match="must hold a control string"):
        ChatTemplate(closing="\n")
