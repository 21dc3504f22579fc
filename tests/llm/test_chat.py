"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples
from wattmart.llm.chat_layouts import (
    Layout,
    TurnMapping,
    aggregate_turns,
    to_canonical_turns,
)
from wattmart.llm.chat_template import ChatTemplate, format_turns, parse_formatted_turns
from wattmart.llm.tables import CORPUS_SCHEMAS

TURNS_SCHEMA = "doc_id int, turns array<struct<role: string, text: string>>"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def make_records_df(spark, records):
    lines = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_df(spark, "doc_id int, record string", enumerate(lines))


def test_all_layouts_normalise_to_same_turns(spark):
    records = [
        {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [{"name": "x"}]}},
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        {"question": "Hi", "answer": "Hello"},
        {"messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]},
        {
            "messages": [
                {"role": r, "content": [{"text": c} for c in t]}
                for r, t in SAMPLE_TURNS
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": ["Hi"]},
                {"role": "model", "parts": ["Hello"]},
            ]
        },
        {"system": "Be brief", "instruction": "Add", "context": "1, 2", "response": 3},
    ]
    assert collect_by_doc_id(
        to_canonical_turns(make_records_df(spark, records)), "turns"
    ) == [
        *[SAMPLE_TURNS] * 7,
        [("system", "Be brief"), ("user", "Add\n\n1, 2"), ("assistant", "3")],
    ]


def test_fingerprint_depends_on_json_paths_and_selects_pinned_layout(spark):
    records = [
        {"a": {"q": "Hi"}, "r": "Hello"},
        {"r": None, "a": {"q": 1}},
        {"q": "Hi", "r": 2},
    ]
    actual = collect_by_doc_id(
        to_canonical_turns(make_records_df(spark, records)),
        "fingerprint",
        "layout",
        "turns",
    )
    assert actual[0] == actual[1] != actual[2] and actual[0][1:] == (None, None)
    custom_layout = Layout(
        "own", (TurnMapping("user", ("a.q",)), TurnMapping("assistant", ("r",)))
    )
    pinned_df = to_canonical_turns(
        make_records_df(spark, records), pinned={actual[0][0]: custom_layout}
    )
    assert collect_by_doc_id(pinned_df, "turns") == [
        SAMPLE_TURNS,
        [("user", "1"), ("assistant", "")],
        None,
    ]


def test_malformed_records_are_not_dropped(spark):
    records = [
        *(None, "", "{cut", "[" * 100_000, "7", {"messages": "no list"}),
        {"messages[].role": "a name with a path in it", "messages": 5},
        *[{"messages": [{"role": None}, 5, {"role": "user", "content": "\ud800"}]}] * 2,
    ]
    input_df = with_conflicting_columns(
        make_records_df(spark, records), "turns", "layout", "formatted", "turn", "ends"
    )
    result_df = parse_formatted_turns(format_turns(to_canonical_turns(input_df)))
    assert collect_by_doc_id(result_df, "turns") == [
        *[None] * 6,
        [],
        *[[("", ""), ("", ""), ("user", "?")]] * 2,
    ]
    assert set(collect_by_doc_id(result_df, "turn")) == {"mine"}
    assert (
        parse_formatted_turns(
            format_turns(to_canonical_turns(input_df.limit(0)))
        ).collect()
        == []
    )


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    turns = [("user", "😀 </s>"), ("assistant", "a\\b"), ("assistant", None)]
    (row,) = format_turns(create_df(spark, TURNS_SCHEMA, [(0, turns)])).collect()
    assert row.formatted == (
        r"<s>[INST]user[/INST]😀 <\/s></s>"
        r"<s>[INST]assistant[/INST]a\\b</s>"
        r"<s>[INST]assistant[/INST]</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == [
        r"a\\b",
        "",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>\n", reserved=())],
)
def test_embedded_markers_are_escaped_and_turns_round_trip(spark, template):
    rng = Random(11)
    fragments = [
        *template.controls,
        "<",
        "[",
        "/s>",
        "\\",
        "\n",
        "$1",
        "😀",
        r"<\/s>",
        "|",
        "a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        *(
            [
                (
                    rng.choice(["user", "assistant", generate_adversarial_text()]),
                    generate_adversarial_text(),
                )
                for _ in range(n_turns)
            ]
            for n_turns in [*range(40), 3000]
        ),
    ]
    formatted_df = format_turns(
        create_df(spark, TURNS_SCHEMA, enumerate(conversations)), template
    ).drop("turns")
    actual = collect_by_doc_id(
        parse_formatted_turns(formatted_df, template), "turns", "loss_text", "formatted"
    )
    for turns, (parsed_turns, loss_text, formatted) in zip(
        conversations, actual, strict=True
    ):
        assert parsed_turns == turns
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert {formatted.count(marker) for marker in template.controls[:3]} == {
            len(turns)
        }


def test_rejects_ambiguous_markers():
    for closing in ("\n", "a\\b", "###"):
        with pytest.raises(ValueError, match="control string"):
            ChatTemplate(closing=closing)


def test_aggregates_turns_in_order_into_bounded_parts(spark):
    rows = [
        *[(1, 2, "user", "c")] * 2,
        (1, 1, "user", "b"),
        (1, 1, "assistant", None),
        (1, None, None, "z"),
        (None, 0, "user", "a"),
    ]
    input_df = with_conflicting_columns(
        create_df(spark, CORPUS_SCHEMAS["conversations"], rows), "part"
    )
    assert collect_sorted_tuples(aggregate_turns(input_df, turns_per_part=2)) == [
        (None, 0, [("user", "a")]),
        (1, None, [("", "z")]),
        (1, 0, [("assistant", ""), ("user", "b")]),
        (1, 1, [("user", "c")] * 2),
    ]
