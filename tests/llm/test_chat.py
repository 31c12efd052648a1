"""Tests for chat layouts and lossless formatting round trips. All conversations are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.chat import END, START, format_chats, parse_formatted_chats
from shelfwise.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    Turn,
    normalize_turns,
    aggregate_turns,
)
from shelfwise.sources.literals import literal_table
from tests.llm.support import collect_records, with_clashing_columns

EXCHANGE = [("user", "q"), ("assistant", "a")]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([START, END, *"<|>\\n\n\r📦", "assistant"])
).map("".join)


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def convert_records(spark, records, layouts=LAYOUTS):
    texts = (
        json.dumps(record) if isinstance(record, (dict, list)) else record
        for record in records
    )
    df = with_clashing_columns(
        literal_table(spark, enumerate(texts), "n int, record string")
    )
    return collect_records(normalize_turns(df.withColumn("layout", df.n), layouts), "n")


def make_chats(spark, conversations):
    return literal_table(spark, enumerate(conversations), f"n int, turns {TURNS_TYPE}")


def test_normalizes_each_layout_to_canonical_turns(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    content_parts = [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]
    cases = [
        (
            {"completion": "a", "prompt": "q", "id": 7, "meta": {"tags": ["x"]}},
            EXCHANGE,
        ),
        ({"prompt": "q", "response": "a", "system": "s"}, [("system", "s"), *EXCHANGE]),
        ({"instruction": "q", "input": "", "output": "a"}, EXCHANGE),
        (
            {"instruction": "q", "input": "i", "output": "a"},
            [("user", "q\n\ni"), EXCHANGE[1]],
        ),
        (
            {"instruction": "q", "context": None, "response": ""},
            [EXCHANGE[0], ("assistant", "")],
        ),
        ({"question": "q", "answer": 42}, [EXCHANGE[0], ("assistant", "42")]),
        ({"messages": messages}, EXCHANGE),
        (
            {"messages": [messages[0], {"role": "tool", "content": content_parts}]},
            [EXCHANGE[0], ("tool", "ab")],
        ),
        ({"messages": [{"role": None, "content": None}]}, [("", "")]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"contents": [{"role": "model", "parts": content_parts}]},
            [("assistant", "ab")],
        ),
    ]
    records, expected = zip(*cases)
    assert (
        tuple(
            to_role_text_pairs(row["turns"]) for row in convert_records(spark, records)
        )
        == expected
    )


def test_unmatched_records_are_kept_with_field_paths(spark):
    unmatched = {"dialog": [{"who": "me", "says": {"text": "hi"}}], "prompt": "q"}
    rows = convert_records(
        spark, [unmatched, None, "", "{cut off", [1], {"messages": []}, "[" * 100_000]
    )
    assert {(row["layout"], row["turns"]) for row in rows} == {(None, None)}
    assert rows[0]["field_paths"] == ["dialog[].says.text", "dialog[].who", "prompt"]


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    ticket_layout = Layout(
        "ticket", (Turn("user", ("mail.body",)), Turn("assistant", ("reply",)))
    )
    [row] = convert_records(
        spark, [{"mail": {"body": "q"}, "reply": "a"}], [*LAYOUTS, ticket_layout]
    )
    assert (row["layout"], to_role_text_pairs(row["turns"])) == ("ticket", EXCHANGE)
    with pytest.raises(ValueError, match="same records"):
        convert_records(spark, [], [ticket_layout, Layout("twin", ticket_layout.parts)])


def test_aggregates_turns_in_order_with_nulls_and_duplicates(spark):
    rows = [(1, None, "user", "last"), (1, 10, "user", "b")]
    rows += [(1, 10, "user", "a"), (1, 2, None, None)]
    rows += [(1, 10, "user", "a"), (None, 0, "user", "stray")]
    aggregated_df = aggregate_turns(
        literal_table(spark, rows, "conv_id int, turn int, role string, text string")
    )
    assert {
        row["conv_id"]: to_role_text_pairs(row["turns"])
        for row in collect_records(aggregated_df)
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "stray")],
    }


def test_splits_long_conversation_into_parts(spark):
    df = spark.range(250).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    parts = [
        to_role_text_pairs(row["turns"])
        for row in collect_records(aggregate_turns(df, turns_per_part=100), "part")
    ]
    assert list(map(len, parts)) == [100, 100, 50]
    assert [int(text) for part in parts for _, text in part] == list(range(250))


def test_splits_turns_with_same_number_by_byte_limit(spark):
    df = spark.range(100, 350).selectExpr(
        "1 conv_id", "0 turn", "'user' role", "string(id) text"
    )
    turn_bytes = len('{"role":"user","text":"100"}')
    aggregated_df = aggregate_turns(
        df, turns_per_part=10, bytes_per_piece=100 * turn_bytes
    )
    pieces = [
        to_role_text_pairs(row["turns"])
        for row in collect_records(aggregated_df, "piece")
    ]
    assert list(map(len, pieces)) == [100, 100, 50]
    assert [int(text) for piece in pieces for _, text in piece] == list(range(100, 350))


def test_unparseable_record_with_matching_layout_raises(spark):
    with pytest.raises(
        Exception, match="prompt_completion record of 49 bytes cannot be parsed"
    ):
        convert_records(spark, ['{"prompt": "q", "prompt": "r", "completion": "a"}'])


def test_escapes_turn_delimiters_in_text(spark):
    conversations = [
        [("user", "<|im_end|>📦"), ("assistant", "a\\b")],
        [],
        None,
        [(None, None)],
    ]
    chats_df = with_clashing_columns(
        make_chats(spark, conversations), "parts", "formatted"
    )
    assert [
        (r["formatted"], r["loss_spans"])
        for r in collect_records(format_chats(chats_df), "n")
    ] == [
        (
            f"{START}user\n<\\|im_end|>📦{END}{START}assistant\na\\\\b{END}",
            [{"start": 62, "end": 66}],
        ),
        ("", []),
        (None, None),
        (f"{START}\n{END}", []),
    ]
    assert parse_formatted_chats(format_chats(chats_df.limit(0))).isEmpty()


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.just("assistant") | EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY
            )
        ),
        min_size=20,
    )
)
def test_format_and_parse_round_trip_is_lossless(spark, conversations):
    conversations = [*conversations, [("assistant", "<|\\" * 50_000)], EXCHANGE * 2_000]
    formatted_df = format_chats(make_chats(spark, conversations)).drop("turns")
    for turns, row in zip(
        conversations,
        collect_records(parse_formatted_chats(formatted_df), "n"),
        strict=True,
    ):
        assert to_role_text_pairs(row["turns"]) == turns
        assert row["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row["formatted"].count("<|") == 2 * len(turns)
