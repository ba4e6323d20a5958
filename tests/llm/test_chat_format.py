"""Chat formatting tests using a reference event replay and round trips. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfcast.llm.chat_format import (
    EVENT_KINDS,
    ChatFormatter,
    ChatTemplate,
    to_event_log,
)
from shelfcast.llm.conversations import ROW_OVERHEAD_BYTES
from shelfcast.llm.reports import formatting_report
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.chats import group_by_conversation, expected_formatting_stats
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

EVENT_SCHEMA = "conv_id bigint, turn int, message_id string, seq bigint, kind string, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[TEXT]", "</s>", reserved=("[INST]", "$^"))


def create_events_df(spark, events):
    return add_conflicting_columns(create_local_dataframe(spark, events, EVENT_SCHEMA))


def generate_adversarial_text(rng, template=ChatTemplate()):
    """Concatenate random control strings, partial control strings and backslashes."""
    fragments = [*template.controls, "\\", "\\", "<", "[", "\n", "é\U0001f950", " ok "]
    sampled = rng.choices(fragments, k=rng.randrange(6))
    return "".join(
        rng.choice([fragment, fragment, fragment[:1], fragment[1:], fragment[:-1]])
        for fragment in sampled
    )


def generate_events(seed):
    rng = random.Random(seed)
    events = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            rng.choice([None, 0, 0, rng.randrange(30)]),
            rng.choice([None, "a", "b"]),
            rng.choice([None, *range(25)]),
            rng.choice([*EVENT_KINDS, *["delta"] * 8, None]),
            rng.choice(["user", "assistant", "assistant", "<|im_sep|>", None, None]),
            rng.choice(
                [generate_adversarial_text(rng), generate_adversarial_text(rng), None]
            ),
        )
        for _ in range(1500)
    ]
    edge_case_events = [
        (-1, turn, "a", 0, "message", "assistant", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return events + events[:200] + edge_case_events


def replay_events(events):
    """Apply the events in sequence order and return the final messages."""
    texts, roles, deleted = {}, {}, set()
    normalized_events = [
        (e[:3], -1 if e[3] is None else e[3], e[4] or "message", e[5], e[6] or "")
        for e in events
    ]
    for _, _, kind, text, key in sorted(
        {(s, k == "delta", k, t, m) for m, s, k, _, t in normalized_events},
        key=lambda e: e[:4],
    ):
        texts[key] = texts.get(key, "") + text if kind == "delta" else text
        if kind != "delta":
            (deleted.add if kind == "delete" else deleted.discard)(key)
    for key, seq, _, role, _ in normalized_events:
        if role is not None:
            roles[key] = max(roles.get(key, (seq, role)), (seq, role))
    return [
        (*key, roles.get(key, (0, ""))[1], text)
        for key, text in texts.items()
        if key not in deleted
    ]


def test_formats_edited_and_regenerated_messages_with_loss_mask(spark):
    events = [
        (1, 0, "q", 1, "message", "user", "Helo"),
        (1, 1, "r", 2, "message", "assistant", "Wrong"),
        (1, 0, "q", 3, "edit", None, "Hello </s>"),
        (1, 1, "r", 4, "regenerate", None, None),
        (1, 1, "r", 6, "delta", None, "ST]"),
        (1, 1, "r", 5, "delta", None, "\U0001f950 [IN"),
        (2, 0, "x", 1, "message", "user", "Oops"),
        (2, 0, "x", 2, "delete", None, None),
    ]
    [row] = ChatFormatter().format(create_events_df(spark, events)).collect()
    question = "<|im_start|>user<|im_sep|>Hello <\\/s><|im_end|>"
    assert (
        row.text
        == f"{question}<|im_start|>assistant<|im_sep|>\U0001f950 [\\INST]<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "\U0001f950 [\\INST]"
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 6 * ROW_OVERHEAD_BYTES])
def test_random_event_log_matches_reference_replay_and_round_trips(spark, part_bytes):
    events = generate_events(1)
    formatter = ChatFormatter(part_bytes=part_bytes)
    messages = replay_events(events)
    assert_same_rows(formatter.messages(create_events_df(spark, events)), messages)
    conversations = group_by_conversation(
        (conv_id, turn, role, text) for conv_id, turn, _, role, text in messages
    )
    expected = [
        (key, *expected_formatting_stats(rows)) for key, rows in conversations.items()
    ]
    assert_same_rows(
        formatting_report(create_events_df(spark, events), formatter).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_splits_large_conversation_into_bounded_parts_without_data_loss(
    spark, without_broadcasts
):
    events_df = create_events_df(
        spark, [event for event in generate_events(2) if event[0] == 1]
    )
    parts = sorted(
        ChatFormatter(part_bytes=8 * ROW_OVERHEAD_BYTES)
        .format(events_df)
        .select("part", "n_turns", "text")
        .collect()
    )
    assert len(parts) > 5 and max(part.n_turns for part in parts) <= 8
    assert (
        "".join(part.text for part in parts)
        == ChatFormatter().format(events_df).first().text
    )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_escapes_all_control_strings_and_round_trips(spark, template):
    rng = random.Random(3)
    texts_df = create_local_dataframe(
        spark,
        [(generate_adversarial_text(rng, template),) for _ in range(5000)],
        "text string",
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped_text, unescaped_text in collect_rows(
        texts_df.select("text", escaped_col, template.unescape(escaped_col))
    ):
        assert unescaped_text == text
        assert not any(control in escaped_text for control in template.controls)


def test_masked_text_preserves_multibyte_characters_and_byte_order_marks(spark):
    texts = [
        "\ufeff\ufeffa",
        "\ufffe\x00",
        "",
        "\uffff",
        "é€\U0001f950\U0010ffff",
        "</s>",
    ] * 500
    events_df = create_events_df(
        spark,
        [
            (1, turn, "a", 0, "message", "assistant", text)
            for turn, text in enumerate(texts)
        ],
    )
    masked_col = ChatTemplate().masked_text(F.col("text"), F.col("loss_spans"))
    assert collect_rows(ChatFormatter().format(events_df).select(masked_col)) == [
        ("".join(texts),)
    ]


@pytest.mark.parametrize("role_end", ["\n", "<a>", "##", "a>"])
def test_rejects_control_strings_vulnerable_to_injection(role_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<a>", role_end, "<b>")


def test_completed_messages_keep_duplicates_and_use_one_shuffle_without_python_udfs(
    spark,
):
    rows = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, None, None, None)]
    events_df = to_event_log(
        add_conflicting_columns(
            create_local_dataframe(
                spark, rows, "conv_id int, turn int, role string, text string"
            )
        )
    )
    assert formatting_report(events_df).first()[1:5] == expected_formatting_stats(
        group_by_conversation(rows)[1]
    )
    plan = get_physical_plan(formatting_report(events_df))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_empty_log_returns_no_rows_and_unknown_event_kind_raises(spark):
    assert formatting_report(create_events_df(spark, [])).isEmpty()
    with pytest.raises(
        SparkRuntimeException, match="Unknown kind of chat event: retract"
    ):
        ChatFormatter().format(
            create_events_df(spark, [(1, 0, "a", 0, "retract", "user", "x")])
        ).collect()
