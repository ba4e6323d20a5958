"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import random
from itertools import accumulate, product

import pytest

from shelfcast.llm.conversation_repair import ConversationRepair, min_cost_edits
from shelfcast.llm.conversations import ROW_OVERHEAD_BYTES
from shelfcast.llm.reports import repair_report
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.chats import (
    group_by_conversation,
    find_min_cost_repair,
    digest,
    enumerate_repairs,
    detect_faults,
    expected_repair_stats,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

ROLES = ("user", "user", "assistant", "assistant", "system", "tool", "", None)


def table(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn int, role string, text string"
        )
    )


def generate_message_rows(seed, lengths):
    rng = random.Random(seed)
    return [
        (
            conv_id or None,
            rng.choice([turn, turn, turn, 2 * turn, 3, None]),
            rng.choice(ROLES),
            rng.choice(
                [
                    f"Line {turn}.",
                    f"Why {turn}? \n",
                    f"Cut {turn}",
                    f"Cut {turn}",
                    "Again!",
                    " \t",
                    None,
                ]
            ),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


def compute_edit_script(messages):
    faults = detect_faults(messages)
    symbols = [
        (role or " ")[0] + (fault or " ")[0]
        for (_, role, _), fault in zip(messages, faults, strict=True)
    ]
    return b"".join(min_cost_edits(symbols)).decode()


def test_short_conversation_edits_match_exhaustive_search():
    templates = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}", ""))
    )
    for conversation in (
        combo for length in range(4) for combo in product(templates, repeat=length)
    ):
        messages = [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(conversation)
        ]
        best_repair = min(enumerate_repairs(messages))
        assert (compute_edit_script(messages), find_min_cost_repair(messages)) == (
            best_repair[1],
            best_repair,
        )


def test_long_conversation_edits_match_full_path_search():
    for messages in group_by_conversation(
        generate_message_rows(1, [40] * 300)
    ).values():
        assert compute_edit_script(messages) == find_min_cost_repair(messages)[1]


def test_edits_are_streamed_with_low_lag():
    chunks = min_cost_edits(["s ", *["u ", "at", "ab", "u ", "u ", "a "] * 500])
    assert (
        max(
            n_read - n_emitted
            for n_read, n_emitted in enumerate(
                accumulate(len(chunk.replace(b"I", b"")) for chunk in chunks)
            )
        )
        < 8
    )


@pytest.mark.parametrize(("n_messages", "opening"), [(20_000, b""), (20_001, b"KI")])
def test_first_edits_can_depend_on_last_message(n_messages, opening):
    assert b"".join(min_cost_edits(["u "] * n_messages)) == opening + b"KR" * 10_000


@pytest.mark.parametrize("part_bytes", [1 << 20, 5 * ROW_OVERHEAD_BYTES, 1])
def test_repair_report_is_independent_of_part_size(spark, part_bytes):
    rows = generate_message_rows(2, [30, 200, *range(1, 12), *range(1, 12)])
    rows += [(-1, turn, "user", f"Hello {turn}.") for turn in range(41)] + [
        (-2, None, "user", "Same.")
    ] * 30
    rows += [
        (-3, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(-4, 1, "user", "")] * 20
    expected = [
        (conv_id, *expected_repair_stats(messages))
        for conv_id, messages in group_by_conversation(rows).items()
    ]
    assert_same_rows(
        repair_report(table(spark, rows), repair=ConversationRepair(part_bytes)),
        expected,
    )


def test_large_conversation_is_repaired_in_bounded_parts(spark, without_broadcasts):
    rows = generate_message_rows(3, [2, 300, 4]) + [(1, 7, "user", "Same.")] * 200
    repair = ConversationRepair(20 * ROW_OVERHEAD_BYTES)
    expected = [
        (conv_id, turn, *message)
        for conv_id, messages in group_by_conversation(rows).items()
        for turn, message in enumerate(find_min_cost_repair(messages)[2])
    ]
    assert_same_rows(
        repair.repair(table(spark, rows)).select("conv_id", "turn", "role", "text"),
        expected,
    )
    assert (
        repair.edited_parts(table(spark, rows))
        .selectExpr("max(size(given))")
        .first()[0]
        <= 20
    )


def test_repaired_messages_include_edit_type_and_source_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hi."),
        (1, 3, "user", "Why?"),
        (1, 4, "tool", "So"),
    ]
    assert_same_rows(
        ConversationRepair().repair(table(spark, [*rows, rows[2]])),
        [
            (1, 0, "system", "Be brief.", "K", 0),
            (1, 1, "user", "", "I", None),
            (1, 2, "assistant", "Hi.", "K", 2),
            (1, 3, "user", "Why?", "K", 3),
            (1, 4, "assistant", "So", "R", 4),
        ],
    )
    assert (
        get_physical_plan(ConversationRepair().edited_parts(table(spark, rows))).count(
            "Exchange"
        )
        == 1
    )


def test_empty_input_returns_no_messages_but_reports_expected_ids(spark):
    assert ConversationRepair().repair(table(spark, [])).isEmpty()
    report = repair_report(
        table(spark, []), expected=table(spark, [(5, 0, "user", "Lost.")] * 2)
    )
    assert_same_rows(report, [(5, 0, 0, 0, 0, 0, 0, "", digest(""))])
