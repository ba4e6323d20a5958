"""Pure Python reference implementations of conversation repair and chat formatting."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def group_by_conversation(rows: Iterable[Sequence]) -> dict:
    """Return sorted (turn, role, text) tuples per conversation. Null roles and texts become empty strings."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(rows, key=lambda row: (row[0] is not None, *row))
        for key, rows in grouped.items()
    }


def detect_faults(messages: Sequence[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in messages:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in ".!?" else "truncated"
        )
        faults.append(fault if last_char else "blank")
        seen.add((role, text))
    return faults


def enumerate_repairs(messages: Sequence[tuple]) -> list[tuple[int, str, tuple]]:
    """Return (cost, audit, result) for every valid edit script with at most two consecutive insertions."""
    insertions = [
        [],
        *([role] for role in ROLE_NAMES.values()),
        ["user", "assistant"],
        ["assistant", "user"],
    ]

    def extend_scripts(scripts: list, edits: list) -> list:
        candidates = (
            (cost + edit_cost, audit + ops, result + emitted)
            for cost, audit, result in scripts
            for edit_cost, ops, emitted in edits
        )
        return [
            script
            for script in candidates
            if re.fullmatch("s?(ua)*u?", _encode_roles(script[2]))
        ]

    insert_edits = [
        (2 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
        for roles in insertions
    ]
    scripts = extend_scripts([(0, "", ())], insert_edits)
    for message, fault in zip(messages, detect_faults(messages), strict=True):
        scripts = extend_scripts(
            extend_scripts(scripts, _get_candidate_edits(message, fault)), insert_edits
        )
    return [
        script
        for script in scripts
        if VALID_ROLE_SEQUENCE.fullmatch(_encode_roles(script[2]))
    ]


def find_min_cost_repair(messages: Sequence[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum of `enumerate_repairs`, using backward dynamic programming over full edit scripts."""

    def relax_insertions(best_suffixes: dict) -> dict:
        for prev_role in [*ALLOWED_NEXT_ROLES] * 3:
            if (next_role := ALLOWED_NEXT_ROLES[prev_role][-1]) in best_suffixes:
                cost, audit, result = best_suffixes[next_role]
                candidate = (
                    cost + 2,
                    "I" + audit,
                    ((ROLE_NAMES[next_role], ""), *result),
                )
                best_suffixes[prev_role] = min(
                    best_suffixes.get(prev_role, candidate), candidate
                )
        return best_suffixes

    best_suffixes = relax_insertions({"": (0, "", ()), "a": (0, "", ())})
    for message, fault in zip(
        messages[::-1], detect_faults(messages)[::-1], strict=True
    ):
        candidates = defaultdict(list)
        for prev_role, next_roles in ALLOWED_NEXT_ROLES.items():
            for cost, op, emitted in _get_candidate_edits(message, fault):
                if _encode_roles(emitted) in next_roles:
                    suffix = best_suffixes[_encode_roles(emitted) or prev_role]
                    candidates[prev_role].append(
                        (cost + suffix[0], op + suffix[1], emitted + suffix[2])
                    )
        best_suffixes = relax_insertions(
            {prev_role: min(scripts) for prev_role, scripts in candidates.items()}
        )
    return best_suffixes[""]


def expected_repair_stats(messages: Sequence[tuple]) -> tuple:
    """Return the expected repair report row, excluding the conversation ID."""
    turns = {turn for turn, _, _ in messages if turn is not None}
    faults = detect_faults(messages)
    cost, audit, result = find_min_cost_repair(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        ),
        cost,
        audit,
        digest("\n".join(f"{role}:{text}" for role, text in result)),
    )


def expected_formatting_stats(messages: Sequence[tuple]) -> tuple:
    """Return the expected formatting report row, excluding the conversation ID and formatted length."""
    assistant_text = "".join(text for _, role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in messages)
    return (
        len(messages),
        digest(transcript),
        len(assistant_text),
        digest(assistant_text),
    )


def _encode_roles(messages: Sequence[tuple]) -> str:
    return "".join(role[:1] or " " for role, _ in messages)


def _get_candidate_edits(
    message: tuple, fault: str | None
) -> list[tuple[int, str, tuple]]:
    (_, role, text), penalty = message, int(fault == "truncated")
    keep_or_relabel_edits = [
        (penalty, "K", ((role, text),)),
        *((2 + penalty, "R", ((new_role, text),)) for new_role in ROLE_NAMES.values()),
    ]
    return [
        (3, "D", ()),
        *(keep_or_relabel_edits if fault not in ("blank", "duplicate") else []),
    ]
