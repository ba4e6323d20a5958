"""Repair conversation structure with minimum-cost edits.

A valid conversation is empty, or has an optional system message followed by user/assistant message
pairs. Spark orders the messages, detects their faults and applies the edits. The edits are chosen by a
shortest-path search over four states (`survivors`), with each message encoded as two characters.

Long conversations are split into parts. Each part is first solved for every possible entry state,
the same search runs over those results to select the boundary states, and the parts are then repaired
in parallel. The edits do not depend on where the conversation is split.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.conversations import (
    MESSAGE_ORDER,
    PART_KEYS,
    PART_BYTES,
    partition_conversations,
    with_part,
)
from shelfcast.llm.survivors import Arc, SurvivorPaths
from shelfcast.llm.tables import (
    store,
    exclusive_running_sum,
    whole_text,
    with_group_extreme,
)
from shelfcast.llm.workers import prepare_workers
from shelfcast.operators.joins import lookup_join

# The state is the role of the last retained message.
START, SYSTEM, USER, ASSISTANT, END = range(5)
OPEN_STATES = (START, SYSTEM, USER, ASSISTANT)

# Maps each state to the expected role and the next state.
EXPECTED_TRANSITIONS = {
    START: ("user", USER),
    SYSTEM: ("user", USER),
    USER: ("assistant", ASSISTANT),
    ASSISTANT: ("user", USER),
}

# Costs of Keep, Reassign role, Delete and Insert, and the penalty for retaining a truncated message.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# Insertions needed from each state to complete an exchange, and to end the conversation.
INSERTIONS_TO_COMPLETE = {START: 2, SYSTEM: 2, USER: 1, ASSISTANT: 0}
FINAL_ARCS = tuple(
    Arc(state, END, n * EDIT_COSTS["I"], b"I" * n)
    for state, n in (INSERTIONS_TO_COMPLETE | {START: 0}).items()
)

# Maximum future saving relative to ASSISTANT, from keeping a system message or avoiding a user insertion.
PRUNING_MARGINS = {
    START: EDIT_COSTS["D"],
    SYSTEM: 0,
    USER: EDIT_COSTS["I"],
    ASSISTANT: 0,
}

WHITE_SPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_PAIRS_SQL = "('su', 'ua', 'au')"

EDITS_SPARK_TYPE = "array<struct<edit: string, row: int, role: string, cost: int>>"
EDITS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "row": pa.int32(),
            "role": pa.string(),
            "cost": pa.int32(),
        }
    )
)
BOUNDARY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ConversationRepair:
    """Edits each conversation so that its role initials match ``(s?(ua)+)?``.

    A message is flagged with the first applicable fault: ``blank`` (whitespace only), ``duplicate``
    (same role and text as an earlier message) or ``truncated`` (does not end in . ! or ?). The first two
    force a deletion. Ties between equal-cost repairs are broken lexicographically by edit script.

    Input requires `conv_id`, `turn`, `role` and `text`; other columns are ignored regardless of name.
    Rows with a null `conv_id` form one conversation, and null roles and texts become empty strings.
    Messages are ordered by turn (nulls first), then by role and text. Repeated rows count as duplicates.
    Text length is unlimited, and a task collects at most `part_bytes` plus one text. Empty input
    produces an empty result.
    """

    part_bytes: int = PART_BYTES

    def __post_init__(self) -> None:
        if self.part_bytes < 1:
            raise ValueError("part_bytes must be positive")

    def repair(self, conversations: DataFrame) -> DataFrame:
        """Return repaired messages: `conv_id`, a new zero-based `turn`, `role`, `text`, `edit` and `given_turn`."""
        parts = store(
            self.edited_parts(conversations).select("conv_id", "part", "repaired")
        )
        offsets = parts.select(
            "conv_id",
            "part",
            exclusive_running_sum(F.size("repaired"), ["conv_id"], ["part"]).alias(
                "start"
            ),
        )
        with_offsets = lookup_join(
            parts, offsets.filter("start > 0"), ["conv_id", "part"]
        )
        messages = with_offsets.select(
            "conv_id", "start", F.posexplode("repaired").alias("place", "message")
        )
        return messages.selectExpr(
            "conv_id", "coalesce(start, 0) + place AS turn", "message.*"
        )

    def edited_parts(self, conversations: DataFrame) -> DataFrame:
        """Return one row per part with its input messages and faults (`given`), `edits` and `repaired` messages."""
        prepare_workers(conversations.sparkSession)
        messages = conversations.select(
            "conv_id", F.col("turn").cast("bigint"), *map(whole_text, ("role", "text"))
        )
        partitioned = partition_conversations(
            messages.toDF("conv_id", *MESSAGE_ORDER), self.part_bytes, self._cut
        )
        if "seen" not in partitioned.columns:
            partitioned = partitioned.selectExpr(
                "*", "false AS seen", f"{START} AS entry", f"{END} AS exit"
            )
        parts = _collect_part_messages(
            partitioned.fillna({"entry": START, "exit": END}),
            [*PART_KEYS, "entry", "exit"],
        )

        @F.arrow_udf(EDITS_SPARK_TYPE)
        def compute_edits(
            symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
        ) -> pa.Array:
            return pa.array(
                map(
                    _edit_records,
                    symbols.to_pylist(),
                    entry_states.to_pylist(),
                    exit_states.to_pylist(),
                ),
                EDITS_ARROW_TYPE,
            )

        repaired_sql = """transform(filter(edits, e -> e.edit != 'D'), e -> struct(
            coalesce(e.role, get(given, e.row).role) AS role, coalesce(get(given, e.row).text, '') AS text,
            e.edit AS edit, get(given, e.row).turn AS given_turn)) AS repaired"""
        with_edits = parts.withColumn(
            "edits", compute_edits(_encode_symbols(), "entry", "exit")
        )
        return with_edits.selectExpr(*PART_KEYS, "given", "edits", repaired_sql)

    def _cut(self, messages: DataFrame) -> DataFrame:
        """Add `part`, its `entry` and `exit` states, and a `seen` flag for messages that occur in an earlier part."""
        message_hash = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
        partitioned = store(
            with_part(messages, self.part_bytes).withColumn("said", message_hash)
        )
        with_first_part = with_group_extreme(
            partitioned, "first_part", F.min, F.col("part"), ["said"], "part"
        )
        flagged = store(
            with_first_part.select(
                *messages.columns, "part", F.expr("first_part < part AS seen")
            )
        )
        return lookup_join(
            flagged, store(_boundary_states(flagged)), ["conv_id", "part"]
        )


def audit_parts(parts: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate `edited_parts` output by conversation, including the maximum of each of `extra_cols`.

    `gaps` counts missing turns between the first and last; `blank`, `duplicate` and `truncated`
    count the faults; `illegal` counts invalid role transitions between adjacent input messages.
    `audit` is the edit script, and `cost` is its total cost.
    """
    faults = ("blank", "duplicate", "truncated")
    summaries = parts.selectExpr(
        "conv_id",
        "part",
        *extra_cols,
        "array_distinct(array_compact(given.turn)) AS turns",
        "transform(given.role, role -> left(role, 1)) AS initials",
        *(
            f"size(filter(given.fault, fault -> fault = '{fault}')) AS {fault}"
            for fault in faults
        ),
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "array_join(edits.edit, '') AS audit",
    )
    invalid_transitions_sql = f"filter(initials, (initial, i) -> get(initials, i - 1) || initial NOT IN {VALID_ROLE_PAIRS_SQL})"
    part_stats = summaries.selectExpr(
        "* EXCEPT (turns, initials)",
        "size(turns) AS n_turns",
        f"size({invalid_transitions_sql}) AS illegal",
        "struct(array_min(turns) AS turn, initials[0] AS initial) AS opening",
        "struct(array_max(turns) AS turn, element_at(initials, -1) AS initial) AS ending",
    )
    with_previous = part_stats.withColumn(
        "before", F.lag("ending").over(Window.partitionBy("conv_id").orderBy("part"))
    )
    n_turns_sql = "sum(n_turns) - count_if(before.turn = opening.turn)"
    return with_previous.groupBy("conv_id").agg(
        F.expr(
            f"try_cast(nvl(max(ending.turn)::decimal(20) - min(opening.turn) + 1 - ({n_turns_sql}), 0) AS bigint) gaps"
        ),
        *(F.sum(fault).alias(fault) for fault in faults),
        F.expr(
            f"sum(illegal) + count_if(before.initial || opening.initial NOT IN {VALID_ROLE_PAIRS_SQL}) AS illegal"
        ),
        F.sum("cost").alias("cost"),
        F.expr(
            "array_join(sort_array(collect_list(struct(part, audit))).audit, '') AS audit"
        ),
        *(F.max(name).alias(name) for name in extra_cols),
    )


def min_cost_edits(
    symbols: Iterable[str], entry: int = START, exit_state: int = END
) -> Iterator[bytes]:
    """Yield the minimum-cost edit script in chunks, each as soon as no later message can change it.

    A symbol is a message's role initial followed by its fault initial, or by a space if it has no fault.
    """
    survivors = SurvivorPaths(entry, _viable)
    for symbol in symbols:
        yield survivors.advance(_arcs_for_symbol(symbol))
    yield (
        survivors.advance(FINAL_ARCS)
        if exit_state == END
        else survivors.unresolved(exit_state)
    )


@cache
def _arcs_for_symbol(symbol: str) -> tuple[Arc, ...]:
    """Return the arcs that consume one message. Insert-then-delete is omitted, as the reverse order sorts first."""
    initial, fault = symbol
    arcs = [Arc(state, state, EDIT_COSTS["D"], b"D") for state in OPEN_STATES]
    if fault in "bd":
        return tuple(arcs)
    transitions = [(START, SYSTEM, "K")] if initial == "s" else []
    for state in OPEN_STATES:
        for prefix, intermediate_state in (
            ("", state),
            ("I", EXPECTED_TRANSITIONS[state][1]),
        ):
            role, next_state = EXPECTED_TRANSITIONS[intermediate_state]
            transitions.append(
                (state, next_state, prefix + ("K" if initial == role[0] else "R"))
            )
    penalty = TRUNCATED_COST if fault == "t" else 0
    return (
        *arcs,
        *(
            Arc(*endpoints, sum(map(EDIT_COSTS.get, edits)) + penalty, edits.encode())
            for *endpoints, edits in transitions
        ),
    )


def _viable(costs: Mapping[int, int]) -> list[int]:
    """Return the states that can still be optimal. Without pruning, the delete-all path would never coalesce."""
    if END in costs:
        return [END]
    min_completion_cost = min(
        cost + INSERTIONS_TO_COMPLETE[state] * EDIT_COSTS["I"]
        for state, cost in costs.items()
    )
    return [
        state
        for state, cost in costs.items()
        if cost <= min_completion_cost + PRUNING_MARGINS[state]
    ]


def _split_symbols(symbols: str) -> Iterator[str]:
    return (symbols[start : start + 2] for start in range(0, len(symbols), 2))


@lru_cache(maxsize=4096)
def _edit_script(symbols: str, entry: int, exit_state: int) -> str:
    return b"".join(min_cost_edits(_split_symbols(symbols), entry, exit_state)).decode()


def _edit_records(
    symbols: str, state: int, exit_state: int
) -> list[tuple[str, int | None, str | None, int]]:
    """Return a part's edits as (edit code, input row index, assigned role, cost) tuples."""
    edits, row_index = [], 0
    for edit in _edit_script(symbols, state, exit_state):
        role, next_state = EXPECTED_TRANSITIONS[state]
        if edit == "I":
            edits.append((edit, None, role, EDIT_COSTS[edit]))
        else:
            initial, fault = symbols[2 * row_index : 2 * row_index + 2]
            penalty = TRUNCATED_COST if fault == "t" and edit != "D" else 0
            edits.append(
                (
                    edit,
                    row_index,
                    role if edit == "R" else None,
                    EDIT_COSTS[edit] + penalty,
                )
            )
            next_state = (
                state
                if edit == "D"
                else SYSTEM if (edit, initial) == ("K", "s") else next_state
            )
            row_index += 1
        state = next_state
    return edits


def _collect_part_messages(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each part's messages into a sorted `given` array, flagging each with its `fault`."""
    duplicate_window = Window.partitionBy(*keys, "role", "text").orderBy("turn")
    is_duplicate = F.col("seen").eqNullSafe(True) | (
        F.row_number().over(duplicate_window) > 1
    )
    last_char = F.right(F.btrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault_sql = """CASE WHEN last = '' THEN 'blank' WHEN repeated THEN 'duplicate'
        WHEN last NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    message = F.struct(*MESSAGE_ORDER, "repeated", F.expr(fault_sql))
    flagged = messages.withColumns({"repeated": is_duplicate, "last": last_char})
    return flagged.groupBy(*keys).agg(
        F.sort_array(F.collect_list(message)).alias("given")
    )


def _encode_symbols() -> Column:
    initial_sql = "if(left(m.role, 1) IN ('s', 'u', 'a'), left(m.role, 1), ' ')"
    return F.expr(
        f"array_join(transform(given, m -> {initial_sql} || coalesce(left(m.fault, 1), ' ')), '')"
    )


def _boundary_states(messages: DataFrame) -> DataFrame:
    """Compute each part's `entry` and `exit` state on its conversation's minimum-cost path."""

    @F.arrow_udf("array<array<int>>")
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        return pa.array(
            map(_part_transitions, symbols.to_pylist()), pa.list_(pa.list_(pa.int32()))
        )

    def resolve_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        boundaries = (
            boundary
            for _, parts in conversations
            for boundary in _resolve_part_states(parts)
        )
        while rows := list(islice(boundaries, BOUNDARY_BATCH_SIZE)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                list("abc"),
            )

    parts = _collect_part_messages(messages, ["conv_id", "part"]).select(
        "conv_id", "part", compute_transitions(_encode_symbols()).alias("ways")
    )
    parts = store(parts.withColumn("part_id", F.monotonically_increasing_id()))
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    boundaries = sorted_parts.mapInArrow(
        resolve_boundaries, "part_id bigint, entry bigint, exit bigint"
    )
    return parts.join(boundaries, "part_id").selectExpr(
        "conv_id", "part", "int(entry) entry", "int(exit) exit"
    )


def _part_transitions(symbols: str) -> list[tuple[int, int, int]]:
    """Return (entry, exit, cost) for each optimal path through a part, ordered by entry state, then edit script."""
    transitions = []
    for entry in OPEN_STATES:
        survivors = SurvivorPaths(entry, _viable)
        for symbol in _split_symbols(symbols):
            survivors.advance(_arcs_for_symbol(symbol))
        transitions += [
            (entry, state, survivors.costs[state])
            for state in sorted(survivors.costs, key=survivors.unresolved)
        ]
    return transitions


def _resolve_part_states(parts: Iterable[Mapping]) -> Iterator[tuple[int, int, int]]:
    """Yield (id, entry, exit) for a conversation's parts. Arc labels encode the transition index and exit state."""
    pending_ids: deque[int] = deque()

    def iter_exit_states() -> Iterator[int]:
        survivors = SurvivorPaths(START, _viable)
        for part in parts:
            pending_ids.append(part["part_id"])
            arcs = [
                Arc(*transition, bytes([index, transition[1]]))
                for index, transition in enumerate(part["ways"])
            ]
            yield from survivors.advance(arcs)[1::2]
        yield from survivors.advance(arc._replace(label=b"") for arc in FINAL_ARCS)[
            1::2
        ]

    boundary = None
    for state in iter_exit_states():
        if boundary:
            yield boundary
        boundary = (pending_ids.popleft(), boundary[2] if boundary else START, state)
    yield *boundary[:2], END
