"""Convert chat event logs to training texts with a loss mask, using only Spark SQL functions.

The log is partitioned by conversation, each message's events are replayed in sequence order to get
its final text, and the messages are rendered with a template. This requires a single shuffle.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.conversations import (
    MESSAGE_ORDER,
    PART_KEYS,
    PART_BYTES,
    partition_conversations,
    with_part,
)
from shelfcast.llm.tables import store, exclusive_running_sum, whole_text
from shelfcast.operators.joins import lookup_join

# A delta appends to the message text. Every other event kind resets it.
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
MESSAGE_KEYS = ("conv_id", "turn", "message_id")

# Deltas sort last among events with the same sequence number, so a reset does not overwrite them.
EVENT_STRUCT_SQL = "struct(seq, kind = 'delta' AS adds, kind, text)"
LATEST_ROLE_SQL = "max(struct(seq, role)) FILTER (WHERE role IS NOT NULL)"

# Decoders strip the first byte order mark, so one must be prepended to preserve a leading U+FEFF.
UTF32_BOM = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Roles and texts are escaped so they cannot inject these delimiters or the `reserved` strings, which
    are special to tokenizers and other templates. Escaping inserts a backslash after the first character.
    It also does so where that character is already followed by a backslash, which makes it reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        delimiters = self.controls[:3]
        overlaps = (
            _can_overlap(delim, other) or _can_overlap(other, delim)
            for delim, other in product(delimiters, self.controls)
        )
        if len(set(delimiters)) < len(delimiters) or any(overlaps):
            raise ValueError(
                "The marks must differ, and none may hold or run into a control string"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings: the three delimiters followed by the reserved strings."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        patterns = (
            rf"{re.escape(control[0])}(?={re.escape(control[1:])}|\\)"
            for control in self.controls
        )
        return self._replaced(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing `escape`."""
        return self._replaced(
            text, rf"({'|'.join(map(re.escape, self._leads))})\\", "$1"
        )

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.split_part(turn, F.lit(self.role_end), F.lit(index))
                for index in (1, 2)
            )
            role = F.replace(header, F.lit(self.turn_start))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the spans covered by the loss mask.

        Fixed-width UTF-32 allows slicing by offset; UTF-8 would need a scan from the start for each span.
        """

        def extract_spans(encoded: Column) -> Column:
            chunks = F.transform(
                spans,
                lambda span: F.substring(
                    encoded, 4 * span.start + 1, 4 * (span.end - span.start)
                ),
            )
            return F.transform(
                chunks,
                lambda chunk: F.decode(F.concat(F.lit(UTF32_BOM), chunk), "UTF-32"),
            )

        # Bind the encoded text to a lambda argument so it is encoded once rather than once per span.
        span_texts = F.flatten(
            F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)
        )
        return F.array_join(F.transform(span_texts, self.unescape), "")

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def _replaced(self, text: Column, pattern: str, replacement: str) -> Column:
        """Most texts hold no character that starts a control string, and are spared the pattern."""
        may_match = F.array_max(F.array(*map(text.contains, self._leads)))
        return F.when(
            may_match, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)


def _can_overlap(first: str, second: str) -> bool:
    """Return whether `second` can start inside `first`, excluding an exact match."""
    suffix_overlaps = any(
        second.startswith(first[start:]) for start in range(1, len(first))
    )
    return suffix_overlaps or (second != first and second in first)


@dataclass(frozen=True)
class ChatFormatter:
    """Rebuilds the final messages from an event log and renders them with a loss mask on `trained_roles`.

    An event identifies its message by `conv_id`, `turn` and `message_id`, and has a `seq`, `kind`,
    `role` and `text`. Events apply in `seq` order: ``message``, ``edit`` and ``regenerate`` set the text,
    ``delta`` appends to it, and ``delete`` removes the message until its text is set again. The latest
    non-null role is used. Messages are ordered by turn (nulls first), then by role and text.

    Other columns are ignored regardless of name. A null id or turn is treated as a regular key. A null
    `seq` sorts first, with ties broken by kind and text. A null kind defaults to ``message``; an unknown
    kind fails the job. Null texts and roles that are never set become empty strings. Events are
    deduplicated. Text length is unlimited. Empty input produces an empty result.
    """

    template: ChatTemplate = ChatTemplate()
    trained_roles: tuple[str, ...] = ("assistant",)
    part_bytes: int = PART_BYTES

    def __post_init__(self) -> None:
        if self.part_bytes < 1:
            raise ValueError("part_bytes must be positive")

    def messages(self, events: DataFrame) -> DataFrame:
        """Return the final messages with `conv_id`, `turn`, `message_id`, `role` and `text`."""
        return self._folded_parts(events).select(*MESSAGE_KEYS, "role", "text")

    def format(self, events: DataFrame) -> DataFrame:
        """Return rows of `conv_id`, `whole`, `part`, `n_turns`, the formatted `text` and its `loss_spans`.

        A span has a `start` and an exclusive `end` in code points. A conversation yields one `whole` row
        unless its log exceeds `part_bytes`; it is then split at turn boundaries into rows ordered by `part`.
        Conversations whose messages are all deleted are omitted.
        """
        template = self.template
        turns = self._folded_parts(events).withColumns(
            {
                "header": template.header(F.col("role")),
                "body": template.escape(F.col("text")),
            }
        )
        turn_length = F.length("header") + F.length("body") + len(template.turn_end)
        with_offsets = turns.withColumn(
            "start",
            (
                exclusive_running_sum(turn_length, PART_KEYS, MESSAGE_ORDER)
                + F.length("header")
            ).cast("int"),
        )
        rendered = F.struct(
            "start", F.concat("header", "body", F.lit(template.turn_end)).alias("turn")
        )
        span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
        return with_offsets.groupBy(*PART_KEYS).agg(
            F.count("*").alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(rendered))["turn"], "").alias(
                "text"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*self.trained_roles), span))
            ).alias("loss_spans"),
        )

    def _folded_parts(self, events: DataFrame) -> DataFrame:
        kind = F.coalesce("kind", F.lit("message"))
        unknown_kind_error = F.raise_error(
            F.concat(F.lit("Unknown kind of chat event: "), kind)
        )
        event_log = events.select(
            *MESSAGE_KEYS,
            "seq",
            F.when(kind.isin(*EVENT_KINDS), kind)
            .otherwise(unknown_kind_error)
            .alias("kind"),
            F.make_valid_utf8("role").alias("role"),
            whole_text("text").alias("text"),
        )
        return _replay_events(
            partition_conversations(event_log, self.part_bytes, self._snapshots),
            [*PART_KEYS, *MESSAGE_KEYS[1:]],
        )

    def _snapshots(self, event_log: DataFrame) -> DataFrame:
        """Compact long conversations to one event per message and assign each a `part`.

        Duplicate and superseded events are dropped before a message's events are collected, so memory
        use depends on its final text rather than on the number of edits.
        """
        events = store(
            event_log.distinct().withColumn("_row", F.monotonically_increasing_id())
        )
        latest = events.groupBy(*MESSAGE_KEYS).agg(
            F.expr(f"max({EVENT_STRUCT_SQL}) FILTER (WHERE kind != 'delta') AS reset"),
            F.expr(f"{LATEST_ROLE_SQL} AS named"),
        )
        latest = store(latest.selectExpr(*MESSAGE_KEYS, "reset", "named.role"))
        seq_bounds = latest.selectExpr(
            *MESSAGE_KEYS, "role", "struct(reset.seq AS seq) AS since"
        )
        deltas = lookup_join(
            events.filter("kind = 'delta'").drop("role"),
            seq_bounds,
            MESSAGE_KEYS,
            "inner",
            "_row",
        )
        resets = latest.filter("reset IS NOT NULL").selectExpr(
            *MESSAGE_KEYS, "reset.seq", "reset.kind", "role", "reset.text"
        )
        current_events = (
            deltas.filter("struct(seq) >= since").select(*resets.columns).union(resets)
        )
        messages = with_part(
            _replay_events(current_events, list(MESSAGE_KEYS)), self.part_bytes
        )
        return messages.withColumn("kind", F.lit("message"))


def to_event_log(conversations: DataFrame) -> DataFrame:
    """Convert final messages (`conv_id`, `turn`, `role`, `text`) to a materialised log, one message per row."""
    event_exprs = (
        "monotonically_increasing_id() AS message_id",
        "0L AS seq",
        "'message' AS kind",
    )
    return store(
        conversations.selectExpr("conv_id", "turn", *event_exprs, "role", "text")
    )


def _replay_events(event_log: DataFrame, keys: list[str]) -> DataFrame:
    """Return each message's `role` and its `text`, rebuilt from the latest reset and subsequent deltas."""
    grouped = event_log.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_set({EVENT_STRUCT_SQL}), false) AS newest_first"),
        F.expr(f"{LATEST_ROLE_SQL} AS named"),
    )
    n_current_sql = "coalesce(nullif(array_position(newest_first.adds, false), 0), size(newest_first))"
    current_events = grouped.withColumn(
        "events", F.expr(f"reverse(slice(newest_first, 1, int({n_current_sql})))")
    )
    return current_events.filter("events[0].kind != 'delete'").selectExpr(
        *keys, "coalesce(named.role, '') AS role", "array_join(events.text, '') AS text"
    )
