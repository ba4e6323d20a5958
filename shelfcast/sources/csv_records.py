"""Find record boundaries in CSV files with multiline quoted fields, using multiple tasks per file.

A task that starts mid-file cannot tell whether it is inside quotes. However, each line either preserves
or toggles the quote state, depending on its quote parity, so each block (file split) can be summarised
independently, and a prefix sum over a file's blocks gives each block's initial state. Each task then
assembles lines into records as it reads them. Only fragments that continue a record from an earlier
block move between tasks.

As in Spark's reader, a quote opens a field only at the start of the field. So a line such as ``7,12" PIZZA``
ends outside quotes regardless of its initial state. It resets the state, and parity is counted from there.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_limit
from shelfcast.shipping import ship_package
from shelfcast.workspace import materialize

QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
UNCLOSED_QUOTE_MESSAGE = "ends inside a quoted field"
EMPTY_LINES = (b"\n", b"\r\n", b"\r")
FRAGMENT_SCHEMA = "block_no bigint, piece_no bigint, piece binary, unfinished boolean"


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    sep_pattern = re.escape(separator)
    unquoted_pattern = (
        f"[^{sep_pattern}]*+" if len(separator) == 1 else f"(?s:(?!{sep_pattern}).)*+"
    )
    pattern = rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!")){unquoted_pattern}{sep_pattern})*+"{QUOTED_TEXT_PATTERN}\z'
    return line.contains('"') & line.rlike(pattern)


def summarise_blocks(
    lines: DataFrame, separator: str, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute whether each block as a whole `opens` and `closes` quotes, from LF-delimited lines in scan order.

    `extra_aggregates` run in the same scan. They may use each line's `line_text`, `opens` and increasing id `place`.
    """
    text = F.col("line_text")
    split_lines = F.when(text.contains("\r"), F.split(text, "\r")).otherwise(
        F.array(text)
    )
    # `step` only increments on lines that can change the quote state, so the difference of two ids counts such lines.
    flagged_lines = _with_quote_flags(lines, split_lines, separator).withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "step": F.when(F.expr("opens OR closes"), F.monotonically_increasing_id()),
        }
    )
    reset_step = F.expr("if(opens != closes, step, NULL)")
    in_quotes_at_reset = F.max_by("opens", reset_step)
    toggled_since_reset = (
        F.coalesce(F.max("step") - F.max(reset_step), F.count("step")) % 2 == 1
    )
    return flagged_lines.groupBy("file_name", "block").agg(
        (F.coalesce(in_quotes_at_reset, F.lit(False)) != toggled_since_reset).alias(
            "opens"
        ),
        (F.coalesce(in_quotes_at_reset, F.lit(True)) == toggled_since_reset).alias(
            "closes"
        ),
        F.bool_or("closes").alias("ends_a_record"),
        *extra_aggregates,
    )


def assemble_records(
    lines: DataFrame,
    separator: str,
    strict: bool = True,
    block_summaries: DataFrame | None = None,
) -> DataFrame:
    """Assemble each file's records from LF-delimited `line_text` in scan order.

    `lines` is scanned more than once and must have the same blocks each time, even if files are
    filtered out. Pass its `summarise_blocks` result as `block_summaries` to save one scan.

    The result has `file_name`, `block`, `record` and `is_header`. Each block's records are produced in
    order by a single task. Empty lines between records are dropped. If `strict`, an unclosed quote fails
    the job with an error naming the file. Otherwise that file yields one null record, and its lines are
    never buffered.
    """
    ship_package(lines.sparkSession)
    text = F.col("line_text")
    terminated_line = F.concat(text, F.lit("\n"))
    split_lines = F.when(
        text.contains("\r"), F.split(terminated_line, "(?<=\r)(?!\n)")
    ).otherwise(F.array(terminated_line))
    flagged_lines = _with_quote_flags(lines, split_lines, separator)
    blocks = _block_quote_states(
        (
            summarise_blocks(lines, separator)
            if block_summaries is None
            else block_summaries
        ),
        strict,
    )
    record_starts = _record_fragments(flagged_lines, blocks).filter(
        "piece_no > 0 OR NOT starts_inside"
    )
    records = _append_continuations(
        record_starts, flagged_lines, blocks.filter("starts_inside")
    ).select(
        "file_name",
        "block",
        F.rtrim("piece", F.lit("\r\n")).alias("record"),
        F.expr("block = 0 AND piece_no = 0 AS is_header"),
    )
    if strict:
        return records
    return records.union(
        blocks.filter("unclosed AND is_last").selectExpr(
            "file_name", "0L", "NULL", "false"
        )
    )


def _with_quote_flags(
    lines: DataFrame, split_lines: Column, separator: str
) -> DataFrame:
    """Explode `split_lines` and flag whether each line `opens` quotes from outside and `closes` them from inside."""
    text = F.col("line_text")
    return lines.select(
        "file_name", "block", F.explode(split_lines).alias("line_text")
    ).withColumns(
        {
            "opens": ends_in_quotes(text, separator),
            "closes": text.contains('"')
            & ~ends_in_quotes(F.concat(F.lit('"'), text), separator),
        }
    )


def _append_continuations(
    fragments: DataFrame, lines: DataFrame, continuation_blocks: DataFrame
) -> DataFrame:
    """Complete each unfinished fragment by appending the first fragments of the `continuation_blocks` after it.

    Only the files containing those blocks are rescanned.
    """
    file_names = sorted(
        {block.file_name for block in continuation_blocks.select("file_name").collect()}
    )
    if not file_names:
        return fragments
    continuation_text = F.expr(
        "array_join(sort_array(collect_list(struct(block, piece))).piece, '') AS rest"
    )
    first_fragments = _record_fragments(
        lines.filter(F.col("file_name").isin(file_names)), continuation_blocks
    ).filter("piece_no = 0")
    continuations = materialize(
        first_fragments.groupBy("home")
        .agg(continuation_text)
        .withColumnRenamed("home", "block_no")
    )
    if continuations.selectExpr("coalesce(sum(octet_length(rest)), 0)").first()[
        0
    ] <= broadcast_limit(lines.sparkSession):
        joined_df = fragments.join(F.broadcast(continuations), "block_no", "left")
    else:
        joined_df = fragments.join(
            continuations.withColumn("unfinished", F.lit(True)),
            ["block_no", "unfinished"],
            "left",
        )
        joined_df = joined_df.repartition("block_no").sortWithinPartitions(
            "block_no", "piece_no"
        )
    return joined_df.withColumn("piece", F.expr("if(unfinished, piece || rest, piece)"))


def _record_fragments(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the record fragments in each of these blocks, in order, with the block's columns.

    `blocks` is no larger than Spark's own list of file splits, so it is always safe to broadcast.
    """
    blocks = F.broadcast(blocks.filter("NOT unclosed"))
    block_lines = lines.join(blocks, ["file_name", "block"]).selectExpr(
        "block_no", "starts_inside", "opens", "closes", "binary(line_text) AS line"
    )
    fragments = block_lines.mapInArrow(_lines_to_fragments, FRAGMENT_SCHEMA)
    return fragments.join(blocks, "block_no").withColumn(
        "piece", F.col("piece").cast("string")
    )


def _lines_to_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert lines to `FRAGMENT_SCHEMA` batches. Only an incomplete record's lines are buffered between batches."""

    def concat_lines(lines: list[pa.Array], end_offsets: Iterable[int]) -> pa.Array:
        grouped_lines = pa.ListArray.from_arrays(
            np.r_[0, end_offsets].astype(np.int32), pa.concat_arrays(lines)
        )
        return pc.binary_join(grouped_lines, pa.scalar(b"", lines[0].type))

    def build_batch(
        block_no: int, start_index: int, fragments: pa.Array, unfinished: bool
    ) -> pa.RecordBatch:
        n = len(fragments)
        columns = [
            np.full(n, block_no),
            np.arange(start_index, start_index + n),
            fragments,
            np.full(n, unfinished),
        ]
        return pa.record_batch(columns, ["block_no", "piece_no", "piece", "unfinished"])

    for (block_no, in_quotes), block_batches in groupby(
        _split_batches_by_block(batches),
        lambda batch: (batch[0][0].as_py(), batch[1][0].as_py()),
    ):
        buffer, n_fragments = [], 0
        for batch in block_batches:
            lines, ends_inside = batch["line"], _ends_inside_quotes(batch, in_quotes)
            if len(end_offsets := np.flatnonzero(~ends_inside) + 1):
                fragments = concat_lines(
                    [*buffer, lines], end_offsets + sum(map(len, buffer))
                )
                fragments = fragments.filter(
                    pc.invert(
                        pc.is_in(fragments, pa.array(EMPTY_LINES, fragments.type))
                    )
                )
                yield build_batch(block_no, n_fragments, fragments, False)
                buffer, n_fragments, lines = (
                    [],
                    n_fragments + len(fragments),
                    lines[end_offsets[-1] :],
                )
            buffer.append(lines)
            in_quotes = ends_inside[-1]
        if in_quotes:
            yield build_batch(
                block_no,
                n_fragments,
                concat_lines(buffer, [sum(map(len, buffer))]),
                True,
            )


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches at block boundaries."""
    for batch in batches:
        start_offsets = np.flatnonzero(
            np.diff(batch["block_no"].to_numpy(), prepend=-1)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*start_offsets, len(batch)])
        )


def _ends_inside_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each of these consecutive lines ends inside quotes."""
    opens, closes = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "closes")
    )
    toggle_parity = np.logical_xor.accumulate(opens & closes)
    last_reset_index = np.maximum.accumulate(
        np.where(opens != closes, np.arange(len(lines)), -1)
    )
    return toggle_parity ^ np.where(
        last_reset_index < 0, starts_inside, (opens ^ toggle_parity)[last_reset_index]
    )


def _block_quote_states(block_summaries: DataFrame, strict: bool) -> DataFrame:
    """Compute each block's `block_no`, whether it `starts_inside` quotes, and the `home` block where that record began.

    Unless `strict`, all blocks of a file that ends inside quotes are flagged `unclosed`, and the final one `is_last`.
    """
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block")
    numbered_blocks = _with_starts_inside(block_summaries, ordered_window).withColumn(
        "block_no", F.monotonically_increasing_id()
    )
    record_start_block = F.expr(
        "if(starts_inside AND NOT ends_a_record, NULL, block_no)"
    )
    block_states = numbered_blocks.withColumns(
        {
            "home": F.last(record_start_block, ignorenulls=True).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": F.lead("block").over(ordered_window).isNull(),
        }
    )
    on_unclosed = (
        f"raise_error(file_name || ' {UNCLOSED_QUOTE_MESSAGE}')" if strict else "true"
    )
    is_unclosed = F.expr(
        f"if(is_last AND if(starts_inside, NOT closes, opens), {on_unclosed}, false)"
    )
    flagged_blocks = block_states.withColumn(
        "unclosed", F.bool_or(is_unclosed).over(file_window)
    )
    return materialize(
        flagged_blocks.select(
            "file_name",
            "block",
            "block_no",
            "starts_inside",
            "home",
            "is_last",
            "unclosed",
        )
    )


def _with_starts_inside(
    block_summaries: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Flag whether each block starts inside quotes, based on the state transitions of the preceding blocks.

    `opens` means that a block starting outside quotes ends inside them, and `closes` means the reverse.
    """
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_counts = block_summaries.withColumn(
        "n_flips", F.count_if(F.expr("opens AND closes")).over(preceding_window)
    )
    reset_offset = F.last(
        F.expr("if(opens != closes, int(opens) + n_flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    return toggle_counts.withColumn(
        "starts_inside",
        (F.coalesce(reset_offset, F.lit(0)) + F.col("n_flips")) % 2 == 1,
    )
