"""Split conversations into bounded-size parts so that no task has to collect an oversized conversation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, exclusive_running_sum
from shelfcast.operators.joins import lookup_join

PART_BYTES = 1 << 20

# Estimated row size excluding the text. This limits a part's row count as well as its size in bytes.
ROW_OVERHEAD_BYTES = 256

# Key columns that identify a part. `whole` is true when the conversation is not split.
PART_KEYS = ("conv_id", "whole", "part")

# Break ties within a turn by content so that the order does not depend on the physical layout.
MESSAGE_ORDER = ("turn", "role", "text")


def partition_conversations(
    df: DataFrame, part_bytes: int, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the `PART_KEYS` columns to rows with `conv_id` and `text`, and repartition by conversation and part.

    A conversation of at most `part_bytes` is a single part. Rows of longer ones are passed to `split_fn`,
    which must assign their `part`; any other column it adds is null for short conversations.
    """
    sizes = df.groupBy("conv_id").agg(F.sum(_estimated_row_bytes()).alias("weight"))
    long_ids = store(sizes.filter(F.col("weight") > part_bytes).select("conv_id"))
    # `part` is 0 for short conversations. A literal would be constant-folded out of later keys, adding a shuffle.
    partitioned = df.withColumns(
        {"whole": F.lit(True), "part": F.expr(f"octet_length(text) div {part_bytes}")}
    )
    if not long_ids.isEmpty():
        salted = partitioned.withColumn("_lot", F.xxhash64(*df.columns))
        short_rows, long_rows = (
            lookup_join(salted, long_ids, ["conv_id"], how, "_lot")
            for how in ("left_anti", "left_semi")
        )
        split_rows = split_fn(long_rows.select(*df.columns)).withColumn(
            "whole", F.lit(False)
        )
        partitioned = short_rows.drop("_lot").unionByName(
            split_rows, allowMissingColumns=True
        )
    return partitioned.repartition("conv_id", "part")


def with_part(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part`: each message's estimated byte offset in its conversation, integer-divided by `part_bytes`.

    Range partitioning spreads even a single conversation, or duplicates of one row, across tasks. Running
    sums are computed within each partition, and only the partition totals are combined per conversation.
    """
    with_row_ids = store(messages.withColumn("_row", F.monotonically_increasing_id()))
    sort_keys = [*MESSAGE_ORDER, "_row"]
    partitioned = store(
        with_row_ids.repartitionByRange("conv_id", *sort_keys).withColumn(
            "_run", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy("conv_id", "_run").agg(
        F.sum(_estimated_row_bytes()).alias("weight")
    )
    offsets = totals.select(
        "conv_id",
        "_run",
        exclusive_running_sum(F.col("weight"), ["conv_id"], ["_run"]).alias("_start"),
    )
    running_sums = partitioned.withColumn(
        "_before",
        exclusive_running_sum(_estimated_row_bytes(), ["conv_id", "_run"], sort_keys),
    )
    with_offsets = lookup_join(running_sums, offsets, ["conv_id", "_run"])
    return with_offsets.select(
        *messages.columns, F.expr(f"(_start + _before) div {part_bytes} AS part")
    )


def _estimated_row_bytes() -> Column:
    return F.octet_length("text") + ROW_OVERHEAD_BYTES
