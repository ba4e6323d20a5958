"""Pack tokenised documents into training sequences with minimal padding.

Documents are tokenised once and split into full-window chunks plus one shorter remainder. Only the
histogram of chunk lengths is collected to the driver. `PackingPlan` turns it into a mapping from
chunk to output position, which the executors apply.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.packing_plan import PackingPlan
from shelfcast.llm.tables import store, whole_text
from shelfcast.llm.tokens import Encoder
from shelfcast.llm.workers import (
    BATCH_BYTES,
    split_bytes,
    expand_ranges,
    lengths_to_offsets,
    prepare_workers,
    text_slices,
)
from shelfcast.operators.ranking import number_rows

PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, token_ids binary"


@dataclass(frozen=True)
class SequencePacker:
    """Packs the token ids of each `text`, followed by `end_id`, into sequences of at most `window` tokens.

    Chunks are sorted and divided into `n_phases` equal groups that are planned independently, so each
    chunk stays in its training phase. Every sequence except the last of a phase needs at most
    `max_padding` padding tokens: a chunk that would leave a larger gap is split in two instead. With
    ``max_padding=window``, documents shorter than the window are never split.

    Input rows need `doc_id` and `text`; other columns are ignored, regardless of name. A null or
    empty text produces only the end id. All rows are packed, including those with a null or duplicate
    id, and text length is unlimited. Ties keep their input order. Empty input gives an empty result.
    """

    encoder: Encoder
    window: int = 1024
    end_id: int = 0
    max_padding: int = 8
    n_phases: int = 1

    def __post_init__(self) -> None:
        if min(self.window, self.n_phases) < 1:
            raise ValueError("The window and the number of phases must be positive")

    def pieces(self, docs: DataFrame, order: Column | str = "doc_id") -> DataFrame:
        """Return one row per chunk, with `token_ids` in the encoder's binary format.

        `start`, `length` and `doc_tokens` locate the chunk in its document; `sequence_id` and `offset`
        locate it in the output. Chunks of equal length are assigned positions by `order`, so the
        sequences approximately preserve the requested document order.
        """
        chunks = store(
            self._cut(docs, order).withColumn(
                "piece_id", F.monotonically_increasing_id()
            )
        )
        positioned = chunks.join(self._positions(chunks), "piece_id")
        window = self.window
        id_bytes = self.encoder.id_bytes
        sequence_ids_expr = (
            f"sequence(position div {window}, (position + length - 1) div {window})"
        )
        parts = positioned.withColumn(
            "sequence_id", F.explode(F.expr(sequence_ids_expr))
        ).selectExpr(
            "*",
            f"greatest(sequence_id * {window} - position, 0) AS part_start",
            f"least((sequence_id + 1) * {window} - position, length) AS part_end",
        )
        return parts.selectExpr(
            "doc_id",
            "start + part_start AS start",
            "part_end - part_start AS length",
            f"substring(token_ids, int({id_bytes} * part_start + 1), int({id_bytes} * (part_end - part_start)))"
            " AS token_ids",
            "doc_tokens",
            "sequence_id",
            f"(position + part_start) % {window} AS offset",
        )

    def sequences(self, docs: DataFrame, order: Column | str = "doc_id") -> DataFrame:
        """Return one row per training sequence, with `sequence_id`, `n_tokens` and `token_ids`.

        `doc_ids`, `starts` and `lengths` describe its chunks in order, for building attention masks.
        Token ids are zero-padded to the window size, unless the token count is a power of two.
        """
        grouped = (
            self.pieces(docs, order)
            .groupBy("sequence_id")
            .agg(
                F.expr("sum(length) AS n_tokens"),
                F.expr(
                    "sort_array(collect_list(struct(offset, doc_id, start, length, token_ids))) pieces"
                ),
            )
        )
        token_ids_expr = (
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids))"
        )
        padded_length_expr = f"if(bit_count(n_tokens) = 1, n_tokens, {self.window})"
        return grouped.selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            f"rpad({token_ids_expr}, int({self.encoder.id_bytes} * {padded_length_expr}), X'00') AS token_ids",
        )

    def _cut(self, docs: DataFrame, order: Column | str) -> DataFrame:
        spark = docs.sparkSession
        window = self.window
        end_id = self.end_id
        prepare_workers(spark)
        broadcast_encoder = spark.sparkContext.broadcast(self.encoder)
        input_df = docs.select("doc_id", order, whole_text("text")).toDF(
            "doc_id", "turn", "text"
        )
        schema = StructType(
            [*input_df.drop("text").schema, *StructType.fromDDL(PIECE_SCHEMA)]
        )

        def encode_and_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sub_batch in (
                batch[span]
                for batch in batches
                for span in text_slices(batch["text"], BATCH_BYTES)
            ):
                ids, offsets = broadcast_encoder.value.encode(sub_batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_tokens = np.diff(offsets) + 1
                n_chunks = -(-doc_tokens // window)
                doc_indices = np.repeat(np.arange(len(sub_batch)), n_chunks)
                starts = window * expand_ranges(np.zeros_like(n_chunks), n_chunks)
                lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
                token_ids = split_bytes(ids, lengths_to_offsets(lengths) * ids.itemsize)
                doc_columns = sub_batch.drop_columns("text").take(doc_indices).columns
                yield pa.record_batch(
                    [*doc_columns, starts, lengths, doc_tokens[doc_indices], token_ids],
                    schema.names,
                )

        return input_df.mapInArrow(encode_and_chunk, schema)

    def _positions(self, chunks: DataFrame) -> DataFrame:
        sort_keys = ["turn", "start", "piece_id"]
        with_phase = chunks.select("length", *sort_keys).withColumn("phase", F.lit(0))
        if self.n_phases > 1:
            phase = F.expr(
                f"(place - 1) * {self.n_phases} div {max(chunks.count(), 1)}"
            )
            with_phase = number_rows(
                with_phase, list(map(F.col, sort_keys)), "place"
            ).withColumn("phase", phase)
            sort_keys = ["place", "piece_id"]
        histograms = np.zeros((self.n_phases, self.window + 1), np.int64)
        for phase, length, count in (
            with_phase.groupBy("phase", "length").count().collect()
        ):
            histograms[phase, length] = count
        plans = [
            PackingPlan.solve(histogram, self.max_padding) for histogram in histograms
        ]
        broadcast_plan = chunks.sparkSession.sparkContext.broadcast(
            PackingPlan.in_turn(plans)
        )

        @F.arrow_udf("bigint")
        def lookup_position(row_numbers: pa.Array) -> pa.Array:
            return pa.array(broadcast_plan.value.positions(row_numbers.to_numpy() - 1))

        sort_keys = ["phase", "length", *sort_keys]
        numbered = number_rows(
            with_phase.select(*sort_keys), list(map(F.col, sort_keys)), "number"
        )
        return numbered.select("piece_id", lookup_position("number").alias("position"))
