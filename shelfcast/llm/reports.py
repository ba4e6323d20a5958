"""Summary reports for conversation repair, chat formatting and vector whitening.

Each report runs an operator on a table and computes metrics and hashes from its output, so a run
can be compared with another run or with its source without transferring the texts.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.chat_format import ChatFormatter
from shelfcast.llm.conversation_repair import ConversationRepair, audit_parts
from shelfcast.llm.tables import store
from shelfcast.llm.whitening import Whitening
from shelfcast.llm.workers import dense_matrix
from shelfcast.operators.joins import null_safe_join

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def repair_report(
    conversations: DataFrame,
    expected: DataFrame | None = None,
    repair: ConversationRepair = ConversationRepair(),
) -> DataFrame:
    """Return each conversation's `audit_parts` metrics and the SHA-256 of its repaired ``role:text`` lines.

    If `expected` is given, return one row per `conv_id` in that table instead. A conversation with no
    messages gets zero metrics, an empty audit and the hash of the empty string.
    """
    lines = F.expr(
        r"array_join(transform(repaired, message -> message.role || ':' || message.text), '\n')"
    )
    parts = repair.edited_parts(conversations).withColumn("lines", lines)
    audited = audit_parts(
        parts.withColumn("digest", F.when(F.col("whole"), F.sha2("lines", 256))),
        "digest",
    )
    multipart_digests = _streamed_digests(
        parts.where("NOT whole AND size(repaired) > 0")
    )
    report = null_safe_join(audited, multipart_digests, ["conv_id"])
    if expected is not None:
        report = null_safe_join(
            expected.select("conv_id").distinct(), report, ["conv_id"]
        )
    return report.selectExpr(
        "conv_id",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        ),
        "coalesce(audit, '') AS audit",
        f"coalesce(digest, streamed, '{EMPTY_SHA256}') AS repaired_sha256",
    )


def _streamed_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's `lines`. Partial digests cannot be merged, so parts are streamed in order."""
    schema = parts.selectExpr("conv_id", "lines AS streamed").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            hasher = hashlib.sha256(next(rows)["lines"].encode())
            for row in rows:
                hasher.update(f"\n{row['lines']}".encode())
            yield pa.record_batch([[conv_id], [hasher.hexdigest()]], arrow_schema)

    ordered = (
        parts.select("conv_id", "part", "lines")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(hash_conversations, schema)


def formatting_report(
    events: DataFrame, formatter: ChatFormatter = ChatFormatter()
) -> DataFrame:
    """Summarise each conversation as parsed back from only its formatted text and loss mask.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_sha256`
    hashes all text selected by the loss mask. Spark can only hash single values, so this report,
    unlike the formatter, requires all parts of a long conversation to fit in one value.
    """
    template, text = formatter.template, F.col("text")
    turns = F.transform(
        template.parse(text),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    parsed = formatter.format(events).withColumns(
        {
            "turns": turns,
            "loss": template.masked_text(text, F.col("loss_spans")),
            "n_chars": F.length(text),
        }
    )
    reassembled = (
        parsed.where("NOT whole")
        .groupBy("conv_id")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(part, turns))).turns) AS turns"
            ),
            F.expr(
                "array_join(sort_array(collect_list(struct(part, loss))).loss, '') AS loss"
            ),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    return (
        parsed.where("whole")
        .select(*reassembled.columns)
        .union(reassembled)
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(array_join(turns, ''), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "n_chars AS formatted_chars",
        )
    )


def whitening_report(embeddings: DataFrame, n_components: int = 32) -> DataFrame:
    """Whiten integer vectors and return one row per `vec_id` and 1-based `component`.

    `deviation` is the exact squared distance from the mean times ``n**2``, where `n` is the number of
    vectors. It is null on int64 overflow. See `Whitening` for the other columns.
    """
    vectors = store(embeddings.select("vec_id", "embedding"))
    whitening = Whitening.fit(vectors, n_components)
    n = whitening.moments.n
    mean = whitening.moments.mean
    sums = np.array(
        [total % 2**64 for total in whitening.moments.sums], np.uint64
    ).view(np.int64)

    @F.arrow_udf("bigint")
    def compute_deviation(int_vectors: pa.Array) -> pa.Array:
        """Use wrapping int64 arithmetic, which is exact if the result fits, and return null on overflow."""
        matrix = dense_matrix(int_vectors, np.int64, len(mean))
        wrapped = ((n * matrix - sums) ** 2).sum(1)
        estimate = float(n) ** 2 * ((matrix - mean) ** 2).sum(1)
        return pa.array(wrapped, mask=(wrapped < 0) | (estimate > 1.5 * 2**63))

    whitened = whitening.apply(vectors).withColumn(
        "deviation", compute_deviation("embedding")
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.expr(f"{n}L AS n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )
