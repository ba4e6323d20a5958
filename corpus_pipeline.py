"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUT_DIR

DATA_DIR contains ``documents.parquet`` and ``labels.parquet``. Each stage is materialised as Parquet
and read back by the next, so losing an executor recomputes at most part of one stage. Every stage
except the last preserves the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.packing import SequencePacker
from shelfcast.llm.pii import PiiDetector
from shelfcast.llm.pii_examples import generate_annotated_examples
from shelfcast.llm.queries import (
    DECISION_SCORE,
    fit_quality_classifier,
    source_curriculum,
)
from shelfcast.llm.tables import read_table
from shelfcast.llm.tokens import Encoder
from shelfcast.session import build_session
from shelfcast.workspace import create_scratch_dir, scratch_scope

# Packing only reorders documents within a phase (a quarter of the training order).
PACKING_PHASES = 4


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier. If there are no labels, keep all rows.

    Scores depend only on the full text (null is treated as empty), so duplicate rows get the same
    result. The threshold is inclusive. Other columns pass through unchanged, regardless of their
    names or nulls. Empty input gives empty output.
    """
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(docs, DECISION_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's smallest id.

    Full texts are compared. Null ids sort last, and only one of any tied or duplicate rows is kept.
    Texts that are null or have no words are not grouped and are kept once per id. Other columns pass
    through unchanged, regardless of their names or nulls. Empty input gives empty output.
    """
    return JaccardJoin(shingle_words=5, min_percent=80).drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present.

    All rows are kept, including duplicates, and texts are scanned without truncation. Null and empty
    texts are unchanged. Overlapping spans share one placeholder. Other columns pass through unchanged,
    regardless of their names or nulls. Empty input gives empty output.
    """
    redacted_df = PiiDetector.fit(generate_annotated_examples(spark)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights, and sort them into training order.

    Null is treated as a separate source. Texts that are null or have no words are dropped, and long
    texts are never truncated. Duplicate rows count as separate documents, and ordering ties are broken
    by hash. Other columns pass through unchanged, regardless of their names or nulls. Empty input
    gives empty output.
    """
    return source_curriculum(docs).mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, using their position in the input files as a unique sort key.

    A null or empty text encodes to just the end token, and a long text spans multiple sequences. Rows
    with null or duplicate ids are packed normally. Other columns are ignored, regardless of their
    names. Empty input produces no sequences.
    """
    sort_key = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    return SequencePacker(Encoder.from_file(), n_phases=PACKING_PHASES).sequences(
        docs, order=sort_key
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed sequences.

    Each stage writes to a new subdirectory of `out_dir`, which defaults to a scratch directory.
    """
    base_dir = out_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder that gets a new sub-folder for each stage"
    )
    args = parser.parse_args()
    print(f"{run(build_session(), args.data_dir, args.out_dir).count()} sequences")


if __name__ == "__main__":
    main()
