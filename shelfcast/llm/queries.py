"""Jobs that run each corpus operator with its production settings on a full table.

The data directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet. These
jobs return summary reports; call the operators directly to get the texts, ids and files.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.embedding_dedup import EmbeddingDedup
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.mixing import Curriculum, assign_schedules_round_robin
from shelfcast.llm.packing import SequencePacker
from shelfcast.llm.pii import PiiDetector
from shelfcast.llm.pii_candidates import BASE_KINDS
from shelfcast.llm.pii_examples import generate_annotated_examples
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.tables import read_table
from shelfcast.llm.tokens import Encoder, count_tokens
from shelfcast.llm.topk_search import TopKSearch
from shelfcast.llm.toxicity import ToxicityScorer
from shelfcast.llm.warc import WarcArchive
from shelfcast.llm.workers import concat_bytes
from shelfcast.workspace import create_scratch_dir

# Decision threshold: a score at or above this value predicts label 1.
DECISION_SCORE = 0.3

# Predicates for the held-out documents, whose labels are excluded from training and used for evaluation.
QUALITY_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 0"
TOXICITY_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"

# Source weights at the start and end of training, with means of 1, 2 and 3. The mix starts out
# nearly uniform and gradually shifts towards the higher-weighted sources.
SOURCE_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

TOKEN_LIMIT = 512
QUERY_ID_STEP = 100


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return JaccardJoin(shingle_words=3, min_percent=90).groups(
        read_table(spark, data_dir, "documents")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk with a checksum of its token ids."""
    encoder = Encoder.from_file(tokenizer_file)
    chunks = SequencePacker(encoder).pieces(read_table(spark, data_dir, "documents"))
    id_bytes = encoder.id_bytes

    @F.arrow_udf("bigint")
    def checksum_uint32_ids(token_ids: pa.Array) -> pa.Array:
        content, offsets = concat_bytes(token_ids)
        ids = np.frombuffer(content, f"<u{id_bytes}")
        spans = pairwise((offsets // id_bytes).tolist())
        return pa.array(
            [zlib.crc32(ids[start:end].astype("<u4")) for start, end in spans],
            pa.int64(),
        )

    checksum = checksum_uint32_ids("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document; return counts and a hash of the base spans, and a list of all spans."""
    detected = PiiDetector.fit(generate_annotated_examples(spark)).find(
        read_table(spark, data_dir, "documents")
    )
    spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detected.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii.base, span -> span.kind = '{kind}'))) n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql.format('pii.base')}, 256) AS base_sha256",
        f"{spans_sql.format('pii.all')} AS spans",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group the embeddings with a cosine similarity of 0.98 or more."""
    return EmbeddingDedup(min_cosine=0.98).groups(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 25% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return _to_predictions(
        ToxicityScorer.fit(docs, train_labels).score(docs), F.expr(TOXICITY_HELD_OUT)
    )


def source_curriculum(docs: DataFrame) -> Curriculum:
    """Build the production mix: full-corpus word budget, round-robin source weights 1, 2, 3, at most 3 epochs."""
    return Curriculum(
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        budget_share=1.0,
        max_repeats=3,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix uses from each document, and at what point in training."""
    docs = read_table(spark, data_dir, "documents")
    return source_curriculum(docs).usage(docs)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the top 10 neighbours by inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return TopKSearch(k=10).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0), embeddings
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on `docs` using the labels in `data_dir`, with 20% held out."""
    return QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        fit_quality_classifier(spark, docs, data_dir).score(docs),
        F.expr(QUALITY_HELD_OUT),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag documents longer than 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Encoder.from_file(tokenizer_file)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `out_dir` or a scratch directory, then read back the record metadata."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), out_dir or create_scratch_dir(spark)
    )
    records = archive.read_records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _to_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
