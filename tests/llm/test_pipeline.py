"""Tests for the output of each corpus pipeline stage, from raw documents to packed sequences."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm.pii_candidates import base_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    find_connected_components,
    create_documents_df,
    generate_text,
    extract_shingles,
)


@pytest.fixture(scope="module")
def stages(spark, medium_dir, tmp_path_factory):
    """Run the pipeline with edge-case and duplicate rows added; return the input and each stage's output rows."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -n or None, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS[::-1])
    ]
    table = pa.concat_tables(
        [table, table[:10], pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    pq.write_table(
        table.append_column("size", pa.repeat("clash", len(table))),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/labels.parquet"), data_dir / "labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    names = ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    return {
        name.removesuffix(".parquet"): pq.read_table(data_dir / name).to_pylist()
        for name in names
    }


def test_all_stages_except_packing_preserve_columns(stages):
    assert (
        len({tuple(rows[0]) for name, rows in stages.items() if name != "packing"}) == 1
    )


def test_quality_filter_drops_low_quality_and_retains_high_quality_documents(
    stages, medium_dir
):
    retained_ids = {row["doc_id"] for row in stages["quality"]}
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    outcomes = Counter(
        (label["quality"], label["doc_id"] in retained_ids)
        for label in labels.to_pylist()
    )
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, True] <= 0.05 * outcomes[0, False]
    )


def test_deduplication_retains_one_document_per_cluster(stages):
    rows = stages["quality"]
    retained_counts = Counter(row["doc_id"] for row in stages["near_duplicates"])
    shingles = [extract_shingles(row["text"], 5) for row in rows]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 9 * n >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    clusters = {
        frozenset(rows[i]["doc_id"] for i in group)
        for group in find_connected_components(len(rows), edges)
    }
    assert edges and retained_counts == Counter(map(min, clusters))


def test_pii_is_redacted_and_n_chars_is_updated(stages):
    original_texts = {row["doc_id"]: row["text"] for row in stages["near_duplicates"]}
    redacted_rows = [
        row
        for row in stages["personal_data"]
        if row["text"] != original_texts[row["doc_id"]]
    ]
    assert len(stages["personal_data"]) == len(original_texts) and 0 < len(
        redacted_rows
    ) < 0.15 * len(original_texts)
    assert all(row["n_chars"] == len(row["text"]) for row in redacted_rows)
    texts = [row["text"] or "" for row in stages["personal_data"]]
    numbers = [number for text in texts for number in re.findall("[0-9]{12,}", text)]
    assert not any(map(base_spans, texts + numbers))


def test_mixing_resamples_rows_and_approximately_preserves_word_count(stages):
    before, after = (
        sum(len(WORD_PATTERN.findall(r["text"] or "")) for r in stages[s])
        for s in ("personal_data", "mixing")
    )
    copy_counts = Counter(row["doc_id"] for row in stages["mixing"])
    assert after == pytest.approx(before, rel=0.1)
    assert 1 < max(copy_counts.values()) <= 3 and len(copy_counts) < len(
        stages["personal_data"]
    )


def test_packing_includes_all_rows_and_approximately_preserves_order(stages, tokenizer):
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    first_position = {}
    first_sequence_id = {}
    for position, row in enumerate(stages["mixing"]):
        expected_token_counts[row["doc_id"]] += (
            len(tokenizer.encode(row["text"]).ids) + 1
        )
        first_position.setdefault(row["doc_id"], position)
    for row in sorted(stages["packing"], key=lambda row: row["sequence_id"]):
        for doc_id, length in zip(row["doc_ids"], row["lengths"], strict=True):
            packed_token_counts[doc_id] += length
            first_sequence_id.setdefault(doc_id, row["sequence_id"])
    assert packed_token_counts == expected_token_counts
    assert (
        np.corrcoef(
            list(first_position.values()),
            [first_sequence_id[doc_id] for doc_id in first_position],
        )[0, 1]
        > 0.9
    )


# The email address is synthetic.
EDGE_CASE_ROWS = [(n or None, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
EDGE_CASE_ROWS += [(50, f"{generate_text(1, 90)} jo@example.com", None)] * 2
RETAINED_EDGE_CASE_ROWS = {
    "quality": EDGE_CASE_ROWS,
    "near_duplicates": EDGE_CASE_ROWS[:-1],
    "personal_data": [
        (n, text and text.replace("jo@example.com", "[EMAIL]"), None)
        for n, text, _ in EDGE_CASE_ROWS
    ],
    "mixing": [row for row in EDGE_CASE_ROWS if WORD_PATTERN.search(row[1] or "")],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, small_dir, tmp_path, tokenizer, name, stage
):
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, str(tmp_path))
    if name in RETAINED_EDGE_CASE_ROWS:
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            result_df,
            create_documents_df(spark, RETAINED_EDGE_CASE_ROWS[name]).collect(),
        )
    else:
        n_tokens = sum(
            len(tokenizer.encode(text or "").ids) + 1 for _, text, _ in EDGE_CASE_ROWS
        )
        assert result_df.selectExpr("sum(n_tokens)").first()[0] == n_tokens


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
