"""Test embedding deduplication and top-k search against brute-force references."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfcast.llm import crowds, topk_search
from shelfcast.llm.embedding_dedup import EmbeddingDedup
from shelfcast.llm.queries import embedding_duplicate_groups, nearest_embeddings
from shelfcast.llm.topk_search import ShardIndex, TopKSearch
from shelfcast.session import create_local_dataframe
from shelfcast.statements import load_sql_query
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    find_connected_components,
    min_non_null_id,
    add_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        )
    )


def brute_force_groups(rows):
    normalized = np.array([vector / np.linalg.norm(vector) for _, vector, _ in rows])
    labels = np.array([label for *_, label in rows])
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    group_ids = [
        min_non_null_id(rows[i][0] for i in group)
        for group in find_connected_components(len(rows), np.argwhere(adjacency))
    ]
    return [
        (row[0], int(n_links), group_id, row[0] == group_id)
        for row, n_links, group_id in zip(
            rows, adjacency.sum(1), group_ids, strict=True
        )
    ]


def generate_near_threshold_pairs(n_pairs, cosines):
    rng, vectors = np.random.default_rng(1), []
    for i in range(n_pairs):
        base, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        cosine = cosines[i % len(cosines)]
        vectors += [base, 3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)]
    return vectors


def test_dedup_job_matches_brute_force_with_dense_cluster(spark, tmp_path):
    cluster = 1 + 0.14 * np.random.default_rng(2).standard_normal((1300, 32))
    vectors = [
        *generate_near_threshold_pairs(600, (0.9801, 0.9799, 0.995)),
        *cluster,
        *cluster[:50],
    ]
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    create_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        embedding_duplicate_groups(spark, tmp_path), brute_force_groups(rows)
    )


def test_links_for_cluster_core_and_border_points_match_brute_force(
    spark, without_broadcasts
):
    rng = np.random.default_rng(4)
    centres = generate_near_threshold_pairs(3, (0.98, 0.999, 0.9))
    vectors = [
        centre / np.linalg.norm(centre) + noise_std * rng.standard_normal(32)
        for centre in centres
        for noise_std in np.linspace(0.001, 0.03, 60)
    ]
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate([*vectors, *vectors[::9]])
    ]
    dedup = EmbeddingDedup(
        cell_rows=128, chunk_rows=32, divisions_per_pass=8, block_rows=32
    )
    assert_same_rows(
        dedup.groups(create_embeddings_df(spark, rows)), brute_force_groups(rows)
    )


@pytest.fixture
def n_shuffled(monkeypatch):
    """Record how many vectors are shuffled to tiles, for both space partitionings and dense clusters."""
    counts = []
    original_chunked = EmbeddingDedup._chunked
    original_link_tiles = crowds._link_tiles

    def chunked_spy(dedup, members):
        counts.append(original_chunked(dedup, members).count())
        return original_chunked(dedup, members)

    def link_tiles_spy(tile_assignments, *args):
        counts.append(tile_assignments.count())
        return original_link_tiles(tile_assignments, *args)

    monkeypatch.setattr(EmbeddingDedup, "_chunked", chunked_spy)
    monkeypatch.setattr(crowds, "_link_tiles", link_tiles_spy)
    return counts


def test_tight_cluster_shuffle_volume_is_linear(spark, n_shuffled):
    rng = np.random.default_rng(5)
    n_clustered = 5000
    n_outliers = 20
    vectors = [
        *(1 + 0.01 * rng.standard_normal((n_clustered, 16))),
        *rng.standard_normal((n_outliers, 16)),
    ]
    df = create_embeddings_df(
        spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    )
    groups = EmbeddingDedup(
        cell_rows=len(vectors), chunk_rows=50, block_rows=50
    ).groups(df)
    expected = [
        (n, n_clustered - 1, 0, n == 0) if n < n_clustered else (n, 0, n, True)
        for n in range(len(vectors))
    ]
    assert_same_rows(groups, expected)
    assert 0 < sum(n_shuffled) < 2 * len(vectors)


def assert_link_counts(spark, dedup, vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    groups = dedup.groups(
        create_embeddings_df(
            spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
        )
    )
    assert_same_rows(
        groups.select("vec_id", "n_links"),
        enumerate(((normalized @ normalized.T >= 0.98).sum(1) - 1).tolist()),
    )
    return groups


@pytest.mark.parametrize("n_vectors", [2000, 4000])
def test_loose_cluster_is_compared_once_across_partitionings(
    spark, n_shuffled, n_vectors
):
    assert_link_counts(
        spark,
        EmbeddingDedup(),
        1 + 0.115 * np.random.default_rng(6).standard_normal((n_vectors, 32)),
    )
    assert n_vectors <= sum(n_shuffled) < 2 * n_vectors


def test_elongated_cluster_skips_most_block_comparisons(spark, n_shuffled):
    angles = np.random.default_rng(7).uniform(0, 1.2, 3000)
    dedup = EmbeddingDedup(cell_rows=3000, chunk_rows=50, block_rows=100)
    groups = assert_link_counts(
        spark, dedup, np.column_stack([np.cos(angles), np.sin(angles)])
    )
    assert groups.filter("kept").count() == 1
    # Comparing all block pairs would shuffle each vector to at least 30 tiles.
    assert sum(n_shuffled) < 30 / 2 * 3000


def test_recall_at_threshold_meets_calibrated_target(spark, without_broadcasts):
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(generate_near_threshold_pairs(1000, [0.98001]))
    ]
    groups = EmbeddingDedup(recall=0.9, cell_rows=64).groups(
        create_embeddings_df(spark, rows)
    )
    assert 0.9 <= groups.selectExpr("avg(n_links)").first()[0] < 1


def test_edge_case_vectors_stay_unlinked_and_duplicates_are_grouped(spark):
    singletons = [
        (n, vector, 1)
        for n, vector in enumerate([*INVALID_VECTORS, [], [0.0, -0.0]] * 2)
    ]
    singletons += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    duplicates = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (30, [1e-300, 2e-300], 1),
    ]
    expected = [
        *((n, 0, n, True) for n, *_ in singletons),
        *((n, 3, 30, n == 30) for n, *_ in duplicates),
    ]
    assert_same_rows(
        EmbeddingDedup().groups(create_embeddings_df(spark, singletons + duplicates)),
        expected,
    )


def test_dedup_treats_signed_zeros_as_equal(spark):
    rows = [(1, [0.0, 1.0], 1), (2, [-0.0, 1.0], 1)]
    assert_same_rows(
        EmbeddingDedup().groups(create_embeddings_df(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_empty_results(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0], 1)])
    assert collect_rows(EmbeddingDedup().groups(empty_df)) == []
    assert (
        collect_rows(TopKSearch().search(single_row_df, empty_df))
        == collect_rows(TopKSearch().search(empty_df, single_row_df))
        == []
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(0, 9),
    st.integers(1, 5),
    st.sampled_from([-3, 0]),
)
def test_max_score_matches_brute_force(seed, n_rows, n_terms, k, min_value):
    rng = np.random.default_rng(seed)
    query, *vectors = rng.integers(min_value, 4, (n_rows + 1, n_terms)) * (
        rng.random((n_rows + 1, n_terms)) < 0.5
    )
    allowed = rng.random(n_rows) < 0.9
    scores = np.array(vectors) @ query
    top_k = sorted(np.flatnonzero(allowed), key=lambda row: -scores[row])[:k]
    rows, actual_scores = ShardIndex(np.array(vectors)).top(query, allowed, k)
    assert (rows.tolist(), actual_scores.tolist()) == (top_k, scores[top_k].tolist())


def test_max_score_skips_postings_of_non_essential_terms():
    vectors = np.ones((1000, 4), np.int64)
    vectors[:, 0] = np.where(np.arange(1000) % 100, 0, 50)
    index = ShardIndex(vectors)
    index.postings[1:] = [None] * 3
    rows, scores = index.top(np.ones(4, np.int64), np.ones(1000, bool), 3)
    assert (rows.tolist(), scores.tolist()) == ([0, 100, 200], [53] * 3)


@pytest.mark.parametrize("k", [3, 100])
def test_sharded_search_returns_exact_top_k_with_ties_and_invalid_rows(spark, k):
    vectors = [
        *(np.random.default_rng(3).integers(-2, 3, (40, 3)) / 3).tolist(),
        [],
        [0.5],
        [0.1] * 5,
        [3e6],
    ]
    valid_rows = [*enumerate(vectors), (5, vectors[5])]
    invalid_rows = [(None, [1.0]), *enumerate(INVALID_VECTORS, start=100)]
    df = create_embeddings_df(
        spark, [(*row, None) for row in valid_rows + invalid_rows]
    )
    expected = []
    for query_id, query in enumerate(vectors):
        scored = [
            (
                -sum(
                    math.floor(1024 * a) * math.floor(1024 * b)
                    for a, b in zip(query, vector, strict=False)
                ),
                n,
            )
            for n, vector in valid_rows
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], start=1)
        ]
    assert_same_rows(
        TopKSearch(k, shard_rows=20, block_rows=30).search(df, df), expected
    )


def test_candidates_are_shuffled_once_for_any_number_of_query_blocks(
    spark, monkeypatch
):
    plans, original_store = [], topk_search.store
    monkeypatch.setattr(
        topk_search,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or original_store(df),
    )
    embeddings_df = create_embeddings_df(
        spark, [(n, [n / 7, 1.0], None) for n in range(40)]
    )
    assert (
        TopKSearch(2, shard_rows=10, block_rows=10)
        .search(embeddings_df, embeddings_df)
        .count()
        == 80
    )
    search_subplans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    assert len(search_subplans) == 4 and not any(
        "Exchange" in subplan for subplan in search_subplans
    )
    assert sum("RoundRobin" in plan for plan in plans) == 1


def test_large_magnitude_vectors_are_ranked_when_scores_do_not_overflow(spark):
    vectors = [
        [1.0, 0.5],
        [-0.5, 1.0],
        [3e9, 3e9],
        [3e9, -3e9],
        [2500.0],
        [0.5, 0.0, 1e30],
        [0.5, 0.0, 0.0, 1e300],
        [],
    ]
    df = create_embeddings_df(
        spark, [(n, vector, None) for n, vector in enumerate(vectors)]
    )
    expected = []
    quantized = [[math.floor(1024 * x) for x in vector] for vector in vectors]
    for query_id, query in enumerate(quantized):
        scores = [
            sum(a * b for a, b in zip(query, vector, strict=False))
            for vector in quantized
        ]
        top_k = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :4
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
    assert_same_rows(TopKSearch(4, shard_rows=4).search(df, df), expected)


def test_score_overflow_raises_with_query_and_candidate_ids(spark):
    queries = create_embeddings_df(spark, [(1, [1.0], None)])
    candidates = create_embeddings_df(spark, [(2, [1e30], None)])
    with pytest.raises(PythonException, match="query 1 and candidate 2 does not fit"):
        TopKSearch().search(queries, candidates)


def test_search_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    result = nearest_embeddings(spark, medium_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result, connection.execute(load_sql_query("nearest_embeddings")).fetchall()
    )
