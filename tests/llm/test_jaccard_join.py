"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.queries import near_duplicate_groups
from shelfcast.llm.words import shingle_sets
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    generate_text,
    extract_shingles,
    min_non_null_id,
)


def apply_random_edits(text, n_edits, rng):
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_edge_case_rows():
    """Generate edge cases, pairs at and just below 90% similarity, a chain, a loose cluster and shared boilerplate."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 200, rng),
        "X ",
        "É b",
        "é b",
        "a b",
        "A\nB",
        "b a",
    ]
    texts += [" ".join(words[300:n]) for n in (311, 312)] + [
        " ".join(words[350:n]) for n in (360, 361)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, rng.randint(0, 25))}"
        for n in range(80)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        *rows[:5],
        (7, generate_text(4, 50)),
        (900, generate_text(4, 50)),
        (None, generate_text(2, 120)),
        (None, generate_text(5, 9)),
    ]


def brute_force_similar_pairs(sets, threshold_pct):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]


def expected_groups(rows, shingle_size, threshold_pct):
    sets = [extract_shingles(text, shingle_size) for _, text in rows]
    groups = find_connected_components(
        len(rows), (link[:2] for link in brute_force_similar_pairs(sets, threshold_pct))
    )
    return [
        (row[0], len(sets[i]), min_non_null_id(rows[j][0] for j in groups[i]))
        for i, row in enumerate(rows)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\x0b\x1c\xa0", max_size=12), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, n):
    hashed = [set(s) for s in shingle_sets(pa.array(texts), n)]
    unhashed = [extract_shingles(text, n) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_groups_match_brute_force(spark):
    rows = generate_edge_case_rows()
    groups = JaccardJoin(3, 90).groups(create_documents_df(spark, rows).repartition(3))
    assert_same_rows(groups.drop("representative_id"), expected_groups(rows, 3, 90))


def test_links_report_exact_overlap_and_similarity(spark, without_broadcasts):
    texts = sorted({text for _, text in generate_edge_case_rows() if text})
    sets = [extract_shingles(text, 2) for text in texts]
    expected = [
        (a, b, n, n / len(sets[a] | sets[b]))
        for a, b, n in brute_force_similar_pairs(sets, 85)
    ]
    assert_same_rows(
        JaccardJoin(2, 85, n_fragments=5).links(
            create_documents_df(spark, enumerate(texts))
        ),
        expected,
    )


def test_dedup_keeps_one_row_per_cluster_with_linear_comparison_count(spark):
    rng = random.Random(2)
    pair_counts = []
    original_linked = JaccardJoin._linked
    cluster = [
        (n, apply_random_edits(generate_text(1, 150), 1, rng), "web")
        for n in range(10, 610)
    ]
    docs = create_documents_df(
        spark,
        [
            *cluster,
            cluster[0],
            (None, cluster[0][1]),
            (1, None),
            (2, ""),
            (None, "alone"),
        ],
    )

    def linked_spy(join, pairs, segments):
        pair_counts.append(pairs.distinct().count())
        return original_linked(join, pairs, segments)

    with patch.object(JaccardJoin, "_linked", linked_spy):
        deduplicated_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [cluster[0], (1, None, None), (2, "", None), (None, "alone", None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), expected)
    assert sum(pair_counts) < 10 * len(cluster)


def generate_templated_pages(n_pages, n_values=8):
    """Return pages built from a 192-word template with 12 placeholders, and their placeholder values."""
    rng = np.random.default_rng(n_pages)
    values = rng.integers(n_values, size=(n_pages, 12))
    values[:100] = np.where(rng.random((100, 12)) < 0.33, values[:100], values[100:200])
    pages = [
        " ".join(f"v{row[i // 16]}" if i % 16 == 8 else f"w{i}" for i in range(192))
        for row in values
    ]
    return list(enumerate(pages)), values


def test_comparison_count_scales_near_linearly_for_templated_pages(spark):
    pair_counts = {}
    original_linked = JaccardJoin._linked
    for n_pages in (1000, 2000):
        rows, values = generate_templated_pages(n_pages)

        def linked_spy(join, pairs, segments, n_pages=n_pages):
            pair_counts[n_pages] = (
                pair_counts.get(n_pages, 0) + pairs.distinct().count()
            )
            return original_linked(join, pairs, segments)

        with patch.object(JaccardJoin, "_linked", linked_spy):
            groups = JaccardJoin(3, 90).groups(create_documents_df(spark, rows))
        # Each placeholder appears in three of the 190 shingles, so pages match if at most three values differ.
        expected = find_connected_components(
            n_pages, np.argwhere((values[:, None] != values).sum(2) <= 3)
        )
        assert_same_rows(
            groups.select("doc_id", "component_id"), enumerate(map(min, expected))
        )
    assert (
        pair_counts[2000] < 2.6 * pair_counts[1000] and pair_counts[2000] < 50 * 2000
    ), pair_counts


def test_longer_signatures_have_no_false_negatives_across_set_sizes(spark):
    rng = random.Random(4)
    texts = sorted(
        {
            " ".join(sorted(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 7))))
            for _ in range(1500)
        }
    )
    expected = [
        link[:3]
        for link in brute_force_similar_pairs(
            [extract_shingles(text, 1) for text in texts], 60
        )
    ]
    assert_same_rows(
        JaccardJoin(1, 60)
        .links(create_documents_df(spark, enumerate(texts)))
        .drop("jaccard"),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).count() == 0


def test_near_duplicate_job_matches_brute_force(spark, small_dir):
    columns = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = expected_groups(
        list(zip(columns["doc_id"], columns["text"], strict=True)), 3, 90
    )
    assert_same_rows(
        near_duplicate_groups(spark, small_dir).drop("representative_id"), expected
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 900)),
        (100, 500),
        (-1, -1),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 900)),
    ]
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )
