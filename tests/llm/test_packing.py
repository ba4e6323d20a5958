"""Test that sequence packing preserves every token ID and fills sequences with little padding."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.packing import SequencePacker
from shelfcast.llm.packing_plan import (
    PackingPlan,
    exact_fit_combinations,
    round_repeats,
    solve_repeats,
)
from shelfcast.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def compute_packing_positions(histogram, max_padding):
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    return lengths, PackingPlan.solve(np.array(histogram), max_padding).positions(
        np.arange(len(lengths))
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 50]), min_size=1, max_size=16),
    st.sampled_from([0, 2, 16]),
)
def test_plan_fills_windows_from_start_without_overlap(counts, max_padding):
    window, (lengths, positions) = len(counts), compute_packing_positions(
        [0, *counts], max_padding
    )
    occupancy = np.zeros(
        (-(-(positions + lengths).max(initial=0) // window), window), int
    )
    for length, position in zip(lengths, positions, strict=True):
        occupancy.flat[position : position + length] += 1
    assert occupancy.max(initial=0) <= 1 and (np.diff(occupancy) <= 0).all()
    assert (window - occupancy.sum(1)[:-1] <= max_padding).all()
    if max_padding >= window:
        assert (positions % window + lengths <= window).all()


def test_least_squares_packs_nearly_all_pieces_when_exact_fit_exists():
    combinations = exact_fit_combinations(64)
    repeats = np.random.default_rng(1).integers(0, 100, len(combinations))
    histogram = np.bincount(np.repeat(combinations, repeats, axis=0).ravel())
    histogram[0] = 0
    remaining = histogram.tolist()
    runs = round_repeats(
        combinations, solve_repeats(combinations, histogram), remaining
    )
    assert {sum(lengths) for lengths, _ in runs} == {64}
    assert min(remaining) >= 0 and sum(remaining) < 0.005 * histogram.sum()


@pytest.mark.parametrize("seed", range(8))
def test_solver_residual_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    combinations = exact_fit_combinations(8)
    histogram = np.append(
        0, rng.integers(0, 10 ** (1 + seed), 8) * (rng.random(8) < 0.7)
    )
    packing_matrix = np.array(
        [np.bincount(lengths, minlength=9)[1:] for lengths in combinations]
    ).T
    subsets = (
        packing_matrix * mask for mask in product((0, 1), repeat=len(combinations))
    )
    solutions = (
        np.linalg.lstsq(subset, histogram[1:])[0].clip(0) for subset in subsets
    )
    min_residual = min(
        np.linalg.norm(packing_matrix @ solution - histogram[1:])
        for solution in solutions
    )
    repeats = solve_repeats(combinations, histogram)
    assert (
        repeats.min() >= 0
        and np.linalg.norm(packing_matrix @ repeats - histogram[1:])
        <= min_residual + 0.003 * histogram.max()
    )


def test_phases_approximately_preserve_order_of_small_corpus(spark, encoder):
    sizes = np.random.default_rng(2).integers(1, 35, 200).tolist()
    docs = create_documents_df(
        spark, [(n, generate_text(n, size)) for n, size in enumerate(sizes)]
    )
    rows = sorted(
        SequencePacker(encoder, window=128, n_phases=4)
        .sequences(docs, order=-docs["doc_id"])
        .collect()
    )
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert (
        sum(row.n_tokens < 120 for row in rows) <= 4
        and max(row.n_tokens for row in rows) == 128
    )
    assert (
        np.corrcoef(
            np.array([(-n, row.sequence_id) for row in rows for n in row.doc_ids]).T
        )[0, 1]
        > 0.9
    )


def test_early_pieces_of_each_length_are_assigned_to_early_sequences():
    lengths, positions = compute_packing_positions([0, *[3000] * 32], 0)
    assert np.corrcoef(np.arange(len(lengths)) % 3000, positions)[0, 1] > 0.99


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert len(PackingPlan.solve(np.array([0, *[10**10] * 128]), 2).strides) < 100_000


def test_packing_job_preserves_all_tokens_with_little_padding(
    spark, small_dir, tokenizer
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    pieces = packed_pieces(spark, small_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and sorted(sequence_lengths.values())[1] >= 1016
    )


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *[generate_text(1, 30)] * 20]],
    ids=["empty", "odd"],
)
def test_sequences_round_trip_all_rows_including_duplicates(
    spark, encoder, tokenizer, texts
):
    rows = [(texts.index(text) or None, text) for text in texts]
    expected = [
        (str(doc_id), *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*tokenizer.encode(text or "").ids, 0])
    ]
    actual = []
    for row in (
        SequencePacker(encoder, window=128)
        .sequences(create_documents_df(spark, rows))
        .collect()
    ):
        token_ids = np.frombuffer(row.token_ids, "<u2").tolist()
        assert len(token_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 128
        )
        for doc_id, start, length in zip(
            row.doc_ids, row.starts, row.lengths, strict=True
        ):
            actual += [
                (str(doc_id), start + offset, token_ids.pop(0))
                for offset in range(length)
            ]
        assert not any(token_ids)
    assert sorted(actual) == sorted(expected)
