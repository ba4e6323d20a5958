"""Test source mixing: word targets, document repetition and training order."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.mixing import Curriculum
from shelfcast.llm.queries import SOURCE_SCHEDULES, source_curriculum, source_mix
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, create_documents_df


def schedules(spark, **weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weights array<double>"
    )


def test_mix_job_redistributes_excess_budget_and_is_deterministic(spark, tmp_path):
    # In code point order, B, a, é and null get weights 1, 2, 3 and 1. Of the 7000-word budget, é is capped at 300.
    # That raises a to 3350, above its cap of 2100, so the remaining 4600 are split evenly between B and null.
    n_docs = {"B": 520, "a": 70, "é": 10, None: 100}
    rows = [
        (n, "w " * (5, 15)[n % 2], source)
        for source, count in n_docs.items()
        for n in range(count)
    ]
    docs = create_documents_df(spark, [*rows, (None, None, "B"), (1, " ", "a")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    usage = source_mix(spark, tmp_path).collect()
    sampled_words = defaultdict(int)
    for row in usage:
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_words[row.source_size, round(row.target, 6)] += row.taken
    assert len(usage) == len(rows) + 2
    assert sampled_words.keys() == {(5200, 2300), (700, 2100), (100, 300), (1000, 2300)}
    assert all(
        abs(n_words - target) <= 7.5 for (_, target), n_words in sampled_words.items()
    )
    assert_same_rows(
        source_curriculum(docs).usage(docs.repartition(3)).collect(), usage
    )


def reference_source_targets(sizes, weights):
    """Compute word targets by iteratively capping sources at three epochs and redistributing the remaining budget."""
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - 3 * sum(map(sizes.get, capped))) / sum(
            map(weights.get, uncapped)
        )
        if not (
            over_cap := {
                source
                for source in uncapped
                if scale * weights[source] > 3 * sizes[source]
            }
        ):
            return {
                source: (
                    3.0 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def reference_start_offsets(queue, target):
    """Cycle through the (doc_id, size) queue and return the ID and starting word offset of each sampled copy."""
    n_epochs = int(target // sum(size for _, size in queue))
    offset, starts, first_overshoot = 0, [], None
    for doc_id, size in queue * (n_epochs + 1):
        if offset + size <= target:
            starts.append((doc_id, offset))
            offset += size
        elif not first_overshoot:
            first_overshoot = (offset + size - target, [*starts, (doc_id, offset)])
    return first_overshoot[1] if first_overshoot[0] < target - offset else starts


def reference_schedule_time(quantile, start_weight, end_weight):
    low, high = 0.0, 1.0
    for _ in range(50):
        time = (low + high) / 2
        too_early = 2 * start_weight * time + (
            end_weight - start_weight
        ) * time**2 < quantile * (start_weight + end_weight)
        low, high = (time, high) if too_early else (low, time)
    return low


def test_curriculum_usage_matches_reference_implementation(spark):
    rng = random.Random(1)
    sizes = [
        rng.choice([1, 2, 2, 7, rng.randint(1, 60), rng.randint(1, 3000)])
        for _ in range(500)
    ]
    sources = rng.choices("abcdefg", [40, 1, 20, 10, 25, 3, 1], k=len(sizes))
    docs = create_documents_df(
        spark, [(n, "w " * size, sources[n]) for n, size in enumerate(sizes)]
    )
    hashes = dict(collect_rows(docs.selectExpr("doc_id", "xxhash64(0, doc_id, text)")))
    ids_by_source = {
        source: [n for n in hashes if sources[n] == source]
        for source in sorted(set(sources))
    }
    source_schedules = {
        source: SOURCE_SCHEDULES[i % 3] for i, source in enumerate(ids_by_source)
    }
    source_sizes = {
        source: sum(sizes[n] for n in ids) for source, ids in ids_by_source.items()
    }
    weights = {
        source: sum(endpoints) / 2 for source, endpoints in source_schedules.items()
    }
    targets = reference_source_targets(source_sizes, weights)
    positions = defaultdict(list)
    for source, ids in ids_by_source.items():
        queue = sorted(
            (hashes[n] % math.ceil(math.sqrt(len(ids))), hashes[n], n) for n in ids
        )
        for n, start in reference_start_offsets(
            [(n, sizes[n]) for *_, n in queue], targets[source]
        ):
            positions[n].append(
                reference_schedule_time(
                    (start + sizes[n] / 2) / targets[source], *source_schedules[source]
                )
            )

    usage = source_curriculum(docs).usage(docs).collect()
    for row in usage:
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        assert row.taken == row.size * len(positions[row.doc_id])
        assert row.positions == pytest.approx(positions[row.doc_id])
    copies = sorted(
        copy for row in usage for copy in zip(row.steps, row.positions, strict=True)
    )
    steps, times = zip(*copies, strict=True)
    assert steps == tuple(range(1, len(steps) + 1)) and list(times) == sorted(times)
    assert usage == sorted(usage, key=lambda row: row.steps or [math.inf])


def test_each_source_is_within_two_percent_of_target(spark, medium_dir):
    by_source = (
        source_mix(spark, medium_dir)
        .groupBy("source_size", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in by_source
    )


def test_sources_appear_at_their_scheduled_rates(spark, without_broadcasts):
    docs = create_documents_df(
        spark,
        [
            (n, "one two", ("early", "middle", "late", "unlisted")[n % 4])
            for n in range(1600)
        ],
    )
    schedules_df = schedules(
        spark, early=[1, 0, 0], middle=[0, 1, 0], late=[-1, None, 1]
    )
    mixed_df = Curriculum(schedules_df).mix(docs)
    assert mixed_df.dtypes == docs.dtypes
    order = [row.source for row in mixed_df.collect()]
    counts_by_quarter = [
        dict(Counter(order[start : start + 400])) for start in range(0, len(order), 400)
    ]
    assert counts_by_quarter == [
        {"early": 300, "middle": 100},
        {"early": 100, "middle": 300},
        {"middle": 300, "late": 100},
        {"middle": 100, "late": 300},
    ]


def test_usage_counts_all_words_in_edge_case_and_duplicate_rows(spark):
    rows = [(None, text, "only") for text in EDGE_CASE_TEXTS * 2]
    usage = Curriculum(schedules(spark, only=[5]), budget_share=2).usage(
        create_documents_df(spark, rows)
    )
    sizes = [len(WORD_PATTERN.findall(text or "")) for _, text, _ in rows]
    assert_same_rows(
        usage.select("size", "taken"), [(size, 2 * size) for size in sizes]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_mix_returns_no_rows_when_input_has_no_words(spark, rows):
    docs = create_documents_df(spark, rows)
    assert collect_rows(source_curriculum(docs).mix(docs)) == []
