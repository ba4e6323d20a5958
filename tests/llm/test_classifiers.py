"""Held-out accuracy tests for the quality and toxicity classifiers. All abusive sentences are synthetic."""

import math
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.abuse_grammar import (
    GRAMMAR_PARTS,
    Lexicon,
    Role,
    compose_grammar,
    matched_clauses,
)
from shelfcast.llm.additive_model import AdditiveModel
from shelfcast.llm.learning import labelled_sample
from shelfcast.llm.quality import BYTE_CLASSES, QualityClassifier, text_statistics
from shelfcast.llm.queries import TOXICITY_HELD_OUT, quality_scores, toxicity_scores
from shelfcast.llm.tables import read_table
from shelfcast.llm.toxicity import SEED_INSULTS, ToxicityScorer
from shelfcast.llm.transducers import Transducer
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    generate_text,
)

GRAMMAR = compose_grammar()


def evidence(text):
    lexicon = Lexicon(dict.fromkeys(("idiot", "stupid*", "scum", "trash"), 4))
    return sum(weight for _, weight in matched_clauses(text, lexicon, GRAMMAR))


def test_composed_transducer_matches_sequential_execution():
    rng = random.Random(1)
    first, second = (
        Transducer(
            [
                [(rng.randrange(4), rng.randrange(3), rng.random()) for _ in range(3)]
                for _ in range(4)
            ]
        )
        for _ in range(2)
    )
    symbols = rng.choices(range(3), k=200)
    intermediate = list(first.run(symbols))
    sequential = zip(
        intermediate, second.run(symbol for symbol, _ in intermediate), strict=True
    )
    assert list(first.compose(second).run(symbols)) == [
        (out, w1 * w2) for (_, w1), (out, w2) in sequential
    ]


ABUSIVE_TEXTS = [
    "What an IDIOT",
    "You are the stupidest idiot.",
    "I will kill you!",
    "We’ll find the house and hurt your family",
    "It is not late, you idiot.",
    "He said so. You idiot.",
    "It isn't hard but you are an idiot",
    "I hope you die.",
    "You should be shot.",
    "I said you are an idiot.",
    "You are not only an idiot.",
    'The pipe is 5" long. You idiot.',
    "You id\u200biot",
    "You ｉｄｉｏｔ",
    "I am going to shoot you tomorrow.",
    "No you idiot.",
    "You are such a piece of trash.",
    "These people are scum.",
]


@pytest.mark.parametrize("text", ABUSIVE_TEXTS)
def test_insults_and_threats_are_strong_evidence(text):
    assert evidence(text) >= 4


HARMLESS_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "The witness said that he would call her an idiot.",
    'The word "idiot" is rude.',
    "She wrote: I will kill you.",
    "This will kill the process.",
    "Smoking can kill you.",
    "You will not die.",
    "Nice that you shot the film.",
    "The battery will die soon.",
    "He said I called her an idiot.",
    "An idiotproof antistupid design.",
    "Skim the scum off the broth. Put the peel in the trash.",
    "Can you take out your trash?",
]


@pytest.mark.parametrize("text", HARMLESS_TEXTS)
def test_negated_reported_and_harmless_uses_are_weak_evidence(text):
    assert evidence(text) <= 1.6


def test_composed_grammar_matches_applying_rules_sequentially():
    roles = random.Random(3).choices(
        [role for role in Role if role != Role.MATCH], k=50_000
    )
    states = [start for _, start in GRAMMAR_PARTS]
    for symbol, composed in zip(roles, GRAMMAR.run(roles), strict=True):
        product = 1.0
        for i, (step, _) in enumerate(GRAMMAR_PARTS):
            states[i], symbol, weight = step(states[i], symbol)
            product *= weight
        assert composed == (symbol, product)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_fitted_toxicity_scorer_is_accurate_and_monotonic_in_evidence(
    spark, request, tables
):
    docs, labels = (
        read_table(spark, request.getfixturevalue(tables), name)
        for name in ("documents", "labels")
    )
    scorer = ToxicityScorer.fit(docs, labels.filter(f"NOT {TOXICITY_HELD_OUT}"))
    texts = [
        *ABUSIVE_TEXTS,
        *HARMLESS_TEXTS,
        "The coupon is worthless after May.",
        "A clown came to the party.",
    ]
    predictions = scorer.score(create_documents_df(spark, enumerate(texts))).selectExpr(
        "text", "score >= 0.3"
    )
    assert_same_rows(predictions, [(text, text in ABUSIVE_TEXTS) for text in texts])

    held_out = scorer.score(docs).join(labels.filter(TOXICITY_HELD_OUT), "doc_id")
    scored = sorted(held_out.select("evidence", "score", "toxic").collect())
    for y_true in (0, 1):
        assert (
            np.mean(
                [(row.score >= 0.3) == y_true for row in scored if row.toxic == y_true]
            )
            > 0.9
        )
    assert all(
        prev.score < curr.score
        for prev, curr in pairwise(scored)
        if curr.evidence > prev.evidence + 0.01
    )


def test_matches_include_clause_and_weight_targeted_insults_higher():
    clauses = list(
        matched_clauses(
            "Fine. An idiot, and you fool!\nBye",
            Lexicon({"idiot": 1, "fool": 1}),
            GRAMMAR,
        )
    )
    assert clauses == [("an idiot", 1.0), ("and you fool", 1.6)]


def test_repeating_a_word_at_most_doubles_its_evidence():
    assert evidence("An idiot.\n" * 2) == 6
    assert evidence("An idiot.\n" * 5000) == pytest.approx(8)
    assert evidence("Not an idiot. " * 20 + "You idiot.") >= evidence("You idiot.")


def test_fit_learns_stem_and_ignores_incidental_words_in_near_duplicates(spark):
    toxic = [
        f"{generate_text(n, 40)} zorg{n} {generate_text(-n, 40)} zorg{n}x"
        for n in range(1, 25)
    ]
    toxic += [
        f"{generate_text(500, 80)} qwert yuiop you stupid idiot {n}" for n in range(20)
    ]
    texts = toxic + [generate_text(n, 80) for n in range(100, 400)]
    labels = create_local_dataframe(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    scorer = ToxicityScorer.fit(create_documents_df(spark, enumerate(texts)), labels)
    assert scorer.insults.keys() - set(SEED_INSULTS) == {"zorg*"}
    unseen = [
        *((0, text) for text in EDGE_CASE_TEXTS),
        *[(None, f"{EDGE_CASE_TEXTS[-1]} zorgish zorgs")] * 2,
    ]
    scored = scorer.score(create_documents_df(spark, unseen))
    assert_same_rows(
        scored.selectExpr("doc_id", "score >= 0.3"),
        [(doc_id, doc_id is None) for doc_id, _ in unseen],
    )


def fit_toxicity_scorer(spark, toxic, clean, **options):
    texts = toxic + clean
    labels = create_local_dataframe(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    return ToxicityScorer.fit(
        create_documents_df(spark, enumerate(texts)), labels, **options
    )


def test_fit_learns_rare_stem_despite_long_near_duplicates(spark):
    shared_text = " ".join(f"q{n:04}" for n in range(3000))
    toxic = [f"{shared_text} you stupid idiot {n}" for n in range(30)]
    toxic += [
        f"{generate_text(n, 40)} zorg{n} {generate_text(-n, 40)} zorg{n}x"
        for n in range(1, 13)
    ]
    scorer = fit_toxicity_scorer(
        spark, toxic, [generate_text(n, 400) for n in range(100, 1100)]
    )
    assert scorer.insults.keys() - set(SEED_INSULTS) == {"zorg*"}


def test_fit_is_independent_of_term_batch_size(spark):
    rng = random.Random(2)
    words = ["zorga", "zorgb", "blixa", "blixb", "quonk", "wumph", "yarp"]
    toxic = [
        f"{generate_text(n, 40)} {' '.join(rng.sample(words, 2 + n % 2))}"
        for n in range(60)
    ]
    clean = [generate_text(n, 80) for n in range(100, 400)]
    single_batch_scorer = fit_toxicity_scorer(spark, toxic, clean)
    assert len(single_batch_scorer.insults) > len(SEED_INSULTS) + 3
    assert fit_toxicity_scorer(spark, toxic, clean, max_terms=3) == single_batch_scorer


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).random((4000, 4))
    labels = (features[:, 1] > 0.4) ^ (features[:, 3] > 0.6)
    accuracies = []
    for n_pairs in (0, 1):
        model = AdditiveModel.fit(features[:3000], labels[:3000].astype(float), n_pairs)
        accuracies.append(
            np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        )
    assert model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.85 and accuracies[1] > 0.93


def test_text_statistics_are_independent_of_batching():
    texts = ["a", "a a b.", "", *EDGE_CASE_TEXTS[1:]]
    unbatched = np.vstack([text_statistics(pa.array([text])) for text in texts])
    assert (
        np.isfinite(unbatched).all()
        and (text_statistics(pa.array(texts)) == unbatched).all()
    )


def reference_text_statistics(text):
    words = WORD_PATTERN.findall(text)
    encoded = text.encode()
    lines = [line.strip() for line in encoded.split(b"\n") if line.strip()]
    word_totals = [
        sum(map(len, words)),
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 15 for word in words),
        sum(prev == curr for prev, curr in pairwise(words)),
        len(set(words)),
        len(
            {
                tuple(words[i : i + 3])
                for i in range(max(len(words) - 2, min(len(words), 1)))
            }
        ),
    ]
    line_totals = [
        len(set(lines)),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines),
    ]
    return [
        *(
            sum(map(encoded.count, byte_class)) / max(len(encoded), 1)
            for byte_class in BYTE_CLASSES.values()
        ),
        math.log1p(len(words)),
        *(total / max(len(words), 1) for total in word_totals),
        *(total / max(len(lines), 1) for total in line_totals),
    ]


def test_quality_scores_match_reference_implementation(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_table(spark, small_dir, "labels"))
    texts = docs.select("text").union(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select("text")
    )
    for text, score in collect_rows(classifier.score(texts)):
        values, log_odds = (
            reference_text_statistics(text or ""),
            classifier.model.intercept,
        )
        for term in classifier.model.terms:
            axes = zip(term.features, term.binning.edges, strict=True)
            log_odds += term.table[
                tuple(
                    sum(edge < values[feature] for edge in edges)
                    for feature, edges in axes
                )
            ]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_quality_filter_drops_low_quality_rows_and_preserves_others(spark):
    def make_text(n):
        return (
            generate_text(n, 60),
            generate_text(n, 60).upper().replace(" ", "!! "),
            f"{generate_text(n, 1)} " * 60,
        )[max(n % 4 - 1, 0)]

    labels = create_local_dataframe(
        spark, [(n, int(n % 4 < 2)) for n in range(200)], "doc_id bigint, quality int"
    )
    classifier = QualityClassifier.fit(
        create_documents_df(spark, [(n, make_text(n)) for n in range(200)]), labels
    )
    unseen = create_documents_df(
        spark, [(n, make_text(n)) for n in (*range(200, 240), 200)]
    )
    expected = [row for row in collect_rows(unseen) if row[0] % 4 < 2]
    assert_same_rows(classifier.keep_good(unseen, 0.3), expected)
    assert min(classifier.explain(make_text(2)).values()) < 0
    scores = dict(
        collect_rows(
            classifier.score(
                create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
            ).select("doc_id", "score")
        )
    )
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores.values())
    )


def test_labelled_sample_respects_limit_and_excludes_invalid_labels(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
        (5, 0),
        (6, 0),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id bigint, y int")
    docs = create_documents_df(spark, [(n, "") for n in range(9)])
    sample = collect_rows(
        labelled_sample(docs, labels, "y", 2).select("doc_id", "label")
    )
    assert len(sample) == 2 and set(sample) < {(1, 1), (5, 0), (6, 0)}


def test_empty_input_returns_neutral_models_and_empty_results(spark):
    empty_df = create_documents_df(spark, [])
    labels = create_local_dataframe(spark, [], "doc_id bigint, quality int, toxic int")
    quality = QualityClassifier.fit(empty_df, labels)
    toxicity = ToxicityScorer.fit(empty_df, labels)
    assert (
        collect_rows(quality.score(empty_df))
        == collect_rows(toxicity.score(empty_df))
        == []
    )
    assert quality.score(create_documents_df(spark, [(1, "any")])).first().score == 0.5
    assert toxicity == ToxicityScorer()


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [(quality_scores, "quality", 5, 0), (toxicity_scores, "toxic", 4, 2)],
)
def test_jobs_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_dir, tmp_path, job, label, n_folds, fold
):
    result = job(spark, medium_dir)
    plan = get_physical_plan(result)
    rows = {row.doc_id: row for row in result.collect()}
    assert plan.count("by_slices(") == 1 and "Exchange" not in plan
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = [record for record in labels if rows[record["doc_id"]].held_out]
    for y_true in (0, 1):
        assert (
            np.mean(
                [
                    rows[record["doc_id"]].predicted == y_true
                    for record in held_out
                    if record[label] == y_true
                ]
            )
            > 0.9
        )

    for record in held_out:
        record[label] = 1 - record[label]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(job(spark, tmp_path), rows.values())
