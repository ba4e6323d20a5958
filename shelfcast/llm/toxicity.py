"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (`abuse_grammar`) is fixed. Labelled data is used to learn the insult lexicon (words and
stems, in any language), the term weights, and the calibration from total evidence to probability.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.llm.abuse_grammar import (
    UNTARGETED_WEIGHTS,
    ROLES,
    WORD,
    Lexicon,
    Role,
    compose_grammar,
    matched_clauses,
    normalise,
)
from shelfcast.llm.learning import Calibration, labelled_sample
from shelfcast.llm.tables import store, whole_text
from shelfcast.llm.workers import map_texts
from shelfcast.session import create_local_dataframe
from shelfcast.workspace import scratch_scope

MAX_TRAINING_DOCS = 20_000

# Maximum number of candidate terms collected to the driver per batch.
MAX_TERMS = 5_000

# Common English insults, included even if no labelled example supports them.
SEED_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "coward",
    "creep",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "fool",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "vile",
    "worthless",
)
SEED_WEIGHT = 4.0
MAX_WEIGHT = 5.0

# Training data may contain no threats or no benign uses of a word, which does not make threats harmless
# or the word always abusive. So regardless of the labels, one clearly abusive clause scores at least 0.5,
# and one untargeted insult (outside a clause about a person) scores at most 0.25.
CLEAR_EVIDENCE, CLEAR_LOG_ODDS = SEED_WEIGHT, 0.0
LONE_EVIDENCE = UNTARGETED_WEIGHTS[Role.INSULT] * MAX_WEIGHT
LONE_LOG_ODDS = -math.log(3)

MIN_STEM, MAX_STEM = 3, 10
MIN_SUPPORTING_TEXTS = 2

# A toxic text with this many known terms is "explained" and stops counting as evidence for its other words.
EXPLAINING_TERMS = 2

CLAUSES_ARROW_TYPE = pa.list_(
    pa.struct([("clause", pa.string()), ("evidence", pa.float64())])
)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores the toxicity of the `text` column from 0 to 1. Other columns never affect the score.

    Texts are never truncated. A null or empty text has no clauses and gets the zero-evidence score.
    The log odds increase with the logarithm of the evidence and have no upper bound. Identical texts
    get identical scores, duplicate rows are preserved, and empty input gives an empty result. Without
    `fit`, the scorer uses the English seed insults.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, SEED_WEIGHT)
    )
    calibration: Calibration = field(
        default_factory=lambda: Calibration(bias=-7.5, scale=5.0)
    )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_docs: int = MAX_TRAINING_DOCS,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityScorer":
        """Learn insults from a uniform sample of `max_docs` labelled documents.

        Duplicate texts count once. Returns the default scorer unless both classes are present. Candidate
        terms are collected in batches of `max_terms`, which bounds memory without affecting the result.
        """
        if max_terms < 1:
            raise ValueError("max_terms must be positive")
        with scratch_scope(docs.sparkSession):
            labelled = labelled_sample(docs, labels, label, max_docs)
            texts_by_id = labelled.groupBy("doc_id", "label").agg(
                F.min(whole_text("text")).alias("text")
            )
            deduplicated = texts_by_id.select("text", "label").distinct()
            sample = store(
                deduplicated.withColumn("text_id", F.monotonically_increasing_id())
            )
            if sample.select(F.min("label"), F.max("label")).first() != (0, 1):
                return cls()
            scorer = cls(_learn_insults(sample, max_terms))
            scored = scorer.score(sample).select("evidence", "label").toArrow()
        evidence, true_labels = scored.sort_by(
            [("evidence", "ascending"), ("label", "ascending")]
        ).columns
        calibration = scorer.calibration.refit(
            np.log1p(evidence.to_numpy()), true_labels.to_numpy()
        )
        return replace(scorer, calibration=_constrain_calibration(calibration))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the matched `clauses`, their total `evidence` and the `score`, without a shuffle.

        Existing columns with these names are overwritten.
        """
        evidence = F.expr(
            "aggregate(clauses.evidence, 0D, (total, more) -> total + more)"
        )
        score = 1 / (
            1
            + F.exp(-self.calibration.bias - self.calibration.scale * F.log1p(evidence))
        )
        matched = docs.withColumn("clauses", self._clauses())
        return matched.withColumns({"evidence": evidence, "score": score})

    def _clauses(self) -> Column:
        lexicon = Lexicon(self.insults)
        grammar = compose_grammar()

        def match_clauses(texts: pa.Array) -> pa.Array:
            clauses = [
                list(matched_clauses(text, lexicon, grammar))
                for text in texts.to_pylist()
            ]
            return pa.array(clauses, CLAUSES_ARROW_TYPE)

        return map_texts(
            "text", match_clauses, "array<struct<clause: string, evidence: double>>"
        )


def _constrain_calibration(calibration: Calibration) -> Calibration:
    """Clamp the calibration to the log-odds bounds for an untargeted insult and a clearly abusive clause."""
    untargeted_x = math.log1p(LONE_EVIDENCE)
    abusive_x = math.log1p(CLEAR_EVIDENCE)
    low = min(calibration.bias + calibration.scale * untargeted_x, LONE_LOG_ODDS)
    high = max(calibration.bias + calibration.scale * abusive_x, CLEAR_LOG_ODDS)
    scale = (high - low) / (abusive_x - untargeted_x)
    return Calibration(low - scale * untargeted_x, scale)


def _learn_insults(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Greedily select terms by their evidence in toxic texts not explained by previously selected terms.

    Otherwise, every rare word in a heavily duplicated toxic text would be learned as an insult. To correct
    for multiple comparisons, a term must reach the highest evidence expected by chance across all terms.
    """
    by_word = _explode_words(sample).groupBy("word")
    vocabulary = store(
        by_word.agg(F.sum("label").alias("n_toxic"), F.count("*").alias("n_all"))
    )
    n_words, n_toxic, n_all = vocabulary.select(
        F.count("*"), F.sum("n_toxic"), F.sum("n_all")
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_all or 0) + 2)
    min_evidence = math.log(n_words + 2)
    candidates = store(_candidate_terms(vocabulary, base_rate, min_evidence))
    matches = store(_toxic_matches(sample, candidates))

    def compute_weight(
        toxic_count: float, clean_count: float, prior_weight: float
    ) -> float:
        prior_odds = math.exp(prior_weight) * base_rate / (1 - base_rate)
        odds_ratio = (
            (toxic_count + prior_odds) / (clean_count + 1) * (1 - base_rate) / base_rate
        )
        return min(max(math.log(odds_ratio), 0.0), MAX_WEIGHT)

    is_seed = F.col("term").isin(*SEED_INSULTS)
    seed_counts = {
        term: counts for term, *counts in candidates.filter(is_seed).collect()
    }
    insults = {
        seed: compute_weight(*seed_counts.get(seed, (0, 0)), SEED_WEIGHT)
        for seed in SEED_INSULTS
    }
    known_term_counts = Counter(
        dict(matches.filter(is_seed).groupBy("text_id").count().collect())
    )
    while batch := _rank_terms_by_evidence(
        matches, insults, known_term_counts, base_rate, min_evidence
    ).take(max_terms):
        is_last_batch = len(batch) < max_terms
        for selected in _pick_terms(
            batch, matches, known_term_counts, base_rate, min_evidence, is_last_batch
        ):
            insults[selected.term] = compute_weight(
                selected.n_toxic, selected.n_clean, 0.0
            )
        if is_last_batch:
            break
    return insults


def _explode_words(sample: DataFrame) -> DataFrame:
    """Return one row per text and distinct `word`, excluding words with a fixed grammar role."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = [
            list(set(WORD.findall(normalise(text))).difference(ROLES))
            for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    words = map_texts("text", extract_distinct_words, "array<string>")
    return sample.select("text_id", "label", F.explode(words).alias("word"))


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each word into one row per matching `term`: the word itself and its stems."""
    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)"
        for n in range(MIN_STEM, MAX_STEM + 1)
    )
    return words.selectExpr(
        "*", f"explode(array(word, {', '.join(stem_exprs)})) AS term"
    ).filter("term IS NOT NULL")


def _candidate_terms(
    vocabulary: DataFrame, base_rate: float, min_evidence: float
) -> DataFrame:
    """Return the seed terms, plus sufficiently frequent words and stems that occur mostly in toxic texts."""
    totals = (
        _explode_terms(vocabulary)
        .groupBy("term")
        .agg(F.expr("sum(n_toxic) n_toxic"), F.expr("sum(n_all) n_all"))
    )
    is_mostly_toxic = F.col("n_toxic") >= (1 + base_rate) / 2 * F.col("n_all")
    is_frequent = F.col("n_toxic") >= min_evidence / -math.log(base_rate)
    candidates = totals.filter(
        (is_mostly_toxic & is_frequent) | F.col("term").isin(*SEED_INSULTS)
    )
    return candidates.selectExpr("term", "n_toxic", "n_all - n_toxic AS n_clean")


def _toxic_matches(sample: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate term and toxic text containing it, with the matched word count `n_words`."""
    matches = _explode_terms(_explode_words(sample.filter("label = 1"))).join(
        candidates, "term"
    )
    return matches.groupBy(*candidates.columns, "text_id").agg(
        F.count("*").alias("n_words")
    )


def _rank_terms_by_evidence(
    matches: DataFrame,
    insults: Iterable[str],
    known_term_counts: Counter[int],
    base_rate: float,
    min_evidence: float,
) -> DataFrame:
    """Rank the remaining eligible terms by descending evidence in unexplained texts."""

    @F.arrow_udf("double")
    def compute_evidence(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihood_ratio(
                toxic_counts.to_numpy(), clean_counts.to_numpy(), base_rate
            )
        )

    spark = matches.sparkSession
    explained_texts = [
        (text_id, True)
        for text_id, n in known_term_counts.items()
        if n >= EXPLAINING_TERMS
    ]
    flagged_matches = matches.join(
        F.broadcast(
            create_local_dataframe(
                spark, explained_texts, "text_id bigint, done boolean"
            )
        ),
        "text_id",
        "left",
    )
    term_counts = flagged_matches.groupBy("term", "n_toxic", "n_clean").agg(
        F.expr("count(*) n_texts"), F.expr("sum(if(done, 0, n_words)) n_unexplained")
    )
    scored_terms = term_counts.withColumn(
        "evidence", compute_evidence("n_unexplained", "n_clean")
    )
    eligible_terms = scored_terms.filter(
        (F.col("n_texts") >= MIN_SUPPORTING_TEXTS) & (F.col("evidence") >= min_evidence)
    )
    known_terms = create_local_dataframe(
        spark, [(term,) for term in insults], "known string"
    )
    subsumes_sql = (
        "if(endswith({0}, '*'), startswith({1}, replace({0}, '*')), {0} = {1})".format
    )
    new_terms = eligible_terms.join(
        F.broadcast(known_terms),
        F.expr(f"{subsumes_sql('known', 'term')} OR {subsumes_sql('term', 'known')}"),
        "anti",
    )
    specificity = F.expr("length(term) - if(endswith(term, '*'), 1.5D, 0D)")
    return new_terms.withColumn("specificity", specificity).orderBy(
        "evidence", "specificity", "term", ascending=False
    )


def _pick_terms(
    batch: list[Row],
    matches: DataFrame,
    known_term_counts: Counter[int],
    base_rate: float,
    min_evidence: float,
    is_last_batch: bool,
) -> Iterator[Row]:
    """Select terms until one outside the batch could rank higher, updating `known_term_counts` in place.

    Evidence only decreases as texts are explained, so the batch's initial minimum bounds all terms outside it.
    """
    batch = sorted(batch, key=lambda row: (row.specificity, row.term), reverse=True)
    terms = [row.term for row in batch]
    clean_counts = np.array([row.n_clean for row in batch])
    text_ids, term_indices, n_words = _occurrences(matches, terms)
    unique_text_ids, text_indices = np.unique(text_ids, return_inverse=True)
    evidence = np.array([row.evidence for row in batch])
    is_eligible = np.ones(len(terms), bool)
    batch_cutoff = min((row.evidence, -index) for index, row in enumerate(batch))
    while True:
        best_index = evidence.argmax()
        if evidence[best_index] < min_evidence or (
            not is_last_batch and (evidence[best_index], -best_index) < batch_cutoff
        ):
            return
        yield batch[best_index]
        known_term_counts.update(text_ids[term_indices == best_index].tolist())
        is_eligible[
            [
                _subsumes(terms[best_index], other)
                or _subsumes(other, terms[best_index])
                for other in terms
            ]
        ] = False
        is_unexplained = np.array(
            [
                known_term_counts[text_id] < EXPLAINING_TERMS
                for text_id in unique_text_ids.tolist()
            ]
        )[text_indices]
        unexplained_counts = np.bincount(
            term_indices[is_unexplained], n_words[is_unexplained], len(terms)
        )
        evidence = np.where(
            is_eligible,
            _log_likelihood_ratio(unexplained_counts, clean_counts, base_rate),
            0,
        )


def _occurrences(matches: DataFrame, terms: list[str]) -> list[np.ndarray]:
    """Collect the matches of `terms` as arrays of text ids, term indices and word counts."""
    term_lookup = create_local_dataframe(
        matches.sparkSession, list(enumerate(terms)), "place int, term string"
    )
    occurrences = matches.join(F.broadcast(term_lookup), "term").selectExpr(
        "text_id", "place", "int(n_words)"
    )
    return [column.to_numpy() for column in occurrences.toArrow().columns]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed toxic rate to the base rate, or 0 if the rate is no higher."""
    rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), base_rate, 1 - 1e-12
    )
    return toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _subsumes(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term
