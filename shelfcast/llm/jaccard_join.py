"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and range-partitioned into fragments of equal weight,
which splits every set into segments. A pair's overlap is counted separately in each fragment,
and the partial counts are summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics", ICDE 2017). No task ever holds a complete pair of sets.

Four optimizations prune the candidate pairs without changing the result:

1. Identical texts are deduplicated into one set.
2. A set with too many shingles that occur nowhere else cannot match. For most sets, screening part
   of the hash range is enough to prove this.
3. Prefix filtering: the first shingles that two similar sets share come early in both (`signatures`).
4. When only groups are needed, sets already in the same component are not compared. A dense cluster
   of near-duplicates is first compared with a single leader, which connects it in linear time.

Shingles that occur in exactly the same sets are adjacent in the order, and are counted as one
weighted bundle. Shingles and bundles are compared by 57-bit hashes. Joins on a text, shingle or
leader are salted to handle skew, since any of these may be shared by a large part of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.signatures import (
    SIZE_FILTER_SQL,
    Signatures,
    hot_signature_leaders,
    cross_component_pairs,
)
from shelfcast.llm.tables import (
    join_to_duplicates,
    store,
    store_result,
    whole_text,
    with_group_extreme,
)
from shelfcast.llm.words import SHINGLE_BITS, shingle_sets
from shelfcast.llm.workers import list_array, map_texts
from shelfcast.operators.joins import lookup_join, salted_join

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Fraction of the hash range to screen, as a multiple of the fraction of a set that a match may lack.
SCREEN_FACTOR = 2.5

# Maximum number of passes that compare dense clusters with a leader. Sets still unconnected
# afterwards are compared pairwise.
LEADER_PASSES = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    Requires `doc_id` and `text`; other columns are ignored, regardless of name. ASCII letters are
    lowercased. A text with fewer than `shingle_words` words forms one shingle. A text that is null or
    has no words has an empty set and is never linked. Ids need not be unique: a row with a duplicate
    or null id is compared by its own text. Texts are never truncated, and the threshold is inclusive.
    Empty input returns an empty result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_fragments: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.n_fragments < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("Counts must be positive, and min_percent from 1 to 100")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `representative_id` for each input row.

        `component_id` is the smallest id in the connected component. `representative_id` is the
        smallest id with identical text.
        """
        doc_keys = docs.select("doc_id", _text_key().alias("text_key"))
        joined = join_to_duplicates(doc_keys, self._grouped_texts(docs), "text_key")
        return joined.selectExpr(
            "doc_id", "size AS n_shingles", "component_id", "representative_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
        first_row = F.min_by(
            F.struct(docs["*"]), F.struct(F.isnull("doc_id"), "doc_id")
        )
        by_text = docs.groupBy(_text_key().alias("text_key")).agg(
            first_row.alias("row")
        )
        canonical_texts = self._grouped_texts(docs).filter("kept")
        return by_text.join(canonical_texts, "text_key", "left_semi").select("row.*")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return one row per linked pair of distinct texts: `doc_id`, `partner_id`, `n_shared`, `jaccard`.

        Texts are identified by the `representative_id` from `groups`. Unlike `groups`, the output
        grows quadratically with the size of a near-duplicate cluster.
        """

        def build() -> DataFrame:
            texts = self._distinct_texts(docs)
            segments = self._segments(texts)
            signatures = self._signatures(segments)
            id_lookup = texts.select("set_id", "representative_id")
            links = self._linked(
                cross_component_pairs(
                    signatures.lengthened(signatures.first_entries())
                ),
                segments,
            )
            with_left_id = links.join(id_lookup.toDF("set_id", "one"), "set_id")
            return with_left_id.join(
                id_lookup.toDF("partner_id", "other"), "partner_id"
            ).selectExpr(
                "if(one <= other, one, other) AS doc_id",
                "if(one <= other, other, one) AS partner_id",
                "n_shared",
                "n_shared / (sizes - n_shared) AS jaccard",
            )

        return store_result(docs.sparkSession, build)

    def _grouped_texts(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's component, with `kept` marking the component's canonical text."""

        def build() -> DataFrame:
            texts = self._distinct_texts(docs)
            components = self._components(self._segments(texts))
            members = with_component(texts.drop("text"), "set_id", components)
            sort_key = F.struct(
                F.isnull("representative_id"), "representative_id", "text_key"
            )
            with_canonical = with_group_extreme(
                members, "head", F.min, sort_key, ["component"], "set_id"
            )
            return with_canonical.selectExpr(
                "text_key",
                "size",
                "representative_id",
                "head.representative_id AS component_id",
                "head.text_key = text_key AS kept",
            )

        return store_result(docs.sparkSession, build)

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        def count_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(len, shingle_sets(texts, self.shingle_words)), pa.int64()
            )

        texts = docs.groupBy(_text_key().alias("text_key")).agg(
            F.min("doc_id").alias("representative_id"), F.first("text").alias("text")
        )
        with_size = texts.withColumn(
            "size", map_texts("text", count_shingles, "bigint")
        )
        return store(with_size.withColumn("set_id", F.monotonically_increasing_id()))

    def _shingles(self, hash_fraction: float = 1.0) -> Column:
        """Return the text's shingle hashes that fall in the first `hash_fraction` of the hash range."""
        limit = int(hash_fraction * 2**SHINGLE_BITS)

        def extract_shingles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            return list_array(
                [hashes[: hashes.searchsorted(limit)] for hashes in sets], np.int64
            )

        return map_texts("text", extract_shingles, "array<bigint>")

    def _linkable(self, texts: DataFrame) -> DataFrame:
        """Filter out texts that cannot match because too many of their shingles occur in no other text."""
        max_missing_percent = 100 - self.min_percent
        sampled_shingles = self._shingles(
            min(1.0, SCREEN_FACTOR * max(max_missing_percent, 1) / 100)
        )
        occurrences = texts.select(
            "set_id", F.explode(sampled_shingles).alias("shingle")
        )
        frequencies = occurrences.groupBy("shingle").agg(
            F.expr("count(*) n"), F.expr("max(set_id) set_id")
        )
        singleton_counts = (
            frequencies.filter("n = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("n_private"))
        )
        set_stats = texts.select("set_id", "size").join(
            singleton_counts, "set_id", "left"
        )
        candidates = set_stats.filter(
            f"size > 0 AND 100 * coalesce(n_private, 0) <= {max_missing_percent} * size"
        )
        return lookup_join(
            texts, store(candidates.select("set_id")), ["set_id"], "left_semi"
        )

    def _segments(self, texts: DataFrame) -> DataFrame:
        """Return one row per set and fragment, with its shared shingles grouped into `bundles`.

        A bundle's `rank` is its global sort key: its frequency class, then a hash of the sets that
        contain it. `remaining` counts the set's shingles in this bundle and all later ones.
        """
        sets = store(
            self._linkable(texts).select(
                "set_id", "size", self._shingles().alias("shingles")
            )
        )
        occurrences = sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        set_ids_hash = F.expr("bit_xor(xxhash64(set_id)) AS holders")
        shared = store(
            occurrences.groupBy("shingle")
            .agg(F.expr("count(*) AS count"), set_ids_hash)
            .filter("count > 1")
        )
        binned = shared.withColumn(
            "frequency_class", F.expr("least(floor(2 * log2(count)), 62)")
        )
        rank_sql = f"shiftleft(frequency_class, {SHINGLE_BITS}) + shiftrightunsigned(holders, {64 - SHINGLE_BITS}) AS rank"
        pivots = _balanced_pivots(binned, self.n_fragments)
        fragment = sum(
            ((F.col("rank") >= pivot).cast("int") for pivot in pivots), F.lit(0)
        )
        ranked = salted_join(
            occurrences,
            binned.selectExpr("shingle", rank_sql),
            ["shingle"],
            "inner",
            "set_id",
        )
        bundles = (
            ranked.repartition("set_id")
            .groupBy("set_id", "size", "rank")
            .agg(F.count("*").alias("weight"))
        )
        suffix_window = (
            Window.partitionBy("set_id")
            .orderBy(F.desc("rank"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_fragment = bundles.withColumns(
            {"fragment": fragment, "remaining": F.sum("weight").over(suffix_window)}
        )
        bundles_agg = F.expr("collect_list(struct(rank, weight, remaining)) AS bundles")
        return store(
            with_fragment.groupBy("set_id", "size", "fragment").agg(bundles_agg)
        )

    def _signatures(self, segments: DataFrame) -> Signatures:
        return Signatures(
            segments.selectExpr("set_id", "size", "inline(bundles)"), self.min_percent
        )

    def _linked(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        left = segments.selectExpr(
            "set_id",
            "fragment",
            "size",
            "map_from_arrays(bundles.rank, bundles.weight) weights",
        )
        right = left.toDF("partner_id", "fragment", "partner_size", "partner_weights")
        pairs_with_left = store(pairs.distinct()).join(left, "set_id")
        segment_pairs = salted_join(
            pairs_with_left, right, ["partner_id", "fragment"], "inner", "set_id"
        )
        overlap_sql = "map_values(map_zip_with(weights, partner_weights, (rank, one, other) -> if(one = other, one, 0L)))"
        overlaps = segment_pairs.groupBy("set_id", "partner_id").agg(
            F.expr(
                f"sum(aggregate({overlap_sql}, 0L, (total, weight) -> total + weight)) AS n_shared"
            ),
            F.expr("max(size + partner_size) AS sizes"),
        )
        return overlaps.filter(
            f"100 * n_shared >= {self.min_percent} * (sizes - n_shared)"
        )

    def _components(self, segments: DataFrame) -> DataFrame:
        def merge_components(
            current_components: DataFrame, pairs: DataFrame
        ) -> DataFrame:
            links = self._linked(pairs, segments).select("set_id", "partner_id")
            return connected_components(current_components.union(links))

        signatures = self._signatures(segments)
        entries = store(signatures.first_entries())
        components = entries.select("set_id", "component").limit(0)
        for _ in range(LEADER_PASSES):
            leaders = store(hot_signature_leaders(entries))
            if not leaders.count():
                break
            with_leader = salted_join(entries, leaders, ["signature"], "left", "set_id")
            candidates = with_leader.filter(
                f"component != partner.component AND {SIZE_FILTER_SQL}"
            )
            components = merge_components(
                components, candidates.selectExpr("set_id", "partner.set_id partner_id")
            )
            # Each leader has now been checked against every set sharing its signature, so drop that entry.
            remaining = with_leader.filter("NOT set_id <=> partner.set_id").drop(
                "partner", "component"
            )
            entries = store(with_component(remaining, "set_id", components))
        return merge_components(
            components, cross_component_pairs(signatures.lengthened(entries))
        )


def _text_key() -> Column:
    """Build the deduplication key: a hash of the text, or the id for texts with no words, which never link."""
    text = whole_text("text")
    fallback_key = F.concat_ws("", F.col("doc_id").cast("string")).cast("binary")
    has_words = F.btrim(text, F.lit(WHITE_SPACE)) != ""
    return F.when(has_words, F.unhex(F.sha2(text, 256))).otherwise(fallback_key)


def _balanced_pivots(shingles: DataFrame, n_fragments: int) -> list[int]:
    """Return the rank boundaries that split the global order into fragments with equal occurrence counts.

    Hashes are uniform within a frequency class, so only the totals of the 63 classes are needed.
    """
    totals = np.zeros(64)
    for frequency_class, total in (
        shingles.groupBy("frequency_class").sum("count").collect()
    ):
        totals[frequency_class + 1] = total
    cumulative = totals.cumsum()
    boundaries = np.interp(
        cumulative[-1] * np.arange(1, n_fragments) / n_fragments,
        cumulative,
        np.arange(64),
    )
    return [int(boundary * 2**SHINGLE_BITS) for boundary in boundaries]
