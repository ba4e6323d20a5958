"""Candidate pair generation for shingle sets, with no false negatives.

Shingles that occur in exactly the same sets are grouped into a bundle, and each set is a sequence of
bundles in a global order. An index entry is a candidate prefix of the set's intersection with another
set, and its signature is the hash of that prefix. Skipped bundles cannot count towards the overlap, so
only a few prefixes can meet the threshold, and two similar sets always share one.

With one bundle per prefix this is standard prefix filtering, which is ineffective when no shingle is
rare, as in pages generated from one template. Entries with a hot signature are therefore extended one
bundle at a time for as long as that reduces the number of candidate pairs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, store_result
from shelfcast.operators.joins import lookup_join, salted_join

# A signature shared by more than this many components is assigned a leader (a representative set).
HOT_SIGNATURE_THRESHOLD = 8

# Extend a signature only if the estimated cost drops to at most this fraction of its current cost.
MAX_EXTENSION_COST_RATIO = 0.9

# Sentinel bundle for the case where no further bundle is shared.
SENTINEL_COLUMNS = f"{2**63 - 1}L AS rank", "0L AS weight", "0L AS remaining"

SIZE_FILTER_SQL = "size <= partner.reach AND partner.size <= reach"


@dataclass(frozen=True)
class Signatures:
    """Builds the index entries for finding sets with a similarity of at least `min_percent`.

    `bundles` has one row per set and shared bundle: `set_id`, `size`, the bundle's `rank` and
    `weight` (shingle count), and `remaining`, the total weight of this and all later bundles.
    """

    bundles: DataFrame
    min_percent: int

    def first_entries(self) -> DataFrame:
        """Return the entries for single-bundle prefixes. Each set starts in its own `component`."""
        initial = self.bundles.selectExpr(
            "*", "set_id AS component", "0L AS signature", "0L AS matched"
        )
        return self._guesses(initial).drop("parent")

    def lengthened(self, entries: DataFrame) -> DataFrame:
        """Extend hot signatures to find the same matches with fewer pairs, until cost is linear in the entry count."""

        def extend_signatures() -> DataFrame:
            finished, pending = [], store(entries)
            pair_budget = pending.count()
            while True:
                hot_signatures = store(
                    _estimate_signature_costs(pending, "signature").filter(
                        "n_pairs > n_guesses"
                    )
                )
                if (
                    hot_signatures.select(F.sum("n_pairs")).first()[0] or 0
                ) <= pair_budget:
                    return reduce(DataFrame.unionByName, finished, pending)
                extended = store(self._next_guesses(pending, hot_signatures))
                by_parent = _estimate_signature_costs(
                    extended, "parent", "signature"
                ).groupBy(F.col("parent").alias("signature"))
                costs = hot_signatures.join(
                    by_parent.agg(F.expr("sum(n_pairs + n_entries) AS work")),
                    "signature",
                    "left",
                )
                improved = store(
                    costs.filter(
                        f"coalesce(work, 0) <= {MAX_EXTENSION_COST_RATIO} * n_pairs"
                    ).select("signature")
                )
                finished.append(
                    lookup_join(pending, improved, ["signature"], "left_anti", "set_id")
                )
                pending = lookup_join(
                    extended, improved.toDF("parent"), ["parent"], "left_semi", "set_id"
                ).drop("parent")

        return store_result(entries.sparkSession, extend_signatures)

    def _next_guesses(self, entries: DataFrame, hot_signatures: DataFrame) -> DataFrame:
        hot_entries = lookup_join(
            entries,
            hot_signatures.select("signature", "min_size"),
            ["signature"],
            "inner",
            "set_id",
        )
        extensions = hot_entries.join(
            self.bundles.drop("size").hint("merge"), "set_id"
        ).filter("rank > last_rank")
        return self._guesses(
            extensions.unionByName(hot_entries.selectExpr("*", *SENTINEL_COLUMNS)),
            smallest_partner="min_size",
        )

    def _guesses(self, extensions: DataFrame, smallest_partner: str = "0") -> DataFrame:
        """Extend each prefix by one bundle. `reach` is the largest partner size that can still meet the threshold."""
        percent = self.min_percent
        max_overlap = "(matched + remaining)"
        required_overlap = f"greatest({percent} * size / 100, {percent} * (size + {smallest_partner}) / {100 + percent})"
        return extensions.filter(f"{max_overlap} >= {required_overlap}").selectExpr(
            "signature AS parent",
            "xxhash64(signature, rank) AS signature",
            "set_id",
            "size",
            "component",
            "rank AS last_rank",
            "matched + weight AS matched",
            f"{100 + percent} * {max_overlap} div {percent} - size AS reach",
            f"int(({max_overlap} - {required_overlap}) / greatest(weight, 1)) + 1 AS n_guesses",
        )


def _estimate_signature_costs(entries: DataFrame, *keys: str) -> DataFrame:
    """For each signature, count the cross-component candidate pairs and estimate the number of extensions."""
    by_component = entries.groupBy(*keys, "component").agg(
        F.expr("double(count(*)) AS n"),
        F.expr("count_if(reach >= size) AS n_indexed"),
        F.expr("sum(n_guesses) AS n_guesses"),
        F.expr("min(size) AS min_size"),
    )
    return by_component.groupBy(*keys).agg(
        F.expr("sum(n) * sum(n_indexed) - sum(n * n_indexed) AS n_pairs"),
        F.expr("sum(n) AS n_entries"),
        F.expr("sum(n_guesses) AS n_guesses"),
        F.expr("min(min_size) AS min_size"),
    )


def _index_prefix_entries(entries: DataFrame) -> DataFrame:
    """Filter to the indexing prefix: the entries that can match as the smaller set of a pair."""
    return entries.filter("reach >= size")


def hot_signature_leaders(entries: DataFrame) -> DataFrame:
    """Select a `partner` for each hot signature: the most central set of the component with the fewest entries."""
    central_member = F.expr(
        "max(struct(reach / size AS slack, set_id, size, reach, component)) AS member"
    )
    by_component = (
        _index_prefix_entries(entries)
        .groupBy("signature", "component")
        .agg(central_member, F.expr("count(*) n"))
    )
    by_signature = by_component.groupBy("signature").agg(
        F.expr("max_by(member, struct(-n, member)) AS partner"),
        F.expr("count(*) AS n_components"),
    )
    return by_signature.filter(F.col("n_components") > HOT_SIGNATURE_THRESHOLD).select(
        "signature", "partner"
    )


def cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return all pairs from different components that share a signature and pass the size filter.

    Each entry is first checked against the aggregated size bounds of every other component, and is
    joined to that component's members only if those bounds allow a match.
    """
    members = _index_prefix_entries(entries).selectExpr(
        "signature",
        "component AS partner_component",
        "set_id AS partner_id",
        "struct(size, reach) AS partner",
    )
    component_bounds = members.groupBy("signature", "partner_component").agg(
        F.expr(
            "struct(min(partner.size) AS size, max(partner.reach) AS reach) AS partner"
        )
    )
    probes = entries.select("signature", "set_id", "size", "reach", "component")
    probes_with_bounds = salted_join(
        probes, component_bounds, ["signature"], "inner", "set_id"
    )
    filtered_probes = probes_with_bounds.filter(
        f"component != partner_component AND {SIZE_FILTER_SQL}"
    ).drop("partner")
    candidates = salted_join(
        members,
        filtered_probes,
        ["signature", "partner_component"],
        "inner",
        "partner_id",
    )
    partner_is_smaller = (
        "partner.size < size OR partner.size = size AND partner_id < set_id"
    )
    return (
        candidates.filter(SIZE_FILTER_SQL)
        .filter(partner_is_smaller)
        .select("set_id", "partner_id")
    )
