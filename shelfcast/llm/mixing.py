"""Mix data sources according to target weights that change over the course of training.

Each source has a schedule: its weights at evenly spaced times from 0 to 1, linearly interpolated. The
integral of the schedule is its share of the mix. Its documents are read in the same random order on
every pass, and each copy is scheduled for the time when the source's cumulative word demand reaches
its offset. Sorting all copies by that time interleaves the sources at their scheduled rates.

The last pass rarely ends on a document boundary. A document that would exceed the target is skipped,
and later documents that still fit fill the remaining budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, exclusive_running_sum
from shelfcast.llm.words import word_count
from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.ranking import number_rows, ascending_order

TRAINING_ORDER = ("position", "lot", "source", "row_no")


@dataclass(frozen=True)
class Curriculum:
    """Allocates `budget_share` of the total word count across sources according to their `schedules`.

    `schedules` has a `source` column and a `weights` array column. Null weights, negative weights and
    missing schedules count as 0. A source's target is capped at `max_repeats` times its size, and the
    excess is redistributed to the other sources by weight. Documents are never split, so a source may
    miss its target, by less than the shortest document omitted from its last pass. Results are
    deterministic for a given `seed`.

    Requires `doc_id`, `source` and `text`. A null source is treated as its own source. A text that is null
    or has no words has size 0 and is never sampled; other texts are counted and sampled in full. Rows with
    null or duplicate ids are treated like any other. Ties in position are broken by a hash of the id and
    text. Additional columns may have any name. Empty input returns an empty result.
    """

    schedules: DataFrame
    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def usage(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and the sampled word count (`taken`) per input row.

        `positions` holds the training time, from 0 to 1, of each copy of the document, and `steps` holds
        their 1-based indices in the range-sorted mix. Rows are ordered by their first step.
        """
        sized_docs = self._sized(docs, F.col("doc_id"))
        targets = self._targets(sized_docs)
        steps = number_rows(
            _sample_documents(sized_docs, targets),
            list(map(F.col, TRAINING_ORDER)),
            "step",
        )
        copies = steps.groupBy("row_no").agg(
            F.expr("sort_array(collect_list(struct(step, position))) AS copies")
        )
        joined = lookup_join(sized_docs, targets, ["source"], spread_by="row_no").join(
            copies, "row_no", "left"
        )
        return joined.selectExpr(
            "row AS doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(copies), 0) AS taken",
            "coalesce(copies.position, array()) AS positions",
            "coalesce(copies.step, array()) AS steps",
        ).orderBy(F.get("steps", 0).asc_nulls_last(), "doc_id")

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each input row once per sampled copy, range-sorted into training order."""
        sized_docs = self._sized(docs, F.struct(docs["*"]))
        sampled = _sample_documents(sized_docs, self._targets(sized_docs)).select(
            "row_no", "position"
        )
        return (
            lookup_join(sized_docs, store(sampled), ["row_no"], "inner")
            .orderBy(*TRAINING_ORDER)
            .select("row.*")
        )

    def _sized(self, docs: DataFrame, payload: Column) -> DataFrame:
        """Materialize the rows with word counts and sort hashes, so scheduling reads only a few narrow columns."""
        sort_hash = F.xxhash64(F.lit(self.seed), "doc_id", "text")
        projected = docs.select(payload, "source", word_count("text"), sort_hash).toDF(
            "row", "source", "size", "lot"
        )
        return store(projected.withColumn("row_no", F.monotonically_increasing_id()))

    def _targets(self, sized_docs: DataFrame) -> DataFrame:
        """Return each source's size, `target` word count, `weights` and their cumulative integral."""
        sizes = sized_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        joined = null_safe_join(
            sizes, _integrate_schedules(self.schedules), ["source"]
        ).fillna({"weight": 0.0})
        sources = store(joined.withColumn("source_no", F.monotonically_increasing_id()))
        cap = (self.max_repeats * F.col("source_size")).cast("double")
        words_per_weight = _solve_words_per_weight(sources, cap, self.budget_share)
        return sources.withColumn(
            "target", F.least(cap, words_per_weight * F.col("weight"))
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), ascending_order("source"), "number"
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((F.col("number") - 1) % len(schedules)).cast("int")
    return sources.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative trapezoidal integral (`areas`) and its mean `weight`."""
    by_source = (
        schedules.filter("cardinality(weights) > 0")
        .groupBy("source")
        .agg(F.max("weights").alias("weights"))
    )
    padded_sql = "if(cardinality(weights) = 1, weights || weights, weights)"
    cleaned = by_source.selectExpr(
        "source", f"transform({padded_sql}, w -> greatest(double(w), 0)) AS weights"
    )
    areas_sql = """aggregate(
        sequence(1, cardinality(weights) - 1), array(0D),
        (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    mean_weight = F.expr("element_at(areas, -1) / (cardinality(areas) - 1)")
    return cleaned.withColumn("areas", F.expr(areas_sql)).withColumn(
        "weight", mean_weight
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """Solve for words per unit weight by water-filling, iteratively redistributing the capped sources' excess."""
    level, weight = 0.0, F.col("weight")
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _sample_documents(sized_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row with the `TRAINING_ORDER` columns for each sampled copy of a document."""
    with_targets = lookup_join(
        sized_docs.drop("row").filter("size > 0"),
        targets,
        ["source"],
        spread_by="row_no",
    )
    with_passes = with_targets.withColumns(
        {
            "bucket": F.expr("pmod(lot, ceil(sqrt(n_docs)))"),
            "n_passes": F.expr("int(target / source_size)"),
            "last_pass": F.expr("target - int(target / source_size) * source_size"),
        }
    )
    doc_offsets = store(_with_word_offset(with_passes, ["source_no"], "words_before"))
    with_fillers = lookup_join(
        doc_offsets, store(_fill_remaining_budget(doc_offsets)), ["row_no"]
    )
    last_start_sql = "if(words_before + size <= last_pass, words_before, filler_start)"
    starts = F.expr(
        f"posexplode(array_append(array_repeat(words_before, n_passes), {last_start_sql})) AS (pass, start)"
    )
    target_fraction = F.expr("(pass * source_size + start + size / 2) / target")
    copies = with_fillers.select("*", starts).filter("start IS NOT NULL")
    return copies.withColumn(
        "position", _invert_cumulative_demand(target_fraction)
    ).select(*TRAINING_ORDER)


def _fill_remaining_budget(doc_offsets: DataFrame) -> DataFrame:
    """Select the documents that complete each source's last pass, with their word offsets (`filler_start`).

    Documents after the first one to overflow the budget are selected first-fit, unless the overflowing one
    alone gets closer to the target. For each size, only as many candidates as fit in the gap are collected.
    """
    overflowing = doc_offsets.filter(
        "words_before < last_pass AND last_pass < words_before + size"
    )
    gaps = overflowing.selectExpr(
        "source_no",
        "struct(row_no, words_before AS start, size, last_pass AS goal) AS gap",
    )
    later_docs = lookup_join(
        doc_offsets, gaps, ["source_no"], "inner", "row_no"
    ).filter("words_before > gap.start")
    eligible = later_docs.filter("gap.start + size <= gap.goal").select(
        "source_no", "size", "bucket", "lot", "row_no", "gap"
    )
    candidates = _with_word_offset(eligible, ["source_no", "size"], "alike").filter(
        "gap.start + alike + size <= gap.goal"
    )
    queue_agg = F.expr(
        "sort_array(collect_list(struct(bucket, lot, row_no, size))) AS queue"
    )
    candidate_queues = candidates.groupBy("source_no").agg(queue_agg)
    first_fit_sql = """aggregate(
        coalesce(queue, array()), struct(gap.start AS reached, array()::array<struct<a bigint, b bigint>> AS taken),
        (so_far, doc) -> if(so_far.reached + doc.size > gap.goal, so_far, struct(
            so_far.reached + doc.size AS reached,
            array_append(so_far.taken, struct(doc.row_no AS a, so_far.reached AS b)) AS taken)))"""
    overflow_is_closer_sql = (
        "gap.start + gap.size - gap.goal < gap.goal - filled.reached"
    )
    selected_sql = f"inline(if({overflow_is_closer_sql}, array(struct(gap.row_no AS a, gap.start AS b)), filled.taken))"
    filled = gaps.join(candidate_queues, "source_no", "left").withColumn(
        "filled", F.expr(first_fit_sql)
    )
    return filled.selectExpr(f"{selected_sql} AS (row_no, filler_start)")


def _with_word_offset(
    df: DataFrame, group_cols: Sequence[str], out_col: str
) -> DataFrame:
    """Add each document's word offset: the total size of the documents before it in its group.

    A source of n documents is split into sqrt(n) buckets. One window runs within the buckets and another
    over their totals, so no window partition exceeds about sqrt(n) rows, however large the source is.
    """
    keys = [*group_cols, "bucket"]
    size = F.col("size")
    totals = df.groupBy(*keys).agg(F.sum(size).alias("n_words"))
    starts = totals.select(
        *keys,
        exclusive_running_sum(F.col("n_words"), group_cols, ["bucket"]).alias(
            "bucket_start"
        ),
    )
    offsets = df.withColumn(
        out_col, exclusive_running_sum(size, keys, ["lot", "row_no"])
    )
    return (
        offsets.join(starts, keys)
        .withColumn(out_col, F.col("bucket_start") + F.col(out_col))
        .drop("bucket_start")
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the training time at which the source's cumulative demand reaches `fraction` of its total."""
    area = fraction * F.element_at("areas", -1)
    segment = (
        F.size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1
    )
    remainder = area - F.get("areas", segment)
    weight = F.get("weights", segment)
    slope = F.get("weights", segment + 1) - weight
    # Solve weight * t + slope * t^2 / 2 = remainder, in a form that is also valid when slope is 0.
    t = (
        2
        * remainder
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0)))
        )
    )
    return (segment + t) / (F.size("weights") - 1)
