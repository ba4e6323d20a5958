"""Exact top-k search by integer inner product, with MaxScore pruning.

Each non-zero dimension of a vector is treated as a term. Candidates are partitioned into shards,
each with an inverted index and per-term bounds. Once a score threshold is known, the query terms
with the lowest upper bounds, whose sum is below the threshold, are non-essential. Only the posting
lists of essential terms are traversed; non-essential terms are probed only for rows that can still
reach the threshold (Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). The
per-shard top-k results are then merged.

Shards are materialised once and never reshuffled. Queries are broadcast to them in blocks.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import store, store_result
from shelfcast.llm.workers import dense_matrix, prepare_workers

# If the product of two vectors' norms is below this, every partial sum of their score fits in 64 bits.
SAFE_NORM_PRODUCT = 2.0**62

# The top TRIAL_FACTOR * k rows by partial score are fully scored to set the pruning threshold.
TRIAL_FACTOR = 4

# Limits a query block to about 32 MB, so blocks of high-dimensional queries have fewer rows.
MAX_BLOCK_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class TopKSearch:
    """Finds the `k` candidates with the highest inner product for each query.

    Each component x is quantised to ``floor(scale * x)``, so scores are exact integers. A task indexes
    at most `shard_rows` candidates at a time. Queries are split by count and total size into broadcast
    blocks of up to about `block_rows` rows. Blocks run sequentially, so the intermediate results on disk
    at any time do not grow with the number of queries.

    Both inputs require `vec_id` and `embedding`; all other columns are ignored. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. If a score overflows 64 bits, the search
    fails with an error identifying the pair. Shorter vectors are zero-padded. Candidates are not
    deduplicated; queries are deduplicated by id, keeping the smallest vector. Ties are broken by
    ascending id. If either input is empty, the result is empty.
    """

    k: int = 10
    scale: int = 1024
    shard_rows: int = 8192
    block_rows: int = 65_536

    def __post_init__(self) -> None:
        if min(self.k, self.shard_rows, self.block_rows) < 1:
            raise ValueError("k and the numbers of rows must be positive")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`, excluding candidates with the query's id."""
        prepare_workers(queries.sparkSession)
        deduplicated_queries = (
            self._quantised(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )

        def build_results() -> DataFrame:
            stored_queries = store(deduplicated_queries)
            n_shards = max(1, math.ceil(candidates.count() / self.shard_rows))
            shards = store(self._quantised(candidates).repartition(n_shards))
            n_queries, n_components = stored_queries.selectExpr(
                "count(*)", "coalesce(sum(size(vector)), 0)"
            ).first()
            n_blocks = math.ceil(
                max(1, n_queries / self.block_rows, n_components / MAX_BLOCK_ELEMENTS)
            )
            blocks = (
                stored_queries.filter(
                    f"pmod(xxhash64(vec_id), {n_blocks}) = {block_id}"
                )
                for block_id in range(n_blocks)
            )
            return reduce(
                DataFrame.union, [self._search_block(block, shards) for block in blocks]
            )

        return store_result(queries.sparkSession, build_results)

    def _search_block(self, queries: DataFrame, shards: DataFrame) -> DataFrame:
        block = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
        k = self.k
        shard_rows = self.shard_rows

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches, shard_rows):
                yield from _top_k_in_shard(
                    block.value, shard.sort_by("vec_id"), k
                ).to_batches()

        merged = store(
            self._merged(
                shards.mapInArrow(
                    search_shards, "query_id bigint, vec_id bigint, score bigint"
                )
            )
        )
        block.destroy()
        return merged

    def _merged(self, shard_results: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= self.k)

    def _quantised(self, df: DataFrame) -> DataFrame:
        """Quantise to integers, stored as doubles because they may overflow a long. Doubles >= 2^52 need no floor."""
        scaled_expr = f"{self.scale} * double(x)"
        quantised_expr = f"if(abs({scaled_expr}) < {2**52}, double(floor({scaled_expr})), {scaled_expr})"
        valid_df = (
            df.select("vec_id", "embedding")
            .dropna()
            .filter("forall(embedding, x -> abs(x) < double('inf'))")
        )
        return valid_df.selectExpr(
            "bigint(vec_id) vec_id",
            f"transform(embedding, x -> {quantised_expr}) vector",
        )


class ShardIndex:
    """Inverted index with per-term bounds over a matrix of integer vectors, one row per candidate."""

    def __init__(self, vectors: np.ndarray):
        self.n_rows = len(vectors)
        self.by_term = np.ascontiguousarray(vectors.T)
        self.postings = [
            (np.flatnonzero(values), values[values != 0]) for values in self.by_term
        ]
        self.lowest, self.highest = self.by_term.min(1, initial=0), self.by_term.max(
            1, initial=0
        )

    def top(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` `allowed` rows, breaking ties by lowest index.

        Partial scores of the allowed rows must fit in 64 bits; those of other rows may overflow.
        """
        upper_bounds = query.astype(object) * np.where(
            query < 0, self.lowest, self.highest
        )
        terms = sorted(np.flatnonzero(query).tolist(), key=upper_bounds.__getitem__)
        cumulative_bounds = list(accumulate(upper_bounds[terms].tolist()))
        scores = np.zeros(self.n_rows, np.int64)
        seen = np.zeros(self.n_rows, bool)

        # Traverse terms by descending upper bound. As the threshold rises, fewer terms remain essential.
        threshold = -math.inf
        n_remaining = len(terms)
        n_non_essential = 0
        while n_remaining > n_non_essential:
            chunk_start = max(n_non_essential, n_remaining - math.ceil(len(terms) / 4))
            for term in terms[chunk_start:n_remaining]:
                rows, values = self.postings[term]
                scores[rows] += query[term] * values
                seen[rows] = True
            rows = np.flatnonzero(seen & allowed)
            threshold = max(
                threshold, self._kth_of_promising(query, rows, scores[rows], k)
            )
            n_remaining = chunk_start
            n_non_essential = bisect_left(cumulative_bounds, threshold)

        # Rows in no posting list score 0 and can still rank unless k rows are known to score higher.
        rows = np.flatnonzero(allowed & seen if threshold > 0 else allowed)
        scores = scores[rows]
        for position in reversed(range(n_remaining)):
            is_competitive = scores >= threshold - cumulative_bounds[position]
            rows, term = rows[is_competitive], terms[position]
            scores = scores[is_competitive] + query[term] * self.by_term[term, rows]
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _kth_of_promising(
        self, query: np.ndarray, rows: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> float:
        """Return a pruning threshold: the k-th highest full score among the top rows by partial score."""
        if len(rows) < k:
            return -math.inf
        n_trial_rows = min(TRIAL_FACTOR * k, len(rows))
        trial_rows = rows[
            np.argpartition(partial_scores, -n_trial_rows)[-n_trial_rows:]
        ]
        return np.sort(query @ self.by_term[:, trial_rows])[-k].item()


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` overflow-safe pairs, plus its top `k` pairs at risk of overflow."""
    ids = shard["vec_id"].to_numpy()
    vectors = dense_matrix(shard["vector"], np.float64)
    (int_vectors, norms), n_terms = _to_int64_with_norms(vectors), vectors.shape[1]
    index = ShardIndex(int_vectors)
    queries = dense_matrix(block["vector"], np.float64, n_terms)[:, :n_terms]
    results = [np.empty((3, 0), np.int64)]
    for query_id, query, int_query, query_norm in zip(
        block["vec_id"].to_pylist(),
        queries,
        *_to_int64_with_norms(queries),
        strict=True,
    ):
        allowed = ids != query_id
        is_safe = query_norm * norms < SAFE_NORM_PRODUCT
        rows, scores = index.top(int_query, allowed & is_safe, k)
        results.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
        if len(rows := np.flatnonzero(allowed & ~is_safe)):
            scores = [
                _checked_score(query_id, query, ids[row], vectors[row]) for row in rows
            ]
            top_indices = sorted(
                range(len(rows)), key=scores.__getitem__, reverse=True
            )[:k]
            results.append(
                np.stack([np.full(len(rows), query_id), ids[rows], scores])[
                    :, top_indices
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_int64_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return int64 vectors and their norms. A clipped vector is overflow-safe only with a zero vector."""
    clipped = vectors.clip(-SAFE_NORM_PRODUCT, SAFE_NORM_PRODUCT)
    return clipped.astype(np.int64), np.linalg.norm(clipped, axis=1)


def _checked_score(
    query_id: int, query: np.ndarray, vec_id: int, vector: np.ndarray
) -> int:
    """Score a pair with arbitrary-precision integers, raising if the result overflows 64 bits."""
    factors = np.column_stack([query, vector])[(query != 0) & (vector != 0)]
    score = (
        sum(int(a) * int(b) for a, b in factors.tolist())
        if np.isfinite(factors).all()
        else math.inf
    )
    if not -(2**63) <= score < 2**63:
        raise OverflowError(
            f"The score of query {query_id} and candidate {vec_id} does not fit in 64 bits"
        )
    return score


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of `shard_rows` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= shard_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:shard_rows]
            buffer = table[shard_rows:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
