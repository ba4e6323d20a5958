"""Uniform sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.workspace import materialize

HASH_HEX_DIGITS = 32


def sample_exact(
    df: DataFrame,
    size: int,
    key: str,
    seed: int,
    n_rows: int | None = None,
    deviations: float = 5.0,
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if there are at most `size`.

    Selects the rows with the lowest MD5 hashes of ``<seed>:<key>``. With a unique `key`, the sample
    is independent of partitioning and row order, and a smaller size yields a subset.

    Hashes are uniform, so the cutoff is known to within a few standard `deviations`. Rows well
    below it are kept without sorting; only the O(sqrt(size)) rows in the margin around it are
    ranked. If the cutoff falls outside the margin, sampling is retried with a wider margin.
    Pass `n_rows` if the row count is already known.
    """
    if size < 0 or deviations <= 0:
        raise ValueError("size must not be negative, and deviations must be positive")
    n_rows = df.count() if n_rows is None else n_rows
    if size >= n_rows:
        return df
    row_hash = F.col("_lot")
    hashed_df = df.withColumn("_lot", F.md5(F.concat_ws(":", F.lit(seed), key)))
    margin = deviations * (math.sqrt(size) + 1)
    while True:
        low = _hash_threshold((size - margin) / n_rows)
        high = _hash_threshold((size + margin) / n_rows)
        candidates_df = materialize(hashed_df.filter(row_hash < high))
        n_accepted, n_candidates = candidates_df.select(
            F.count_if(row_hash < low), F.count("*")
        ).first()
        if n_accepted <= size <= n_candidates:
            boundary_df = (
                candidates_df.filter(row_hash >= low)
                .orderBy(row_hash, key)
                .limit(size - n_accepted)
            )
            return (
                candidates_df.filter(row_hash < low)
                .unionByName(boundary_df)
                .drop("_lot")
            )
        margin *= 4


def _hash_threshold(fraction: float) -> str:
    """Return the string threshold below which `fraction` of all hex digests sort."""
    above_max_hash = "g"
    if fraction >= 1:
        return above_max_hash
    return f"{int(max(fraction, 0) * 16**HASH_HEX_DIGITS):0{HASH_HEX_DIGITS}x}"
