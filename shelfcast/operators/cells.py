"""Aggregation of rows into cells: one row per distinct combination of attribute values.

A cell stores `n_rows` and the label's `n_known` (non-null count), `total` (sum) and `spread` (sum of
squared deviations from the cell mean). These are sufficient statistics for computing means,
correlations, least-squares fits and squared errors exactly. The number of cells is bounded by the
cardinality of the attributes, regardless of the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CellTotals:
    """Summary statistics of a cell table's labelled source rows. With no rows, all but the counts are None."""

    n_rows: int
    n_cells: int
    mean: float | None
    tss: float | None
    within_cells: float | None

    def rmse(self, rss: float | None) -> float | None:
        """Convert a residual sum of squares to root mean squared error."""
        return None if rss is None else math.sqrt(rss / self.n_rows)

    def r2(self, rss: float | None) -> float | None:
        """Return the coefficient of determination, or None if the label is constant."""
        return 1 - rss / self.tss if self.tss else None


def aggregate_to_cells(
    df: DataFrame, attributes: Sequence[str], label: str
) -> DataFrame:
    """Aggregate rows into cells. `total` and `spread` are null for cells with no labels."""
    return df.groupBy(*attributes).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count(`{label}`) AS n_known"),
        F.expr(f"sum(`{label}`) AS total"),
        F.expr(f"var_pop(`{label}`) * count(`{label}`) AS spread"),
    )


def roll_up_cells(cells: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Roll up cells to a coarser grain, equivalent to running `aggregate_to_cells` on the source rows."""
    between_ss_sql = "sum(try_divide(pow(total, 2), n_known)) - try_divide(pow(sum(total), 2), sum(n_known))"
    means_equal_sql = (
        "min(try_divide(total, n_known)) = max(try_divide(total, n_known))"
    )
    return cells.groupBy(*attributes).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_known) AS n_known"),
        F.expr("sum(total) AS total"),
        F.expr(f"sum(spread) + if({means_equal_sql}, 0, {between_ss_sql}) AS spread"),
    )


def filter_labelled(cells: DataFrame) -> DataFrame:
    """Return the cells with at least one non-null label."""
    return cells.filter("n_known > 0")


def cell_mean() -> Column:
    """Return an expression for a cell's mean label."""
    return F.expr("try_divide(total, n_known)")


def squared_error(prediction: Column) -> Column:
    """Return an aggregate expression for the row-level sum of squared errors of a per-cell prediction."""
    return F.sum(
        F.col("spread") + F.col("n_known") * F.pow(cell_mean() - prediction, 2)
    )


def cell_totals(cells: DataFrame) -> CellTotals:
    """Summarise a cell table. The mean is computed first to keep the sum of squares numerically stable."""
    cells = filter_labelled(cells)
    mean = F.expr("try_divide(sum(total), sum(n_known))")
    cells_with_mean = cells.withColumn("_mean", cells.select(mean).scalar())
    stats = cells_with_mean.select(
        F.expr("coalesce(sum(n_known), 0)"),
        F.count("*"),
        mean,
        squared_error(F.col("_mean")),
        F.sum("spread"),
    )
    return CellTotals(*stats.first())
