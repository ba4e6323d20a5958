"""Pearson correlation matrices."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from shelfcast.operators.cells import cell_mean


def correlate_cells(
    cells: DataFrame, attributes: Sequence[str], label: str
) -> DataFrame:
    """Compute row-level correlations of numeric attributes and the label, using complete cases only.

    Returns `(x_name, y_name, correlation, n_rows)` for every ordered pair of columns. The diagonal is
    1. Off-diagonal correlations are null if either column is constant.
    """
    names = [*attributes, label]
    indices = range(len(names))
    complete_cells = (
        cells.withColumn(label, cell_mean())
        .dropna(subset=names)
        .selectExpr(
            "n_known", "spread", *(f"double(`{names[i]}`) AS v{i}" for i in indices)
        )
    )
    # Centre a constant column on its own value so that its deviations are exactly zero.
    means_sql = ", ".join(
        f"if(min(v{i}) = max(v{i}), min(v{i}), sum(v{i} * n_known) / sum(n_known))"
        for i in indices
    )
    cells_with_means = complete_cells.withColumn(
        "centre", complete_cells.selectExpr(f"array({means_sql})").scalar()
    )

    def build_co_moment_sql(i: int, j: int) -> str:
        within_cell = "spread" if names[i] == names[j] == label else "0"
        between_cells = f"n_known * (v{i} - centre[{i}]) * (v{j} - centre[{j}])"
        return f"sum({between_cells} + {within_cell}) AS m{i}_{j}"

    def build_entry_sql(i: int, j: int) -> str:
        suffix = f"{min(i, j)}_{max(i, j)}"
        correlation = (
            "1D"
            if i == j
            else f"try_divide(m{suffix}, sqrt(m{i}_{i}) * sqrt(m{j}_{j}))"
        )
        return f"struct('{names[i]}' x_name, '{names[j]}' y_name, {correlation} correlation, n_rows)"

    moments = cells_with_means.selectExpr(
        "coalesce(sum(n_known), 0) AS n_rows",
        *(
            build_co_moment_sql(i, j)
            for i, j in combinations_with_replacement(indices, 2)
        ),
    )
    entries_sql = ", ".join(build_entry_sql(i, j) for i, j in product(indices, indices))
    return moments.selectExpr(f"inline(array({entries_sql}))")
