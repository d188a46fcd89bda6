"""Suppression audit: the bounds that can be inferred for each masked cell from all published totals.

Each bound is the optimum of a linear programme whose equality constraints are the margin lines defined in
``margins``. Cells recoverable by simple subtraction are eliminated first, using joins. The rest are split into
connected components, each solved with its own simplex tableau.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    expr,
    lit,
    nvl,
    posexplode,
    struct,
    to_json,
)

from jobtally.functions.codes import CELL_KEY
from jobtally.functions.numbers import EPSILON
from jobtally.operators.components import find_connected_components
from jobtally.operators.margins import LINE_COLUMNS, with_margin_lines
from jobtally.operators.partitioning import repartition_by_keys
from jobtally.storage.folders import materialize

_ZERO_TOLERANCE = 1e-6


def compute_cell_bounds(masked_cells: DataFrame, area_bridge: DataFrame) -> DataFrame:
    """Compute ``lower_bound`` and ``upper_bound`` for each cell with null ``final_jobs``; null means unbounded.

    Assumes an attacker knows the published jobs, the difference between each total and the sum of its parts,
    and that each cell is at least ``min(jobs, 0)``.
    """
    keyed_cells = with_margin_lines(masked_cells, area_bridge).withColumn(
        "cell", to_json(struct(*CELL_KEY))
    )
    cells = materialize(
        keyed_cells.selectExpr(
            *CELL_KEY,
            *LINE_COLUMNS,
            "cell",
            "is_total",
            "jobs",
            "final_jobs IS NULL AS hidden",
        )
    )
    terms = materialize(_build_constraint_terms(cells))
    unsolved_terms = _eliminate_solvable_cells(terms)
    roots = find_connected_components(unsolved_terms.select("cell", "line"))
    terms_with_root = unsolved_terms.join(
        roots, expr("cell = node"), "left"
    ).withColumn("root", nvl("root", "cell"))
    components = repartition_by_keys(terms_with_root, "root").groupBy("root")
    solved_bounds = components.applyInArrow(
        _component_bounds, "cell string, low double, high double"
    )
    constrained_cells = terms.select("cell", lit(True).alias("on_line")).distinct()
    bounds = (
        cells.filter("hidden")
        .join(constrained_cells, "cell", "left")
        .join(solved_bounds, "cell", "left")
        .selectExpr(
            *CELL_KEY,
            "nvl(low, if(on_line, jobs, least(jobs, 0))) AS low",
            "nvl(high, if(on_line, jobs, double('inf'))) AS high",
        )
    )
    return bounds.selectExpr(
        *CELL_KEY,
        f"if(abs(low) <= {_ZERO_TOLERANCE}, 0, low) AS lower_bound",
        f"if(abs(high) <= {_ZERO_TOLERANCE}, 0, nullif(high, double('inf'))) AS upper_bound",
    )


def _build_constraint_terms(cells: DataFrame) -> DataFrame:
    """Return each masked ``cell`` with its coefficient (``sign``) in each ``line`` that has both a total and parts."""
    terms = (
        cells.select("*", posexplode(array(*LINE_COLUMNS)).alias("place", "line"))
        .filter("line IS NOT NULL")
        .withColumns(
            {
                "line": concat_ws("|", "year", "line"),
                "sign": expr("if(is_total[place], -1, 1)"),
            }
        )
    )
    constraints = (
        terms.groupBy("line")
        .agg((F.min("sign") < F.max("sign")).alias("has_both"))
        .filter("has_both")
    )
    return (
        terms.filter("hidden")
        .join(constraints, "line", "left_semi")
        .select("cell", "line", "sign", "jobs")
    )


def _eliminate_solvable_cells(terms: DataFrame) -> DataFrame:
    """Iteratively remove cells that are the only unknown in a constraint, until none remain."""
    while True:
        unknown_counts = terms.groupBy("line").agg(
            count("*").alias("unknowns"), F.min("cell").alias("cell")
        )
        solvable_cells = materialize(
            unknown_counts.filter("unknowns = 1").select("cell")
        )
        if solvable_cells.isEmpty():
            return terms
        terms = materialize(terms.join(solvable_cells, "cell", "left_anti"))


def _component_bounds(terms: pa.Table) -> pa.Table:
    cells, first_indices, column_indices = np.unique(
        terms["cell"].to_numpy(), return_index=True, return_inverse=True
    )
    lines, row_indices = np.unique(terms["line"].to_numpy(), return_inverse=True)
    coefficients = np.zeros((len(lines), len(cells)))
    coefficients[row_indices, column_indices] = terms["sign"].to_numpy()
    jobs = terms["jobs"].to_numpy()[first_indices]
    min_jobs = np.minimum(jobs, 0)
    solver = _SimplexSolver(coefficients, coefficients @ (jobs - min_jobs))
    low, high = min_jobs + np.column_stack(
        [solver.span(index) for index in range(len(cells))]
    )
    return pa.table(
        {"cell": terms["cell"].take(first_indices), "low": low, "high": high}
    )


class _SimplexSolver:
    """Simplex solver for a feasible system ``Ax = b, x >= 0``. Uses Bland's rule to prevent cycling."""

    def __init__(self, coefficients: np.ndarray, rhs: np.ndarray) -> None:
        num_rows, self._width = coefficients.shape
        self._tableau = (
            np.column_stack([coefficients, rhs]) * np.where(rhs < 0, -1, 1)[:, None]
        )
        # Phase 1: each constraint starts with an artificial variable, pivoted out unless the constraint is redundant.
        self._basis = self._width + np.arange(num_rows)
        self._minimize(np.repeat([0.0, 1.0], [self._width, num_rows]))
        for row in np.flatnonzero(self._basis >= self._width):
            for column in np.flatnonzero(abs(self._tableau[row, :-1]) > EPSILON)[:1]:
                self._pivot(row, column)

    def span(self, column: int) -> np.ndarray:
        """Return the minimum and maximum feasible values of one variable."""
        cost = np.zeros(self._width + len(self._basis))
        cost[column] = 1
        return np.array([self._minimize(cost), -self._minimize(-cost)])

    def _minimize(self, cost: np.ndarray) -> float:
        tableau, basis = self._tableau, self._basis
        while True:
            cost_rows = np.flatnonzero(cost[basis])
            entering_columns = np.flatnonzero(
                cost[: self._width] - cost[basis[cost_rows]] @ tableau[cost_rows, :-1]
                < -EPSILON
            )
            if not len(entering_columns):
                return cost[basis] @ tableau[:, -1]
            candidate_rows = np.flatnonzero(tableau[:, entering_columns[0]] > EPSILON)
            if not len(candidate_rows):
                return -np.inf
            ratios = (
                tableau[candidate_rows, -1]
                / tableau[candidate_rows, entering_columns[0]]
            )
            min_ratio_rows = candidate_rows[ratios <= ratios.min() + EPSILON]
            self._pivot(
                min_ratio_rows[basis[min_ratio_rows].argmin()], entering_columns[0]
            )

    def _pivot(self, row: int, column: int) -> None:
        tableau = self._tableau
        pivot_row = tableau[row] / tableau[row, column]
        affected_rows = np.flatnonzero(tableau[:, column])
        tableau[affected_rows] -= np.outer(tableau[affected_rows, column], pivot_row)
        tableau[row], self._basis[row] = pivot_row, column
