"""Detect suppressed cells that can be recovered by subtraction from published totals, and apply secondary suppression.

A *line* is a total and its parts: all cells of one area, or a region or state cell and the matching cells of
its counties. Lines never span years or states, so each year and state forms a *block* that is solved
independently, in one shuffle regardless of the number of passes. Area numbers have three digits, so a state's
block is bounded by 1,000 areas times the number of sectors, regardless of the number of establishments.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, nvl

from jobtally.functions.codes import (
    AREA_KEY,
    CELL_KEY,
    CELL_KEY_SCHEMA,
    TOTAL_LEVEL,
    county_area_id,
    state_code,
)
from jobtally.functions.numbers import EPSILON
from jobtally.operators.cells import areas_nest_in_states
from jobtally.operators.components import find_connected_components
from jobtally.operators.partitioning import repartition_by_keys

LINE_COLUMNS = ("industry_line", "region_line", "state_line")
NOT_RECOVERED = -1

# Tiebreak order for equally small cells: most detailed level first, then by area and industry code.
_TIEBREAK_ORDER = [
    ("lvl", "descending"),
    *[(name, "ascending") for name in (*AREA_KEY, "naics")],
]


def find_recoverable_cells(suppressed: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return each suppressed cell with the subtraction pass that recovers it (``recovered_round``), or null."""
    passes = _compute_passes(suppressed, bridge, revealing_passes).filter("pass != 0")
    return passes.selectExpr(
        *CELL_KEY, f"nullif(pass, {NOT_RECOVERED}) AS recovered_round"
    )


def closure(suppressed: DataFrame, bridge: DataFrame) -> DataFrame:
    """Suppress the smallest published cell on each line with exactly one suppressed cell, until no such line remains.

    ``hidden_round`` is the pass that suppressed the cell: 0 if it was already suppressed, null if it stays published.
    """
    return _compute_passes(suppressed, bridge, hiding_passes).selectExpr(
        *CELL_KEY,
        f"nullif(pass, {NOT_RECOVERED}) AS hidden_round",
        f"if(pass = {NOT_RECOVERED}, jobs, NULL) AS final_jobs",
    )


def apply_suppression_closure(masked: DataFrame, bridge: DataFrame) -> DataFrame:
    """Apply ``closure`` for publication, also suppressing both or neither of a county and an area with equal values.

    Returns the cell key, ``jobs``, ``firms`` and the updated ``final_jobs``.
    """

    def suppress_block(block: pa.Table) -> dict[str, np.ndarray]:
        passes = hiding_passes(
            block,
            block["final_jobs"].is_null().to_numpy(),
            _find_equal_total_part_pairs(block),
        )
        return {"firms": block["firms"].to_numpy(), "hidden": passes != NOT_RECOVERED}

    cells = assign_blocks(masked, bridge).select(
        *CELL_KEY, *LINE_COLUMNS, "block", "is_total", "jobs", "firms", "final_jobs"
    )
    solved_cells = solve_blocks(cells, suppress_block, "firms double, hidden boolean")
    return solved_cells.selectExpr(
        *CELL_KEY, "jobs", "firms", "if(hidden, NULL, jobs) AS final_jobs"
    )


def assign_blocks(cells: DataFrame, bridge: DataFrame) -> DataFrame:
    """Apply ``with_margin_lines`` and add each cell's ``block``: its state, merged with any states that share an area."""
    cells = with_margin_lines(cells, bridge).withColumn("block", state_code("area_id"))
    if areas_nest_in_states(bridge):
        return cells
    components = find_connected_components(
        bridge.select("state_fips", state_code("area_id").alias("named_after"))
    )
    return cells.join(components, expr("block = node"), "left").withColumn(
        "block", nvl("root", "block")
    )


def with_margin_lines(cells: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add the IDs of each cell's lines (up to three), plus ``region`` and ``state`` for county cells.

    ``is_total`` holds one flag per line, indicating whether the cell is that line's total.
    """
    area_types = ("region", "state")
    parent_areas = bridge.groupBy(county_area_id().alias("county")).agg(
        *[
            expr(f"min(if(area_type = '{area_type}', area_id, NULL)) AS {area_type}")
            for area_type in area_types
        ]
    )
    area_line_exprs = [
        f"concat(if(area_type = '{area_type}', area_id, {area_type}), '|{area_type}|', lvl, '|', naics) AS {area_type}_line"
        for area_type in area_types
    ]
    with_parents = cells.join(
        parent_areas, expr("area_type = 'county' AND area_id = county"), "left"
    )
    is_total_expr = f"array(lvl = {TOTAL_LEVEL}, area_type = 'region', area_type = 'state') AS is_total"
    return with_parents.selectExpr(
        "*",
        "concat(area_id, '|', area_type) AS industry_line",
        *area_line_exprs,
        is_total_expr,
    )


def solve_blocks(
    cells: DataFrame,
    solver: Callable[[pa.Table], dict[str, np.ndarray]],
    added_schema: str,
) -> DataFrame:
    """Run ``solver`` on each year and ``block``, returning the cell key, ``jobs`` and the solver's columns.

    ``solver`` receives the block's cells in tiebreak order and returns the columns declared in ``added_schema``.
    """

    def sort_and_solve(block: pa.Table) -> pa.Table:
        block = block.sort_by(_TIEBREAK_ORDER)
        return pa.table(
            {name: block[name] for name in (*CELL_KEY, "jobs")} | solver(block)
        )

    blocks = repartition_by_keys(
        cells.withColumn("block", concat("year", "block")), "block"
    ).groupBy("block")
    return blocks.applyInArrow(
        sort_and_solve, f"{CELL_KEY_SCHEMA}, jobs double, {added_schema}"
    )


def revealing_passes(block: pa.Table, hidden: np.ndarray) -> np.ndarray:
    """Return the pass that recovers each cell: 0 if it is published, ``NOT_RECOVERED`` if it stays unknown."""
    cell_indices, line_ids = _get_line_memberships(block)
    passes = np.where(hidden, NOT_RECOVERED, 0).astype(np.int32)
    for pass_number in count(1):
        is_unknown = passes[cell_indices] == NOT_RECOVERED
        is_recoverable = is_unknown & (np.bincount(line_ids, is_unknown)[line_ids] == 1)
        if not is_recoverable.any():
            return passes
        passes[cell_indices[is_recoverable]] = pass_number


def hiding_passes(
    block: pa.Table, hidden: np.ndarray, pairs: np.ndarray | None = None
) -> np.ndarray:
    """Return the pass that suppresses each cell: 0 if already suppressed, ``NOT_RECOVERED`` if it can be published.

    Each row of ``pairs`` defines an additional two-cell line.
    """
    cell_indices, line_ids = _get_line_memberships(block)
    if pairs is not None:
        pair_line_ids = line_ids.max(initial=0) + 1 + np.arange(len(pairs))
        cell_indices = np.append(cell_indices, pairs)
        line_ids = np.append(line_ids, pair_line_ids.repeat(2))
    jobs = block["jobs"].to_numpy()[cell_indices]
    passes = np.where(hidden, 0, NOT_RECOVERED).astype(np.int32)
    for pass_number in count(1):
        is_published = passes[cell_indices] == NOT_RECOVERED
        is_candidate = is_published & (
            np.bincount(line_ids, ~is_published)[line_ids] == 1
        )
        if not is_candidate.any():
            return passes
        min_jobs_by_line = np.full(line_ids.max() + 1, np.inf)
        np.minimum.at(min_jobs_by_line, line_ids[is_candidate], jobs[is_candidate])
        is_smallest = is_candidate & (jobs <= min_jobs_by_line[line_ids] + EPSILON)
        _, first_per_line = np.unique(line_ids[is_smallest], return_index=True)
        passes[cell_indices[is_smallest][first_per_line]] = pass_number


def get_total_part_indices(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line number, total's row index and part's row index for each part of a line that has a total."""
    line_ids = _get_line_numbers(block)
    is_total = np.asarray(block["is_total"].combine_chunks().flatten()).reshape(
        line_ids.shape
    )
    total_idx_by_line = np.full(line_ids.max() + 1, -1)
    total_idx_by_line[line_ids[is_total]] = np.nonzero(is_total)[0]
    is_part = (line_ids >= 0) & ~is_total & (total_idx_by_line[line_ids] >= 0)
    return (
        line_ids[is_part],
        total_idx_by_line[line_ids[is_part]],
        np.nonzero(is_part)[0],
    )


def _find_equal_total_part_pairs(block: pa.Table) -> np.ndarray:
    """Return (total, part) row index pairs that belong to different areas but have equal jobs and firms."""
    _, total_idx, part_idx = get_total_part_indices(block)
    jobs, firms, area_ids = (
        block[name].to_numpy() for name in ("jobs", "firms", "area_id")
    )
    is_equal = (abs(jobs[total_idx] - jobs[part_idx]) <= EPSILON) & (
        abs(firms[total_idx] - firms[part_idx]) <= EPSILON
    )
    return np.column_stack([total_idx, part_idx])[
        is_equal & (area_ids[total_idx] != area_ids[part_idx])
    ]


def _get_line_numbers(block: pa.Table) -> np.ndarray:
    """Dictionary-encode the line columns into a matrix of line numbers, with one row per cell and -1 for null."""
    line_names = pa.concat_arrays(
        [block[name].combine_chunks() for name in LINE_COLUMNS]
    )
    return (
        line_names.dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
        .reshape(len(LINE_COLUMNS), -1)
        .T
    )


def _get_line_memberships(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of cell indices and line numbers, in cell order, for lines with two or more cells."""
    line_matrix = _get_line_numbers(block)
    cell_indices = np.nonzero(line_matrix >= 0)[0]
    line_ids = line_matrix[line_matrix >= 0]
    has_multiple_cells = np.bincount(line_ids)[line_ids] > 1
    return cell_indices[has_multiple_cells], line_ids[has_multiple_cells]


def _compute_passes(
    suppressed: DataFrame,
    bridge: DataFrame,
    pass_func: Callable[[pa.Table, np.ndarray], np.ndarray],
) -> DataFrame:
    return solve_blocks(
        assign_blocks(suppressed, bridge).select(
            *CELL_KEY, *LINE_COLUMNS, "block", "jobs", "final_suppression"
        ),
        lambda block: {"pass": pass_func(block, block["final_suppression"].to_numpy())},
        "pass int",
    )
