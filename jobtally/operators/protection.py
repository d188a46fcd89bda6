"""Complementary cell suppression, so that published totals cannot be combined to narrow down a suppressed value.

A table of industries by nested areas is a flow network (Cox, "Network Models for Complementary Cell
Suppression", 1995): jobs flow from the state's sectors down to the counties and back up through the totals,
and each cell is one arc. An attacker cannot rule out an alternative value for a cell if and only if the
difference can be routed around cycles of suppressed cells without making any of them negative.

Finding the minimum-cost set of such cells is NP-hard. As in Castro, "A Shortest-Paths Heuristic for
Statistical Data Protection in Positive Tables" (2007), each sensitive cell uses the cheapest cycles given
the existing suppressions. Each complementary cell is then unsuppressed if it is redundant or can be
replaced by cheaper cells.

Spark builds the network and solves it in two passes. The first protects cells using only counties in the
same region, in many small blocks. The second searches the full state block, as described in ``margins``,
only for the sensitive cells that remain unprotected.
"""

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    nvl,
    when,
)

from jobtally.functions.codes import CELL_KEY, STATEWIDE, TOTAL_LEVEL, state_code
from jobtally.functions.numbers import EPSILON
from jobtally.operators.disclosure import (
    STANDARD_RULE,
    SuppressionRule,
    flag_primary_suppression,
)
from jobtally.operators.margins import (
    LINE_COLUMNS,
    NOT_RECOVERED,
    hiding_passes,
    assign_blocks,
    solve_blocks,
)
from jobtally.storage.folders import materialize

# Traversing an already suppressed cell has near-zero cost.
_SUPPRESSED_CELL_COST = 1e-6

# Maps cell index to its change in value in an alternative table with the same published values.
Shifts = dict[int, float]


def protect_cells(
    cells_df: DataFrame,
    bridge_df: DataFrame,
    rule: SuppressionRule = STANDARD_RULE,
    margin: float = 0.1,
) -> DataFrame:
    """Suppress sensitive publication cells and the low-cost complementary cells needed to protect them.

    The published values are then consistent with every sensitive cell being higher or lower by the fraction
    ``margin`` and by at least one job. ``protected`` is null for other cells. Where it is false, ``reason``
    gives the cause: the margin holds within the release but not against another agency's ``public figures``,
    the cell's ``region spans states`` and its total cannot be shifted, or a ``total is missing``.
    """
    arcs_df = materialize(
        _build_arcs(flag_primary_suppression(cells_df, rule), bridge_df, rule)
    )
    # County totals are costly to suppress, so defer them to the second pass, which may find a cheaper option.
    county_arcs_df = arcs_df.filter(
        f"area_type = 'county' AND neighbours IS NOT NULL AND (lvl != {TOTAL_LEVEL} OR risky)"
    )
    county_arcs_df = county_arcs_df.withColumns(
        {"block": col("neighbours"), "hidden": col("risky"), "open": col("risky")}
    )
    first_pass_df = solve_blocks(
        county_arcs_df, partial(_protect_region, margin), "hidden boolean, open boolean"
    ).drop("jobs")
    merged_df = arcs_df.join(first_pass_df, list(CELL_KEY), "left").withColumns(
        {name: nvl(name, "risky") for name in ("hidden", "open")}
    )
    finished_df, pending_df = _split_finished_blocks(materialize(merged_df))
    second_pass_df = solve_blocks(
        pending_df,
        partial(_protect_state, margin),
        "risky boolean, hidden boolean, reason string",
    )
    return second_pass_df.unionByName(finished_df, allowMissingColumns=True).selectExpr(
        *CELL_KEY,
        "risky AS initial_suppression",
        "hidden AND NOT risky AS additional_suppression",
        "hidden AS final_suppression",
        "if(hidden, NULL, jobs) AS final_jobs",
        "if(risky, reason IS NULL, NULL) AS protected",
        "reason",
    )


def _split_finished_blocks(cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into finished blocks and blocks with an unprotected cell or a line with only one suppression."""
    block_key = concat("year", "block")
    suppressed_df = cells_df.filter("hidden").select(
        block_key.alias("unfinished"),
        "open",
        explode(array(*LINE_COLUMNS)).alias("line"),
    )
    lines_df = suppressed_df.groupBy("unfinished", "line").agg(
        (bool_or("open") | (count("line") == 1)).alias("exposed")
    )
    pending_blocks_df = materialize(
        lines_df.filter("exposed").select("unfinished").distinct()
    )
    join_condition = block_key.eqNullSafe(col("unfinished"))
    return cells_df.join(pending_blocks_df, join_condition, "left_anti"), cells_df.join(
        pending_blocks_df, join_condition, "left_semi"
    )


def _build_arcs(
    flagged_df: DataFrame, bridge_df: DataFrame, rule: SuppressionRule
) -> DataFrame:
    """Return each cell with the two endpoints of its arc in ``ends``.

    In a multi-state region, each state's counties attach to a separate parent node, so shifts among them
    change neither the region total nor a state total.
    """
    out_of_state_df = bridge_df.filter(
        (col("area_type") == "region") & (state_code("area_id") != col("state_fips"))
    )
    multi_state_df = out_of_state_df.select(col("area_id").alias("spanning")).distinct()
    is_county = col("area_type") == "county"
    is_total = col("lvl") == TOTAL_LEVEL
    spans_states = col("spanning").isNotNull()
    parent_area = (
        when(is_county & spans_states, concat_ws("@", "region", state_code("area_id")))
        .when(is_county, coalesce("region", "state"))
        .when(
            col("area_type") == "region", concat(state_code("area_id"), lit(STATEWIDE))
        )
    )
    upper_node = coalesce(
        concat(parent_area, lit("|"), "naics"), concat("area_id", lit("/top"))
    )
    lower_node = when(is_county, col("area_id")).otherwise(
        concat_ws("|", "area_id", "naics")
    )
    with_blocks_df = assign_blocks(flagged_df, bridge_df).join(
        multi_state_df, expr("spanning = coalesce(region, area_id)"), "left"
    )
    return with_blocks_df.select(
        *CELL_KEY,
        *LINE_COLUMNS,
        "jobs",
        "block",
        parent_area.alias("neighbours"),
        when(spans_states, "region spans states")
        .otherwise("total is missing")
        .alias("obstacle"),
        col("initial_suppression").alias("risky"),
        rule.is_public().eqNullSafe(True).alias("public"),
        when(is_total, array(lower_node, upper_node))
        .otherwise(array(upper_node, lower_node))
        .alias("ends"),
    )


class _SuppressionNetwork:
    """Flow network for one block, with one arc per cell and a mutable set of suppressed cells."""

    def __init__(self, block: pa.Table) -> None:
        nodes = block["ends"].combine_chunks().flatten().dictionary_encode()
        self.ends = nodes.indices.to_numpy().reshape(-1, 2).tolist()
        self.jobs = block["jobs"].to_numpy().clip(0).tolist()
        self.hidden = set()
        self._exits = [{} for _ in range(len(nodes.dictionary))]
        for cell, hidden in enumerate(block["hidden"].to_numpy()):
            self.set_hidden(cell, hidden)

    def set_hidden(self, cell: int, hidden: bool) -> None:
        """Suppress or unsuppress a cell and update the cost of its arc."""
        (self.hidden.add if hidden else self.hidden.discard)(cell)
        arc_cost = _SUPPRESSED_CELL_COST if hidden else self.jobs[cell] + 1
        tail, head = self.ends[cell]
        self._exits[tail][cell], self._exits[head][cell] = (head, 1, arc_cost), (
            tail,
            -1,
            arc_cost,
        )

    def absorb(
        self,
        shifts: Shifts,
        cell: int,
        delta: float,
        fixed: set[int],
        excluded: set[int],
        budget: float = math.inf,
    ) -> Shifts | None:
        """Return ``shifts`` with ``delta`` added to ``cell``, offset by cheap cells not in ``fixed`` or ``excluded``."""
        target, start = self.ends[cell] if delta > 0 else reversed(self.ends[cell])
        shifts, remaining = defaultdict(float, shifts), abs(delta)
        shifts[cell] += delta
        while remaining > EPSILON:
            path = self._cheapest_path(
                start, target, (fixed, excluded), shifts, remaining, budget
            )
            if not path:
                return None
            amount = min(
                [
                    remaining,
                    *(self.jobs[arc] + shifts[arc] for arc, sign in path if sign < 0),
                ]
            )
            for arc, sign in path:
                shifts[arc] += sign * amount
            remaining -= amount
        return {arc: shift for arc, shift in shifts.items() if abs(shift) > EPSILON}

    def _cheapest_path(
        self,
        start: int,
        target: int,
        forbidden: tuple[set[int], set[int]],
        shifts: Shifts,
        amount: float,
        budget: float,
    ) -> list[tuple[int, int]]:
        """Run Dijkstra's algorithm. Cells can increase freely but not go negative, so decreasing small ones costs more."""
        best_cost = defaultdict(lambda: budget)
        predecessors = {}
        queue = [(0.0, start)]
        best_cost[start] = 0.0
        while queue and queue[0][0] + _SUPPRESSED_CELL_COST < best_cost[target]:
            cost, node = heapq.heappop(queue)
            if cost > best_cost[node]:
                continue
            for arc, (neighbour, sign, arc_cost) in self._exits[node].items():
                if (
                    sign < 0
                    and (capacity := self.jobs[arc] + shifts.get(arc, 0)) < amount
                ):
                    arc_cost = (
                        arc_cost * amount / capacity if capacity > EPSILON else math.inf
                    )
                if (
                    cost + arc_cost < best_cost[neighbour]
                    and arc not in forbidden[0]
                    and arc not in forbidden[1]
                ):
                    best_cost[neighbour], predecessors[neighbour] = cost + arc_cost, (
                        node,
                        arc,
                        sign,
                    )
                    heapq.heappush(queue, (cost + arc_cost, neighbour))
        path = []
        while target in predecessors:
            target, arc, sign = predecessors[target]
            path.append((arc, sign))
        return path


@dataclass(eq=False)
class _ProtectionCover:
    """Proof that a sensitive cell could take another value: ``shifts`` that leave the ``fixed`` cells unchanged."""

    cell: int
    fixed: set[int]
    shifts: Shifts


# Maps each cell to the covers that use it, in insertion order.
CoversByCell = dict[int, dict[_ProtectionCover, None]]


def _protect_region(margin: float, block: pa.Table) -> dict[str, np.ndarray]:
    suppressed, failures = _find_complementary_cells(
        block, margin, [set(np.flatnonzero(block["public"]).tolist())]
    )
    return {"hidden": suppressed, "open": failures > 0}


def _protect_state(margin: float, block: pa.Table) -> dict[str, np.ndarray]:
    suppressed, failures = _find_complementary_cells(
        block, margin, [set(np.flatnonzero(block["public"]).tolist()), set()]
    )
    reason = pa.array(
        np.choose(failures, [None, "public figures", block["obstacle"].to_numpy()]),
        pa.string(),
    )
    # Even a cell that lies on no cycle must not be the only suppressed cell on a line.
    return {
        "risky": block["risky"],
        "hidden": hiding_passes(block, suppressed) != NOT_RECOVERED,
        "reason": reason,
    }


def _find_complementary_cells(
    block: pa.Table, margin: float, fixed_sets: list[set[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suppression mask protecting the ``open`` cells, and how many ``fixed_sets`` failed for each cell."""
    network = _SuppressionNetwork(block)
    suppressed = block["hidden"].to_numpy().copy()
    largest_first = np.argsort(-block["jobs"].to_numpy(), kind="stable")
    failures = np.zeros(len(block), int)
    covers_by_cell = defaultdict(dict)

    for cell in largest_first[block["open"].to_numpy()[largest_first]].tolist():
        protection_level = max(margin * network.jobs[cell], 1)
        for delta in (protection_level, -min(protection_level, network.jobs[cell])):
            for attempt, fixed in enumerate(fixed_sets, 1):
                if (
                    shifts := network.absorb({}, cell, delta, fixed, {cell})
                ) is not None:
                    _lead(_ProtectionCover(cell, fixed, {}), shifts, covers_by_cell)
                    for arc in shifts:
                        network.set_hidden(arc, True)
                    break
                failures[cell] = max(failures[cell], attempt)

    for cell in largest_first[~suppressed[largest_first]].tolist():
        if cell in network.hidden:
            _unsuppress_if_cheaper(network, covers_by_cell, cell)
    suppressed[[arc for arc, covers in covers_by_cell.items() if covers]] = True
    return suppressed, failures


def _lead(
    cover: _ProtectionCover, shifts: Shifts, covers_by_cell: CoversByCell
) -> None:
    """Replace a cover's shifts and reindex it under the cells it now uses."""
    for arc in cover.shifts:
        del covers_by_cell[arc][cover]
    for arc in shifts:
        covers_by_cell[arc][cover] = None
    cover.shifts = shifts


def _unsuppress_if_cheaper(
    network: _SuppressionNetwork, covers_by_cell: CoversByCell, cell: int
) -> None:
    """Unsuppress a complementary cell if all covers that use it can be rerouted while suppressing fewer jobs."""
    newly_suppressed = []
    savings = network.jobs[cell] + 0.5
    rerouted_shifts = {}
    for cover in covers_by_cell[cell]:
        new_shifts = network.absorb(
            cover.shifts,
            cell,
            -cover.shifts[cell],
            cover.fixed,
            {cell, cover.cell},
            savings,
        )
        for arc in [arc for arc in new_shifts or () if arc not in network.hidden]:
            newly_suppressed.append(arc)
            network.set_hidden(arc, True)
            savings -= network.jobs[arc] + 1
        if new_shifts is None or savings < 0:
            for arc in newly_suppressed:
                network.set_hidden(arc, False)
            return
        rerouted_shifts[cover] = new_shifts
    network.set_hidden(cell, False)
    for cover, new_shifts in rerouted_shifts.items():
        _lead(cover, new_shifts, covers_by_cell)
