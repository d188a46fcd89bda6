"""Validate cell recovery, suppression closure and protection against iterative and linear algebra references."""

from collections import defaultdict
from itertools import count

import numpy as np
import pytest

from jobtally.functions.codes import CELL_KEY
from jobtally.operators import bounds, disclosure, margins, protection
from jobtally.plans import sql
from tests.building import make_bridge_rows, make_df, read_rows, values
from tests.comparing import assert_same_rows, run_sql
from tests.running import run_jobs

CELL_SCHEMA = """year int, lvl int, area_type string, area_id string, naics string, jobs double, firms double,
    largest_firm bigint, public_jobs double"""


def index_by_cell_key(table):
    return {tuple(row[name] for name in CELL_KEY): row for row in table.to_pylist()}


@pytest.fixture(scope="module")
def results(spark, tables):
    solver_jobs = ["minimal_suppression", "suppressed_cell_bounds"]
    return run_jobs(
        spark, tables, ["recoverable_cells", "suppression_closure", *solver_jobs]
    )


@pytest.fixture(scope="module")
def cells(tables):
    measures, flags = (
        index_by_cell_key(run_sql(sql.build_statement(n), tables))
        for n in ("publication_cells", "suppression_strict")
    )
    return {key: row | flags[key] for key, row in measures.items()}


@pytest.fixture(scope="module")
def lines(tables, cells):
    """Return each additivity constraint as a map of cell key to coefficient: -1 for the total, 1 for its components."""
    parents = defaultdict(list)
    constraints = defaultdict(dict)
    for row in read_rows(tables, "area_bridge"):
        if row["area_type"] != "county":
            parents[row["state_fips"] + row["county_fips"]].append(row["area_id"])
    for key in cells:
        year, level, area_type, area_id, naics = key
        constraints[year, area_id][key] = 1 if level else -1
        for total_area_id in parents[area_id] if area_type == "county" else [area_id]:
            constraints[year, total_area_id, level, naics][key] = (
                1 if area_type == "county" else -1
            )
    return [constraint for constraint in constraints.values() if len(constraint) > 1]


def test_recovery_matches_iterative_reference(results, cells, lines):
    recovered_rounds = {
        key: None for key, cell in cells.items() if cell["final_suppression"]
    }
    for round_num in count(1):
        unknowns = [
            [key for key in constraint if recovered_rounds.get(key, 0) is None]
            for constraint in lines
        ]
        newly_recovered = {keys[0]: round_num for keys in unknowns if len(keys) == 1}
        if not newly_recovered:
            break
        recovered_rounds |= newly_recovered
    expected = [
        cells[key] | {"recovered_round": round_num}
        for key, round_num in recovered_rounds.items()
    ]
    assert_same_rows(results["recoverable_cells"].result(), expected)


def test_closure_matches_iterative_reference(results, cells, lines):
    def find_smallest_cell(keys):
        min_jobs = min(cells[key]["jobs"] for key in keys)
        return min(
            (key for key in keys if cells[key]["jobs"] <= min_jobs + 1e-9),
            key=lambda k: (-k[1], *k[2:]),
        )

    suppressed = {key: 0 for key, cell in cells.items() if cell["final_suppression"]}
    for round_num in count(1):
        exposed = [
            constraint
            for constraint in lines
            if sum(key in suppressed for key in constraint) == 1
        ]
        if not exposed:
            break
        suppressed |= {
            find_smallest_cell(
                [key for key in constraint if key not in suppressed]
            ): round_num
            for constraint in exposed
        }
    expected = [
        cell
        | {
            "hidden_round": suppressed.get(key),
            "final_jobs": None if key in suppressed else cell["jobs"],
        }
        for key, cell in cells.items()
    ]
    assert_same_rows(results["suppression_closure"].result(), expected)


def build_equations_by_block(suppressed_keys, constraints):
    """Return the suppressed cell keys and their constraint matrix for each (year, state) block."""
    keys, rows = defaultdict(list), defaultdict(list)
    for key in suppressed_keys:
        keys[key[0], key[3][:4]].append(key)
    for constraint in constraints:
        year, _, _, area_id, _ = next(iter(constraint))
        rows[year, area_id[:4]].append(
            [constraint.get(key, 0) for key in keys[year, area_id[:4]]]
        )
    return [
        (keys[block], np.array(matrix, float))
        for block, matrix in sorted(rows.items())
        if keys[block]
    ]


def has_nonnegative_solution(matrix, target):
    """Return whether Lawson-Hanson non-negative least squares fits the target with a near-zero residual."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(matrix.shape[1], bool)
    while (
        neg_gradient := np.where(
            passive_set, 0, matrix.T @ (target - matrix @ solution)
        )
    ).max() > 1e-7:
        passive_set[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros_like(solution)
            trial[passive_set] = np.linalg.lstsq(matrix[:, passive_set], target)[0]
            negative = trial < -1e-9
            if not negative.any():
                solution = trial
                break
            solution += (solution[negative] / (solution - trial)[negative]).min() * (
                trial - solution
            )
            passive_set &= solution > 1e-9
    return np.abs(target - matrix @ solution).max() < 1e-5


def test_protection_suppresses_all_sensitive_cells_and_preserves_published_values(
    results, cells
):
    actual = index_by_cell_key(results["minimal_suppression"].result())
    assert actual.keys() == cells.keys()
    for key, row in actual.items():
        assert (
            row["initial_suppression"]
            == cells[key]["initial_suppression"]
            == (row["protected"] is not None)
        )
        assert (row["protected"] is False) == (row["reason"] is not None)
        assert (
            row["final_suppression"]
            == row["initial_suppression"] + row["additional_suppression"]
        )
        assert row["final_jobs"] == (
            None if row["final_suppression"] else pytest.approx(cells[key]["jobs"])
        )


def test_protected_cells_cannot_be_derived_from_totals(results, lines):
    actual = index_by_cell_key(results["minimal_suppression"].result())
    for keys, matrix in build_equations_by_block(
        [k for k, row in actual.items() if row["final_suppression"]], lines
    ):
        determined = np.isclose(np.diag(np.linalg.pinv(matrix, 1e-9) @ matrix), 1)
        assert not [
            key
            for key, is_determined in zip(keys, determined)
            if is_determined and actual[key]["protected"]
        ]


def test_protected_cells_have_ten_percent_protection_interval(results, cells, lines):
    actual = index_by_cell_key(results["minimal_suppression"].result())
    blocks = build_equations_by_block(
        [key for key, row in actual.items() if row["final_suppression"]], lines
    )
    for keys, matrix in blocks[-3:]:
        true_jobs = np.array([cells[key]["jobs"] for key in keys])
        for idx in (idx for idx, key in enumerate(keys) if actual[key]["protected"]):
            augmented = np.vstack([matrix, np.eye(len(keys))[idx]])
            margin = max(true_jobs[idx] / 10, 1)
            for candidate in (true_jobs[idx] + margin, max(true_jobs[idx] - margin, 0)):
                assert has_nonnegative_solution(
                    augmented, np.append(matrix @ true_jobs, candidate)
                ), keys[idx]


def build_single_state_cells(spark, jobs, public=()):
    """Build cell and area bridge DataFrames for two or more counties by sectors 11, 12, ..., with all totals.

    Only the first county's first sector is sensitive.
    """
    jobs = np.array(jobs, float)
    rows = []
    for county_num, sector_jobs in [*enumerate(jobs, 1), (0, jobs.sum(0))]:
        for sector_num, value in [*enumerate(sector_jobs, 1), (0, sector_jobs.sum())]:
            area = ("county" if county_num else "state", f"0001{county_num:03d}")
            firms = 1 if (county_num, sector_num) == (1, 1) else 9
            public_jobs = value if (county_num, sector_num) in public else None
            rows.append(
                (
                    2020,
                    2 if sector_num else 0,
                    *area,
                    str(10 + sector_num),
                    value,
                    firms,
                    0,
                    public_jobs,
                )
            )
    bridge = [
        row
        for county_num in range(len(jobs))
        for row in make_bridge_rows(f"{county_num + 1:03d}", None)
    ]
    return make_df(spark, CELL_SCHEMA, rows), make_df(spark, "area_bridge", bridge)


def get_complementary_suppressions(protected_df):
    return values(protected_df.filter("additional_suppression"), "area_id", "naics")


def test_suppresses_minimum_cost_rectangle(spark):
    inputs = build_single_state_cells(
        spark, [[50, 900, 20], [800, 700, 600], [30, 500, 40]]
    )
    assert get_complementary_suppressions(protection.protect_cells(*inputs)) == [
        ("0001001", "13"),
        ("0001003", "11"),
        ("0001003", "13"),
    ]


def test_skips_state_solver_when_block_is_protected_at_county_level(spark, monkeypatch):
    def fail_if_called(margin, block):
        raise ValueError("solved again")

    monkeypatch.setattr(protection, "_protect_state", fail_if_called)
    protected_df = protection.protect_cells(
        *build_single_state_cells(spark, [[50, 90], [80, 70]])
    )
    assert get_complementary_suppressions(protected_df) == [
        ("0001001", "12"),
        ("0001002", "11"),
        ("0001002", "12"),
    ]
    assert values(
        protected_df.filter("initial_suppression"), "protected", "reason"
    ) == [(True, None)]


def test_public_cell_is_not_used_for_complementary_suppression(spark):
    inputs = build_single_state_cells(
        spark, [[50, 900, 20], [800, 700, 600], [30, 500, 40]], public=[(3, 3)]
    )
    assert ("0001003", "13") not in get_complementary_suppressions(
        protection.protect_cells(*inputs)
    )


def test_cell_derivable_from_public_values_is_flagged_unprotected(spark):
    inputs = build_single_state_cells(
        spark, [[50, 90], [80, 70]], public=[(2, 1), (0, 1)]
    )
    sensitive_df = protection.protect_cells(*inputs).filter("initial_suppression")
    assert values(sensitive_df, "protected", "reason") == [(False, "public figures")]


def test_states_sharing_a_region_are_solved_together(spark):
    areas = [
        ("county", "0001001", 5, 1),
        ("county", "0002001", 7, 9),
        ("region", "0002801", 12, 10),
    ]
    cells_df = make_df(
        spark,
        CELL_SCHEMA,
        [
            (2020, 2, area_type, area_id, "11", *counts, 0, None)
            for area_type, area_id, *counts in areas
        ],
    )
    bridge_df = make_df(
        spark,
        "area_bridge",
        [(state, "001", "region", "0002801", None) for state in ("0001", "0002")],
    )
    recoverable_df = margins.find_recoverable_cells(
        disclosure.suppress(cells_df), bridge_df
    )
    assert values(recoverable_df, "area_id", "recovered_round") == [("0001001", 1)]
    assert values(
        protection.protect_cells(cells_df, bridge_df),
        "area_id",
        "final_suppression",
        "reason",
    ) == [
        ("0001001", True, "region spans states"),
        ("0002001", True, None),
        ("0002801", False, None),
    ]


def test_counties_in_multi_state_region_provide_complementary_suppression(spark):
    cells_df, bridge_df = build_single_state_cells(spark, [[50, 90], [80, 70]])
    region_df = make_df(
        spark,
        "area_bridge",
        [("0001", county, "region", "0002801", None) for county in ("001", "002")],
    )
    suppressed_df = protection.protect_cells(
        cells_df, bridge_df.union(region_df)
    ).filter("final_suppression")
    assert values(suppressed_df, "protected") == [(True,), (None,), (None,), (None,)]


def test_bounds_for_suppressed_rectangle_and_fully_suppressed_table(spark):
    cells_df, bridge_df = build_single_state_cells(spark, [[50, 90], [80, 70]])

    def compute_bounds(publish_condition):
        masked_df = cells_df.selectExpr(
            "*", f"if({publish_condition}, jobs, NULL) AS final_jobs"
        )
        return values(
            bounds.compute_cell_bounds(masked_df, bridge_df),
            "area_id",
            "naics",
            "lower_bound",
            "upper_bound",
        )

    assert compute_bounds("lvl = 0 OR area_type = 'state'") == [
        ("0001001", "11", 0, 130),
        ("0001001", "12", 10, 140),
        ("0001002", "11", 0, 130),
        ("0001002", "12", 20, 150),
    ]
    assert compute_bounds("jobs != 50") == [("0001001", "11", 50, 50)]
    assert {row[2:] for row in compute_bounds("false")} == {(0, None)}


def test_undetermined_cells_are_solved_per_connected_component(spark, monkeypatch):
    cells_df, bridge_df = build_single_state_cells(
        spark,
        [[50, 90, 5, 5, 5], [80, 70, 5, 5, 5], [5, 5, 10, 20, 5], [5, 5, 30, 40, 5]],
    )
    original_solver = bounds._component_bounds

    def solve_rectangle(terms):
        if len(terms["cell"].unique()) != 4:
            raise ValueError("not one rectangle")
        return original_solver(terms)

    monkeypatch.setattr(bounds, "_component_bounds", solve_rectangle)
    in_rectangle = "(area_id < '0001003') = (naics < '13')"
    is_isolated = "area_id = '0001001'"
    is_suppressed = f"lvl = 2 AND area_type = 'county' AND if(naics = '15', {is_isolated}, {in_rectangle})"
    bounds_df = bounds.compute_cell_bounds(
        cells_df.selectExpr("*", f"if({is_suppressed}, NULL, jobs) AS final_jobs"),
        bridge_df,
    )
    assert [
        row[2:]
        for row in values(bounds_df, "area_id", "naics", "lower_bound", "upper_bound")
    ] == [
        *((0, 130), (10, 140), (5, 5), (0, 130), (20, 150)),
        *((0, 30), (0, 30), (10, 40), (30, 60)),
    ]


def test_bounds_are_feasible_and_tight(results, tables, cells, lines):
    flags = index_by_cell_key(run_sql(sql.build_statement("suppression_flags"), tables))
    actual = index_by_cell_key(results["suppressed_cell_bounds"].result())
    assert actual.keys() == {
        key
        for key, row in flags.items()
        if row["final_jobs"] is None and key[0] >= 2001
    }
    for keys, matrix in build_equations_by_block(
        actual, [constraint for constraint in lines if -1 in constraint.values()]
    )[-3:]:
        true_jobs = np.array([cells[key]["jobs"] for key in keys])
        floor = np.minimum(true_jobs, 0)

        def is_feasible(idx, value):
            augmented = np.vstack([matrix, np.eye(len(keys))[idx]])
            return has_nonnegative_solution(
                augmented, np.append(matrix @ (true_jobs - floor), value - floor[idx])
            )

        for idx, key in enumerate(keys):
            low = actual[key]["lower_bound"]
            high = actual[key]["upper_bound"]
            assert is_feasible(idx, low) and not is_feasible(idx, low - 0.01), key
            assert is_feasible(idx, 1e5 if high is None else high), key
            assert high is None or not is_feasible(idx, high + 0.01), key
