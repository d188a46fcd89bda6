"""Random input tables full of nulls, copies, ties, stray codes and damaged files. Everything is made up.

They keep only the guarantees that the README lists for the inputs.
"""

import csv
import io
import json
import random
import zipfile
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from jobtally.operators.farm import HIRED_WORKERS, OPERATOR_WORDING
from jobtally.sources.archives import STANDARD_FIELDS
from jobtally.sources.extracts import FIELDS as EXTRACT_FIELDS
from tests.building import arrow_schema, county_areas, download, industry, write_tables

STATES = ("0001", "0002")
COUNTIES = ("001", "003", "005", "014")
CODES = ("111110", "111120", "112110", "161110", "351110", "371110", "381110")
TEXTS = (
    None,
    "",
    "NA",
    " x ",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "é😀",
    "Mill",
    "mill",
)
NUMBERS = ("1", "25", "2.5", "-3", "1e3", "", "NA", "n/a", "*", "NaN", "7d")


def write_messy_tables(folder: Path, seed: int) -> None:
    """Store one random set of all input tables."""
    dice = _Dice(seed)
    reports = _reports(dice)
    write_tables(
        folder,
        payroll_quarters=dice.with_copies(reports),
        payroll_legacy=dice.with_copies(_legacy(dice, reports)),
        proprietor_survey=dice.with_copies(_proprietors(dice)),
        public_annual=_public(dice),
        industry_tree=_tree(dice),
        area_bridge=_bridge(dice),
        series_points=dice.with_copies(_points(dice)),
        series_catalog=dice.with_copies(_catalog()),
        farm_census=dice.with_copies(_farm(dice)),
        population_ages=_population(dice),
        county_measures=_measures(dice),
        source_files=[
            make(dice, n)
            for n in range(30)
            for make in (_archive, _extract, _answer, _farm_answer)
        ],
    )


def zipped(members: dict[str, bytes | str]) -> bytes:
    """A ZIP archive of the given members."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return content.getvalue()


class _Dice(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def amount(self, high: int, missing: float = 0.08):
        return (
            None
            if self.random() < missing
            else self.pick(0, 1, 2, *[self.randint(0, high)] * 6)
        )

    def some(self, share: float, *axes) -> list[tuple]:
        return [combination for combination in product(*axes) if self.random() < share]

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + rows[::7] + rows[::21], len(rows) + len(rows[::7]) + len(rows[::21])
        )

    def moment(self) -> datetime:
        return datetime(self.pick(2023, 2024, 2024, 2025), self.pick(1, 7, 10), 1)

    def place(self) -> dict:
        return {
            "state_fips": self.pick(*STATES),
            "naics": self.pick(*CODES, *CODES, None, "11111", " 111110"),
            "own_code": self.pick(*"555555555512340", None),
            "cnty": self.pick(*COUNTIES, *["001"] * 6, "900", "999", None),
        }

    def csv(self, header: list[str], rows: list[list]) -> bytes:
        text = io.StringIO()
        ragged = [self.pick(*[row] * 12, row[:3], [*row, "extra"], []) for row in rows]
        csv.writer(text, lineterminator=self.pick("\n", "\r\n")).writerows(
            [header, *ragged]
        )
        return text.getvalue().encode(self.pick("utf-8", "utf-8-sig"))


def _reports(dice: _Dice) -> list[dict]:
    return [
        {
            "report_id": number,
            "received_at": dice.moment(),
            "year": dice.pick(2013, 2017, 2019, 2020, 2021, 2022, 2023, 2024, 2030),
            "quarter": dice.pick(*[1, 2, 3, 4] * 4, 0, 5, None),
            "ein": dice.pick(
                None,
                f"E{account // 3}",
                f"E{account // 3}",
                f"X{dice.randrange(20_000)}",
            ),
            "ui_acct_num": f"{account:03d}",
            "run": dice.pick(None, "", "1"),
            **{
                name: dice.pick(*TEXTS)
                for name in ("lglnm", "trdnm", "pl_add1", "pl_add2", "pl_zip")
            },
            **(_Dice(account) if dice.random() < 0.8 else dice).place(),
            **{name: dice.amount(40, 0.03) for name in ("m1emp", "m2emp", "m3emp")},
            "latitude": dice.pick(None, dice.random() * 1e-5),
            "total_wages": dice.pick(-500, *[dice.amount(10**10)] * 9),
            "tax_wages": dice.amount(900, 0.5),
        }
        for number, account in enumerate(dice.choices(range(150), k=4000))
    ]


def _legacy(dice: _Dice, reports: list[dict]) -> list[dict]:
    older = [
        {
            "equisesakey": str(dice.randrange(40)),
            "year": dice.pick(2000, 2005, 2006, 2006, 2013),
            **dice.place(),
            "lglname": dice.pick(None, "Mill"),
            "avg_emp": dice.pick(
                None, Decimal("0.5"), Decimal("2.5"), Decimal(dice.randrange(900)) / 100
            ),
            "total_wages": dice.amount(5),
        }
        for _ in range(900)
    ]
    # Older records that repeat a report exactly, if that is its establishment's only one in the year.
    for row in reports:
        months = [row["m1emp"], row["m2emp"], row["m3emp"]]
        if row["year"] == 2013 and (None in months or sum(months) % 3 == 0):
            same = {
                "equisesakey": row["ui_acct_num"] + (row["run"] or ""),
                "lglname": row["lglnm"],
                "trdname": row["trdnm"],
                "pl_add1": ", ".join(
                    part
                    for part in (row["pl_add1"], row["pl_add2"])
                    if part is not None
                ),
                "avg_emp": None if None in months else Decimal(sum(months)) / 12,
            }
            older.append(row | same)
    return older


def _proprietors(dice: _Dice) -> list[tuple]:
    last = dice.pick(2023, 2023, 2022, 2018)
    codes = ("00", "10", "11", "16", "35", "37-38", "111", "371", "1111", "zz")
    keys = dice.some(
        0.6, (1999, *range(2015, last + 1)), STATES, (*COUNTIES, "999"), codes
    )
    keys += dice.some(0.3, [last + 1], STATES, (*COUNTIES, "999"), ["00"])
    return [
        (
            *key,
            dice.amount(4),
            dice.pick(None, "D", ""),
            dice.amount(90),
            dice.pick(None, "S"),
        )
        for key in keys
    ]


def _public(dice: _Dice) -> list[tuple]:
    depths = {
        "10": "1",
        "11": "4",
        "16": "4",
        "35": "4",
        "37-38": "4",
        "111": "5",
        "371": "5",
    }
    return [
        (
            state + county,
            year,
            owner,
            code,
            ("5" if county == "000" else "7") + depths[code],
            dice.pick(None, None, "N", "n"),
            dice.pick(-1, *[dice.amount(9)] * 9),
            dice.amount(60 if code == "10" or county == "000" else 12),
            dice.amount(999),
        )
        for state, county, year, owner, code in dice.some(
            0.9, STATES, ("000", *COUNTIES), range(2017, 2025), "0135", depths
        )
    ]


def _tree(dice: _Dice) -> list[dict]:
    rows = []
    for code, year in dice.some(0.95, CODES, range(1999, 2025)):
        heirs = dice.choices([*CODES, "999999", None], k=dice.randrange(4))
        row = industry(
            code, year, next_codes=heirs if year % 4 == 0 else dice.pick([code], None)
        )
        row |= {"sector_code": "37-38", "naics1_code": "102"} if code >= "37" else {}
        rows.append(
            row | dice.pick({}, {}, {"naics5_code": None}, {"naics4_code": None})
        )
    return rows


def _bridge(dice: _Dice) -> list[tuple]:
    rows = [(state, "900", "state", state + "000", None) for state in STATES]
    for state, county in product(STATES, COUNTIES):
        rows += county_areas(county, dice.pick("801", "801", "802", None), state)
    return [(*row[:4], dice.pick(*TEXTS)) for row in rows]


def _catalog() -> list[dict]:
    jobs = [
        ("JALL", "10", "0", "all"),
        ("J11", "11", "5", "farm"),
        ("J11", "11", "5", "farm_c"),
        ("J16", "16", "5", "util"),
        ("J35", "35", "5", "tradewh"),
        ("JG1", "10", "1", "public"),
        ("JG2", "10", "2", "public"),
        ("J1111", "1111", "5", "grain"),
        ("J033", "033", "5", "town"),
        ("JMEMO", "371", "5", None),
    ]
    names = [
        ("X$", "a"),
        ("X$", "b"),
        ("x$", None),
        ("J11", "c"),
        ("MXPRICE", "prices"),
        ("GONE", "d"),
    ]
    return [
        *[
            dict(zip(("series_id", "naics", "own_code", "ind"), row), list_name="jobs")
            for row in jobs
        ],
        *[
            {"series_id": i, "var": var, "list_name": kind}
            for i, var in names
            for kind in ("national", "macro")
        ],
    ]


def _points(dice: _Dice) -> list[tuple]:
    series = [
        (name, "forecast", 1)
        for name in ("JALL", "J11", "J16", "JG1", "JG2", "JMEMO", "X$", "x$")
    ]
    series += [
        ("MXPRICE", "macro", 2),
        ("mxprice", "macro", 12),
        ("PRF1", "forecast", 2),
        ("PRM2", "macro", 1),
    ]
    pulls = dice.some(
        0.7,
        series,
        ("us", "0001000"),
        ("2024-02", "2024-2", "2024-11", "2025-08", "2025-09"),
    )
    for state, county, digit, vintage in dice.some(
        0.6, STATES, COUNTIES, "3456", ("2025-03", "2025-09")
    ):
        pulls.append(
            (
                (f"LAUCN{state}{county}000000000{digit}A", "labor", 2),
                dice.pick("us", state),
                vintage,
            )
        )
    rows = []
    for (name, provider, periods), geo, vintage in pulls:
        missing = dice.pick(0.5, 0.96, 1) if periods == 12 else 0.08
        for year, month in dice.some(
            0.95, (1989, 1990, *range(2016, 2027)), range(1, 13, 12 // periods)
        ):
            value = dice.amount(500, missing)
            rows.append(
                (
                    name,
                    geo,
                    vintage,
                    date(year, month, 1),
                    value,
                    provider,
                    periods,
                    dice.pick(*TEXTS),
                )
            )
    return rows


def _farm(dice: _Dice) -> list[dict]:
    return [
        HIRED_WORKERS
        | {
            "short_desc": dice.pick(*OPERATOR_WORDING.values(), "HANDS", "HANDS"),
            "source_desc": dice.pick("CENSUS", "CENSUS", "census"),
            "commodity_desc": dice.pick("LABOR", "PRODUCERS"),
            "class_desc": dice.pick(
                "ALL CLASSES", "PAID, GE 150 DAYS", "ALL, GT 150", "LT 150"
            ),
            "domain_desc": dice.pick("TOTAL", "TOTAL", "SUBTOTAL", "SIZE"),
            "domaincat_desc": dice.pick(*TEXTS),
            "agg_level_desc": dice.pick("COUNTY", "COUNTY", "STATE"),
            "state_alpha": dice.pick(None, "ZA", "Za"),
            "state_fips": dice.pick(*STATES * 9, "0003"),
            "county_code": dice.pick(
                *COUNTIES, None, "000", f"{dice.randrange(99):03d}"
            ),
            "county_name": dice.pick(*TEXTS),
            "year": dice.pick(1997, 2002, 2007, 2012, 2017, 2022),
            "value": dice.pick(
                None,
                "(D)",
                "  (Z)",
                " 1,234 ",
                "2.5",
                "1e3",
                *[str(dice.randrange(99))] * 5,
            ),
        }
        for _ in range(400)
    ]


def _population(dice: _Dice) -> list[tuple]:
    ages = (-1, 0, 3, 4, 18, 19, 24, 44, 63, 64, 74, 83, 84, 90)
    return [
        (*key, dice.amount(99))
        for key in dice.some(0.8, STATES, (0, 1), range(2020, 2028), ages)
    ]


def _measures(dice: _Dice) -> list[tuple]:
    datasets = (
        "profile",
        "component",
        "household",
        "labor_force",
        "commute",
        "multiple_jobs",
    )
    details = (
        (None, "Estimate", "Projection"),
        (None, 0, 1, 2),
        (None, 0),
        (None, "F", "M"),
    )
    keys = dice.some(
        0.03, datasets, STATES, (0, 1, 3, 1001), range(2020, 2028), *details
    )
    keys += dice.some(
        0.6,
        ["labor_force"],
        STATES,
        (5, 7, 9),
        [2024],
        details[0],
        (1, 2),
        [None],
        "FM",
    )
    figures = len(arrow_schema("county_measures")) - len(keys[0])
    return [(*key, *[dice.amount(99) for _ in range(figures)]) for key in keys]


def _archive(dice: _Dice, number: int) -> dict:
    kinds = {
        "double": "Numeric",
        "date": "Date",
        "string": dice.pick("Text", "Code", None),
    }
    fields = dice.sample(STANDARD_FIELDS.fields, dice.pick(11, 11, 10))
    choices = {
        "area_fips": ("0001001", "0001000"),
        "own_code": ("5",),
        "industry_code": ("10", "11", "77", ""),
        "year": ("2020", "1998", "20", " 2020"),
        "released": ("2024-09-03", "2024-02-30", "2024-9", ""),
    }

    def member() -> bytes:
        options = [
            choices.get(f.name, NUMBERS if f.dataType.typeName() == "double" else TEXTS)
            for f in fields
        ]
        return dice.csv(
            ["ignored", "header"],
            [[dice.pick(*o) for o in options] for _ in range(dice.randrange(9))],
        )

    names = (
        "y/A County.csv",
        "y/z/A County.csv",
        "Statewide.csv",
        "County/metro.csv",
        "county.csv",
    )
    content = zipped({name: member() for name in names})
    layout = [
        {"name": field.name, "data_type": kinds[field.dataType.typeName()]}
        for field in fields
    ]
    return download(
        f"archive/{number} [a].zip",
        content[:60] if number == 0 else content,
        layout=None if number == 1 else layout,
        fetched_at=datetime(2025, dice.pick(9, 10), 1),
        year=dice.pick(2020, 2021),
    )


def _extract(dice: _Dice, number: int) -> dict:
    choices = {
        "stfips": (*STATES, "NA"),
        "area": ("000000", "000000", "000001", "1", ""),
        "periodyear": ("2024", "2024", "2023", "x"),
        "period": ("00", "00", "01"),
        "ownership": ("50", "50", "00"),
        "code": ("10", "011", ""),
        "sortindcode": ("001", "002", "10", ""),
    }
    header = dice.sample(list(EXTRACT_FIELDS), dice.pick(19, 19, 18))
    options = [
        choices.get(n, NUMBERS if EXTRACT_FIELDS[n].typeName() == "double" else TEXTS)
        for n in header
    ]
    content = dice.csv(
        [name.title() for name in header],
        [[dice.pick(*o) for o in options] for _ in range(40)],
    )
    damaged = {0: b"", 1: content + b"\xff\xfe", 2: b"Stfips,Area"}
    return download(
        f"extract/{number} (1).csv",
        damaged.get(number, content),
        fetched_at=dice.moment(),
    )


def _answer(dice: _Dice, number: int) -> dict:
    variables = [
        dice.pick("NAICS07", "NAICS2017", "NAICS"),
        "NAICS07_LABEL",
        "NESTAB",
        "NESTAB_F",
        "NRCPTOT",
    ]
    header = dice.sample([*variables, "NRCPTOT_F", "state", "county"], 8)
    rows = [
        [dice.pick(None, "12", "-4", "1.5", "N", "", "001") for _ in header]
        for _ in range(dice.randrange(9))
    ]
    text = json.dumps([header, *rows], indent=dice.pick(None, 1))
    damaged = {
        0: text[:-9],
        1: text + " oops",
        2: '{"error": 1}',
        3: "",
        4: "[]",
        5: text[:-1] + ",5]",
    }
    layout = [
        {"name": name, "predicate_only": dice.pick(None, None, None, "TRUE")}
        for name in variables
    ]
    return download(
        f"survey/{number}.json",
        dice.pick("", "﻿") + damaged.get(number, text),
        layout=None if number == 6 else layout,
        year=dice.pick(1998, 2003, 2004, 2005, 2016),
    )


def _farm_answer(dice: _Dice, number: int) -> dict:
    def record() -> dict:
        return {
            "short_desc": dice.pick(*TEXTS),
            "County_Code": dice.pick("001", "", None),
            "year": dice.pick(2022, "2017", "soon"),
            "Value": dice.pick("  4,628", "(D)", "NA", "1.5", None, 17),
        }

    rows = [record() for _ in range(dice.randrange(1, 9))]
    if number % 2:
        content = dice.csv(
            [name.upper() for name in rows[0]], [list(row.values()) for row in rows[1:]]
        )
        return download(f"farm/{number}.csv", content)
    text = json.dumps({"data": rows}, indent=dice.pick(None, 1))
    damaged = {0: text[:-3], 2: '{"error": ["too many"]}', 4: '{"data": []}'}
    return download(f"farm/{number}.json", damaged.get(number, text))
