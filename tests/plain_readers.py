"""Reference readers that parse downloaded files with the standard library to validate the Spark jobs."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import date

from jobtally.sources.archives import STANDARD_SCHEMA
from jobtally.sources.extracts import FIELDS as EXTRACT_FIELDS
from tests.building import read_rows

FARM_TEXT_COLUMNS = (
    "short_desc source_desc commodity_desc class_desc domain_desc domaincat_desc unit_desc state_fips_code "
    "county_code"
).split()


def read_downloads(folder: str, source: str) -> list[dict]:
    """Return the downloaded files for the given source."""
    return [
        file for file in read_rows(folder, "source_files") if file["source"] == source
    ]


def nulls_first_sort_key(row: dict, *columns: str) -> list[tuple]:
    """Return a sort key over the given columns that orders nulls first."""
    return [(row[column] is not None, row[column]) for column in columns]


def archive_records(folder: str) -> list[dict]:
    """Return the county and state records from all readable archives."""
    records = []
    for file in read_downloads(folder, "archive"):
        if not file["layout"] or not zipfile.is_zipfile(io.BytesIO(file["content"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        for member_path in archive.namelist():
            member = member_path.split("/")[-1]
            for row in (
                _parse_csv(archive.read(member_path))[1:]
                if "County" in member or "Statewide" in member
                else []
            ):
                if len(row) == len(file["layout"]):
                    record = dict.fromkeys(STANDARD_SCHEMA.names)
                    for field, text in zip(file["layout"], row):
                        converter = {"Numeric": float, "Date": date.fromisoformat}.get(
                            field["data_type"], str
                        )
                        record[field["name"]] = _parsed(converter, text or None)
                    records.append(
                        record
                        | {
                            "path": file["path"],
                            "fetched_at": file["fetched_at"],
                            "member": member,
                        }
                    )
    return records


def read_extract_records(folder: str) -> list[dict]:
    """Return the records for all periods from all readable extracts."""
    records = []
    for file in read_downloads(folder, "extract"):
        header, *rows = _parse_csv(file["content"]) or [[]]
        for row in (row for row in rows if len(row) == len(header)):
            raw_record = dict(zip(map(str.lower, header), map(_normalize_null, row)))
            record = {"path": file["path"], "fetched_at": file["fetched_at"]}
            for name, data_type in EXTRACT_FIELDS.items():
                record[name] = _parsed(
                    {"double": float, "integer": int}.get(data_type.typeName(), str),
                    raw_record.get(name),
                )
            records.append(record)
    return records


def new_proprietor_records(folder: str) -> list[dict]:
    """Return the records from survey responses for vintages that have not been loaded yet."""
    loaded_vintages = {
        (row["state_fips"], row["vintage"])
        for row in read_rows(folder, "proprietor_survey")
    }
    records = []
    for file in read_downloads(folder, "survey"):
        response = _parsed(json.loads, file["content"])
        if file["year"] < 2000 or (file["state_fips"], file["year"]) in loaded_vintages:
            continue
        if not response or not all(isinstance(row, list) for row in response):
            continue
        selected_columns = {"state", "county"} | {
            f["name"] for f in file["layout"] or [] if f["predicate_only"] is None
        }
        for row in response[1:]:
            raw_record = {
                re.sub(r"^naics\d{2,4}$", "code", n.lower()): v
                for n, v in zip(response[0], row)
                if n in selected_columns
            }
            records.append(
                {
                    "vintage": file["year"],
                    "state_fips": raw_record.get("state"),
                    "industry_code": raw_record.get("code"),
                }
                | {
                    name: raw_record.get(name)
                    for name in ("county", "nestab_f", "nrcptot_f")
                }
                | {
                    name: _parsed(int, raw_record.get(name))
                    for name in ("nestab", "nrcptot")
                }
            )
    return records


def farm_records(folder: str) -> list[dict]:
    """Return the records from all farm API responses."""
    records = []
    for file in read_downloads(folder, "farm"):
        if file["path"].endswith(".csv"):
            header, *rows = _parse_csv(file["content"]) or [[]]
            raw_records = [dict(zip(header, row)) for row in rows if row]
        else:
            raw_records = (_parsed(json.loads, file["content"]) or {}).get("data", [])
        for raw_record in raw_records:
            normalized = {
                name.lower(): _normalize_null(str(value))
                for name, value in raw_record.items()
                if value is not None
            }
            records.append(
                {name: normalized.get(name) for name in FARM_TEXT_COLUMNS}
                | {
                    "path": file["path"],
                    "year": _parsed(int, normalized.get("year")),
                    "raw_value": normalized.get("value"),
                }
                | {
                    "amount": _parsed(
                        float, (normalized.get("value") or "").replace(",", "")
                    )
                }
            )
    return records


def _parse_csv(content: bytes) -> list[list[str]]:
    text = _parsed(lambda raw: raw.decode("utf-8-sig"), content) or ""
    return list(csv.reader(io.StringIO(text, newline="")))


def _normalize_null(text: str) -> str | None:
    return None if text in ("", "NA") else text


def _parsed(converter, text):
    try:
        value = None if text is None else converter(text)
    except ValueError:
        return None
    return None if isinstance(value, float) and not math.isfinite(value) else value
