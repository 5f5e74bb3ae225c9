"""Test data builders. All countries, values and files are synthetic."""

from __future__ import annotations

import io
import math
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from herdlake.schemas import (
    COVERAGE,
    NUMBER_COLUMNS,
    SHEETS,
    UPDATES_TABLE,
    WORKBOOKS_TABLE,
    Sheet,
)


def _fields(sheet: Sheet) -> list[tuple[str, pa.DataType]]:
    return [
        (c, pa.float64() if c in NUMBER_COLUMNS else pa.string()) for c in sheet.columns
    ]


_RELEASE_FIELDS = [
    ("update_id", pa.int64()),
    ("released_at", pa.timestamp("us", "UTC")),
]
_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_path", pa.string()),
    ("sheet_kind", pa.string()),
]
_TABLES = {
    **{
        s.kind: (s.table_name, pa.schema([("row_no", pa.int64()), *_fields(s)]))
        for s in SHEETS
    },
    "updates": (UPDATES_TABLE, pa.schema(_RELEASE_FIELDS + _fields(COVERAGE))),
    "workbooks": (
        WORKBOOKS_TABLE,
        pa.schema([*_FILE_FIELDS, ("content", pa.binary())]),
    ),
}


def add_file(data_dir: str | Path, kind: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a raw table, assigning sequential IDs to rows without one."""
    table_name, schema = _TABLES[kind]
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    numbered_rows = [
        {schema.names[0]: 10_000 * part_index + n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema),
        table_dir / f"part-{part_index}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_kind: Sequence[Mapping]) -> str:
    """Write all seven raw tables, leaving unspecified tables empty."""
    for kind in _TABLES:
        add_file(data_dir, kind, rows_by_kind.pop(kind, []))
    assert not rows_by_kind, f"no such tables: {list(rows_by_kind)}"
    return str(data_dir)


def _country_row(code, year, overrides) -> dict:
    year = None if year is None else str(year)
    return {
        "geo_group": "COUNTRIES",
        "code": code,
        "name": f"Land {code}",
        "year": year,
        **overrides,
    }


def coverage(
    code="AAA", year=2023, antigen="DTPCV3", value=90.0, category="WUENIC", **overrides
):
    fields = {"antigen": antigen, "antigen_description": "A vaccine", "coverage": value}
    return _country_row(
        code, year, {**fields, "coverage_category": category, **overrides}
    )


def incidence(code="AAA", year=2023, disease="MEASLES", value=1.0, **overrides):
    fields = {
        "disease": disease,
        "disease_description": "A disease",
        "incidence_rate": value,
    }
    return _country_row(code, year, fields | overrides)


def cases(code="AAA", year=2023, disease="MEASLES", value=1.0, **overrides):
    fields = {"disease": disease, "disease_description": "A disease", "cases": value}
    return _country_row(code, year, fields | overrides)


def introduction(
    code="AAA", year=2023, vaccine="HPV vaccine", intro="Yes", region="AFRO"
):
    base_fields = {"iso_3_code": code, "who_region": region, "year": str(year)}
    return {**base_fields, "description": vaccine, "intro": intro}


def schedule(code="AAA", year=2023, vaccine="DTP", region="AFRO", **overrides):
    base_fields = {"iso_3_code": code, "who_region": region, "year": str(year)}
    return {
        **base_fields,
        "vaccinecode": vaccine,
        "vaccine_description": "A product",
        **overrides,
    }


def release(update_id: int, day_offset: int, *coverage_args, **overrides) -> dict:
    released_at = datetime(2024, 7, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)
    return {
        "update_id": update_id,
        "released_at": released_at,
        **coverage(*coverage_args, **overrides),
    }


FOOTER = "Created: 2024-07-01 00:00 UTC"

_CODES = ["HOT"] * 4 + ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "aaa", "ÅÄÖ"]
_NAMES = ["Northland", "NORTHLAND", 'The "Isles", Union of', "Côte Sud", None]
_COUNTS = [0.0, 0.5, 1.5, 2.5, -2.5, 40.0, 977.0, 12_345.0, 3e9, 1e19]
_CHOICES = {
    "geo_group": ["COUNTRIES"] * 20 + ["GLOBAL", "Countries", FOOTER],
    "code": _CODES,
    "iso_3_code": [code for code in _CODES if code != "FFF"] + ["ORPHAN", FOOTER],
    "name": _NAMES,
    "countryname": _NAMES,
    "who_region": ["AFRO", "AFRO", "EURO"],
    "year": ["2023"] * 9
    + ["2022", "2022.0", " 2021 ", "2019", "2016", "2009", "2022.5", "2x22"],
    "antigen": ["DTPCV1", "DTPCV3", "MCV1", "HEPB3"] * 2
    + ["BCG", "DIPHCV4", "mcv1_b", "Ж/1=%"],
    "coverage_category": ["WUENIC", "WUENIC", "ADMIN", "OFFICIAL"],
    "coverage": [
        -4.0,
        0.0,
        31.25,
        49.5,
        79.75,
        80.0,
        86.5,
        90.0,
        93.0,
        97.0,
        99.0,
        101.0,
        130.0,
    ],
    "disease": ["MEASLES", "MEASLES", "PERTUSSIS", "DIPHTHERIA", "POLIO"],
    "incidence_rate": [0.0, 0.0, 0.125, 1.5, 7.75, 22.0, 310.5, 9000.0],
    "description": ["HPV vaccine", "hpv (boys)", "Rotavirus"],
    "intro": ["Yes", "Yes", "yES", "No", "NO", "Yes (P)"],
    "vaccinecode": ["DTP", "MMR"],
    "schedulerounds": [1.0, 2.0, 2.5],
    "sourcecomment": [
        'a "b", c',
        "a\\b\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "NA",
        "#1",
        "仅限",
    ],
    **dict.fromkeys(("target_number", "doses", "cases"), _COUNTS),
}


def _random_dirty_cell(column: str, rng: random.Random):
    value = rng.choice(_CHOICES.get(column, ["usual text"] * 8 + ["other text"]))
    corruption_roll = rng.random()
    if column in NUMBER_COLUMNS:
        return rng.choice([None, math.nan]) if corruption_roll < 0.15 else value
    if corruption_roll < 0.04 or value is None:
        return rng.choice([None, None, "", " ", "nan", "\tNone"])
    if corruption_roll < 0.1:
        return (
            rng.choice(["", " ", "\u3000"]) + value + rng.choice(["\t", "\xa0", "\n "])
        )
    return value


def generate_dirty_rows(sheet: Sheet, n_rows: int, rng: random.Random) -> list[dict]:
    """Generate rows with nulls, whitespace padding, ties and duplicate keys.

    The data is skewed: about a third of the rows belong to one country.
    """
    rows = [
        {column: _random_dirty_cell(column, rng) for column in sheet.columns}
        for _ in range(n_rows)
    ]
    duplicates = rng.sample(rows, n_rows // 10)
    null_name_duplicates = [
        {**row, "name": None} for row in rng.sample(rows, n_rows // 10)
    ]
    return rows + duplicates + null_name_duplicates


def write_dirty_tables(data_dir: Path, seed: int = 7) -> str:
    """Write unordered dirty rows in two files per table, with ``row_no`` across the int64 range."""
    rng = random.Random(seed)
    for sheet in SHEETS:
        rows = generate_dirty_rows(sheet, 2000 if sheet == COVERAGE else 500, rng)
        range_starts = [-(2**62), 0, 2**14 - 500, 2**38 - 500, 2**62]
        offsets = rng.sample(range(4000), len(rows))
        rows = [
            {**row, "row_no": rng.choice(range_starts) + offset}
            for row, offset in zip(rows, offsets)
        ]
        add_file(data_dir, sheet.kind, rows[::2])
        add_file(data_dir, sheet.kind, rows[1::2])
    updates = [
        release(2**40 + n, rng.randrange(4)) | row
        for n, row in enumerate(generate_dirty_rows(COVERAGE, 200, rng))
    ]
    add_file(data_dir, "updates", updates[60:])
    add_file(data_dir, "updates", updates[:80])
    return str(data_dir)


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build an xlsx file from the row XML of each sheet."""
    parts, sheet_entries, relationships = {}, "", ""
    for n, (name, rows_xml) in enumerate(sheets.items(), start=1):
        parts[f"s{n}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_entries += f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        relationships += f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="s{n}.xml"/>'
    if shared_strings is not None:
        parts["sst.xml"] = f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
        relationships += f'<Relationship Id="r0" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sst.xml"/>'
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def workbook(sheet: Sheet, rows: Sequence[Mapping]) -> bytes:
    """Build an xlsx file whose second sheet is "Data", with the columns in reverse order."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        return (
            ""
            if value is None or math.isnan(value)
            else f'<c r="{address}"><v>{value}</v></c>'
        )

    columns = dict(zip("ABCDEFGHIJKL", reversed(sheet.columns)))
    header = {
        name: "GROUP" if name == "geo_group" else name.upper() for name in sheet.columns
    }
    rows_xml = ""
    for n, row in enumerate([header, *rows], start=1):
        cells = "".join(
            render_cell(f"{letter}{n}", row.get(name))
            for letter, name in columns.items()
        )
        rows_xml += f'<row r="{n}">{cells}</row>'
    return workbook_from_xml({"Notes": "", "Data": rows_xml})


def workbook_row(file_id: int, kind: str, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"{kind}.xlsx",
        "sheet_kind": kind,
        "content": content,
    }
