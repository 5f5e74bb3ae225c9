"""Tests for reading XLSX workbooks. The corrupt files used here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from herdlake.jobs import ingest
from herdlake.schemas import CASES, COVERAGE
from herdlake.sources import xlsx
from herdlake.sources.versions import resolve_current_version
from tests.builders import cases, coverage, workbook_row, workbook, workbook_from_xml
from tests.compare import values

SHARED_STRINGS = (
    "<si><t>CASES</t></si><si><t>CODE</t></si><si><t>YEAR</t></si><si><t>CHECKED</t></si>"
    '<si><r><rPr><b/></rPr><t xml:space="preserve"> A</t></r><r><t>B </t></r>'
    "<rPh><t>hint</t></rPh></si>"
)
DATA_SHEET_XML = """
<row r="1">
  <c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>3</v></c>
  <c r="C1" t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c>
</row>
<row r="2">
  <c r="A2"><v>1.5E3</v></c><c r="C2" t="s"><v>4</v></c><c r="AA2"><v>2023</v></c>
</row>
<row r="3"/>
<row r="5"><c r="A5" t="inlineStr"><is><t>N/A</t></is></c><c r="C5"/></row>
<row><c t="str"><f>A1</f><v>12</v></c><c><v>1</v></c><c t="inlineStr"><is><t/></is></c></row>
"""


def test_cells_are_mapped_to_columns_by_header(spark, tables):
    content = workbook_from_xml({"Notes": "", "Data": DATA_SHEET_XML}, SHARED_STRINGS)
    df = ingest.read_workbooks(
        spark, tables(workbooks=[workbook_row(7, "cases", content)])
    )
    columns = ("file_id", "sheet_row", "code", "year", "cases", "name")
    assert values(df.orderBy("sheet_row"), *columns) == [
        (7, 2, " AB ", "2023", 1500, None),
        (7, 5, None, None, None, None),
        (7, 6, None, None, 12, None),
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "unreadable"),
        (workbook(CASES, [cases()])[:-40], "unreadable"),
        (workbook_from_xml({"data": ""}), "no sheet named Data"),
        (
            workbook_from_xml({"Data": DATA_SHEET_XML + "<row"}, SHARED_STRINGS),
            "unreadable",
        ),
        (workbook_from_xml({"Data": DATA_SHEET_XML}), "unreadable"),
        (
            workbook_from_xml(
                {"Data": DATA_SHEET_XML + DATA_SHEET_XML}, SHARED_STRINGS
            ),
            "row 1 follows row 6",
        ),
    ],
    ids=[
        "empty",
        "cut short",
        "no data sheet",
        "broken xml",
        "no strings",
        "rows repeat",
    ],
)
def test_corrupt_file_is_rejected_entirely(content, reason):
    with pytest.raises(xlsx.RejectedFileError, match=reason):
        xlsx.read_sheet(content, "Data")


def test_reads_all_rows_of_large_sheet():
    rows = [cases(f"C{n}", name="é" * (n % 97) or None) for n in range(3000)]
    _, *parsed_rows = xlsx.read_sheet(workbook(CASES, rows), "Data")
    assert [(cells[6], cells.get(5)) for _, cells in parsed_rows] == [
        (row["code"], row["name"]) for row in rows
    ]


def test_workbooks_are_read_in_path_order(spark, tmp_path):
    (tmp_path / "cases b").mkdir()
    (tmp_path / "cases b" / "Coverage-data.xlsx").write_bytes(
        workbook(COVERAGE, [coverage("B")])
    )
    (tmp_path / "a-reported-cases.xlsx").write_bytes(workbook(CASES, [cases("A")]))
    (tmp_path / "minutes.xlsx").write_bytes(workbook(CASES, [cases("C")]))
    (tmp_path / "readme.txt").write_text("not a workbook")
    df = ingest.read_workbooks(spark, str(tmp_path))
    assert sorted(values(df, "file_id", "sheet_kind", "code")) == [
        (1, "cases", "A"),
        (2, "coverage", "B"),
    ]
    rejected_df = ingest.list_rejected_workbooks(spark, str(tmp_path))
    assert values(rejected_df, "file_id", "rejection") == [(3, "unknown sheet kind")]


def test_discovers_underscore_paths_uppercase_extensions_and_empty_files(
    spark, tmp_path
):
    (tmp_path / "_late").mkdir()
    file_names = ["_c-cases.xlsx", "_late/e-cases.xlsx", "a-cases.xlsx", "b-cases.XLSX"]
    for name in file_names:
        (tmp_path / name).write_bytes(workbook(CASES, [cases(name)]))
    (tmp_path / "d-cases.xlsx").touch()
    df = ingest.read_workbooks(spark, str(tmp_path))
    assert sorted(values(df, "file_id", "code")) == list(enumerate(file_names, start=1))
    rejected_df = ingest.list_rejected_workbooks(spark, str(tmp_path))
    assert values(rejected_df, "file_id", "rejection") == [
        (5, "unreadable: the file is empty")
    ]


def test_boolean_in_numeric_column_is_null_and_escapes_are_decoded(spark, tables):
    header_xml = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
    cell_xml = '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>'
    content = workbook_from_xml(
        {"Data": f'{header_xml}<row><c t="b"><v>1</v></c>{cell_xml}</row>'},
        SHARED_STRINGS,
    )
    df = ingest.read_workbooks(
        spark, tables(workbooks=[workbook_row(1, "cases", content)])
    )
    assert values(df, "cases", "code") == [(None, "a\rb_x000D_")]


def test_every_sample_file_is_either_read_or_rejected(spark, medium_dir):
    read_ids = set(values(ingest.read_workbooks(spark, medium_dir), "file_id"))
    rejected_ids = set(
        values(ingest.list_rejected_workbooks(spark, medium_dir), "file_id")
    )
    all_ids = set(values(ingest.find_workbooks(spark, medium_dir), "file_id"))
    assert read_ids and read_ids == all_ids - rejected_ids
