"""Executor-side parsing of xlsx files.

A task keeps one sheet in memory at a time, which the format limits to about a million rows. This
module is pickled by value and shipped to executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_BATCH = 10_000
# Escape sequences for UTF-16 code units that XML cannot preserve, such as a carriage return.
_ESCAPES = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

# A row number and the row's cell text, keyed by column number.
SheetRow = tuple[int, dict[int, str | None]]
# For each sheet kind, a mapping from recognized header to output column name.
Headers = Mapping[str, Mapping[str, str]]


class RejectedFileError(Exception):
    """Raised when a file cannot be decoded. The message is the rejection reason."""


def read_sheet(content: bytes, sheet_name: str) -> list[SheetRow]:
    """Return the named sheet's rows that contain cells. Any parse error rejects the whole file."""
    if not content:
        raise RejectedFileError("unreadable: the file is empty")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _find_parts(archive, sheet_name)
            strings = []
            if strings_part:
                strings = [
                    _text(item)
                    for item in _iter_children(archive, strings_part, "{*}sst")
                ]
            return list(
                _rows(_iter_children(archive, sheet_part, "*/{*}sheetData"), strings)
            )
    except (RejectedFileError, MemoryError):
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from zipfile, zlib or the XML parser.
        raise RejectedFileError(
            f"unreadable: {type(error).__name__}: {error}"
        ) from error


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    headers: Headers,
    sheet_name: str,
) -> Iterator[pa.RecordBatch]:
    """Decode each file into rows of strings, followed by a status row with a null ``sheet_row``."""
    records = (
        record
        for batch in batches
        for file in batch.to_pylist()
        for record in _decode_file(file, headers, sheet_name)
    )
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _decode_file(file: dict, headers: Headers, sheet_name: str) -> Iterator[dict]:
    metadata = {"file_id": file["file_id"], "sheet_kind": file["sheet_kind"]}
    status_row = {**metadata, "file_path": file["file_path"]}
    try:
        if file["sheet_kind"] not in headers:
            raise RejectedFileError("unknown sheet kind")
        rows = dict(read_sheet(file["content"], sheet_name))
    except RejectedFileError as error:
        yield {**status_row, "rejection": str(error)}
        return

    header_to_column = headers[file["sheet_kind"]]
    column_positions = {}
    for position, header in rows.pop(1, {}).items():
        if header in header_to_column:
            column_positions.setdefault(header_to_column[header], position)
    for row_number, cells in rows.items():
        values = {
            name: cells.get(position) for name, position in column_positions.items()
        }
        yield {**metadata, "sheet_row": row_number, **values}
    yield status_row


def _find_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Return the archive paths of the named sheet and the shared strings table, if present."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    parts = {}
    for rel in relationships:
        part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = part
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if sheet.get("name") == sheet_name:
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            return parts[rel_id], parts.get("sharedStrings")
    raise RejectedFileError(f"no sheet named {sheet_name}")


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Parse an XML part incrementally, yielding and then releasing the children of ``path``."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(1 << 16):
            parser.feed(chunk)
            for parent in document.iterfind(path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        _unescape(child.text or "") if child.tag.endswith("}t") else _text(child)
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _unescape(text: str) -> str:
    def decode_escapes(escapes: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPES.sub(decode_escapes, text) if "_x" in text else text


def _rows(
    rows: Iterable[ElementTree.Element], strings: Sequence[str]
) -> Iterator[SheetRow]:
    row_number = 0
    for row in rows:
        previous = row_number
        row_number = int(row.get("r", row_number + 1))
        if not previous < row_number < 2**31:
            raise ValueError(f"row {row_number} follows row {previous}")
        cells, column = {}, 0
        for cell in row.findall(row.tag.removesuffix("row") + "c"):
            address = cell.get("r")
            column = _column_number(address) if address else column + 1
            cells[column] = _cell_text(cell, strings) or None
        if cells:
            yield row_number, cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: ElementTree.Element, strings: Sequence[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            match cell.get("t"):
                case "s":
                    return strings[int(child.text)]
                case "b":
                    return "TRUE" if child.text in ("1", "true") else "FALSE"
                case _:
                    return _unescape(child.text)
        if child.tag.endswith("}is"):
            return _text(child)
    return None
