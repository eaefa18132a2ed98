"""Extract cell text from the first sheet of an .xlsx file (Office Open XML, ECMA-376)."""

import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from zipfile import BadZipFile, ZipFile

# Exceptions that the zip and XML modules raise on corrupt, encrypted or unsupported content.
_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    lzma.LZMAError,
    zlib.error,
)
_CONTENT_ERRORS = (LookupError, OverflowError, ParseError, ValueError)

_CHUNK_BYTES = 2**14
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_MAX_INT = 2**31 - 1
_LETTER_TO_NUMBER = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}


class Sheet(NamedTuple):
    rows: dict[int, list[str | None]]
    sheet_count: int
    last_row: int
    last_column: int


def read_first_sheet(content: bytes, width: int) -> Sheet | None:
    """Read the first `width` cells of each row, or return None if the file is unreadable.

    Rows with no value in those cells are skipped. Corruption may only surface at the end of a
    file, so all rows are returned at once. The format limits a sheet to 1,048,576 rows.
    """
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return None if archive.testzip() else _parse_first_sheet(archive, width)
    except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS):
        return None


def _parse_first_sheet(archive: ZipFile, width: int) -> Sheet | None:
    workbook_part = dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_part)
    parts = dict(relationships.values())
    if "worksheet" not in parts:
        return None
    sheet_ids = [
        value
        for sheet in _iter_children(archive, workbook_part, "*/{*}sheets", "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    ]
    shared = []
    if "sharedStrings" in parts:
        shared = list(
            map(
                _join_text_runs,
                _iter_children(archive, parts["sharedStrings"], "*", "si"),
            )
        )

    rows = {}
    row_number = 0
    last_row = 0
    last_column = 0
    for row in _iter_children(
        archive, relationships[sheet_ids[0]][1], "*/{*}sheetData", "row"
    ):
        row_number = _row_number(row, row_number)
        cells = _parse_row_cells(row, shared)
        if cells:
            last_row = max(last_row, row_number)
            last_column = max(last_column, *cells)
            if row_number < 1 or max(last_row, last_column) > _MAX_INT:
                return None
            if min(cells) <= width:
                rows[row_number] = list(map(cells.get, range(1, width + 1)))
    return Sheet(rows, len(sheet_ids), last_row, last_column)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target archive member."""
    part_dir, name = posixpath.split(part)
    rels_path = posixpath.join(part_dir, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(part_dir, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_children(archive, rels_path, "*", "Relationship")
    }


def _iter_children(
    archive: ZipFile, part: str, parent_path: str, name: str
) -> Iterator[Element]:
    """Yield child elements matching `name`, parsing incrementally and freeing consumed elements."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            for parent in document.findall(parent_path):
                # The last child may continue in the next chunk.
                yield from (child for child in parent[:-1] if child.tag.endswith(name))
                del parent[:-1]
            parser.feed(chunk)
    parser.close()
    yield from (
        child
        for child in document.findall(f"{parent_path}/*")
        if child.tag.endswith(name)
    )


def _row_number(row: Element, previous_number: int) -> int:
    """Read the row number from the row or its cell references, defaulting to the next in order."""
    references = (element.get("r") for element in (row, *row))
    reference = next(filter(None, references), None)
    return int(reference.lstrip(ascii_letters)) if reference else previous_number + 1


def _parse_row_cells(row: Element, shared: list[str]) -> dict[int, str]:
    """Return each populated cell's text by column. A cell with no reference uses the next column."""
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    cells, column = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip(digits)
        column = _LETTER_TO_NUMBER.get(letters) or _column_number(letters) or column + 1
        cell_type = cell.get("t")
        raw_value = cell.findtext(value_tag)
        if cell_type == "inlineStr" and (inline := cell.find(inline_tag)) is not None:
            cells[column] = _join_text_runs(inline)
        elif raw_value or (cell_type == "str" and raw_value is not None):
            cells[column] = (
                _get_shared_string(shared, int(raw_value))
                if cell_type == "s"
                else raw_value
            )
    return cells


def _get_shared_string(shared: list[str], index: int) -> str:
    if index < 0:
        raise IndexError(f"no shared string has the index {index}")
    return shared[index]


def _column_number(letters: str) -> int:
    places = enumerate(reversed(letters.upper()))
    return sum(
        _LETTER_TO_NUMBER[letter] * len(_LETTER_TO_NUMBER) ** place
        for place, letter in places
    )


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic runs."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPE_PATTERN.sub(_decode_escapes, text) if "_x" in text else text


def _decode_escapes(escapes: re.Match) -> str:
    """Decode `_xHHHH_` escapes as UTF-16 code units. Unpaired surrogates become U+FFFD."""
    utf16_bytes = bytes.fromhex(escapes[0].replace("_x", "").replace("_", ""))
    return utf16_bytes.decode("utf-16-be", "replace")
