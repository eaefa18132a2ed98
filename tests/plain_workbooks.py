"""Unoptimized reference workbook reader for validating job output on the sample archive."""

import io
from functools import cache
from pathlib import Path
from typing import NamedTuple
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from rollbook.sources.tables import SHEET_ROWS, WORKBOOK_ARCHIVE
from tests.samples import append_input_file


class WorkbookVersion(NamedTuple):
    path: str
    landed_at: object
    size: int
    sheet_count: int | None
    cells: dict[tuple[int, int], str]

    def sheet_rows(self) -> list[tuple]:
        row_numbers = {row for row, column in self.cells if column <= 14}
        return [
            (
                self.path,
                row,
                self.landed_at,
                *(self.cells.get((row, column)) for column in range(1, 15)),
            )
            for row in row_numbers
        ]


@cache
def archived_versions(data_dir: Path) -> list[WorkbookVersion]:
    """Return the distinct archived workbook versions, sorted by path and landing time."""
    records = pq.read_table(WORKBOOK_ARCHIVE.path(str(data_dir))).to_pylist()
    distinct_rows = sorted({tuple(record.values()) for record in records})
    return [
        WorkbookVersion(path, landed_at, size, *_read(content))
        for path, landed_at, size, content in distinct_rows
    ]


def write_sheet_rows(data_dir: Path, versions) -> Path:
    """Write the sheet rows of the last version given for each path and return the data directory."""
    last_versions = {version.path: version for version in versions}.values()
    append_input_file(
        data_dir,
        SHEET_ROWS,
        [row for version in last_versions for row in version.sheet_rows()],
    )
    return data_dir


def _read(content: bytes) -> tuple[int | None, dict]:
    def find_elements(part, tag):
        return parseString(archive.read(part)).getElementsByTagNameNS("*", tag)

    def get_text(element, tag):
        nodes = element.getElementsByTagNameNS("*", tag)
        return "".join(text.data for node in nodes for text in node.childNodes)

    try:
        archive = ZipFile(io.BytesIO(content))
        sheets = find_elements("xl/workbook.xml", "sheet")
    except (BadZipFile, KeyError):
        return None, {}
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = "xl/" + targets[sheets[0].getAttribute("r:id")].removeprefix(
        "/xl/"
    )
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
        ]

    cells = {}
    for cell in find_elements(first_sheet_path, "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        position = int(address[1:]), ord(address[0]) - ord("A") + 1
        if cell_type == "inlineStr":
            cells[position] = get_text(cell, "t")
        elif cell.getElementsByTagNameNS("*", "v"):
            cells[position] = (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            )
    return len(sheets), cells
