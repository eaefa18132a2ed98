"""Test data builders. All schools, courses and people in the tests are fictional."""

import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from string import ascii_uppercase
from uuid import uuid4
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.layout import CELL_COLUMNS, COUNT_COLUMNS, HEADINGS
from rollbook.operators.layers import to_bronze, to_silver
from rollbook.sources.tables import SHEET_ROWS, InputTable

LANDED_AT = datetime(2021, 3, 1, 12)

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def section(
    course_id: str = "101", total: int | str | None = 10, **cells: str | None
) -> list:
    """Build the 14 cells of a complete data row. All students are undergraduates by default."""
    count = None if total is None else str(total)
    defaults = {
        "Course_ID": course_id,
        "Course_Title": f"Title {course_id}",
        "Course_Name": f"NAME {course_id}",
        "Course_Section_Code": "001",
        "Course_Department": "History",
        "Instructor_Full_Name": "Mira Okoth",
        **dict.fromkeys(COUNT_COLUMNS, "0"),
        "UGrad": count,
        "Total": count,
    }
    return [(defaults | cells)[name] for name in CELL_COLUMNS]


def report(
    *sections: Sequence, header: Sequence = HEADINGS, stated_total: int = 0
) -> list:
    """Wrap data rows in the title, header and footer rows that the reporting tool generates."""
    return [
        ["Class Enrollment Summary"],
        ["Time run: 2/20/2021 9:15:00 AM"],
        [],
        list(header),
        *sections,
        ["Grand Total", "Grand Total", *[None] * 11, str(stated_total)],
        ["where", "Class Acad Career Code is one of ALL"],
        ["and", "Term is Spring 2021"],
        ["Shown:", f"Rows 1 - {len(sections)}"],
    ]


def sheet_rows(
    path: str, rows: Iterable[Sequence], landed_at: datetime = LANDED_AT
) -> list[tuple]:
    """Convert rows of cells to records of the report_rows table."""
    return [
        (
            path,
            row_number,
            landed_at,
            *cells,
            *[None] * (len(CELL_COLUMNS) - len(cells)),
        )
        for row_number, cells in enumerate(rows, start=1)
    ]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def create_silver_df(
    spark: SparkSession, files: Mapping[str, Iterable[Sequence]]
) -> DataFrame:
    """Create a silver DataFrame from a mapping of file path to rows of cells."""
    rows = [row for path, cells in files.items() for row in sheet_rows(path, cells)]
    return to_silver(to_bronze(create_df(spark, SHEET_ROWS.schema, rows)))


def append_input_file(
    data_dir: Path, table: InputTable, rows: Iterable[Sequence]
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table.schema, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def write_landing_file(landing: Path, name: str, content: bytes) -> None:
    (landing / name).parent.mkdir(parents=True, exist_ok=True)
    (landing / name).write_bytes(content)


def workbook(rows: Iterable[Sequence], shared: bool = False) -> bytes:
    """Build an .xlsx file from text rows, using inline or shared strings and omitting null cells."""
    shared_strings = []

    def build_cell_xml(address: str, text: str) -> str:
        text_xml = '<t xml:space="preserve">' + escape(text, {"\r": "&#13;"}) + "</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(text_xml)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        non_null_cells = [
            (letter, text)
            for letter, text in zip(ascii_uppercase, values)
            if text is not None
        ]
        cells = "".join(
            build_cell_xml(f"{letter}{row_number}", text)
            for letter, text in non_null_cells
        )
        return f'<row r="{row_number}">{cells}</row>'

    rows_xml = "".join(
        build_row_xml(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    return workbook_from_xml({"sheet1": rows_xml}, shared_strings)


def workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an .xlsx file from a mapping of sheet name to row XML, preserving sheet order."""
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships = {
        name: ("worksheet", f"worksheets/{name}.xml") for name in sorted(sheets)
    }
    parts = {
        f"xl/worksheets/{name}.xml": _build_part_xml(
            "worksheet", f"<sheetData>{rows}</sheetData>"
        )
        for name, rows in sheets.items()
    }
    if shared_strings:
        relationships["strings"] = ("sharedStrings", "/xl/sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = _build_part_xml(
            "sst", "".join(f"<si>{text_xml}</si>" for text_xml in shared_strings)
        )
    parts["xl/workbook.xml"] = _build_part_xml(
        "workbook", f"<sheets>{sheets_xml}</sheets>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    return zip_parts(parts)


def zip_parts(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_part_xml(root: str, content: str) -> str:
    return f'<{root} xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">{content}</{root}>'


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{entries_xml}</Relationships>'


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
