"""Tests for workbook parsing and ingestion. The corrupt files are synthetic."""

from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook import Warehouse
from rollbook.layout import PATH_COLUMN
from rollbook.plans.queries import bronze_from_workbooks, workbook_cell_grid
from rollbook.quality.deliveries import WORKBOOK_QUARANTINE
from rollbook.quality.queries import workbook_intake_check
from rollbook.sources.tables import WORKBOOK_ARCHIVE
from rollbook.sources.xlsx import Sheet, read_first_sheet
from tests.compare import assert_rows_equal
from tests.plain_workbooks import archived_versions
from tests.samples import (
    LANDED_AT,
    append_input_file,
    report,
    section,
    workbook,
    workbook_from_xml,
    zip_parts,
)
from tests.sessions import collect_task_metrics

VALID_WORKBOOK = workbook(report(section()))
UNREADABLE_WORKBOOKS = {
    "empty": b"",
    "text": b"Course ID,Course Title\n101,History\n",
    "truncated": VALID_WORKBOOK[:-30],
    "damaged": VALID_WORKBOOK[:80] + bytes(20) + VALID_WORKBOOK[100:],
    "other archive": zip_parts({"notes.txt": "no sheets here"}),
    "no worksheet": workbook_from_xml({}),
    "broken XML": workbook_from_xml(
        {"sheet1": '<row><c r="A1"><v>1</v></c></row><row>'}
    ),
    "unlisted string": workbook_from_xml(
        {"sheet1": '<row><c t="s"><v>3</v></c></row>'}
    ),
    "negative index": workbook_from_xml(
        {"a": '<row><c t="s"><v>-1</v></c></row>'}, ["<t>x</t>"]
    ),
    "impossible row": workbook_from_xml(
        {"sheet1": f'<row r="{2**31}"><c><v>1</v></c></row>'}
    ),
}


def archive(data_dir, *versions):
    rows = [
        (path, LANDED_AT + timedelta(day), len(data), data)
        for path, day, data in versions
    ]
    append_input_file(data_dir, WORKBOOK_ARCHIVE, rows)
    return str(data_dir)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.none() | st.text("aé<&😀 \t\r\n1."), min_size=3, max_size=3)),
    st.booleans(),
)
def test_round_trip_preserves_cell_text(rows, use_shared_strings):
    non_empty_rows = {
        number: row for number, row in enumerate(rows, start=1) if row != [None] * 3
    }
    assert (
        read_first_sheet(workbook(rows, use_shared_strings), width=3).rows
        == non_empty_rows
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>12.0</v></c>", "12.0"),
        ("<c><f>SUM(B1:B9)</f><v>42</v></c>", "42"),
        ('<c t="str"><f>B1</f><v/></c>', ""),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="s"><v>0</v></c>', "bold and plain"),
        ('<c t="inlineStr"><is><t>東</t><rPh><t>ひがし</t></rPh></is></c>', "東"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        ('<c t="inlineStr"><is><t>a_x00E9_b_x0141_c</t></is></c>', "aébŁc"),
        ('<c t="inlineStr"><is><t>_xD83D__xDE00_ _xD83D_</t></is></c>', "😀 \ufffd"),
        ('<c t="inlineStr"><is><t/></is></c>', ""),
        ('<c s="3"/>', None),
        ('<c t="s"/>', None),
        ("<c><f>NOW()</f></c>", None),
    ],
)
def test_reads_stored_text_for_each_cell_type(cell, text):
    rich_text = (
        '<r><rPr><b/></rPr><t>bold</t></r><r><t xml:space="preserve"> and plain</t></r>'
    )
    content = workbook_from_xml(
        {"sheet1": f"<row>{cell}<c><v>1</v></c></row>"}, [rich_text]
    )
    assert read_first_sheet(content, width=2).rows == {1: [text, "1"]}


def test_positions_first_sheet_cells_by_address():
    first_sheet = (
        '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c></row>'
        "<row><c><v>3</v></c></row>"
        '<row><c r="AB9"><v>4</v></c></row>'
        '<row r="12"><c r="ZZ12"/></row>'
    )
    content = workbook_from_xml(
        {"sheet2": first_sheet, "sheet1": "<row><c><v>9</v></c></row>"}
    )
    rows = {3: [None, "1", "2"], 4: ["3", None, None]}
    assert read_first_sheet(content, 3) == Sheet(
        rows, sheet_count=2, last_row=9, last_column=28
    )


@pytest.mark.parametrize("damage", UNREADABLE_WORKBOOKS)
def test_returns_none_for_corrupt_workbook(damage):
    assert read_first_sheet(UNREADABLE_WORKBOOKS[damage], width=14) is None


def test_cell_grid_includes_all_rows_of_distinct_readable_versions(spark, tmp_path):
    long_workbook = workbook(
        [[str(number)] for number in range(1, 25_001)], shared=True
    )
    wide_workbook = workbook([[*"abcdefghijklmno"], [*[None] * 14, "beyond column N"]])
    unreadable = [(name, 0, content) for name, content in UNREADABLE_WORKBOOKS.items()]
    data_dir = archive(
        tmp_path,
        ("a", 0, long_workbook),
        ("a", 0, long_workbook),
        ("a", 1, wide_workbook),
        *unreadable,
    )
    assert_rows_equal(
        workbook_cell_grid(spark, data_dir).select("sheet_row", "_c0", "_c13"),
        [*((number, str(number), None) for number in range(1, 25_001)), (1, "a", "n")],
    )


def test_intake_numbers_versions_and_quarantines_invalid_files(cluster, tmp_path):
    versions = [
        ("a", 2, VALID_WORKBOOK),
        ("a", 0, b""),
        ("a", 0, b""),
        ("a", 1, b"text"),
    ]
    versions.append(("b", 5, workbook([])))
    target = str(tmp_path / "target")
    assert_rows_equal(
        workbook_intake_check(cluster, archive(tmp_path, *versions), target).drop(
            "landed_at"
        ),
        [
            ("a", 1, "empty", None, None, None),
            ("a", 2, "unreadable", None, None, None),
            ("a", 3, "ok", 1, 9, 14),
            ("b", 1, "ok", 1, 0, 0),
        ],
    )
    quarantine_df = (
        Warehouse(cluster, target)
        .read(WORKBOOK_QUARANTINE)
        .select("status", "file_bytes")
    )
    assert_rows_equal(quarantine_df, [("empty", b""), ("unreadable", b"text")])


def test_backfill_preserves_arbitrary_paths_and_reads_only_first_version(
    spark, tmp_path
):
    paths = [
        "/in/Fall%209.8.24.xlsx",
        "../../up",
        "_hidden",
        ".",
        "",
        "a",
        "a/b",
        "A",
        "é*?" * 150,
    ]
    extra_versions = [
        ("mended", 0, b"text"),
        ("mended", 1, VALID_WORKBOOK),
        ("a", 1, b""),
    ]
    data_dir = archive(
        tmp_path, *((path, 0, VALID_WORKBOOK) for path in paths * 2), *extra_versions
    )
    target = str(tmp_path / "target")
    assert_rows_equal(
        bronze_from_workbooks(spark, data_dir, target).select(PATH_COLUMN), zip(paths)
    )

    def get_restored_file_mtimes():
        return {
            (file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*-workbook")
        }

    mtimes_before = get_restored_file_mtimes()
    archive(tmp_path, ("later", 9, VALID_WORKBOOK))
    assert_rows_equal(
        bronze_from_workbooks(spark, data_dir, target).select(PATH_COLUMN),
        zip([*paths, "later"]),
    )
    assert len(get_restored_file_mtimes() - mtimes_before) == 1
    assert len(list(tmp_path.glob("target/landing/restored/*"))) > len(paths) / 2


def test_backfill_tasks_do_not_return_per_file_results_to_driver(cluster, tmp_path):
    def measure_result_bytes(file_count):
        def run_backfill():
            assert bronze_from_workbooks(cluster, data_dir).count() == file_count

        versions = (
            (f"{'school/' * 10}{number}.xlsx", 0, VALID_WORKBOOK)
            for number in range(file_count)
        )
        data_dir = archive(tmp_path / str(file_count), *versions)
        return sum(
            task["Result Size"]
            for task in collect_task_metrics(cluster, tmp_path, run_backfill)
        )

    assert measure_result_bytes(2200) - measure_result_bytes(200) < 2000 * 100


def test_backfill_rejects_directory_ingested_without_index(spark, tmp_path):
    (tmp_path / "target/landing/_restored").mkdir(parents=True)
    with pytest.raises(ValueError, match="no index"):
        bronze_from_workbooks(
            spark, archive(tmp_path, ("a", 0, VALID_WORKBOOK)), str(tmp_path / "target")
        )


def test_cell_grid_matches_reference_parser_on_sample_archive(spark, sample_dir):
    grid_df = workbook_cell_grid(spark, str(sample_dir))
    expected = [
        row for version in archived_versions(sample_dir) for row in version.sheet_rows()
    ]
    assert_rows_equal(
        grid_df.select(PATH_COLUMN, "sheet_row", "landed_at", *grid_df.columns[3:]),
        expected,
    )


def test_intake_matches_reference_parser_on_sample_archive(spark, sample_dir):
    def get_expected_intake_result(version):
        if version.sheet_count is None:
            return "unreadable" if version.size else "empty", None, None, None
        return "ok", version.sheet_count, *map(max, zip((0, 0), *version.cells))

    expected = [
        (path, version.landed_at, number, *get_expected_intake_result(version))
        for path, versions in groupby(
            archived_versions(sample_dir), lambda version: version.path
        )
        for number, version in enumerate(versions, start=1)
    ]
    assert_rows_equal(workbook_intake_check(spark, str(sample_dir)), expected)
