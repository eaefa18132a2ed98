"""Tests for the transformations from sheet rows to bronze, silver and audit rows."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions.cells import parse_count
from rollbook.layout import (
    AUDITED_COLUMNS,
    CELL_COLUMNS,
    COUNT_COLUMNS,
    VIOLATION_FLAG,
    PATH_COLUMN,
)
from rollbook.operators.layers import to_audit, to_bronze, with_file_metadata
from rollbook.sources.tables import SHEET_ROWS
from tests.compare import assert_rows_equal
from tests.samples import create_df, report, section, sheet_rows, create_silver_df

DROPPED_ROWS = [
    ("Class Enrollment Summary", "x"),
    ("Draft Class Enrollment Summary (census)", "x"),
    ("Time run: 3/19/24", "x"),
    ("Course ID", "Course Title"),
    ("Grand Total", "x"),
    ("Grand Totals 9", "x"),
    ("and", "x"),
    ("101", "where Class Acad Career Code is U"),
    ("101", "Rows 1 - 99"),
    ("101", None),
    (None, "x"),
]
RETAINED_ROWS = [
    ("course id", "x"),
    ("Course ID ", "x"),
    ("My Grand Total", "x"),
    ("And", "x"),
    ("Rows 1 - 9", "Time run:"),
    ("", ""),
]

FILE_METADATA_CASES = [
    ("/v/fall_1998.xlsx", "/v", "fall_1998", 1998, "Fall"),
    ("/v/Spring_2021.xlsx", "/v", "Spring_2021", 2021, "Spring"),
    ("/v/3.19.24.xlsx", "/v", "3.19.24", 2024, "Unknown"),
    ("/v/Report%2010.31.25.xlsx", "/v", "Report%2010.31.25", 2025, "Unknown"),
    ("/v/Fall 9.8.2024.xlsx", "/v", "Fall 9.8.2024", 2020, "Fall"),
    ("/v/1.2.98.xlsx", "/v", "1.2.98", 2098, "Unknown"),
    ("/v/spring_20199.xlsx", "/v", "spring_20199", 2019, "Spring"),
    ("/v/1.2.24_2015.xlsx", "/v", "1.2.24_2015", 2015, "Unknown"),
    ("/v/x_1999_2005.xlsx", "/v", "x_1999_2005", 1999, "Unknown"),
    ("/v/FALL_2020.xlsx", "/v", "FALL_2020", 2020, "Unknown"),
    ("/v/rainfall_2018.xlsx", "/v", "rainfall_2018", 2018, "Fall"),
    ("/v/spring fall_2017.xlsx", "/v", "spring fall_2017", 2017, "Fall"),
    ("/v/fall%202014.xlsx", "/v", "fall%202014", None, "Fall"),
    ("/v/fall_1899.xlsx", "/v", "fall_1899", None, "Fall"),
    ("/v/fall_２０１５.xlsx", "/v", "fall_２０１５", None, "Fall"),
    ("/v/fall_2015.XLSX", "/v", "", None, "Unknown"),
    ("/v/fall_2015.xlsx\n", "/v", "", None, "Unknown"),
    ("/fall_2012/é 😀/plain.xlsx", "/fall_2012/é 😀", "plain", None, "Unknown"),
    ("fall_2015.xlsx", "", "fall_2015", 2015, "Fall"),
    ("/v/", "/v", "", None, "Unknown"),
    ("", "", "", None, "Unknown"),
]

PARSEABLE_COUNTS = {
    "12": 12,
    " 12 ": 12,
    "\t7\r\n": 7,
    "12.0": 12,
    "12.9": 12,
    "-12.9": -12,
    "5.": 5,
}
PARSEABLE_COUNTS |= {
    "+3": 3,
    "0" * 20 + "7": 7,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
}
UNPARSEABLE_COUNTS = [
    "",
    ".5",
    "1,234",
    "1e3",
    "NaN",
    "12d",
    "- 1",
    "１２",
    "\x0b7",
    "2147483648",
    None,
]


def create_bronze_df(spark, path, rows):
    return to_bronze(create_df(spark, SHEET_ROWS.schema, sheet_rows(path, rows)))


def parse_counts(spark, texts):
    cells_df = create_df(spark, "text string", [[text] for text in texts])
    return cells_df.select("text", parse_count(F.col("text")))


def test_bronze_drops_only_rows_matching_filter_rules(spark):
    bronze_df = create_bronze_df(spark, "fall_2015.xlsx", DROPPED_ROWS + RETAINED_ROWS)
    assert_rows_equal(bronze_df.select("Course_ID", "Course_Title"), RETAINED_ROWS)


def test_bronze_preserves_raw_text_and_duplicates(spark):
    rows = [section(total=" 12.0"), section(total=" 12.0"), section("102", total=None)]
    assert_rows_equal(
        create_bronze_df(spark, "a.xlsx", report(*rows)).select(*CELL_COLUMNS), rows
    )


def test_file_metadata_is_parsed_from_path(spark):
    paths_df = create_df(
        spark, f"{PATH_COLUMN} string", [case[:1] for case in FILE_METADATA_CASES]
    )
    assert_rows_equal(with_file_metadata(paths_df), FILE_METADATA_CASES)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_count_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = PARSEABLE_COUNTS | dict.fromkeys(UNPARSEABLE_COUNTS)
    assert_rows_equal(parse_counts(session, expected), expected.items())


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0129+-.e, \t\n\x0c٣", max_size=12), min_size=60))
def test_parse_count_matches_reference_implementation(spark, texts):
    def parse_in_python(text):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(" \t\r\n"))
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    assert_rows_equal(
        parse_counts(spark, texts), [(text, parse_in_python(text)) for text in texts]
    )


def test_silver_fills_and_flags_each_null_cell(spark):
    nullable_columns = CELL_COLUMNS[2:]
    silver_df = create_silver_df(
        spark,
        {"fall_2015.xlsx": [section(**{name: None}) for name in nullable_columns]},
    )
    for name, row in zip(
        nullable_columns, silver_df.orderBy("sheet_row").collect(), strict=True
    ):
        assert row[name] == (0 if name in COUNT_COLUMNS else "Unknown")
        assert row[VIOLATION_FLAG]


def test_silver_flags_missing_year_but_not_invalid_text_or_unknown_term(spark):
    files = {
        "export.xlsx": [section()],
        "summer_2016.xlsx": [section(total="n/a", Course_Name="")],
    }
    assert_rows_equal(
        create_silver_df(spark, files).select(
            "year", "term", "Course_Name", "Total", VIOLATION_FLAG
        ),
        [(0, "Unknown", "NAME 101", 10, True), (2016, "Unknown", "", 0, False)],
    )


def test_audit_preserves_raw_row_and_flags_only_null_columns(spark):
    incomplete_rows = {
        name: section(name, "12.0", **{name: None}) for name in CELL_COLUMNS[2:]
    }
    bronze_df = create_bronze_df(
        spark, "/v/fall_2015.xlsx", [section(total="n/a"), *incomplete_rows.values()]
    )
    incomplete_rows["year"] = section("year")
    audit_rows = to_audit(
        bronze_df.union(
            create_bronze_df(spark, "/v/export.xlsx", [incomplete_rows["year"]])
        )
    ).collect()

    assert {row.Course_ID: list(row[:14]) for row in audit_rows} == incomplete_rows
    for row in audit_rows:
        flagged_columns = [
            name for name in AUDITED_COLUMNS if row[f"{name.lower()}_is_null"]
        ]
        assert flagged_columns == [row.Course_ID]
        assert row[PATH_COLUMN] == f"/v/{row.filename}.xlsx"
        assert row.detected_at is not None
