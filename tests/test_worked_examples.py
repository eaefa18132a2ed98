"""Test each report on a small dataset against manually calculated results. All names are fictional."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from rollbook.cli import discover_reports
from rollbook.layout import HEADINGS
from rollbook.sources.tables import (
    ACADEMIC_TERMS,
    ACADEMIC_UNITS,
    COURSE_CATALOG,
    SHEET_ROWS,
)
from tests.compare import assert_rows_equal
from tests.samples import LANDED_AT, append_input_file, report, section, sheet_rows

MAX_INT = 2**31 - 1
CATALOG = [
    ("101", "Title", "HIST 1", 2, "102"),
    ("102", "Title", None, 99, "unlisted"),
    ("103", "Title", "LOOP", None, "103"),
]
CALENDAR = [
    (2, 2020, "Spring", date(2020, 1, 10), date(2020, 9, 1)),
    (1, 2020, "Fall", date(2020, 9, 1), date(2020, 12, 20)),
]
UNITS = [(1, "Arts", 77), (2, "History", 1), (3, "History", None), (4, "Music", 1)]
FALL_PATH = "n/fall_2020.xlsx"


@dataclass
class Example:
    """Input sheet rows by file path and the expected report output after applying `where` and `columns`.

    Files share a landing date unless offset by `days_late`. Files in `retried` are extracted twice.
    """

    files: Mapping[str, Sequence]
    expected: Sequence[tuple]
    columns: str = "*"
    where: str = "true"
    days_late: Mapping[str, int] = field(default_factory=dict)
    retried: Sequence[str] = ()


def make_yearly_files(sections_by_year: Mapping[int, Sequence]) -> dict[str, Sequence]:
    return {f"n/fall_{year}.xlsx": rows for year, rows in sections_by_year.items()}


def taught_by(cell: str, total: int = 10, **cells: str) -> list:
    return section(total=total, Instructor_Full_Name=cell, **cells)


def make_music_section(course_id: str, total: int) -> list:
    return section(course_id, total, Course_Department="Music")


EXAMPLES = {
    "dropped_rows_by_reason": Example(
        {"a": report(section(), [None, "x"], ["101"], ["course id", "x"])},
        [
            *(
                (outcome, 1)
                for outcome in ("title", "time_run", "blank", "header", "grand_total")
            ),
            *(
                ("footer", 1),
                ("criteria", 2),
                ("no_id", 1),
                ("no_title", 1),
                ("kept", 2),
            ),
        ],
        "outcome row_count",
    ),
    "repair_from_catalog": Example(
        {
            "a": [
                section("101", Course_Name=None, Course_Department=None),
                section("101", Course_Name="", Course_Department=None),
                section("102", Course_Name=None, Course_Department=None),
                section("103"),
            ]
        },
        [
            ("a", 1, "101", "HIST 1", "History", 2, True),
            ("a", 2, "101", "", "History", 1, True),
            ("a", 3, "102", None, None, 0, False),
        ],
        retried=["a"],
    ),
    "term_from_date_stamp": Example(
        dict.fromkeys(
            ["9.1.20.xlsx", "2.30.20.xlsx", "a%201.9.20.xlsx", "fall9.1.20.xlsx"], [[]]
        ),
        [
            ("9.1.20.xlsx", date(2020, 9, 1), 1, 2020, "Fall"),
            ("2.30.20.xlsx", None, None, None, None),
            ("a%201.9.20.xlsx", date(2020, 1, 9), None, None, None),
        ],
    ),
    "column_type_inference": Example(
        {
            "a": [
                section(Grad=str(2**31), XReg=".5", VUS=None, Withdraw=" 1"),
                section(VUS=None),
            ]
        },
        [
            ("Grad", "bigint", 0),
            ("XReg", "double", 0),
            ("VUS", "void", 2),
            ("Withdraw", "string", 0),
        ],
        "column_name inferred_type null_cells",
        "inferred_type <> 'int' AND NOT contains(column_name, '_')",
    ),
    "report_file_facts": Example(
        dict.fromkeys(
            ["fall_2001/9.8.2024.xlsx", "spring_20199_fall.xlsx", "fall.XLSX"], [[]]
        ),
        [
            ("9.8.2024", 2020, "Unknown"),
            ("spring_20199_fall", 2019, "Fall"),
            ("", None, "Unknown"),
        ],
        "filename year term",
    ),
    "unknown_course_references": Example(
        {
            FALL_PATH: [section(), section("0101", 3)],
            "a": [section("0101", 4), section("", 1)],
        },
        [("0101", 2, 2, 7, 2020, 2020), ("", 1, 1, 1, None, None)],
    ),
    "section_size_outliers": Example(
        {
            "a": [section("101", total) for total in (10, 10, 10, 10, 10, 10, 16, 17)],
            "b": [section("102", total) for total in (10, 10, 10, 10, 10, 10, 900)],
        },
        [("a", 8, "101", 17, 10.0, 0.0)],
        retried=["b"],
    ),
    "repeated_section_keys": Example(
        {
            "a": [taught_by("Ana", 5), taught_by("Bo", 7), section("102")],
            "b": [section()],
        },
        [("a", "101", "001", 2, 2, 2, 7), ("b", "101", "001", 2, 1, 1, 10)],
        retried=["b"],
    ),
    "header_layout_check": Example(
        {
            "a": [[], HEADINGS, ["Course ID"]],
            "b": [["COURSE ID", *HEADINGS[1:-1]]],
            "c": [section()],
        },
        [
            ("a", "ok", 2, 0, None),
            ("b", "changed", 1, 2, "Course ID"),
            ("c", "missing", None, None, None),
        ],
    ),
    "null_profile_by_year": Example(
        {
            FALL_PATH: [section(VUS=None), section(VUS=""), section(), section()],
            "a": [section()],
        },
        [(2020, "VUS", 4, 1, 1, 0.25), (0, "year", 1, 1, 1, 1.0)],
        where="null_rows > 0",
    ),
    "gold_coverage_by_folder": Example(
        make_yearly_files(dict.fromkeys([2013, 2014, 2026, 2027], [section()]))
        | {"n/a": [section()]},
        [
            ("n", "before", 1, 1, 0, 10, 0.2),
            ("n", "counted", 2, 2, 0, 20, 0.4),
            ("n", "after", 1, 1, 0, 10, 0.2),
            ("n", "undated", 1, 1, 1, 10, 0.2),
        ],
    ),
    "unknown_term_references": Example(
        dict.fromkeys(
            [FALL_PATH, "fall.xlsx", "summer_2020.xlsx", "fall_2019.xlsx"], [section()]
        ),
        [
            (0, "Fall", "no_year"),
            (2020, "Unknown", "no_term"),
            (2019, "Fall", "not_in_calendar"),
        ],
        "year term reason",
    ),
    "footer_reconciliation": Example(
        dict.fromkeys("ab", report(section(), stated_total=10)) | {"c": report()[:-1]},
        [
            ("a", 1, 1, 10, 10, "ok"),
            ("b", 2, 1, 20, 10, "mismatch"),
            ("c", 0, None, 0, 0, "no_footer"),
        ],
        retried=["b"],
    ),
    "count_range_violations": Example(
        {"a": [section(total=5000, Grad="-1", VUS="5001", XReg="9,999")]},
        [("a", 1, "Grad", "101", -1), ("a", 1, "VUS", "101", 5001)],
        retried=["a"],
    ),
    "top_course_lineage": Example(
        make_yearly_files(
            {
                2020: [section(name) for name in "abcdef"],
                2021: [section("f", 1, VUS=None)],
            }
        ),
        [*((name, 2020, 0, 10) for name in "abcdf"), ("f", 2021, 1, 1)],
        "Course_ID year flagged_rows total_enrollments",
    ),
    "total_mismatch_rows": Example(
        {
            "a": [
                section(Withdraw="3"),
                section(total=MAX_INT, Grad="2"),
                section(UGrad=None),
            ]
        },
        [
            ("a", 2, "101", MAX_INT, MAX_INT + 2, -2, True),
            ("a", 3, "101", 10, 0, 10, True),
        ],
    ),
    "missing_term_reports": Example(
        {
            FALL_PATH: [section()],
            "n/3.1.20.xlsx": [section()],
            "s/spring_2020.xlsx": report(),
        },
        [("n", 2020, "Spring", 1), ("s", 2020, "Spring", 0), ("s", 2020, "Fall", 0)],
    ),
    "lossy_count_cells": Example(
        {
            FALL_PATH: [
                section(Grad="1,234", VUS="12.9", XReg="12.0"),
                section(Grad="1,234", VUS=None),
            ]
        },
        [("Grad", "1,234", "zeroed", 0, 2, 1), ("VUS", "12.9", "truncated", 12, 1, 1)],
    ),
    "late_report_arrivals": Example(
        {
            name: [[f"Time run: {run_time}"], ["Time run: 1/1/2000"]]
            for name, run_time in zip(
                "abcd", ["1/30/21 9:00", "1/29/2021", "3/2/21", "2/30/21"]
            )
        },
        [("a", 30, False), ("b", 31, True), ("c", -1, False), ("d", None, None)],
        "source_file_path delay_days is_late",
    ),
    "duplicate_report_files": Example(
        {
            "a": [section("102"), section(VUS=None), section("102")],
            "b": report(section(VUS=None), section("102")),
            "c": [section(VUS=None), section("102")],
            "d": [section(VUS=""), section("102")],
            **dict.fromkeys("ef", report()),
        },
        [("a", "b", 3, 2), ("c", "b", 3, 2)],
        days_late={"a": 1},
    ),
    "top_courses_each_term": Example(
        make_yearly_files(
            {2020: list(map(section, "abcdef")), 2021: [section("f"), section("g", 11)]}
        ),
        [
            *(
                (2020, position, name, None)
                for position, name in enumerate("abcde", start=1)
            ),
            *((2021, 1, "g", None), (2021, 2, "f", 6)),
        ],
        "year position Course_ID previous_position",
    ),
    "section_size_distribution": Example(
        {FALL_PATH: [section(total=total) for total in (-1, 0, 9, 10, 21, 100)]},
        [("History", 2020, 4, 1, 1, 35.0, 15.5, 76.3)],
        retried=[FALL_PATH],
    ),
    "course_withdrawal_rates": Example(
        {
            FALL_PATH: [
                section(name, total, Withdraw=str(withdrawn))
                for name, total, withdrawn in zip(
                    "abcde", (90, 180, 101, 89, 500), (10, 20, 0, 10, -1)
                )
            ]
        },
        [
            ("History", "a", 10, 100, 0.1, 0.08, 1),
            ("History", "b", 20, 200, 0.1, 0.08, 1),
            ("History", "c", 0, 101, 0.0, 0.08, 3),
        ],
    ),
    "course_descriptor_history": Example(
        make_yearly_files(
            {
                year: [section(Course_Title=title) for title in titles]
                for year, titles in {
                    2001: "A",
                    2005: "BA",
                    2006: "BAB",
                    2007: "A",
                }.items()
            }
        ),
        [(1, "A", 2001, 2006), (2, "B", 2006, 2007), (3, "A", 2007, None)],
        "version_no Course_Title from_year until_year",
    ),
    "course_trend_lines": Example(
        make_yearly_files(
            {
                2020: [section("a", 30), section("b"), section("c")],
                2021: [section("a", 20), section("b"), section("c")],
                2023: [section("a", 0), section("b")],
            }
        ),
        [("a", 3, -10.0, -40.0, 1.0), ("b", 3, 0.0, 10.0, None)],
    ),
    "rising_and_falling_courses": Example(
        make_yearly_files(
            {
                2020: [section(name) for name in "abcde"],
                2021: list(map(section, "bacdf", (15, 15, 10, 2, 99))),
            }
        ),
        [
            (2021, "rising", 1, "a", 10, 15, 5),
            (2021, "rising", 2, "b", 10, 15, 5),
            (2021, "falling", 1, "d", 10, 2, -8),
        ],
    ),
    "snapshot_changes": Example(
        {
            "n/fall_2020_v2.xlsx": [section("a"), section("b"), section("c")],
            FALL_PATH: [
                section("a", 4),
                section("a", 6),
                section("b", 11),
                section("d"),
            ],
            "s/fall_2020.xlsx": [section("e")],
        },
        [
            (FALL_PATH, "b", "changed", 10, 11),
            (FALL_PATH, "c", "removed", 10, None),
            (FALL_PATH, "d", "added", None, 10),
        ],
        "source_file_path Course_ID change_type total_before total_after",
        days_late={FALL_PATH: 1},
        retried=[FALL_PATH],
    ),
    "instructor_teaching_load": Example(
        {
            FALL_PATH: [
                taught_by("Ana; Bo;Ana;Staff"),
                taught_by("Ana", -4, Course_Section_Code="2"),
            ]
        },
        [("n", "Ana", 2020, 2, 1, 5.0), ("n", "Bo", 2020, 1, 1, 5.0)],
    ),
    "student_mix_by_department": Example(
        {
            FALL_PATH: [
                section(total=3, Grad="1", Withdraw="9"),
                make_music_section("102", -2),
            ]
        },
        [
            ("History", "UGrad", 3, 0.75),
            ("History", "Grad", 1, 0.25),
            ("Music", "UGrad", -2, None),
        ],
        "Course_Department category enrollments share",
        "enrollments <> 0",
    ),
    "yearly_total_restatements": Example(
        {
            FALL_PATH: [section()],
            "spring_2020.xlsx": [section(total=30)],
            "fall_2013.xlsx": [section()],
        },
        [
            (2020, date(2021, 3, 1), 1, 10, 10, 0.25),
            (2020, date(2021, 5, 1), 1, 30, 40, 1.0),
        ],
        days_late={"spring_2020.xlsx": 70},
    ),
    "department_year_over_year": Example(
        make_yearly_files(
            {
                2020: [section()],
                2021: [section(total=30), make_music_section("102", 10)],
                2023: [section(total=0)],
            }
        ),
        [
            ("History", 2020, 10, None, None, 1.0, 10.0),
            ("History", 2021, 30, 10, 2.0, 0.75, 20.0),
            ("History", 2023, 0, None, None, None, 15.0),
            ("Music", 2021, 10, None, None, 0.25, 10.0),
        ],
    ),
    "latest_snapshot_totals": Example(
        {
            FALL_PATH: [section(total=1)],
            "n/fall_2020_v2.xlsx": [section(total=20)],
            "n/fall_2020_v3.xlsx": report(),
            "s/fall_2020.xlsx": [section(total=300)],
            "s/9.9.20.xlsx": [section(total=4000)],
        },
        [(2020, "Fall", 3, 2, 341, 320)],
        retried=["n/fall_2020_v2.xlsx"],
    ),
    "course_turnover_by_year": Example(
        make_yearly_files(
            {
                2010: [section("a")],
                2013: [*map(section, "bc")],
                2014: [*map(section, "abdd")],
            }
        ),
        [("n", 2014, 3, 1, 1, 1, 1)],
    ),
    "course_year_matrix": Example(
        make_yearly_files(
            {
                2013: [section()],
                2014: [section(), section(total=-10)],
                2026: [section()],
            }
        ),
        [(0, None, 10, 10, 2)],
        "y2014 y2015 y2026 total_enrollments years_offered",
    ),
    "enrollment_cube": Example(
        {
            FALL_PATH: [section(Withdraw="1")],
            "1.1.20.xlsx": [make_music_section("101", 5)],
        },
        [
            (None, None, 2, 1, 1, 15),
            ("Fall", None, 1, 1, 1, 10),
            ("Unknown", None, 1, 1, 0, 5),
        ],
        "term Course_Department row_count course_ids withdraw_count total_enrollments",
        "year IS NULL AND Course_Department IS NULL",
    ),
    "persistently_small_courses": Example(
        make_yearly_files(
            {
                year: [
                    section("large", invalid_total, UGrad="1234"),
                    section("unknown", invalid_total, UGrad="1,234"),
                    section("small", total, UGrad="2"),
                ]
                for year, invalid_total, total in zip(
                    (2018, 2020, 2021, 2022),
                    ("1,234", None, "n/a", ""),
                    (4, "n/a", 0, 5),
                )
            }
        ),
        [("n", "small", 2018, "Fall", 2021, "Fall", 3, 6, False)],
    ),
    "gold_correction_bridge": Example(
        {
            "n/3.19.20.xlsx": [section(total=10)],
            "n/3.19.20%20copy.xlsx": [section(total=10)],
            "s/3.19.20.xlsx": [section(total=200)],
            "s/spring_2020.xlsx": [taught_by("Ana", 300), taught_by("Bo", 300)],
            "s/summer_2020.xlsx": [section(total=4000)],
        },
        [(2020, 4820, 0, 0, 0, 0, -300, -10, -200, 4310, 4000)],
        days_late={"n/3.19.20%20copy.xlsx": 1},
    ),
    "instructor_name_variants": Example(
        {
            FALL_PATH: [
                *map(
                    taught_by,
                    [*["Ana Lind"] * 3, *["ana  lin"] * 2, "Ana Li", "Ana Lind;"],
                )
            ]
        },
        [("n", "ana  lin", "Ana Lind", 2, 3), ("n", "Ana Li", "ana  lin", 1, 2)],
    ),
    "course_identity_groups": Example(
        {
            FALL_PATH: [section("9", Course_Name="X"), section("10", Course_Name="X")],
            "s/fall_2001.xlsx": [
                section(course_id, Course_Name=name)
                for course_id, name in zip("978", "YYX")
            ],
        },
        [("10", "10", 3, 20), ("9", "10", 3, 20), ("7", "10", 3, 20), ("8", "8", 1, 0)],
    ),
    "course_successor_totals": Example(
        make_yearly_files(
            {2020: [section("101", 1), section("103", 4)], 2013: [section("102", 50)]}
        ),
        [
            ("101", "102", 1, 1, 1),
            ("102", "102", 0, 0, 1),
            ("103", None, None, 4, None),
        ],
    ),
    "unit_hierarchy_rollup": Example(
        {
            FALL_PATH: [
                section(),
                make_music_section("102", 5),
                section(Course_Department="Law"),
            ]
        },
        [
            (1, 2020, "Arts", 0, 15),
            (2, 2020, "History", 10, 10),
            (4, 2020, "Music", 5, 5),
        ],
    ),
}


def compare(spark, data_dir, name):
    example, rows = EXAMPLES[name], []
    for path in (*example.files, *example.retried):
        landed_at = LANDED_AT + timedelta(example.days_late.get(path, 0))
        rows += sheet_rows(path, example.files[path], landed_at)
    lookups = {COURSE_CATALOG: CATALOG, ACADEMIC_TERMS: CALENDAR, ACADEMIC_UNITS: UNITS}
    for table, table_rows in {SHEET_ROWS: rows, **lookups}.items():
        append_input_file(data_dir, table, table_rows)
    result_df = discover_reports()[name](spark, str(data_dir))
    assert_rows_equal(
        result_df.filter(example.where).select(*example.columns.split()),
        example.expected,
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected test case. Cases run concurrently because each leaves most cores idle."""
    cases = [case for case in request.session.items if "outcomes" in case.fixturenames]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(
            compare, spark.newSession(), tmp_path_factory.mktemp(name), name
        )
        for name in (case.callspec.params["name"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(outcomes, name):
    outcomes[name].result()
