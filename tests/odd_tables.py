"""Small edge-case input tables with far more data quality issues than production data.

All data is synthetic, and much of the text is deliberately corrupted. The data is skewed: one
file, one course and one department each account for about a third of the rows.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from rollbook.layout import COUNT_COLUMNS, HEADINGS
from rollbook.sources.tables import (
    ACADEMIC_TERMS,
    ACADEMIC_UNITS,
    COURSE_CATALOG,
    SHEET_ROWS,
    WORKBOOK_ARCHIVE,
)
from tests.samples import (
    LANDED_AT,
    append_input_file,
    report,
    section,
    sheet_rows,
    workbook,
)

FOLDERS = ["/in/north/", "/in/fall_2012/", "/in/%C3%A9cole é 😀/", "", "/"]
TERM_FILES = [
    f"{term}_{year}.xlsx" for year in range(2013, 2028) for term in ("fall", "Spring")
]
EDGE_CASE_FILES = [
    "fall_2015_v2.xlsx",
    "shortfall_20159.xlsx",
    "Fall%209.8.2024.xlsx",
    "spring_2016 copy.xlsx",
    "FALL_2020.xlsx",
    "summer_2016.xlsx",
    "3.19.24.xlsx",
    "Report%203.19.24.xlsx",
    "2.30.23.xlsx",
    "7.15.22.xlsx",
    "1.2.98.xlsx",
    "fall_1998.xlsx",
    "fall_2015.XLSX",
    "fall_2015.xlsx\n",
    "export53.xlsx",
    ".xlsx",
    "",
]
COURSE_IDS = [
    *map(str, range(101, 116)),
    "",
    "Unknown",
    " 101",
    "0101",
    "101.0",
    "Ａ",
    "😀",
]
INSTRUCTORS = [
    *["Mira Okoth"] * 6,
    *["Jon Véla"] * 4,
    "mira  okoth",
    "Mira\N{NO-BREAK SPACE}Okoth ",
    "Mira Okot",
    "Mira Okath",
    "Mira Okoth😀",
    "Jon Ve\u0301la",
    "Jon Vela",
    "Mira Okoth; Jon Véla",
    " Jon Véla ;Jon Véla;Staff;;\tLi",
    "Staff",
    "Unknown",
    "",
    " ",
    "X",
    "Ida " * 400,
    "Ida " * 399 + "Ada",
    None,
]
EDGE_CASE_COUNTS = [
    *[
        "12.0",
        "12.9",
        "-12.9",
        "5.",
        ".5",
        "+3",
        "-3",
        "007",
        " 12 ",
        "\t7\r\n",
        "\x0b7",
        "7\n",
    ],
    *["", "n/a", "1,234", "1e3", "NaN", "12d", "- 1", "１２", "5000", "5001", "9999"],
    *["2147483647", "-2147483648", "2147483648", "9" * 19, None, None, None],
]
EDGE_CASE_ROWS = [
    ["Division Grand Total", "Health", *[None] * 11, "184"],
    ["Grand Totals", None, *[None] * 11, "n/a"],
    ["Note:", "Counts await review. " * 200],
    ["And", "Term is Fall"],
    [None, "Rows 1 - 99999999999"],
    [None, "Rows 1 - x"],
    [None, "A title without an id"],
    ["101", None],
    ["", ""],
    [],
]
RUN_STAMPS = [
    "2/20/21",
    "12/31/2020 9:00",
    "2/30/2021",
    "1/1/021",
    "1/2/2021x",
    "not recorded",
]
HEADERS = [
    *[HEADINGS] * 6,
    [heading.lower() for heading in HEADINGS],
    [heading for heading in HEADINGS if heading != "VUS"],
    [*HEADINGS[:6], "Total", *HEADINGS[7:13], "UGrad"],
    [*HEADINGS[:6], "Undergraduates", *HEADINGS[7:]],
    [],
]

# Covers a chain, a dangling reference, a path leading into a cycle, and a self-reference.
SUCCESSORS = {"101": "102", "102": "103", "103": "104", "104": "105", "106": "999"}
SUCCESSORS |= {"107": "108", "108": "109", "109": "108", "110": "110"}
CATALOG = [
    (
        course_id,
        None,
        f"LISTED {course_id}" if i % 3 else None,
        i or None,
        SUCCESSORS.get(course_id),
    )
    for i, course_id in enumerate(["100", *COURSE_IDS[:12], ""])
]
CALENDAR = [
    *(
        (year, year, "Spring", date(year, 1, 15), date(year, 5, 31))
        for year in range(2014, 2026)
    ),
    *(
        (-year, year, "Fall", date(year, 9, 1), date(year, 12, 20))
        for year in range(2015, 2028)
    ),
    (1, 2024, "Spring", date(2024, 3, 19), date(2024, 3, 19)),
    (2, 2022, "Summer", date(2022, 8, 1), date(2022, 7, 1)),
    (3, 2016, "Unknown", date(2090, 1, 1), date(2200, 1, 1)),
]
# Covers a tree, a duplicate name, a missing parent, a cycle, and a unit that is its own parent.
UNITS = [
    (1, "Council", None),
    (2, "Humanities", 1),
    (3, "Old Things", 2),
    (4, "History", 3),
    (5, "History", 1),
    (6, "Music", 77),
    (7, "Law", 8),
    (8, "Unknown", 9),
    (9, "Justice", 7),
    (10, "", 10),
]


def make_edge_case_sheet_rows() -> list[tuple]:
    """Generate shuffled sheet rows for about 150 files, including duplicate rows."""
    rng = Random(7)
    paths = [
        folder + name for folder in FOLDERS for name in (*TERM_FILES, *EDGE_CASE_FILES)
    ]
    section_counts = {
        path: rng.choice([0, 1, 6, 12, 20]) for path in rng.sample(paths, 150)
    }
    section_counts["/in/north/fall_2020.xlsx"] = sum(section_counts.values()) // 2
    sheets = {
        path: _make_random_sheet(rng, count) for path, count in section_counts.items()
    }
    for n_copies in range(3):
        sheets[f"/in/south/Spring_2019_{n_copies}.xlsx"] = report(
            *[section()] * n_copies, stated_total=10
        )

    rows = []
    for path, cells in sheets.items():
        landed_at = datetime(2021, 2, 28, 23) + timedelta(
            rng.choice([0, 0, 1, 22, 23, 400])
        )
        for _, row_number, _, *values in sheet_rows(path, cells):
            row = (
                path,
                row_number,
                landed_at + timedelta(hours=rng.random() < 0.1),
                *values,
            )
            rows += [row] * rng.choice([*[1] * 12, 2, 3])
    rng.shuffle(rows)
    return rows


def write_lookups(data_dir: Path) -> None:
    append_input_file(data_dir, COURSE_CATALOG, CATALOG)
    append_input_file(data_dir, ACADEMIC_TERMS, CALENDAR)
    append_input_file(data_dir, ACADEMIC_UNITS, UNITS)


def write_edge_case_tables(data_dir: Path) -> None:
    rows = make_edge_case_sheet_rows()
    for part in range(4):
        append_input_file(data_dir, SHEET_ROWS, rows[part::4])
    contents = {
        "/in/fall_2015.xlsx": workbook(_make_random_sheet(Random(7), 30)),
        "": b"",
    }
    versions = [
        (path, LANDED_AT, len(content), content) for path, content in contents.items()
    ]
    append_input_file(data_dir, WORKBOOK_ARCHIVE, versions * 2)
    write_lookups(data_dir)


def write_empty_tables(data_dir: Path) -> None:
    for table in (
        SHEET_ROWS,
        WORKBOOK_ARCHIVE,
        COURSE_CATALOG,
        ACADEMIC_TERMS,
        ACADEMIC_UNITS,
    ):
        append_input_file(data_dir, table, [])


def _make_random_sheet(rng: Random, n_sections: int) -> list:
    sections = [_make_random_section(rng) for _ in range(n_sections)]
    rows = report(*sections, *sections[:1], header=rng.choice(HEADERS))
    rows[1] = [f"Time run: {rng.choice(RUN_STAMPS)}"]
    for edge_case_row in rng.sample(EDGE_CASE_ROWS, rng.randrange(3)):
        rows.insert(rng.randrange(len(rows) + 1), edge_case_row)
    return rows[: rng.choice([None, None, None, -3])]


def _make_random_section(rng: Random) -> list:
    def make_random_count() -> str | None:
        return (
            rng.choice(EDGE_CASE_COUNTS)
            if rng.random() < 0.1
            else str(rng.randrange(8))
        )

    course_id = "100" if rng.random() < 1 / 3 else rng.choice(COURSE_IDS)
    shared_name = (
        f"SHARED {len(course_id)}{course_id[1:2]}" if rng.random() < 0.03 else None
    )
    return section(
        course_id,
        Course_Title=rng.choice([*[f"Title {course_id}"] * 8, "", "Retitled"]),
        Course_Name=rng.choice(
            [*[f"NAME {course_id}"] * 6, "", "Unknown", *[shared_name] * 4]
        ),
        Course_Section_Code=rng.choice(
            ["001", "001", "002", "003", "", "Unknown", None]
        ),
        Course_Department=rng.choice(
            ["History", "History", "Music", "Law", "", "Dance", None]
        ),
        Instructor_Full_Name=rng.choice(INSTRUCTORS),
        **{name: make_random_count() for name in COUNT_COLUMNS},
    )
