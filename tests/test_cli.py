"""End-to-end CLI tests, from a directory of workbooks to tables and reports."""

import os

import pytest

from rollbook.cli import discover_reports, main
from rollbook.plans.extract import extract_workbooks
from rollbook.sources.tables import SHEET_ROWS, WORKBOOK_ARCHIVE
from tests.compare import assert_rows_equal
from tests.odd_tables import write_lookups
from tests.samples import write_landing_file, report, section, workbook


@pytest.fixture
def landing(spark, tmp_path):
    rows = report(section("101", 10), section("102", 5), stated_total=15)
    write_landing_file(tmp_path / "landing", "north/fall_2005.xlsx", workbook(rows))
    write_landing_file(
        tmp_path / "landing", "north/spring_2005.xlsx", b"not a workbook"
    )
    return tmp_path / "landing"


def test_run_populates_given_database_for_selected_years(
    spark, landing, tmp_path, capsys
):
    options = "--database registrar --years 2000 2010 --top 1 --reconcile".split()
    write_lookups(tmp_path)
    main(
        [
            "run",
            str(landing),
            str(tmp_path / "target"),
            "--rules",
            str(tmp_path),
            *options,
        ]
    )
    assert spark.table("registrar.expectation_batch_metrics").count() == 4
    top_courses_df = spark.table("registrar.gold_top_1_courses_2000_2010")
    assert_rows_equal(
        top_courses_df.select("Course_ID", "total_enrollments"), [("101", 10)]
    )
    assert "silver_enrollment_expectations" in capsys.readouterr().out


def test_retract_removes_report_from_gold_and_quarantine(spark, landing, tmp_path):
    target = str(tmp_path / "target")
    options = [*"--database mistaken --years 2000 2010 --rules".split(), str(tmp_path)]
    write_lookups(tmp_path)
    write_landing_file(
        landing, "north/fall_2006.xlsx", workbook(report(section("101", 9999)))
    )
    main(["run", str(landing), target, *options])
    assert (
        spark.table("mistaken.expectation_quarantine").filter("year = 2006").count()
        == 1
    )

    main(["retract", target, f"file:{landing}/north/fall_2006.xlsx", *options])
    assert_rows_equal(
        spark.table("mistaken.gold_total_enrollments_2000_2010"), [(2005, 15)]
    )
    assert (
        spark.table("mistaken.expectation_quarantine").filter("year = 2006").isEmpty()
    )


def test_report_and_run_commands_read_extracted_workbooks(
    spark, landing, tmp_path, capsys
):
    data_dir, target, output = (
        str(tmp_path / name) for name in ("data", "target", "output")
    )
    run_args = ["run", data_dir, target, "--source", "rows", "--database", "extracted"]
    for _ in range(2):
        main(["extract", str(landing), data_dir])
        main(run_args)
        write_landing_file(
            landing,
            "north/fall_2015.xlsx",
            workbook(report(section(), stated_total=99)),
        )

    main(["report", "footer_reconciliation", data_dir, "--output", output])
    reconciliation_df = spark.read.parquet(output).select("loaded_total", "status")
    assert_rows_equal(reconciliation_df, [(15, "ok"), (10, "mismatch")])
    assert_rows_equal(spark.table("extracted.gold_total_ugrad_2014_2026"), [(2015, 10)])
    main(["report", "workbook_intake_check", data_dir])
    assert capsys.readouterr().out.count("unreadable") == 1


def test_extraction_archives_hidden_empty_and_overwritten_files(spark, tmp_path):
    landing = tmp_path / "fall [final]"
    data_dir = str(tmp_path / "data")
    original, updated = (workbook([section(course_id)]) for course_id in ("old", "new"))
    files = {"_south/_fall é.xlsx": original, "empty.xlsx": b"", "fall.xlsx": original}
    for name, content in files.items():
        write_landing_file(landing, name, content)
    os.utime(landing / "fall.xlsx", (1000, 1000))
    extract_workbooks(spark, str(landing), data_dir)
    write_landing_file(landing, "fall.xlsx", updated)
    extract_workbooks(spark, str(landing), data_dir)

    def to_file_uri(name):
        return f"file:{tmp_path}/fall%20%5Bfinal%5D/{name.replace(' ', '%20')}"

    archive_df = WORKBOOK_ARCHIVE.read(spark, data_dir).select(
        "source_file_path", "file_bytes"
    )
    versions = [*files.items(), ("fall.xlsx", updated)]
    assert_rows_equal(
        archive_df, [(to_file_uri(name), content) for name, content in versions]
    )
    assert_rows_equal(SHEET_ROWS.read(spark, data_dir).select("_c0"), [("old",)] * 2)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("report report_file_facts data --years 2000 2001", "takes no --years"),
        ("report enrollment_cube data --top 3", "takes no --top"),
        ("run landing target --years 2026 2014", "not a window"),
    ],
)
def test_rejects_invalid_options(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(arguments.split())


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_reports().keys()
    assert all(description.endswith(".") for description in descriptions.values())
