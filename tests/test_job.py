"""End-to-end job tests: initial loads, incremental loads, failure recovery and full refreshes."""

import os
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from rollbook import Gold, YearWindow, open_tables, run_job
from rollbook.definitions import load_sql_definition
from rollbook.layout import PATH_COLUMN
from rollbook.plans import job, queries
from rollbook.plans.gold import DEFAULT_GOLD
from rollbook.plans.status import reconcile_layers, rule_failures, table_summary
from rollbook.sources.tables import SHEET_ROWS
from rollbook.sources.workbooks import stream_workbook_rows
from rollbook.streaming import gates
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.odd_tables import make_edge_case_sheet_rows
from tests.plain_workbooks import archived_versions, write_sheet_rows
from tests.samples import (
    append_input_file,
    write_landing_file,
    report,
    section,
    workbook,
)
from tests.sessions import remove_last_commits

DEFINITIONS = {
    job.BRONZE: "bronze_enrollment",
    job.SILVER: "silver_enrollment",
    job.AUDIT: "silver_enrollment_expectations",
    DEFAULT_GOLD.ugrad_table: "gold_total_ugrad",
    DEFAULT_GOLD.enrollments_table: "gold_total_enrollments",
    DEFAULT_GOLD.top_courses_table: "gold_top_courses",
    DEFAULT_GOLD.breakdown_table: "gold_top_courses_by_year",
}


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "fall [final]"
    write_landing_file(
        landing_dir,
        "north/fall_2015.xlsx",
        workbook(report(section(), section("102", 5, VUS=None))),
    )
    write_landing_file(
        landing_dir,
        "south side/Report 3.19.24.xlsx",
        workbook(report(section(total=7)), shared=True),
    )
    write_landing_file(landing_dir, "south side/notes.txt", b"not a workbook")
    return landing_dir


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "the dean's tables"


@pytest.fixture
def run(spark, landing, target):
    return lambda **options: run_job(spark, str(landing), str(target), **options)


def yearly_totals(warehouse):
    return dict(warehouse.read(DEFAULT_GOLD.enrollments_table).collect())


def list_appended_files(target):
    layers = ("bronze", "silver")
    return {
        file
        for layer in layers
        for file in target.glob(f"*/tables/{layer}*/**/*.parquet")
    }


def assert_tables_match_definitions(warehouse, data_dir):
    for table, name in DEFINITIONS.items():
        table_df = warehouse.read(table).drop("detected_at")
        assert_matches_sql(table_df, data_dir, load_sql_definition("plans", name))


def test_initial_run_populates_seven_tables_with_comments(spark, run, landing, capsys):
    warehouse = run()
    assert_rows_equal(
        table_summary(warehouse),
        [
            ("bronze_enrollment", "bronze", 3, None),
            ("silver_enrollment", "silver", 3, 22),
            ("silver_enrollment_expectations", "silver", 1, None),
            ("gold_total_ugrad_2014_2026", None, 2, 22),
            ("gold_total_enrollments_2014_2026", None, 2, 22),
            ("gold_top_5_courses_2014_2026", None, 2, 22),
            ("gold_top_5_courses_by_year_2014_2026", None, 3, 22),
        ],
    )
    catalog_tables = spark.catalog.listTables(warehouse.database)
    assert {(table.name, table.description) for table in catalog_tables} == {
        (table.name, table.comment) for table in DEFINITIONS
    }
    paths = {row[PATH_COLUMN] for row in warehouse.read(job.BRONZE).collect()}
    assert (
        f"file:{landing.parent}/fall%20%5Bfinal%5D/south%20side/Report%203.19.24.xlsx"
        in paths
    )

    Gold(YearWindow(2020, 2026)).ugrad_by_year(warehouse.read(job.SILVER)).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2020", capsys.readouterr().out)


def test_incremental_runs_append_only_new_files_until_full_refresh(
    spark, run, landing, target
):
    initial_warehouse = run()
    initial_files = list_appended_files(target)
    spark.sql(f"DROP DATABASE {initial_warehouse.database} CASCADE")
    assert yearly_totals(run()) == {2015: 15, 2024: 7}
    assert list_appended_files(target) == initial_files

    write_landing_file(
        landing, "north/fall_2015.xlsx", workbook(report(section(total=100)))
    )
    write_landing_file(
        landing, "north/spring_2015.xlsx", workbook(report(section(total=1)))
    )
    assert yearly_totals(run()) == {2015: 16, 2024: 7}
    assert list_appended_files(target) > initial_files

    refreshed_warehouse = run(full_refresh=True)
    assert yearly_totals(refreshed_warehouse) == {2015: 101, 2024: 7}
    assert refreshed_warehouse.read(job.AUDIT).isEmpty()
    assert refreshed_warehouse.properties_of(job.BRONZE)["quality"] == "bronze"

    write_landing_file(
        landing, "north/fall_2016.xlsx", workbook(report(section(total=2)))
    )
    assert yearly_totals(run()) == {2015: 101, 2016: 2, 2024: 7}


def test_open_tables_registers_tables_without_loading_new_files(
    spark, run, landing, target
):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(target))
    expected = table_summary(run()).collect()
    write_landing_file(landing, "north/fall_2016.xlsx", workbook(report(section())))
    assert_rows_equal(
        table_summary(open_tables(spark, str(target), database="reader")), expected
    )


def test_ingests_file_with_old_modification_time(run, landing):
    run()
    write_landing_file(landing, "north/fall_2016.xlsx", workbook(report(section())))
    os.utime(landing / "north/fall_2016.xlsx", (0, 0))
    assert yearly_totals(run())[2016] == 10


def test_rejects_target_path_with_glob_characters(spark, landing, tmp_path):
    with pytest.raises(ValueError, match="brackets"):
        run_job(spark, str(landing), str(tmp_path / "tables [final]"))


def test_does_not_overwrite_table_owned_by_another_application(spark, run):
    spark.sql("CREATE DATABASE shared")
    spark.range(3).write.saveAsTable("shared.bronze_enrollment")
    with pytest.raises(ValueError, match="another program"):
        run(database="shared")
    assert spark.table("shared.bronze_enrollment").count() == 3


def test_job_ignores_session_default_table_format(spark, landing, target):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.default", "orc")
    assert yearly_totals(run_job(session, str(landing), str(target))) == {
        2015: 15,
        2024: 7,
    }


def test_failed_batch_commits_no_rows(spark, run, target):
    def failing_source(spark, landing):
        failure_expr = F.when(
            F.col(PATH_COLUMN).contains("south"), F.raise_error("task lost")
        ).otherwise(True)
        return stream_workbook_rows(spark, landing).filter(failure_expr)

    with pytest.raises(StreamingQueryException, match="task lost"):
        run(source=failing_source)
    assert job.get_or_create_load(spark, str(target)).read(job.BRONZE).isEmpty()
    assert yearly_totals(run()) == {2015: 15, 2024: 7}


def test_failed_gold_overwrite_preserves_existing_rows(run):
    warehouse = run()
    table = DEFAULT_GOLD.enrollments_table
    failure_expr = F.when(F.col("year") == 2024, F.raise_error("task lost")).cast(
        "long"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="task lost"):
        warehouse.replace(
            table, warehouse.read(table).withColumn("total_enrollments", failure_expr)
        )
    assert yearly_totals(warehouse) == {2015: 15, 2024: 7}
    assert yearly_totals(run()) == {2015: 15, 2024: 7}


def test_readers_see_last_successful_load_after_failed_full_refresh(
    spark, run, landing, target, monkeypatch
):
    warehouse = run()
    write_landing_file(
        landing, "north/fall_2015.xlsx", workbook(report(section(total=100)))
    )
    with pytest.raises(FileNotFoundError):
        run_job(spark, f"{landing} mistyped", str(target), full_refresh=True)
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(job, "refresh_gold")
        run(full_refresh=True)
    assert warehouse.read(job.SILVER).count() == 3
    assert yearly_totals(open_tables(spark, str(target), database="steady")) == {
        2015: 15,
        2024: 7,
    }


def test_reports_files_skipped_by_stream(run, landing):
    hidden_files = ["_2016_fall.xlsx", "_south/fall_2016.xlsx", "north/.fall_2016.xlsx"]
    for name in hidden_files:
        write_landing_file(landing, name, workbook(report(section())))
    write_landing_file(landing, "north/spring_2016.xlsx", b"")
    with pytest.warns(UserWarning, match="4 landed files were not read"):
        warehouse = run()
    landing_uri = f"file:{landing.parent}/fall%20%5Bfinal%5D"
    reasons = dict.fromkeys(hidden_files, "hidden_name") | {
        "north/spring_2016.xlsx": "empty"
    }
    assert_rows_equal(
        warehouse.read(job.SKIPPED).select(PATH_COLUMN, "reason"),
        [(f"{landing_uri}/{name}", reason) for name, reason in reasons.items()],
    )
    assert yearly_totals(warehouse) == {2015: 15, 2024: 7}


def test_rules_write_metrics_and_quarantine_exactly_once_without_dropping_rows(
    run, landing, target
):
    rules = {"large": F.col("Total") > 5, "fall": F.col("term") == "Fall"}
    run(rules=rules)
    remove_last_commits(target)
    write_landing_file(
        landing, "north/spring_2015.xlsx", workbook(report(section(total=1)))
    )
    warehouse = run(rules=rules)
    assert_rows_equal(
        rule_failures(warehouse, list(rules)),
        [(2015, 3, 2, 6, 2, 1, 16), (2024, 1, 1, 7, 0, 1, 7)],
    )
    assert_rows_equal(
        warehouse.read(gates.METRICS),
        [("large", 2, 1, 0), ("fall", 2, 1, 0), ("large", 0, 1, 1), ("fall", 0, 1, 1)],
    )


def test_multiple_gold_layers_can_share_year_window(run):
    layers = [Gold(top=1), Gold(top=2), Gold(YearWindow(2020, 2030))]
    warehouse = run(gold=layers)
    assert [warehouse.read(gold.top_courses_table).count() for gold in layers] == [
        1,
        2,
        1,
    ]
    assert [warehouse.read(gold.ugrad_table).count() for gold in layers] == [2, 2, 1]


def test_resumed_job_matches_uninterrupted_run(spark, tmp_path, target):
    rows = make_edge_case_sheet_rows()
    data_dir = tmp_path / "data"
    warehouse = job.get_or_create_load(spark, str(target))
    for batch_index, load_downstream in enumerate([job.load_silver, job.load_audit]):
        append_input_file(data_dir, SHEET_ROWS, rows[batch_index::3])
        job.load_bronze(warehouse, SHEET_ROWS.stream(spark, str(data_dir)))
        load_downstream(warehouse)
    remove_last_commits(target)
    append_input_file(data_dir, SHEET_ROWS, rows[2::3])

    resumed_warehouse = run_job(
        spark, str(data_dir), str(target), source=SHEET_ROWS.stream
    )
    assert_tables_match_definitions(resumed_warehouse, data_dir)
    for row in reconcile_layers(resumed_warehouse).collect():
        assert row.bronze_rows == row.silver_rows > 0
        assert row.flagged_rows == row.audit_rows
        assert row.gold_total == (
            row.silver_total if 2014 <= row.year <= 2026 else None
        )


def test_empty_archive_produces_seven_empty_tables(spark, empty_dir):
    summary_df = queries.enrollment_run_from_workbooks(spark, str(empty_dir))
    assert_rows_equal(
        summary_df.select("row_count", "enrollments"), [(0, None)] * 2 + [(0, 0)] * 5
    )


def test_sample_backfill_matches_reference_parser(spark, sample_dir, tmp_path, target):
    first_versions_dir = write_sheet_rows(
        tmp_path / "first", reversed(archived_versions(sample_dir))
    )
    queries.enrollment_run_from_workbooks(spark, str(sample_dir), str(target))
    assert_tables_match_definitions(
        job.get_or_create_load(spark, str(target)), first_versions_dir
    )


def test_full_refresh_dry_run_compares_first_and_latest_versions(
    spark, sample_dir, tmp_path
):
    versions = archived_versions(sample_dir)
    totals_sql = load_sql_definition("plans", "gold_total_enrollments")
    before = dict(
        run_sql(write_sheet_rows(tmp_path / "first", reversed(versions)), totals_sql)[1]
    )
    after = dict(run_sql(write_sheet_rows(tmp_path / "last", versions), totals_sql)[1])
    assert before != after
    assert_rows_equal(
        queries.enrollment_full_refresh(spark, str(sample_dir)),
        [
            (
                year,
                before.get(year),
                after.get(year),
                after.get(year, 0) - before.get(year, 0),
            )
            for year in before | after
        ],
    )


def test_backfill_with_standard_rules_reconciles_with_output_tables(
    spark, data_root, target
):
    data_dir = str(data_root / "sf0.001")
    yearly_pdf = queries.enrollment_run_with_expectations(
        spark, data_dir, str(target)
    ).toPandas()
    warehouse = job.get_or_create_load(spark, str(target))
    assert yearly_pdf.failed_complete.sum() == warehouse.read(job.AUDIT).count() > 0
    for rule, passed, failed, _ in warehouse.read(gates.METRICS).collect():
        assert (yearly_pdf[f"failed_{rule}"].sum(), yearly_pdf.silver_rows.sum()) == (
            failed,
            passed + failed,
        )
    assert (yearly_pdf.gold_total.notna() == yearly_pdf.year.between(2014, 2026)).all()
