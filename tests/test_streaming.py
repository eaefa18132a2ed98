"""Tests that streaming jobs produce the same tables regardless of batch boundaries or crashes."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollbook import Gold, Warehouse
from rollbook.definitions import load_sql_definition
from rollbook.layout import BRONZE_COLUMNS, PATH_COLUMN
from rollbook.operators.expectations import (
    Known,
    compute_rule_metrics,
    with_failed_rules,
)
from rollbook.operators.layers import to_bronze, to_silver
from rollbook.sources.tables import (
    ACADEMIC_TERMS,
    ACADEMIC_UNITS,
    COURSE_CATALOG,
    SHEET_ROWS,
    WORKBOOK_ARCHIVE,
)
from rollbook.streaming import gates, queries, sinks
from rollbook.streaming.merges import current_sections, upsert_sections
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import make_edge_case_sheet_rows, write_lookups
from tests.plain_workbooks import archived_versions, write_sheet_rows
from tests.samples import (
    LANDED_AT,
    append_input_file,
    create_df,
    report,
    section,
    sheet_rows,
    workbook,
)
from tests.sessions import remove_last_commits


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def catch_up(spark, tmp_path, target):
    """Run a job on all available input, after dropping its database from the Spark catalog."""

    def run(job, **options):
        spark.sql(f"DROP DATABASE {Warehouse(spark, str(target)).database} CASCADE")
        return job(spark, str(tmp_path), target=str(target), **options)

    return run


@pytest.mark.parametrize(
    "job",
    [
        queries.expectation_metrics,
        queries.expectation_drop_and_quarantine,
        queries.stream_year_totals,
        queries.stream_top_courses,
        queries.stream_weekly_quality,
        queries.stream_drop_repeated_rows,
        queries.current_section_upsert,
    ],
)
def test_incremental_runs_with_crashes_match_batch_result(
    catch_up, tmp_path, target, job
):
    rows = make_edge_case_sheet_rows()
    write_lookups(tmp_path)
    for batch_index in range(3):
        append_input_file(tmp_path, SHEET_ROWS, rows[batch_index::3])
        result_df = catch_up(job)
        remove_last_commits(target)
    assert_matches_sql(
        result_df, tmp_path, load_sql_definition("streaming", job.__name__)
    )


def test_backlog_can_be_upserted_one_file_per_batch(spark, odd_dir, target):
    warehouse = Warehouse(spark, str(target))
    stream_df = SHEET_ROWS.stream(spark, str(odd_dir), batch_bytes=1)
    upsert_sections(warehouse, to_silver(to_bronze(stream_df)))
    assert len(list(target.glob("checkpoints/*/commits/[0-9]"))) == 4
    assert not list(target.glob("checkpoints/*/merged-*"))
    reference_sql = load_sql_definition("streaming", "current_section_upsert")
    assert_matches_sql(current_sections(warehouse), odd_dir, reference_sql)


def test_top_courses_reads_full_state_only_when_a_top_total_decreases(
    catch_up, tmp_path, monkeypatch
):
    def ingest_and_rank(*sections):
        append_input_file(tmp_path, SHEET_ROWS, sheet_rows("fall_2020.xlsx", sections))
        top_courses_df = catch_up(queries.stream_top_courses, gold=Gold(top=1))
        return top_courses_df.select("Course_ID", "total_enrollments").collect()

    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "read_state")
        assert ingest_and_rank(section("a", 10), section("b", 8), section("c", 9)) == [
            ("a", 10)
        ]
        assert ingest_and_rank(section("d", 1)) == [("a", 10)]
        assert ingest_and_rank(section("b", 4)) == [("b", 12)]
    assert ingest_and_rank(section("b", -11), section("a", -5)) == [("c", 9)]


def test_upsert_loses_no_rows_after_crash_during_overwrite(
    catch_up, tmp_path, target, monkeypatch
):
    def delete_partition_and_fail(*_):
        for file in target.glob("tables/current_sections/year=2020/*/*/*.parquet"):
            file.unlink()
        raise OSError("power cut")

    initial_rows = sheet_rows("fall_2020.xlsx", [section("a", 1), section("b", 2)])
    append_input_file(
        tmp_path,
        SHEET_ROWS,
        initial_rows + sheet_rows("fall_2019.xlsx", [section("c", 3)]),
    )
    catch_up(queries.current_section_upsert)
    untouched_files = list(
        target.glob("tables/current_sections/year=2019/*/*/*.parquet")
    )

    append_input_file(
        tmp_path, SHEET_ROWS, sheet_rows("fall_2020_v2.xlsx", [section("a", 9)])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "overwrite", delete_partition_and_fail)
        catch_up(queries.current_section_upsert)

    sections_df = catch_up(queries.current_section_upsert)
    assert_rows_equal(
        sections_df.select("Course_ID", "Total"), [("a", 9), ("b", 2), ("c", 3)]
    )
    assert untouched_files and all(file.exists() for file in untouched_files)


def test_late_report_leaves_other_schools_files_untouched(catch_up, tmp_path, target):
    def ingest_and_list_files(*paths):
        append_input_file(
            tmp_path, SHEET_ROWS, [sheet_rows(path, [section()])[0] for path in paths]
        )
        assert catch_up(queries.current_section_upsert).count() == 6
        return set(target.glob("tables/current_sections/**/*.parquet"))

    initial_files = ingest_and_list_files(
        *(f"{school}/fall_2020.xlsx" for school in "abcdef")
    )
    replaced_files = initial_files - ingest_and_list_files("a/fall_2020_v2.xlsx")
    assert len(initial_files) > 3 and len({file.parent for file in replaced_files}) == 1


def test_new_file_recomputes_only_its_week(catch_up, tmp_path, monkeypatch):
    def ingest_and_count_weekly_files(*days):
        rows = [
            sheet_rows(f"{day}.xlsx", [section()], LANDED_AT + timedelta(day))[0]
            for day in days
        ]
        append_input_file(tmp_path, SHEET_ROWS, rows)
        weeks = sorted(catch_up(queries.stream_weekly_quality).collect())
        return [week.file_count for week in weeks]

    def materialize_spy(updates_df):
        materialized_df = original_materialize(updates_df)
        emitted_weeks.extend(week.week_start for week in materialized_df.collect())
        return materialized_df

    assert ingest_and_count_weekly_files(0, 7, 14) == [1, 1, 1]
    emitted_weeks = []
    original_materialize = sinks.materialize
    monkeypatch.setattr(sinks, "materialize", materialize_spy)
    assert ingest_and_count_weekly_files(6) == [2, 1, 1]
    assert emitted_weeks == [LANDED_AT.date()]


def test_only_newer_readable_version_replaces_workbook(catch_up, tmp_path, target):
    def ingest_and_list_courses(*versions):
        rows = [
            (path, LANDED_AT + timedelta(day), len(data), data)
            for path, day, data in versions
        ]
        append_input_file(tmp_path, WORKBOOK_ARCHIVE, rows)
        result_df = catch_up(queries.replace_overwritten_workbooks)
        return sorted(result_df.select(PATH_COLUMN, "Course_ID").collect())

    def make_workbook(*course_ids):
        return workbook(report(*map(section, course_ids)))

    first_batch = [
        ("a", 1, make_workbook("1", "2")),
        ("a", 1, make_workbook("1", "2")),
        ("b", 1, make_workbook("3")),
        ("c", 1, b""),
    ]
    assert ingest_and_list_courses(*first_batch) == [("a", "1"), ("a", "2"), ("b", "3")]
    remove_last_commits(target)
    second_batch = [("a", 3, make_workbook("4")), ("b", 2, b"text"), first_batch[2]]
    assert ingest_and_list_courses(*second_batch) == [("a", "4"), ("b", "3")]
    remove_last_commits(target)
    assert ingest_and_list_courses(
        ("a", 2, make_workbook("5")), ("b", 5, workbook([]))
    ) == [("a", "4")]
    assert ingest_and_list_courses(("b", 4, make_workbook("6"))) == [("a", "4")]


def test_latest_sample_workbook_versions_match_reference_reader(
    spark, sample_dir, tmp_path
):
    readable_versions = [
        version for version in archived_versions(sample_dir) if version.sheet_count
    ]
    result_df = queries.replace_overwritten_workbooks(spark, str(sample_dir)).select(
        *BRONZE_COLUMNS
    )
    reference_sql = load_sql_definition("plans", "bronze_enrollment")
    assert_matches_sql(
        result_df, write_sheet_rows(tmp_path, readable_versions), reference_sql
    )


def test_retry_after_course_catalog_change_leaves_row_in_one_table(
    catch_up, tmp_path, target
):
    def route_rows():
        routed_df = catch_up(queries.expectation_drop_and_quarantine)
        return routed_df.select("destination", "failed_rules")

    write_lookups(tmp_path)
    append_input_file(
        tmp_path, SHEET_ROWS, sheet_rows("fall_2020.xlsx", [section("new")])
    )
    assert_rows_equal(route_rows(), [("quarantine", "known_course")])
    remove_last_commits(target)
    append_input_file(tmp_path, COURSE_CATALOG, [("new", None, None, None, None)])
    assert_rows_equal(route_rows(), [("accepted", "")])


def test_interrupted_replay_leaves_each_row_in_one_table(
    catch_up, tmp_path, monkeypatch
):
    def fail_after_accepted_write(warehouse, table, rows, batch_id):
        original_append_batch(warehouse, table, rows, batch_id)
        if table == gates.ACCEPTED and batch_id < 0:
            raise OSError("power cut")

    incomplete_row = section(Course_Name=None, Course_Department="Unknown")
    rows = sheet_rows(
        "3.1.21.xlsx", [incomplete_row, section(Course_Department=None, VUS=None)]
    )
    append_input_file(
        tmp_path,
        SHEET_ROWS,
        [*rows, rows[0], *sheet_rows("spring_2021.xlsx", [section()])],
    )
    append_input_file(tmp_path, COURSE_CATALOG, [("101", None, "HIST 1", 1, None)])
    append_input_file(tmp_path, ACADEMIC_UNITS, [(1, "Arts", None)])
    append_input_file(
        tmp_path,
        ACADEMIC_TERMS,
        [(1, 2021, "Spring", date(2021, 1, 1), date(2021, 6, 1))],
    )
    original_append_batch = Warehouse.append_batch
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Warehouse, "append_batch", fail_after_accepted_write)
        catch_up(queries.quarantine_replay)

    outcomes_df = catch_up(queries.quarantine_replay).drop(
        PATH_COLUMN, "Course_ID", "year", "Total"
    )
    accepted_row = (
        1,
        "HIST 1",
        "Unknown",
        "Spring",
        "complete,known_term",
        "",
        "accepted",
    )
    quarantined_row = (
        2,
        "NAME 101",
        "Arts",
        "Spring",
        "complete,known_term",
        "complete",
        "quarantine",
    )
    assert_rows_equal(outcomes_df, [accepted_row, accepted_row, quarantined_row])


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_custom_rules_fail_on_null_and_do_not_duplicate_rows(request, session):
    spark = request.getfixturevalue(session)
    df = create_df(spark, "n int", [[1], [2], [-1], [None]])
    lookup_df = create_df(spark, "n int", [[1], [1], [None]])
    checked_df = with_failed_rules(
        df, {"sign": F.col("n") > 0, "listed": Known(lookup_df)}
    )
    assert_rows_equal(
        checked_df, [(1, ""), (2, "listed"), (-1, "sign,listed"), (None, "sign,listed")]
    )
    assert_rows_equal(
        compute_rule_metrics(checked_df, ["sign", "listed"]),
        [("sign", 2, 2), ("listed", 1, 3)],
    )
