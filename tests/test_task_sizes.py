"""Tests that per-task memory use and output size stay bounded as the input grows."""

from random import Random

import pyarrow.parquet as pq
import pytest

from rollbook import run_job
from rollbook.plans import job, queries
from rollbook.sources.tables import SHEET_ROWS, WORKBOOK_ARCHIVE
from rollbook.streaming.queries import current_section_upsert, stream_drop_repeated_rows
from tests.odd_tables import write_lookups
from tests.samples import (
    LANDED_AT,
    append_input_file,
    report,
    section,
    sheet_rows,
    workbook,
)
from tests.sessions import (
    create_cluster_like_session,
    remove_last_commits,
    collect_task_metrics,
)

ROWS = [
    row
    for year in range(2010, 2020)
    for row in sheet_rows(f"fall_{year}.xlsx", [section()] * 20)
]


@pytest.fixture
def data_dir(tmp_path):
    append_input_file(tmp_path / "data", SHEET_ROWS, ROWS)
    return tmp_path / "data"


@pytest.fixture
def sort_memory(spark, tmp_path):
    """Measure sort memory as the peak execution memory of any task that writes a batch of ROWS."""

    def measure(action):
        return max(
            task["Peak Execution Memory"]
            for task in collect_task_metrics(spark, tmp_path, action)
            if task["Output Metrics"]["Records Written"] == len(ROWS)
        )

    return measure


def test_incremental_run_appends_without_sort(spark, data_dir, tmp_path, sort_memory):
    def run():
        run_job(
            spark, str(data_dir), str(tmp_path / "target"), source=SHEET_ROWS.stream
        )

    run()
    append_input_file(data_dir, SHEET_ROWS, ROWS)
    assert sort_memory(run) == 0


def test_resumed_run_appends_without_sort(spark, data_dir, tmp_path, sort_memory):
    def resume():
        run_job(spark, str(data_dir), str(target), source=SHEET_ROWS.stream)

    target = tmp_path / "target"
    queries.bronze_enrollment(spark, str(data_dir), str(target))
    remove_last_commits(target)
    assert sort_memory(resume) == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.gold_top_courses,
        queries.gold_top_courses_by_year,
        queries.gold_total_ugrad,
        queries.gold_total_enrollments,
        queries.silver_enrollment,
        queries.gold_for_year_windows,
    ],
)
def test_silver_is_written_without_sort(spark, data_dir, sort_memory, query):
    assert sort_memory(lambda: query(spark, str(data_dir))) == 0


@pytest.mark.parametrize("query", [current_section_upsert, stream_drop_repeated_rows])
def test_large_batch_is_split_across_tasks(spark, tmp_path, query):
    # Use random, incompressible names so that 400 rows span several input splits.
    rng = Random(1)
    for year in range(2015, 2019):
        names = (rng.randbytes(50_000).hex() for _ in range(100))
        sections = [
            section(str(i), Instructor_Full_Name=name) for i, name in enumerate(names)
        ]
        append_input_file(
            tmp_path, SHEET_ROWS, sheet_rows(f"fall_{year}.xlsx", sections)
        )
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")

    tasks = collect_task_metrics(
        session, tmp_path, lambda: query(session, str(tmp_path))
    )
    assert (
        0
        < max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        < 400
    )
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 400
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize(
    "query",
    [
        queries.enrollment_run_with_expectations,
        queries.bronze_from_workbooks,
        queries.enrollment_run_from_workbooks,
    ],
)
def test_backfill_checkpoint_does_not_track_each_workbook(spark, tmp_path, query):
    content = workbook(report(section()))
    files = [
        (f"{school}/fall_2020.xlsx", LANDED_AT, len(content), content)
        for school in range(100)
    ]
    append_input_file(tmp_path, WORKBOOK_ARCHIVE, files)
    write_lookups(tmp_path)
    query(spark, str(tmp_path), str(tmp_path / "target"))

    assert job.get_or_create_load(spark, str(tmp_path / "target")).read(
        job.BRONZE
    ).count() == len(files)
    (source_log,) = tmp_path.glob("target/*/checkpoints/bronze_enrollment/sources/0/0")
    assert len(source_log.read_text().splitlines()) < len(files) / 2


@pytest.fixture
def narrow(spark):
    """A session that reads and shuffles a small table in a single task by default."""
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def write_course_report(data_dir, course_ids=range(400)):
    """Write one report in which each course's enrollment total equals its ID."""
    # Use random, incompressible titles so that 400 courses span several input splits.
    titles = {
        course_id: Random(course_id).randbytes(50_000).hex() for course_id in course_ids
    }
    sections = [
        section(str(course_id), course_id, Course_Title=title)
        for course_id, title in titles.items()
    ]
    append_input_file(
        data_dir, SHEET_ROWS, sheet_rows(f"{course_ids[0]}/fall_2023.xlsx", sections)
    )


def assert_no_task_sums_all_courses(session, log_dir, action):
    tasks = collect_task_metrics(session, log_dir, action)
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert max(records_written) < 400 <= sum(records_written)
    assert max(records_read) < 400 <= sum(records_read)
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_incremental_run_scales_ranking_tasks_with_course_count(narrow, tmp_path):
    def run():
        run_job(
            narrow, str(tmp_path), str(tmp_path / "target"), source=SHEET_ROWS.stream
        )

    write_course_report(tmp_path, range(10))
    run()
    write_course_report(tmp_path, range(10, 400))
    assert_no_task_sums_all_courses(narrow, tmp_path, run)


def test_resumed_run_splits_ranking_across_tasks(narrow, tmp_path):
    def resume():
        run_job(narrow, str(tmp_path), str(target), source=SHEET_ROWS.stream)

    target = tmp_path / "target"
    write_course_report(tmp_path)
    queries.silver_enrollment(narrow, str(tmp_path), str(target))
    remove_last_commits(target)
    assert_no_task_sums_all_courses(narrow, tmp_path, resume)


def test_top_courses_splits_ranking_across_tasks(narrow, tmp_path):
    def check_top_courses():
        top_courses = queries.gold_top_courses(narrow, str(tmp_path)).collect()
        assert [row.total_enrollments for row in top_courses] == [
            399,
            398,
            397,
            396,
            395,
        ]

    write_course_report(tmp_path)
    assert_no_task_sums_all_courses(narrow, tmp_path, check_top_courses)


def test_breakdown_splits_ranking_across_tasks(narrow, tmp_path):
    def check_breakdown():
        term_totals = queries.gold_top_courses_by_year(narrow, str(tmp_path)).collect()
        assert [row.Total_enrollments for row in term_totals] == [
            399,
            398,
            397,
            396,
            395,
        ]

    write_course_report(tmp_path)
    assert_no_task_sums_all_courses(narrow, tmp_path, check_breakdown)


def test_each_year_window_splits_ranking_across_tasks(narrow, tmp_path):
    def check_rankings():
        rankings = queries.gold_for_year_windows(narrow, str(tmp_path)).collect()
        assert sorted(
            (row.year_from, row.position, row.total_enrollments) for row in rankings
        ) == [
            (year_from, position, 400 - position)
            for year_from, top_n in [(2014, 5), (2022, 20)]
            for position in range(1, top_n + 1)
        ]

    write_course_report(tmp_path)
    assert_no_task_sums_all_courses(narrow, tmp_path, check_rankings)


def assert_no_task_sums_the_whole_year(session, data_dir, query):
    def check_totals():
        totals = query(session, str(data_dir), target=target).collect()
        assert totals == [(2023, sum(range(400)))]

    target = str(data_dir / "target")
    write_course_report(data_dir)
    queries.silver_enrollment(session, str(data_dir), target)
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    records_read = [
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(session, data_dir, check_totals)
    ]
    assert max(records_read) < 400 <= sum(records_read)


def test_total_ugrad_splits_large_year_across_tasks(narrow, tmp_path):
    assert_no_task_sums_the_whole_year(narrow, tmp_path, queries.gold_total_ugrad)


def test_total_enrollments_splits_large_year_across_tasks(narrow, tmp_path):
    assert_no_task_sums_the_whole_year(narrow, tmp_path, queries.gold_total_enrollments)


def test_append_flushes_bounded_parquet_row_groups(narrow, tmp_path):
    write_course_report(tmp_path)
    assert (
        queries.silver_enrollment(
            narrow, str(tmp_path), str(tmp_path / "target")
        ).count()
        == 400
    )

    for table in (job.BRONZE, job.SILVER):
        (file,) = tmp_path.glob(f"target/*/tables/{table.name}/**/*.parquet")
        footer = pq.read_metadata(file)
        assert (
            max(footer.row_group(i).num_rows for i in range(footer.num_row_groups))
            <= 200
        )
    assert narrow.conf.get("parquet.block.size", None) is None
