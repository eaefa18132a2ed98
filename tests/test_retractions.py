"""Tests for retracting reports from the tables and excluding them from later runs."""

from pathlib import Path

import pytest

from rollbook import open_tables, retract_reports, run_job
from rollbook.layout import PATH_COLUMN
from rollbook.plans import job
from rollbook.plans.gold import DEFAULT_GOLD
from rollbook.plans.retractions import RETRACTED
from rollbook.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.samples import write_landing_file, report, section, workbook
from tests.sessions import collect_task_metrics


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    incomplete_row = section("102", 5, VUS=None)
    for name in ("fall_2015.xlsx", "fall_2015_copy.xlsx"):
        write_landing_file(
            landing_dir,
            name,
            workbook(report(section(), incomplete_row, incomplete_row)),
        )
    write_landing_file(
        landing_dir, "fall_2016.xlsx", workbook(report(section(total=7)))
    )
    return landing_dir


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, landing, target):
    return lambda **options: run_job(spark, str(landing), target, **options)


@pytest.fixture
def retract(spark, landing, target):
    return lambda *names: retract_reports(
        spark, target, [f"file:{landing}/{n}" for n in names]
    )


def collect_table_contents(warehouse):
    """Return the bronze, silver and audit row counts, and the enrollment totals by year."""
    row_counts = [
        warehouse.read(table).count() for table in (job.BRONZE, job.SILVER, job.AUDIT)
    ]
    return row_counts, dict(warehouse.read(DEFAULT_GOLD.enrollments_table).collect())


def test_retraction_excludes_report_and_keeps_identical_rows_of_other_reports(
    run, retract, landing
):
    assert collect_table_contents(run()) == ([7, 7, 4], {2015: 40, 2016: 7})
    # This overwrite would change the totals if the retraction re-read the source reports.
    write_landing_file(landing, "fall_2016.xlsx", workbook(report(section(total=700))))
    assert collect_table_contents(retract("fall_2015_copy.xlsx")) == (
        [4, 4, 2],
        {2015: 20, 2016: 7},
    )

    write_landing_file(landing, "fall_2017.xlsx", workbook(report(section(total=1))))
    assert collect_table_contents(run()) == ([5, 5, 2], {2015: 20, 2016: 7, 2017: 1})
    assert collect_table_contents(retract("fall_2015.xlsx", "fall_2018.xlsx")) == (
        [2, 2, 0],
        {2016: 7, 2017: 1},
    )

    write_landing_file(landing, "fall_2018.xlsx", workbook(report(section())))
    assert collect_table_contents(run()) == ([2, 2, 0], {2016: 7, 2017: 1})
    assert collect_table_contents(run(full_refresh=True)) == (
        [2, 2, 0],
        {2016: 700, 2017: 1},
    )


def test_retraction_without_new_paths_is_noop(spark, run, retract, landing, target):
    first_load = run()
    assert retract().location == first_load.location
    second_load = retract("fall_2016.xlsx", "fall_2016.xlsx")
    path = f"file:{landing}/fall_2016.xlsx"
    paths_df = spark.createDataFrame(
        [(path, 1), (None, 2)], f"{PATH_COLUMN} string, other int"
    )
    assert (
        retract_reports(spark, target, paths_df).location
        == second_load.location
        != first_load.location
    )
    assert_rows_equal(
        open_tables(spark, target, database="after_retraction").read(RETRACTED),
        [(path,)],
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(job, "refresh_gold"), (Warehouse, "take_over")]
)
def test_interrupted_retraction_can_be_retried(run, retract, monkeypatch, owner, step):
    warehouse = run()
    with monkeypatch.context() as patch, pytest.raises((NameError, AttributeError)):
        patch.delattr(owner, step)
        retract("fall_2015_copy.xlsx")
    assert collect_table_contents(warehouse) == ([7, 7, 4], {2015: 40, 2016: 7})
    assert collect_table_contents(retract("fall_2015_copy.xlsx")) == (
        [4, 4, 2],
        {2015: 20, 2016: 7},
    )


def test_retraction_rejects_target_without_tables_and_bare_string_path(
    spark, retract, target
):
    with pytest.raises(FileNotFoundError):
        retract("fall_2016.xlsx")
    with pytest.raises(TypeError):
        retract_reports(spark, target, "fall_2016.xlsx")


def test_retraction_writes_silver_without_sort(spark, run, retract, landing, tmp_path):
    write_landing_file(landing, "fall_2017.xlsx", workbook(report(*[section()] * 96)))
    run()
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: retract("fall_2015_copy.xlsx")
    )
    _bronze_task, silver_task = (
        task for task in tasks if task["Output Metrics"]["Records Written"] >= 96
    )
    assert silver_task["Peak Execution Memory"] == 0
