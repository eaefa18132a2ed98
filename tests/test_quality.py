"""Example-based tests for the data quality reports."""

from collections import Counter
from datetime import timedelta

import pytest

from rollbook.definitions import prepend_layer_ctes
from rollbook.layout import VIOLATION_FLAG, HEADINGS, PATH_COLUMN
from rollbook.quality import queries
from rollbook.quality.rows import review_sample
from rollbook.sources.tables import ACADEMIC_TERMS, SHEET_ROWS
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import (
    LANDED_AT,
    append_input_file,
    report,
    section,
    sheet_rows,
    create_silver_df,
)

LATER = LANDED_AT + timedelta(days=60)


@pytest.fixture
def deliveries(spark, tmp_path):
    """A valid report, its late revision with bad rows, one missing a column, and an undated one."""
    subtotal = ["Division Grand Total", "Arts", *[None] * 11, "300"]
    revised_report = report(section(total=20), section("102", 9999), subtotal)
    without_vus = [[*cells[:10], *cells[11:]] for cells in (HEADINGS, section(total=4))]
    rows = [
        *sheet_rows("north/fall_2020.xlsx", report(section(), stated_total=10)),
        *sheet_rows("north/fall_2020_v2.xlsx", revised_report, LATER),
        *sheet_rows("north/fall_2020_v2.xlsx", revised_report[:5], LATER),
        *sheet_rows("south/fall_2020.xlsx", without_vus),
        *sheet_rows("south/export.xlsx", report(section(), stated_total=10)),
    ]
    append_input_file(tmp_path, SHEET_ROWS, rows)
    append_input_file(tmp_path, ACADEMIC_TERMS, [])
    return str(tmp_path)


def test_correction_bridge_attributes_each_adjustment_to_one_cause(spark, deliveries):
    assert queries.gold_correction_bridge(spark, deliveries).first().asDict() == {
        "year": 2020,
        "gold_enrollments": 10 + 20 + 9999 + 300 + 20,
        "moved_columns": 4,
        "subtotals_and_notes": -300,
        "implausible_counts": -9999,
        "retried_rows": -20,
        "repeated_sections": 0,
        "copied_reports": 0,
        "superseded_reports": -10,
        "corrected_enrollments": 24,
        "of_unknown_term": 0,
    }


def test_cells_after_missing_column_are_realigned(spark, deliveries):
    realigned_df = queries.realigned_report_rows(spark, deliveries)
    assert_rows_equal(
        realigned_df, [("south/fall_2020.xlsx", 2, *section(total=4, VUS=None))]
    )


def test_scorecard_counts_failing_files_per_school(spark, deliveries):
    assert_rows_equal(
        queries.school_delivery_scorecard(spark, deliveries),
        [
            ("north", 2, 0, 1, 0, 1, 1, 1 / 5, LATER),
            ("south", 2, 1, 0, 1, 1, 0, 1.0, LANDED_AT),
        ],
    )


def test_scorecard_matches_individual_checks(spark, odd_dir):
    def count_failures(check, condition):
        return check(spark, str(odd_dir)).filter(condition).count()

    scorecard_df = queries.school_delivery_scorecard(spark, str(odd_dir))
    totals = scorecard_df.toPandas().sum(numeric_only=True)
    assert totals.undated_files == count_failures(
        queries.report_file_facts, "year IS NULL"
    )
    assert totals.late_files == count_failures(queries.late_report_arrivals, "is_late")
    assert totals.header_failures == count_failures(
        queries.header_layout_check, "status <> 'ok'"
    )
    assert totals.footer_failures == count_failures(
        queries.footer_reconciliation, "status <> 'ok'"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_review_sample_has_up_to_25_distinct_flagged_rows_per_year(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT year, {PATH_COLUMN}, sheet_row, Course_ID FROM silver WHERE {VIOLATION_FLAG}"
    population = set(run_sql(data_dir, prepend_layer_ctes(sql))[1])
    stratum_sizes = Counter(year for year, *_ in population)

    sample = queries.audit_review_sample(spark, str(data_dir)).collect()
    sampled_keys = {
        (row.year, row[PATH_COLUMN], row.sheet_row, row.Course_ID) for row in sample
    }
    assert sampled_keys <= population and len(sampled_keys) == len(sample)
    assert sorted(
        (row.year, row.sample_no, row.stratum_rows) for row in sample
    ) == sorted(
        (year, i + 1, size)
        for year, size in stratum_sizes.items()
        for i in range(min(size, 25))
    )


def test_review_sample_is_deterministic_per_seed_and_unbiased_across_files(spark):
    incomplete_row = section(VUS=None)
    silver_df = create_silver_df(
        spark,
        {"a_2020.xlsx": [incomplete_row] * 900, "b_2020.xlsx": [incomplete_row] * 100},
    )
    sample = collect_sorted_rows(review_sample(silver_df, per_year=300))
    assert_rows_equal(
        review_sample(silver_df.union(silver_df).repartition(5), per_year=300), sample
    )
    assert collect_sorted_rows(review_sample(silver_df, per_year=300, seed=1)) != sample
    assert sum(path == "b_2020.xlsx" for _, _, path, *_ in sample) == pytest.approx(
        30, abs=13
    )
