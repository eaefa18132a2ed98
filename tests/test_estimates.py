"""Tests for the error bounds of approximate queries and for model accuracy on held-out data."""

from collections import Counter

import numpy as np
import pytest

from rollbook import Warehouse, YearWindow
from rollbook.definitions import load_sql_definition
from rollbook.estimates import queries
from rollbook.estimates.clusters import SHARE_COLUMNS, cluster_courses_by_mix
from rollbook.estimates.departments import suggest_departments
from rollbook.estimates.forecast import forecast_terms
from rollbook.estimates.sketches import estimate_distinct_counts
from rollbook.sources.reports import read_silver
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import create_df, section, create_silver_df


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(data_dir, name):
    return run_sql(data_dir, load_sql_definition("estimates", name))[1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = sorted(queries.approx_distinct_by_year(spark, str(data_dir)).collect())
    for estimate, exact in zip(
        estimates, sorted(get_exact_rows(data_dir, "distinct_counts")), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_stored_sketches_are_reusable_for_another_year_window(
    spark, sample_dir, tmp_path
):
    queries.approx_distinct_by_year(spark, str(sample_dir), target=str(tmp_path))
    sketches_df = Warehouse(spark, str(tmp_path)).read(queries.YEARLY_SKETCHES)
    window = YearWindow(1998, 2015)
    estimate = (
        estimate_distinct_counts(sketches_df, window).filter("period = 'all'").first()
    )
    course_ids = (
        read_silver(spark, str(sample_dir), window).select("Course_ID").collect()
    )
    assert estimate.row_count == len(course_ids)
    assert estimate.course_ids == pytest.approx(len(set(course_ids)), rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes_by_year = dict(get_exact_rows(data_dir, "section_sizes"))
    estimates = queries.approx_section_size_quantiles(spark, str(data_dir)).collect()
    assert Counter(row.year for row in estimates) == dict.fromkeys(sizes_by_year, 5)
    for year, percentile, row_count, size in estimates:
        assert row_count == len(sizes_by_year[year]) and size in sizes_by_year[year]
        rank = percentile / 100 * row_count
        tolerance = 0.005 * row_count + 1
        assert sum(value < size for value in sizes_by_year[year]) <= rank + tolerance
        assert sum(value <= size for value in sizes_by_year[year]) >= rank - tolerance


def test_heavy_hitter_courses_match_sql_definition(spark, data_dir):
    heavy_hitters_df = queries.approx_heavy_courses(spark, str(data_dir))
    assert_matches_sql(
        heavy_hitters_df,
        data_dir,
        load_sql_definition("estimates", "approx_heavy_courses"),
    )


def test_forecasts_cover_all_known_courses_and_beat_baseline(
    spark, data_dir, sample_dir
):
    forecasts_df = queries.term_enrollment_forecast(spark, str(data_dir))
    assert_rows_equal(
        forecasts_df.drop("predicted"), get_exact_rows(data_dir, "tested_terms")
    )
    pdf = forecasts_df.toPandas()
    assert pdf.predicted.between(0, np.inf, inclusive="left").all()

    def mean_absolute_log_error(forecast):
        return np.abs(np.log1p(forecast) - np.log1p(pdf.actual)).mean()

    if data_dir == sample_dir:
        assert mean_absolute_log_error(pdf.predicted) <= 0.95 * mean_absolute_log_error(
            pdf.baseline
        )


def test_forecast_has_no_leakage_from_target_or_later_years(spark):
    def run_forecast(future_offset):
        rows = [
            (
                "north",
                str(course),
                year,
                "Fall",
                course + year % 3 + (future_offset if year > 2025 else 0),
            )
            for course in range(30)
            for year in range(2018, 2028)
        ]
        schema = "folder string, Course_ID string, year int, term string, Total int"
        return forecast_terms(create_df(spark, schema, rows), 2026).drop("actual")

    assert_rows_equal(run_forecast(1000), collect_sorted_rows(run_forecast(0)))


@pytest.mark.parametrize("courses", [1, 6])
def test_forecast_learns_trend_from_small_training_set(spark, courses):
    rows = [
        (
            school,
            str(course),
            first_year + year_offset,
            "Fall",
            (100 + 50 * course) * 2**year_offset,
        )
        for school, first_year in (("learned from", 2024), ("tested", 2025))
        for course in range(courses)
        for year_offset in (0, 1)
    ]
    schema = "folder string, Course_ID string, year int, term string, Total int"
    forecasts_pdf = forecast_terms(create_df(spark, schema, rows), 2026).toPandas()
    assert len(forecasts_pdf) == courses
    assert np.allclose(forecasts_pdf.predicted, forecasts_pdf.actual, rtol=0.02)


def test_clustering_separates_similar_enrollment_mixes(spark):
    rows = [
        section(str(course), 1000, Grad=str(course % 5 * 4)) for course in range(600)
    ]
    pdf = cluster_courses_by_mix(
        create_silver_df(spark, {"fall_2020.xlsx": rows})
    ).toPandas()
    residuals = pdf.grad_share - pdf.groupby("cluster").grad_share.transform("mean")
    assert pdf.cluster.nunique() == 4 and residuals.var() <= pdf.grad_share.var() / 4


def test_shares_are_exact_and_clusters_explain_most_variance(
    spark, data_dir, sample_dir
):
    clustered_df = queries.course_mix_clusters(spark, str(data_dir))
    assert_rows_equal(
        clustered_df.drop("cluster"), get_exact_rows(data_dir, "course_mixes")
    )
    pdf = clustered_df.toPandas()
    assert pdf.cluster.between(0, 3).all()
    if data_dir == sample_dir:
        shares = pdf[list(SHARE_COLUMNS)]
        squared_residuals = (
            shares - shares.groupby(pdf.cluster).transform("mean")
        ) ** 2
        assert (
            squared_residuals.to_numpy().sum()
            <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 4
        )


def test_identical_mixes_share_cluster_with_fewer_mixes_than_clusters(spark):
    rows = [section("a", 3), section("b", 90, Grad="-4"), section("c", 0, Grad="5")]
    clustered_df = cluster_courses_by_mix(
        create_silver_df(spark, {"fall_2020.xlsx": [*rows, section("d", 0)]})
    )
    assert_rows_equal(
        clustered_df.select("Course_ID", "cluster"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_department_suggestions_meet_holdout_accuracy_threshold(
    spark, data_dir, sample_dir
):
    suggestions_df = queries.department_suggestions(spark, str(data_dir))
    courses_df = suggestions_df.drop("suggested_department")
    assert_matches_sql(
        courses_df, data_dir, load_sql_definition("estimates", "untrained_courses")
    )
    pdf = suggestions_df.toPandas()
    assert pdf.suggested_department.notna().all()
    if data_dir == sample_dir:
        holdout_pdf = pdf[~pdf.Course_Department.isin(["", "Unknown"])]
        assert (
            holdout_pdf.suggested_department == holdout_pdf.Course_Department
        ).mean() >= 0.6


def test_holdout_departments_are_excluded_from_training(spark):
    def get_suggestions(*rows):
        suggestions_df = suggest_departments(
            create_silver_df(spark, {"fall_2020.xlsx": rows})
        )
        return suggestions_df.select("Course_ID", "suggested_department")

    holdout_row = section("10", Course_Department="Secret")
    assert_rows_equal(get_suggestions(holdout_row), [("10", None)])
    blank_row = section("12", Course_Title="", Course_Name=None, Course_Department=None)
    assert_rows_equal(
        get_suggestions(holdout_row, section("11"), blank_row),
        [("10", "History"), ("12", "History")],
    )
