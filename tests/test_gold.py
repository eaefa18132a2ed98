"""Tests for the four gold aggregates."""

import pytest

from rollbook import Gold, YearWindow
from rollbook.plans import job, queries
from rollbook.sources.tables import SHEET_ROWS
from tests.compare import assert_rows_equal
from tests.samples import append_input_file, section, sheet_rows, create_silver_df


def test_year_window_is_inclusive_and_excludes_null_years(spark):
    names = ["fall_2013", "fall_2014", "summer_2026", "fall_2027", "fall"]
    silver_df = create_silver_df(
        spark, {f"{name}.xlsx": [section(total=7, UGrad="3")] for name in names}
    )
    assert_rows_equal(Gold().enrollments_by_year(silver_df), [(2014, 7), (2026, 7)])
    assert_rows_equal(
        Gold(YearWindow(2013, 2013)).ugrad_by_year(silver_df), [(2013, 3)]
    )


def test_sums_include_flagged_duplicate_and_negative_rows_without_int32_overflow(spark):
    max_int_row = section(total=2**31 - 1, Course_Name=None)
    silver_df = create_silver_df(
        spark, {"fall_2020.xlsx": [max_int_row, max_int_row, section(total=-5)]}
    )
    assert_rows_equal(Gold().enrollments_by_year(silver_df), [(2020, 2**32 - 7)])


def test_top_courses_break_ties_lexicographically_and_count_titles_separately(spark):
    tied_rows = [section(course_id, 5) for course_id in ("9", "10", "11")]
    silver_df = create_silver_df(
        spark,
        {
            "fall_2020.xlsx": [
                section("1", 4),
                section("1", 6, Course_Title="New"),
                *tied_rows,
            ],
            "3.1.21.xlsx": [section("1", 4)],
        },
    )
    gold = Gold(top=3)
    top_courses_df = gold.top_courses(silver_df)
    assert top_courses_df.select("Course_Title", "total_enrollments").collect() == [
        ("Title 1", 8),
        ("New", 6),
        ("Title 10", 5),
    ]
    assert_rows_equal(
        gold.breakdown(silver_df, top_courses_df).select(
            "Course_Title", "year", "term", "Total_enrollments"
        ),
        [
            ("Title 1", 2020, "Fall", 4),
            ("Title 1", 2021, "Unknown", 4),
            ("New", 2020, "Fall", 6),
            ("Title 10", 2020, "Fall", 5),
        ],
    )


def test_gold_queries_load_bronze_and_return_sorted_rows(spark, tmp_path, monkeypatch):
    totals = {"fall_2021": 5, "spring_2019": 5, "fall_2019": 5, "fall_2020": 9}
    rows = [
        sheet_rows(f"{name}.xlsx", [section(total=total)])[0]
        for name, total in totals.items()
    ]
    append_input_file(tmp_path, SHEET_ROWS, rows)
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "target"))
    for yearly_query in (queries.gold_total_ugrad, queries.gold_total_enrollments):
        assert yearly_query(spark, str(tmp_path)).collect() == [
            (2019, 10),
            (2020, 9),
            (2021, 5),
        ]
    terms = (
        queries.gold_top_courses_by_year(spark, str(tmp_path))
        .select("year", "term")
        .collect()
    )
    assert terms == [(2020, "Fall"), (2019, "Fall"), (2019, "Spring"), (2021, "Fall")]
    assert (
        job.get_or_create_load(spark, str(tmp_path / "target")).read(job.BRONZE).count()
        == 4
    )


def test_table_names_include_parameters():
    gold = Gold(YearWindow(1998, 2013), top=10)
    assert gold.ugrad_table.name == "gold_total_ugrad_1998_2013"
    assert gold.breakdown_table.name == "gold_top_10_courses_by_year_1998_2013"


@pytest.mark.parametrize(
    ("years", "top"),
    [((2026, 2014), 5), ((0, 2026), 5), ((2014, 2026), 0), ((2014, 2026), 10**6)],
)
def test_rejects_invalid_parameters(years, top):
    with pytest.raises(ValueError):
        Gold(YearWindow(*years), top)
