"""Tests that the star schema reproduces silver exactly and keeps its surrogate keys stable."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook import Warehouse
from rollbook.definitions import load_sql_definition
from rollbook.layout import SILVER_COLUMNS
from rollbook.plans import star
from rollbook.plans.queries import enrollment_star_schema
from rollbook.sources.folders import materialize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import section, create_silver_df
from tests.sessions import collect_task_metrics


def test_two_loads_match_silver_with_one_surrogate_key_per_member(spark, data_root):
    data_dir = data_root / "sf0.001"
    facts_df = materialize(
        enrollment_star_schema(spark, str(data_dir), cutover=date(2015, 1, 1))
    )
    silver_sql = load_sql_definition("plans", "silver_enrollment")
    assert_matches_sql(facts_df.select(*SILVER_COLUMNS), data_dir, silver_sql)
    facts_pdf = facts_df.toPandas()
    for dimension in star.DIMENSIONS:
        members = (
            facts_pdf.groupby([dimension.key, *dimension.columns])
            .load_no.min()
            .reset_index()
        )
        assert members[dimension.key].tolist() == list(range(1, len(members) + 1))
        assert not members.duplicated(list(dimension.columns)).any()
        assert members.load_no.is_monotonic_increasing and set(members.load_no) == {
            1,
            2,
        }


def test_publish_load_retries_interrupted_load_and_skips_completed_load(
    spark, monkeypatch
):
    def publish(load_no, *course_ids):
        silver_df = create_silver_df(
            spark, {"fall_2020.xlsx": list(map(section, course_ids))}
        )
        star.publish_load(warehouse, silver_df, load_no)

    warehouse = Warehouse(spark)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(star.VersionedFolders, "complete")
        publish(1, "b", "a", "b")
    with pytest.raises(ValueError, match="complete load"):
        publish(2, "c")
    publish(1, "b", "a", "b")
    publish(1, "other")
    facts_df = star.read_denormalized_facts(warehouse).select("Course_ID", "course_key")
    assert_rows_equal(facts_df, [("a", 1), ("b", 2), ("b", 2)])


def test_course_attributes_are_not_shuffled_with_each_fact_row(cluster, tmp_path):
    def publish_and_read():
        star.publish_load(warehouse, silver_df, 1)
        assert materialize(star.read_denormalized_facts(warehouse)).count() == len(
            sections
        )

    # Use a random title long enough that shuffle compression cannot exploit repeats across rows.
    title = Random(1).randbytes(20_000).hex()
    sections = [section(total=total, Course_Title=title) for total in range(1000)]
    warehouse = Warehouse(cluster)
    silver_df = create_silver_df(cluster, {"fall_2020.xlsx": sections})
    tasks = collect_task_metrics(cluster, tmp_path, publish_and_read)
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert 0 < shuffle_bytes < len(title) * len(sections) / 4


def test_surrogate_keys_stay_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(star, "_digest", lambda columns: F.length(columns[0]))
    sections = [
        section("a"),
        section("b", Instructor_Full_Name="Mara Okoth"),
        section("a"),
    ]
    silver_df = create_silver_df(
        spark, {"fall_2020.xlsx": sections, "fall_2021.xlsx": sections}
    )
    warehouse = Warehouse(spark)
    star.publish_load(warehouse, silver_df, 1)
    facts_df = star.read_denormalized_facts(warehouse)
    assert_rows_equal(
        facts_df.select(*SILVER_COLUMNS), silver_df.select(*SILVER_COLUMNS).collect()
    )
