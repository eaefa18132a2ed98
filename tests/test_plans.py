"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from rollbook import Gold, YearWindow
from rollbook.layout import SILVER_COLUMNS
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import to_audit
from rollbook.quality import queries as quality
from rollbook.sources.folders import materialize
from rollbook.sources.reports import read_bronze, read_current, read_silver
from rollbook.sources.tables import COURSE_CATALOG


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_silver(cluster, odd_dir):
    return materialize(read_silver(cluster, str(odd_dir)).select(*SILVER_COLUMNS))


def test_layers_use_no_shuffle_or_python_udfs(spark, odd_dir, plan_of):
    for layer_df in (
        read_silver(spark, str(odd_dir)),
        to_audit(read_bronze(spark, str(odd_dir))),
    ):
        plan = plan_of(layer_df)
        assert not re.search("Exchange|Python|Arrow", plan)
        assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}


def test_gold_prunes_columns_and_pushes_down_year_filter(stored_silver, plan_of):
    plan = plan_of(Gold().ugrad_by_year(stored_silver))
    assert "GreaterThanOrEqual(year,2014), LessThanOrEqual(year,2026)" in plan
    assert "ReadSchema: struct<UGrad:int,year:int>" in plan
    assert "partial_sum" in plan


def test_breakdown_uses_top_k_and_broadcast_join(stored_silver, plan_of):
    plan = plan_of(Gold().breakdown(stored_silver, Gold().top_courses(stored_silver)))
    assert "TakeOrderedAndProject(limit=5" in plan
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_read_current_filters_years_before_join(cluster, odd_dir, plan_of):
    plan = plan_of(
        read_current(cluster, str(odd_dir), ["Total"], YearWindow(2020, 2021))
    )
    assert re.search(r"(?s)SortMergeJoin.*Exchange.*Filter[^\n]*>= 2020", plan)


def test_report_file_facts_reads_only_path_column(spark, odd_dir, plan_of):
    plan = plan_of(quality.report_file_facts(spark, str(odd_dir)))
    assert "ReadSchema: struct<source_file_path:string>" in plan


def test_scorecard_uses_single_scan_without_sort_or_join(spark, odd_dir, plan_of):
    plan = plan_of(quality.school_delivery_scorecard(spark, str(odd_dir)))
    assert plan.count("FileScan") == 1
    assert not re.search("Sort|Join", plan)


def test_review_sample_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(quality.audit_review_sample(spark, str(odd_dir)))
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan)


def test_lookup_join_broadcasts_only_small_tables(spark, cluster, odd_dir, plan_of):
    def get_join_strategies(session):
        catalog_df = COURSE_CATALOG.read(session, str(odd_dir))
        joined_df = lookup_join(
            read_bronze(session, str(odd_dir)), catalog_df, ["Course_ID"], "semi"
        )
        return re.findall(
            r"(\w+Join) \[(?:_c0|Course_ID)#\d+(, _salt)?", plan_of(joined_df)
        )

    assert get_join_strategies(spark) == [("BroadcastHashJoin", "")]
    assert get_join_strategies(cluster) == [("SortMergeJoin", ", _salt")]
