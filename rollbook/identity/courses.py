"""Resolve course id changes, both inferred from the reports and recorded in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import UNKNOWN
from rollbook.operators.graphs import find_terminal_nodes, group_connected_members
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import materialize


def group_course_ids(
    silver: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Group course ids into connected components, linked by a shared short name at the same school.

    Ids are linked across all years, but only years in the window count towards group enrollments.
    """
    enrollments = F.sum(F.when(window.covers(), F.col("Total")).otherwise(0))
    listings = materialize(
        silver.filter(_is_populated("Course_ID"))
        .groupBy("folder", "Course_Name", "Course_ID")
        .agg(enrollments.alias("enrollments"))
    )
    groups = group_connected_members(
        listings.filter(_is_populated("Course_Name")),
        "Course_ID",
        ["folder", "Course_Name"],
    )
    courses = (
        listings.groupBy("Course_ID")
        .agg(F.sum("enrollments").alias("enrollments"))
        .join(groups, "Course_ID", "left")
        .withColumn("group_id", F.coalesce("group_id", "Course_ID"))
    )
    totals = courses.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.sum("enrollments").alias("group_enrollments"),
    )
    return lookup_join(courses, totals, ["group_id"]).select(
        "Course_ID", *totals.columns
    )


def compute_successor_totals(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalog course's final successor and the total enrollments of its chain.

    A chain stops when the next replacement is missing from the catalog. Chains that run into a
    cycle have no final successor.
    """
    replacements = catalog.select("course_id", "replaced_by").toDF("node", "next")
    catalog_ids = catalog.select(F.col("course_id").alias("next"))
    terminal_nodes = find_terminal_nodes(
        lookup_join(replacements.dropna(), catalog_ids, ["next"], "semi")
    )
    course_totals = silver.groupBy(F.col("Course_ID").alias("node")).agg(
        F.sum("Total").alias("enrollments")
    )

    is_replaced = F.isnotnull("replaced")
    courses = materialize(
        replacements.join(course_totals, "node", "left")
        .join(terminal_nodes.withColumn("replaced", F.lit(True)), "node", "left")
        .select(
            F.col("node").alias("course_id"),
            F.when(is_replaced, F.col("last"))
            .otherwise(F.col("node"))
            .alias("final_course_id"),
            F.when(is_replaced, F.col("hops")).otherwise(0).cast("int").alias("hops"),
            F.zeroifnull("enrollments").alias("own_enrollments"),
        )
    )
    chain_totals = courses.groupBy("final_course_id").agg(
        F.sum("own_enrollments").alias("chain_enrollments")
    )
    joined = lookup_join(courses, chain_totals, ["final_course_id"], "left")
    return joined.select(*courses.columns, "chain_enrollments")


def _is_populated(column: str) -> Column:
    return ~F.col(column).isin("", UNKNOWN)
