"""Enrollment rollups over the department, division and faculty hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.graphs import find_ancestors
from rollbook.operators.joins import lookup_join


def roll_up_enrollments(silver: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's direct enrollments and its total including all descendants, per year.

    Reports identify departments by name. A name shared by several units maps to the smallest id.
    """
    department_ids = units.groupBy(F.col("unit_name").alias("Course_Department")).agg(
        F.min("unit_id").alias("node")
    )
    enrollments = silver.groupBy("Course_Department", "year").agg(
        F.sum("Total").alias("enrollments")
    )
    ancestors = find_ancestors(
        units.select("unit_id", "parent_unit_id").toDF("node", "parent")
    )
    own_count = F.when(
        F.col("node") == F.col("ancestor"), F.col("enrollments")
    ).otherwise(0)
    totals = (
        lookup_join(
            lookup_join(enrollments, department_ids, ["Course_Department"]),
            ancestors,
            ["node"],
        )
        .groupBy(F.col("ancestor").alias("unit_id"), "year")
        .agg(
            F.sum(own_count).alias("own_enrollments"),
            F.sum("enrollments").alias("total_enrollments"),
        )
    )
    return lookup_join(
        totals, units.select("unit_id", "unit_name"), ["unit_id"]
    ).select("unit_id", "year", "unit_name", "own_enrollments", "total_enrollments")
